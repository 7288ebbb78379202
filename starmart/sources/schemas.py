"""Explicit schemas for all sources, so that reads avoid a schema inference pass."""

from starmart.functions.hours import WEEKDAYS

# Calendar columns other than the date key, a_date.
CALENDAR_ATTRIBUTES = (
    "is_workday",
    "is_holiday",
    "is_holiday_leave",
    "day_full",
    "day_full_capital_case",
    "day_full_lower_case",
    "day_abbrev",
    "is_weekday",
    "is_weekday_by_regex",
    "day_of_week",
    "day_of_month",
    "day_of_year",
    "week_of_month",
    "month_full",
    "month_abbrev",
    "month_number",
    "quarter",
    "year_short",
    "year_full",
    "fiscal_quarter",
    "fiscal_year",
    "fiscal_year_full",
    "tomorrow",
    "one_week_later",
    "one_month_later",
    "three_months_later",
    "one_year_later",
)
CALENDAR_COLUMNS = ("a_date", *CALENDAR_ATTRIBUTES)
TIP_COLUMNS = ("business_id", "user_id", "compliment_count", "date", "text")
REVIEW_COLUMNS = (
    "review_id",
    "business_id",
    "user_id",
    "date",
    "text",
    "funny",
    "stars",
)


def string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


FLAT_BUSINESS_FIELDS = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, review_count bigint, "
    "categories string"
)
_REVIEW_FIELDS = (
    "review_id string, business_id string, user_id string, date timestamp_ntz, text string, "
    "funny int, stars int"
)

SCHEMAS = {
    "businesses": f"{FLAT_BUSINESS_FIELDS}, hours struct<{string_schema(WEEKDAYS)}>",
    "checkins": "business_id string, date string",
    "tips": string_schema(TIP_COLUMNS),
    "calendar_days": string_schema(CALENDAR_COLUMNS),
    "user_profiles": (
        "user_id string, name string, average_stars double, review_count bigint, "
        "member_since timestamp_ntz, cool bigint, fans bigint, funny bigint, compliment_note bigint"
    ),
    "friendships": "user_id string, friend_id string, spark_partition int",
    "elite_years": "user_id string, year int",
    "reviews": _REVIEW_FIELDS,
    "business_lines": "line_id bigint, delivered_at timestamp_ntz, line string",
    "tip_files": "file_id bigint, content string",
    "review_changes": f"change_id bigint, changed_at timestamp_ntz, op string, {_REVIEW_FIELDS}",
}
