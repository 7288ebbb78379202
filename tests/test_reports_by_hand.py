"""Report and audit tests on small datasets, with hand-computed results for boundaries, ties and nulls."""

import json
from datetime import date
from itertools import count

from tests.comparing import assert_same_rows
from tests.rows import ts, business, calendar_day, line, profile, review, tip

_IDS = count()


def rated(
    business_id: str | None,
    *stars: int | None,
    on: str | None = "2019-03-04",
    **overrides,
) -> list[dict]:
    """Build one review per star rating, each included twice to exercise deduplication."""
    return 2 * [
        review(
            f"r{next(_IDS)}",
            business_id=business_id,
            stars=n,
            date=on and ts(on),
            **overrides,
        )
        for n in stars
    ]


def listed(**categories: str) -> list[dict]:
    """Build businesses with the given categories, each included twice, plus one that cleaning rejects."""
    valid_rows = [
        business(business_id, categories=text)
        for business_id, text in categories.items()
    ]
    return 2 * valid_rows + [business("dropped", hours=None)]


def test_reviews_count_only_under_first_sorted_category(run):
    reviews = (
        rated("a", 1, None)
        + rated("b", 1, on=None)
        + rated("c", 1)
        + rated("dropped", 1)
        + rated(None, 1)
    )
    result = run(
        "reviews_per_category",
        businesses=listed(a="z, Z", b="b", c="B", quiet="A"),
        reviews=reviews,
    )
    assert_same_rows(result, [("Z", 2, 1), ("B", 1, 2), ("b", 1, 3)])


def test_top_categories_breaks_ties_by_name(run):
    result = run(
        "top_categories",
        businesses=listed(a="e,d,c,B,,z,z", b="z"),
        reviews=rated("a", 1) + rated("b", 1, on=None),
    )
    assert_same_rows(
        result, [("z", 2, 1), ("", 1, 2), ("B", 1, 3), ("c", 1, 4), ("d", 1, 5)]
    )


def test_cube_counts_distinct_events_on_calendar_dates(run):
    cube = run(
        "business_cube",
        businesses=listed(b="B, A"),
        calendar_days=[
            calendar_day(day) for day in (date(2019, 3, 4), date(2019, 4, 1))
        ]
        * 2,
        reviews=rated("b", 1, 4, None)
        + rated("b", 5, on="2019-03-05")
        + rated("b", 5, on=None),
        tips=[tip(), tip(), tip(text="Another."), tip(date="04-Mar-2019")],
        checkins=[
            ("c:b", "2019-04-01 00:00:00, 2019-04-01 00:00:00,n/a"),
            ("d:b", "2019-04-01 23:59:59"),
        ],
    )
    months = [
        ("03", 0, (3, 2.5, 2, 0)),
        ("04", 0, (0, None, 0, 2)),
        (None, 2, (3, 2.5, 2, 2)),
    ]
    expected = [
        (
            year,
            month,
            category,
            4 * (year is None) + level + (category is None),
            *measures,
        )
        for year in ("2019", None)
        for month, level, measures in months
        for category in ("A", None)
    ]
    assert_same_rows(cube, expected)


def test_growth_compares_with_previous_calendar_year(run):
    reviews = rated("a", 1, on="2016-12-31 23:59:59") + rated(
        "a", 1, 1, on="2017-01-01"
    )
    reviews += rated("a", 1) + rated("b", 1, 1, 1)
    result = run(
        "category_yearly_growth",
        businesses=listed(a="A", b="A,B"),
        reviews=reviews + rated("b", 1, on=None),
    )
    expected = [
        ("A", 2016, 1, 0, None, 1.0),
        ("A", 2017, 2, 1, 2.0, 1.0),
        ("A", 2019, 4, 0, None, 1.0),
    ]
    assert_same_rows(result, [*expected, ("B", 2019, 3, 0, None, 0.75)])


def test_median_interpolates_and_ignores_invalid_stars(run):
    reviews = rated("a", 1, 2, 5, 5, 0, None) + rated("b", 3, 1, 3) + rated("c", 6)
    result = run(
        "category_star_distribution",
        businesses=listed(a="A", b="B", c="C", quiet="Q"),
        reviews=reviews,
    )
    expected = [
        ("A", 1, 1, 0, 0, 2, 2, 3.5),
        ("B", 1, 0, 2, 0, 0, 0, 3.0),
        ("C", 0, 0, 0, 0, 0, 1, None),
    ]
    assert_same_rows(result, [*expected, ("Q", 0, 0, 0, 0, 0, 0, None)])


def test_category_pair_lift_uses_all_valid_businesses(run):
    result = run(
        "category_pairs", businesses=listed(a="a, B,a", b="B,a,None", c="B", d="C")
    )
    assert_same_rows(result, [("B", "a", 2, 3, 2, 4 / 3)])


def test_complaint_term_requires_five_low_rated_reviews(run):
    reviews = rated("a", 1, 1, 2, 2, text="COLD cold4slow é rare") + rated(
        "a", 1, text="Cold, slow e"
    )
    reviews += (
        rated("a", 3, text="slow")
        + rated("a", 0, None, text="cold rare")
        + rated("a", 1, text=None)
    )
    result = run("category_complaint_terms", businesses=listed(a="A"), reviews=reviews)
    assert_same_rows(
        result,
        [
            ("A", 1, "cold", 5, 5, 1.0),
            ("A", 2, "e", 5, 5, 1.0),
            ("A", 3, "slow", 6, 5, 5 / 6),
        ],
    )


def test_history_adds_version_only_when_a_field_changes(run):
    def make_line(line_id: int, day: int, **fields) -> dict:
        return line(
            line_id,
            json.dumps({"business_id": "b", "address": "1 Test Row", **fields}),
            f"2022-01-0{day}",
        )

    lines = [
        make_line(9, 1, name="Shop b", stars=4),
        make_line(1, 2, name="Overruled"),
        make_line(2, 2, name="shop b", stars="4"),
    ]
    lines += [
        make_line(3, 3, name="shop b"),
        make_line(4, 4, name="Shop b", stars=4.0),
        line(5, '{"business_id": "new"}'),
    ]
    assert_same_rows(
        run(
            "business_history", businesses=[business("b")] * 2, business_lines=lines
        ).drop("address"),
        [
            ("b", 1, "Shop b", 4.0, None, ts("2022-01-02"), False),
            ("b", 2, "shop b", None, ts("2022-01-02"), ts("2022-01-04"), False),
            ("b", 3, "Shop b", 4.0, ts("2022-01-04"), None, True),
            ("new", 1, None, None, ts("2022-01-03"), None, True),
        ],
    )


def test_trailing_year_window_spans_twelve_calendar_months(run):
    reviews = (
        rated("b", 1, 1, on="2018-01-31")
        + rated("b", 4, None, on="2018-12-31")
        + rated("b", 5, on="2019-01-01")
    )
    assert_same_rows(
        run(
            "business_rating_trend",
            reviews=reviews + rated("b", 1, on=None) + rated(None, 1),
        ),
        [
            ("b", date(2018, 1, 1), 2, 1.0, 2, 1.0, 1.0),
            ("b", date(2018, 12, 1), 1, 4.0, 3, 2.0, 2.0),
            ("b", date(2019, 1, 1), 1, 5.0, 2, 4.5, 2.75),
        ],
    )


def test_active_users_are_deduplicated_across_reviews_and_tips(run):
    result = run(
        "business_monthly_activity",
        reviews=rated("b", 1)
        + rated("b", 1, user_id=None)
        + rated("b", 1, on=None)
        + rated(None, 1),
        tips=[
            tip(),
            tip(),
            tip(compliment_count="1"),
            tip(user_id="v"),
            tip(user_id="w", date="2019-03-04"),
        ],
        checkins=[
            ("c:b", "2019-03-31 23:59:59,2019-04-01 00:00:00, 2019-04-01 00:00:00")
        ],
    )
    assert_same_rows(
        result,
        [("b", date(2019, 3, 1), 2, 3, 1, 2), ("b", date(2019, 4, 1), 0, 0, 1, 0)],
    )


def test_review_bursts_use_thirty_day_baseline(run):
    reviews = rated("four", 1, 1, 1, 1) + rated("just", 1, 1, 1, 1, None)
    reviews += rated("not", *[1] * 5) + rated("new", *[None] * 5)
    reviews += rated("just", *[5] * 30, on="2019-02-02") + rated(
        "just", 1, on="2019-02-01"
    )
    reviews += rated("not", *[5] * 31, on="2019-03-03")
    expected = [
        ("just", date(2019, 3, 4), 5, 30, 1.0, 5.0),
        ("new", date(2019, 3, 4), 5, 0, None, None),
    ]
    expected += [
        ("just", date(2019, 2, 2), 30, 1, 5.0, 1.0),
        ("not", date(2019, 3, 3), 31, 0, 5.0, None),
    ]
    assert_same_rows(run("review_bursts", reviews=reviews), expected)


def test_location_rollup_counts_distinct_reviewers_per_level(run):
    businesses = [
        business("a"),
        business("b", postal_code=""),
        business("quiet", city="Testham "),
        business("x", hours=None),
    ]
    reviews = (
        rated("a", 1)
        + rated("b", 4)
        + rated("b", None, user_id=None)
        + rated("x", 5, user_id="v")
    )
    assert_same_rows(
        run("location_rollup", businesses=businesses * 2, reviews=reviews),
        [
            ("XA", "Testham", "00001", 0, 1, 1, 1, 1.0),
            ("XA", "Testham", "", 0, 1, 2, 1, 4.0),
            ("XA", "Testham ", "00001", 0, 1, 0, 0, None),
            ("XA", "Testham", None, 1, 2, 3, 1, 2.5),
            ("XA", "Testham ", None, 1, 1, 0, 0, None),
            ("XA", None, None, 3, 3, 3, 1, 2.5),
            (None, None, None, 7, 3, 3, 1, 2.5),
        ],
    )


def test_top_businesses_breaks_ties_by_rating_count_then_id(run):
    stars = {
        "few": [5, 5, 5, 5, None],
        "more": [4] * 6,
        "best": [5] * 5,
    } | dict.fromkeys("abBc", [4] * 5)
    reviews = [
        row
        for business_id, ratings in stars.items()
        for row in rated(business_id, *ratings)
    ]
    result = run(
        "top_businesses_by_city",
        businesses=listed(**dict.fromkeys(stars, "A")),
        reviews=reviews,
    )
    assert_same_rows(
        result.select("position", "business_id"),
        enumerate(["best", "more", "B", "a", "b"], 1),
    )


def test_adjusted_ratings_shrink_towards_the_mean(run):
    # The same user rates both businesses symmetrically around the mean, so the user bias is zero.
    reviews = (
        rated("good", 5, 5) + rated("bad", 1, 1, None) + rated("good", 1, user_id=None)
    )
    expected = [("good", 2, 5.0, 3 + 4 / 7), ("bad", 2, 1.0, 3 - 4 / 7)]
    assert_same_rows(run("adjusted_business_ratings", reviews=reviews), expected)


def test_heatmap_uses_iso_weekdays_and_naive_timestamps(run):
    checkins = [
        ("c:a", "2019-03-04 00:00:00, 2019-03-04 00:00:00,2019-03-10 02:30:00,"),
        ("c:b", "2019-03-11 00:59:59"),
    ]
    result = run(
        "checkin_heatmap",
        businesses=listed(a="A", b="A,B"),
        checkins=[*checkins, ("a", "2019-03-05 00:00:00")],
    )
    assert_same_rows(
        result, [("A", 1, 0, 2, 2 / 3), ("A", 7, 2, 1, 1 / 3), ("B", 1, 0, 1, 1.0)]
    )


def test_day_type_report_prioritizes_holidays_and_counts_days_without_reviews(run):
    day_fields = {
        4: {},
        5: {},
        6: {"is_holiday": "Y"},
        7: {"is_workday": None, "is_holiday": "y", "fiscal_quarter": None},
    }
    days = [
        calendar_day(date(2019, 3, day), **overrides)
        for day, overrides in day_fields.items()
    ]
    reviews = (
        rated("b", 1, 2, None)
        + rated("b", None, on="2019-03-07")
        + rated("b", 5, on="2019-03-08")
    )
    expected = [
        ("2019", "2", "workday", 2, 3, 1.5, 1.5),
        ("2019", "2", "holiday", 1, 0, 0.0, None),
    ]
    result = run("fiscal_day_type_report", calendar_days=days * 2, reviews=reviews)
    assert_same_rows(result, [*expected, ("2019", None, "other", 1, 1, 1.0, None)])


def test_hot_key_threshold_is_one_thousandth_of_rows(run):
    reviews = [review(f"r{n}", business_id=f"b{n}", user_id=None) for n in range(3996)]
    reviews += [review("copied", user_id=None)] * 4
    [(entity_type, entity_id, row_count)] = run(
        "approx_busiest_keys", reviews=reviews
    ).collect()
    assert (entity_type, entity_id) == ("business", "b") and abs(row_count - 4) <= 2


def test_missing_year_ends_elite_streak(run):
    years = [("u", year) for year in (2015, 2016, 2016, 17, 2018, None)]
    reviews = (
        rated("b", 1, on="2015-01-01")
        + rated("b", 1, on="2016-12-31 23:59:59")
        + rated("b", 1, on="2017-01-01")
    )
    result = run(
        "elite_streaks",
        elite_years=[*years, ("v", None)],
        reviews=reviews + rated("b", 1, on=None),
    )
    assert_same_rows(
        result, [("u", 17, 17, 1, 0), ("u", 2015, 2016, 2, 2), ("u", 2018, 2018, 1, 0)]
    )


def test_review_is_elite_only_in_authors_elite_year(run):
    reviews = (
        rated("b", 1, 4, text="😀é")
        + rated("b", None, funny=3, text=None)
        + rated("b", 5, user_id=None)
    )
    reviews += rated("b", None, on="2020-01-01", funny=None, text="")
    result = run(
        "elite_review_comparison",
        elite_years=[("u", 2019), ("u", 2019), ("u", 20)],
        reviews=reviews,
    )
    assert_same_rows(
        result,
        [(2019, True, 3, 1, 2.5, 1.0, 2.0), (2020, False, 1, 1, None, None, 0.0)],
    )


def test_retention_includes_inactive_users_and_excludes_pre_cohort_activity(run):
    result = run(
        "user_cohort_retention",
        user_profiles=[
            profile("u"),
            profile("v"),
            profile("w"),
            profile("silent"),
            profile("x", member_since=None),
        ]
        * 2,
        reviews=rated("b", 1, 2)
        + rated("b", 1, on="2015-12-31")
        + rated("b", 1, on="2014-12-31")
        + rated("b", 1, user_id="x"),
        tips=[
            tip(),
            tip(user_id="v"),
            tip(user_id="w", date="04-Mar-2019"),
            tip(user_id="stranger"),
        ],
    )
    assert_same_rows(result, [(2015, 0, 4, 1, 0.25), (2015, 4, 4, 2, 0.5)])


def test_as_of_join_includes_reviews_at_or_before_tip_timestamp(run):
    reviews = [
        review("b", stars=1),
        review("B", stars=None),
        review("A", stars=2, date=ts("2019-01-01")),
    ]
    reviews += [
        review("0", user_id="v", stars=3),
        review("later", date=ts("2019-03-04 12:00:00.000001")),
        review("x", date=None),
    ]
    tips = [
        tip(),
        tip(text="Again."),
        tip(date="2018-01-01 00:00:00"),
        tip(user_id=None),
        tip(date="unknown"),
    ]
    expected = [
        ("b", "u", ts("2019-03-04 12:00:00"), 4, 2.0, "B", None),
        ("b", "u", ts("2018-01-01"), 0, None, None, None),
    ]
    assert_same_rows(run("tip_prior_review", reviews=reviews * 2, tips=tips), expected)


def test_friend_influence_window_ends_after_720_hours(run):
    times = [
        "2019-03-04",
        "2019-03-04 00:00:00.000001",
        "2019-04-03",
        "2019-04-03 00:00:00.000001",
    ]
    reviews = [row for time in times for row in rated("b", 1, on=time)] + rated(
        "other", 1, on=times[1]
    )
    reviews += [
        row for user in ("v", "w", "stranger") for row in rated("b", 1, user_id=user)
    ]
    result = run(
        "friend_influence",
        reviews=reviews,
        friendships=[("u", "v", 0), ("w", "u", 0), ("u", "u", 0), ("u", None, 0)],
    )
    assert_same_rows(
        result, [("u", 5, 2, 2), ("v", 1, 0, 0), ("w", 1, 0, 0), ("stranger", 1, 0, 0)]
    )


def test_assigns_one_rating_id_per_profile_in_user_id_order(run):
    result = run(
        "fact_user_rating", user_profiles=[profile("u"), profile("u"), {"user_id": "V"}]
    )
    assert_same_rows(
        result,
        [("V", 1, None, None, None, None), ("u", 2, "Sam", 3.5, 1, ts("2015-01-01"))],
    )


def test_source_profile_distinguishes_null_empty_and_oversized_values(run):
    businesses = [
        business("a", hours={}),
        business("a", hours={}),
        business("b", hours=None),
    ]
    tips = [
        tip(text=text, date=None)
        for text in (None, "", " ", "😀" * 4000, "😀" * 4001, "😀" * 4001)
    ]
    stats = {
        row[:2]: row[2:]
        for row in run("source_profile", businesses=businesses, tips=tips).collect()
    }
    assert stats["tips", "text"] == (6, 1, 4, 4001, 2) and stats["tips", "date"] == (
        6,
        6,
        0,
        None,
        0,
    )
    assert stats["businesses", "hours"] == (3, 1, 1, None, None) and stats[
        "reviews", "stars"
    ] == (0, 0, 0, None, None)


def test_orphan_audit_counts_non_null_keys_without_exact_match(run):
    result = run(
        "orphan_key_audit",
        businesses=[business("b", hours=None)] * 2,
        user_profiles=[profile("u")] * 2,
        reviews=rated("b", 1) + rated("B", 1, 1) + rated(None, 1),
        checkins=[("c:b", None), ("b", None)],
    )
    expected = [
        ("reviews", "business_id", 8, 2, 4, 1),
        ("reviews", "user_id", 8, 0, 0, 0),
        ("checkins", "business_id", 2, 0, 1, 1),
    ]
    assert_same_rows(result.filter("row_count > 0"), expected)
    assert result.count() == 8


def test_exact_duplicates_are_not_conflicts_and_null_keys_compare_equal(run):
    tips = [tip()] * 3 + [tip(user_id=None), tip(user_id=None, text=None)]
    result = run(
        "duplicate_key_audit", tips=tips, checkins=[("c:b", "x"), ("d:b", "x")]
    )
    stats = {row[0]: row[1:] for row in result.collect()}
    assert (stats["tips"], stats["checkins"], stats["reviews"]) == (
        (5, 3, 2, 1, 3),
        (2, 2, 1, 1, 2),
        (0, 0, 0, 0, 0),
    )


def test_reconciliation_classifies_declared_counts(run):
    businesses = [
        business("equal"),
        business("over"),
        business("unknown", review_count=None, stars=None),
    ]
    reviews = rated("equal", 2) + rated("unknown", None)
    assert_same_rows(
        run(
            "counter_reconciliation",
            businesses=businesses * 2,
            user_profiles=[profile("u")],
            reviews=reviews,
        ),
        [
            ("business", "equal", 1, 1, 4.0, 2.0, "equal"),
            ("business", "over", 1, 0, 4.0, None, "over"),
            ("business", "unknown", None, 1, None, None, "unknown"),
            ("user", "u", 1, 2, 3.5, 2.0, "under"),
        ],
    )


def test_calendar_gaps_are_filled_between_first_and_last_review(run):
    reviews = (
        rated("b", 1, 1, on="2020-01-30 23:59:59")
        + rated("b", 1, on="2020-02-02")
        + rated("b", 1, on=None)
    )
    assert_same_rows(
        run(
            "calendar_gap_fill",
            reviews=reviews,
            calendar_days=[{"a_date": "2020-02-01"}, {"a_date": "2020-1-31"}],
        ),
        [
            (date(2020, 1, 30), 4, 30, 1, 1, 2020, date(2020, 2, 29), 2),
            (date(2020, 1, 31), 5, 31, 1, 1, 2020, date(2020, 2, 29), 0),
            (date(2020, 2, 2), 7, 33, 2, 1, 2020, date(2020, 3, 2), 1),
        ],
    )


def test_calendar_audit_allows_leading_zeros_and_counts_nulls_separately(run):
    days = [
        calendar_day(date(2019, 3, day), month_number=month)
        for day, month in enumerate(["03", "3", None, "4", "x"], 1)
    ]
    stats = {
        row[0]: row[1:]
        for row in run(
            "calendar_errors", calendar_days=[*days, *days, {"a_date": "A_DATE"}]
        ).collect()
    }
    assert stats["month_number"] == (5, 1, 2, date(2019, 3, 4)) and stats[
        "fiscal_quarter"
    ] == (5, 0, 0, None)


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(run):
    businesses = [
        business("a", categories="x"),
        business("b", categories="X"),
        business("c", city="TESTHAM "),
    ]
    result = run(
        "spelling_variants",
        businesses=[*businesses, business("d", city="testham", state="XB")] * 2,
    )
    assert_same_rows(
        result,
        [
            ("city", "XA", "TESTHAM ", 1, "Testham", 2),
            ("category", None, "x", 1, "X", 1),
        ],
    )
