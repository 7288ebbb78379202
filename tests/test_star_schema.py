"""Star schema tests on small datasets, with hand-computed results."""

import pytest

from starmart.plans.business_facts import (
    activity_dimensions,
    business_fact,
    fanned_out_business_fact,
)
from starmart.plans.businesses import assign_business_keys
from starmart.plans.dimensions import BUSINESS_DIMENSIONS
from starmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.rows import ts, business, profile, review, tip


@pytest.mark.parametrize(
    ("job", "categories"),
    [
        ("business_categories", ["A", "B", ""]),
        ("business_categories_untrimmed", ["A", " B", " None", ""]),
    ],
)
def test_category_list_is_split_on_commas(run, job, categories):
    raw_categories = {"listed": "A, B,None, None,,A", "null": None, "none": "None"}
    result = run(
        job,
        businesses=[
            business(key, categories=text) for key, text in raw_categories.items()
        ],
    )
    assert_same_rows(
        result.select("business_id", "category_name"),
        [("listed", name) for name in categories],
    )


def test_business_is_either_loaded_or_rejected(run):
    businesses = [
        business("never open", hours={}),
        business("unknown", hours=None, city=None),
    ]
    assert_same_rows(
        run("dim_hours", businesses=businesses), [(1, "never open", *[None] * 7)]
    )
    rejects = run(
        "business_rejects",
        businesses=businesses,
        reviews=[review("r", business_id="unknown")] * 2,
    )
    assert_same_rows(rejects, [("unknown", "city,hours", False, 1)])


def test_checkins_are_counted_before_truncation(run):
    dates = ", ".join(["2019-03-04 12:00:00"] * 1000)
    assert_same_rows(
        run("dim_checkin", checkins=[("c:b", dates), ("x_b", "n/a")]),
        [(1, "b", 1000, dates[:4000])],
    )


@pytest.mark.parametrize(
    ("job", "tippers", "expected"),
    [
        ("fact_business", "xyz", [(4, 3)]),
        ("fact_business_fanout", "xyz", [(24, 24), (24, 24)]),
        ("fact_business_fanout", "", [(8, 0), (8, 0)]),
    ],
)
def test_only_fanout_fact_inflates_counts(run, job, tippers, expected):
    fact = run(
        job,
        businesses=[business("b", categories="A, B")],
        reviews=[review(f"r{i}") for i in range(4)],
        tips=[tip(user_id=user) for user in tippers],
    )
    assert_same_rows(fact.select("total_reviews", "total_tips"), expected)


def test_fact_ids_are_unique_for_boundary_and_null_dates(run):
    times = [
        None,
        ts("0001-01-01"),
        ts("1969-12-31"),
        ts("1970-01-01"),
        ts("9999-12-31"),
    ]
    reviews = [
        review(f"{key}{time}", business_id=key, date=time)
        for key in "ab"
        for time in times
    ]
    fact = run(
        "fact_business", businesses=[business(key) for key in "abc"], reviews=reviews
    ).collect()
    assert len({row.id_fact_business for row in fact}) == len(fact) == 11


@pytest.mark.parametrize("build", [business_fact, fanned_out_business_fact])
def test_fact_ids_stay_sequential_with_large_rating_ids(
    spark, spread_out, awkward_dir, build
):
    keyed_df = assign_business_keys(read_table(spark, awkward_dir, "businesses"))
    keyed_df = keyed_df.withColumn("first_rating_id", keyed_df.first_rating_id + 2**62)
    dimensions = {
        name: project(keyed_df) for name, project in BUSINESS_DIMENSIONS.items()
    }
    fact = (
        build(dimensions | activity_dimensions(spark, awkward_dir))
        .orderBy("id_rating", "a_date")
        .collect()
    )
    assert fact and [row.id_fact_business for row in fact] == list(
        range(1, len(fact) + 1)
    )


def test_user_missing_from_a_source_appears_only_in_fact_user_all(run):
    sources = {
        "user_profiles": [profile("u"), profile("v")],
        "reviews": [
            review("r1"),
            review("r1"),
            review("r2"),
            review("r3", user_id="v"),
        ],
        "tips": [
            tip(),
            tip(text="Again."),
            tip(business_id=None),
            tip(business_id="c", text=None),
        ],
        "friendships": [("u", "u", 0), ("u", "u", 1), ("v", "u", 0)],
        "elite_years": [("u", None)],
    }
    columns = (
        "user_id",
        "new_review_count",
        "friend_count",
        "elite_years_count",
        "total_tips",
    )
    assert_same_rows(run("fact_user", **sources).select(*columns), [("u", 2, 1, 0, 2)])
    assert_same_rows(
        run("fact_user_all", **sources).select(*columns),
        [("u", 2, 1, 0, 2), ("v", 1, 1, 0, 0)],
    )


def test_rollup_distinguishes_null_dates_from_subtotals(run):
    reviews = [review("a"), review("a"), review("b"), review("undated", date=None)]
    expected = [
        (None, None, 3, 3),
        (None, None, 1, 1),
        (None, None, 0, 1),
        (2019, None, 1, 2),
        (2019, 3, 0, 2),
    ]
    expected_with_position = [
        (*row, position) for position, row in enumerate(expected, 1)
    ]
    assert_same_rows(
        run("reviews_by_date_rollup", reviews=reviews), expected_with_position
    )
