"""Tests for physical plan properties that matter at scale but have no visible effect on small datasets."""

import re

import pytest

from starmart import catalog
from starmart.plans.businesses import assign_business_keys
from starmart.plans.dimensions import BUSINESS_DIMENSIONS
from starmart.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(job_name: str) -> str:
        catalog.discover_jobs()[job_name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["business_cube", "business_rating_trend", "fact_user_all", "location_rollup"],
)
def test_review_counts_prune_text_column_and_do_not_force_broadcast(plan_of, name):
    plan = plan_of(name)
    read_schemas = re.findall(r"reviews\.parquet.*ReadSchema: (.*)", plan)
    assert read_schemas and not any("text" in schema for schema in read_schemas)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_holdout_date_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(date,2020-01-01",
        plan_of("rating_prediction"),
    )


def test_complaint_terms_shuffle_review_text_once(plan_of):
    plan = plan_of("category_complaint_terms")
    assert (
        plan[plan.index("SortMergeJoin") : plan.index("reviews.parquet")].count(
            "Exchange"
        )
        == 1
    )


def test_businesses_are_sorted_once_for_all_dimensions(spark, awkward_dir, capsys):
    keyed_df = assign_business_keys(read_table(spark, awkward_dir, "businesses"))
    for build_dimension in BUSINESS_DIMENSIONS.values():
        build_dimension(keyed_df).explain()
    assert not re.search(
        "businesses.parquet|rangepartitioning|Aggregate", capsys.readouterr().out
    )


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", plan_of("top_businesses_by_city")
    )


def test_global_top_n_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject(limit=5" in plan_of("top_categories")
