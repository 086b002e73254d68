"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from dinelink.queries import all_queries
from tests.support.plans import get_plan_text


@pytest.fixture
def plan_of(spark, test_data, tiny_slices):
    return lambda name: get_plan_text(
        all_queries()[name](spark, str(test_data / "sf0.001"))
    )


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_matching_uses_jvm_equi_joins_and_aggregations(plan_of):
    plan = plan_of("matched_restaurants")
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|Window|SinglePartition", plan
    )
    assert not get_scanned_columns(plan) & {"opening_hours", "website", "cuisine"}


def test_matching_does_not_recompute_normalized_join_inputs(plan_of):
    plan = plan_of("matched_restaurants")
    assert "clean_name" in get_scanned_columns(plan) and "regexp_replace" not in plan


@pytest.mark.parametrize("name", ["monthly_quota_usage", "distinct_venue_candidates"])
def test_fetch_counts_prune_response_column(plan_of, name):
    columns = get_scanned_columns(plan_of(name))
    assert "created_at" in columns and "response" not in columns


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("best_restaurants_per_town")
    )


def test_latest_export_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshot_date", plan_of("venue_export_changes")
    )


@pytest.mark.parametrize(
    "name",
    [
        "google_places_parsed",
        "tripadvisor_detail_requests",
        "google_rating_extraction_audit",
    ],
)
def test_response_parsing_avoids_shuffle_and_validates_once(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan
    assert plan.count('{"_end_of_text": ') == 1
