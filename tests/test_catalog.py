"""Tests for reading the warehouse layers through the catalog from another Spark session."""

import pytest

from dinelink.jobs import build, catalog, loads, refresh
from dinelink.queries import models
from dinelink.queries.inputs import Inputs
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_plan_text
from tests.support.rows import write_tables
from tests.support.sessions import session_settings
from tests.support.stops import SimulatedCrash, crash_before_commit


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )


def test_intermediate_views_match_models(spark, folder):
    build.build_models(
        Inputs(spark, folder).warehouse(
            "inspections", "venues", catalog_prefix="views_"
        )
    )
    reader_session = spark.newSession()
    for name in ("restaurant_inspections", "restaurant_venues", "nearby_pairs"):
        view_df = reader_session.table(f"views_intermediate.{name}")
        model_df = getattr(models, name)(spark, folder)
        assert "NestedLoop" not in get_plan_text(view_df)
        assert_same_rows(view_df.toArrow(), model_df.toArrow())
    assert reader_session.table("views_raw.google_responses").isEmpty()


def test_query_over_two_views_deduplicates_inspections_once(spark, folder):
    warehouse = Inputs(spark, folder).warehouse(
        "inspections", "venues", catalog_prefix="shared_"
    )
    build.build_staging(warehouse, "inspections", "venues")
    catalog.update_catalog(warehouse)
    count_queries = [
        f"SELECT count(*) FROM shared_intermediate.{name}"
        for name in ("restaurant_inspections", "nearby_pairs")
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "ReusedExchange" in get_plan_text(
            spark.sql(" UNION ALL ".join(count_queries))
        )


def test_catalog_keeps_old_mart_on_crash_and_updates_on_success(spark, folder):
    warehouse = Inputs(spark, folder).warehouse(
        *loads.RAW_TABLES, "inspection_exports", catalog_prefix="jobs_"
    )
    mart = warehouse.table("mart", "restaurants")
    build.build_models(warehouse)
    mart_before = mart.read().toArrow()

    with crash_before_commit(mart.path), pytest.raises(SimulatedCrash):
        refresh.daily_refresh(warehouse)
    assert_same_rows(
        spark.newSession().table("jobs_mart.restaurants").toArrow(), mart_before
    )

    refresh.daily_refresh(warehouse)
    assert mart.read().count() != mart_before.num_rows
    assert_same_rows(
        spark.newSession().table("jobs_mart.restaurants").toArrow(),
        mart.read().toArrow(),
    )


def test_warehouse_without_prefix_does_not_modify_catalog(spark, folder):
    databases_before = spark.catalog.listDatabases()
    warehouse = Inputs(spark, folder).warehouse("inspections")
    catalog.update_catalog(warehouse)
    assert (
        warehouse.catalog_prefix is None
        and spark.catalog.listDatabases() == databases_before
    )
