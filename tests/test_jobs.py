"""Tests for batch job output, input rejection and crash recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from dinelink import schemas
from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_DETAILS
from dinelink.jobs import build, enrichment, history, loads, logs, refresh
from dinelink.jobs.loads import MergeOutcome
from dinelink.queries import sql
from dinelink.queries.inputs import Inputs
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.plans import get_plan_text
from tests.support.rows import (
    make_logged_response,
    make_df,
    make_inspection,
    make_api_reply,
    make_venue,
    wkb,
    write_tables,
)
from tests.support.stops import (
    SimulatedCrash,
    run_with_crash_after_each_table,
    crash_before_commit,
)

RUN_DATE = date(2025, 6, 16)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def stocked(spark, tmp_path):
    """Return a factory that seeds a warehouse's raw tables and landing folder with the given rows."""
    return lambda **tables: Inputs(spark, write_tables(tmp_path, tables)).warehouse(
        *loads.RAW_TABLES
    )


def assert_matches_sql(df, folder, query_name):
    assert_same_rows(
        df.toArrow(),
        connect_duckdb(Path(folder)).sql(sql.statement(query_name)).to_arrow_table(),
    )


def get_table_versions(warehouse):
    return {key: table.current().number for key, table in warehouse.tables().items()}


def make_restaurant_tables(*venue_ids):
    return {
        "inspections": [
            make_inspection(geores=wkb(venue_id, 45)) for venue_id in venue_ids
        ],
        "venues": [
            make_venue(venue_id, meta_geo_point=wkb(venue_id, 45))
            for venue_id in venue_ids
        ],
    }


def test_missing_invalid_or_interrupted_load_preserves_existing_inspections(
    spark, stocked
):
    warehouse = stocked(inspections=[make_inspection("old")])
    table = warehouse.table("raw", "inspections")
    valid_df = make_df(spark, schemas.INSPECTIONS, [make_inspection("new")] * 2)
    warehouse.inspection_exports.land(date(2025, 6, 1), valid_df)
    warehouse.inspection_exports.land(
        date(2025, 6, 2), valid_df.withColumn("siret", lit(1))
    )

    with pytest.raises(FileNotFoundError):
        loads.load_inspections(warehouse, date(2025, 6, 3))
    with pytest.raises(schemas.SchemaError):
        refresh.daily_refresh(warehouse)
    with crash_before_commit(table.path), pytest.raises(SimulatedCrash):
        loads.load_inspections(warehouse, date(2025, 6, 1))
    assert collect_sorted_tuples(table.read(), "app_libelle_etablissement") == [
        ("old",)
    ]
    assert not warehouse.table("mart", "restaurants").exists()

    loads.load_inspections(warehouse, date(2025, 6, 1))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(valid_df)


def test_export_with_duplicates_of_existing_id_is_rejected_and_reported(spark, stocked):
    warehouse = stocked(inspections=[make_inspection()], venues=[make_venue(1)])
    warehouse.venue_exports.land(
        RUN_DATE,
        make_df(
            spark, schemas.VENUES, [make_venue(1, "Renamed")] * 2 + [make_venue(2)]
        ),
    )
    assert "the venue export was refused" in refresh.weekly_refresh(warehouse).problems
    assert loads.merge_venues(warehouse) is MergeOutcome.REFUSED
    assert collect_sorted_tuples(
        warehouse.table("mart", "restaurants").read(), "meta_osm_id", "osm_name"
    ) == [(1, "Chez Marie")]
    assert collect_sorted_tuples(
        warehouse.table("reports", "refused_merges").read()
    ) == [("1", 2, RUN_DATE)]


def test_catch_up_records_each_export_and_merges_it_at_most_once(spark, awkward):
    warehouse = Inputs(spark, awkward).warehouse("venue_exports")
    table = warehouse.table("raw", "venues")
    assert loads.merge_venues(warehouse, date(2025, 6, 2)) is MergeOutcome.APPLIED
    assert (
        run_with_crash_after_each_table(lambda: loads.catch_up_venues(warehouse)) == 2
    )
    assert loads.catch_up_venues(warehouse) == {}
    outcomes = table.current().notes["exports"]
    assert outcomes == {
        "2025-06-02": "applied",
        "2025-06-09": "refused",
        "2025-06-16": "applied",
    }
    assert_matches_sql(table.read(), awkward, "venue_export_catch_up")


def test_build_is_incremental_and_crash_preserves_existing_mart(spark, stocked):
    warehouse = stocked(**make_restaurant_tables(1))
    mart = warehouse.table("mart", "restaurants")
    failed_rules = build.build_models(warehouse).problems
    assert failed_rules == [
        "stage_inspections: min_rows (1 failing)",
        "stage_venues: min_rows (1 failing)",
    ]
    assert spark.table("intermediate_nearby_pairs").count() == 1

    logs.ingest_replies(
        warehouse,
        make_df(
            spark,
            schemas.API_REPLIES,
            [make_api_reply(1, "google_search", 1, {"rating": 4})],
        ),
    )
    versions_before = get_table_versions(warehouse)
    with crash_before_commit(mart.path), pytest.raises(SimulatedCrash):
        build.build_models(warehouse)
    assert collect_sorted_tuples(mart.read(), "google_rating") == [(None,)]
    assert build.build_models(warehouse, gate=True).problems
    assert collect_sorted_tuples(mart.read(), "google_rating") == [(None,)]

    build.build_models(warehouse)
    assert collect_sorted_tuples(mart.read(), "google_rating") == [(4.0,)]
    rebuilt = {
        key
        for key, version in get_table_versions(warehouse).items()
        if version != versions_before[key]
    }
    assert rebuilt == {("staging", "google_ratings"), ("mart", "restaurants")}


def test_staging_processes_only_appended_log_rows(spark, stocked):
    warehouse = stocked(google_responses=[make_logged_response(1, {"rating": 3})])
    (staged,) = build.build_staging(warehouse, "google_ratings")
    version_before = staged.current()
    logs.ingest_replies(
        warehouse,
        make_df(
            spark,
            schemas.API_REPLIES,
            [make_api_reply(1, "google_search", 1, {"rating": 4})],
        ),
    )
    build.build_staging(warehouse, "google_ratings")
    assert collect_sorted_tuples(
        staged.read(staged.current().appended_since(version_before)), "google_rating"
    ) == [(4.0,)]

    build.build_staging(warehouse, "google_ratings", force=True)
    assert staged.current().appended_since(version_before) is None
    assert collect_sorted_tuples(staged.read(), "google_rating") == [(3.0,), (4.0,)]


def test_first_build_is_idempotent(spark, warehouse):
    warehouse.inspection_exports.land(
        RUN_DATE, make_df(spark, schemas.INSPECTIONS, [make_inspection()])
    )
    warehouse.venue_exports.land(
        RUN_DATE, make_df(spark, schemas.VENUES, [make_venue(None)])
    )
    refresh.first_build(warehouse)
    versions_before = get_table_versions(warehouse)
    refresh.first_build(warehouse)
    assert get_table_versions(warehouse) == versions_before
    assert {"raw", "staging", "intermediate", "mart"} <= set(warehouse.root.names("*"))
    assert collect_sorted_tuples(
        warehouse.table("mart", "restaurants").read(), "nb_inspections", "google_rating"
    ) == [(1, None)]


def test_each_call_is_logged_or_quarantined_exactly_once(spark, warehouse):
    valid_replies = [
        make_api_reply(1, "google_search", 7, {}),
        make_api_reply(2, "google_search", 7, {}),
    ]
    rejected_by_reason = {
        "unknown_endpoint": make_api_reply(3, "other", 7, {}),
        "timeout": make_api_reply(4, "google_search", 7, None, status_code=None),
        "error_status": make_api_reply(5, "google_search", 7, {}, status_code=429),
        "no_venue_id": make_api_reply(6, "google_search", None, {}),
        "malformed_response": make_api_reply(7, "google_search", 7, '{"places": ['),
    }
    loads.create_warehouse(warehouse)
    logs.ingest_replies(
        warehouse, make_df(spark, schemas.API_REPLIES, valid_replies[:1])
    )
    duplicated_df = make_df(
        spark, schemas.API_REPLIES, [*valid_replies, *rejected_by_reason.values()] * 2
    )
    run_with_crash_after_each_table(
        lambda: logs.ingest_replies(warehouse, duplicated_df)
    )
    assert (
        collect_sorted_tuples(logs.read_logs(warehouse), "endpoint", "meta_osm_id")
        == [("google_search", 7)] * 2
    )
    quarantined_df = warehouse.table("reports", "refused_calls").read()
    assert collect_sorted_tuples(quarantined_df, "call_id", "reason") == list(
        enumerate(rejected_by_reason, 3)
    )


def test_classifies_only_new_calls_and_parses_json_once(spark):
    replies_df = make_df(
        spark,
        schemas.API_REPLIES,
        [make_api_reply(call_id, "google_search", 7, {}) for call_id in (1, 2, 2, 3)],
    )
    classified_df = logs.classify_new_calls(
        replies_df, make_df(spark, "call_id long", [(1,), (3,), (None,)])
    )
    assert get_plan_text(classified_df).count("from_json") == 1
    assert collect_sorted_tuples(classified_df, "call_id", "destination") == [
        (2, "google_search")
    ]


def test_document_store_reads_externally_added_files(stocked):
    warehouse = stocked(google_responses=[make_logged_response(1, {})])
    logs.store_documents(warehouse)
    Path(
        warehouse.documents.path.removeprefix("file:"), "google_search", "2.json"
    ).write_text("[]")
    assert collect_sorted_tuples(logs.read_stored_documents(warehouse)) == [
        ("google_search", 1, "{}"),
        ("google_search", 2, "[]"),
    ]


def test_full_cycle_loads_exports_as_of_run_date_and_reports_rejected_merge(
    spark, stocked
):
    warehouse = stocked(venues=[make_venue(1)])
    for export_date, name, copies in [
        (date(2025, 6, 9), "THEN", 2),
        (RUN_DATE, "LATER", 1),
    ]:
        warehouse.inspection_exports.land(
            export_date, make_df(spark, schemas.INSPECTIONS, [make_inspection(name)])
        )
        warehouse.venue_exports.land(
            export_date, make_df(spark, schemas.VENUES, [make_venue(1, name)] * copies)
        )
    for _ in range(2):
        assert (
            "the venue export was refused"
            in refresh.run_full_cycle(warehouse, date(2025, 6, 10)).problems
        )
    assert collect_sorted_tuples(
        warehouse.table("raw", "inspections").read(), "app_libelle_etablissement"
    ) == [("THEN",)]


def test_restarted_enrichment_reuses_its_candidates(stocked):
    replies = [make_api_reply(i, "google_search", i, {"rating": i}) for i in (1, 2, 3)]
    # Two existing responses give venue 1 two mart rows, exhausting the quota. Reselecting would include venue 2.
    warehouse = stocked(
        **make_restaurant_tables(1, 2, 3),
        google_responses=[make_logged_response(1, {})] * 2,
        api_replies=replies
    )
    run_with_crash_after_each_table(
        lambda: enrichment.enrich_with_google(warehouse, RUN_DATE, quota=2)
    )

    candidates_df = warehouse.table("mart", "google_candidates").read()
    assert (
        collect_sorted_tuples(candidates_df, "meta_osm_id", "question")
        == [(1, "Chez Marie 1 RUE HAUTE 75001 Ville")] * 2
    )
    assert (
        collect_sorted_tuples(logs.read_logs(warehouse, [GOOGLE_SEARCH]), "meta_osm_id")
        == [(1,)] * 3
    )
    assert collect_sorted_tuples(logs.read_stored_documents(warehouse)) == [
        ("google_search", 1, '{"rating": 1}')
    ]
    assert (1, 1.0) in collect_sorted_tuples(
        warehouse.table("mart", "restaurants").read(), "meta_osm_id", "google_rating"
    )


def test_details_are_logged_only_after_a_matching_search(stocked):
    search_response = {"data": [{"location_id": "first"}, {"location_id": "second"}]}

    def make_details(call_id, venue_id, location_id, timestamp="2025-06-10T08:00"):
        return make_api_reply(
            call_id,
            "tripadvisor_details",
            venue_id,
            {"call": call_id},
            timestamp,
            location_id=location_id,
        )

    searches = [
        make_api_reply(1, "tripadvisor_search", 1, search_response),
        make_api_reply(2, "tripadvisor_search", 2, search_response, status_code=500),
    ]
    unmatched = [
        make_details(4, 2, "first"),
        make_details(5, 1, "second"),
        make_details(6, 1, "first", "2025-06-10T07:59"),
    ]
    warehouse = stocked(
        **make_restaurant_tables(1, 2),
        api_replies=[*searches, make_details(3, 1, "first"), *unmatched]
    )
    enrichment.enrich_with_tripadvisor(warehouse, RUN_DATE)
    assert collect_sorted_tuples(
        logs.read_logs(warehouse, [TRIPADVISOR_DETAILS]), "response"
    ) == [(json.dumps({"call": 3}),)]


def test_full_cycle_builds_the_same_mart_after_repeated_crashes(spark, awkward):
    warehouse = Inputs(spark, awkward).warehouse(
        *loads.RAW_TABLES, "inspection_exports", "venue_exports"
    )
    assert (
        run_with_crash_after_each_table(
            lambda: refresh.run_full_cycle(warehouse, RUN_DATE)
        )
        >= 15
    )
    assert_matches_sql(
        warehouse.table("mart", "restaurants").read(), awkward, "full_refresh_cycle"
    )
    assert warehouse.table("reports", "staging_quality").read().count() == 7

    versions_before = get_table_versions(warehouse)
    refresh.run_full_cycle(warehouse, RUN_DATE)
    assert get_table_versions(warehouse) == versions_before


def test_incremental_match_update_equals_full_recompute(spark, awkward):
    warehouse = Inputs(spark, awkward).warehouse(
        "inspections", "venues", "inspection_exports", "venue_exports"
    )
    matches = build.build_matches(warehouse)
    loads.load_inspections(warehouse)
    loads.merge_venues(warehouse)
    run_with_crash_after_each_table(lambda: build.update_matches(warehouse))

    changes_df = warehouse.table("mart", "match_changes").read().drop("update_number")
    assert_matches_sql(changes_df, awkward, "match_incremental_update")
    recomputed_df = Inputs(spark, warehouse.root.path).matches_with_history()
    assert_same_rows(matches.read().toArrow(), recomputed_df.toArrow())
    assert build.update_matches(warehouse).isEmpty()


def test_archive_loads_each_export_once_regardless_of_order(spark, awkward):
    warehouse = Inputs(spark, awkward).warehouse("inspection_exports")
    first, second, third = warehouse.inspection_exports.dates()
    history.archive_inspections(warehouse, third, first, third)
    assert_matches_sql(
        history.archive_inspections(warehouse, second, first).read(),
        awkward,
        "inspection_archive",
    )


def test_venue_history_is_built_from_bronze_folder(spark, awkward):
    history_table = history.store_venue_history(
        Inputs(spark, awkward).warehouse("venue_exports")
    )
    assert_matches_sql(history_table.read(), awkward, "venue_version_history")
