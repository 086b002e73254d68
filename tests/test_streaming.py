"""Test that streaming results are correct regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dinelink import schemas
from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_DETAILS
from dinelink.jobs import build, loads, logs
from dinelink.queries import sql
from dinelink.sources.table import Table
from dinelink.streaming import exports, ratings, replies
from dinelink.streaming.runner import TriggerConfig
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.rows import (
    make_logged_response,
    make_df,
    make_api_reply,
    write_parquet,
    write_tables,
)
from tests.support.stops import (
    SimulatedCrash,
    run_with_crash_after_each_table,
    crash_before_commit,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return Path(write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES))


def split_into_three_batches(rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def assert_matches_reference_sql(df, folder, query_name):
    assert_same_rows(
        df.toArrow(),
        connect_duckdb(folder).sql(sql.statement(query_name)).to_arrow_table(),
    )


def ingest_batches_with_restarts(warehouse, start_stream, publish_batch, batches):
    """Ingest the first batch, then the rest one file at a time, simulating a crash after each table's first commit."""
    publish_batch(0, batches[0])
    start_stream(warehouse).awaitTermination()
    for batch_index, batch in enumerate(batches[1:], 1):
        publish_batch(batch_index, batch)
    assert run_with_crash_after_each_table(
        lambda: start_stream(
            warehouse, TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    )


@pytest.mark.parametrize(
    "name", ["reply_ingest", "call_failures", "quota_usage", "search_details_pairs"]
)
def test_api_reply_streams_match_reference_sql(spark, warehouse, folder, name):
    def publish_batch(batch_index, calls):
        warehouse.landing.publish_rows(
            f"delivery-{batch_index}",
            make_df(spark, schemas.API_REPLIES, calls).coalesce(1),
        )

    ingest_batches_with_restarts(
        warehouse,
        getattr(replies, f"start_{name}"),
        publish_batch,
        split_into_three_batches(EDGE_CASE_TABLES["api_replies"]),
    )
    result_df = (
        logs.read_logs(warehouse)
        if name == "reply_ingest"
        else warehouse.table("live", name).read()
    )
    assert_matches_reference_sql(
        result_df if name == "quota_usage" else result_df.drop("call_date"),
        folder,
        f"stream_{name}",
    )


def log(warehouse, endpoint, *responses):
    logs.get_or_create_log_table(warehouse, endpoint).append(
        make_df(warehouse.spark, logs.STORED_LOG_SCHEMA, responses).coalesce(1)
    )


def current_ratings(warehouse):
    ratings.start_latest_ratings(warehouse).awaitTermination()
    return collect_sorted_tuples(ratings.latest_ratings(warehouse), "service", "rating")


def land(warehouse, *calls):
    warehouse.landing.publish_rows(
        f"call-{calls[0]['call_id']}",
        make_df(warehouse.spark, schemas.API_REPLIES, calls),
    )


def test_latest_ratings_handles_single_source_batches_and_recovers_from_failure(
    warehouse,
):
    assert current_ratings(warehouse) == []
    log(warehouse, GOOGLE_SEARCH, make_logged_response(1, {"rating": 4.0}))
    assert current_ratings(warehouse) == [("google", 4.0)]
    log(warehouse, TRIPADVISOR_DETAILS, make_logged_response(1, {"rating": "3.5"}))
    with crash_before_commit(warehouse.table("live", "rating_updates").path):
        with pytest.raises(StreamingQueryException):
            current_ratings(warehouse)
    assert current_ratings(warehouse) == [("google", 4.0), ("tripadvisor", 3.5)]


def test_latest_ratings_ignores_uncommitted_append(warehouse):
    log(warehouse, GOOGLE_SEARCH, make_logged_response(1, {"rating": 4.0}))
    with crash_before_commit(
        logs.get_or_create_log_table(warehouse, GOOGLE_SEARCH).path
    ), pytest.raises(SimulatedCrash):
        log(
            warehouse,
            GOOGLE_SEARCH,
            make_logged_response(1, {"rating": 1.0}, "2025-06-01T08:00"),
        )
    assert current_ratings(warehouse) == [("google", 4.0)]


def test_latest_ratings_ignores_superseded_malformed_rating_and_breaks_ties_across_batches(
    warehouse,
):
    # The first rating is intentionally malformed.
    for raw_rating, fetched_at in [
        ("4.0.1", "2025-05-01"),
        ("2.0", "2025-05-02"),
        ("3.0", "2025-05-02"),
        ("1.0", "2025-05-02"),
    ]:
        log(
            warehouse,
            GOOGLE_SEARCH,
            make_logged_response(1, f'{{"rating": {raw_rating}}}', fetched_at),
        )
        ratings.start_latest_ratings(warehouse).awaitTermination()
    assert current_ratings(warehouse) == [("google", 3.0)]


def test_search_details_join_ignores_malformed_rating_in_unmatched_call(warehouse):
    search = make_api_reply(
        1, "tripadvisor_search", 1, {"data": [{"location_id": "a"}]}
    )
    matched_details = make_api_reply(
        2, "tripadvisor_details", 1, {"rating": "4.5"}, location_id="a"
    )
    # The unmatched call's rating is intentionally malformed.
    land(
        warehouse,
        search,
        matched_details,
        make_api_reply(
            3, "tripadvisor_details", 2, {"rating": "4.5.1"}, location_id="b"
        ),
    )
    replies.start_search_details_pairs(warehouse).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.table("live", "search_details_pairs").read(),
        "details_call_id",
        "rating",
    ) == [(2, 4.5)]


def test_late_call_updates_its_window_incrementally(warehouse, monkeypatch):
    land(
        warehouse,
        *(
            make_api_reply(day, "google_search", 1, {}, f"2025-06-{day}T08:00")
            for day in range(10, 15)
        ),
    )
    replies.start_call_failures(warehouse).awaitTermination()

    aggregated_call_ids = []
    original_call_counts = replies._call_counts
    monkeypatch.setattr(
        replies,
        "_call_counts",
        lambda calls: aggregated_call_ids.append(
            collect_sorted_tuples(calls, "call_id")
        )
        or original_call_counts(calls),
    )
    late_call = make_api_reply(
        1, "google_search", 1, None, "2025-06-10T08:14", status_code=429
    )
    land(
        warehouse,
        late_call,
        make_api_reply(14, "google_search", 1, {}, "2025-06-14T08:00"),
    )
    replies.start_call_failures(warehouse).awaitTermination()
    assert aggregated_call_ids == [[(1,)]]
    assert collect_sorted_tuples(
        warehouse.table("live", "call_failures").read(), "calls", "throttled"
    ) == [(1, 0)] * 4 + [(2, 1)]


def test_quota_usage_reassigns_venue_when_earlier_fetch_arrives_late(warehouse):
    for call_id, day in enumerate(
        ["2025-06-10", "2025-06-03", "2025-06-07", "2025-05-31"]
    ):
        land(warehouse, make_api_reply(call_id, "google_search", 1, {}, day))
        replies.start_quota_usage(warehouse).awaitTermination()
    usage = collect_sorted_tuples(
        warehouse.table("live", "quota_usage").read(),
        "call_date",
        "new_venues",
        "remaining",
    )
    assert usage == [(date(2025, 5, 31), 1, 4999), (date(2025, 6, 3), 1, 4999)]


def test_ingest_stream_compacts_logs_without_restaging_old_rows(warehouse, monkeypatch):
    monkeypatch.setattr(Table, "compact", partialmethod(Table.compact, min_folders=3))
    staged_paths = []
    for call_id in range(4):
        land(
            warehouse,
            make_api_reply(call_id, "google_search", call_id, {"rating": call_id}),
        )
        replies.start_reply_ingest(warehouse).awaitTermination()
        (staging_table,) = build.build_staging(warehouse, "google_ratings")
        staged_paths.append(staging_table.current().paths[-1])
    assert (
        len(logs.get_or_create_log_table(warehouse, GOOGLE_SEARCH).current().paths) == 2
    )
    assert staging_table.current().paths == staged_paths
    assert collect_sorted_tuples(staging_table.read(), "google_rating") == [
        (0.0,),
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def ingest_snapshots_newest_first(warehouse, start_stream, dataset):
    def publish_snapshot(_, snapshot_date):
        path = Path(
            warehouse.root.path.removeprefix("file:"),
            "bronze",
            dataset,
            f"{snapshot_date}.parquet",
        )
        rows = [
            row
            for row in EDGE_CASE_TABLES[dataset]
            if row["snapshot_date"] == snapshot_date
        ]
        write_parquet(path, warehouse.exports[dataset].schema, rows)

    ingest_batches_with_restarts(
        warehouse,
        start_stream,
        publish_snapshot,
        sorted(
            {row["snapshot_date"] for row in EDGE_CASE_TABLES[dataset]}, reverse=True
        ),
    )


def test_late_venue_export_does_not_overwrite_newer_snapshot(warehouse, folder):
    ingest_snapshots_newest_first(warehouse, exports.start_venue_state, "venue_exports")
    assert_matches_reference_sql(
        exports.venue_state(warehouse), folder, "stream_venue_state"
    )
    null_id_rows = [
        row for row in EDGE_CASE_TABLES["venue_exports"] if row["meta_osm_id"] is None
    ]
    assert (
        warehouse.table("reports", "venues_without_id").read().count()
        == len(null_id_rows)
        > 0
    )


def test_hygiene_alerts_are_emitted_exactly_once(warehouse, folder):
    loads.import_table(warehouse, "venues", [str(folder / "venues.parquet")])
    ingest_snapshots_newest_first(
        warehouse, exports.start_hygiene_alerts, "inspection_exports"
    )
    assert_matches_reference_sql(
        warehouse.table("live", "hygiene_alerts").read(),
        folder,
        "stream_hygiene_alerts",
    )
    assert warehouse.table("live", "gridded_venues").current().number == 1


def test_running_stream_updates_output_after_each_batch(spark, warehouse):
    query = replies.start_call_failures(
        warehouse, TriggerConfig(interval="100 milliseconds")
    )
    try:
        for call_id in (1, 2):
            call_df = make_df(
                spark,
                schemas.API_REPLIES,
                [make_api_reply(call_id, "google_search", 1, {})],
            )
            warehouse.landing.publish_rows(f"call-{call_id}", call_df)
            query.processAllAvailable()
            assert (
                warehouse.table("live", "call_failures").read().first().calls == call_id
            )
    finally:
        query.stop()
