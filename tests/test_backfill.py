"""Tests for backfilling daily mart snapshots from retained exports."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from dinelink import schemas
from dinelink.jobs import backfill, loads
from dinelink.plans import matching, staging
from dinelink.queries import jobs, sql
from dinelink.queries.inputs import MART_INPUTS, Inputs
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.rows import (
    OTHER_SIRET,
    SIRET,
    make_logged_response,
    make_df,
    make_inspection,
    make_venue,
    write_tables,
)
from tests.support.stops import run_with_crash_after_each_table

FIRST, SECOND, THIRD = (date(2025, 6, day) for day in (2, 9, 16))


@pytest.fixture
def stocked(spark, tmp_path):
    tables = {
        "inspections": [make_inspection(grade=1)],
        "inspection_exports": [make_inspection(grade=3, snapshot_date=THIRD)],
        "venues": [make_venue(1)],
        "venue_exports": [
            make_venue(1, "Chez Maria", snapshot_date=FIRST),
            *[make_venue(1, "Twice", snapshot_date=SECOND)] * 2,
        ],
        "google_responses": [
            make_logged_response(1, {"rating": 4}, "2025-06-09T23:59:59"),
            make_logged_response(1, {"rating": 2}, "2025-06-10"),
        ],
    }
    return Inputs(spark, write_tables(tmp_path, tables)).warehouse(
        *MART_INPUTS, "inspection_exports", "venue_exports"
    )


def get_mart_versions(warehouse):
    return [
        backfill.get_mart_snapshot(warehouse, day).current().number
        for day in (FIRST, SECOND, THIRD)
    ]


def test_snapshots_are_point_in_time_correct_after_crashes(stocked):
    loads.load_inspections(stocked)
    versions_before = {key: table.current() for key, table in stocked.tables().items()}
    run_with_crash_after_each_table(lambda: backfill.backfill_mart(stocked))

    columns = ("run_date", "osm_name", "app_code_synthese_eval_sanit", "google_rating")
    assert collect_sorted_tuples(backfill.read_mart_history(stocked), *columns) == [
        (FIRST, "Chez Maria", 1, None),
        (SECOND, "Chez Maria", 1, 4.0),
        (THIRD, "Chez Maria", 3, 2.0),
        (THIRD, "Chez Maria", 3, 4.0),
    ]
    assert backfill.backfill_mart(stocked).problems == [
        "the venue export of 2025-06-09 was refused"
    ]
    assert get_mart_versions(stocked) == [1, 1, 1]
    assert {
        key: stocked.table(*key).current() for key in versions_before
    } == versions_before


def test_single_date_can_be_backfilled_and_overwritten(stocked):
    for _ in range(2):
        backfill.backfill_mart(stocked, SECOND, SECOND, again=True)
    assert get_mart_versions(stocked) == [0, 2, 0]
    assert collect_sorted_tuples(
        backfill.read_mart_history(stocked), "run_date", "osm_name"
    ) == [(SECOND, "Chez Maria")]


@pytest.mark.parametrize("dates_per_batch, joins", [(3, 1), (2, 2)])
def test_runs_one_distance_join_per_batch(stocked, monkeypatch, dates_per_batch, joins):
    monkeypatch.setattr(backfill, "DATES_PER_BATCH", dates_per_batch)
    with patch.object(matching, "GridJoin", wraps=matching.GridJoin) as grid_join:
        backfill.backfill_mart(stocked)
    assert grid_join.call_count == joins
    grades = collect_sorted_tuples(
        backfill.read_mart_history(stocked), "run_date", "app_code_synthese_eval_sanit"
    )
    assert grades == [(FIRST, 1), (SECOND, 1), (THIRD, 3), (THIRD, 3)]


@pytest.mark.parametrize("hot", [False, True])
def test_editions_share_a_match_only_for_identical_rows(spark, request, hot):
    if hot:
        request.getfixturevalue("tiny_slices")
    owner_row = make_inspection("SARL DUPONT", grade=1)
    former_owner_row = make_inspection("SARL DUPONT", grade=2, siret=OTHER_SIRET)
    newer_row = make_inspection("SARL DUPONT", "2025-03-01", 3)
    venue = make_venue(1, siret=SIRET)
    nearby_inspections = [
        make_inspection(f"STALL {number}", siret=None) for number in range(12)
    ]
    editions = [
        ([owner_row, former_owner_row], [venue]),
        ([former_owner_row], [venue]),
        ([owner_row, owner_row, former_owner_row], [venue]),
        ([owner_row, former_owner_row], [venue, venue]),
        ([owner_row, former_owner_row, newer_row], [venue]),
        ([owner_row], []),
    ]
    staged_editions = [
        (
            staging.stage_inspections(
                make_df(spark, schemas.INSPECTIONS, inspections + nearby_inspections)
            ),
            staging.stage_venues(make_df(spark, schemas.VENUES, venues)),
        )
        for inspections, venues in editions
    ]
    matches = collect_sorted_tuples(
        matching.match_restaurants_by_edition(staged_editions),
        "editions",
        "nb_inspections",
        "app_code_synthese_eval_sanit",
    )
    assert matches == [(0b00101, 2, 1), (0b01000, 4, 1), (0b10000, 3, 3)]


def test_history_is_empty_without_exports(spark, tmp_path):
    history = jobs.mart_history_backfill(spark, write_tables(tmp_path, {}))
    assert history.columns[0] == "run_date" and history.isEmpty()


def test_history_matches_daily_replay_of_reference_sql(spark, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    data_dir = write_tables(tmp_path, tables)
    history = jobs.mart_history_backfill(spark, data_dir)
    connection = connect_duckdb(Path(data_dir))
    source_tables = {
        name: connection.sql(f"FROM {name}").to_arrow_table() for name in tables
    }

    def replace_view(name, statement):
        connection.register("given", source_tables[name])
        result = connection.sql(statement).to_arrow_table()
        connection.register(name, result)
        return result.num_rows

    for day in sorted(
        {
            row["snapshot_date"]
            for row in tables["inspection_exports"] + tables["venue_exports"]
        }
    ):
        if replace_view(
            "inspection_exports", f"FROM given WHERE snapshot_date = '{day}'"
        ):
            replace_view("inspections", sql.statement("inspection_export_load"))
        if replace_view("venue_exports", f"FROM given WHERE snapshot_date = '{day}'"):
            replace_view("venues", sql.statement("venue_export_merge"))
        for log_table in ("google_responses", "tripadvisor_details"):
            replace_view(log_table, f"FROM given WHERE created_at::DATE <= '{day}'")
        expected = connection.sql(
            sql.statement("restaurant_mart_build")
        ).to_arrow_table()
        assert_same_rows(
            history.filter(col("run_date") == day).drop("run_date").toArrow(), expected
        )
