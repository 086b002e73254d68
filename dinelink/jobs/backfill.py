"""Backfill a point-in-time mart snapshot for each export date, since regular builds overwrite the mart.

Exports are replayed on top of the initial raw imports, into separate tables under `history/`.
The current raw tables and mart are not modified.
"""

import logging
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, getbit, lit

from dinelink import schemas
from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_DETAILS
from dinelink.jobs.build import JobIssues, matches_of
from dinelink.jobs.loads import upsert_or_report_conflicts
from dinelink.jobs.logs import get_or_create_log_table
from dinelink.plans import staging
from dinelink.plans.mart import restaurant_mart
from dinelink.plans.matching import match_restaurants_by_edition
from dinelink.sources.scratch import materialize_all, materialized
from dinelink.sources.table import Table, Version
from dinelink.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Consecutive exports share most rows, so dates are matched in batches. An interruption loses at most one batch.
DATES_PER_BATCH = 16


def backfill_mart(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    again: bool = False,
) -> JobIssues:
    """Write a mart snapshot for each export date from `first` to `last`, and report rejected venue exports.

    Each snapshot is a separate table. Snapshots already built from the same exports are skipped unless `again` is
    set, so a restart resumes from the first pending date.
    """
    inspection_dates, venue_dates = (
        [day for day in exports.dates() if day <= last]
        for exports in (warehouse.inspection_exports, warehouse.venue_exports)
    )
    venues_by_date, rejected_dates = _replay_venues(warehouse, venue_dates)

    @cache
    def get_staged_inspections(day: date | None) -> DataFrame:
        raw_df = (
            warehouse.inspection_exports.read(day)
            if day
            else _read_initial_import(warehouse, "inspections")
        )
        return staging.stage_inspections(raw_df)

    @cache
    def get_staged_venues(day: date | None) -> DataFrame:
        return staging.stage_venues(venues_by_date[day])

    @cache
    def get_staged_ratings() -> list[DataFrame]:
        google_df, tripadvisor_df = (
            get_or_create_log_table(warehouse, endpoint).read()
            for endpoint in (GOOGLE_SEARCH, TRIPADVISOR_DETAILS)
        )
        return materialize_all(
            staging.stage_google_ratings(_filter_through_date(google_df, last)),
            staging.stage_tripadvisor_ratings(
                _filter_through_date(tripadvisor_df, last)
            ),
        )

    pending_snapshots = []
    for day in sorted(day for day in {*inspection_dates, *venue_dates} if day >= first):
        inspection_date = max((d for d in inspection_dates if d <= day), default=None)
        merged_dates = [d for d in venue_dates if d <= day and d not in rejected_dates]
        export_dates = list(map(str, [inspection_date, *merged_dates]))
        if (
            again
            or get_mart_snapshot(warehouse, day).current().notes.get("exports")
            != export_dates
        ):
            pending_snapshots.append(
                (day, export_dates, inspection_date, max(merged_dates, default=None))
            )

    for start in range(0, len(pending_snapshots), DATES_PER_BATCH):
        batch = pending_snapshots[start : start + DATES_PER_BATCH]
        snapshot_inputs = [
            (get_staged_inspections(inspection_date), get_staged_venues(venue_date))
            for _, _, inspection_date, venue_date in batch
        ]
        matches_df = materialized(match_restaurants_by_edition(snapshot_inputs))
        for snapshot_index, (day, export_dates, _, _) in enumerate(batch):
            as_of_ratings = [
                _filter_through_date(ratings_df, day)
                for ratings_df in get_staged_ratings()
            ]
            mart_df = restaurant_mart(
                matches_df.filter(getbit("editions", lit(snapshot_index)) == 1).drop(
                    "editions"
                ),
                *as_of_ratings,
            )
            get_mart_snapshot(warehouse, day).replace(
                mart_df.select(lit(day).alias("run_date"), "*"),
                {"exports": export_dates},
            )
            logger.info("stored the mart of %s", day)
    return JobIssues(
        [f"the venue export of {day} was refused" for day in rejected_dates]
    )


def get_mart_snapshot(warehouse: Warehouse, day: date | str) -> Table:
    return Table(warehouse.spark, warehouse.root.path_of(f"history/marts/{day}"))


def read_mart_history(warehouse: Warehouse) -> DataFrame:
    """Read all mart snapshots, with `run_date` identifying each row's snapshot."""
    versions = [
        get_mart_snapshot(warehouse, day).current()
        for day in warehouse.root.names("history/marts/*")
    ]
    if paths := [path for version in versions for path in version.paths]:
        return warehouse.spark.read.parquet(*paths)
    inspections_df, venues_df, log_df = (
        warehouse.spark.createDataFrame([], schema).limit(0)
        for schema in (schemas.INSPECTIONS, schemas.VENUES, schemas.RESPONSE_LOG)
    )
    empty_matches_df = matches_of(
        staging.stage_inspections(inspections_df), staging.stage_venues(venues_df)
    )
    empty_mart_df = restaurant_mart(
        empty_matches_df,
        staging.stage_google_ratings(log_df),
        staging.stage_tripadvisor_ratings(log_df),
    )
    return empty_mart_df.select(lit(None).cast("date").alias("run_date"), "*")


def _replay_venues(
    warehouse: Warehouse, days: list[date]
) -> tuple[dict[date | None, DataFrame], list[date]]:
    """Return venue snapshots keyed by applied export date (None for the initial state), and rejected export dates."""
    venues_by_date, rejected_dates = {
        None: (venues_df := _read_initial_import(warehouse, "venues"))
    }, []
    for count, day in enumerate(days, start=1):
        table = Table(
            warehouse.spark, warehouse.root.path_of(f"history/replayed_venues/{day}")
        )
        export_dates = list(map(str, days[:count]))
        if table.current().notes.get("exports") != export_dates:
            merged_df = upsert_or_report_conflicts(
                venues_df, warehouse, day, warehouse.table("reports", "refused_replays")
            )
            table.replace(
                venues_df.limit(0) if merged_df is None else merged_df,
                {"exports": export_dates, "refused": merged_df is None},
            )
        if table.current().notes["refused"]:
            rejected_dates.append(day)
        else:
            venues_df = venues_by_date[day] = table.read()
    return venues_by_date, rejected_dates


def _read_initial_import(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table's initial state, before any export was loaded into it."""
    table = warehouse.table("raw", name)
    if table.exists() and not table.version(1).notes:
        return table.read(table.version(1))
    return table.read(Version(schema=schemas.SCHEMAS_BY_TABLE[name].jsonValue()))


def _filter_through_date(df: DataFrame, day: date) -> DataFrame:
    return df.filter(col("created_at").cast("date") <= day)
