"""Streaming jobs that consume the dated exports in the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dinelink import schemas
from dinelink.functions.hygiene import GRADE_COLUMN, is_poor_grade
from dinelink.jobs.build import refresh_table
from dinelink.operators.distance_join import join_cell, filter_nearby_rows
from dinelink.operators.ranking import Desc
from dinelink.plans.matching import (
    INSPECTION_COLUMN_MAPPING,
    MART_RULE,
    PAIRED_VENUE_COLUMNS,
    accepted_pairs,
    restaurant_inspections,
    restaurant_venues,
)
from dinelink.plans.staging import stage_inspections, stage_venues
from dinelink.sources.sinks import KeyedTable, append_new
from dinelink.sources.warehouse import Warehouse
from dinelink.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream


def start_venue_state(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts the latest record per venue into the table read by `venue_state`.

    Exports may arrive out of order. Rows with a null ID are quarantined in `reports/venues_without_id`.
    """
    exports_df = warehouse.venue_exports.read_stream(**pace.source_options())
    state_table = _get_venues_table(warehouse)
    quarantine_table = warehouse.table("reports", "venues_without_id")
    state_table.table.create_if_missing(exports_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(batch_df.filter(col("meta_osm_id").isNotNull()))
        if quarantine_table.current().notes.get("batch_id") != batch_id:
            quarantine_table.append(
                batch_df.filter(col("meta_osm_id").isNull()), {"batch_id": batch_id}
            )

    return start_stream(
        warehouse,
        "venue_state",
        exports_df,
        upsert_batch,
        pace,
        growing=[quarantine_table],
        cache=False,
    )


def venue_state(warehouse: Warehouse) -> DataFrame:
    """Return the record for each raw venue ID from the latest export that contains it."""
    return _get_venues_table(warehouse).read()


def start_hygiene_alerts(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends new poor-grade inspections of matched restaurants to `live/hygiene_alerts`.

    Each micro-batch is matched against the raw venues as of processing time. Venues are staged and assigned grid
    cells once per table version, and each micro-batch uses only the cells near its inspections.
    """
    alerts_table = warehouse.table("live", "hygiene_alerts")
    alerts_table.create_if_missing(schemas.HYGIENE_ALERTS)
    exports_df = warehouse.inspection_exports.read_stream(**pace.source_options())

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        gridded_table = refresh_table(
            warehouse.table("live", "gridded_venues"),
            [warehouse.table("raw", "venues")],
            _with_grid_cells,
        )
        nearby_venues_df = filter_nearby_rows(
            gridded_table.read(), "cell", batch_df, "geores", MART_RULE.radius_m
        )
        pairs_df = accepted_pairs(batch_df, nearby_venues_df)
        alerts_df = pairs_df.filter(col("meta_osm_id").isNotNull()).select(
            "meta_osm_id",
            col("alimconfiance_siret").alias("siret"),
            "date_inspection",
            col(GRADE_COLUMN).alias("grade"),
        )
        append_new(alerts_table, alerts_df, alerts_df.columns)

    poor_inspections_df = restaurant_inspections(
        stage_inspections(exports_df.filter(is_poor_grade(col(GRADE_COLUMN)))),
        keep_repeats=True,
    )
    projected_df = poor_inspections_df.select(
        *INSPECTION_COLUMN_MAPPING, "date_inspection", GRADE_COLUMN
    )
    return start_stream(
        warehouse,
        "hygiene_alerts",
        projected_df,
        append_alerts,
        pace,
        growing=[alerts_table],
    )


def _with_grid_cells(raw_venues: DataFrame) -> DataFrame:
    venues_df = restaurant_venues(stage_venues(raw_venues)).select(
        *PAIRED_VENUE_COLUMNS
    )
    gridded_df = venues_df.withColumn(
        "cell", join_cell(col("meta_geo_point"), MART_RULE.radius_m)
    )
    return gridded_df.dropna(subset=["meta_osm_id", "meta_geo_point"])


def _get_venues_table(warehouse: Warehouse) -> KeyedTable:
    table = warehouse.table("live", "venue_updates")
    return KeyedTable(
        table, ["meta_osm_id"], [Desc("snapshot_date"), Desc("meta_last_update")]
    )
