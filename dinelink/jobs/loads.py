"""Jobs that initialize the raw layer and load the dated exports into it."""

import logging
from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dinelink import schemas
from dinelink.endpoints import ENDPOINTS
from dinelink.jobs.logs import STORED_LOG_SCHEMA, get_or_create_log_table
from dinelink.operators.merging import upsert, find_upsert_conflicts
from dinelink.sources.files import Folder
from dinelink.sources.sinks import append_new
from dinelink.sources.table import CommitMetadata, Table
from dinelink.sources.warehouse import MODEL_LAYERS, Warehouse

logger = logging.getLogger(__name__)

RAW_TABLES = {
    "inspections": schemas.INSPECTIONS,
    "venues": schemas.VENUES,
    **{endpoint.log: STORED_LOG_SCHEMA for endpoint in ENDPOINTS},
}


class MergeOutcome(Enum):
    APPLIED = "applied"
    REFUSED = "refused"


def create_warehouse(warehouse: Warehouse) -> None:
    """Create any missing layers and response logs.

    The mart depends on the logs, and the jobs that populate the logs depend on the mart. Creating empty logs breaks
    this circular dependency.
    """
    for layer in MODEL_LAYERS:
        warehouse.folder(layer).create_if_missing()
    warehouse.create_landing()
    for endpoint in ENDPOINTS:
        get_or_create_log_table(warehouse, endpoint)


def import_table(warehouse: Warehouse, name: str, paths: Sequence[str]) -> None:
    """Create a raw table from existing Parquet files, which are schema-validated, read in place and never modified."""
    table = warehouse.table("raw", name)
    if table.exists():
        raise FileExistsError(f"there is a table at {table.path} already")
    if paths:
        schemas.validate_schema(
            warehouse.spark.read.parquet(*paths), schemas.SCHEMAS_BY_TABLE[name]
        )
    table.create_if_missing(
        RAW_TABLES[name], [Folder(warehouse.spark, path).path for path in paths]
    )


def load_inspections(warehouse: Warehouse, day: date | None = None) -> None:
    """Overwrite the raw inspections with the export for `day` (default: latest), unless it is already loaded."""
    day = day or warehouse.inspection_exports.latest_date()
    export = warehouse.inspection_exports.read(day)
    table = warehouse.table("raw", "inspections")
    if table.current().notes.get("export") != day.isoformat():
        table.replace(
            export.select(*schemas.INSPECTIONS.names), {"export": day.isoformat()}
        )
        logger.info("loaded the inspection export of %s", day)


def merge_venues(warehouse: Warehouse, day: date | None = None) -> MergeOutcome:
    """Upsert the venue export for `day` (default: latest) into the raw venues. Rows are never deleted.

    An export with duplicate rows for an existing id is rejected entirely, and those ids are written to
    `reports/refused_merges`. The outcome is committed with the table so that no export is merged twice, which would
    duplicate its rows with a null id.
    """
    day = day or warehouse.venue_exports.latest_date()
    export = warehouse.venue_exports.read(day)
    table = warehouse.table("raw", "venues")
    table.create_if_missing(export.select(*schemas.VENUES.names).schema)
    version = table.current()
    outcomes = version.notes.get("exports", {})
    if day.isoformat() in outcomes:
        return MergeOutcome(outcomes[day.isoformat()])

    def build_commit_metadata(outcome: MergeOutcome) -> CommitMetadata:
        return {"exports": outcomes | {day.isoformat(): outcome.value}}

    merged = upsert_or_report_conflicts(
        table.read(version),
        warehouse,
        day,
        warehouse.table("reports", "refused_merges"),
    )
    if merged is None:
        table.annotate(build_commit_metadata(MergeOutcome.REFUSED), base=version)
        return MergeOutcome.REFUSED
    table.replace(merged, build_commit_metadata(MergeOutcome.APPLIED), base=version)
    logger.info("merged the venue export of %s", day)
    return MergeOutcome.APPLIED


def upsert_or_report_conflicts(
    venues: DataFrame, warehouse: Warehouse, day: date, report_table: Table
) -> DataFrame | None:
    """Return `venues` with the export for `day` upserted.

    If the export has duplicate rows for existing ids, append those ids to `report_table` and return None.
    """
    export = warehouse.venue_exports.read(day)
    conflicts = find_upsert_conflicts(venues, export, "meta_osm_id")
    if conflicts.isEmpty():
        return upsert(venues, export, "meta_osm_id")
    append_new(
        report_table,
        conflicts.withColumn("snapshot_date", lit(day)),
        ["snapshot_date", "meta_osm_id"],
    )
    logger.warning(
        "refused the venue export of %s: it repeats stored ids, see %s",
        day,
        report_table.path,
    )
    return None


def catch_up_venues(warehouse: Warehouse) -> dict[date, MergeOutcome]:
    """Merge all venue exports newer than the last processed one, oldest first, continuing past rejected exports."""
    table = warehouse.table("raw", "venues")
    table.create_if_missing(schemas.VENUES)
    last_processed_day = max(
        map(date.fromisoformat, table.current().notes.get("exports", {})),
        default=date.min,
    )
    return {
        day: merge_venues(warehouse, day)
        for day in warehouse.venue_exports.dates()
        if day > last_processed_day
    }
