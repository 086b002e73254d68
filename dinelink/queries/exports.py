"""Queries that profile the dated exports and compare them with each other and with the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dinelink.jobs.history import archive_inspections
from dinelink.operators.frames import union_by_name
from dinelink.plans import drift, exports
from dinelink.plans.quality import MIN_INSPECTION_ROWS, MIN_VENUE_ROWS
from dinelink.queries.inputs import Inputs


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exports in the bronze folders with their sizes, flagging the latest and any that are too small."""
    warehouse = Inputs(spark, data_dir).warehouse("inspection_exports", "venue_exports")
    inspections, venues = (
        exports.export_catalog(warehouse.exports[dataset].read_all(), dataset, min_rows)
        for dataset, min_rows in (
            ("inspection_exports", MIN_INSPECTION_ROWS),
            ("venue_exports", MIN_VENUE_ROWS),
        )
    )
    return inspections.union(venues)


def export_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export's columns against the previous export to detect drops in completeness or cardinality."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        drift.column_drift(inputs.raw(dataset)).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset in ("inspection_exports", "venue_exports")
    )


def inspection_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection rows added or removed by each daily export."""
    return exports.inspection_export_changes(
        Inputs(spark, data_dir).raw("inspection_exports")
    )


def inspection_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive of every exported inspection row, with first and last seen dates and an export count."""
    return archive_inspections(
        Inputs(spark, data_dir).warehouse("inspection_exports")
    ).read()


def venue_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in a venue export that would block its merge or insert duplicate rows."""
    inputs = Inputs(spark, data_dir)
    return exports.venue_merge_conflicts(
        inputs.raw("venues"), inputs.raw("venue_exports")
    )


def venue_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the weekly merge: new, changed and missing venues, and the columns that changed."""
    inputs = Inputs(spark, data_dir)
    return exports.venue_export_changes(
        inputs.raw("venues"), exports.get_latest_export(inputs.raw("venue_exports"))
    )


def venue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of each venue's name, type, SIRET and location, which the merge overwrites."""
    inputs = Inputs(spark, data_dir)
    return inputs.stored(
        "history", "venues", exports.venue_version_history(inputs.raw("venue_exports"))
    )


def vanished_matched_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants that remain in the mart but are no longer in OSM."""
    inputs = Inputs(spark, data_dir)
    matches = inputs.matches("meta_osm_id", "date_inspection")
    return exports.vanished_matched_venues(matches, inputs.raw("venue_exports"))
