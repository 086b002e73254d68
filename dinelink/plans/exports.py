"""Compare export snapshots with each other and with the stored tables, using null-safe equality on raw values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from dinelink import schemas
from dinelink.functions.numbers import long_or_null
from dinelink.operators.ranking import Desc, first_per_key
from dinelink.operators.salting import lookup_join
from dinelink.sources.scratch import materialized

_VERSIONED_COLUMNS = ("name", "type", "siret", "meta_geo_point")


def export_catalog(exports: DataFrame, dataset: str, min_rows: int) -> DataFrame:
    """Summarize each export of a dataset: row counts, growth, and whether it is the latest and meets `min_rows`.

    The unpartitioned window runs over aggregated totals, which have at most one row per day.
    """
    date_window = Window.orderBy("snapshot_date")
    return (
        exports.groupBy(*exports.columns)
        .agg(count("*").alias("_copies"))
        .groupBy("snapshot_date")
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .select(
            lit(dataset).alias("dataset"),
            "*",
            (col("row_count") - lag("row_count").over(date_window)).alias("row_change"),
            lead("snapshot_date").over(date_window).isNull().alias("is_latest"),
            (col("row_count") >= min_rows).alias("enough_rows"),
        )
    )


def inspection_export_changes(exports: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between consecutive exports.

    Inspections have no primary key. Each row counts as 'after' for its own date and as 'before' for the next, so a
    single aggregation compares all consecutive exports.
    """
    after_date = when(col("export_number") > 1, col("snapshot_date"))
    comparison_dates = posexplode(array("next_date", after_date)).alias(
        "side", "snapshot_date"
    )
    return (
        _with_export_calendar(exports, exports)
        .select(comparison_dates, *schemas.INSPECTIONS.names)
        .filter(col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", *schemas.INSPECTIONS.names)
        .agg(
            count_if(col("side") == 0).alias("copies_before"),
            F.sum("side").alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def merge_into_archive(
    archive: DataFrame, export: DataFrame, day: date, latest_day: date
) -> DataFrame:
    """Merge the export for `day` into the archive of all exported inspections. Each export must be merged only once."""
    columns = schemas.INSPECTIONS.names
    tracking_cols = {
        "first_seen": lit(day),
        "last_seen": lit(day),
        "exports_seen": lit(0),
        "is_new": lit(1),
    }
    existing = archive.drop("in_latest").withColumn("is_new", lit(0))
    combined = export.select(*columns).withColumns(tracking_cols).unionByName(existing)
    return combined.groupBy(*columns).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (F.sum("exports_seen") + F.max("is_new")).alias("exports_seen"),
        (F.max("last_seen") == latest_day).alias("in_latest"),
    )


def venue_merge_conflicts(venues: DataFrame, exports: DataFrame) -> DataFrame:
    """Find duplicate venue IDs within each export. Those already in the stored table would block the merge.

    Duplicates are detected on the key columns alone, and full rows are compared only for those keys.
    """
    keys = ["snapshot_date", "meta_osm_id"]
    counts = (
        exports.select(*keys)
        .dropna()
        .groupBy(*keys)
        .agg(count("*").alias("export_rows"))
    )
    duplicate_keys = materialized(counts.filter(col("export_rows") > 1))
    stored_counts = venues.groupBy("meta_osm_id").agg(count("*").alias("stored_rows"))
    return (
        lookup_join(exports.select(*schemas.VENUE_EXPORTS.names), duplicate_keys, keys)
        .distinct()
        .groupBy(*keys, "export_rows")
        .agg(count("*").alias("distinct_rows"))
        .join(stored_counts, "meta_osm_id", "left")
        .select(
            *keys,
            "export_rows",
            "distinct_rows",
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
        )
        .withColumn("blocks_merge", col("stored_rows") > 0)
    )


def venue_export_changes(venues: DataFrame, export: DataFrame) -> DataFrame:
    """Diff an export against stored venues by ID: 'new', 'vanished', 'repeated' or 'changed' (listing the columns)."""
    value_cols = sorted(set(schemas.VENUES.names) - {"meta_osm_id"})

    def aggregate_by_id(df: DataFrame, side: str) -> DataFrame:
        grouped = df.filter(col("meta_osm_id").isNotNull()).groupBy("meta_osm_id")
        return grouped.agg(
            count("*").alias(f"{side}_rows"), any_value(struct(*value_cols)).alias(side)
        )

    change_type = (
        when(col("stored_rows").isNull(), "new")
        .when(col("exported_rows").isNull(), "vanished")
        .when(greatest("stored_rows", "exported_rows") > 1, "repeated")
        .when(col("stored") != col("exported"), "changed")
    )
    diff_exprs = [
        when(~col(f"stored.{name}").eqNullSafe(col(f"exported.{name}")), name)
        for name in value_cols
    ]
    changed_columns = when(
        col("change_type") == "changed", array_compact(array(*diff_exprs))
    )
    return (
        aggregate_by_id(venues, "stored")
        .join(aggregate_by_id(export, "exported"), "meta_osm_id", "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .select(
            "meta_osm_id",
            "change_type",
            changed_columns.otherwise(array()).alias("changed_columns"),
        )
    )


def venue_version_history(exports: DataFrame) -> DataFrame:
    """Build SCD Type 2 venue history: one row per run of consecutive exports with the same name, type, SIRET and point.

    `valid_to` is exclusive, and null for versions present in the latest export. Rows are deduplicated first, so each
    venue's window partition holds at most one row per export.
    """
    keys = ["meta_osm_id", "snapshot_date"]
    snapshots = exports.filter(col("meta_osm_id").isNotNull()).select(
        *keys, "meta_last_update", *_VERSIONED_COLUMNS
    )
    window = Window.partitionBy("meta_osm_id").orderBy("snapshot_date")
    values = struct(*_VERSIONED_COLUMNS)
    same_version = (lag(values).over(window) == values) & (
        lag("next_date").over(window) == col("snapshot_date")
    )
    return (
        _with_export_calendar(
            first_per_key(snapshots, keys, [Desc("meta_last_update")]), exports
        )
        .withColumn("starts_run", ~same_version.eqNullSafe(True))
        .withColumn("version_number", count_if("starts_run").over(window).cast("int"))
        .groupBy("meta_osm_id", "version_number", *_VERSIONED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )


def vanished_matched_venues(matches: DataFrame, exports: DataFrame) -> DataFrame:
    """Return matched venues missing from the latest export. They remain in the mart because merges never delete."""
    last_seen_dates = exports.groupBy(
        long_or_null("meta_osm_id").alias("meta_osm_id")
    ).agg(F.max("snapshot_date").alias("last_seen"))
    return (
        matches.filter(col("meta_osm_id").isNotNull())
        .groupBy("meta_osm_id")
        .agg(
            count("*").alias("matches"),
            F.max("date_inspection").alias("last_inspection"),
        )
        .join(last_seen_dates, "meta_osm_id", "left")
        .filter(
            col("last_seen").isNull()
            | (col("last_seen") < _get_latest_snapshot_date(exports))
        )
    )


def get_latest_export(exports: DataFrame) -> DataFrame:
    """Return the rows with the latest `snapshot_date`."""
    return exports.filter(col("snapshot_date") == _get_latest_snapshot_date(exports))


def _get_latest_snapshot_date(exports: DataFrame) -> Column:
    """Return the latest snapshot date as a literal to allow predicate pushdown."""
    return lit(exports.agg(F.max("snapshot_date")).first()[0]).cast("date")


def _with_export_calendar(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Add each snapshot's sequence number (`export_number`) and the following snapshot's date (`next_date`), if any.

    The calendar has at most one row per day, so it is sorted in a single partition and broadcast.
    """
    window = Window.orderBy("snapshot_date")
    calendar_cols = {
        "export_number": row_number().over(window),
        "next_date": lead("snapshot_date").over(window),
    }
    return df.join(
        broadcast(
            exports.select("snapshot_date").distinct().withColumns(calendar_cols)
        ),
        "snapshot_date",
    )
