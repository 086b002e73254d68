"""Column profiling across export snapshots, to detect drift in null rates and cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField

from dinelink.functions.text import trimmed


def column_drift(exports: DataFrame) -> DataFrame:
    """Profile each column per `snapshot_date`: missing and distinct values, and values new or lost since the last.

    Nulls and blank strings count as missing; all other values are compared as is. Values are pre-aggregated per
    export, so the window partition for each value holds at most one row per export.
    """
    fields = [field for field in exports.schema if field.name != "snapshot_date"]
    unpivoted = exports.select(
        "snapshot_date",
        posexplode(array(*map(_encode_as_binary, fields))).alias("column", "value"),
    )
    counts = unpivoted.groupBy("snapshot_date", "column", "value").agg(
        count("*").alias("rows")
    )

    has_value = col("value").isNotNull()
    last_seen = lag("snapshot_date").over(
        Window.partitionBy("column", "value").orderBy("snapshot_date")
    )
    by_last_seen = counts.withColumn("seen_before", last_seen).groupBy(
        "snapshot_date", "column", "seen_before"
    )
    partial_stats = by_last_seen.agg(
        F.sum("rows").alias("rows"),
        F.sum(when(~has_value, col("rows")).otherwise(0)).alias("missing_rows"),
        count_if(has_value).alias("values"),
        F.max(when(has_value, col("rows")).otherwise(0)).alias("commonest_rows"),
    )
    profiles = partial_stats.groupBy("snapshot_date", "column").agg(
        F.sum("missing_rows").alias("missing_rows"),
        (F.sum("missing_rows") / F.sum("rows")).alias("missing_share"),
        F.sum("values").alias("distinct_values"),
        F.max("commonest_rows").alias("commonest_rows"),
        F.max(struct("seen_before", "values")).alias("most_recent"),
    )

    def get_previous(name: str) -> Column:
        return lag(name).over(Window.partitionBy("column").orderBy("snapshot_date"))

    recent = col("most_recent")
    num_retained = when(
        recent["seen_before"] == get_previous("snapshot_date"), recent["values"]
    ).otherwise(0)
    return profiles.select(
        "snapshot_date",
        lit([field.name for field in fields])[col("column")].alias("column_name"),
        *("missing_rows", "missing_share", "distinct_values", "commonest_rows"),
        when(
            get_previous("snapshot_date").isNotNull(),
            col("distinct_values") - num_retained,
        ).alias("new_values"),
        (get_previous("distinct_values") - num_retained).alias("lost_values"),
        get_previous("missing_share").alias("previous_missing_share"),
    )


def _encode_as_binary(column: StructField) -> Column:
    """Encode a column as binary such that only equal values share an encoding. Missing values become null."""
    value = col("`" + column.name.replace("`", "``") + "`")
    if isinstance(column.dataType, BinaryType):
        return value
    return when(
        trimmed(value.cast("string")) != "", value.cast("string").cast("binary")
    )
