"""As-of join: match each row to the latest event with the same key at or before the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dinelink.functions.times import time_bucket
from dinelink.operators.frames import union_by_name
from dinelink.operators.ranking import Desc, SortOrder, build_sort_struct
from dinelink.sources.scratch import materialized


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time: str,
    event_time: str,
    tie_break: SortOrder = (),
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add the non-key columns of each row's latest event, or nulls if unmatched. Both time columns are TIMESTAMP_NTZ.

    To avoid a range join, rows and events are unioned into one timeline per key and the latest event is
    forward-filled. The timeline is split into time buckets that are processed in parallel, each seeded with the
    latest event from earlier buckets. For a hot key, a task therefore holds only one bucket, or one row per bucket.
    """
    value_cols = [name for name in events.columns if name not in on]
    latest_first = build_sort_struct(events, value_cols, [Desc(event_time), *tie_break])
    grouped_events = events.dropna(subset=[*on, event_time]).groupBy(
        *on, col(event_time).alias("_time")
    )
    left_rows = df.select(
        *on, col(row_time).alias("_time"), struct(*df.columns).alias("_row")
    )
    timeline = union_by_name(
        [grouped_events.agg(F.min(latest_first).alias("_event")), left_rows]
    )
    timeline = materialized(
        timeline.withColumn("_bucket", time_bucket(col("_time"), bucket_seconds))
    )

    prior_buckets_window = (
        Window.partitionBy(*on)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        timeline.groupBy(*on, "_bucket")
        .agg(F.min("_event").alias("_event"))
        .withColumn("_event", F.min("_event").over(prior_buckets_window))
        .filter(col("_event").isNotNull())
    )
    # Seed events have a null timestamp, so they sort first. Events sort before rows with the same timestamp.
    fill_window = Window.partitionBy(*on, "_bucket").orderBy(
        "_time", col("_event").isNull()
    )
    return (
        union_by_name([timeline, seed_events])
        .withColumn(
            "_latest",
            F.min("_event").over(fill_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(col("_event").isNull())
        .select("_row.*", *(f"_latest.{name}" for name in value_cols))
    )
