"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def interval_since_epoch(moment: Column) -> Column:
    """Return the interval from the Unix epoch to `moment`."""
    return moment - lit("1970-01-01").cast("timestamp_ntz")


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `moment`. Indexes are non-decreasing over time."""
    return floor(interval_since_epoch(moment).cast("long") / bucket_seconds)
