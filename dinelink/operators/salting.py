"""Salted equi-joins that distribute hot keys across many tasks.

Spark's adaptive skew handling misses the right side of an outer join, a side that was just aggregated on the join
key, and keys that are small in bytes but produce many output rows. These joins count the keys first and detect
skew from each key's output row count, regardless of input size or layout.

The rows of a hot key are split into salt buckets (slices) on each side where it is hot. Every row gets one salt
for its own side and is replicated across all salts of the other sides, so each combination of rows is joined
exactly once. The remaining (cold) keys use a regular join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from dinelink.operators.frames import union_by_name
from dinelink.session import get_shuffle_partitions
from dinelink.sources.scratch import materialized
from dinelink.sources.sizes import will_be_broadcast

# Session config for the approximate number of output rows per salt bucket.
ROWS_PER_SLICE_CONF = "spark.dinelink.salting.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 50_000

# Maximum number of hot keys to broadcast, highest row count first. The rest are identified with a shuffle join,
# which they can't skew because each accounts for less than 1 / BROADCAST_HOT_KEYS of the rows.
BROADCAST_HOT_KEYS = 50_000

# Salt buckets are hashed to tasks. This many per task balances the load; more would only increase replication.
_SLICES_PER_TASK = 8


def salted_join(
    left: DataFrame, *others: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left` with each of `others` ('inner' or 'left'), salting keys that are hot on any side."""
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    return HotKeyStats([left, *others], on).join(how)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` with a lookup `table` of any size that has only a few rows per key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. If `df` is expensive to compute twice, pass a cheaper
    DataFrame with a similar key distribution as `key_source`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if will_be_broadcast(table):
        return df.join(table, list(on), how)
    return HotKeyStats([df if key_source is None else key_source], on).look_up(
        df, table, how
    )


def join_groups(
    df: DataFrame, groups: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Perform an inner `lookup_join` using the row counts in the `size` column of `groups` instead of counting `df`."""
    return HotKeyStats([groups], on, col(size)).look_up(df, groups, "inner")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Add group aggregates for non-null keys to each row, like a window but without shuffling a group to one task."""
    group_totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return lookup_join(df, group_totals, keys, "left")


class HotKeyStats:
    """Hot key statistics for the sides of a join. Instantiation triggers a Spark job that reads only the keys.

    Each row counts as `weight` rows (one by default).
    """

    def __init__(
        self, sides: Sequence[DataFrame], on: Sequence[str], weight: Column | int = 1
    ):
        self._sides, self._on = sides, list(on)
        self._tasks = get_shuffle_partitions(sides[0])
        self._slice_columns = [f"_slice_{side_idx}" for side_idx in range(len(sides))]
        self._sliced_key = [*on, *self._slice_columns]

        hot_keys = self._hot_keys(lit(weight))
        top_keys = (
            hot_keys.orderBy(desc("rows"), "_key_hash")
            .limit(BROADCAST_HOT_KEYS)
            .drop("rows")
            .toArrow()
        )
        self.has_hot_keys = top_keys.num_rows > 0
        self._most_slices = [
            max(salt_counts) for salt_counts in zip(*top_keys["_slices"].to_pylist())
        ]
        self._lists = (
            [broadcast(sides[0].sparkSession.createDataFrame(top_keys))]
            if self.has_hot_keys
            else []
        )
        if top_keys.num_rows == BROADCAST_HOT_KEYS:
            self._lists.append(materialized(hot_keys.drop("rows")))
            max_salt_counts = [
                F.max(col("_slices")[side_idx]) for side_idx in range(len(sides))
            ]
            self._most_slices = list(self._lists[-1].agg(*max_salt_counts).first())

    def join(self, how: str = "inner") -> DataFrame:
        """Join the first side with each of the others.

        A small input can produce many output rows, so the task count is fixed rather than left to adaptive execution.
        """
        return reduce(DataFrame.union, self.join_parts(how))

    def join_parts(self, how: str = "inner") -> list[DataFrame]:
        """Return the `join` result in parts: cold keys, whose output fits one salt bucket, then any hot keys."""
        if not self.has_hot_keys:
            return [self._join_cold(self._sides, how)]
        cold_sides, (hot_df, *right_dfs) = zip(
            *(self.split(df, side_idx) for side_idx, df in enumerate(self._sides))
        )
        for side_idx, right_df in enumerate(right_dfs, start=1):
            hot_df = hot_df.join(
                right_df.drop("_slices").withColumn("_found", lit(True)),
                self._sliced_key,
                how,
            )
            if how == "left":
                # A key that was split on this side has matches there, so an empty bucket doesn't mean it is unmatched.
                hot_df = hot_df.filter(
                    col("_found").isNotNull() | (col("_slices")[side_idx] == 1)
                )
            hot_df = hot_df.drop("_found")
        cold_df = self._join_cold(cold_sides, how)
        return [cold_df, hot_df.select(*cold_df.columns)]

    def look_up(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join `df` with a lookup `table` that has few rows per key.

        Assumes the statistics were computed from a single side with a key distribution similar to that of `df`.
        """
        if not self.has_hot_keys:
            return df.join(table, self._on, how)
        cold_rows, hot_rows = self.split(df, own_side=0)
        _, hot_table = self.split(table, own_side=None)
        hot_joined = hot_rows.join(hot_table.drop("_slices"), self._sliced_key, how)
        cold_joined = cold_rows.join(table, self._on, how)
        return cold_joined.union(hot_joined.select(*cold_joined.columns))

    def split(self, df: DataFrame, own_side: int | None) -> tuple[DataFrame, DataFrame]:
        """Split `df` into cold and hot rows, salting hot rows for `own_side` and replicating them for the other sides.

        Salts are assigned by round-robin repartitioning, which distributes even identical rows from one file. Spark
        sorts the rows first, so unlike a random salt the assignment is deterministic when a lost task is recomputed.
        """
        join_condition = xxhash64(*self._on) == col("_key_hash")
        hot_parts = []
        for hot_keys in self._lists:
            hot_parts.append(df.join(hot_keys, join_condition).drop("_key_hash"))
            df = df.join(hot_keys, join_condition, "left_anti")

        hot_df = union_by_name(hot_parts)
        if own_side is not None:
            num_partitions = self._most_slices[own_side]
            salt = pmod(spark_partition_id(), col("_slices")[own_side])
            hot_df = (
                hot_df.repartition(num_partitions) if num_partitions > 1 else hot_df
            ).withColumn(self._slice_columns[own_side], salt)
        for side_idx, salt_col in enumerate(self._slice_columns):
            if side_idx != own_side:
                hot_df = hot_df.withColumn(
                    salt_col, explode(sequence(lit(0), col("_slices")[side_idx] - 1))
                )
        return df, hot_df.repartition(self._tasks, *self._sliced_key)

    def _join_cold(self, sides: Sequence[DataFrame], how: str) -> DataFrame:
        repartitioned_sides = [df.repartition(self._tasks, *self._on) for df in sides]
        return reduce(lambda acc, df: acc.join(df, self._on, how), repartitioned_sides)

    def _hot_keys(self, weight: Column) -> DataFrame:
        """Return the hashes of keys whose join output exceeds one salt bucket, with their salt count for each side.

        To limit replication, a side is never split finer than the square root of the target rows per bucket. Null
        keys never match, so they are only counted on the left side, where an outer join preserves them.
        """
        left_df, *right_dfs = self._sides
        rows_per_bucket = int(
            left_df.sparkSession.conf.get(
                ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE)
            )
        )
        key_dfs = [
            df.select(
                xxhash64(*self._on).alias("_key_hash"),
                lit(side_idx).alias("side"),
                weight.alias("rows"),
            )
            for side_idx, df in enumerate(
                [left_df, *(right_df.dropna(subset=self._on) for right_df in right_dfs)]
            )
        ]
        side_weights = [
            when(col("side") == side_idx, col("rows"))
            for side_idx in range(len(key_dfs))
        ]
        row_counts = [
            greatest(F.sum(side_weight), lit(1.0)) for side_weight in side_weights
        ]
        output_rows = math.prod(row_counts)
        max_salts = lit(self._tasks * _SLICES_PER_TASK)
        salt_counts = [
            ceil(
                least(
                    output_rows / rows_per_bucket,
                    count / rows_per_bucket**0.5,
                    max_salts,
                )
            )
            for count in row_counts
        ]
        return (
            reduce(DataFrame.union, key_dfs)
            .groupBy("_key_hash")
            .agg(
                array(*salt_counts).cast("array<int>").alias("_slices"),
                output_rows.alias("pairs"),
                F.sum("rows"),
            )
            .filter(col("pairs") > rows_per_bucket)
            .drop("pairs")
            .toDF("_key_hash", "_slices", "rows")
        )
