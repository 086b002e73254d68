"""Ranking and top-k selection without sorting an entire table or key in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    count,
    monotonically_increasing_id,
    negative,
    spark_partition_id,
    struct,
    unix_date,
)

from dinelink.functions.times import interval_since_epoch
from dinelink.sources.scratch import materialized

# Maps each data type that supports descending order to a transform that reverses its sort order.
_DESCENDING_TRANSFORMS = {
    "int": bitwise_not,
    "bigint": bitwise_not,
    "double": negative,
    "boolean": lambda col: ~col,
    "date": lambda col: -unix_date(col),
    "timestamp_ntz": lambda col: -interval_since_epoch(col),
}


@dataclass(frozen=True)
class Desc:
    """Marks a sort column as descending."""

    column: str


SortOrder = Sequence[str | Desc]


def build_sort_struct(
    df: DataFrame, columns: Sequence[str], order_by: SortOrder
) -> Column:
    """Build a struct of `columns` that sorts by `order_by`, then by the remaining columns as listed, nulls last."""
    dtypes = dict(df.dtypes)
    sort_cols = [term.column if isinstance(term, Desc) else term for term in order_by]
    fields = []
    for name in [*sort_cols, *(name for name in columns if name not in sort_cols)]:
        value = F.col(name)
        fields.append(value.isNull())
        if Desc(name) in order_by:
            fields.append(_DESCENDING_TRANSFORMS[dtypes[name]](value))
        fields.append(value)
    return struct(*fields)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregations: Column
) -> DataFrame:
    """Return the first row per key in `build_sort_struct` order, with `aggregations` over all of the key's rows.

    This is an aggregation, so each input partition shuffles only one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min(build_sort_struct(df, value_cols, order_by)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row, *(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            *(name if name in keys else f"_first.{name}" for name in df.columns),
            *aggregations,
        )
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits each key to `k` rows per
    input partition before the shuffle, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by `order_by` as `row_number_col`.

    Range partitions are sorted in parallel and materialized to pin their sampled boundaries. Only the partition
    sizes, one row per shuffle partition, pass through a single task and are broadcast.
    """
    sorted_df = materialized(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        "_range", (preceding_rows + 1 - F.col("first_serial")).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(row_number_col)
    )


def get_top_ranked_keys(
    key_counts: DataFrame, key: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Given a row `count` per `key`, return the keys whose rows have an SQL rank of at most `max_rank`, nulls first.

    At most `max_rank` keys can qualify, so only that many are ranked in a single task.
    """
    preceding_rows = F.sum("count").over(Window.orderBy(key)) - F.col("count")
    ranked_keys = (
        key_counts.orderBy(key).limit(max_rank).withColumn(rank_col, preceding_rows + 1)
    )
    return ranked_keys.filter(F.col(rank_col) <= max_rank).drop("count")
