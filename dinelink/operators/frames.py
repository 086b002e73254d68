"""DataFrame utilities shared by operators and models."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters from recomputing an expensive `column`. The data is unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It can't do this through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(column, explode(array(column)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def has_skewed_key(df: DataFrame, key: Column, max_rows: int) -> bool:
    """Return whether any non-null value of `key` occurs in more than `max_rows` rows."""
    return (
        not df.groupBy(key.alias("key"))
        .count()
        .dropna()
        .filter(col("count") > max_rows)
        .isEmpty()
    )


def create_single_row_df(
    spark: SparkSession, **values: Column | str | float | None
) -> DataFrame:
    """Create a single-row DataFrame with one column per keyword argument."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `keys` for joining two aliased DataFrames."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )
