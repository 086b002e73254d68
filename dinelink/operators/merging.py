"""Key-based upserts and change data capture between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct, when

from dinelink.operators.frames import null_safe_join_condition
from dinelink.operators.salting import lookup_join, salted_join


def find_upsert_conflicts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the `target` keys that are duplicated in `source`, with their row count in `source_rows`."""
    duplicate_keys = (
        source.groupBy(key)
        .agg(count("*").alias("source_rows"))
        .filter(col("source_rows") > 1)
    )
    return duplicate_keys.join(target.select(key).distinct(), key, "left_semi")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target`, like SQL MERGE without deletes.

    `source` must have no conflicts (see `find_upsert_conflicts`). Matched target rows take the source row's values,
    and duplicates in `target` are preserved. All source rows with a new or null key are inserted. Columns missing
    from `target` are ignored.
    """
    unchanged_df = lookup_join(
        target, source.select(key).distinct(), [key], "left_anti"
    )
    upserted_df = salted_join(
        source.select(*target.columns), target.select(key), on=[key], how="left"
    )
    return unchanged_df.unionByName(upserted_df).select(*target.columns)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, treating nulls as equal."""
    return left.alias("kept").join(
        right.alias("others"),
        null_safe_join_condition("kept", "others", keys),
        "left_anti",
    )


def compute_row_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two tables with unique keys, setting `change_type` to 'insert', 'update' or 'delete'.

    Deletes carry the old values; inserts and updates carry the new values.
    """
    before = col("old._row")
    after = col("new._row")
    old_rows, new_rows = (
        df.select(*keys, struct(*old.columns).alias("_row")) for df in (old, new)
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_rows.alias("old")
        .join(
            new_rows.alias("new"), null_safe_join_condition("old", "new", keys), "full"
        )
        .filter(~before.eqNullSafe(after))
        .select(change_type.alias("change_type"), coalesce(after, before).alias("_row"))
        .select("change_type", "_row.*")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of `compute_row_changes` to `target`. This operation is idempotent."""
    upserted_df = changes.filter(col("change_type") != "delete").drop("change_type")
    return null_safe_anti_join(target, changes, keys).unionByName(upserted_df)
