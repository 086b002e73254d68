"""Idempotent table writes that make jobs safe to restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelink.operators.merging import null_safe_anti_join
from dinelink.operators.ranking import SortOrder, first_per_key
from dinelink.sources.table import CommitMetadata, Table


def get_min_max(rows: DataFrame, column: Column | str) -> tuple[Any, Any]:
    """Return the minimum and maximum of `column`, or `(None, None)` if it has no non-null values."""
    return tuple(rows.agg(F.min(column), F.max(column)).first())


def append_new(
    table: Table, rows: DataFrame, keys: Sequence[str], among: Column | None = None
) -> None:
    """Deduplicate `rows` by `keys` and append those whose key is not already in the table.

    `among` is a predicate used for file skipping. It must match every existing row that could have an incoming key.
    """
    rows = rows.dropDuplicates(list(keys))
    current_version = table.current()
    if current_version.paths:
        existing_df = table.read(current_version)
        rows = null_safe_anti_join(
            rows, existing_df if among is None else existing_df.filter(among), keys
        )
    table.append(rows, base=current_version)


def update_summary_incrementally(
    summary: Table,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Update a small `summary` table from the rows newly appended to `source`, counting each exactly once.

    `aggregate` computes partial sums. `merge` combines them with the existing summary rows, which must include the
    same columns.
    """
    summary_version = summary.current()
    source_version = source.current()
    last_processed_version = summary_version.notes.get("counted_to", 0)
    if last_processed_version == source_version.number:
        return
    increment = source.appended_between(last_processed_version, source_version.number)
    partial_sums_df = aggregate(source.read(increment or source_version))
    if increment:
        partial_sums_df = partial_sums_df.union(
            summary.read(summary_version).select(*partial_sums_df.columns)
        )
    summary.replace(
        merge(partial_sums_df),
        {"counted_to": source_version.number},
        base=summary_version,
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the first row per key according to `order`.

    Upserts are appends, so their cost depends on the incoming rows rather than the table size. Superseded rows are
    filtered out on read, and removed by compaction once the table has accumulated `max_parts` data directories.
    """

    table: Table
    keys: Sequence[str]
    order: SortOrder
    max_parts: int = 16

    def upsert(self, rows: DataFrame, metadata: CommitMetadata | None = None) -> None:
        current_version = self.table.current()
        if len(current_version.paths) < self.max_parts:
            self.table.append(
                first_per_key(rows, self.keys, self.order),
                metadata,
                base=current_version,
            )
        else:
            combined_df = self.table.read(current_version).unionByName(rows)
            self.table.replace(
                first_per_key(combined_df, self.keys, self.order),
                metadata,
                base=current_version,
            )

    def read(self) -> DataFrame:
        current_version = self.table.current()
        rows = self.table.read(current_version)
        return (
            first_per_key(rows, self.keys, self.order)
            if len(current_version.paths) > 1
            else rows
        )
