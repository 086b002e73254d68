"""Helpers for starting streaming queries that write to a warehouse.

Late data is always accepted, so there are no watermarks to expire state. To avoid an unbounded state store, per-call
state is kept in tables, and each micro-batch reads only the ids or dates it affects. Batch writes are idempotent
because Spark may replay a batch after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dinelink.sources.scratch import scratch_scope
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an `interval`, such as '1 minute', the query processes all available data and then stops.
    Each micro-batch is limited to `files_per_batch` files if set, and to `bytes_per_batch` bytes otherwise.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30

    def source_options(self) -> dict[str, str]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": str(self.files_per_batch)}
        return {"maxBytesPerTrigger": str(self.bytes_per_batch)}


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    growing: Sequence[Table] = (),
    cache: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch of `stream_df` to `write_batch`, resuming from the checkpoint for `name`.

    The tables in `growing` gain a directory with every batch and are compacted periodically.
    `cache` persists each batch while it is written, which is worthwhile unless it only saves re-reading source files.
    """

    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(warehouse.spark):
                write_batch(batch_df.persist() if cache else batch_df, batch_id)
        finally:
            batch_df.unpersist()
        for table in growing:
            table.compact()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.option(
            "checkpointLocation", warehouse.root.path_of(f"checkpoints/{name}")
        )
        .trigger(**trigger)
        .foreachBatch(write_and_compact)
        .start()
    )
