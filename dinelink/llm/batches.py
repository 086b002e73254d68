"""Utilities for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


def iter_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES, row_overhead: int = 256
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` each, without splitting any value.

    Each value counts an extra `row_overhead` bytes to cover fixed per-row memory. Null strings and binary values
    become empty. Lists are sized by element count, and null lists stay null.
    """
    if pa.types.is_list(values.type):
        sizes = values.value_lengths().fill_null(0)
    else:
        values = values.fill_null("")
        sizes = pc.binary_length(values)
    slice_ids = counts_to_offsets(sizes.to_numpy() + row_overhead)[:-1] // slice_bytes
    for start, end in pairwise([*find_run_starts(slice_ids), len(values)]):
        yield values[start:end]


def apply_sliced_udf(
    column: Column | str,
    return_type: str,
    make_transform: Callable[[], Callable],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF in slices. `make_transform` runs once per task and returns a slice-to-array function."""

    @arrow_udf(return_type)
    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            yield from map(transform, iter_slices(batch, slice_bytes))

    return transform_slices(column)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per `key` value. Keys must be non-null, and rows with equal keys must be contiguous."""

    def iter_runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, runs in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([run for _, run in runs])


def unpack_arrays(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary values into a flat numeric array and per-row element counts."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return values, pc.binary_length(packed).to_numpy() // values.itemsize


def pack_arrays(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack a flat array into binary values of `counts` elements each; the inverse of `unpack_arrays`."""
    return pa.array(
        [
            values[start:end].tobytes()
            for start, end in pairwise(counts_to_offsets(counts))
        ],
        pa.binary(),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_segments(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum consecutive segments of `values` with lengths `counts`. Empty segments sum to zero."""
    sums = np.zeros(len(counts), dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0], dtype=dtype
    )
    return sums
