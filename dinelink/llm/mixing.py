"""Mix possibly overlapping document sources to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow over those
totals determines how many words each pattern contributes to each source. Each pattern's documents are then assigned
cumulative word offsets in a seeded order, repeated once per epoch, and each source takes a contiguous offset range.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from dinelink.llm.flow import allocate_quotas
from dinelink.llm.words import word_count
from dinelink.sources.scratch import materialized

Source = str | None

# One row per pattern is collected and broadcast, so the number of patterns is capped.
MAX_PATTERNS = 100_000

_PLAN_SCHEMA = (
    "sources array<string>, pattern int, pattern_size long, buckets long, "
    "stretches array<struct<source:string,source_size:long,target:double,start:long,end:long>>"
)


def mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    total_share: float = 1.0,
    max_repeats: int = 2,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample for each of its sources.

    `source` names a string column, or an array column if sources overlap. `weights` is either a mapping from source
    to weight (missing sources get 0) or a sequence assigned cyclically to the sorted sources, nulls last. The total
    budget is `total_share` times the corpus word count. No document is sampled more than `max_repeats` times in total.

    Returns one row per input row and source: `doc_id`, `text_hash`, `size` in words, `source`, `source_size`,
    the source's `target`, and `copies`. Documents are never split, so a source deviates from its flow allocation by
    less than one document per pattern. The flow meets all targets unless the combined demand of overlapping sources
    exceeds the capacity of their documents.

    A null source or an empty source array is treated as a source of its own. Documents without words are never
    sampled. Duplicate rows count as separate documents, and other columns are ignored. The result is independent of
    partitioning.
    """
    sized_docs = materialized(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
            _source_membership(docs, source).alias("sources"),
        )
    )
    pattern_totals = sized_docs.groupBy("sources").agg(
        F.sum("size").alias("size"), count("*").alias("documents")
    )
    patterns = pattern_totals.orderBy("sources").take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; group the sources more coarsely"
        )

    plan = docs.sparkSession.createDataFrame(
        _build_mix_plan(patterns, weights, total_share, max_repeats), _PLAN_SCHEMA
    )
    with_offsets = _add_word_offsets(
        sized_docs.join(broadcast(plan.drop("pattern_size", "stretches")), "sources"),
        seed,
    )
    candidates = with_offsets.join(broadcast(plan), "pattern").select(
        "*", inline("stretches")
    )

    midpoint = col("words_before") + shiftright("size", 1)
    midpoints = [midpoint + epoch * col("pattern_size") for epoch in range(max_repeats)]
    in_range = [
        (col("size") > 0) & (col("start") <= offset) & (offset < col("end"))
        for offset in midpoints
    ]
    copies = size(array_remove(array(*in_range), False))
    return candidates.select(
        "doc_id",
        "text_hash",
        "size",
        "source",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def resample_documents(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, by its copy count in `mix_df`, the output of `mix`.

    Rows with the same id and text are each repeated by their mean copy count, rounded up.
    """
    per_source = mix_df.groupBy("doc_id", "text_hash", "source").agg(
        avg("copies").alias("copies")
    )
    copies = per_source.groupBy("doc_id", "text_hash").agg(
        ceil(F.sum("copies")).alias("copies")
    )
    join_condition = col("doc.doc_id").eqNullSafe(col("mix.doc_id")) & (
        xxhash64("doc.text") == col("mix.text_hash")
    )
    sampled = docs.alias("doc").join(
        copies.filter(col("copies") > 0).alias("mix"), join_condition
    )
    repeated = sampled.select(
        struct("doc.*").alias("row"), explode(sequence(lit(1), "mix.copies"))
    )
    return repeated.select("row.*")


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    weighted_sources.sort(key=lambda source: sizes[source] / weights[source])
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(weighted_sources))
    )
    targets = dict.fromkeys(sizes, 0.0)
    for source in weighted_sources:
        targets[source] = min(
            total * weights[source] / remaining_weights.pop(),
            float(max_repeats * sizes[source]),
        )
        total -= targets[source]
    return targets


def _source_membership(docs: DataFrame, source: str) -> Column:
    if not isinstance(docs.schema[source].dataType, ArrayType):
        return array(col(source).cast("string"))
    null_source = array(lit(None).cast("string"))
    return when(size(source) > 0, array_sort(array_distinct(source))).otherwise(
        null_source
    )


def _build_mix_plan(
    patterns: Sequence[Row],
    weights: Mapping[Source, float] | Sequence[float],
    total_share: float,
    max_repeats: int,
) -> list[tuple]:
    """Build one `_PLAN_SCHEMA` row per pattern, with the word offset range allocated to each of its sources."""
    source_sizes: Counter[Source] = Counter()
    for pattern in patterns:
        source_sizes.update(dict.fromkeys(pattern.sources, pattern.size))
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(source_sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    pattern_sizes = [pattern.size for pattern in patterns]
    targets = compute_capped_targets(
        source_sizes, weights, total_share * sum(pattern_sizes), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = allocate_quotas(
        [pattern.sources for pattern in patterns], pattern_sizes, quotas, max_repeats
    )

    def build_offset_ranges(flow: Mapping[Source, int]) -> list[tuple]:
        end_offsets = zip(flow, accumulate(flow.values()))
        return [
            (source, source_sizes[source], targets[source], end - flow[source], end)
            for source, end in end_offsets
        ]

    return [
        (
            pattern.sources,
            pattern_id,
            pattern.size,
            math.isqrt(pattern.documents),
            build_offset_ranges(flow),
        )
        for pattern_id, (pattern, flow) in enumerate(zip(patterns, flows))
    ]


def _add_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add `words_before`, the total size of the preceding documents in each pattern's seeded order.

    A pattern's n documents are split into about sqrt(n) `buckets`, so window partitions stay at roughly sqrt(n)
    rows, both within and across buckets.
    """
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 1)
    bucketed = docs.withColumn("draw", sort_key).withColumn(
        "bucket", floor(col("draw") / 2.0**63 * col("buckets"))
    )

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    bucket_offsets = (
        bucketed.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("size"))
        .select(
            "pattern",
            "bucket",
            sum_preceding_sizes(Window.partitionBy("pattern").orderBy("bucket")).alias(
                "bucket_start"
            ),
        )
    )
    bucket_window = Window.partitionBy("pattern", "bucket").orderBy(
        "draw", "doc_id", "text_hash"
    )
    return bucketed.join(bucket_offsets, ["pattern", "bucket"]).select(
        "doc_id",
        "text_hash",
        "size",
        "pattern",
        (col("bucket_start") + sum_preceding_sizes(bucket_window)).alias(
            "words_before"
        ),
    )
