"""Join texts by the Jaccard similarity of their trigrams, with prefix and position filters.

When each text's trigrams are sorted by ascending frequency, two similar texts must share a trigram in their prefixes
(Xiao, Wang, Lin and Yu, 2008). Only those candidate pairs are compared, and no similar pair is missed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from dinelink.functions.text import trigrams
from dinelink.operators.salting import salted_join
from dinelink.sources.scratch import materialized

# Maximum number of trigram frequencies to broadcast. The rest are treated as equally rare, which keeps the join exact.
_MAX_COUNTED_TRIGRAMS = 50_000
_FLOAT_TOLERANCE = 1e-9


def trigram_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return distinct text pairs that match on `on` with a `similarity` of at least `threshold` (must be positive)."""
    texts = left.select(
        *on, col(left_col).alias("text"), lit(True).alias("is_left")
    ).union(right.select(*on, right_col, lit(False)))
    tokenized_df = materialized(
        _with_trigrams_by_frequency(materialized(texts.dropna().distinct()))
    )
    candidate_pairs = salted_join(
        _explode_prefix_trigrams(tokenized_df.filter("is_left"), on, threshold, "left"),
        _explode_prefix_trigrams(
            tokenized_df.filter(~col("is_left")), on, threshold, "right"
        ),
        on=[*on, "trigram"],
    )

    total_size = size("left.trigrams") + size("right.trigrams")
    min_overlap = total_size * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE
    overlap = size(array_intersect("left.trigrams", "right.trigrams"))
    return (
        candidate_pairs.filter(
            (least("left.remaining", "right.remaining") >= min_overlap)
            & (overlap >= min_overlap)
        )
        .select(
            *on,
            col("left.text").alias(left_col),
            col("right.text").alias(right_col),
            (overlap / (total_size - overlap)).alias("similarity"),
        )
        .distinct()
    )


def _with_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    exploded_df = texts.withColumn("trigram", explode(trigrams("text")))
    frequencies = (
        exploded_df.groupBy("trigram")
        .count()
        .orderBy(desc("count"), "trigram")
        .limit(_MAX_COUNTED_TRIGRAMS)
    )
    return (
        exploded_df.join(broadcast(frequencies), "trigram", "left")
        .groupBy(*texts.columns)
        .agg(
            sort_array(collect_list(struct("count", "trigram")))["trigram"].alias(
                "trigrams"
            )
        )
    )


def _explode_prefix_trigrams(
    texts: DataFrame, on: Sequence[str], threshold: float, side: str
) -> DataFrame:
    """Return one row per text and prefix trigram, with the number of trigrams `remaining` from that position on."""
    num_trigrams = size("trigrams")
    prefix_length = (
        num_trigrams - ceil(num_trigrams * threshold - _FLOAT_TOLERANCE).cast("int") + 1
    )
    prefix_df = texts.select(
        "*",
        posexplode(F.slice("trigrams", 1, prefix_length)).alias("position", "trigram"),
    )
    text_struct = struct(
        "text", "trigrams", (num_trigrams - col("position")).alias("remaining")
    )
    return prefix_df.select(*on, "trigram", text_struct.alias(side))
