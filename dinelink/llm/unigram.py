"""An exact word-level unigram model with add-one smoothing, used as the baseline for the attention model.

Words are ASCII-lowercased, and one end token is appended to each text. Counts are kept in a distributed table. The
most frequent words are also broadcast, which keeps hot keys out of the join: only rare words go through it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from dinelink.llm.batches import (
    apply_sliced_udf,
    counts_to_offsets,
    sum_segments,
    iter_slices,
)
from dinelink.llm.words import TokenizedTexts, split_words
from dinelink.sources.scratch import materialized

# Limits on the number of broadcast words and on the byte length of each.
MAX_FREQUENT_WORDS = 500_000
_MAX_FREQUENT_WORD_BYTES = 64

TOKEN_STATS_TYPE = "struct<n_tokens:long,known:long,weight:double,rare:array<string>>"

_SLICE_BYTES = 16 << 20
_END_TOKEN = ""


@dataclass(frozen=True)
class UnigramModel:
    """A trained unigram model. `counts` holds the `count` of each `word`; the empty string is the end token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    def score(
        self,
        docs: DataFrame,
        keep_cols: list[str],
        max_frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> DataFrame:
        """Return each row's `keep_cols`, `n_tokens`, `n_known` and `base_score` (the text's log10 probability)."""
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self.frequent(max_frequent_words).toArrow().combine_chunks()
        )

        def compute_slice_stats(texts: pa.Array) -> pa.Array:
            words = split_words(pc.ascii_lower(texts))
            return compute_token_stats(
                broadcast_counts.value,
                words,
                lookup_word_indices(broadcast_counts.value, words),
            )

        token_stats = apply_sliced_udf(
            "text", TOKEN_STATS_TYPE, lambda: compute_slice_stats, _SLICE_BYTES // 2
        )
        return self.score_tallies(
            materialize_with_row_ids(
                docs.select(
                    struct(*keep_cols).alias("kept"), token_stats.alias("tally")
                )
            )
        )

    def score_tallies(self, df: DataFrame) -> DataFrame:
        """Compute the same output as `score` from precomputed token statistics.

        `df` needs the `row` id from `materialize_with_row_ids`, the token statistics in `tally`, and a `kept`
        struct of passthrough columns.
        """
        token_stats = df.select("kept", "tally.*", "row")

        # A word that was rare in training can still be a hot key here; adaptive query execution handles the skew.
        rare_words = token_stats.select("row", explode("rare").alias("word")).join(
            self.counts, "word"
        )
        rare_stats = rare_words.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_weight"),
        )
        log_denominator = math.log10(self.tokens + self.distinct_tokens + 1)
        return token_stats.join(rare_stats, "row", "left").select(
            "kept.*",
            "n_tokens",
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            (
                col("weight")
                + zeroifnull("rare_weight")
                - col("n_tokens") * log_denominator
            ).alias("base_score"),
        )

    def frequent(self, limit: int = MAX_FREQUENT_WORDS) -> DataFrame:
        """Return the most frequent words, using the lowest count threshold that keeps at most `limit` of them.

        N tokens produce fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
        """
        short_words = self.counts.filter(
            octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        )
        histogram = (
            short_words.groupBy("count")
            .agg(count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        excluded_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) > limit
        ]
        return short_words.filter(col("count") > int(excluded_counts.max(initial=0)))


def train(docs: DataFrame) -> UnigramModel:
    """Train a unigram model by counting the tokens in the `text` column. Nulls are treated as empty text."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                words = split_words(pc.ascii_lower(texts))
                yield pa.record_batch(
                    {"word": words.distinct, "count": np.bincount(words.codes)}
                )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    counts = materialized(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    return UnigramModel(counts, total_tokens, distinct_tokens)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` id to each row and materialize the result."""
    return materialized(df.withColumn("row", monotonically_increasing_id()))


def lookup_word_indices(frequent_words: pa.Table, words: TokenizedTexts) -> np.ndarray:
    """Return the row index in `frequent_words` of each distinct word, followed by the end token's; -1 if absent."""
    distinct_words = _append_end_token(words)
    # Look up in this direction so the hash table is built on the smaller side, the slice's words.
    match_indices = (
        pc.index_in(frequent_words["word"], distinct_words).fill_null(-1).to_numpy()
    )
    word_indices = np.full(len(distinct_words), -1)
    matched_rows = np.flatnonzero(match_indices >= 0)
    word_indices[match_indices[matched_rows]] = matched_rows
    return word_indices


def compute_token_stats(
    frequent_words: pa.Table, words: TokenizedTexts, word_indices: np.ndarray
) -> pa.Array:
    """Compute token statistics for each text.

    `n_tokens` is the token count, `known` the number of frequent tokens, `weight` the sum of log10(count + 1) over
    the frequent tokens, and `rare` the list of remaining tokens.
    """
    codes = np.insert(
        words.codes, counts_to_offsets(words.counts)[1:], len(words.distinct)
    )
    n_tokens = words.counts + 1

    counts = (
        frequent_words["count"]
        .take(pa.array(word_indices, mask=word_indices < 0))
        .fill_null(0)
        .to_numpy()
    )
    is_frequent = (counts > 0)[codes]
    n_frequent = sum_segments(is_frequent, n_tokens)
    log_count_sums = sum_segments(np.log10(counts + 1)[codes], n_tokens, np.float64)
    rare_words = pa.ListArray.from_arrays(
        counts_to_offsets(n_tokens - n_frequent),
        _append_end_token(words).take(codes[~is_frequent]),
    )
    return pa.StructArray.from_arrays(
        [n_tokens, n_frequent, log_count_sums, rare_words],
        ["n_tokens", "known", "weight", "rare"],
    )


def _append_end_token(words: TokenizedTexts) -> pa.Array:
    return pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
