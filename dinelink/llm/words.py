"""Word tokenization and shingling. Words are delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from dinelink.llm.batches import counts_to_offsets, concat_ranges, sum_segments

SHINGLE_WORDS = 5


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: `codes` index into `distinct`; `counts` holds words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def split_words(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        sum_segments(is_word, tokens.value_lengths().to_numpy()),
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, concatenated in input order, and the shingle count per text.

    A shingle is `shingle_words` consecutive lowercased words. A shorter or empty text produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    offsets = counts_to_offsets(words.counts + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[words.codes]

    window_hashes = np.zeros(offsets[-1], np.uint64)
    for position, multiplier in enumerate(generate_odd_constants(shingle_words)):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier
    shingle_counts = np.maximum(words.counts - shingle_words + 1, 1)
    return (
        splitmix64(window_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to uint64 values. Every output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_constants(count: int) -> np.ndarray:
    """Generate `count` deterministic, pseudorandom odd 64-bit integers."""
    return splitmix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)
