"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum. An empty bin copies
the first non-empty bin in its own probe sequence (Shrivastava's optimal densification). Only a few low bits of each
bin are stored, so unrelated bins occasionally collide; `likeness` corrects for this bias.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dinelink.llm.batches import apply_sliced_udf, unpack_arrays
from dinelink.llm.words import (
    SHINGLE_WORDS,
    generate_odd_constants,
    splitmix64,
    shingle_hashes,
)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins` values of `bits` bits each, row by row and without a shuffle."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 8 or self.bins < 1 or self.bins % 8:
            raise ValueError(
                "bits must be from 1 to 8, and bins a positive multiple of 8"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed binary fingerprint of the full text.

        Case and whitespace differences are ignored. A text shorter than `shingle_words` words is a single shingle,
        so it matches only its duplicates. Null is treated as empty.
        """
        return apply_sliced_udf(
            text, "binary", lambda: partial(self._fingerprints, self._probe_orders())
        )

    def likeness(self, left_col: Column | str, right_col: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles; null if either fingerprint is null."""

        @arrow_udf("double")
        def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
            diff_bits = np.unpackbits(
                self._as_bytes(left) ^ self._as_bytes(right)
            ).reshape(-1, self.bins, self.bits)
            match_rate = 1 - diff_bits.any(axis=2).mean(axis=1)
            collision_prob = 2.0**-self.bits
            null_mask = np.logical_or(left.is_null(), right.is_null())
            return pa.array(
                np.maximum(match_rate - collision_prob, 0) / (1 - collision_prob),
                mask=null_mask,
            )

        return estimate(left_col, right_col)

    def _as_bytes(self, fingerprints: pa.Array) -> np.ndarray:
        return unpack_arrays(
            fingerprints.fill_null(bytes(self.bins * self.bits // 8)), "u1"
        )[0]

    def _probe_orders(self) -> np.ndarray:
        """Return the source bins to probe during densification, indexed by attempt and bin."""
        sort_keys = splitmix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        return np.argsort(sort_keys, axis=0)

    def _fingerprints(self, probe_orders: np.ndarray, texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        indices = np.repeat(np.arange(len(texts)) * self.bins, counts) + (
            (hashes >> 32) * self.bins >> 32
        ).astype(int)
        min_hashes = np.full(
            (len(texts), self.bins), np.iinfo(np.uint64).max, np.uint64
        )
        np.minimum.at(min_hashes.ravel(), indices, hashes)
        filled = np.zeros(min_hashes.shape, bool)
        filled.ravel()[indices] = True

        rows, empty_bins = np.nonzero(~filled)
        for probes in probe_orders:
            source_bins = probes[empty_bins]
            found = filled[rows, source_bins]
            min_hashes[rows[found], empty_bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]

        # Salt each bin so that collisions stay independent between bins that hold the same densified hash.
        low_bytes = splitmix64(min_hashes ^ generate_odd_constants(self.bins)).astype(
            np.uint8
        )
        low_bits = np.unpackbits(low_bytes[..., None], axis=2)[..., -self.bits :]
        return pa.array(
            map(bytes, np.packbits(low_bits.reshape(len(texts), -1), axis=1)),
            pa.binary(),
        )
