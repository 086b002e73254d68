"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs early."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from dinelink.llm.batches import counts_to_offsets
from dinelink.llm.words import SHINGLE_WORDS, generate_odd_constants, shingle_hashes

VALUE_TYPE = "<u2"
_VALUES_PER_ROUND = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their word shingle sets is at least `threshold`. They are
    candidates if their signatures match in any of `bands` bands of `band_values` values. A candidate is pruned once
    its posterior probability of reaching the threshold falls below `tolerance`. With the defaults, the false negative
    rate is about 1 in 100,000 for pairs exactly at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (1 - self.threshold**self.band_values) ** self.bands > 0.01:
            raise ValueError(
                "these bands would miss many pairs at the threshold; take more or shorter ones"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count (`shingles`) and `signature`: 16 bits of the minimum hash per permutation."""
        hashes, counts = shingle_hashes(texts, self.shingle_words)
        hashes, starts = hashes.astype(np.uint32), counts_to_offsets(counts)[:-1]
        multipliers = generate_odd_constants(self.values).astype(np.uint32)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        signatures = pa.array(
            [row.tobytes() for row in min_hashes.astype(VALUE_TYPE)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [counts, signatures], ["shingles", "signature"]
        )

    def needed_matches(self) -> dict[int, int]:
        """Map the number of values compared after each round to the minimum matches needed to avoid pruning.

        Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the similarity. Its
        mass above the threshold t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        t, min_matches = self.threshold, {}
        for n_compared in [
            *range(_VALUES_PER_ROUND, self.values, _VALUES_PER_ROUND),
            self.values,
        ]:
            trials = n_compared + 1
            posteriors = accumulate(
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(n_compared)
            )
            min_matches[n_compared] = sum(
                posterior < self.tolerance for posterior in posteriors
            )
        return min_matches


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    needed_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (`left`, `right`) row index pairs that pass every round. Pruned pairs are not compared further."""
    matches, start = np.zeros(len(left), int), 0
    for end, min_matches in needed_matches.items():
        if not len(left):
            break
        values = signatures[:, start:end]
        matches += (values[left] == values[right]).sum(axis=1)
        passed = matches >= min_matches
        left = left[passed]
        right = right[passed]
        matches = matches[passed]
        start = end
    return left, right
