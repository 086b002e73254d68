"""Per-tile candidate generation and verification for the Jaccard join. Tile rows must be sorted by `text_id`."""

import numpy as np
import pyarrow as pa

from dinelink.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_segments,
    unpack_arrays,
)
from dinelink.llm.minhash import VALUE_TYPE, SimilarityConfig, filter_candidate_pairs
from dinelink.llm.words import shingle_hashes
from dinelink.operators.components import label_local_components

CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "place": pa.int64(),
        "text_id": pa.int64(),
        "partners": pa.binary(),
    }
)
LINKS_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


class ShingleSets:
    """Shingle sets for a batch of texts, supporting exact Jaccard similarity in time linear in the set sizes."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        hashes, counts = shingle_hashes(texts.fill_null(""), shingle_words)
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        text_shingle_keys = np.sort(
            np.repeat(np.arange(len(texts)), counts) * len(unique_hashes) + codes
        )
        text_indices, self._shingles = np.divmod(
            text_shingle_keys[find_run_starts(text_shingle_keys)], len(unique_hashes)
        )
        self._sizes = np.bincount(text_indices)
        self._starts = counts_to_offsets(self._sizes)
        self._last_seen_in = np.full(len(unique_hashes), -1)

    def jaccard(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        self._last_seen_in[
            self._shingles[self._starts[index] : self._starts[index + 1]]
        ] = index
        sizes = self._sizes[other_indices]
        overlap = sum_segments(
            self._last_seen_in[
                self._shingles[concat_ranges(self._starts[other_indices], sizes)]
            ]
            == index,
            sizes,
        )
        return overlap / (self._sizes[index] + sizes - overlap)


def shortlist(
    similarity: SimilarityConfig, needed_matches: dict[int, int], tile: pa.RecordBatch
) -> list | None:
    """Return the texts in the tile's candidate pairs, each with a bitmap of the later rows it is paired with.

    Skip pairs that share a block of a two-block tile, a core, or a bucket in an earlier band.
    """
    signatures = unpack_arrays(tile["signature"], VALUE_TYPE)[0].reshape(
        tile.num_rows, -1
    )
    side = tile["side"].to_numpy()
    core = tile["core"].to_numpy()
    pair_mask = np.triu((side[:, None] == -side) & (core[:, None] != core), 1)
    bands = signatures.view(f"V{similarity.band_values * signatures.itemsize}")
    for earlier_band in bands.T[: tile["band"][0].as_py()]:
        if not pair_mask.any():
            return None
        buckets = np.unique(earlier_band, return_inverse=True)[1]
        pair_mask &= buckets[:, None] != buckets

    left, right = filter_candidate_pairs(
        signatures, *np.nonzero(pair_mask), needed_matches
    )
    if not len(left):
        return None
    candidate_mask = np.zeros_like(pair_mask)
    candidate_mask[left, right] = True
    row_indices = np.flatnonzero(
        candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
    )
    bitmaps = np.array(
        [bits.tobytes() for bits in np.packbits(candidate_mask[row_indices], axis=1)],
        object,
    )
    return [
        tile["tile"].to_numpy()[row_indices],
        row_indices,
        tile["text_id"].to_numpy()[row_indices],
        bitmaps,
    ]


def verify(similarity: SimilarityConfig, tile: pa.RecordBatch) -> list:
    """Return texts with a verified link in the tile, each with its local root and the total copies of its neighbors."""
    shingle_sets = ShingleSets(tile["text"], similarity.shingle_words)
    row_indices = tile["place"].to_numpy()
    links = []
    for index, bitmap in enumerate(tile["partners"].to_pylist()):
        candidates = np.searchsorted(
            row_indices, np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        )
        matches = candidates[
            shingle_sets.jaccard(index, candidates) >= similarity.threshold
        ]
        links.append([np.full(len(matches), index), matches])

    edges = np.concatenate(links, axis=1)
    ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], tile.num_rows
    ).astype(np.int64)
    linked_rows = np.flatnonzero(link_counts)
    return [
        ids[linked_rows],
        ids[label_local_components(tile.num_rows, edges)[linked_rows]],
        link_counts[linked_rows],
    ]
