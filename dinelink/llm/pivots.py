"""Numerical routines for the permutation index: pivot selection, pivot ordering and per-shard inverted index search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dinelink.llm.batches import counts_to_offsets, concat_ranges

NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
NEAR_CELLS_SCHEMA = pa.schema(
    {"query": pa.int64(), "cell": pa.int32(), "squared_distance": pa.float64()}
)
_DISTANCES_PER_STEP = 1 << 21


def sample_farthest_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct vectors by farthest-point sampling.

    Tightly clustered pivots are always adjacent in a permutation, so they carry no more information than one pivot.
    """
    distinct = np.unique(sample, axis=0).astype(float)
    if len(distinct) <= count:
        return distinct
    centred = distinct - distinct.mean(axis=0)
    squared_norms = (centred**2).sum(axis=1)
    min_squared_distances = np.full(len(distinct), np.inf)
    selected = []
    while len(selected) < count:
        selected.append(farthest := min_squared_distances.argmax())
        min_squared_distances = np.minimum(
            min_squared_distances,
            squared_norms - 2 * (centred @ centred[farthest]) + squared_norms[farthest],
        )
        min_squared_distances[farthest] = -np.inf
    return distinct[selected]


def order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots along a greedy path that always moves to the nearest unvisited pivot."""
    if not len(pivots):
        return pivots
    centred = pivots - pivots.mean(axis=0)
    squared_norms = (centred**2).sum(axis=1)
    path = [0]
    while len(path) < len(pivots):
        squared_norms[path[-1]] = np.inf
        path.append((squared_norms - 2 * (centred @ centred[path[-1]])).argmin())
    return pivots[path]


def iter_pivot_permutations(
    pivots: np.ndarray, embeddings: pa.Array
) -> Iterator[np.ndarray]:
    """Yield chunks with one row per vector, each listing all pivot indices from nearest to farthest."""
    # Centre on the pivots' centroid to preserve precision for vectors far from the origin.
    centroid = pivots.mean(axis=0)
    centred_pivots = pivots - centroid
    vectors = _to_matrix(embeddings) - centroid
    squared_norms = (centred_pivots**2).sum(axis=1)
    chunk_size = _DISTANCES_PER_STEP // len(pivots)
    for start in range(0, len(vectors), chunk_size):
        yield np.argsort(
            squared_norms - 2 * vectors[start : start + chunk_size] @ centred_pivots.T
        )


def nearest_cells(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `cell` of each query's `k` nearest vectors per batch, by brute force and excluding self-matches.

    The `query` column is the row index into `queries`.
    """
    query_vectors = _to_matrix(queries["embedding"].combine_chunks()).astype(float)
    centroid = query_vectors.mean(axis=0)
    query_vectors -= centroid
    for batch in batches:
        vectors = _to_matrix(batch["embedding"]) - centroid
        squared_distances = (
            (query_vectors**2).sum(axis=1, keepdims=True)
            - 2 * query_vectors @ vectors.T
            + (vectors**2).sum(axis=1)
        )
        squared_distances[
            queries["vec_id"].to_numpy()[:, None] == batch["vec_id"].to_numpy()
        ] = np.inf
        top_k = np.argpartition(squared_distances, min(k, len(vectors)) - 1)[:, :k]
        query_indices, positions = np.nonzero(
            np.take_along_axis(squared_distances, top_k, axis=1) != np.inf
        )
        row_indices = top_k[query_indices, positions]
        yield pa.record_batch(
            [
                query_indices,
                batch["cell"].take(row_indices),
                squared_distances[query_indices, row_indices],
            ],
            schema=NEAR_CELLS_SCHEMA,
        )


class IndexShard:
    """An inverted index for one shard, mapping each pivot to the vectors whose prefix contains it and its position."""

    def __init__(self, entries: pa.Table, pivot_count: int):
        self._ids, self._vectors, permutations = _entries_to_numpy(entries)
        self._posted, self._positions = np.divmod(
            np.argsort(permutations, None, "stable"), permutations.shape[1]
        )
        self._file_sizes = np.bincount(permutations.ravel(), minlength=pivot_count)
        self._file_starts = counts_to_offsets(self._file_sizes)

    def search(self, queries: pa.Table, k: int, first_rerank: int) -> pa.Table:
        results = []
        for query_id, vector, permutation in zip(*_entries_to_numpy(queries)):
            candidates = np.flatnonzero(self._ids != query_id)
            ids, distances = self._rerank(
                candidates,
                self._footrules(permutation)[candidates],
                vector,
                k,
                first_rerank,
            )
            results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=NEIGHBOURS_SCHEMA,
        )

    def _footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Compute the footrule distance to every vector, ranking pivots missing from a prefix just past its end.

        Disjoint prefixes have the maximum distance. Each shared pivot reduces it by twice the difference between
        the prefix length and the larger of the pivot's two positions.
        """
        prefix_length = len(permutation)
        posting_counts = self._file_sizes[permutation]
        postings = concat_ranges(self._file_starts[permutation], posting_counts)
        max_positions = np.maximum(
            self._positions[postings],
            np.repeat(np.arange(prefix_length), posting_counts),
        )
        return prefix_length * (prefix_length + 1) - 2 * np.bincount(
            self._posted[postings], prefix_length - max_positions, len(self._ids)
        )

    def _rerank(
        self,
        candidates: np.ndarray,
        footrules: np.ndarray,
        query: np.ndarray,
        k: int,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the top `candidates` by exact distance and return the ids and distances of the nearest `k`.

        Candidates tied on footrule distance are evaluated in the same round.
        """
        order = np.argsort(footrules)
        candidates = candidates[order]
        footrules = footrules[order]
        ids = self._ids[:0]
        distances = np.empty(0)
        start = 0
        while start < len(candidates):
            end = np.searchsorted(
                footrules, footrules[min(depth, len(candidates)) - 1], "right"
            )
            previous_count = len(ids)
            ids = np.append(ids, self._ids[candidates[start:end]])
            distances = np.append(
                distances,
                np.linalg.norm(self._vectors[candidates[start:end]] - query, axis=1),
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids = ids[top_k]
            distances = distances[top_k]
            start = end
            depth = 2 * end
            if top_k.max() < previous_count:
                break
        return ids, distances


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _entries_to_numpy(entries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, permutations = (
        _to_matrix(entries[name].combine_chunks())
        for name in ("embedding", "permutation")
    )
    return entries["vec_id"].to_numpy(), vectors.astype(float), permutations
