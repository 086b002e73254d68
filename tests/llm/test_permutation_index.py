"""Tests comparing the permutation index with brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from dinelink.llm import queries
from dinelink.llm.permutation_index import build_index, compute_recall
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(spark, vectors, query_stride):
    ids, points = map(
        np.array, zip(*collect_sorted_tuples(vectors, "vec_id", "embedding"))
    )
    rows = []
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        by_distance = sorted(
            zip(np.linalg.norm(points - points[query_idx], axis=1), ids)
        )
        neighbours = [
            (distance, vec_id)
            for distance, vec_id in by_distance
            if vec_id != ids[query_idx]
        ]
        rows += [
            (ids[query_idx], rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:10], 1)
        ]
    return make_df(spark, "query_id long, rank int, vec_id long, score double", rows)


@pytest.mark.parametrize("crowd_noise", [1, 0.01, 0])
def test_recall_with_a_third_of_vectors_in_one_cluster(spark, crowd_noise):
    points = np.random.default_rng(1).normal(size=(6000, 48))
    points[::3] = points[0] + crowd_noise * points[::3]
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors)
    assert index.size == 6000
    result_df = index.search(
        vectors.filter("vec_id % 100 = 0"), vectors_per_shard=3000, queries_per_block=25
    )
    assert result_df.count() == 600
    assert compute_recall(result_df, brute_force(spark, vectors, 100)) >= 0.95


def test_clustered_vectors_need_fewer_probes_than_unclustered(spark):
    rng = np.random.default_rng(3)
    unclustered = rng.normal(size=(4000, 32))
    clustered = 10 * unclustered[rng.integers(50, size=4000)] + unclustered
    probes = []
    for points in (clustered, unclustered):
        vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
        index = build_index(vectors, pivots=256, prefix_length=32)
        query_vectors = vectors.filter("vec_id % 20 = 0")
        probes.append(index.probes_needed(query_vectors))
        result_df = index.search(query_vectors, probes=probes[-1], vectors_per_shard=16)
        assert compute_recall(result_df, brute_force(spark, vectors, 20)) >= 0.95
    assert probes[0] <= 16 and probes[1] >= 64


def test_search_probes_only_nearest_cells_needed_for_k_results(spark):
    vectors = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, [float(vec_id**2 + 1)]) for vec_id in range(100)],
    )
    index = build_index(vectors)
    query_vectors = vectors.filter("vec_id = 0")
    assert index._with_shards_to_visit(
        query_vectors, probes=1, k=10, vectors_per_shard=1
    ).first().shards == list(range(11))
    result_df = index.search(query_vectors, probes=1, vectors_per_shard=1)
    assert (
        collect_sorted_tuples(result_df)
        == collect_sorted_tuples(index.exact_search(query_vectors))
        == collect_sorted_tuples(brute_force(spark, vectors, 100))
    )


def test_full_rerank_is_exact_and_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).integers(1, 4, size=(300, 3)).astype(float)
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    result_df = build_index(vectors, pivots=16, prefix_length=4).search(
        vectors.filter("vec_id % 7 = 0"), first_rerank=300
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        brute_force(spark, vectors, 7)
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_embeddings, 10)])
    )
    result_df = build_index(vectors).search(
        vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [(0, 1, 2, 0.0), (0, 2, 1, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_is_empty_without_other_vectors(spark, rows):
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    assert (
        build_index(vectors)
        .search(make_df(spark, VECTORS_SCHEMA, [(0, [1.0])]))
        .collect()
        == []
    )


def test_nearest_embeddings_query_has_high_recall(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    exact_df = brute_force(
        spark, queries.read_table(spark, data_dir, "embeddings"), 100
    )
    assert compute_recall(queries.nearest_embeddings(spark, data_dir), exact_df) >= 0.95
