"""Tests comparing the Jaccard join with brute force, and its Bayesian pruning with numerical integration."""

import random

import numpy as np
import pytest

from dinelink.llm import queries, sql
from dinelink.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from dinelink.llm.minhash import SimilarityConfig, filter_candidate_pairs
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    jaccard,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_sorted_tuples
from tests.support.sessions import session_settings


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= 0.8]
        for left in shingle_sets
    ]
    labels = list(range(len(texts)))
    while (
        new_labels := [min(labels[j] for j in neighbours) for neighbours in adjacency]
    ) != labels:
        labels = new_labels
    return [
        (doc_id, labels[doc_id], len(adjacency[doc_id]) - 1)
        for doc_id in range(len(texts))
    ]


def test_needed_matches_is_minimum_count_meeting_posterior_tolerance():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= config.threshold].sum() / density.sum()

    min_matches = config.needed_matches()
    assert list(min_matches) == [32, 64, 96, 128, 160]
    assert all(
        posterior(m - 1, n) < config.tolerance <= posterior(m, n)
        for n, m in min_matches.items()
    )


def test_prunes_pair_on_early_mismatches_despite_later_matches():
    signatures = np.zeros((3, 160), np.uint16)
    signatures[1, :30] = 1
    signatures[2, ::5] = 1
    _, right_indices = filter_candidate_pairs(
        signatures,
        np.array([0, 0]),
        np.array([1, 2]),
        SimilarityConfig().needed_matches(),
    )
    assert list(right_indices) == [2]


@pytest.mark.parametrize("texts_per_block", [512, 7])
def test_link_counts_and_clusters_match_brute_force(
    spark, tiny_slices, texts_per_block
):
    rng = random.Random(1)
    shared_prefix = generate_text("passage", 60)
    variants = [
        apply_random_edits(generate_text("crowd", 120), rng, rng.randrange(4))
        for _ in range(90)
    ]
    edit_chain = [generate_text("chain", 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    texts = (
        variants
        + edit_chain
        + [f"{shared_prefix} {generate_text(i, i)}" for i in range(40)]
    )
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_tuples(
            cluster_near_duplicates(
                documents(spark, enumerate(texts)), texts_per_block=texts_per_block
            )
        )
    assert actual == brute_force(texts)


def test_large_cluster_counts_all_links_including_borderline_matches(spark):
    base_text = generate_text("crowd", 150)
    num_copies = 30_000
    texts = [f"{base_text} {i}" for i in range(num_copies)] + [
        f"{base_text} {generate_text(n, n)}" for n in (30, 40)
    ]
    cluster_counts = (
        cluster_near_duplicates(documents(spark, enumerate(texts)))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert collect_sorted_tuples(cluster_counts) == [
        (0, num_copies, num_copies + 1),
        (num_copies + 1, 0, 1),
    ]


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_text("at", 104)
    below_threshold = generate_text("under", 104)
    texts = [
        at_threshold,
        " ".join(at_threshold.split()[:84]),
        below_threshold,
        " ".join(below_threshold.split()[:83]),
    ]
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(clusters) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 260_000)
    duplicate_text = generate_text("twice", 30)
    rows = [
        (1, None),
        (2, " "),
        (3, "Too short"),
        (4, "too  SHORT"),
        (5, "too short too"),
        (6, long_text),
        (7, f"x {long_text}"),
    ]
    rows += [
        (8, duplicate_text),
        (8, duplicate_text),
        (None, f"{duplicate_text} more"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_tuples(cluster_near_duplicates(docs)) == [
        *[(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1), (5, 5, 0), (6, 6, 1), (7, 6, 1)],
        *[(8, 8, 2), (8, 8, 2), (None, 8, 2), (None, None, 0)],
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_tuples(deduped, "doc_id", "text") == [
        rows[0],
        rows[2],
        rows[4],
        rows[5],
        (8, duplicate_text),
        (None, "alone"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "only one")]])
def test_empty_and_single_row_inputs_are_unchanged(spark, rows):
    assert (
        collect_sorted_tuples(
            drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(threshold=0.5)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        sql.NEAR_DUPLICATE_CLASSES,
        documents=queries.read_table(spark, sample_dir, "documents"),
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )
