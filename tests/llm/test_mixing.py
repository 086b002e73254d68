"""Tests for source mixing: target sizes, flow allocation against brute force, and document sampling."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from dinelink.llm import flow, mixing, queries
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df


def count_words_per_source(allocation_df):
    word_counts = Counter()
    for row in allocation_df.collect():
        word_counts[row.source] += row.size * row.copies
    return word_counts


def test_capped_source_shortfall_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert mixing.compute_capped_targets(sizes, weights, 600, 2) == {
        "a": 20,
        "b": 200,
        "c": 380,
        "d": 0,
    }
    assert mixing.compute_capped_targets(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_allocation_is_min_cost_max_flow(seed, monkeypatch):
    monkeypatch.setattr(flow, "STEPS_PER_PASS", 2)
    rng = random.Random(seed)
    patterns = [rng.sample("abc", rng.randint(1, 2)) for _ in range(4)]
    sizes = rng.choices([0, 2, 4], k=4)
    quotas = {source: rng.randrange(9) for source in "abc"}

    def objective(allocation):
        cost = sum(
            (word // (size // 2) + 1) ** 2
            for words, size in zip(allocation, sizes)
            for word in range(words)
        )
        return sum(allocation), -cost

    def is_feasible(allocation):
        """Check Hall's condition: no subset of patterns supplies more than the total quota of its sources."""
        subsets = [
            subset for count in range(1, 5) for subset in combinations(range(4), count)
        ]
        source_sets = [
            {source for i in subset for source in patterns[i]} for subset in subsets
        ]
        return all(
            sum(allocation[i] for i in subset) <= sum(map(quotas.get, sources))
            for subset, sources in zip(subsets, source_sets)
        )

    flows = flow.allocate_quotas(patterns, sizes, quotas, max_repeats=2)
    assert all(
        0
        <= sum(pattern_flow.get(source, 0) for pattern_flow in flows)
        <= quotas[source]
        for source in quotas
    )
    assert min(words for pattern_flow in flows for words in pattern_flow.values()) >= 0
    optimum = max(
        map(
            objective,
            filter(is_feasible, product(*(range(2 * size + 1) for size in sizes))),
        )
    )
    assert objective([sum(pattern_flow.values()) for pattern_flow in flows]) == optimum


def test_shared_documents_are_assigned_to_source_below_quota(spark):
    memberships = (
        [["web"]] * 60
        + [["web", "books"]] * 10
        + [["books", "web", "web"]] * 10
        + [["books"]] * 20
    )
    rows = [(doc_id, "one two", sources) for doc_id, sources in enumerate(memberships)]
    allocation_df = mixing.mix(
        make_df(spark, "doc_id long, text string, source array<string>", rows),
        {"web": 3, "books": 2},
    )
    assert count_words_per_source(allocation_df) == {"web": 120, "books": 80}
    assert {
        copies for _, copies in allocation_df.groupBy("doc_id").sum("copies").collect()
    } == {1}


def test_mix_depends_on_seed_not_partitioning(spark):
    docs = documents(
        spark,
        [
            (n, "word " * (1 + n % 7), None, "hot" if n % 3 else "rare")
            for n in range(900)
        ],
    )
    weights = {"hot": 1, "rare": 1}
    baseline = collect_sorted_tuples(mixing.mix(docs.coalesce(1), weights))
    assert (
        baseline
        == collect_sorted_tuples(mixing.mix(docs.repartition(7), weights))
        != collect_sorted_tuples(mixing.mix(docs, weights, seed=1))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (None, "x\vy", None, "b"),
        (4, "word " * 300_000, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *[(5, "no\xa0break", None, "b")] * 2])
    )
    allocation_df = mixing.mix(docs, [5, 2, 1], total_share=2)
    assert collect_sorted_tuples(
        allocation_df, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
        (4, 300_000, 300_000, 600_000.0, 2),
        *[(5, 1, 4, 8.0, 2)] * 2,
        (None, 2, 4, 8.0, 2),
    ]
    resampled_df = mixing.resample_documents(docs, allocation_df)
    assert resampled_df.columns == docs.columns
    assert collect_sorted_tuples(resampled_df, "doc_id", "copies") == [
        (doc_id, "own") for doc_id in (4, 4, 5, 5, 5, 5, None, None)
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mixing.resample_documents(docs, mixing.mix(docs, [1])).collect() == []


def test_rejects_too_many_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="combinations of sources"):
        mixing.mix(documents(spark, [(n, "x", None, str(n)) for n in range(3)]), [1])


def test_query_meets_targets_within_half_a_document(spark, sample_dir):
    allocation_df = queries.source_mix(spark, sample_dir)
    rows = allocation_df.collect()
    word_counts = count_words_per_source(allocation_df)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )
    for source, target in targets.items():
        assert (
            abs(word_counts[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1
        )
