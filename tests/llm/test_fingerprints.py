"""Tests comparing one-permutation MinHash estimates with exact Jaccard similarities."""

from statistics import mean

import pytest
from pyspark.sql.functions import length

from dinelink.llm.fingerprints import Fingerprinter
from tests.llm.corpus import (
    documents,
    jaccard,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = make_df(spark, "one string, other string", pairs)
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("words", [12, 60, 1500])
def test_estimates_are_unbiased_regardless_of_empty_bin_count(spark, bits, words):
    prefixes = [generate_text(seed, 2 * words // 3) for seed in range(120)]
    pairs = [
        tuple(f"{prefix} {generate_text((side, prefix), words // 3)}" for side in "ab")
        for prefix in prefixes
    ]
    estimates = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    errors = [
        estimate - jaccard(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(mean(errors)) < 0.015
    assert mean(map(abs, errors)) < 0.06


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [(f"one {i}", f"other {i}") for i in range(300)]
    assert (
        0 == min(estimates := compute_similarities(spark, pairs))
        and max(estimates) < 0.1
    )


def test_same_normalized_words_produce_same_fingerprint(spark):
    long_text = generate_text(1, 300_000)
    assert (
        compute_similarities(
            spark,
            [(None, ""), ("", " \n"), ("Été\t là", "été là "), (long_text, long_text)],
        )
        == [1.0] * 4
    )


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 150_000)
    assert compute_similarities(
        spark, [(prefix, f"{prefix} {generate_text(2, 150_000)}")]
    ) == [pytest.approx(0.5, abs=0.1)]


def test_fingerprint_is_independent_of_other_rows(spark):
    rows = [(i % 3 or None, generate_text(i % 3, 2 + i % 3)) for i in range(50)]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(4)
    fingerprints = docs.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("packed")
    ).distinct()
    assert collect_sorted_tuples(fingerprints.select("doc_id", length("packed"))) == [
        (1, 128),
        (2, 128),
        (None, 128),
    ]


def test_handles_null_fingerprints_and_empty_input(spark):
    null_pairs = make_df(
        spark, "one binary, other binary", [(None, bytes(128)), (bytes(128), None)]
    )
    assert (
        collect_sorted_tuples(
            null_pairs.select(Fingerprinter().likeness("one", "other"))
        )
        == [(None,)] * 2
    )
    assert compute_similarities(spark, []) == []


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
