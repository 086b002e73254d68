"""Corpus operators that shuffle return the same rows when lost shuffle output is recomputed."""

import pytest

from dinelink.llm import queries
from dinelink.llm.permutation_index import build_index
from tests.support.comparing import assert_same_rows
from tests.support.losses import run_with_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.common_line_removal, queries.archive_round_trip],
)
def test_shuffle_loss_does_not_drop_or_duplicate_rows(spark, test_data, query):
    before, after = run_with_shuffle_loss(
        spark, lambda: query(spark, str(test_data / "sf0.001"))
    )
    assert before.num_rows
    assert_same_rows(after, before)


def test_salted_shard_search_is_complete_after_shuffle_loss(
    spark, test_data, tiny_slices
):
    vectors = queries.read_table(spark, str(test_data / "sf0.001"), "embeddings")
    index = build_index(vectors, pivots=8)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    _, after = run_with_shuffle_loss(
        spark,
        lambda: index.search(
            query_vectors, probes=8, vectors_per_shard=64, queries_per_block=8
        ),
    )
    assert_same_rows(after, index.exact_search(query_vectors).toArrow())
