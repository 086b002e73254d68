"""Tests for the attention model's numerics and training, and for the exact unigram baseline."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from dinelink.llm import queries, unigram
from dinelink.llm.attention import RECENCY_SLOPE, AttentionModel, ModelShape
from dinelink.llm.lm_scoring import SubwordTokenizer, score_documents
from dinelink.llm.vocabulary import read_ranks
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples

SMALL_SHAPE = ModelShape(width=4, window=6, stride=4, classes=3, embeddings=8)
TOKEN_COUNTS = np.array([9, 0, 4, 7, 1, 2, 2, 5, 3, 2])
END_TOKEN_ID = len(TOKEN_COUNTS) - 1
WEIGHTS = np.random.default_rng(1).normal(0, 0.7, len(SMALL_SHAPE.initial_weights(0)))


def one_token_at_a_time(tokens):
    """Compute the reference log10 probability of `tokens` without batching, padding or masking."""
    params = SMALL_SHAPE.parts(WEIGHTS)
    priors = (TOKEN_COUNTS + 1) / (TOKEN_COUNTS + 1).sum()
    by_frequency = sorted(range(len(priors)), key=lambda token: -priors[token])
    token_to_row = {
        token: rank if rank < 4 else 4 + rank % 4
        for rank, token in enumerate(by_frequency)
    }
    token_to_class = {
        token: int(3 * priors[by_frequency[:rank]].sum())
        for rank, token in enumerate(by_frequency)
    }
    input_ids = [END_TOKEN_ID] * 3 + tokens
    log_prob = 0.0
    for position, target in enumerate([*tokens, END_TOKEN_ID]):
        context = input_ids[position // 4 * 4 : position + 3]
        embedded = (
            params["token"][[token_to_row[token] for token in context]]
            + params["position"][: len(context)]
        )
        attention_scores = (
            embedded @ (embedded[-1] @ params["query_key"]) / SMALL_SHAPE.width
        )
        attention = np.exp(
            attention_scores - RECENCY_SLOPE * np.arange(len(context))[::-1]
        )
        logits = (
            np.tanh(
                embedded[-1] + attention / attention.sum() @ embedded @ params["value"]
            )
            @ params["output"]
        )
        unnormalized_probs = [
            priors[token] * math.exp(logits[token_to_class[token]])
            for token in range(len(priors))
        ]
        log_prob += math.log10(unnormalized_probs[target] / sum(unnormalized_probs))
    return log_prob


def test_overlapping_windows_score_each_token_once_with_causal_context():
    rng = random.Random(1)
    texts = [
        rng.choices(range(END_TOKEN_ID), k=length) for length in (0, 1, 3, 4, 5, 8, 700)
    ]
    tokens = np.array([token for text in texts for token in text])
    lengths = np.array(list(map(len, texts)))
    scores = AttentionModel(SMALL_SHAPE, TOKEN_COUNTS, WEIGHTS).log10_probabilities(
        tokens, lengths
    )
    assert list(scores) == pytest.approx(list(map(one_token_at_a_time, texts)))


def test_gradient_matches_finite_differences():
    tokens = np.random.default_rng(2).integers(END_TOKEN_ID, size=17)
    lengths = np.array([11, 0, 6])

    def loss(weights):
        scores = AttentionModel(SMALL_SHAPE, TOKEN_COUNTS, weights).log10_probabilities(
            tokens, lengths
        )
        return -scores.sum() * math.log(10) / (lengths + 1).sum()

    model = AttentionModel(SMALL_SHAPE, TOKEN_COUNTS, WEIGHTS)
    numerical_grad = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-6
        for step in np.eye(len(WEIGHTS)) * 1e-6
    ]
    assert list(model.gradient(next(model.windows(tokens, lengths)))) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_subsequent_batches_reuse_activation_buffers():
    shape = ModelShape()
    model = AttentionModel(shape, TOKEN_COUNTS, shape.initial_weights(0))
    windows = next(model.windows(np.arange(5000) % END_TOKEN_ID, np.array([5000])))
    first_grad = model.gradient(windows).copy()
    tracemalloc.start()
    try:
        second_grad = model.gradient(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < windows.targets.size * shape.width * first_grad.itemsize
    assert np.array_equal(first_grad, second_grad)


@pytest.mark.parametrize("affinity", [-1e4, 1e4])
def test_extreme_attention_scores_are_clipped(affinity):
    def compute_scores(query_key):
        weights = np.abs(WEIGHTS)
        SMALL_SHAPE.parts(weights)["query_key"][:] = query_key
        return list(
            AttentionModel(SMALL_SHAPE, TOKEN_COUNTS, weights).log10_probabilities(
                np.arange(END_TOKEN_ID), np.array([2, 7])
            )
        )

    assert compute_scores(affinity) == pytest.approx(compute_scores(0), rel=1e-12)


def test_tokenizer_encodes_each_word_in_256_character_chunks(spark):
    texts = [
        None,
        "",
        " \t",
        "The CAT\nthe\xa0cat été",
        "é" * 255 + " " + "y" * 256 + " " + "the" * 300,
    ]
    tokenizer = SubwordTokenizer(read_ranks())
    reference = tiktoken.Encoding(
        "plain", pat_str="(?s).{1,256}", mergeable_ranks=read_ranks(), special_tokens={}
    )
    encoded = (
        documents(spark, enumerate(texts))
        .select("doc_id", tokenizer.encode("text"))
        .sort("doc_id")
        .collect()
    )
    for text, (_, ids) in zip(texts, encoded, strict=True):
        words = [f" {word.decode()}" for word in (text or "").encode().lower().split()]
        expected = [
            token for word in words for token in reference.encode_ordinary(word)
        ]
        assert list(np.frombuffer(ids, tokenizer.id_type)) == expected


def test_scans_input_once_for_word_counts_and_once_for_both_scores(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"text number {doc_id}"

    docs = spark.range(10, numPartitions=1).select(
        col("id").alias("doc_id"), read_text("id").alias("text")
    )
    assert len(score_documents(docs, lit(False), portions=1).collect()) == 10
    assert read_count.value == 20


def test_held_out_texts_score_higher_when_following_learned_cross_word_rule(spark):
    rng = random.Random(3)
    completions = {"cat": "one", "dog": "two", "sun": "red", "sea": "old"}

    def make_text(follows_rule):
        subjects = rng.choices(list(completions), k=100)
        return " ".join(
            f"{s} is {completions[s if follows_rule else rng.choice(subjects)]}"
            for s in subjects
        )

    docs = documents(
        spark, [(doc_id, make_text(doc_id >= 20)) for doc_id in range(2400)]
    ).repartition(2)
    scored = score_documents(docs, col("doc_id") < 40, epochs=2).filter("held_out")
    scores = [score for _, score in collect_sorted_tuples(scored, "doc_id", "score")]
    assert max(scores[:20]) + 30 < min(scores[20:])
    assert min(scores[20:]) > 1.5 * 100 * math.log10(1 / 4)


@pytest.mark.parametrize("frequent_words", [0, 5, 10_000])
def test_unigram_scores_are_exact_regardless_of_broadcast_size(spark, frequent_words):
    texts = [
        None,
        "",
        "Été ÉTÉ\vété\xa0là " + "x" * 99,
        *(generate_text(seed, 40, "abAB") for seed in range(30)),
    ]
    tokens = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    counts = Counter(token for text in tokens[:20] for token in text)
    smoothed_total = counts.total() + len(counts) + 1

    docs = documents(spark, enumerate(texts))
    scored = collect_sorted_tuples(
        unigram.train(docs.filter("doc_id < 20")).score(
            docs, ["doc_id"], frequent_words
        )
    )
    assert [row[1:3] for row in scored] == [
        (len(text), sum(token in counts for token in text)) for text in tokens
    ]
    expected = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in text)
        for text in tokens
    ]
    assert [row[3] for row in scored] == pytest.approx(expected, rel=1e-12)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice over"),
        (3, "Twice over"),
        (None, "twice  over"),
        (4, "y" * 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, generate_text(1, 100_000))])
    )
    scored = score_documents(docs, col("doc_id") == 5)
    assert collect_sorted_tuples(
        scored, "doc_id", "held_out", "n_tokens", "train_tokens"
    ) == [
        (doc_id, doc_id == 5, num_tokens, 13)
        for doc_id, num_tokens in [
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 3),
            (4, 2),
            (5, 100_001),
            (None, 3),
        ]
    ]
    scores = dict(collect_sorted_tuples(scored, "doc_id", "score"))
    assert all(-math.inf < score < 0 for score in scores.values())
    assert (scores[1], scores[3]) == pytest.approx((scores[2], scores[None]))


def test_subword_distribution_is_uniform_without_training_data(spark):
    (row,) = score_documents(documents(spark, [(1, "the cat")]), lit(True)).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.n_subwords,
    ) == (3, 0, 0, 0.0, 3)
    assert row.score == pytest.approx(-3 * math.log10(len(read_ranks()) + 1))
    assert score_documents(documents(spark, []), lit(False)).collect() == []


def test_trained_model_beats_subword_frequency_baseline_on_held_out_sample(
    spark, sample_dir
):
    trained = queries.language_model_scores(spark, sample_dir).filter("held_out")
    held_out = col("doc_id").isin([row.doc_id for row in trained.collect()])
    untrained = score_documents(
        queries.read_table(spark, sample_dir, "documents"), held_out, epochs=0
    )
    assert (
        trained.agg(F.sum("score")).first()[0]
        > 0.95 * untrained.filter("held_out").agg(F.sum("score")).first()[0]
    )
