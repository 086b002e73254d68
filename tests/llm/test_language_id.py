"""Tests for language identification on synthetic languages and held-out sample documents."""

from itertools import chain

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from dinelink.llm import language_id, queries
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples

ALPHABETS = {"xa": "abcde", "xb": "cdefg", "xc": "αβγδε"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 50, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    invalid_rows = [(1, None, "never seen"), (2, "zzz zzz", None)]
    return language_id.train(
        with_conflicting_columns(documents(spark, rows + invalid_rows))
    )


def predict_languages(spark, model, texts):
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("predicted")
    )
    return [tuple(prediction) for _, prediction in collect_sorted_tuples(predictions)]


def test_identifies_unseen_texts_case_insensitively(spark, model):
    assert model.languages == list(ALPHABETS)
    texts = [
        generate_text("unseen", 10, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    assert predict_languages(spark, model, texts) == [
        (lang, pytest.approx(1)) for lang in ALPHABETS
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 ½ 🍣 _"])
        == [("und", 0.0)] * 4
    )


def test_unknown_language_scores_low_and_is_filtered_out(spark, model):
    unknown_text = generate_text(1, 30, "жзиклмн")
    with_loan_word = f"{generate_text('unseen', 30, ALPHABETS['xa'])} жизнь"
    (closest_lang, low_score), (lang, high_score) = predict_languages(
        spark, model, [unknown_text, with_loan_word]
    )
    assert closest_lang in ALPHABETS and low_score < 0.01
    assert (lang, high_score) == ("xa", pytest.approx(1))
    filtered = language_id.filter_by_language_score(
        documents(spark, enumerate([unknown_text, with_loan_word])), model
    )
    assert collect_sorted_tuples(filtered, "text") == [(with_loan_word,)]


def test_unseen_numbers_do_not_lower_language_score(spark):
    model = language_id.train(
        documents(spark, [(1, f"{generate_text(1, 5000)} 12345 " * 20, "xa")])
    )
    assert predict_languages(spark, model, [f"{generate_text(2, 3)} {7**99}"]) == [
        ("xa", pytest.approx(1))
    ]


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, ALPHABETS['xa'])} {generate_text(2, 200_000, ALPHABETS['xb'])}"
    assert predict_languages(spark, model, [text]) == [("xb", 1.0)]


def test_ngrams_are_independent_of_chunk_size_and_do_not_span_texts(monkeypatch):
    texts = pa.array(["", "a", generate_text(1, 20), "é🍣"])
    unchunked = sorted(chain.from_iterable(language_id._cells(texts)))
    assert len(unchunked) == sum(
        max(len(text) + 3 - size, 0)
        for text in texts.to_pylist()
        for size in (1, 2, 3, 4)
    )
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 5)
    assert sorted(chain.from_iterable(language_id._cells(texts))) == unchunked


def test_character_order_affects_prediction(spark):
    model = language_id.train(
        documents(spark, [(1, "abc " * 50, "forwards"), (2, "cba " * 50, "backwards")])
    )
    assert [lang for lang, _ in predict_languages(spark, model, ["abc", "cba"])] == [
        "forwards",
        "backwards",
    ]


def test_breaks_ties_by_prior_then_language_order(spark):
    tied_rows = [(1, "same", "xb"), (2, "same", "xa")]
    assert predict_languages(
        spark, language_id.train(documents(spark, tied_rows)), ["same"]
    ) == [("xa", 0.5)]
    ((lang, score),) = predict_languages(
        spark,
        language_id.train(documents(spark, tied_rows + tied_rows[:1]), 1e-9),
        ["same"],
    )
    assert (lang, score) == ("xb", pytest.approx(2 / 3, abs=0.001))


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, "abba bad"), (None, "abba bad"), (2, "42"), (3, None)])
    )
    filtered = language_id.filter_by_language_score(docs, model)
    assert (
        filtered.columns == docs.columns
        and collect_sorted_tuples(filtered, "text", "score")
        == [("abba bad", "own")] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    model = language_id.train(documents(spark, []))
    assert predict_languages(spark, model, ["word"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out = (
        queries.predicted_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert (
        held_out.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        >= 0.97
    )
