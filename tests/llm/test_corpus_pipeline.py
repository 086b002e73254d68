"""Tests for the corpus pipeline, using a corpus with one targeted case per stage."""

from collections import Counter

import corpus_pipeline
from dinelink.sources.scratch import materialized
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.comparing import collect_sorted_tuples


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved", "xa", f"src{doc_id % 3}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (40, None, None, None),
        (41, "12 34", "xa", "src0"),
        (42, "all rights reserved", "xa", "src0"),
    ]
    rows += [
        (43, f"{clean_texts[5]} again", None, None),
        rows[7],
        (None, clean_texts[9], "xa", "src0"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialized(stage(spark, results[-1], "unused")))
    _, language_filtered, line_deduped, doc_deduped, mixed, encoded = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert {
        doc_id for doc_id, in collect_sorted_tuples(language_filtered, "doc_id")
    } == {*clean_texts, 42, 43, None}
    assert {doc_id for doc_id, in collect_sorted_tuples(line_deduped, "doc_id")} == {
        *clean_texts,
        43,
        None,
    }
    assert collect_sorted_tuples(doc_deduped, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    ]
    assert Counter(source for source, in collect_sorted_tuples(mixed, "source")) == {
        "src0": 20,
        "src1": 17,
        "src2": 8,
    }
    assert collect_sorted_tuples(encoded, "doc_id", "lossless") == [
        (doc_id, True) for doc_id, in collect_sorted_tuples(mixed, "doc_id")
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_output_matches_direct_run(spark, test_data, tmp_path):
    input_dir = str(test_data / "sf0.001")
    output_dir = str(tmp_path / "tokens")
    corpus_pipeline.main([input_dir, output_dir])
    assert (
        collect_sorted_tuples(spark.read.parquet(output_dir))
        == collect_sorted_tuples(corpus_pipeline.run(spark, input_dir))
        != []
    )
