"""Tests for line deduplication, using hand-written cases and the reference SQL."""

import random
import re

from dinelink.llm import line_dedup, queries, sql
from dinelink.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import run_duckdb_query, documents, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_sorted_tuples
from tests.support.plans import get_plan_text
from tests.support.sessions import session_settings


def run_line_dedup(docs, **options):
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs, **options), counts=True)
    return collect_sorted_tuples(deduped, "doc_id", "text", "n_lines", "n_dropped")


def test_line_keys_ignore_ascii_case_and_padding_and_count_once_per_document(spark):
    texts = ["Menu\nÉté\n\nown\nown", " MENU\v\r\nété\n \nmenu", "\xa0menu\n"]
    assert run_line_dedup(documents(spark, enumerate(texts)), min_documents=2) == [
        (0, "Été\n\nown\nown", 5, 1),
        (1, "été\n ", 4, 2),
        (2, "\xa0menu\n", 2, 0),
    ]


def test_default_threshold_is_ten_documents(spark):
    docs = documents(
        spark, [(doc_id, "nine\nten" if doc_id else "ten") for doc_id in range(10)]
    )
    assert run_line_dedup(docs) == [
        (0, "", 1, 1),
        *((doc_id, "nine", 2, 1) for doc_id in range(1, 10)),
    ]


def test_keep_first_retains_first_occurrence_across_range_partitions(spark):
    docs = documents(
        spark, [(doc_id, f"own {doc_id}\nhot\nhot") for doc_id in range(300, 0, -1)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduped = run_line_dedup(docs, min_documents=300, keep_first=True)
    assert deduped == [
        (1, "own 1\nhot", 3, 1),
        *((doc_id, f"own {doc_id}", 3, 2) for doc_id in range(2, 301)),
    ]


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = [
        "common" if position in (63, 64, 100_000) else f"line {position}"
        for position in range(120_000)
    ]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "common"), (3, "untouched")])
    bitmaps = collect_sorted_tuples(
        build_keep_bitmaps(docs, min_documents=2), "doc_id", "keep"
    )
    assert bitmaps == [
        (1, [(0, 2**63 - 1), (0, ~1), (1560, ~(1 << 32))]),
        (2, [(0, ~1)]),
    ]
    assert run_line_dedup(docs, min_documents=2)[0][1] == "\n".join(
        line for line in lines if line != "common"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice\nshared"),
        (3, "twice\nshared"),
        (None, "shared\nrest"),
        (3, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert run_line_dedup(docs, min_documents=2) == [
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "other", 1, 0),
        *[(3, "twice", 2, 1)] * 2,
        (None, "rest", 2, 1),
    ]
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents=2))
    assert deduped.columns == docs.columns and set(
        collect_sorted_tuples(deduped, "keep", "n_lines")
    ) == {("own", "own")}
    assert run_line_dedup(documents(spark, [])) == []


def test_plans_use_no_python_udfs_and_one_range_shuffle(spark, monkeypatch):
    plans, materialize = [], line_dedup.materialized
    monkeypatch.setattr(
        line_dedup,
        "materialized",
        lambda df: plans.append(get_plan_text(df)) or materialize(df),
    )
    docs = documents(spark, [(1, "line")])
    plans.append(get_plan_text(apply_bitmaps(docs, build_keep_bitmaps(docs))))
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    assert re.findall(r"(\w+)partitioning", plans[1]) == ["range"]


def test_query_matches_reference_sql_on_random_and_sample_data(
    spark, tmp_path, sample_dir
):
    rng = random.Random(1)
    lines = [
        f"{pad}{word}{i}"
        for pad in ("", "\t")
        for word in ("a", "A", "é")
        for i in range(200)
    ] + [""]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(150))) for _ in range(60)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for input_dir in (str(tmp_path), sample_dir):
        expected = run_duckdb_query(
            sql.COMMON_LINE_REMOVAL,
            documents=queries.read_table(spark, input_dir, "documents"),
        )
        assert_same_rows(
            queries.common_line_removal(spark, input_dir).toArrow(), expected
        )
