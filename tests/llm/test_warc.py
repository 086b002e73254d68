"""Tests for WARC archives. All pages are synthetic, and any archive corruption is intentional."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

from dinelink.llm import queries, sql, warc
from dinelink.llm.warc_records import parse_header_fields, serialize_record
from dinelink.sources.files import Folder
from tests.llm.corpus import run_duckdb_query, generate_text, with_conflicting_columns
from tests.support.comparing import assert_same_rows, collect_sorted_tuples
from tests.support.rows import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_text(1, 400_000).encode(),
    bytes(range(256)),
]
RECORDS = [
    serialize_record({"WARC-Type": "resource", "WARC-Target-URI": f"urn:{n}"}, b)
    for n, b in enumerate(BLOCKS)
]
STREAM = b"".join(RECORDS)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def normalised(spark, tmp_path):
    def normalise_archives(**archives):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, content in archives.items():
            (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
        archives_df = warc.list_archives(Folder(spark, str(tmp_path / "in")))
        return warc.normalise(
            archives_df.union(archives_df), Folder(spark, str(tmp_path / "out"))
        )

    return normalise_archives


def test_each_record_is_a_gzip_member_at_its_indexed_offset(normalised):
    split_mid_record = gzip.compress(STREAM[:77]) + gzip.compress(STREAM[77:])
    results = normalised(whole=gzip.compress(STREAM), cut=split_mid_record).collect()
    assert [(row.records, row.error) for row in results] == [(4, None)] * 2
    for row in results:
        content, entries = to_local_path(row.path).read_bytes(), map(
            json.loads, to_local_path(row["index"]).read_text().splitlines()
        )
        assert [
            gzip.decompress(content[e["offset"] : e["offset"] + e["length"]])
            for e in entries
        ] == RECORDS
        assert gzip.decompress(content) == STREAM


def test_index_filter_fetches_single_record(normalised):
    index = warc.read_index(normalised(whole=gzip.compress(STREAM)))
    assert collect_sorted_tuples(
        warc.read_records(index.filter(col("url") == "urn:3")), "payload"
    ) == [(BLOCKS[3],)]


def test_recovers_records_preceding_corruption(normalised, tmp_path):
    valid_archive = gzip.compress(STREAM)
    corrupt_archives = {
        "a": valid_archive[: len(valid_archive) // 2],
        "b": gzip.compress(RECORDS[0] + b"junk"),
        "c": b"no gzip at all",
    }
    results = sorted(normalised(**corrupt_archives).collect())
    assert all(row.error for row in results)
    recovered = [
        gzip.decompress(to_local_path(row.path).read_bytes()) for row in results
    ]
    assert recovered == [b"".join(RECORDS[:2]), RECORDS[0], b""]
    assert [row.records for row in results] == [2, 1, 0]
    assert len(list((tmp_path / "out").iterdir())) == 6


def test_unfolds_multiline_header_fields():
    assert parse_header_fields(
        b"WARC/1.0\r\nA-Name: one\r\n\ttwo\r\nB:x:y\r\n\r\n"
    ) == {"a-name": "one two", "b": "x:y"}


def test_hot_page_duplicates_become_revisits_of_smallest_id(
    spark, tmp_path, tiny_slices
):
    htmls = [
        None,
        "",
        None,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "\r\n\r\n" * 300_000,
        *["copy " * 30] * 60,
    ]
    pages = with_conflicting_columns(
        make_df(
            spark, PAGES_SCHEMA, [(50 - n, None, html) for n, html in enumerate(htmls)]
        )
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archive_round_trip(spark, str(tmp_path))
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(sql.ARCHIVED_PAGES, pages=pages)
    )
    assert collect_sorted_tuples(result_df.groupBy("refers_to").count()) == [
        (-17, 59),
        (44, 1),
        (None, 8),
    ]


def test_writing_edge_case_pages_is_idempotent(spark, tmp_path):
    html = "<p>made up</p>" * 10
    rows = [
        (1, "http://a.example/é x\r\nForged: 1", html),
        (2, None, html),
        (2, None, html),
        (None, "", html),
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows)
    folder = Folder(spark, str(tmp_path / "written"))

    def write_archives():
        archives_df = warc.write_pages(
            pages, folder, datetime(2025, 1, 1, tzinfo=UTC), file_bytes=1
        )
        return archives_df, {
            path: path.read_bytes() for path in (tmp_path / "written").iterdir()
        }

    (archives_df, files), (_, rerun_files) = write_archives(), write_archives()
    assert files == rerun_files and len(files) == 4
    records = warc.read_records(
        warc.read_index(
            warc.normalise(archives_df, Folder(spark, str(tmp_path / "out")))
        )
    )
    fields = [
        col("fields")[name] for name in ("page-id", "warc-type", "warc-target-uri")
    ]
    assert collect_sorted_tuples(records.select(*fields, length("payload"))) == [
        ("1", "response", "http://a.example/%C3%A9%20x%0D%0AForged:%201", 140),
        *[("2", "revisit", "about:blank", 0)] * 2,
        (None, "response", "about:blank", 140),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        sql.ARCHIVED_PAGES, pages=queries.read_table(spark, sample_dir, "pages")
    )
    assert_same_rows(queries.archive_round_trip(spark, sample_dir).toArrow(), expected)
