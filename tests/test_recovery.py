"""Tests for recovering lost API responses from a document folder. Files are synthetic, some deliberately corrupt."""

import os
from datetime import datetime

from dinelink.cli import main
from dinelink.endpoints import GOOGLE_SEARCH
from dinelink.jobs import logs
from dinelink.jobs.recovery import recover_documents
from dinelink.sources.files import Folder
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_logged_response, make_df
from tests.support.stops import run_with_crash_after_each_table

FILES = {
    "1.json": (b"{}", "logged"),
    "2.json": (b'{"rating": 4}', "recovered"),
    "3.json": (b"", "malformed"),
    "4.json": (b'{"name": "\xff"}', "malformed"),
    "5.txt": (b"{}", "bad_name"),
    "None.json": (b"[", "bad_name"),
}


def seed_warehouse(warehouse, folder):
    folder.mkdir()
    for name, (content, _) in FILES.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, ns=(0, 86_400_000_007_000))
    log_df = make_df(
        warehouse.spark,
        logs.STORED_LOG_SCHEMA,
        [
            make_logged_response(1, {}),
            make_logged_response(1, {}),
            make_logged_response(2, {"rating": 3}),
        ],
    )
    logs.get_or_create_log_table(warehouse, GOOGLE_SEARCH).append(log_df)


def test_recover_command_reports_outcome_per_file(spark, warehouse, tmp_path):
    seed_warehouse(warehouse, tmp_path / "files")
    cli_args = [
        warehouse.root.path,
        "google_search",
        str(tmp_path / "files"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["recover", *cli_args]) == 0
    outcomes = [(name, outcome) for name, (_, outcome) in FILES.items()]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "out")), "file_name", "outcome"
        )
        == outcomes
    )
    assert (
        collect_sorted_tuples(
            warehouse.table("reports", "refused_documents").read(),
            "file_name",
            "outcome",
        )
        == outcomes[2:]
    )


def test_document_is_recovered_exactly_once_with_file_mtime(spark, warehouse, tmp_path):
    seed_warehouse(warehouse, tmp_path / "files")
    folders = {GOOGLE_SEARCH: Folder(spark, str(tmp_path / "files"))}
    assert (
        run_with_crash_after_each_table(lambda: recover_documents(warehouse, folders))
        == 2
    )
    recovered_rows = collect_sorted_tuples(
        logs.read_rows_appended_by_run(warehouse, GOOGLE_SEARCH, "recovery"),
        "meta_osm_id",
        "response",
        "created_at",
    )
    assert recovered_rows == [(2, '{"rating": 4}', datetime(1970, 1, 2, 0, 0, 0, 7))]
    assert logs.read_logs(warehouse).count() == 4
