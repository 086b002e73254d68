import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from dinelink import schemas
from dinelink.operators.ranking import Desc
from dinelink.sources.documents import read_documents, write_documents
from dinelink.sources.files import Folder
from dinelink.sources.scratch import (
    materialize_all,
    materialized,
    scratch_path,
    scratch_scope,
)
from dinelink.sources.sinks import KeyedTable, append_new
from dinelink.sources.sizes import will_be_broadcast
from dinelink.sources.warehouse import Warehouse
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df, make_inspection, write_parquet
from tests.support.sessions import session_settings
from tests.support.stops import SimulatedCrash, crash_before_commit


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "numbers")


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, table):
    table.replace(spark.range(3), {"source": "first"})
    original_df = table.read()
    table.replace(original_df.select((col("id") * 10).alias("id")))
    table.append(spark.range(1))
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (10,), (20,)]
    assert (
        collect_sorted_tuples(original_df)
        == collect_sorted_tuples(table.read(table.version(1)))
        == [(0,), (1,), (2,)]
    )
    assert table.current().notes == {"source": "first"}
    assert table.superseded_paths() == table.version(1).paths


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(100).select((1 / (col("id") - 99)).cast("long").alias("id"))
        )
    with crash_before_commit(table.path), pytest.raises(SimulatedCrash):
        table.append(spark.range(5))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_write_based_on_stale_version_is_rejected(spark, table):
    table.replace(spark.range(1))
    stale_version = table.current()
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.replace(table.read(stale_version), base=stale_version)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_compaction_rewrites_only_appends_since_last_compaction(spark, table):
    path_history = []
    for i in range(6):
        table.append(spark.range(i, i + 1))
        table.compact(min_folders=2)
        path_history.append(table.current().paths)
    assert [len(paths) for paths in path_history] == [1, 2, 2, 3, 3, 4]
    assert path_history[-1][:2] == path_history[2]
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(6)]


def test_create_if_missing_creates_table_only_once(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_missing(spark.range(1).schema)
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.append(spark.range(1))
    table.create_if_missing(schemas.VENUES)
    assert collect_sorted_tuples(table.read()) == [(0,)]
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1).toDF("other"))


def test_copied_warehouse_reads_its_own_files(spark, table, tmp_path):
    table.replace(spark.range(1))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    files = (
        Warehouse(spark, str(tmp_path / "copy"))
        .table("raw", "numbers")
        .read()
        .inputFiles()
    )
    assert files and all("/copy/raw/numbers/" in uri for uri in files)


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "é"


def test_append_new_deduplicates_by_key(spark, table):
    for rows in ([(1,), (1,), (None,)], [(None,), (2,), (1,)]):
        append_new(table, make_df(spark, "id long", rows), ["id"])
    assert collect_sorted_tuples(table.read()) == [(1,), (2,), (None,)]


def test_keyed_table_keeps_top_row_per_key_and_respects_max_parts(spark, table):
    keyed_table = KeyedTable(table, ["id"], [Desc("day")], max_parts=2)
    for rows in ([(1, 5), (2, 1)], [(1, 3)], [(2, 2), (3, 1)], [(3, 0), (3, 4)]):
        keyed_table.upsert(make_df(spark, "id long, day long", rows))
        assert len(table.current().paths) <= 2
    assert collect_sorted_tuples(keyed_table.read()) == [(1, 5), (2, 2), (3, 4)]


def test_exports_are_stored_by_date_as_files_or_folders(spark, tmp_path):
    root = tmp_path / "a folder with spaces"
    exports = Warehouse(spark, str(root)).inspection_exports
    snapshot_dates = [date(2025, 6, day) for day in (1, 2, 3)]
    assert exports.read_all().isEmpty()

    write_parquet(
        root / "bronze/inspection_exports/2025-06-01.parquet",
        schemas.INSPECTIONS,
        [make_inspection("file")],
    )
    exports.land(
        snapshot_dates[1],
        make_df(spark, schemas.INSPECTIONS, [make_inspection("landed")]).withColumn(
            "added", lit(1)
        ),
    )
    exports.land_all(
        make_df(
            spark,
            schemas.INSPECTION_EXPORTS,
            [
                make_inspection("bulk", snapshot_date=snapshot_date)
                for snapshot_date in snapshot_dates
            ],
        )
    )

    assert exports.dates() == snapshot_dates
    assert collect_sorted_tuples(
        exports.read(snapshot_dates[2]), "app_libelle_etablissement"
    ) == [("bulk",)]
    assert collect_sorted_tuples(
        exports.read_all(), "snapshot_date", "app_libelle_etablissement", "added"
    ) == [
        (snapshot_dates[0], "file", None),
        (snapshot_dates[1], "landed", 1),
        (snapshot_dates[2], "bulk", None),
    ]


def test_documents_round_trip_unchanged(spark, tmp_path):
    folders = {
        name: Folder(spark, str(tmp_path / "with space" / name)) for name in "abc"
    }
    schema = "endpoint string, meta_osm_id long, response string"
    documents = [
        ("a", -1, "\N{ZERO WIDTH NO-BREAK SPACE}{}\r\n"),
        ("a", 2**62, "寿司" * 50_000),
    ]
    write_documents(
        folders, make_df(spark, schema, [*documents, ("b", -1, "old"), ("c", 0, "")])
    )
    write_documents(folders, make_df(spark, schema, [("b", -1, "new")]))
    files_df = read_documents(
        folders | {"missing": Folder(spark, str(tmp_path / "missing"))}
    )
    actual_df = files_df.select(
        "endpoint", "meta_osm_id", col("content").cast("string")
    )
    assert collect_sorted_tuples(actual_df) == [
        *documents,
        ("b", -1, "new"),
        ("c", 0, ""),
    ]
    assert [path.name for path in (tmp_path / "with space" / "b").iterdir()] == [
        "-1.json"
    ]


def make_stub_session(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    assert scratch_path(make_stub_session("yarn", "hdfs://shared/"), "x").startswith(
        "hdfs://shared/dinelink/x-"
    )
    assert Path(scratch_path(make_stub_session("local[2]"), "x")).parents[1].is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_stub_session("yarn"), "x")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_input_paths(*dfs):
        return [Path(urlparse(uri).path) for df in dfs for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialized(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(
            materialized(spark.range(3)),
            *materialize_all(spark.range(1), spark.range(2)),
        )
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths) and all(
        path.exists() for path in unscoped_paths
    )


def test_incremental_read_works_across_compaction_but_not_overwrite(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    for i in range(3):
        table.append(spark.range(i, i + 1))
    table.compact(min_folders=2)
    table.append(spark.range(3, 4))
    assert collect_sorted_tuples(table.read(table.appended_between(1, 5))) == [
        (1,),
        (2,),
        (3,),
    ]
    table.replace(spark.range(1))
    assert table.appended_between(1, 6) is None


def test_broadcast_size_estimate_uses_file_sizes(spark):
    df = materialized(spark.range(1000))
    size_bytes = sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())
    assert will_be_broadcast(df)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(size_bytes - 1)}
    ):
        assert not will_be_broadcast(df)


def test_materialized_rows_are_computed_once(spark):
    df = materialized(spark.range(3).select(current_timestamp().alias("now")))
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df)
