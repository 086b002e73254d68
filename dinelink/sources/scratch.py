"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinelink.session import run_concurrently

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, without creating it."""
    parent = _scope_folder.get() or f"{_get_shared_dir(spark).rstrip('/')}/dinelink"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write all scratch data within the context to a new directory, and delete it on exit.

    DataFrames created in the context can't be used after it exits, so write any results to permanent storage first.
    """
    path = scratch_path(spark, "scope")
    scope_dir = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = scope_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(scope_dir)
    token = _scope_folder.set(path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(scope_dir, True)


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse by writing them to scratch storage and reading them back.

    The Parquet copy survives executor loss and truncates the lineage. Unlike a checkpoint, it supports column
    pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialized, df) for df in dfs)
    )


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dinelink-"))
    return sc.getCheckpointDir()
