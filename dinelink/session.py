"""Spark session configuration and execution helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Reduce planning overhead: skip call-site capture per column expression and reuse compiled code across builds.
PLANNING_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Performance defaults, applied only if not already set in the cluster configuration. They don't affect results.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "dinelink", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration both take precedence over `TUNING_CONF`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**PLANNING_CONF, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONF.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a builder of large column expressions per SparkContext, since the expressions live in the JVM."""
    cached = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Result:
        return cached(SparkContext.getOrCreate(), *args)

    return wrapper


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to `repartition` prevents adaptive query execution
    from coalescing partitions that are small in bytes but expensive to process."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as concurrent Spark jobs, waiting for all of them before returning or raising an error."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
