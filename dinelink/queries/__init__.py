"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is either a warehouse root or a plain directory with one `<table>.parquet` per raw table. It is
treated as read-only: a query that runs a job uses its own warehouse under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dinelink.queries import (
    diagnostics,
    enrichment,
    exports,
    insights,
    jobs,
    linking,
    models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            models,
            jobs,
            enrichment,
            exports,
            linking,
            diagnostics,
            insights,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
