"""Helpers for inspecting physical plans and partition sizes."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
