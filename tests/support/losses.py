"""Simulate the loss of shuffle output caused by an executor failure."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.sessions import session_settings

_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_with_shuffle_loss(
    spark: SparkSession, query: Callable[[], DataFrame], min_lost: int = 1
) -> tuple[pa.Table, pa.Table]:
    """Return the query's results before and after forcing at least `min_lost` map outputs to be recomputed."""
    with session_settings(spark, _FORCE_SHUFFLE_CONF):
        result_df = query()
        before = result_df.toArrow()
        assert _drop_alternate_map_outputs(spark) >= min_lost
        return before, result_df.toArrow()


def _drop_alternate_map_outputs(spark: SparkSession) -> int:
    spark_env = spark._jsc.sc().env()
    shuffles = spark_env.mapOutputTracker().shuffleStatuses().iterator()
    lost_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        shuffle_status = shuffle._2()
        for map_index in range(shuffle._1() % 2, len(shuffle_status.mapStatuses()), 2):
            shuffle_status.removeMapOutput(
                map_index, spark_env.blockManager().blockManagerId()
            )
        lost_count += shuffle_status.findMissingPartitions().size()
    return lost_count
