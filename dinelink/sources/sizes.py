"""What the planner knows about the size of a DataFrame. Nothing here runs a job."""

from pyspark.sql import DataFrame


def will_be_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are within the session's broadcast threshold, so that a join with them shuffles nothing."""
    execution = rows._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold
