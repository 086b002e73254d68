"""Queries that run a streaming job over all landed data in a scratch warehouse and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from dinelink.jobs.logs import read_logs
from dinelink.queries.inputs import Inputs
from dinelink.streaming import exports, ratings, replies


def stream_reply_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid landed API call to the three initially empty response logs and return the logs."""
    warehouse = Inputs(spark, data_dir).warehouse()
    replies.start_reply_ingest(warehouse).awaitTermination()
    return read_logs(warehouse)


def stream_call_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and throttled API calls in 15-minute windows. These calls never appear in the response logs."""
    warehouse = Inputs(spark, data_dir).warehouse()
    replies.start_call_failures(warehouse).awaitTermination()
    return warehouse.table("live", "call_failures").read().drop("call_date")


def stream_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each endpoint's remaining monthly quota by day."""
    warehouse = Inputs(spark, data_dir).warehouse()
    replies.start_quota_usage(warehouse).awaitTermination()
    return warehouse.table("live", "quota_usage").read()


def stream_search_details_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each Tripadvisor details response to its originating search."""
    warehouse = Inputs(spark, data_dir).warehouse()
    replies.start_search_details_pairs(warehouse).awaitTermination()
    return warehouse.table("live", "search_details_pairs").read().drop("call_date")


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's latest rating from each rating API."""
    warehouse = Inputs(spark, data_dir).warehouse(
        "google_responses", "tripadvisor_details"
    )
    ratings.start_latest_ratings(warehouse).awaitTermination()
    return ratings.latest_ratings(warehouse)


def stream_venue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each venue id, upserted from exports that may arrive out of order."""
    warehouse = Inputs(spark, data_dir).warehouse("venue_exports")
    exports.start_venue_state(warehouse).awaitTermination()
    return exports.venue_state(warehouse)


def stream_hygiene_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per poorly graded inspection of an OSM restaurant, across all daily exports."""
    warehouse = Inputs(spark, data_dir).warehouse("venues", "inspection_exports")
    exports.start_hygiene_alerts(warehouse).awaitTermination()
    return warehouse.table("live", "hygiene_alerts").read()
