"""Response logs: validation of landed API calls and quota usage reporting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from dinelink import schemas
from dinelink.endpoints import ENDPOINT_NAMES, Endpoint, remaining_quota
from dinelink.functions.answers import first_location_id, is_json_object
from dinelink.functions.times import month_start
from dinelink.operators.frames import prevent_filter_pushdown, union_by_name
from dinelink.operators.salting import lookup_join


def rejection_reason() -> Column:
    """Return the reason a landed call fails validation, or null if it is valid."""
    return (
        when(~col("endpoint").isin(ENDPOINT_NAMES).eqNullSafe(True), "unknown_endpoint")
        .when(col("status_code").isNull(), "timeout")
        .when(col("status_code") != 200, "error_status")
        .when(col("meta_osm_id").isNull(), "no_venue_id")
        .when(col("created_at").isNull(), "no_time")
        .when(~is_json_object("response"), "malformed_response")
    )


def filter_usable_calls(
    landed_calls: DataFrame, endpoint: Endpoint, venue_ids: DataFrame
) -> DataFrame:
    """Return the valid calls to `endpoint` for the given venues."""
    calls = landed_calls.filter(col("endpoint") == endpoint.name)
    distinct_ids = venue_ids.select("meta_osm_id").distinct()
    return lookup_join(
        calls.filter(rejection_reason().isNull()),
        distinct_ids,
        ["meta_osm_id"],
        "left_semi",
        key_source=calls,
    )


def call_outcomes(landed_calls: DataFrame) -> DataFrame:
    """Count distinct calls per endpoint, day and `outcome` ('usable' or the rejection reason)."""
    outcome = coalesce(rejection_reason(), lit("usable")).alias("outcome")
    by_outcome = landed_calls.groupBy(
        "endpoint", col("created_at").cast("date").alias("call_date"), outcome
    )
    return by_outcome.agg(count_distinct("call_id").alias("calls"))


def detail_requests(searches: DataFrame) -> DataFrame:
    """Return the locations to request details for: the first result of each non-empty Tripadvisor search."""
    first_results = searches.select(
        "meta_osm_id", "created_at", first_location_id("response").alias("location_id")
    )
    return prevent_filter_pushdown(first_results, "location_id").filter(
        col("location_id").isNotNull()
    )


def filter_details_with_prior_search(
    details_calls: DataFrame, searches: DataFrame
) -> DataFrame:
    """Keep details calls that requested the first result of an earlier or simultaneous search for the same venue."""
    join_keys = ["meta_osm_id", "location_id"]
    earliest_searches = (
        detail_requests(searches)
        .groupBy(*join_keys)
        .agg(F.min("created_at").alias("searched_at"))
    )
    matched_calls = lookup_join(details_calls, earliest_searches, join_keys).filter(
        col("searched_at") <= col("created_at")
    )
    return matched_calls.select(*details_calls.columns)


def get_latest_responses(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest log row per venue and any `extra_keys`, breaking ties by the greatest response string."""
    keys = [*extra_keys, "meta_osm_id"]
    latest = F.max(struct("created_at", "response")).alias("newest")
    return (
        log.groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.response", "newest.created_at")
    )


def union_logs(logs: Mapping[Endpoint, DataFrame]) -> DataFrame:
    """Union the response logs, tagging each row with its `endpoint` name."""
    return union_by_name(
        log.select(lit(endpoint.name).alias("endpoint"), *schemas.RESPONSE_LOG.names)
        for endpoint, log in logs.items()
    )


def monthly_quota_usage(logs: Mapping[Endpoint, DataFrame]) -> DataFrame:
    """Return the response count, distinct venue count, last fetch and remaining quota per endpoint and month."""
    return (
        union_logs(logs)
        .groupBy("endpoint", month_start(col("created_at")).alias("month_start"))
        .agg(
            count("*").alias("responses"),
            count_distinct("meta_osm_id").alias("fetched_venues"),
            F.max("created_at").alias("last_fetch"),
        )
        .withColumn(
            "remaining", remaining_quota(col("endpoint"), col("fetched_venues"))
        )
    )
