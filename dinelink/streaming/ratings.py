"""Streaming job that maintains the latest ratings for each venue from the response logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from dinelink import schemas
from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_DETAILS
from dinelink.functions import ratings
from dinelink.functions.numbers import parse_number_strict
from dinelink.jobs.logs import get_or_create_log_table
from dinelink.operators.frames import union_by_name
from dinelink.operators.ranking import Desc
from dinelink.operators.salting import lookup_join
from dinelink.plans.logs import get_latest_responses
from dinelink.sources.sinks import KeyedTable, get_min_max
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse
from dinelink.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

# Maps each service to (endpoint whose log contains the ratings, rating regex, review count regex).
_SERVICES = {
    "google": (
        GOOGLE_SEARCH,
        ratings.GOOGLE_RATING_PATTERN,
        ratings.GOOGLE_RATING_COUNT_PATTERN,
    ),
    "tripadvisor": (
        TRIPADVISOR_DETAILS,
        ratings.TRIPADVISOR_RATING_PATTERN,
        ratings.TRIPADVISOR_REVIEW_COUNT_PATTERN,
    ),
}


def start_latest_ratings(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts ratings from the response logs into the table read by `latest_ratings`.

    The stream consumes log commits, so it never sees files from an aborted append, and `pace` limits apply to
    commits. Only the timestamp and regex-extracted strings of each response are stored, not the full body.
    """
    log_tables = {
        service: get_or_create_log_table(warehouse, endpoint)
        for service, (endpoint, *_) in _SERVICES.items()
    }
    ratings_table = _get_ratings_table(warehouse)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        processed_versions = ratings_table.table.current().notes.get(
            "read_to", dict.fromkeys(log_tables, 0)
        )
        latest_versions = batch_df.groupBy("service").agg(F.max("number")).collect()
        pending_versions = {
            service: version
            for service, version in latest_versions
            if version > processed_versions[service]
        }
        if pending_versions:
            update_dfs = (
                _get_rating_updates(
                    service, log_tables[service], processed_versions[service], version
                )
                for service, version in pending_versions.items()
            )
            ratings_table.upsert(
                union_by_name(update_dfs),
                {"read_to": processed_versions | pending_versions},
            )

    commits_df = union_by_name(
        log_table.commit_stream(**pace.source_options()).withColumn(
            "service", lit(service)
        )
        for service, log_table in log_tables.items()
    )
    return start_stream(
        warehouse, "latest_ratings", commits_df, upsert_batch, pace, cache=False
    )


def latest_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the rating and review count from the latest response per service and venue, or null where absent.

    Values are parsed on read, so a malformed number in a superseded response never causes a failure.
    """
    numeric_columns = {
        "rating": parse_number_strict(col("rating"), "double"),
        "reviews": parse_number_strict(col("reviews"), "long"),
    }
    return (
        _get_ratings_table(warehouse)
        .read()
        .drop("log_version")
        .withColumns(numeric_columns)
    )


def _get_ratings_table(warehouse: Warehouse) -> KeyedTable:
    table = warehouse.table("live", "rating_updates")
    return KeyedTable(
        table, ["service", "meta_osm_id"], [Desc("created_at"), Desc("log_version")]
    )


def _get_rating_updates(
    service: str, log_table: Table, start_version: int, end_version: int
) -> DataFrame:
    """Extract ratings from each venue's latest response appended in (`start_version`, `end_version`].

    Timestamp ties are broken by the full response body, so previously processed responses with the same venue and
    timestamp are reread. The row with the higher `log_version` then supersedes the earlier ones.
    """
    increment = log_table.appended_between(start_version, end_version)
    responses_df = log_table.read(increment or log_table.version(end_version)).select(
        *schemas.RESPONSE_LOG.names
    )
    if increment and start_version:
        join_keys = ["meta_osm_id", "created_at"]
        created_at = col("created_at")
        # Collect the bounds as strings so the session time zone doesn't shift them on the round trip through Python.
        min_ts, max_ts = (
            lit(bound).cast("timestamp_ntz")
            for bound in get_min_max(responses_df, created_at.cast("string"))
        )
        candidates_df = log_table.read(log_table.version(end_version)).filter(
            created_at.between(min_ts, max_ts)
        )
        responses_df = lookup_join(
            candidates_df,
            responses_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )

    _, rating_pattern, review_count_pattern = _SERVICES[service]
    return get_latest_responses(responses_df).select(
        lit(service).alias("service"),
        "meta_osm_id",
        "created_at",
        regexp_extract("response", rating_pattern, 1).alias("rating"),
        regexp_extract("response", review_count_pattern, 1).alias("reviews"),
        lit(end_version).cast("long").alias("log_version"),
    )
