"""Select the next venues to fetch from the rating APIs within their monthly quotas, and build the search queries."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit

from dinelink.endpoints import GOOGLE_SEARCH, TRIPADVISOR_SEARCH
from dinelink.functions.requests import (
    build_clean_search_text,
    build_location_search_query,
    round_coordinate,
    build_search_text,
)
from dinelink.operators.ranking import get_top_ranked_keys, with_global_row_number
from dinelink.operators.salting import salted_join
from dinelink.plans.mart import mart_sizes
from dinelink.sources.scratch import materialized

GOOGLE_CANDIDATE_COLUMNS = """
    osm_name geo_osm alimconfiance_name geo_alimconfiance meta_osm_id adresse_2_ua code_postal com_name
""".split()

GOOGLE_SEARCH_PARTS = ("osm_name", "adresse_2_ua", "code_postal", "com_name")

# The quota bounds the number of ranked venues. Broadcast up to this many to avoid shuffling the other tables.
_MAX_BROADCAST_RANKS = 1_000_000


class MartInputs(NamedTuple):
    """The tables joined to build the mart. Only venue ids are read from the two logs, which may be raw or staged."""

    matches: DataFrame
    google_log: DataFrame
    details_log: DataFrame


def fetched_this_month(log: DataFrame, run_date: date) -> DataFrame:
    """Return the distinct venue ids with a response logged on or after the first day of the month of `run_date`."""
    recent_responses = log.filter(
        col("created_at").cast("date") >= run_date.replace(day=1)
    )
    return recent_responses.select("meta_osm_id").distinct()


def quota_candidates(
    mart: MartInputs, log: DataFrame, run_date: date, quota: int
) -> DataFrame:
    """Return the mart rows of venues not yet fetched this month whose `ranking` by id is within the remaining quota.

    Every mart row counts against the quota, but all rows of the last venue are included even if they exceed it.
    Rows with a null id can't be distinguished from fetched rows, so they only count if nothing has been fetched.

    Venues are ranked using their mart row counts, and rows are built only for the selected venues, without ratings.
    """
    fetched_venues = fetched_this_month(log, run_date)
    used_quota = fetched_venues.count()
    pending_venues = mart_sizes(*mart).select(
        "meta_osm_id", col("mart_rows").alias("count")
    )
    if used_quota:
        pending_venues = pending_venues.filter(col("meta_osm_id").isNotNull()).join(
            fetched_venues, "meta_osm_id", "left_anti"
        )
    ranks = get_top_ranked_keys(
        pending_venues, "meta_osm_id", max(quota - used_quota, 0), "ranking"
    )
    ranks = materialized(ranks.toDF("ranked_id", "ranking"))
    if quota <= _MAX_BROADCAST_RANKS:
        ranks = broadcast(ranks)

    join_condition = col("meta_osm_id").eqNullSafe(col("ranked_id"))
    filtered_logs = [
        df.select("meta_osm_id").join(ranks, join_condition, "left_semi")
        for df in mart[1:]
    ]
    candidates = salted_join(
        mart.matches.join(ranks, join_condition),
        *filtered_logs,
        on=["meta_osm_id"],
        how="left",
    )
    return candidates.select(*mart.matches.columns, "ranking")


def google_candidates(
    mart: MartInputs,
    google_log: DataFrame,
    run_date: date,
    quota: int = GOOGLE_SEARCH.monthly_quota,
) -> DataFrame:
    """Return the mart rows to look up next on Google."""
    return quota_candidates(mart, google_log, run_date, quota).select(
        *GOOGLE_CANDIDATE_COLUMNS, "ranking"
    )


def tripadvisor_candidates(
    mart: MartInputs,
    search_log: DataFrame,
    run_date: date,
    quota: int = TRIPADVISOR_SEARCH.monthly_quota,
) -> DataFrame:
    """Return the mart rows to look up next on Tripadvisor, with coordinates rounded for the request."""
    return quota_candidates(mart, search_log, run_date, quota).select(
        "osm_name",
        round_coordinate(col("geo_osm.lat")).alias("latitude"),
        round_coordinate(col("geo_osm.lon")).alias("longitude"),
        "meta_osm_id",
        "ranking",
    )


def distinct_venue_candidates(
    matches: DataFrame, logs: Sequence[DataFrame], run_date: date, quota: int
) -> DataFrame:
    """Return the matched venues with the lowest ids that are missing from the first log this month.

    The result is limited to the smallest remaining quota across all `logs`.
    """
    fetched_per_log = [fetched_this_month(log, run_date) for log in logs]
    remaining_quota = max(quota - max(venues.count() for venues in fetched_per_log), 0)
    pending_venues = (
        matches.filter(col("meta_osm_id").isNotNull())
        .groupBy("meta_osm_id")
        .agg(F.min("osm_name").alias("osm_name"), lit(1).alias("count"))
        .join(fetched_per_log[0], "meta_osm_id", "left_anti")
    )
    return get_top_ranked_keys(
        pending_venues, "meta_osm_id", remaining_quota, "ranking"
    )


def refetch_schedule(matches: DataFrame, log: DataFrame, quota: int) -> DataFrame:
    """Schedule all matched venues in monthly batches of `quota`: never fetched first, then least recently fetched."""
    venues = matches.select("meta_osm_id").dropna().distinct()
    last_fetches = log.groupBy("meta_osm_id").agg(
        F.max("created_at").alias("last_fetch")
    )
    queue = with_global_row_number(
        venues.join(last_fetches, "meta_osm_id", "left"),
        ["last_fetch", "meta_osm_id"],
        "queue_position",
    )
    return queue.withColumn("run_number", ceil(col("queue_position") / quota))


def build_google_search_text() -> Column:
    """Build the Google search text for a match or candidate row."""
    return build_search_text(*GOOGLE_SEARCH_PARTS)


def google_search_requests(matches: DataFrame) -> DataFrame:
    """Return the distinct Google queries for `matches`, both as sent and cleaned of gaps left by missing fields."""
    clean_query = build_clean_search_text(*GOOGLE_SEARCH_PARTS)
    return matches.select(
        "meta_osm_id",
        build_google_search_text().alias("text_query"),
        clean_query.alias("clean_query"),
    ).distinct()


def tripadvisor_search_requests(matches: DataFrame) -> DataFrame:
    """Return the distinct Tripadvisor location search queries for `matches`."""
    url_query = build_location_search_query(
        "osm_name", col("geo_osm.lat"), col("geo_osm.lon")
    )
    return matches.select("meta_osm_id", url_query.alias("url_query")).distinct()
