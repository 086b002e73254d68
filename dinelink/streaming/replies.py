"""Streaming queries over the API calls in the landing directory."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    last_day,
    lit,
    regexp_extract,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dinelink.endpoints import (
    ENDPOINT_NAMES,
    TRIPADVISOR_DETAILS,
    TRIPADVISOR_SEARCH,
    remaining_quota,
)
from dinelink.functions.answers import first_location_id
from dinelink.functions.numbers import parse_number_strict
from dinelink.functions.ratings import TRIPADVISOR_RATING_PATTERN
from dinelink.functions.times import month_start, time_bucket
from dinelink.jobs.logs import (
    get_destination_tables,
    build_call_range_filter,
    ingest_replies,
)
from dinelink.operators.frames import prevent_filter_pushdown
from dinelink.operators.salting import salted_join
from dinelink.plans.logs import rejection_reason
from dinelink.sources.sinks import append_new, update_summary_incrementally, get_min_max
from dinelink.sources.warehouse import Warehouse
from dinelink.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

FAILURE_WINDOW = "15 minutes"
MAX_DETAILS_DELAY = timedelta(minutes=10)


def start_reply_ingest(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each valid call to its response log exactly once, and quarantine the rest with a rejection reason."""
    replies = warehouse.landing_stream(**pace.source_options())

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_replies(warehouse, batch_df)

    destination_tables = list(get_destination_tables(warehouse).values())
    return start_stream(
        warehouse,
        "reply_ingest",
        replies,
        ingest_batch,
        pace,
        destination_tables,
        cache=False,
    )


def start_call_failures(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `live/call_failures`: failed and throttled call counts per endpoint and 15-minute window."""
    outcomes = warehouse.table("live", "call_outcomes")
    failures = warehouse.table("live", "call_failures")
    calls = _read_call_stream(warehouse, pace).select(
        "call_id", "endpoint", "status_code", "created_at", "call_date"
    )

    def update_failure_counts(batch_df: DataFrame, _: int) -> None:
        append_new(outcomes, batch_df, ["call_id"], build_call_range_filter(batch_df))
        update_summary_incrementally(
            failures, outcomes, _call_counts, _aggregate_failure_windows
        )

    return start_stream(
        warehouse,
        "call_failures",
        calls,
        update_failure_counts,
        pace,
        growing=[outcomes],
    )


def start_quota_usage(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `live/quota_usage`: daily consumption of each endpoint's monthly quota.

    A venue counts against the quota on the day of its first fetch in a month. A late-arriving earlier fetch moves
    the charge to that earlier day.
    """
    bookings = warehouse.table("live", "quota_bookings")
    usage = warehouse.table("live", "quota_usage")
    bookings.create_if_missing(
        StructType.fromDDL(
            "endpoint string, meta_osm_id long, call_date date, new_venues int"
        )
    )
    uses_quota = (col("status_code") == 200) & col("endpoint").isin(ENDPOINT_NAMES)
    calls = (
        _read_call_stream(warehouse, pace)
        .filter(uses_quota)
        .select("endpoint", "meta_osm_id", "call_date")
        .dropna()
    )

    def update_quota_usage(batch_df: DataFrame, _: int) -> None:
        current_version = bookings.current()
        bookings.append(
            _compute_quota_deltas(batch_df, bookings.read(current_version)),
            base=current_version,
        )
        update_summary_incrementally(
            usage,
            bookings,
            lambda df: df.drop("meta_osm_id"),
            _compute_daily_quota_usage,
        )

    return start_stream(
        warehouse, "quota_usage", calls, update_quota_usage, pace, growing=[bookings]
    )


def start_search_details_pairs(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `live/search_details_pairs`: each Tripadvisor details response joined to the searches that led to it."""
    history = warehouse.table("live", "tripadvisor_calls")
    pairs = warehouse.table("live", "search_details_pairs")
    is_search = col("endpoint") == TRIPADVISOR_SEARCH.name
    location_id = when(is_search, first_location_id("response")).otherwise(
        col("location_id")
    )
    # Parse the rating only after the join, so a malformed rating on an unmatched call cannot fail the query.
    rating = when(~is_search, regexp_extract("response", TRIPADVISOR_RATING_PATTERN, 1))
    calls = (
        _read_call_stream(warehouse, pace)
        .filter(
            (is_search | (col("endpoint") == TRIPADVISOR_DETAILS.name))
            & rejection_reason().isNull()
        )
        .withColumns({"location_id": location_id, "rating": rating})
        .withColumn("is_search", is_search)
        .select(
            "call_id",
            "is_search",
            "meta_osm_id",
            "location_id",
            "created_at",
            "call_date",
            "rating",
        )
    )

    def append_new_pairs(batch_df: DataFrame, _: int) -> None:
        min_date, max_date = map(lit, get_min_max(batch_df, "call_date"))
        date_filter = col("call_date").between(
            date_sub(min_date, 1), date_add(max_date, 1)
        )
        append_new(history, batch_df, ["call_id"], date_filter)
        matched_pairs = _pair_new_calls(
            batch_df.dropDuplicates(["call_id"]), history.read().filter(date_filter)
        )
        append_new(
            pairs, matched_pairs, ["search_call_id", "details_call_id"], date_filter
        )

    joinable_calls = prevent_filter_pushdown(calls, "location_id").filter(
        col("location_id").isNotNull()
    )
    return start_stream(
        warehouse,
        "search_details_pairs",
        joinable_calls,
        append_new_pairs,
        pace,
        growing=[history, pairs],
    )


def _call_counts(calls: DataFrame) -> DataFrame:
    """Return each call's contribution to the counts for its time window. A timeout counts as a failure."""
    return calls.select(
        "endpoint",
        "call_date",
        window("created_at", FAILURE_WINDOW)["start"].alias("window_start"),
        lit(1).alias("calls"),
        (~col("status_code").eqNullSafe(200)).cast("int").alias("failed"),
        col("status_code").eqNullSafe(429).cast("int").alias("throttled"),
    )


def _aggregate_failure_windows(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("endpoint", "call_date", "window_start")
        .agg(*(F.sum(name).alias(name) for name in ("calls", "failed", "throttled")))
        .withColumn("failure_rate", col("failed") / col("calls"))
    )


def _compute_quota_deltas(fetches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return +1 for each fetch that is now its venue's first of the month, and -1 for the entry it supersedes."""
    month = month_start(col("call_date"))
    venue_id = col("meta_osm_id")
    min_month, max_month, *id_bounds = fetches.agg(
        F.min(month), F.max(month), F.min(venue_id), F.max(venue_id)
    ).first()
    in_range = col("call_date").between(
        lit(min_month), last_day(lit(max_month))
    ) & venue_id.between(*id_bounds)

    def get_earliest_dates(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("endpoint", "meta_osm_id", month.alias("month")).agg(
            F.min("call_date").alias(alias)
        )

    def make_delta(date_col: str, delta: int) -> Column:
        return struct(col(date_col).alias("call_date"), lit(delta).alias("new_venues"))

    first_fetches = get_earliest_dates(fetches, "fetched_on")
    affected = bookings.filter(in_range).join(
        first_fetches, ["endpoint", "meta_osm_id"], "left_semi"
    )
    return (
        first_fetches.join(
            get_earliest_dates(affected, "booked_on"),
            ["endpoint", "meta_osm_id", "month"],
            "left",
        )
        .filter(col("booked_on").isNull() | (col("fetched_on") < col("booked_on")))
        .select(
            "endpoint",
            "meta_osm_id",
            inline(array(make_delta("fetched_on", 1), make_delta("booked_on", -1))),
        )
        .filter(col("call_date").isNotNull())
    )


def _compute_daily_quota_usage(bookings: DataFrame) -> DataFrame:
    """Return the new venue count, month-to-date total and remaining quota per endpoint and day."""
    month_to_date = Window.partitionBy(
        "endpoint", month_start(col("call_date"))
    ).orderBy("call_date")
    return (
        bookings.groupBy("endpoint", "call_date")
        .agg(F.sum("new_venues").alias("new_venues"))
        .filter(col("new_venues") > 0)
        .withColumn("month_venues", F.sum("new_venues").over(month_to_date))
        .withColumn("remaining", remaining_quota(col("endpoint"), col("month_venues")))
    )


def _pair_new_calls(new_calls: DataFrame, history: DataFrame) -> DataFrame:
    """Return the search/details pairs with at least one call in `new_calls`. A pair appears twice if both are new.

    The join key includes a time bucket, so calls for a frequently fetched venue are compared only with those in the
    same or an adjacent bucket.
    """
    bucket = time_bucket(col("created_at"), int(MAX_DETAILS_DELAY.total_seconds()))
    adjacent_bucket = bucket + when(col("is_search"), 1).otherwise(-1)
    call = struct("call_id", "created_at", "call_date", "rating")
    venue_keys = ["meta_osm_id", "location_id"]
    candidate_buckets = explode(array(bucket, adjacent_bucket))
    is_details = ~col("is_search")
    left_df = new_calls.select(
        *venue_keys, "is_search", candidate_buckets.alias("bucket"), call.alias("own")
    )
    right_df = history.select(
        *venue_keys,
        is_details.alias("is_search"),
        bucket.alias("bucket"),
        call.alias("partner"),
    )
    search = when(col("is_search"), col("own")).otherwise(col("partner"))
    details = when(col("is_search"), col("partner")).otherwise(col("own"))
    return (
        salted_join(left_df, right_df, on=[*venue_keys, "is_search", "bucket"])
        .filter(
            (details["created_at"] - search["created_at"]).between(
                timedelta(0), MAX_DETAILS_DELAY
            )
        )
        .select(
            search["call_id"].alias("search_call_id"),
            details["call_id"].alias("details_call_id"),
            *venue_keys,
            search["created_at"].alias("searched_at"),
            details["created_at"].alias("detailed_at"),
            parse_number_strict(details["rating"], "double").alias("rating"),
            details["call_date"].alias("call_date"),
        )
    )


def _read_call_stream(warehouse: Warehouse, pace: TriggerConfig) -> DataFrame:
    return warehouse.landing_stream(**pace.source_options()).withColumn(
        "call_date", col("created_at").cast("date")
    )
