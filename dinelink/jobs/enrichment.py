"""Enrichment jobs: select venues within the monthly quota, ingest their API responses, and rebuild the mart.

Responses are always read from the landing folder. Given a `ServiceClient`, a job first calls the API and lands the
responses itself; otherwise it relies on an external process to do so.
"""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from dinelink.endpoints import (
    GOOGLE_SEARCH,
    TRIPADVISOR_DETAILS,
    TRIPADVISOR_SEARCH,
    Endpoint,
)
from dinelink.functions.requests import build_location_search_query
from dinelink.jobs.build import JobIssues, build_models
from dinelink.jobs.logs import (
    append_calls,
    read_rows_appended_by_run,
    build_call_range_filter,
    get_or_create_log_table,
    store_documents,
)
from dinelink.operators.ranking import first_per_key
from dinelink.plans.candidates import (
    MartInputs,
    google_candidates,
    build_google_search_text,
    tripadvisor_candidates,
)
from dinelink.plans.logs import (
    detail_requests,
    filter_details_with_prior_search,
    filter_usable_calls,
)
from dinelink.sources.scratch import materialized
from dinelink.sources.services import ServiceClient
from dinelink.sources.warehouse import Warehouse

# Approximate size of each landed batch, which bounds the quota wasted by an interrupted job or a lost executor.
CALLS_PER_BATCH = 500


def enrich_with_google(
    warehouse: Warehouse,
    run_date: date,
    quota: int = GOOGLE_SEARCH.monthly_quota,
    client: ServiceClient | None = None,
) -> JobIssues:
    """Append the responses for this run's candidates to the Google log."""

    def select_candidates(mart: MartInputs, log: DataFrame) -> DataFrame:
        return google_candidates(mart, log, run_date, quota).withColumn(
            "question", build_google_search_text()
        )

    run = f"google-{run_date}"
    candidates = _get_or_select_candidates(
        warehouse, "google_candidates", run, GOOGLE_SEARCH, select_candidates
    )
    if client:
        _call_and_land(warehouse, client, run, GOOGLE_SEARCH, candidates)
    replies = warehouse.landed_replies()
    append_calls(
        warehouse,
        GOOGLE_SEARCH,
        filter_usable_calls(replies, GOOGLE_SEARCH, candidates),
        run,
        build_call_range_filter(replies),
    )
    store_documents(warehouse, [GOOGLE_SEARCH], run)
    return build_models(warehouse)


def enrich_with_tripadvisor(
    warehouse: Warehouse,
    run_date: date,
    quota: int = TRIPADVISOR_SEARCH.monthly_quota,
    client: ServiceClient | None = None,
) -> JobIssues:
    """Append the responses for this run's candidates to the Tripadvisor search and details logs.

    Details are ingested only for the top result of a search appended by this run, so a failed search can't
    leave a venue with another venue's rating.
    """

    def select_candidates(mart: MartInputs, log: DataFrame) -> DataFrame:
        search_query = build_location_search_query(
            "osm_name", col("latitude"), col("longitude")
        )
        return tripadvisor_candidates(mart, log, run_date, quota).withColumn(
            "question", search_query
        )

    run = f"tripadvisor-{run_date}"
    candidates = _get_or_select_candidates(
        warehouse, "tripadvisor_candidates", run, TRIPADVISOR_SEARCH, select_candidates
    )
    if client:
        _call_and_land(warehouse, client, run, TRIPADVISOR_SEARCH, candidates)
    replies = warehouse.landed_replies()
    searches = filter_usable_calls(replies, TRIPADVISOR_SEARCH, candidates)
    append_calls(
        warehouse, TRIPADVISOR_SEARCH, searches, run, build_call_range_filter(replies)
    )

    appended_searches = read_rows_appended_by_run(warehouse, TRIPADVISOR_SEARCH, run)
    if client:
        top_results = detail_requests(appended_searches).withColumnRenamed(
            "location_id", "question"
        )
        _call_and_land(warehouse, client, run, TRIPADVISOR_DETAILS, top_results)
        replies = warehouse.landed_replies()
    details = filter_details_with_prior_search(
        materialized(filter_usable_calls(replies, TRIPADVISOR_DETAILS, candidates)),
        appended_searches,
    )
    append_calls(
        warehouse, TRIPADVISOR_DETAILS, details, run, build_call_range_filter(replies)
    )

    store_documents(warehouse, [TRIPADVISOR_SEARCH, TRIPADVISOR_DETAILS], run)
    return build_models(warehouse)


def _get_or_select_candidates(
    warehouse: Warehouse,
    table_name: str,
    run: str,
    endpoint: Endpoint,
    select_candidates: Callable[[MartInputs, DataFrame], DataFrame],
) -> DataFrame:
    """Select candidates once per run. A retry must reuse them, as the run's responses would change the selection."""
    table = warehouse.table("mart", table_name)
    if table.current().notes.get("run") != run:
        build_models(warehouse)
        input_tables = [
            ("mart", "matches"),
            ("staging", "google_ratings"),
            ("staging", "tripadvisor_ratings"),
        ]
        mart = MartInputs(
            *(warehouse.table(*table_key).read() for table_key in input_tables)
        )
        table.replace(
            select_candidates(
                mart, get_or_create_log_table(warehouse, endpoint).read()
            ),
            {"run": run},
        )
    return table.read()


def _call_and_land(
    warehouse: Warehouse,
    client: ServiceClient,
    run: str,
    endpoint: Endpoint,
    df: DataFrame,
) -> None:
    """Send one request per venue in `df` and land the responses, skipping batches that have already landed."""
    valid_requests = df.select("meta_osm_id", "question").dropna()
    unique_requests = materialized(
        first_per_key(valid_requests, ["meta_osm_id"], ["question"])
    )
    num_batches = math.ceil(unique_requests.count() / CALLS_PER_BATCH)
    for batch_index in range(num_batches):
        batch_name = f"{run}-{endpoint.name}-{batch_index + 1}-of-{num_batches}"
        if not warehouse.landing.has(batch_name):
            batch = unique_requests.filter(
                pmod(xxhash64("meta_osm_id"), lit(num_batches)) == batch_index
            )
            warehouse.landing.publish_rows(batch_name, client.call(endpoint, batch))
