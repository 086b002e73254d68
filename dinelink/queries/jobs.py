"""Queries that run a batch job in a scratch warehouse and return its output table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinelink.endpoints import (
    ENDPOINTS,
    GOOGLE_SEARCH,
    TRIPADVISOR_DETAILS,
    TRIPADVISOR_SEARCH,
)
from dinelink.jobs import backfill, build, enrichment, loads, logs, refresh
from dinelink.queries.inputs import DEFAULT_RUN_DATE, MART_INPUTS, Inputs
from dinelink.session import run_concurrently

_EXPORTS = ("inspection_exports", "venue_exports")
_LOGS = [endpoint.log for endpoint in ENDPOINTS]

# Maps each model to its layer and catalog name.
_CATALOG_MODELS = {
    **{name: ("raw", name) for name in loads.RAW_TABLES},
    **{f"stage_{name}": ("staging", name) for name in build.STAGING_MODELS},
    **{
        name: ("intermediate", name)
        for name in ("restaurant_inspections", "restaurant_venues", "nearby_pairs")
    },
    "restaurant_mart_build": ("mart", "restaurants"),
}


def inspection_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inspections after the daily load overwrites them with the latest export."""
    warehouse = Inputs(spark, data_dir).warehouse("inspections", "inspection_exports")
    loads.load_inspections(warehouse)
    return warehouse.table("raw", "inspections").read()


def venue_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw venues after the weekly load merges or rejects the latest export."""
    warehouse = Inputs(spark, data_dir).warehouse(
        "venues", "venue_exports", latest_exports_only=True
    )
    loads.merge_venues(warehouse)
    return warehouse.table("raw", "venues").read()


def venue_export_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw venues from scratch by merging all exports in date order."""
    warehouse = Inputs(spark, data_dir).warehouse("venue_exports")
    loads.catch_up_venues(warehouse)
    return warehouse.table("raw", "venues").read()


def first_build_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse from the latest exports and return the mart, which has no ratings yet."""
    warehouse = Inputs(spark, data_dir).warehouse(*_EXPORTS, latest_exports_only=True)
    refresh.first_build(warehouse)
    return warehouse.table("mart", "restaurants").read()


def daily_inspection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job (load the latest inspection export, rebuild, check quality) and return the mart."""
    warehouse = Inputs(spark, data_dir).warehouse(
        *MART_INPUTS, "inspection_exports", latest_exports_only=True
    )
    refresh.daily_refresh(warehouse)
    return warehouse.table("mart", "restaurants").read()


def weekly_venue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job (merge the latest venue export, rebuild, check quality) and return the mart."""
    warehouse = Inputs(spark, data_dir).warehouse(
        *MART_INPUTS, "venue_exports", latest_exports_only=True
    )
    refresh.weekly_refresh(warehouse)
    return warehouse.table("mart", "restaurants").read()


def match_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored matches from the latest exports and return the inserts, updates and deletes."""
    warehouse = Inputs(spark, data_dir).warehouse(
        "inspections", "venues", *_EXPORTS, latest_exports_only=True
    )
    build.build_matches(warehouse)
    run_concurrently(
        spark,
        partial(loads.load_inspections, warehouse),
        partial(loads.merge_venues, warehouse),
    )
    return build.update_matches(warehouse)


def response_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid landed API calls to the three response logs and return the logs."""
    warehouse = Inputs(spark, data_dir).warehouse(*_LOGS)
    logs.ingest_replies(warehouse, warehouse.landed_replies())
    return logs.read_logs(warehouse)


def response_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest response per endpoint and venue to its own JSON file, then read the files back."""
    warehouse = Inputs(spark, data_dir).warehouse(*_LOGS)
    logs.store_documents(warehouse)
    return logs.read_stored_documents(warehouse)


def google_enrichment_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    quota: int = GOOGLE_SEARCH.monthly_quota,
) -> DataFrame:
    """Return the Google log after the enrichment job ingests the landed responses for its candidates."""
    warehouse = Inputs(spark, data_dir).warehouse(*MART_INPUTS)
    enrichment.enrich_with_google(warehouse, run_date, quota)
    return logs.read_logs(warehouse, [GOOGLE_SEARCH]).drop("endpoint")


def tripadvisor_enrichment_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    quota: int = TRIPADVISOR_SEARCH.monthly_quota,
) -> DataFrame:
    """Return both Tripadvisor logs after the enrichment job ingests the landed responses for its candidates."""
    warehouse = Inputs(spark, data_dir).warehouse("inspections", "venues", *_LOGS)
    enrichment.enrich_with_tripadvisor(warehouse, run_date, quota)
    return logs.read_logs(warehouse, [TRIPADVISOR_SEARCH, TRIPADVISOR_DETAILS])


def full_refresh_cycle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run both loads, the build and both enrichment jobs, and return the mart."""
    warehouse = Inputs(spark, data_dir).warehouse(
        "inspections", "venues", *_LOGS, *_EXPORTS, latest_exports_only=True
    )
    refresh.run_full_cycle(warehouse, run_date, exports_until=date.max)
    return warehouse.table("mart", "restaurants").read()


def warehouse_layer_catalog(
    spark: SparkSession, data_dir: str, catalog_prefix: str = ""
) -> DataFrame:
    """Count each model's rows by catalog name from a new session, after a build and again after loading and rebuilding.

    The catalog schemas `<catalog_prefix><layer>` are left pointing at the scratch warehouse.
    """
    warehouse = Inputs(spark, data_dir).warehouse(
        *loads.RAW_TABLES,
        *_EXPORTS,
        latest_exports_only=True,
        catalog_prefix=catalog_prefix,
    )

    def build_and_count(build_number: int) -> list[tuple]:
        build.build_models(warehouse)
        count_queries = [
            f"SELECT {build_number}, '{layer}', '{model}', count(*) FROM `{catalog_prefix}{layer}`.{name}"
            for model, (layer, name) in _CATALOG_MODELS.items()
        ]
        return list(
            map(
                tuple,
                spark.newSession().sql(" UNION ALL ".join(count_queries)).collect(),
            )
        )

    initial_counts = build_and_count(1)
    ingest = partial(logs.ingest_replies, warehouse, warehouse.landed_replies())
    run_concurrently(
        spark,
        partial(loads.load_inspections, warehouse),
        partial(loads.merge_venues, warehouse),
        ingest,
    )
    schema = "build_number int, layer string, model string, row_count long"
    return spark.createDataFrame(initial_counts + build_and_count(2), schema)


def mart_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a mart snapshot for each export date by replaying the retained exports, and return the history."""
    warehouse = Inputs(spark, data_dir).warehouse(*MART_INPUTS, *_EXPORTS)
    backfill.backfill_mart(warehouse)
    return backfill.read_mart_history(warehouse)
