"""Staging, intermediate and mart models, and variants of the mart."""

from pyspark.sql import DataFrame, SparkSession

from dinelink.jobs import build
from dinelink.plans import mart, matching, quality
from dinelink.plans.matching import MatchRule
from dinelink.queries.inputs import MART_INPUTS, Inputs
from dinelink.sources.scratch import materialized


def stage_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hygiene inspections staging table: trim strings, cast types and decode points."""
    return _build_staging_table(spark, data_dir, "inspections")


def stage_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the OSM venues staging table: trim strings, cast types and set unparseable numbers and points to null."""
    return _build_staging_table(spark, data_dir, "venues")


def stage_google_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table with the rating, rating count and display name of each logged Google response."""
    return _build_staging_table(spark, data_dir, "google_ratings")


def stage_tripadvisor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table with the rating and review count of each logged Tripadvisor details response."""
    return _build_staging_table(spark, data_dir, "tripadvisor_ratings")


def restaurant_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated restaurant inspections with a normalized name and a full address."""
    return Inputs(spark, data_dir).inspections


def restaurant_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OSM restaurant and fast food venues with a normalized name."""
    return Inputs(spark, data_dir).venues


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each restaurant inspection to every restaurant venue within 30 metres and compute their name distance."""
    inputs = Inputs(spark, data_dir)
    return matching.nearby_pairs(inputs.inspections, inputs.venues)


def matched_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants found in both sources, each with its latest inspection and inspection history."""
    return Inputs(spark, data_dir).matches_with_history()


def matches_keeping_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match restaurants without filtering out unnamed inspections and venues."""
    return Inputs(spark, data_dir).matches_with_history(MatchRule(keep_unnamed=True))


def matches_without_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match restaurants, requiring a SIRET match for normalized names shorter than four characters."""
    return Inputs(spark, data_dir).matches_with_history(MatchRule(min_name_length=4))


def restaurant_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the mart: matched restaurants with hygiene history and all logged ratings."""
    warehouse = Inputs(spark, data_dir).warehouse(*MART_INPUTS)
    build.build_models(warehouse)
    return warehouse.table("mart", "restaurants").read()


def mart_with_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with one row per match, using only the latest response from each rating API."""
    inputs = Inputs(spark, data_dir)
    logs = inputs.raw("google_responses"), inputs.raw("tripadvisor_details")
    latest = mart.mart_with_latest_ratings(
        materialized(inputs.matches_with_history()), *logs
    )
    return inputs.stored("mart", "restaurants_latest", latest)


def mart_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each venue's row fan-out in the mart from repeated fetches, and the resulting quota usage."""
    inputs = Inputs(spark, data_dir)
    logs = inputs.raw("google_responses"), inputs.raw("tripadvisor_details")
    return mart.mart_fan_out(inputs.matches("meta_osm_id"), *logs)


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven data quality rules on staged inspections and venues, then store and return the report."""
    inputs = Inputs(spark, data_dir)
    report = quality.staging_quality_report(
        inputs.staged_inspections, inputs.staged_venues
    )
    return inputs.stored("reports", "staging_quality", report)


def quality_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that fail a data quality rule or become null in staging, with their row counts."""
    inputs = Inputs(spark, data_dir)
    return quality.failing_values(inputs.raw("inspections"), inputs.raw("venues"))


def _build_staging_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    raw_name, _ = build.STAGING_MODELS[name]
    (table,) = build.build_staging(Inputs(spark, data_dir).warehouse(raw_name), name)
    return table.read()
