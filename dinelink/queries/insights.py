"""Analytical queries on the linked hygiene, rating and venue data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dinelink.functions.hygiene import GRADE_COLUMN
from dinelink.learning import cuisine_tags, hygiene_risk
from dinelink.plans import directory, hygiene, mart, opening_hours, ratings
from dinelink.queries.inputs import DEFAULT_RUN_DATE, Inputs
from dinelink.sources.scratch import materialized


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grade transitions and the time between consecutive inspections of a restaurant."""
    return hygiene.grade_transitions(Inputs(spark, data_dir).inspections)


def overdue_reinspections(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find restaurants with a poor latest grade and no reinspection for over 90 days."""
    return hygiene.overdue_reinspections(
        Inputs(spark, data_dir).establishments, run_date
    )


def hygiene_by_area_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restaurant hygiene grades by department and month, with a three-month trend."""
    return hygiene.hygiene_by_area_and_month(Inputs(spark, data_dir).inspections)


def hygiene_by_brand_and_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest hygiene grades by brand and by cuisine, both taken from the linked OSM venues."""
    inputs = Inputs(spark, data_dir)
    return hygiene.hygiene_by_brand_and_cuisine(
        inputs.links, inputs.establishments, inputs.distinct_venues
    )


def hygiene_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matched restaurants and their grades per map tile, at three zoom levels."""
    return hygiene.hygiene_map_tiles(
        Inputs(spark, data_dir).matches("geo_osm", GRADE_COLUMN)
    )


def approx_establishment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct restaurants inspected per region and month, across all retained exports."""
    return hygiene.establishment_counts(
        Inputs(spark, data_dir).raw("inspection_exports")
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in each venue's rating and review count on Google and Tripadvisor."""
    inputs = Inputs(spark, data_dir)
    return ratings.rating_changes(inputs.google_ratings, inputs.tripadvisor_ratings)


def rating_at_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each matched inspection to the Google rating known before it took place."""
    inputs = Inputs(spark, data_dir)
    return ratings.rating_at_inspection(inputs.accepted_pairs, inputs.google_ratings)


def ratings_by_hygiene_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Google and Tripadvisor ratings across hygiene grades."""
    inputs = Inputs(spark, data_dir)
    grades = materialized(inputs.matches("meta_osm_id", GRADE_COLUMN))
    logs = inputs.raw("google_responses"), inputs.raw("tripadvisor_details")
    return ratings.ratings_by_hygiene_grade(
        mart.mart_with_latest_ratings(grades, *logs)
    )


def best_restaurants_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's ten highest-rated restaurants among those with the top hygiene grade."""
    inputs = Inputs(spark, data_dir)
    matches = inputs.matches(
        "meta_osm_id",
        "osm_name",
        "date_inspection",
        GRADE_COLUMN,
        "dep_name",
        "com_name",
    )
    return ratings.best_restaurants_per_town(matches, inputs.raw("google_responses"))


def venue_opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each restaurant's free-form opening hours into weekly intervals, for filtering by opening time."""
    venues = directory.distinct_venues(
        Inputs(spark, data_dir).raw("venues"), "opening_hours"
    )
    return opening_hours.parse_opening_intervals(venues)


def learned_hygiene_risk(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the probability of a poor grade at each inspection from the restaurant's earlier inspections."""
    inputs = Inputs(spark, data_dir)
    return hygiene_risk.train(inputs.warehouse(), inputs.inspections, test_from)


def learned_cuisine_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cuisine of every named venue with a model trained on venues that have a cuisine tag."""
    inputs = Inputs(spark, data_dir)
    return cuisine_tags.train(inputs.warehouse(), inputs.distinct_venues)
