"""Deduplicate OSM venues and inspected establishments to the latest record for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dinelink.functions.geo import point
from dinelink.functions.hygiene import GRADE_COLUMN, is_valid_siret
from dinelink.functions.text import clean_name, trimmed
from dinelink.operators.ranking import Desc, first_per_key
from dinelink.plans.matching import restaurant_venues
from dinelink.plans.staging import stage_venues


def distinct_venues(raw_venues: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the most recently updated restaurant record for each venue ID, breaking ties by the smallest values.

    `extra_cols` lists additional staged columns to include in the output.
    """
    venues = restaurant_venues(
        stage_venues(raw_venues, "meta_code_com", "meta_last_update")
    )
    detail_cols = [
        "siret",
        "lon",
        "lat",
        "type",
        "brand",
        "cuisine",
        "com_code",
        *extra_cols,
    ]
    versions = (
        venues.filter(col("meta_osm_id").isNotNull())
        .select("*", "meta_geo_point.*", trimmed("meta_code_com").alias("com_code"))
        .select("meta_osm_id", "meta_last_update", "name", *detail_cols)
    )
    latest = first_per_key(
        versions, ["meta_osm_id"], [Desc("meta_last_update")], source_rows=count("*")
    )
    return latest.select(
        "meta_osm_id",
        "name",
        clean_name("name").alias("clean_name"),
        *detail_cols,
        "source_rows",
    )


def establishment_status(inspections: DataFrame) -> DataFrame:
    """Return the latest restaurant inspection for each valid SIRET, breaking same-day ties by the worst grade."""
    valid_inspections = inspections.filter(is_valid_siret(col("siret"))).select(
        "siret",
        col("date_inspection").alias("last_date"),
        col(GRADE_COLUMN).alias("grade"),
        col("app_libelle_etablissement").alias("name"),
        "geores.*",
        "com_code",
    )
    aggregations = {"first_date": F.min("last_date"), "inspection_rows": count("*")}
    return (
        first_per_key(
            valid_inspections,
            ["siret"],
            [Desc("last_date"), Desc("grade")],
            **aggregations,
        )
        .withColumn("clean_name", clean_name("name"))
        .select(
            "siret",
            "last_date",
            "grade",
            "name",
            "clean_name",
            "lon",
            "lat",
            "com_code",
            *aggregations,
        )
    )


def location() -> Column:
    """Build a point from a directory row's `lon` and `lat`, or null if it has no location."""
    return point(col("lon"), col("lat"))


def prepare_establishments_for_join(establishments: DataFrame) -> DataFrame:
    """Select the `establishment_status` columns needed to join with the output of `prepare_venues_for_join`."""
    return establishments.select(
        "siret", "name", "clean_name", "com_code", location().alias("point")
    )


def prepare_venues_for_join(venues: DataFrame) -> DataFrame:
    """Project `distinct_venues` rows to their ID and the `prepare_establishments_for_join` columns as `venue_*`."""
    prefixed_cols = [
        col(name).alias(f"venue_{name}")
        for name in ("siret", "name", "clean_name", "com_code")
    ]
    return venues.select("meta_osm_id", *prefixed_cols, location().alias("venue_point"))
