"""Staging: trim strings, cast numbers and dates, and decode points, with one output row per raw row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dinelink import schemas
from dinelink.functions import ratings
from dinelink.functions.geo import point
from dinelink.functions.hygiene import GRADE_COLUMN
from dinelink.functions.numbers import double_or_null, long_or_null
from dinelink.functions.text import trimmed
from dinelink.functions.wkb import extract_coordinate_bits, double_from_bits
from dinelink.operators.frames import prevent_filter_pushdown
from dinelink.session import built_once

# Venue columns retained in staging.
STAGED_VENUE_COLUMNS = """
    name type operator brand cuisine vegetarian vegan opening_hours wheelchair delivery takeaway drive_through
    internet_access capacity stars smoking wikidata siret phone website facebook meta_geo_point meta_osm_id
""".split()


@built_once
def staged_inspection_values() -> Mapping[str, Column]:
    """Return the staging expression for each inspection column, leaving the point as WKB."""
    return {name: trimmed(name) for name in schemas.INSPECTIONS.names} | {
        "date_inspection": col("date_inspection").cast("date"),
        GRADE_COLUMN: col(GRADE_COLUMN).cast("long"),
        "geores": col("geores"),
    }


@built_once
def staged_venue_values() -> Mapping[str, Column]:
    """Return the staging expression for each venue column, leaving the point as WKB."""
    return {name: trimmed(name) for name in STAGED_VENUE_COLUMNS} | {
        "capacity": col("capacity"),
        "stars": double_or_null("stars"),
        "meta_geo_point": col("meta_geo_point"),
        "meta_osm_id": long_or_null("meta_osm_id"),
    }


def stage_inspections(raw: DataFrame) -> DataFrame:
    """Stage hygiene inspections with trimmed strings, the inspection's calendar date and a decoded point or null."""
    exprs = [expr.alias(name) for name, expr in staged_inspection_values().items()]
    return _with_decoded_point(
        schemas.validate_schema(raw, schemas.INSPECTIONS).select(*exprs), "geores"
    )


def stage_venues(raw: DataFrame, *raw_columns: str) -> DataFrame:
    """Stage OSM venues with trimmed strings. Unparseable stars, ids and points become null.

    `raw_columns` lists additional columns of `raw` to pass through unchanged.
    """
    exprs = [expr.alias(name) for name, expr in staged_venue_values().items()]
    return _with_decoded_point(
        schemas.validate_schema(raw, schemas.VENUES).select(*exprs, *raw_columns),
        "meta_geo_point",
    )


def stage_google_ratings(log: DataFrame) -> DataFrame:
    """Extract the rating, rating count and display name from each logged Google response."""
    return schemas.validate_schema(log, schemas.RESPONSE_LOG).select(
        "meta_osm_id",
        "created_at",
        ratings.google_rating("response").alias("google_rating"),
        ratings.google_rating_count("response").alias("google_nb_rating"),
        ratings.google_display_name("response").alias("google_display_name"),
    )


def stage_tripadvisor_ratings(log: DataFrame) -> DataFrame:
    """Extract the rating and review count from each logged Tripadvisor details response."""
    return schemas.validate_schema(log, schemas.RESPONSE_LOG).select(
        "meta_osm_id",
        "created_at",
        ratings.tripadvisor_rating("response").alias("tripadvisor_rating"),
        ratings.tripadvisor_review_count("response").alias("tripadvisor_nb_rating"),
    )


def _with_decoded_point(df: DataFrame, column: str) -> DataFrame:
    """Decode like `point_from_wkb`, but with one projection per step. A single expression would bloat every plan."""
    for step in _decoding_steps(column):
        df = df.withColumns(step)
    return prevent_filter_pushdown(df.drop("_lon", "_lat"), column)


@built_once
def _decoding_steps(column: str) -> Sequence[dict[str, Column]]:
    lon_bits, lat_bits = extract_coordinate_bits(col(column))
    lon, lat = col("_lon"), col("_lat")
    return (
        {"_lon": lon_bits, "_lat": lat_bits},
        {"_lon": double_from_bits(lon), "_lat": double_from_bits(lat)},
        {column: point(lon, lat)},
    )
