"""Parse logged API responses and verify that they refer to the correct venue."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    floor,
    least,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from dinelink.functions import answers, ratings
from dinelink.functions.geo import haversine_distance_m, point
from dinelink.functions.numbers import double_or_null, long_or_null
from dinelink.functions.text import clean_name, edit_distance, numbers_differ
from dinelink.operators.as_of_join import as_of_join
from dinelink.operators.frames import prevent_filter_pushdown
from dinelink.operators.ranking import first_per_key
from dinelink.plans.directory import location
from dinelink.plans.logs import detail_requests, get_latest_responses
from dinelink.plans.matching import MART_RULE, MatchRule
from dinelink.sources.scratch import materialized

CHARACTERS_PER_EDIT = 5


def google_places(google_log: DataFrame) -> DataFrame:
    """Explode logged Google responses into one row per place, with all values taken from that place."""
    places = posexplode(answers.parse_google_places("response")).alias(
        "place_index", "place"
    )
    place = col("place")
    return google_log.select("meta_osm_id", "created_at", places).select(
        "meta_osm_id",
        "created_at",
        "place_index",
        place["displayName"]["text"].alias("display_name"),
        place["formattedAddress"].alias("address"),
        place["location"]["longitude"].alias("lon"),
        place["location"]["latitude"].alias("lat"),
        place["rating"].alias("rating"),
        place["userRatingCount"].alias("rating_count"),
        place["businessStatus"].alias("business_status"),
        place["priceLevel"].alias("price_level"),
        place["types"].alias("place_types"),
        array_size(place["regularOpeningHours"]["periods"]).alias("opening_periods"),
    )


def tripadvisor_details(details_log: DataFrame) -> DataFrame:
    """Parse logged Tripadvisor details responses into typed columns, keeping malformed responses as nulls."""
    details = col("details")
    counts_by_rating = details["review_rating_count"]
    star_counts = array(*(long_or_null(counts_by_rating[stars]) for stars in "12345"))
    return details_log.withColumn(
        "details", answers.tripadvisor_details("response")
    ).select(
        "meta_osm_id",
        "created_at",
        "details.location_id",
        "details.name",
        double_or_null(details["longitude"]).alias("lon"),
        double_or_null(details["latitude"]).alias("lat"),
        double_or_null(details["rating"]).alias("rating"),
        long_or_null(details["num_reviews"]).alias("num_reviews"),
        when(counts_by_rating.isNotNull(), star_counts).alias("star_counts"),
        "details.price_level",
        details["cuisine"]["name"].alias("cuisines"),
    )


def rating_extraction_audit(google_log: DataFrame) -> DataFrame:
    """Return the Google responses whose staged rating or rating count differs from that of the first place."""
    rating_fields = struct(
        ratings.google_rating("response").alias("google_rating"),
        ratings.google_rating_count("response").alias("google_nb_rating"),
        col("place.rating").alias("first_rating"),
        col("place.userRatingCount").alias("first_nb_rating"),
    )
    parsed_df = google_log.withColumn(
        "place", answers.parse_first_google_place("response")
    ).withColumn("read", rating_fields)
    rating_matches = col("google_rating").eqNullSafe(col("first_rating"))
    count_matches = col("google_nb_rating").eqNullSafe(col("first_nb_rating"))
    return (
        prevent_filter_pushdown(parsed_df, "read")
        .select("meta_osm_id", "created_at", "read.*")
        .filter(~(rating_matches & count_matches))
    )


def place_verification(
    venues: DataFrame, google_log: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Check whether each distinct venue matches the first place in its latest response.

    Includes the place's business status. Venues without a response are omitted.
    """
    first_places = get_latest_responses(google_log).select(
        "meta_osm_id", answers.parse_first_google_place("response").alias("place")
    )
    place_point = point(col("place.location.longitude"), col("place.location.latitude"))
    distance_m = col("metres")
    name_distance = col("name_distance")
    match_status = (
        when(col("place").isNull(), "no_place")
        .when((distance_m > rule.radius_m) | (name_distance > rule.max_edits), "other")
        .when(distance_m.isNull() | name_distance.isNull(), "unknown")
        .otherwise("same")
    )
    return (
        venues.join(first_places, "meta_osm_id")
        .withColumn("metres", haversine_distance_m(location(), place_point))
        .withColumn(
            "name_distance",
            edit_distance("clean_name", clean_name("place.displayName.text")),
        )
        .withColumns(
            {"business_status": col("place.businessStatus"), "verdict": match_status}
        )
        .select("meta_osm_id", "metres", "name_distance", "business_status", "verdict")
    )


def verified_google_ratings(
    venues: DataFrame, google_log: DataFrame, rule: MatchRule = MART_RULE
) -> DataFrame:
    """Return the best-matching place in each distinct venue's latest response, by name similarity, then distance.

    Names may differ by one edit per `CHARACTERS_PER_EDIT` characters, so short names must match exactly. Empty
    cleaned names never match, and neither do names containing different numbers.
    """
    venue_points = venues.select("meta_osm_id", "clean_name", location().alias("point"))
    min_length = least(length("clean_name"), length("place_name"))
    allowed_edits = least(floor(min_length / CHARACTERS_PER_EDIT), lit(rule.max_edits))
    name_matches = (
        (min_length > 0)
        & (col("name_distance") <= allowed_edits)
        & ~numbers_differ("clean_name", "place_name")
    )
    output_cols = [
        "created_at",
        "place_index",
        "display_name",
        "rating",
        "rating_count",
        "business_status",
        "metres",
    ]
    matching_places = (
        google_places(get_latest_responses(google_log))
        .withColumn("place_name", clean_name("display_name"))
        .join(venue_points, "meta_osm_id")
        .withColumn("metres", haversine_distance_m(col("point"), location()))
        .withColumn("name_distance", edit_distance("clean_name", "place_name"))
        .filter((col("metres") <= rule.radius_m) & name_matches)
        .select(
            "meta_osm_id",
            *output_cols,
            "name_distance",
            F.round(col("metres") * 100).alias("centimetres")
        )
    )
    best_matches = first_per_key(
        matching_places,
        ["meta_osm_id"],
        ["name_distance", "centimetres", "place_index"],
    )
    return best_matches.select("meta_osm_id", *output_cols)


def find_misattributed_details(
    search_log: DataFrame,
    details_log: DataFrame,
    max_delay: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return logged details with no matching search for the same venue in the preceding `max_delay`.

    `searched_for` holds the venue whose search most recently led to that location within `max_delay`, if any.
    """
    searches = materialized(
        detail_requests(search_log).withColumnRenamed("created_at", "searched_at")
    )
    location_id = answers.extract_details_location_id("response").alias("location_id")
    details_df = details_log.select("meta_osm_id", "created_at", location_id)
    details_df = prevent_filter_pushdown(details_df, "location_id").dropna().distinct()
    is_recent = col("created_at") - col("searched_at") <= max_delay

    details_with_search = as_of_join(
        details_df,
        searches,
        ["location_id", "meta_osm_id"],
        "created_at",
        "searched_at",
    )
    misattributed_df = details_with_search.filter(~is_recent.eqNullSafe(True)).drop(
        "searched_at"
    )
    all_venue_searches = searches.withColumnRenamed("meta_osm_id", "lead_id")
    return as_of_join(
        misattributed_df,
        all_venue_searches,
        ["location_id"],
        "created_at",
        "searched_at",
    ).select(*details_df.columns, when(is_recent, col("lead_id")).alias("searched_for"))
