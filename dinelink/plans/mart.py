"""Restaurant mart: matched restaurants enriched with Google and Tripadvisor ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from dinelink.operators.salting import lookup_join, salted_join
from dinelink.plans.logs import get_latest_responses
from dinelink.plans.staging import stage_google_ratings, stage_tripadvisor_ratings
from dinelink.sources.scratch import materialized

RATING_COLUMNS = [
    "google_rating",
    "google_nb_rating",
    "google_display_name",
    "tripadvisor_rating",
    "tripadvisor_nb_rating",
]


def restaurant_mart(
    matches: DataFrame, google_ratings: DataFrame, tripadvisor_ratings: DataFrame
) -> DataFrame:
    """Left join each match to all of its venue's staged ratings, leaving nulls where a service has none.

    The logs are never deduplicated, so the join fans out: g Google rows and t Tripadvisor rows give g * t rows.
    """
    ratings = [
        staged.drop("created_at") for staged in (google_ratings, tripadvisor_ratings)
    ]
    return salted_join(matches, *ratings, on=["meta_osm_id"], how="left").select(
        *matches.columns, *RATING_COLUMNS
    )


def mart_with_latest_ratings(
    matches: DataFrame, google_log: DataFrame, details_log: DataFrame
) -> DataFrame:
    """Return one row per match with the ratings from each service's latest response, even if they are null."""
    google = stage_google_ratings(get_latest_responses(google_log))
    tripadvisor = stage_tripadvisor_ratings(get_latest_responses(details_log))
    ratings = google.join(tripadvisor, "meta_osm_id", "full").select(
        "meta_osm_id", *RATING_COLUMNS
    )
    return lookup_join(matches, ratings, ["meta_osm_id"], "left").select(
        *matches.columns, *RATING_COLUMNS
    )


def mart_sizes(
    matches: DataFrame, google_log: DataFrame, details_log: DataFrame
) -> DataFrame:
    """Return each venue's input row counts and the resulting `mart_rows`, without building the mart."""

    def count_by_venue(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("meta_osm_id").agg(count("*").alias(alias))

    mart_rows = (
        col("matches")
        * greatest("google_rows", lit(1))
        * greatest("tripadvisor_rows", lit(1))
    )
    return (
        count_by_venue(matches, "matches")
        .join(count_by_venue(google_log, "google_rows"), "meta_osm_id", "left")
        .join(count_by_venue(details_log, "tripadvisor_rows"), "meta_osm_id", "left")
        .fillna(0, ["google_rows", "tripadvisor_rows"])
        .withColumn("mart_rows", mart_rows)
    )


def mart_fan_out(
    matches: DataFrame, google_log: DataFrame, details_log: DataFrame
) -> DataFrame:
    """Return `mart_sizes` with each venue's share of the total mart row count."""
    counts = materialized(mart_sizes(matches, google_log, details_log))
    return counts.withColumn(
        "mart_share", col("mart_rows") / counts.agg(F.sum("mart_rows")).scalar()
    )
