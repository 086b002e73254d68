"""Public rating trends and comparisons with hygiene grades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from dinelink.functions.hygiene import BEST_GRADE, GRADE_COLUMN
from dinelink.functions.times import month_start
from dinelink.operators.as_of_join import as_of_join
from dinelink.operators.ranking import Desc, first_per_key, top_k_per_key
from dinelink.plans.logs import get_latest_responses
from dinelink.plans.staging import stage_google_ratings

SERVICES = ("google", "tripadvisor")


def service_ratings(
    google_ratings: DataFrame, tripadvisor_ratings: DataFrame
) -> DataFrame:
    """Union both services' staged ratings into one schema: `service`, venue id, timestamp, `rating` and `reviews`."""
    google, tripadvisor = (
        staged.select("meta_osm_id", "created_at", *_rating_columns(service))
        for service, staged in zip(SERVICES, (google_ratings, tripadvisor_ratings))
    )
    return google.union(tripadvisor).select(
        "service", "meta_osm_id", "created_at", "rating", "reviews"
    )


def rating_changes(
    google_ratings: DataFrame, tripadvisor_ratings: DataFrame
) -> DataFrame:
    """Return the latest rating per service, venue and month, with its change since the previous rated month.

    Deduplicating first limits each window partition to one row per month, however often a venue was fetched.
    """
    ratings = service_ratings(google_ratings, tripadvisor_ratings).filter(
        col("rating").isNotNull()
    )
    keys = ["service", "meta_osm_id", "month_start"]
    monthly_ratings = first_per_key(
        ratings.withColumn("month_start", month_start(col("created_at"))),
        keys,
        [Desc("created_at"), Desc("rating"), Desc("reviews")],
    )
    window = Window.partitionBy("service", "meta_osm_id").orderBy("month_start")
    return monthly_ratings.select(
        *keys,
        "rating",
        "reviews",
        lag("month_start").over(window).alias("previous_month"),
        (col("rating") - lag("rating").over(window)).alias("rating_change"),
        (col("reviews") - lag("reviews").over(window)).alias("new_reviews"),
    )


def rating_at_inspection(
    accepted_pairs: DataFrame, google_ratings: DataFrame
) -> DataFrame:
    """As-of join each venue's inspection dates to the latest Google rating fetched before that day."""
    visits = (
        accepted_pairs.dropna(subset=["meta_osm_id", "date_inspection"])
        .groupBy("meta_osm_id", "date_inspection")
        .agg(F.max(GRADE_COLUMN).alias("grade"))
        .withColumn(
            "eve",
            col("date_inspection").cast("timestamp_ntz")
            - expr("INTERVAL 1 MICROSECOND"),
        )
    )
    ratings = google_ratings.filter(col("google_rating").isNotNull()).select(
        "meta_osm_id",
        col("created_at").alias("rated_at"),
        "google_rating",
        "google_nb_rating",
    )
    tie_breakers = [Desc("google_rating"), Desc("google_nb_rating")]
    return as_of_join(
        visits, ratings, ["meta_osm_id"], "eve", "rated_at", tie_breakers
    ).drop("eve")


def ratings_by_hygiene_grade(latest_mart: DataFrame) -> DataFrame:
    """Compute the mean, exact median and review-weighted rating per service and grade.

    The median is computed from a histogram of ratings, which avoids sorting each group's individual rows.
    """
    rating, row_count = col("rating"), col("rows")
    unpivoted_ratings = inline(
        array(*(struct(*_rating_columns(service)) for service in SERVICES))
    )
    histogram = (
        latest_mart.select(col(GRADE_COLUMN).alias("grade"), unpivoted_ratings)
        .filter(rating.isNotNull())
        .groupBy("service", "grade", "rating")
        .agg(
            count("*").alias("rows"),
            F.sum(col("reviews").cast("double")).alias("reviews"),
        )
    )
    window = Window.partitionBy("service", "grade")
    midpoint = F.sum(row_count).over(window) / 2
    cumulative_count = F.sum(row_count).over(window.orderBy("rating"))
    return (
        histogram.withColumn(
            "holds_the_middle",
            midpoint.between(cumulative_count - row_count, cumulative_count),
        )
        .groupBy("service", "grade")
        .agg(
            F.sum(row_count).alias("restaurants"),
            (F.sum(rating * row_count) / F.sum(row_count)).alias("mean_rating"),
            avg(when(col("holds_the_middle"), rating)).alias("median_rating"),
            try_divide(F.sum(rating * col("reviews")), F.sum("reviews")).alias(
                "weighted_rating"
            ),
        )
    )


def best_restaurants_per_town(
    matches: DataFrame, google_log: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each town's `top_k` venues by Google rating, among those whose latest inspection has the best grade."""
    town_keys = ["dep_name", "com_name"]
    inspections = matches.select(
        "meta_osm_id", "date_inspection", GRADE_COLUMN, *town_keys, "osm_name"
    )
    latest_inspections = first_per_key(
        inspections.dropna(subset=["meta_osm_id", *town_keys]),
        ["meta_osm_id"],
        [Desc("date_inspection"), Desc(GRADE_COLUMN)],
    )
    ratings = stage_google_ratings(get_latest_responses(google_log)).filter(
        col("google_rating").isNotNull()
    )
    candidates = latest_inspections.filter(col(GRADE_COLUMN) == BEST_GRADE).join(
        ratings, "meta_osm_id"
    )
    sort_order = [
        desc("google_rating"),
        desc_nulls_last("google_nb_rating"),
        "meta_osm_id",
    ]
    return top_k_per_key(candidates, town_keys, sort_order, top_k, "town_rank").select(
        *town_keys,
        "town_rank",
        "meta_osm_id",
        "osm_name",
        "date_inspection",
        "google_rating",
        "google_nb_rating",
    )


def _rating_columns(service: str) -> list[Column]:
    return [
        lit(service).alias("service"),
        col(f"{service}_rating").alias("rating"),
        col(f"{service}_nb_rating").alias("reviews"),
    ]
