"""Predict the probability that an establishment and a nearby venue are the same site, using venue sirets for labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    greatest,
    least,
    length,
    lit,
    log1p,
    size,
    when,
)

from dinelink.functions.hygiene import is_valid_siret
from dinelink.functions.text import edit_distance, trigrams
from dinelink.learning.folds import assign_venue_fold
from dinelink.learning.logistic import LogisticModel, train_and_score
from dinelink.operators.distance_join import distance_join
from dinelink.plans.directory import (
    prepare_establishments_for_join,
    prepare_venues_for_join,
)
from dinelink.sources.scratch import materialize_all
from dinelink.sources.warehouse import Warehouse

MODEL = "match_scores"
RADIUS_M = 100.0

_RESULT_COLUMNS = ("siret", "meta_osm_id", "fold", "same_site", "score")


def train(
    warehouse: Warehouse, establishments: DataFrame, venues: DataFrame
) -> DataFrame:
    """Train and save the model, report its metrics, and return a score for every candidate pair."""
    examples = _build_examples(establishments, venues)
    return train_and_score(
        warehouse, MODEL, examples, list(_build_features()), "same_site", "score"
    ).select(*_RESULT_COLUMNS)


def predict(
    warehouse: Warehouse, establishments: DataFrame, venues: DataFrame
) -> DataFrame:
    """Score every candidate pair with the saved model."""
    model = LogisticModel.load(warehouse.table("learned", MODEL))
    return (
        _build_examples(establishments, venues)
        .withColumn("score", model.probability())
        .select(*_RESULT_COLUMNS)
    )


def _build_examples(establishments: DataFrame, venues: DataFrame) -> DataFrame:
    prepared_establishments, prepared_venues = materialize_all(
        prepare_establishments_for_join(establishments).dropna(subset="name"),
        prepare_venues_for_join(venues).dropna(subset="venue_name"),
    )
    same_site = when(
        is_valid_siret(col("venue_siret")), col("siret") == col("venue_siret")
    )
    pairs = distance_join(
        prepared_establishments.withColumn("trigrams", trigrams("clean_name")),
        prepared_venues.withColumn("venue_trigrams", trigrams("venue_clean_name")),
        "point",
        "venue_point",
        RADIUS_M,
    )
    return pairs.select(
        "siret",
        "meta_osm_id",
        assign_venue_fold(same_site).alias("fold"),
        same_site.alias("same_site"),
        *(feature.alias(name) for name, feature in _build_features().items()),
    )


def _build_features() -> dict[str, Column]:
    """Build pair features from name similarity, distance and town. Sirets and ids are excluded."""
    establishment_name = col("clean_name")
    venue_name = col("venue_clean_name")
    name_distance = edit_distance(establishment_name, venue_name)
    min_length = least(length(establishment_name), length(venue_name))
    max_length = greatest(length(establishment_name), length(venue_name))
    shared_trigrams = size(array_intersect("trigrams", "venue_trigrams"))
    return {
        "log_metres": log1p("metres"),
        "share_of_radius": col("metres") / RADIUS_M,
        "log_edits": log1p(name_distance),
        "edits_per_character": name_distance / greatest(max_length, lit(1)),
        "trigram_overlap": shared_trigrams / greatest(min_length - 2, lit(1)),
        "one_name_in_the_other": (min_length > 3)
        & (
            establishment_name.contains(venue_name)
            | venue_name.contains(establishment_name)
        ),
        "short_name": min_length <= 3,
        "other_town": (col("com_code") != col("venue_com_code")).eqNullSafe(True),
    }
