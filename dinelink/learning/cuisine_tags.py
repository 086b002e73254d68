"""Predict a venue's cuisine from its name, brand and type using a decision list (Yarowsky, 1994).

Training counts the cuisines seen with each feature, such as a word in the name, and keeps the most frequent with a
confidence score. Each venue is assigned the cuisine of its highest-confidence feature. The model is a table that is
joined, never collected to the driver, so there is no limit on vocabulary size or the number of cuisines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    substring_index,
    transform,
    try_divide,
)

from dinelink.functions.text import null_if_empty, trimmed
from dinelink.learning.folds import assign_venue_fold
from dinelink.operators.ranking import Desc, first_per_key
from dinelink.operators.salting import lookup_join
from dinelink.sources.scratch import materialized
from dinelink.sources.warehouse import Warehouse

MODEL = "cuisine_tags"

# Confidence is a rule's precision minus this many standard errors, so that low-support rules that are right by chance
# don't outrank well-supported ones.
_WILSON_Z_SCORE = 2.5


def train(warehouse: Warehouse, venues: DataFrame) -> DataFrame:
    """Train on deduplicated venues with a known cuisine, save the model and its accuracy, and tag all venues."""
    examples = materialized(_build_examples(venues))
    cooccurrence_counts = (
        examples.filter(col("fold") == "train")
        .select(
            explode(_build_features()).alias("clue"),
            col("known_cuisine").alias("predicted_cuisine"),
        )
        .groupBy("clue", "predicted_cuisine")
        .agg(count("*").alias("hits"))
    )
    rules = first_per_key(
        cooccurrence_counts, ["clue"], [Desc("hits")], uses=F.sum("hits")
    )
    model_table = warehouse.table("learned", MODEL)
    model_table.replace(
        rules.withColumn("trust", _wilson_lower_bound(col("hits"), col("uses")))
    )

    predictions = materialized(_predict_cuisines(examples, model_table.read()))
    num_correct = count_if(col("predicted_cuisine") == col("known_cuisine"))
    metrics = predictions.filter(col("fold") == "test").agg(
        count("*").alias("venues"),
        try_divide(num_correct, count("*")).alias("accuracy"),
    )
    warehouse.table("reports", f"{MODEL}_quality").replace(metrics)
    return predictions


def predict(warehouse: Warehouse, venues: DataFrame) -> DataFrame:
    """Predict cuisines for deduplicated venues using the saved model."""
    return _predict_cuisines(
        materialized(_build_examples(venues)), warehouse.table("learned", MODEL).read()
    )


def _build_examples(venues: DataFrame) -> DataFrame:
    label = null_if_empty(lower(trimmed(substring_index("cuisine", ";", 1))))
    return venues.filter(col("name") != "").select(
        "meta_osm_id",
        assign_venue_fold(label).alias("fold"),
        label.alias("known_cuisine"),
        "name",
        "brand",
        "type",
    )


def _predict_cuisines(examples: DataFrame, rules: DataFrame) -> DataFrame:
    venue_keys = ["meta_osm_id", "fold", "known_cuisine"]
    features = examples.select(*venue_keys, explode(_build_features()).alias("clue"))
    candidates = lookup_join(features, rules, ["clue"], "left").select(
        *venue_keys, "trust", "predicted_cuisine"
    )
    return first_per_key(candidates, venue_keys, [Desc("trust")]).drop("trust")


def _build_features() -> Column:
    """Build a venue's feature array. The constant feature 'any' provides a fallback to the most frequent cuisine."""
    name = lower("name")
    attributes = {
        "name": name,
        "start": substring_index(name, " ", 1),
        "brand": lower("brand"),
        "type": col("type"),
    }
    attribute_features = array(
        lit("any"),
        *(concat(lit(f"{prefix}:"), value) for prefix, value in attributes.items()),
    )
    words = array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{M}]{2,}"), 0))
    return concat(
        array_compact(attribute_features),
        transform(words, lambda word: concat(lit("word:"), word)),
    )


def _wilson_lower_bound(successes: Column, uses: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `successes` out of `uses` trials."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(successes * (1 - successes / uses) + z * z / 4)
    return (successes + z * z / 2 - margin) / (uses + z * z)
