"""Predict the probability of a poor inspection grade from the restaurant's previous visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from dinelink.functions.hygiene import is_poor_grade
from dinelink.learning.logistic import LogisticModel, train_and_score
from dinelink.operators.frames import union_by_name
from dinelink.plans.hygiene import graded_visits
from dinelink.sources.warehouse import Warehouse

MODEL = "hygiene_risk"

# A typical grade, imputed when there is no history and added as one pseudo-observation to smooth short histories.
_PRIOR_GRADE = 2.0


def train(warehouse: Warehouse, inspections: DataFrame, test_from: date) -> DataFrame:
    """Train on visits before `test_from`, save the model and its metrics, and return a risk score for every visit."""
    fold = when(col("date_inspection") < test_from, "train").otherwise("test")
    examples = _add_history_features(graded_visits(inspections)).withColumns(
        {"fold": fold, "poor": is_poor_grade(col("grade"))}
    )
    predictions = train_and_score(
        warehouse, MODEL, examples, list(_build_features()), "poor", "risk"
    )
    return predictions.select(
        "siret", "date_inspection", "fold", "poor", "earlier_visits", "risk"
    )


def predict(warehouse: Warehouse, inspections: DataFrame, day: date) -> DataFrame:
    """Use the saved model to predict each previously graded restaurant's risk for an inspection on `day`."""
    model = LogisticModel.load(warehouse.table("learned", MODEL))
    past_visits = graded_visits(inspections).filter(col("date_inspection") < day)
    planned_visits = (
        past_visits.select("siret").distinct().withColumn("date_inspection", lit(day))
    )
    next_visits = _add_history_features(
        union_by_name([past_visits, planned_visits])
    ).filter(col("date_inspection") == day)
    return next_visits.select(
        "siret", "date_inspection", "earlier_visits", model.probability().alias("risk")
    )


def _add_history_features(visits: DataFrame) -> DataFrame:
    """Add features computed from strictly earlier visits. Assumes at most one visit per siret per calendar day."""
    siret_window = Window.partitionBy("siret").orderBy("date_inspection")
    history_window = siret_window.rowsBetween(Window.unboundedPreceding, -1)
    history_columns = {
        "earlier_visits": count("*").over(history_window),
        "earlier_poor": count_if(is_poor_grade(col("grade"))).over(history_window),
        "grade_sum": coalesce(F.sum("grade").over(history_window), lit(0)),
        "previous_grade": lag("grade").over(siret_window),
    }
    return visits.withColumns(history_columns).withColumns(_build_features())


def _build_features() -> dict[str, Column]:
    num_visits = col("earlier_visits")
    prior = lit(_PRIOR_GRADE)
    return {
        "first_visit": num_visits == 0,
        "mean_grade": coalesce(try_divide("grade_sum", num_visits), prior),
        "damped_mean_grade": (col("grade_sum") + prior) / (num_visits + 1),
        "damped_poor_share": col("earlier_poor") / (num_visits + 1),
        "last_grade": coalesce("previous_grade", prior),
    }
