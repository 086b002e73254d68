"""Jobs that train ML models on warehouse data and run batch scoring with the saved models."""

from datetime import date

from pyspark.sql import DataFrame

from dinelink.jobs.build import build_staging
from dinelink.learning import cuisine_tags, hygiene_risk, match_scores
from dinelink.plans.directory import distinct_venues, establishment_status
from dinelink.plans.matching import restaurant_inspections
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse

MODELS = {module.MODEL: module for module in (match_scores, hygiene_risk, cuisine_tags)}


def train_model(warehouse: Warehouse, name: str, test_from: date) -> None:
    """Train a model, saving it to `learned/<name>` and its evaluation metrics to `reports/<name>_quality`.

    `test_from` applies only to the hygiene risk model, whose test set is the visits on or after that date.
    """
    MODELS[name].train(warehouse, *_load_model_inputs(warehouse, name, test_from))


def score_with_model(warehouse: Warehouse, name: str, day: date) -> Table:
    """Overwrite `mart/<name>` with the saved model's predictions on the current tables, assuming a visit on `day`."""
    table = warehouse.table("mart", name)
    table.replace(
        MODELS[name].predict(warehouse, *_load_model_inputs(warehouse, name, day))
    )
    return table


def _load_model_inputs(warehouse: Warehouse, name: str, day: date) -> tuple:
    def get_inspections() -> DataFrame:
        (staging_table,) = build_staging(warehouse, "inspections")
        return restaurant_inspections(staging_table.read())

    def get_venues() -> DataFrame:
        return distinct_venues(warehouse.table("raw", "venues").read())

    if name == match_scores.MODEL:
        return establishment_status(get_inspections()), get_venues()
    if name == hygiene_risk.MODEL:
        return get_inspections(), day
    return (get_venues(),)
