"""Logistic regression, persisted as a single-row table and scored with a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from dinelink.operators.frames import create_single_row_df
from dinelink.sources.scratch import materialized
from dinelink.sources.table import Table
from dinelink.sources.warehouse import Warehouse

_RIDGE_PENALTY = 0.001
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_columns: Sequence[str], label_column: str
    ) -> "LogisticModel":
        """Fit a boolean label on non-null numeric features. If either class is absent, the model is intercept-only."""
        positives, negatives = _count_classes(examples, label_column)
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        feature_vector = array_to_vector(
            array(*(col(name).cast("double") for name in feature_columns))
        )
        estimator = LogisticRegression(
            regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = estimator.fit(
            examples.select(
                feature_vector.alias("features"),
                col(label_column).cast("double").alias("label"),
            )
        )
        return cls(
            model.intercept, dict(zip(feature_columns, map(float, model.coefficients)))
        )

    @classmethod
    def load(cls, table: Table) -> "LogisticModel":
        weights = table.read().first().asDict()
        return cls(weights.pop("intercept"), weights)

    def store(self, table: Table) -> None:
        table.replace(
            create_single_row_df(table.spark, intercept=self.intercept, **self.weights)
        )

    def probability(self) -> Column:
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    score_column: str,
) -> DataFrame:
    """Fit on the 'train' fold and return all `examples` with their predicted probability in `score_column`.

    The model is saved to `learned/<name>`, and its metrics on the 'test' fold to `reports/<name>_quality`.
    """
    examples = materialized(examples)
    model = LogisticModel.fit(
        examples.filter(col("fold") == "train"), feature_columns, label_column
    )
    model.store(warehouse.table("learned", name))
    predictions = examples.withColumn(score_column, model.probability())
    warehouse.table("reports", f"{name}_quality").replace(
        _evaluate_model(
            predictions.filter(col("fold") == "test"), label_column, score_column
        )
    )
    return predictions


def _evaluate_model(
    predictions: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    positives, negatives = _count_classes(predictions, label_column)
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_column, labelCol=label_column
        )
        auc = evaluator.evaluate(
            predictions.select(score_column, col(label_column).cast("double"))
        )
    class_counts = {
        "positives": lit(positives).cast("long"),
        "negatives": lit(negatives).cast("long"),
    }
    return create_single_row_df(
        predictions.sparkSession, **class_counts, area_under_roc=lit(auc).cast("double")
    )


def _count_classes(examples: DataFrame, label_column: str) -> tuple[int, int]:
    return tuple(
        examples.agg(count_if(label_column), count_if(~col(label_column))).first()
    )
