"""Compare the ML models with simple baselines on held-out data."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from dinelink.functions.hygiene import GRADE_COLUMN
from dinelink.learning import cuisine_tags, hygiene_risk, match_scores
from dinelink.queries import sql
from dinelink.queries.inputs import Inputs
from tests.support.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.rows import SIRET, make_inspection, make_venue, write_tables

TEST_FROM = date(2025, 1, 1)


@pytest.fixture
def inputs(spark, test_data):
    return Inputs(spark, str(test_data / "sf0.1"))


@pytest.fixture
def exact(test_data):
    return (
        lambda statement: connect_duckdb(test_data / "sf0.1")
        .sql(statement)
        .to_arrow_table()
        .to_pandas()
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_match_scores_outperform_edit_distance_baseline(warehouse, inputs, exact):
    scored_df = match_scores.train(
        warehouse, inputs.establishments, inputs.distinct_venues
    )
    pairs = exact(f"""
        SELECT a.siret, meta_osm_id, levenshtein(a.clean_name, b.clean_name) AS edits,
            if(labelled, (a.siret = b.siret)::INTEGER, -1) AS truth
        FROM ({sql.statement("establishment_status")}) a
        JOIN (SELECT *, ({sql.statement("valid_siret")}) AS labelled FROM ({sql.statement("distinct_venues")})) b
            ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
        WHERE edits IS NOT NULL AND ({sql.statement("metres")}) <= 100
    """)
    results = scored_df.toPandas().merge(pairs, validate="one_to_one")
    assert len(results) == len(pairs) == scored_df.count()
    assert (
        results.same_site.astype(float).fillna(-1) == results.truth
    ).all() and results.score.between(0, 1).all()

    test = results[results.fold == "test"]
    assert test.index.equals(
        results[(results.truth >= 0) & (results.meta_osm_id % 5 == 0)].index
    )
    auc = area_under_roc(test.score, test.same_site)
    assert auc > area_under_roc(-test.edits, test.same_site)
    metrics = warehouse.table("reports", "match_scores_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    predictions_df = match_scores.predict(
        warehouse, inputs.establishments, inputs.distinct_venues
    )
    assert_same_rows(predictions_df.toArrow(), scored_df.toArrow())


def test_hygiene_risk_is_no_worse_than_mean_prior_grade_baseline(
    warehouse, inputs, exact
):
    visits = exact(f"""
        SELECT *, count(*) OVER earlier AS visits_before, avg(grade) OVER earlier AS mean_before
        FROM ({sql.statement("visits")})
        WINDOW earlier AS (PARTITION BY siret ORDER BY date_inspection ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """)
    results = (
        hygiene_risk.train(warehouse, inputs.inspections, TEST_FROM)
        .toPandas()
        .merge(visits, how="outer")
    )
    assert (results.earlier_visits == results.visits_before).all() and (
        results.poor == (results.grade >= 3)
    ).all()
    assert ((results.fold == "test") == (results.date_inspection >= TEST_FROM)).all()

    test = results[results.fold == "test"]
    baseline = test.mean_before.fillna(results[results.fold == "train"].grade.mean())
    assert (
        area_under_roc(test.risk, test.poor)
        > area_under_roc(baseline, test.poor) - 0.01
    )

    prediction_date = test.date_inspection.mode()[0]
    risk_by_siret = dict(
        collect_sorted_tuples(
            hygiene_risk.predict(warehouse, inputs.inspections, prediction_date),
            "siret",
            "risk",
        )
    )
    repeat_visits = test[
        (test.date_inspection == prediction_date) & (test.earlier_visits > 0)
    ]
    assert len(repeat_visits) and list(
        repeat_visits.siret.map(risk_by_siret)
    ) == pytest.approx(list(repeat_visits.risk))


def test_hygiene_risk_has_no_leakage_from_same_day_or_future_grades(warehouse, inputs):
    cutoff_date = date(2025, 3, 12)
    downgraded_df = inputs.inspections.withColumn(
        GRADE_COLUMN,
        when(
            (col("date_inspection") >= cutoff_date) & (col(GRADE_COLUMN) == 1), 5
        ).otherwise(col(GRADE_COLUMN)),
    )
    original, altered = (
        hygiene_risk.train(warehouse, df, TEST_FROM)
        .where(col("date_inspection") <= cutoff_date)
        .drop("poor")
        .toArrow()
        for df in (inputs.inspections, downgraded_df)
    )
    assert_same_rows(altered, original)


def test_cuisine_tags_are_no_worse_than_first_word_baseline(warehouse, inputs, exact):
    tagged_df = cuisine_tags.train(warehouse, inputs.distinct_venues)
    first_words = exact(f"""
        SELECT meta_osm_id, split_part(lower(name), ' ', 1) AS word
        FROM ({sql.statement("distinct_venues")})
        WHERE name <> ''
    """)
    results = tagged_df.toPandas().merge(first_words, how="outer")
    train = results[results.fold == "train"]
    test = results[results.fold == "test"]
    assert (
        len(results) == len(first_words)
        and results.predicted_cuisine.isin(train.known_cuisine).all()
    )

    top_cuisine_by_word = train.groupby("word").known_cuisine.agg(
        lambda labels: labels.mode()[0]
    )
    baseline = test.word.map(top_cuisine_by_word).fillna(train.known_cuisine.mode()[0])
    accuracy = (test.predicted_cuisine == test.known_cuisine).mean()
    assert accuracy >= (baseline == test.known_cuisine).mean()
    assert warehouse.table(
        "reports", "cuisine_tags_quality"
    ).read().first().accuracy == pytest.approx(accuracy)
    assert collect_sorted_tuples(
        cuisine_tags.predict(warehouse, inputs.distinct_venues)
    ) == collect_sorted_tuples(tagged_df)


def test_models_predict_a_constant_with_insufficient_training_data(
    spark, warehouse, tmp_path
):
    tables = {
        "inspections": [
            make_inspection(day="2024-01-01"),
            make_inspection(day="2024-06-01", grade=2),
            make_inspection(grade=5),
        ],
        "venues": [
            make_venue(1, siret=SIRET),
            make_venue(2, "Other"),
            make_venue(5, cuisine="thai"),
        ],
    }
    inputs = Inputs(spark, write_tables(tmp_path, tables))
    assert (
        len(
            set(
                collect_sorted_tuples(
                    match_scores.train(
                        warehouse, inputs.establishments, inputs.distinct_venues
                    ),
                    "score",
                )
            )
        )
        == 1
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    hygiene_risk.train(warehouse, inputs.inspections, TEST_FROM), "risk"
                )
            )
        )
        == 1
    )
    assert (
        collect_sorted_tuples(
            cuisine_tags.train(warehouse, inputs.distinct_venues), "predicted_cuisine"
        )
        == [(None,)] * 3
    )
