import random
from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from dinelink.operators.expectations import (
    RangeRule,
    LengthRule,
    MinRowsRule,
    PointTypeRule,
    evaluate_rules,
)
from dinelink.operators.merging import (
    apply_changes,
    compute_row_changes,
    upsert,
    find_upsert_conflicts,
)
from dinelink.operators.ranking import (
    Desc,
    first_per_key,
    get_top_ranked_keys,
    with_global_row_number,
)
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df
from tests.support.sessions import session_settings


def test_first_per_key_matches_window_function_for_every_type(spark):
    rng = random.Random(1)
    values_by_column = {
        "flag boolean": [True, False],
        "day date": [date(1960, 1, 1), date(2025, 1, 1)],
        "moment timestamp_ntz": [
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 3, 9, 3, 10),
        ],
        "whole long": [-(2**63), 2**63 - 1],
        "real double": [-0.5, 2.0],
        "word string": ["", "Z", "é"],
    }
    column_domains = [
        range(150),
        *([None, *values] for values in values_by_column.values()),
    ]
    records = [tuple(map(rng.choice, column_domains)) for _ in range(3000)]
    df = make_df(spark, ", ".join(["key long", *values_by_column]), records)
    desc_columns = ["flag", "day", "moment", "whole", "real"]

    window = Window.partitionBy("key")
    row_number = F.row_number().over(
        window.orderBy(*map(desc_nulls_last, desc_columns), asc_nulls_last("word"))
    )
    expected_df = df.select(
        "*", count("*").over(window), row_number.alias("position")
    ).filter("position = 1")
    actual_df = first_per_key(
        df, ["key"], [Desc(name) for name in desc_columns], size=count("*")
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        expected_df.drop("position")
    )


def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(2)
    df = make_df(
        spark,
        "day long, id long",
        [(rng.choice([None, None, 1, 2]), row_id) for row_id in range(500)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = collect_sorted_tuples(
            with_global_row_number(df, ["day", "id"], "position")
        )
    assert actual == collect_sorted_tuples(
        df.withColumn("position", F.row_number().over(Window.orderBy("day", "id")))
    )


@pytest.mark.parametrize(
    "max_rank, expected",
    [(0, []), (3, [(1, 3), (None, 1)]), (6, [(1, 3), (2, 4), (None, 1)])],
)
def test_get_top_ranked_keys(spark, max_rank, expected):
    counts_df = make_df(
        spark, "key long, count long", [(3, 1), (2, 3), (1, 1), (None, 2)]
    )
    assert (
        collect_sorted_tuples(get_top_ranked_keys(counts_df, "key", max_rank, "rank"))
        == expected
    )


def test_upsert_updates_inserts_and_never_deletes(spark, tiny_slices):
    target_rows = [
        ("kept", "old"),
        ("nulled", "old"),
        (None, "old"),
        *[("repeated", "old")] * 30,
    ]
    source_rows = [
        ("nulled", None, 0),
        ("repeated", "new", 0),
        ("new", "a", 0),
        ("new", "b", 0),
        (None, "old", 0),
    ]
    target_df = make_df(spark, "id string, value string", target_rows)
    source_df = make_df(spark, "id string, value string, extra int", source_rows)
    assert find_upsert_conflicts(target_df, source_df, "id").isEmpty()
    assert collect_sorted_tuples(upsert(target_df, source_df, "id")) == [
        ("kept", "old"),
        ("new", "a"),
        ("new", "b"),
        ("nulled", None),
        *[("repeated", "new")] * 30,
        *[(None, "old")] * 2,
    ]


def test_duplicate_source_key_conflicts_only_when_present_in_target(spark):
    target_df = make_df(spark, "id string", [("1",), ("1",), ("2",), (None,)])
    source_df = make_df(
        spark,
        "id string",
        [("1",), ("1",), ("2",), (" 2",), ("3",), ("3",), (None,), (None,)],
    )
    assert collect_sorted_tuples(find_upsert_conflicts(target_df, source_df, "id")) == [
        ("1", 2)
    ]


def test_apply_changes_reproduces_new_table_and_is_idempotent(spark):
    old_df = make_df(
        spark, "key long, value string", [(1, None), (2, "a"), (3, "gone"), (None, "a")]
    )
    new_df = make_df(
        spark,
        "key long, value string",
        [(1, None), (2, None), (4, "come"), (None, "b")],
    )
    changes_df = compute_row_changes(old_df, new_df, ["key"])
    assert collect_sorted_tuples(changes_df) == [
        ("delete", 3, "gone"),
        ("insert", 4, "come"),
        ("update", 2, None),
        ("update", None, "b"),
    ]
    updated_df = apply_changes(old_df, changes_df, ["key"])
    assert (
        collect_sorted_tuples(updated_df)
        == collect_sorted_tuples(apply_changes(updated_df, changes_df, ["key"]))
        == collect_sorted_tuples(new_df)
    )


def test_rules_count_violations_and_ignore_nulls(spark):
    df = make_df(
        spark,
        "code string, grade long",
        [("75001", 1), ("7500é", 5), ("7500", 6), ("", 0), (None, None)],
    )
    rules = [
        MinRowsRule(5),
        MinRowsRule(6),
        LengthRule("code", 5),
        RangeRule("grade", 1, 5),
        PointTypeRule("code"),
    ]
    assert [tuple(row) for row in evaluate_rules(df, "t", rules).collect()] == [
        ("t", "min_rows", None, 5, 0, True),
        ("t", "min_rows", None, 5, 1, False),
        ("t", "length", "code", 5, 2, False),
        ("t", "between", "grade", 5, 2, False),
        ("t", "point_type", "code", 5, 1, False),
    ]
    assert [
        row.passed for row in evaluate_rules(df.limit(0), "t", rules).collect()
    ] == [False, False, True, True, False]
