"""Check the join operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id

from dinelink.operators import nearest, range_sum, salting
from dinelink.operators.as_of_join import as_of_join
from dinelink.operators.distance_join import distance_join, grid_cell
from dinelink.operators.nearest import nearest_neighbours
from dinelink.operators.ranking import Desc
from dinelink.operators.salting import lookup_join, salted_join, with_group_totals
from dinelink.operators.trigram_join import trigram_join
from tests.support.comparing import collect_sorted_tuples
from tests.support.plans import count_rows_per_partition
from tests.support.rows import (
    DEFAULT_POINT,
    make_df,
    great_circle_distance_m,
    offset_point,
)
from tests.support.sessions import session_settings

POINT = "struct<lon: double, lat: double>"
EDGE_CASE_POINTS = [
    DEFAULT_POINT,
    (0.0, 90.0),
    (77.0, -89.9995),
    (180.0, -16.8),
    (-180.0, 89.999),
    (0.0, 0.0),
]


@pytest.fixture
def small_slices(spark):
    """Lower the salting threshold so that a few hundred points trigger skew handling."""
    with session_settings(spark, {salting.ROWS_PER_SLICE_CONF: "400"}):
        yield


def make_keyed_df(spark, value_col, keys):
    """Create a DataFrame with the given keys and many duplicate rows."""
    return make_df(
        spark,
        f"key long, {value_col} long",
        [(key, i % 2) for i, key in enumerate(keys)],
    )


def generate_random_points(rng, count, radius_m):
    centres = rng.choices(EDGE_CASE_POINTS, k=count)
    points = [
        offset_point(centre, rng.uniform(0, radius_m), rng.uniform(0, math.tau))
        for centre in centres
    ]
    return points + EDGE_CASE_POINTS * 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_a_plain_join(spark, tiny_slices, how):
    left_df = make_keyed_df(
        spark, "a", [1] * 30 + [2, 3, 4, 5, 5] + [None] * 20 + [6] * 20
    )
    # The rows for key 2 are contiguous, which leaves most of its salt buckets empty.
    middle_df = make_keyed_df(
        spark, "b", [2] * 40 + [1, 3, 5, None, 7] * 8 + list(range(100, 400))
    )
    right_df = make_keyed_df(spark, "c", [3] * 25 + [1, 1, 2, None])
    expected_df = left_df.join(middle_df, "key", how).join(right_df, "key", how)
    assert collect_sorted_tuples(
        salted_join(left_df, middle_df, right_df, on=["key"], how=how)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_equals_a_plain_join(spark, tiny_slices, how):
    df = make_keyed_df(spark, "a", [1, 2, None] * 40 + [3, 4])
    lookup_df = make_keyed_df(spark, "b", [1, 1, 3, 5, None])
    expected = collect_sorted_tuples(df.join(lookup_df, "key", how))
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["key"], how)) == expected
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_tuples(lookup_join(df, lookup_df, ["key"], how)) == expected
        )


def test_hot_keys_beyond_broadcast_limit_are_also_salted(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(salting, "BROADCAST_HOT_KEYS", 1)
    left_df = make_keyed_df(spark, "a", [1] * 900 + [2] * 300 + [3]).coalesce(1)
    right_df = make_keyed_df(spark, "b", [1, 3] + [2] * 30).coalesce(1)
    joined_df = salted_join(left_df, right_df, on=["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max(count_rows_per_partition(joined_df)) < 9000 / 3


def test_hot_key_is_distributed_across_partitions(spark, tiny_slices):
    single_row_df = spark.range(1).toDF("key")
    skewed_df = spark.range(9000, numPartitions=32).select((col("id") * 0).alias("key"))
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(single_row_df, skewed_df, on=["key"], how="left")
        rows_per_partition = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 9000
    assert max(rows_per_partition.values()) < 9000 / 3


def test_group_totals(spark, tiny_slices):
    df = make_keyed_df(spark, "a", [1] * 30 + [2])
    assert set(
        collect_sorted_tuples(
            with_group_totals(df, ["key"], size=F.count("*")), "key", "size"
        )
    ) == {(1, 30), (2, 1)}


def test_unsupported_join_types_are_rejected(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        salted_join(df, df, on=["id"], how="full")
    with pytest.raises(ValueError):
        lookup_join(df, df, ["id"], "right")


@pytest.mark.parametrize("radius_m", [0.01, 30, 5_000, 3_000_000, 25_000_000])
def test_distance_join_finds_each_pair_once(spark, tiny_slices, radius_m):
    rng = random.Random(radius_m)
    left, right = (
        generate_random_points(rng, 150, min(4 * radius_m, 20_000_000))
        for _ in range(2)
    )
    joined_df = distance_join(
        make_df(spark, f"a long, p {POINT}", enumerate([*left, None])),
        make_df(spark, f"b long, q {POINT}", enumerate([*right, None])),
        "p",
        "q",
        radius_m,
    )
    expected = [
        (a, b)
        for a, p in enumerate(left)
        for b, q in enumerate(right)
        if great_circle_distance_m(p, q) <= radius_m
    ]
    assert collect_sorted_tuples(joined_df, "a", "b") == expected


def test_grid_cell_diameter_is_at_most_twice_its_height(spark):
    points_df = make_df(
        spark,
        f"p {POINT}",
        [(point,) for point in generate_random_points(random.Random(3), 6000, 120)],
    )
    for _, cell_points in (
        points_df.groupBy(grid_cell(col("p"), 20)).agg(collect_list("p")).collect()
    ):
        assert (
            max(great_circle_distance_m(p, q) for p in cell_points for q in cell_points)
            <= 40
        )


def test_sum_weights_within_radius_at_varying_densities(
    spark, small_slices, monkeypatch
):
    monkeypatch.setattr(range_sum, "POINTS_PER_BOX", 12)
    rng = random.Random(7)
    origins = generate_random_points(rng, 150, 90)
    points = (
        generate_random_points(rng, 500, 60)
        + generate_random_points(rng, 200, 4)
        + generate_random_points(rng, 60, 400)
    )
    targets = [(target, rng.randrange(1, 9), rng.randrange(2)) for target in points]
    sums_df = range_sum.sum_weights_within_radius(
        make_df(spark, f"origin long, p {POINT}", enumerate([*origins, None])),
        make_df(
            spark, f"target {POINT}, weight long, kind long", [*targets, (None, 1, 0)]
        ),
        "p",
        50,
        by=["kind"],
    )
    expected = Counter()
    for origin, p in enumerate(origins):
        for target, weight, kind in targets:
            if great_circle_distance_m(p, target) <= 50:
                expected[origin, kind] += weight
    assert collect_sorted_tuples(sums_df, "origin", "kind", "weight") == sorted(
        (*key, weight) for key, weight in expected.items()
    )


@pytest.mark.parametrize(
    "crowd, targets_per_cell", [(0, 2000), (900, 2000), (900, 100)]
)
def test_nearest_neighbours(spark, small_slices, monkeypatch, crowd, targets_per_cell):
    monkeypatch.setattr(nearest, "TARGETS_PER_CELL", targets_per_cell)
    rng = random.Random(4)
    origins = generate_random_points(rng, 120, 900) + generate_random_points(rng, 40, 9)
    targets = (
        generate_random_points(rng, 40, 900)
        + generate_random_points(rng, 30, 60)
        + generate_random_points(rng, crowd, 5)
    )
    neighbours_df = nearest_neighbours(
        make_df(spark, f"origin long, p {POINT}", enumerate([*origins, None])),
        make_df(spark, f"target long, q {POINT}", enumerate([*targets, None])),
        "p",
        "q",
        "target",
        k=3,
        radius_m=500,
    )
    expected = []
    for origin, p in enumerate(origins):
        by_distance = sorted(
            (round(great_circle_distance_m(p, q) * 1000), target)
            for target, q in enumerate(targets)
        )
        expected += [
            (origin, rank, target)
            for rank, (distance_mm, target) in enumerate(by_distance[:3], 1)
            if distance_mm <= 500_000
        ]
    assert (
        collect_sorted_tuples(neighbours_df, "origin", "neighbour_rank", "target")
        == expected
    )


def test_as_of_join(spark):
    rng = random.Random(5)
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 23, 55) + timedelta(seconds=19.5 * step)
            for step in range(30)
        ),
    ]
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), rng.choice(timestamps))
        for row_id in range(200)
    ]
    events = [
        tuple(map(rng.choice, ([1, 1, 1, 2, None], timestamps, [None, 1, 2])))
        for _ in range(40)
    ]
    joined_df = as_of_join(
        make_df(spark, "number long, key long, asked timestamp_ntz", rows),
        make_df(spark, "key long, known timestamp_ntz, value long", events),
        ["key"],
        "asked",
        "known",
        [Desc("value")],
    )

    def get_latest_event(key, as_of):
        key_events = [
            (event_ts, value)
            for event_key, event_ts, value in events
            if key and event_key == key
        ]
        prior_events = [
            (event_ts, value)
            for event_ts, value in key_events
            if event_ts and as_of and event_ts <= as_of
        ]
        return max(
            prior_events,
            key=lambda event: (event[0], event[1] or 0),
            default=(None, None),
        )

    assert collect_sorted_tuples(joined_df) == [
        (row_id, key, as_of, *get_latest_event(key, as_of))
        for row_id, key, as_of in rows
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_trigram_join_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(6)
    left, right = (
        [
            (
                rng.choice([1, 1, 2, None]),
                "".join(rng.choices("aab", k=rng.randrange(14))),
            )
            for _ in range(90)
        ]
        for _ in range(2)
    )

    def jaccard_similarity(*texts):
        first, second = (
            {text[start : start + 3] for start in range(len(text) - 2)}
            for text in texts
        )
        return len(first & second) / max(len(first | second), 1)

    expected = {
        (town, a, b, jaccard_similarity(a, b))
        for town, a in left
        for other_town, b in right
        if town and town == other_town
    }
    joined_df = trigram_join(
        make_df(spark, "town long, a string", [*left, (1, None)]),
        make_df(spark, "town long, b string", right),
        "a",
        "b",
        ["town"],
        threshold,
    )
    assert collect_sorted_tuples(joined_df) == sorted(
        pair for pair in expected if pair[-1] >= threshold
    )
