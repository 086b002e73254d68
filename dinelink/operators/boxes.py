"""Bounding box hierarchy over dense points. Searches expand only the boxes that distance bounds can't resolve.

Box sizes in degrees are powers of two, so child boxes nest exactly. The smallest boxes are millimetres wide.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from dinelink.functions.geo import EARTH_RADIUS_M, haversine_distance_m, point
from dinelink.operators.distance_join import distance_join
from dinelink.operators.frames import has_skewed_key
from dinelink.operators.salting import salted_join

_SPLITS_PER_LEVEL = 4
_MAX_BOXES_PER_DEGREE = 2**26
_FLOATING_POINT_TOLERANCE_M = 1e-6


def traverse_box_hierarchy(
    origins: DataFrame,
    targets: DataFrame,
    origin_point: str,
    radius_m: float,
    points_per_box: int,
    select_unresolved: Callable[[DataFrame], DataFrame],
    on: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame | None:
    """Join `origins` to progressively smaller boxes of `targets`, then to the points in any unresolved boxes.

    `targets` must have a `target` point and a `weight`. `on` lists equi-join keys, and `by` lists additional grouping
    keys for the boxes. At each level, `select_unresolved` receives the origins paired with each `box` in range, its
    `weight`, and its `nearest` and `furthest` distance bounds. It must return a materialized DataFrame of the pairs
    to expand, with the origin columns, `by` and `box`.

    Returns the remaining pairs within `radius_m` with their distance as `metres`, or None if all boxes were resolved.
    """
    keys = [*on, *by]
    boxes_per_degree = 2.0 ** math.ceil(
        math.log2(2 / math.degrees(radius_m / EARTH_RADIUS_M))
    )
    pairs = distance_join(
        origins,
        _aggregate_bounding_boxes(targets, boxes_per_degree, keys),
        origin_point,
        "middle",
        1.5 * radius_m,
        on,
    )
    while True:
        pairs_in_range = pairs.withColumns(_distance_bounds(col(origin_point))).filter(
            col("nearest") <= radius_m
        )
        unresolved_pairs = select_unresolved(pairs_in_range).withColumnRenamed(
            "box", "parent"
        )
        if unresolved_pairs.isEmpty():
            return None
        keyed_targets = targets.withColumn("parent", _box_key(boxes_per_degree))
        has_dense_box = has_skewed_key(
            keyed_targets, struct("parent", *keys), points_per_box
        )
        if boxes_per_degree > _MAX_BOXES_PER_DEGREE or not has_dense_box:
            point_pairs = salted_join(
                unresolved_pairs, keyed_targets, on=["parent", *keys]
            ).drop("parent")
            with_distance = point_pairs.withColumn(
                "metres", haversine_distance_m(col(origin_point), col("target"))
            )
            return with_distance.filter(col("metres") <= radius_m)
        boxes_per_degree *= _SPLITS_PER_LEVEL
        pairs = salted_join(
            unresolved_pairs,
            _aggregate_bounding_boxes(
                keyed_targets, boxes_per_degree, ["parent", *keys]
            ),
            on=["parent", *keys],
        )


def _aggregate_bounding_boxes(
    targets: DataFrame, boxes_per_degree: float, by: Sequence[str]
) -> DataFrame:
    """Compute the total `weight` and minimum bounding rectangle (`middle`, `half_size`) of the points in each `box`."""
    axes = [col("target.lon"), col("target.lat")]
    return targets.groupBy(*by, _box_key(boxes_per_degree).alias("box")).agg(
        F.sum("weight").alias("weight"),
        point(*((F.max(axis) + F.min(axis)) / 2 for axis in axes)).alias("middle"),
        point(*((F.max(axis) - F.min(axis)) / 2 for axis in axes)).alias("half_size"),
    )


def _box_key(boxes_per_degree: float) -> Column:
    return struct(
        *(
            floor(col("target")[axis] * boxes_per_degree).alias(axis)
            for axis in ("lon", "lat")
        )
    )


def _distance_bounds(origin: Column) -> dict[str, Column]:
    """Bound the distance from `origin` to a box's points by minimizing and maximizing each haversine term."""
    centre = col("middle")
    half_size = col("half_size")
    delta_lon = 180 - F.abs(180 - F.abs(origin["lon"] - centre["lon"]))
    delta_lat = F.abs(origin["lat"] - centre["lat"])

    def to_clamped_radians(degrees: Column, max_degrees: float) -> Column:
        return radians(least(greatest(degrees, lit(0.0)), lit(max_degrees)))

    def compute_bound(sign: int) -> Column:
        lon_term = sin(
            to_clamped_radians(delta_lon + sign * half_size["lon"], 180.0) / 2
        )
        lat_term = sin(
            to_clamped_radians(delta_lat + sign * half_size["lat"], 180.0) / 2
        )
        lon_scale = cos(radians(origin["lat"])) * cos(
            to_clamped_radians(F.abs(centre["lat"]) - sign * half_size["lat"], 90.0)
        )
        half_chord = least(sqrt(lat_term**2 + lon_scale * lon_term**2), lit(1.0))
        return (
            2 * EARTH_RADIUS_M * asin(half_chord) + sign * _FLOATING_POINT_TOLERANCE_M
        )

    return {"nearest": compute_bound(-1), "furthest": compute_bound(1)}
