"""K-nearest-neighbour search within a radius."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dinelink.operators.boxes import traverse_box_hierarchy
from dinelink.operators.distance_join import GridJoin, distance_join, grid_cell
from dinelink.operators.frames import has_skewed_key, union_by_name
from dinelink.operators.ranking import top_k_per_key
from dinelink.operators.salting import lookup_join
from dinelink.sources.scratch import materialize_all, materialized

# The initial search radius is chosen so that no square of that width contains more than this many targets.
TARGETS_PER_SQUARE = 50

# Wider searches use the bounding box hierarchy for grid cells with more than this many targets.
TARGETS_PER_CELL = 2000

_RADIUS_GROWTH_FACTOR = 8
_MIN_SEARCH_RADIUS_M = 0.01
_MILLIMETRE = 0.001


def nearest_neighbours(
    origins: DataFrame,
    targets: DataFrame,
    origin_point: str,
    target_point: str,
    target_id: str,
    k: int,
    radius_m: float,
) -> DataFrame:
    """Join each origin to its `k` nearest targets within `radius_m`, adding `metres` and `neighbour_rank`.

    Distances are compared at millimetre precision, with ties broken by the smaller `target_id`. Origin points are
    deduplicated before the search, and only the top `k` targets at each point are considered. The radius expands
    iteratively and points drop out once their neighbours are found, so origins in a dense region are never
    compared with all of its targets. Origins near a dense region only visit the bounding boxes that may contain
    a nearest neighbour.
    """
    candidate_targets = top_k_per_key(
        targets.dropna(subset=target_point), [target_point], [target_id], k, "_rank"
    )
    origins, targets = materialize_all(
        origins.dropna(subset=origin_point), candidate_targets.drop("_rank")
    )
    distance_order = [F.round(col("metres") * 1000), target_id]

    def find_neighbours(points: DataFrame, search_radius_m: float) -> DataFrame:
        pairs = _find_candidate_pairs(
            points, targets, origin_point, target_point, k, search_radius_m
        )
        return top_k_per_key(pairs, [origin_point], distance_order, k, "neighbour_rank")

    pending_points = origins.select(origin_point).distinct()
    results = []
    for search_radius_m in _get_initial_search_radii(targets, target_point, radius_m):
        neighbours = materialized(find_neighbours(pending_points, search_radius_m))
        within_safe_radius = col("metres") < search_radius_m - 2 * _MILLIMETRE
        resolved_points = neighbours.filter(
            (col("neighbour_rank") == k) & within_safe_radius
        ).select(origin_point)
        results.append(neighbours.join(resolved_points, origin_point, "left_semi"))
        pending_points = materialized(
            pending_points.join(resolved_points, origin_point, "left_anti")
        )
        if pending_points.isEmpty():
            break
    else:
        results.append(find_neighbours(pending_points, radius_m))
    return lookup_join(origins, union_by_name(results), [origin_point])


def _find_candidate_pairs(
    points: DataFrame,
    targets: DataFrame,
    origin_point: str,
    target_point: str,
    k: int,
    radius_m: float,
) -> DataFrame:
    """Return candidate pairs within `radius_m`, including each point's `k` nearest targets and any ties."""
    grid = GridJoin(points, targets, origin_point, target_point, radius_m)
    dense_cells = grid.crowds(TARGETS_PER_CELL)
    if dense_cells is None:
        return grid.pairs()

    def prune_boxes(pairs: DataFrame) -> DataFrame:
        """Drop boxes whose minimum distance exceeds the maximum distance of a box with at least `k` points."""
        upper_bound = F.min(when(col("weight") >= k, col("furthest"))).over(
            Window.partitionBy(origin_point)
        )
        flagged_pairs = pairs.withColumn(
            "beaten", (col("nearest") > upper_bound + _MILLIMETRE).eqNullSafe(True)
        )
        return materialized(
            flagged_pairs.filter(~col("beaten")).select(origin_point, "box")
        )

    sparse_pairs = distance_join(
        points, dense_cells.outside, origin_point, target_point, radius_m
    )
    dense_targets = dense_cells.inside.select(target_point, lit(1), struct("*")).toDF(
        "target", "weight", "row"
    )
    dense_pairs = traverse_box_hierarchy(
        dense_cells.left_nearby,
        dense_targets,
        origin_point,
        radius_m,
        TARGETS_PER_SQUARE,
        prune_boxes,
    )
    return (
        sparse_pairs
        if dense_pairs is None
        else sparse_pairs.unionByName(
            dense_pairs.select(origin_point, "row.*", "metres")
        )
    )


def _get_initial_search_radii(
    targets: DataFrame, target_point: str, radius_m: float
) -> list[float]:
    """Return the radii to try before `radius_m` in ascending order, or none if the targets are sparse everywhere."""
    radii = [radius_m]
    while radii[0] / _RADIUS_GROWTH_FACTOR >= _MIN_SEARCH_RADIUS_M:
        if not has_skewed_key(
            targets, grid_cell(col(target_point), radii[0]), TARGETS_PER_SQUARE
        ):
            break
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii[:-1]
