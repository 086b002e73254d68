"""Sum point weights within a radius without scanning every point in dense regions.

Dense regions are pre-aggregated into bounding boxes. A box fully inside the radius contributes its total weight,
and a box fully outside is pruned. Only boxes that cross the boundary are expanded, first into smaller boxes and
finally into points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dinelink.operators.boxes import traverse_box_hierarchy
from dinelink.operators.distance_join import GridJoin, distance_join
from dinelink.operators.frames import union_by_name
from dinelink.sources.scratch import materialized

# Up to this many points, direct comparison is cheaper than another level of bounding boxes.
POINTS_PER_BOX = 500


def sum_weights_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    origin_point: str,
    radius_m: float,
    by: Sequence[str] = (),
    on: Sequence[str] = (),
) -> DataFrame:
    """Sum the `weight` of the targets within `radius_m` of each of the distinct `origins`, grouped by `by`.

    `targets` must have the columns `target` (a point), `weight` and those in `by`. A target only contributes to
    origins that match it on the join keys `on`. Origins with no target in range are omitted.
    """
    group_keys = [*origins.columns, *by]
    partial_weights = []

    def accumulate_and_prune_boxes(pairs: DataFrame) -> DataFrame:
        boundary_box = when(col("furthest") > radius_m, col("box")).alias("box")
        sums = materialized(
            pairs.groupBy(*group_keys, boundary_box).agg(
                F.sum("weight").alias("weight")
            )
        )
        partial_weights.append(sums.filter(col("box").isNull()))
        return sums.filter(col("box").isNotNull()).drop("weight")

    grid = GridJoin(origins, targets, origin_point, "target", radius_m, on)
    if dense_cells := grid.crowds(POINTS_PER_BOX):
        partial_weights.append(
            distance_join(
                origins, dense_cells.outside, origin_point, "target", radius_m, on
            )
        )
        point_pairs = traverse_box_hierarchy(
            dense_cells.left_nearby,
            dense_cells.inside,
            origin_point,
            radius_m,
            POINTS_PER_BOX,
            accumulate_and_prune_boxes,
            on,
            by,
        )
    else:
        point_pairs = grid.pairs()
    weights = union_by_name(
        df.select(*group_keys, "weight")
        for df in [*partial_weights, point_pairs]
        if df is not None
    )
    return weights.groupBy(*group_keys).agg(F.sum("weight").alias("weight"))
