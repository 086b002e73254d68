"""Density-based clustering of points (DBSCAN; Ester, Kriegel, Sander and Xu, 1996)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dinelink.operators.components import connected_components
from dinelink.operators.distance_join import fine_grid_cell
from dinelink.operators.range_sum import sum_weights_within_radius
from dinelink.operators.salting import lookup_join, with_group_totals
from dinelink.sources.scratch import materialized


def density_clusters(
    df: DataFrame, id_col: str, point_col: str, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Return rows with a non-null point, adding the `neighbours` count (including the row), `is_core` and `cluster`.

    Core rows within `radius_m` of each other form a cluster, labelled with their smallest `id_col`. A non-core row
    gets the lowest cluster label among the core rows within `radius_m`, or null if there are none.

    Rows with identical coordinates are processed together, and neighbours are counted without being enumerated.
    Graph nodes are fine grid cells rather than points, so the number of edges per cell is bounded regardless of
    point density.
    """
    df = materialized(df.filter(col(point_col).isNotNull()))
    locations = df.groupBy(col(point_col).alias("spot")).agg(
        F.min(id_col).alias("first_id")
    )
    weights = df.groupBy(col(point_col).alias("target")).agg(count("*").alias("weight"))
    locations = materialized(
        sum_weights_within_radius(locations, weights, "spot", radius_m)
        .withColumnRenamed("weight", "neighbours")
        .withColumn("is_core", col("neighbours") >= min_neighbours)
        .withColumn("patch", fine_grid_cell(col("spot"), radius_m))
    )

    core_points = locations.filter("is_core")
    core_cells = core_points.select(
        col("spot").alias("target"), col("patch").alias("node"), lit(1).alias("weight")
    )
    reachable_cells = sum_weights_within_radius(
        locations.select("spot", "is_core", "patch"),
        core_cells,
        "spot",
        radius_m,
        ["node"],
    )
    reachable_cells = materialized(reachable_cells.drop("weight"))

    components = connected_components(
        reachable_cells.filter("is_core").select("patch", "node").distinct(),
        "patch",
        "node",
    )
    min_ids = core_points.groupBy(col("patch").alias("node")).agg(
        F.min("first_id").alias("first_id")
    )
    cell_labels = with_group_totals(
        materialized(components.join(min_ids, "node")),
        ["component"],
        name=F.min("first_id"),
    )
    clusters = (
        lookup_join(reachable_cells, cell_labels, ["node"])
        .groupBy("spot")
        .agg(F.min("name").alias("cluster"))
    )

    labelled_locations = locations.join(clusters, "spot", "left").withColumnRenamed(
        "spot", point_col
    )
    return lookup_join(df, labelled_locations, [point_col]).select(
        *df.columns, "neighbours", "is_core", "cluster"
    )
