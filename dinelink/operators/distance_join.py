"""Spatial distance join, implemented as an equi-join on grid cells.

The globe is divided into latitude bands, and each band into enough columns to keep its cells roughly square.
Columns wrap at the antimeridian and decrease in number towards the poles, so neither needs special handling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    when,
)

from dinelink.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from dinelink.operators.salting import HotKeyStats, lookup_join
from dinelink.sources.scratch import materialized

# Cells four radii wide replicate a right row 2.25 times on average. Smaller cells increase replication;
# larger cells increase the number of comparisons.
CELL_SIZE_IN_RADII = 4
_MIN_CELL_SIZE_M = 0.1
_FINE_CELLS_PER_RADIUS = 2.5
_FLOATING_POINT_TOLERANCE_M = 1e-4


@dataclass(frozen=True)
class DenseCellSplit:
    """The right rows inside and outside dense cells, plus all left rows that may be within range of those inside."""

    inside: DataFrame
    outside: DataFrame
    left_nearby: DataFrame


def distance_join(
    left: DataFrame,
    right: DataFrame,
    left_point: str,
    right_point: str,
    radius_m: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return row pairs at most `radius_m` apart that match on the join keys `on`, with their distance as `metres`.

    Each left row is assigned to one cell and each right row is replicated to the cells its search radius overlaps,
    so every pair is found exactly once; pass the smaller table as `right`. Hot cells are split across tasks. Rows
    with a null point never match. Apart from `on`, the two sides must not share column names.
    """
    return GridJoin(left, right, left_point, right_point, radius_m, on).pairs()


class GridJoin:
    """Both sides of a `distance_join` keyed by grid cell. Cell counts are computed once for `pairs` and `crowds`."""

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        left_point: str,
        right_point: str,
        radius_m: float,
        on: Sequence[str] = (),
    ):
        if radius_m < 0:
            raise ValueError("radius_m must not be negative")
        self._left = left
        self._right = right
        self._radius_m = radius_m
        self._left_point = left_point
        self._right_point = right_point

        left_cell = when(
            col(left_point).isNotNull(), array(join_cell(col(left_point), radius_m))
        )
        replicated_right = _explode_neighbour_cells(
            right,
            col(right_point),
            _search_radius_degrees(radius_m),
            _metres_to_degrees(_cell_size(radius_m)),
        )
        self._cells = HotKeyStats(
            [left.withColumn("_cell", explode(left_cell)), replicated_right],
            ["_cell", *on],
        )

    def pairs(self) -> DataFrame:
        return self._in_reach(self._cells.join())

    def pair_parts(self) -> list[DataFrame]:
        """Return `pairs` as separate DataFrames: pairs from regular cells first, then those from hot cells, if any."""
        return [self._in_reach(part) for part in self._cells.join_parts()]

    def _in_reach(self, candidates: DataFrame) -> DataFrame:
        left_point = col(self._left_point)
        right_point = col(self._right_point)
        return (
            candidates.filter(
                F.abs(left_point["lat"] - right_point["lat"])
                <= _search_radius_degrees(self._radius_m)
            )
            .withColumn("metres", haversine_distance_m(left_point, right_point))
            .filter(col("metres") <= self._radius_m)
            .drop("_cell")
        )

    def crowds(self, max_rows: int) -> DenseCellSplit | None:
        """Split out cells with more than `max_rows` right rows. Return None if there are none or no cell is hot."""
        if not self._cells.has_hot_keys:
            return None
        left, right = (
            df.withColumn("_home", join_cell(col(point_col), self._radius_m))
            for df, point_col in (
                (self._left, self._left_point),
                (self._right, self._right_point),
            )
        )
        dense_cells = materialized(
            right.groupBy("_home")
            .count()
            .dropna()
            .filter(col("count") > max_rows)
            .select("_home")
        )
        if dense_cells.isEmpty():
            return None
        inside = materialized(
            lookup_join(right, dense_cells, ["_home"], "left_semi").drop("_home")
        )
        outside = lookup_join(right, dense_cells, ["_home"], "left_anti").drop("_home")
        left_nearby = filter_nearby_rows(
            left, "_home", inside, self._right_point, self._radius_m
        )
        return DenseCellSplit(inside, outside, materialized(left_nearby.drop("_home")))


def join_cell(location: Column, radius_m: float) -> Column:
    """Return the point's cell ID for a join at `radius_m`. Frequently joined tables can store it for `filter_nearby_rows`."""
    return grid_cell(location, _cell_size(radius_m))


def filter_nearby_rows(
    df: DataFrame, cell_col: str, other_df: DataFrame, other_point: str, radius_m: float
) -> DataFrame:
    """Keep rows whose `join_cell`, stored in `cell_col`, is within range of a point in `other_df`.

    If `other_df` is small, `df` is filtered without a shuffle.
    """
    neighbour_cells = _explode_neighbour_cells(
        other_df,
        col(other_point),
        _search_radius_degrees(radius_m),
        _metres_to_degrees(_cell_size(radius_m)),
    )
    return lookup_join(
        df,
        materialized(neighbour_cells.select("_cell").distinct().toDF(cell_col)),
        [cell_col],
        "left_semi",
    )


def grid_cell(location: Column, cell_size_m: float) -> Column:
    """Return the point's cell ID in a grid with bands `cell_size_m` high. Cells are at most twice that size across."""
    band_height_deg = _metres_to_degrees(cell_size_m)
    band = _latitude_band(location["lat"], band_height_deg)
    num_columns = _columns_per_band(band, band_height_deg)
    return _cell_id(band, _column_index(location["lon"], num_columns), num_columns)


def fine_grid_cell(location: Column, radius_m: float) -> Column:
    """Return the point's cell ID in a grid where all points in a cell are within `radius_m` of each other."""
    return grid_cell(location, radius_m / _FINE_CELLS_PER_RADIUS)


def _explode_neighbour_cells(
    df: DataFrame, location: Column, radius_deg: float, band_height_deg: float
) -> DataFrame:
    lon, lat = location["lon"], location["lat"]
    band = col("_band")
    num_columns = col("_columns")
    lon_radius = col("_lon_reach")
    half_width = degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(lat))))
    is_non_polar = F.abs(lat) + 2 * radius_deg < 90
    west_index = _column_index(lon - lon_radius, num_columns)
    east_index = least(
        _column_index(lon + lon_radius, num_columns), west_index + num_columns - 1
    )
    return (
        df.withColumn("_lon_reach", when(is_non_polar, half_width).otherwise(180.0))
        .withColumn(
            "_band",
            explode(
                sequence(
                    _latitude_band(lat - radius_deg, band_height_deg),
                    _latitude_band(lat + radius_deg, band_height_deg),
                )
            ),
        )
        .withColumn("_columns", _columns_per_band(band, band_height_deg))
        .withColumn("_column", explode(sequence(west_index, east_index)))
        .select(*df.columns, _cell_id(band, col("_column"), num_columns).alias("_cell"))
    )


def _cell_size(radius_m: float) -> float:
    return max(CELL_SIZE_IN_RADII * radius_m, _MIN_CELL_SIZE_M)


def _search_radius_degrees(radius_m: float) -> float:
    return _metres_to_degrees(radius_m + _FLOATING_POINT_TOLERANCE_M)


def _metres_to_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)


def _latitude_band(lat: Column, band_height_deg: float) -> Column:
    return floor(lat / band_height_deg)


def _columns_per_band(band: Column, band_height_deg: float) -> Column:
    centre_lat_rad = radians((band + 0.5) * band_height_deg)
    return greatest(floor(cos(centre_lat_rad) * (360 / band_height_deg)), lit(1))


def _column_index(lon: Column, num_columns: Column) -> Column:
    return floor((lon + 180) / 360 * num_columns)


def _cell_id(band: Column, column_index: Column, num_columns: Column) -> Column:
    return shiftleft(band, 32) + pmod(column_index, num_columns)
