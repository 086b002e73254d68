"""Geospatial expressions for `struct<lon, lat>` points in degrees: distances, WKT conversion and map tiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    concat,
    cos,
    floor,
    least,
    lit,
    nanvl,
    pi,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

from dinelink.functions.numbers import double_or_null

EARTH_RADIUS_M = 6_371_010.0

_WKT_POINT_PATTERN = r"(?i)\A\s*POINT\s*\(\s*([^\s()]+)\s+([^\s()]+)\s*\)\s*\z"


def point(lon: Column, lat: Column) -> Column:
    """Build a point struct, or return null if either coordinate is null, NaN or out of range."""
    in_bounds = lon.between(-180, 180) & lat.between(-90, 90)
    return when(in_bounds, struct(lon.alias("lon"), lat.alias("lat")))


def haversine_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres using the haversine formula, or null if either point is null."""
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    cos_lat_product = cos(radians(point_a["lat"])) * cos(radians(point_b["lat"]))
    half_angle = asin(
        sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )
    # For antipodal points, floating-point error can push the sine above 1, which makes asin return NaN.
    return 2 * EARTH_RADIUS_M * nanvl(half_angle, pi() / 2)


def point_to_wkt(location: Column) -> Column:
    """Format a point as WKT, 'POINT(lon lat)', with enough precision to round-trip the coordinates."""
    lon = location["lon"].cast("string")
    lat = location["lat"].cast("string")
    return concat(lit("POINT("), lon, lit(" "), lat, lit(")"))


def point_from_wkt(text: Column | str) -> Column:
    """Parse a WKT 'POINT(lon lat)' string, returning null for any other input."""
    lon, lat = (
        double_or_null(regexp_extract(text, _WKT_POINT_PATTERN, group))
        for group in (1, 2)
    )
    return point(lon, lat)


def map_tile(location: Column, zoom: Column) -> tuple[Column, Column]:
    """Return the x and y of the Web Mercator tile containing the point. Valid for latitudes from -85 to 85 degrees."""
    tiles_per_axis = F.pow(2, zoom)
    x = least(
        floor(tiles_per_axis * (location["lon"] + 180) / 360),
        tiles_per_axis.cast("long") - 1,
    )
    y = floor(tiles_per_axis * (1 - asinh(tan(radians(location["lat"]))) / pi()) / 2)
    return x, y
