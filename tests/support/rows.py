"""Builders for small raw tables. All names, ids and API responses in the tests are synthetic."""

import json
import math
import struct
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from dinelink import schemas
from dinelink.functions.geo import EARTH_RADIUS_M

DEFAULT_POINT = (2.35, 48.85)
SIRET = "00000000000017"
OTHER_SIRET = "00000000000025"

_WRITTEN_SCHEMAS = schemas.SCHEMAS_BY_TABLE | {
    "venue_exports": StructType(
        [
            *schemas.VENUES,
            StructField("outdoor_seating", StringType()),
            schemas.VENUE_EXPORTS["snapshot_date"],
        ]
    )
}


def wkb(lon: float, lat: float, big_endian: bool = False) -> bytes:
    return struct.pack(">BIdd" if big_endian else "<BIdd", not big_endian, 1, lon, lat)


def offset_point(
    start: tuple[float, float], distance_m: float, bearing: float = 0.0
) -> tuple[float, float]:
    """Return the point `distance_m` metres from `start` along `bearing`, given in radians from north."""
    lon = math.radians(start[0])
    lat = math.radians(start[1])
    angle = distance_m / EARTH_RADIUS_M
    north = math.sin(angle) * math.cos(bearing)
    east = math.sin(angle) * math.sin(bearing)
    radial = math.cos(lat) * math.cos(angle) - math.sin(lat) * north
    axial = math.sin(lat) * math.cos(angle) + math.cos(lat) * north
    new_lon = (math.degrees(lon + math.atan2(east, radial)) + 180) % 360 - 180
    return new_lon, math.degrees(math.atan2(axial, math.hypot(radial, east)))


def great_circle_distance_m(
    start: tuple[float, float], end: tuple[float, float]
) -> float:
    """Compute the great-circle distance from the chord length, independently of the haversine formula under test."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(
            min(1.0, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2)
        )
    )


def make_inspection(
    name: str | None = "CHEZ MARIE",
    day: str | None = "2025-01-10",
    grade: int | None = 1,
    **overrides,
) -> dict:
    return {
        "app_libelle_etablissement": name,
        "siret": SIRET,
        "adresse_2_ua": "1 RUE HAUTE",
        "code_postal": "75001",
        "libelle_commune": "VILLE",
        "date_inspection": day and datetime.fromisoformat(day),
        "app_code_synthese_eval_sanit": grade,
        "geores": wkb(*DEFAULT_POINT),
        "filtre": "Restaurants",
        "dep_name": "Plaine",
        "com_name": "Ville",
        "com_code": "75056",
    } | overrides


def make_venue(
    venue_id: int | str | None = 1, name: str | None = "Chez Marie", **overrides
) -> dict:
    identity = {
        "meta_osm_id": None if venue_id is None else str(venue_id),
        "name": name,
    }
    return (
        identity
        | {
            "type": "restaurant",
            "meta_geo_point": wkb(*DEFAULT_POINT),
            "meta_code_com": "75056",
        }
        | overrides
    )


def make_logged_response(
    venue_id: int | None,
    payload: dict | str | None,
    timestamp: str = "2025-05-10T08:00",
) -> dict:
    response = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "meta_osm_id": venue_id,
        "response": response,
        "created_at": datetime.fromisoformat(timestamp),
    }


def make_api_reply(
    call_id: int,
    endpoint: str,
    venue_id: int | None,
    payload,
    timestamp: str = "2025-06-10T08:00",
    **overrides,
) -> dict:
    return (
        {"call_id": call_id, "endpoint": endpoint, "status_code": 200}
        | make_logged_response(venue_id, payload, timestamp)
        | overrides
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every raw table to `data_dir` and return its path. Tables missing from `tables` are written empty."""
    for name, schema in _WRITTEN_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)
