"""Publish warehouse layers as catalog schemas, for sessions and tools that don't have this package installed.

Each stored table is exposed as a view over the paths of its current version. Intermediate models are views over the
staging views, so they stay up to date without being materialized. Sessions share a catalog if they share a metastore.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, cos, floor, radians, sequence, sin
from pyspark.sql.types import StructType

from dinelink import schemas
from dinelink.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from dinelink.operators.distance_join import CELL_SIZE_IN_RADII
from dinelink.plans import matching, staging
from dinelink.session import built_once, run_concurrently
from dinelink.sources.table import Table
from dinelink.sources.warehouse import MODEL_LAYERS, Warehouse

PUBLISHED_LAYERS = (*MODEL_LAYERS, "history", "reports")

# A view can't compute key counts up front, so this is the basic form of the distance join. It uses a 3D grid, which
# needs no special handling at the poles or the antimeridian, and leaves skewed cells to adaptive query execution.
# An inspection's cell comes from a generator so that the join pushes no filter below the DISTINCT, which lets a query
# over both views reuse that shuffle.
_NEARBY_PAIRS_SQL = """
    SELECT {pair_columns}
    FROM (
        SELECT {inspection_columns}, cube_x, cube_y, cube_z
        FROM ({inspections})
        LATERAL VIEW inline(array(struct({own_cube}))) own_cube AS cube_x, cube_y, cube_z
    ) AS inspections
    JOIN (
        SELECT {venue_columns}, cube_x, cube_y, cube_z
        FROM ({venues})
        LATERAL VIEW explode({cubes[0]}) AS cube_x
        LATERAL VIEW explode({cubes[1]}) AS cube_y
        LATERAL VIEW explode({cubes[2]}) AS cube_z
    ) AS venues USING (cube_x, cube_y, cube_z)
    WHERE {in_reach}
"""


def update_catalog(warehouse: Warehouse) -> None:
    """Point the `<prefix><layer>.<name>` views at the current table versions. No-op without a catalog prefix."""
    if warehouse.catalog_prefix is None:
        return
    spark = warehouse.spark

    def qualify_name(layer: str, name: str) -> str:
        return f"{_quoted(warehouse.catalog_prefix + layer)}.{_quoted(name)}"

    def create_or_alter_view(layer: str, name: str, query: str) -> None:
        # Replacing a view drops it first. ALTER keeps it available to concurrent readers.
        command = (
            "ALTER"
            if spark.catalog.tableExists(qualify_name(layer, name))
            else "CREATE"
        )
        spark.sql(f"{command} VIEW {qualify_name(layer, name)} AS {query}")

    tables = {
        key: table
        for key, table in warehouse.tables().items()
        if key[0] in PUBLISHED_LAYERS
    }
    for layer in {*MODEL_LAYERS, *(layer for layer, _ in tables)}:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quoted(warehouse.catalog_prefix + layer)}"
        )
    run_concurrently(
        spark,
        *(
            partial(create_or_alter_view, *key, _build_table_sql(*key, table))
            for key, table in tables.items()
        ),
    )

    staging_views = {
        name: qualify_name("staging", name)
        for name in ("inspections", "venues")
        if ("staging", name) in tables
    }
    if len(staging_views) == 2:
        for name, query in _build_intermediate_model_sql().items():
            create_or_alter_view("intermediate", name, query.format(**staging_views))


def expose_intermediate_views(warehouse: Warehouse) -> None:
    """Register the intermediate models as SQL views in this session, independently of the catalog."""
    staging_dfs = {
        name: warehouse.table("staging", name).read()
        for name in ("inspections", "venues")
    }
    for name, query in _build_intermediate_model_sql().items():
        warehouse.expose(
            "intermediate", name, warehouse.spark.sql(query, **staging_dfs)
        )


def _build_table_sql(layer: str, name: str, table: Table) -> str:
    """Build the view query for a table. Raw tables expose only declared columns, as imported files have no others."""
    version = table.current()
    declared_schema = schemas.SCHEMAS_BY_TABLE.get(name) if layer == "raw" else None
    schema = declared_schema or StructType.fromJson(version.schema)
    if not version.paths:
        null_columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {_quoted(column.name)}"
            for column in schema
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns = ", ".join(map(_quoted, schema.names))
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{_quoted(path)}" for path in version.paths
    )


@built_once
def _build_intermediate_model_sql() -> Mapping[str, str]:
    """Render each model as a SQL template over {inspections} and {venues}, from the expressions the jobs use."""
    spark = SparkSession.active()
    radius_m = matching.MART_RULE.radius_m
    inspections = staging.stage_inspections(
        spark.createDataFrame([], schemas.INSPECTIONS)
    )
    venues = staging.stage_venues(spark.createDataFrame([], schemas.VENUES))
    inspection_filter, extra_inspection_columns = matching.inspection_model()
    venue_filter, extra_venue_columns = matching.venue_model()
    inspections_sql = f"""
        SELECT *, {_render_select_list(inspections, extra_inspection_columns)}
        FROM (SELECT DISTINCT * FROM {{inspections}} WHERE {_column_to_sql(inspections, inspection_filter)})
    """
    venues_sql = f"SELECT *, {_render_select_list(venues, extra_venue_columns)} FROM {{venues}} WHERE {_column_to_sql(venues, venue_filter)}"

    inspections, venues = inspections.withColumns(
        extra_inspection_columns
    ), venues.withColumns(extra_venue_columns)
    left_columns = {
        matching.INSPECTION_COLUMN_MAPPING.get(name, name): col(name)
        for name in inspections.columns
    }
    right_columns = {
        matching.VENUE_COLUMN_MAPPING.get(name, name): col(name)
        for name in venues.columns
    }
    input_schemas = [
        df.toDF(*names).schema
        for df, names in ((inspections, left_columns), (venues, right_columns))
    ]
    pairs = spark.createDataFrame(
        [], StructType([*input_schemas[0], *input_schemas[1]])
    )

    def compute_grid_cell(point_column: str, offset_m: float) -> list[Column]:
        lon = radians(col(point_column)["lon"])
        lat = radians(col(point_column)["lat"])
        axes = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
        return [
            floor((EARTH_RADIUS_M * axis + offset_m) / (CELL_SIZE_IN_RADII * radius_m))
            for axis in axes
        ]

    padded_radius_m = radius_m + 0.001
    derived_columns = matching.derived_columns()
    cell_ranges = map(
        sequence,
        compute_grid_cell("meta_geo_point", -padded_radius_m),
        compute_grid_cell("meta_geo_point", padded_radius_m),
    )
    pairs_sql = _NEARBY_PAIRS_SQL.format(
        inspections=inspections_sql,
        venues=venues_sql,
        inspection_columns=_render_select_list(inspections, left_columns),
        own_cube=", ".join(
            _column_to_sql(inspections, axis) for axis in compute_grid_cell("geores", 0)
        ),
        venue_columns=_render_select_list(venues, right_columns),
        cubes=[_column_to_sql(venues, axis) for axis in cell_ranges],
        pair_columns=_render_select_list(
            pairs,
            {
                name: derived_columns.get(name, col(name))
                for name in matching.PAIR_COLUMNS
            },
        ),
        in_reach=_column_to_sql(
            pairs,
            haversine_distance_m(col("geo_alimconfiance"), col("geo_osm")) <= radius_m,
        ),
    )
    return {
        "restaurant_inspections": inspections_sql,
        "restaurant_venues": venues_sql,
        "nearby_pairs": pairs_sql,
    }


def _render_select_list(df: DataFrame, columns: Mapping[str, Column]) -> str:
    """Resolve the named expressions against `df` and render them as a SQL select list."""
    plan = (
        df.select(*(column.alias(name) for name, column in columns.items()))
        ._jdf.queryExecution()
        .analyzed()
    )
    return ", ".join(
        plan.projectList().apply(index).sql() for index in range(len(columns))
    )


def _column_to_sql(df: DataFrame, column: Column) -> str:
    return _render_select_list(df, {"value": column}).removesuffix(" AS value")


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
