"""Check queries that have no exact SQL equivalent against exact reference values."""

import math
import struct

import pytest
from pyspark.sql.functions import col, lit, lpad

from dinelink.plans.hygiene import establishment_counts
from dinelink.queries import diagnostics, insights, sql
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import connect_duckdb, collect_sorted_tuples
from tests.support.rows import write_tables

VALID_SIRET_SQL = f"({sql.statement('valid_siret')})"


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, test_data, tmp_path):
    if request.param == "awkward":
        write_tables(tmp_path, generate_edge_case_tables(seed=4))
        return tmp_path
    return test_data / request.param


def test_establishment_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        WITH inspections AS (SELECT * EXCLUDE (snapshot_date) FROM inspection_exports)
        SELECT reg_code, date_trunc('month', date_inspection)::DATE AS month, count(DISTINCT siret), count(*)
        FROM ({sql.statement("stage_inspections")})
        WHERE filtre = 'Restaurants' AND date_inspection IS NOT NULL AND {VALID_SIRET_SQL}
        GROUP BY reg_code, ROLLUP (month)
        ORDER BY ALL
    """)
    estimated = collect_sorted_tuples(
        insights.approx_establishment_counts(spark, str(folder))
    )
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert (actual[:2], actual[3]) == (expected[:2], expected[3])
        assert actual[2] == pytest.approx(expected[2], rel=0.05, abs=2)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    df = spark.range(1, 60_001, numPartitions=1).select(
        lpad(col("id").cast("string"), 14, "0").alias("siret"),
        lit("Restaurants").alias("filtre"),
        lit("11").alias("reg_code"),
        lit("2025-01-01").cast("date").alias("date_inspection"),
    )
    duplicated_df = df.union(df.limit(999)).repartition(5)
    estimates = {
        row.establishments
        for input_df in (df, duplicated_df)
        for row in establishment_counts(input_df).collect()
    }
    assert list(estimates) == [pytest.approx(60_000, rel=0.03)]


def test_geocode_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT reg_code, list_sort(list(({sql.statement("metres")})))
        FROM (SELECT *, geores.* FROM ({sql.statement("restaurant_inspections")})) a
        JOIN ({sql.statement("distinct_venues")}) b USING (siret)
        WHERE {VALID_SIRET_SQL} AND a.lon IS NOT NULL AND b.lon IS NOT NULL
        GROUP BY reg_code
    """)
    distances = dict(exact.fetchall())
    rows = diagnostics.approx_geocode_error(spark, str(folder)).collect()
    assert {(row.reg_code, row.percent) for row in rows} == {
        (region, p) for region in distances for p in (50, 90, 99)
    }
    for region, percent, pair_count, distance_m in rows:
        min_rank = max(math.floor(pair_count * (percent - 0.5) / 100), 1)
        max_rank = min(math.ceil(pair_count * (percent + 0.5) / 100), pair_count)
        assert pair_count == len(distances[region])
        assert (
            distances[region][min_rank - 1] - 1e-6
            <= distance_m
            <= distances[region][max_rank - 1] + 1e-6
        )


def test_point_formats_encode_the_same_coordinates(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT geores.lon, geores.lat, count(*), count(DISTINCT nullif(siret, ''))
        FROM ({sql.statement("stage_inspections")})
        WHERE geores IS NOT NULL
        GROUP BY ALL
        ORDER BY ALL
    """)
    rows = collect_sorted_tuples(
        diagnostics.inspection_point_formats(spark, str(folder))
    )
    assert [(lon, lat, *counts) for lon, lat, _, _, *counts in rows] == exact.fetchall()
    for lon, lat, wkt, wkb, *_ in rows:
        assert [
            float(coordinate)
            for coordinate in wkt.removeprefix("POINT(").removesuffix(")").split(" ")
        ] == [lon, lat]
        assert wkb == struct.pack("<BIdd", 1, 1, lon, lat)
