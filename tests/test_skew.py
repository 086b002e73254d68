"""Skew tests with default settings: hot keys and dense points must not overload a task or cause a join explosion."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct, when

from dinelink import schemas
from dinelink.operators.density import density_clusters
from dinelink.operators.nearest import nearest_neighbours
from dinelink.plans import candidates, incremental, matching, staging
from dinelink.plans.linking import establishment_clusters
from dinelink.plans.mart import restaurant_mart
from dinelink.queries import diagnostics, linking, models
from dinelink.queries.inputs import Inputs
from tests.support.comparing import collect_sorted_tuples
from tests.support.plans import count_rows_per_partition
from tests.support.rows import (
    DEFAULT_POINT,
    SIRET,
    make_logged_response,
    make_df,
    make_inspection,
    make_venue,
    write_tables,
)

HOT_KEY_ROW_COUNT = 60_000


@pytest.fixture
def crowd(spark):
    """Return a dense grid, a few metres wide, of distinct points about two centimetres apart."""
    lon = DEFAULT_POINT[0] + col("id") % 250 * 3e-7
    lat = DEFAULT_POINT[1] + floor(col("id") / 250) * 2e-7
    return spark.range(HOT_KEY_ROW_COUNT).select(
        "id", struct(lon.alias("lon"), lat.alias("lat")).alias("point")
    )


def test_hot_point_pairs_from_single_file_are_spread_across_partitions(spark, tmp_path):
    tables = {
        "inspections": [make_inspection(f"STALL {n}") for n in range(2000)],
        "venues": [make_venue()] * 2000,
    }
    partition_sizes = count_rows_per_partition(
        models.nearby_pairs(spark, write_tables(tmp_path, tables))
    )
    assert sum(partition_sizes) == 4_000_000 > 3 * max(partition_sizes)


def test_hot_key_mart_rows_from_single_file_are_spread_across_partitions(
    spark, tmp_path
):
    logs = dict.fromkeys(
        ["google_responses", "tripadvisor_details"],
        [make_logged_response(1, {})] * 3000,
    )
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            {"inspections": [make_inspection()], "venues": [make_venue(1)], **logs},
        ),
    )
    mart_df = restaurant_mart(
        inputs.matches("meta_osm_id"), inputs.google_ratings, inputs.tripadvisor_ratings
    )
    partition_sizes = count_rows_per_partition(mart_df)
    assert sum(partition_sizes) == 9_000_000 > 3 * max(partition_sizes)


def test_hot_key_outside_quota_is_counted_without_join_fan_out(spark):
    log_df = spark.range(100_004).select(
        when(col("id") < 4, 1).otherwise(3).cast("long").alias("meta_osm_id")
    )
    mart_inputs = candidates.MartInputs(
        spark.range(5).toDF("meta_osm_id"), log_df, log_df
    )
    candidates_df = candidates.quota_candidates(
        mart_inputs,
        make_df(spark, schemas.RESPONSE_LOG, []),
        date(2025, 6, 16),
        quota=18,
    )
    assert collect_sorted_tuples(candidates_df) == [(0, 1), *[(1, 2)] * 16, (2, 18)]


def test_inspections_with_same_match_keys_are_evaluated_once(spark, tmp_path):
    inspections = [make_inspection(agrement=str(i)) for i in range(HOT_KEY_ROW_COUNT)]
    other_venues = [
        make_venue(venue_id, f"Stall of a crowded market {venue_id}")
        for venue_id in range(2, HOT_KEY_ROW_COUNT)
    ]
    folder = write_tables(
        tmp_path, {"inspections": inspections, "venues": [make_venue(1), *other_venues]}
    )
    assert collect_sorted_tuples(
        models.matched_restaurants(spark, folder), "meta_osm_id", "nb_inspections"
    ) == [(1, HOT_KEY_ROW_COUNT)]
    assert diagnostics.unmatched_inspections(spark, folder).isEmpty()
    assert collect_sorted_tuples(
        linking.establishment_venue_links(spark, folder), "siret", "meta_osm_id"
    ) == [(SIRET, 1)]


def test_incremental_matching_finds_single_restaurant_among_dense_changes(spark, crowd):
    def build_staged_df(stage_fn, schema, point_col, restaurant_row, other_row):
        """Stage one restaurant plus a non-restaurant business at every point of the dense grid."""
        template_df = stage_fn(make_df(spark, schema, [other_row]))
        literal_cols = [
            lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(template_df.first(), template_df.dtypes)
        ]
        others_df = (
            crowd.select(*literal_cols, "point")
            .withColumn(point_col, col("point"))
            .drop("point")
        )
        return others_df.union(stage_fn(make_df(spark, schema, [restaurant_row])))

    butcher = make_inspection(filtre="Boucherie", geores=None)
    bar = make_venue(type="bar", meta_geo_point=None)
    inspections_df = build_staged_df(
        staging.stage_inspections,
        schemas.INSPECTIONS,
        "geores",
        make_inspection(),
        butcher,
    )
    venues_df = build_staged_df(
        staging.stage_venues, schemas.VENUES, "meta_geo_point", make_venue(7), bar
    )
    old_inspections_df = inspections_df.limit(0)
    old_matches_df = matching.matched_restaurants(
        matching.restaurant_inspections(old_inspections_df),
        matching.restaurant_venues(venues_df),
    )
    changes_df = incremental.match_changes(
        old_matches_df, old_inspections_df, venues_df, inspections_df, venues_df
    )
    assert collect_sorted_tuples(changes_df, "change_type", "meta_osm_id") == [
        ("insert", 7)
    ]


@pytest.mark.parametrize("on_one_point", [True, False])
def test_heavily_duplicated_venue_forms_one_cluster(spark, crowd, on_one_point):
    shared_values = {"clean_name": "chezmarie", "siret": SIRET} | (
        {"lon": DEFAULT_POINT[0], "lat": DEFAULT_POINT[1]} if on_one_point else {}
    )
    venues_df = crowd.select(col("id").alias("meta_osm_id"), "point.*")
    venues_df = venues_df.withColumns(
        {name: lit(value) for name, value in shared_values.items()}
    )
    clusters_df = establishment_clusters(
        make_df(spark, "siret string, meta_osm_id long", [(SIRET, 77)]), venues_df
    )
    sizes_df = clusters_df.groupBy(
        "cluster_id", "cluster_sirets", "cluster_venues"
    ).count()
    assert collect_sorted_tuples(sizes_df) == [
        (0, 1, HOT_KEY_ROW_COUNT, HOT_KEY_ROW_COUNT + 1)
    ]


def test_dense_grid_forms_one_cluster_of_mutual_neighbours(crowd):
    clusters_df = density_clusters(crowd, "id", "point", radius_m=50, min_neighbours=5)
    assert collect_sorted_tuples(
        clusters_df.groupBy("neighbours", "cluster").count()
    ) == [(HOT_KEY_ROW_COUNT, 0, HOT_KEY_ROW_COUNT)]


def test_nearest_neighbours_in_dense_grid_are_within_centimetres(crowd):
    neighbours_df = nearest_neighbours(
        crowd, crowd.toDF("other", "spot"), "point", "spot", "other", k=3, radius_m=500
    )
    self_match_count = count_if(
        (col("neighbour_rank") == 1) & (col("id") == col("other"))
    )
    assert tuple(
        neighbours_df.agg(count("*"), self_match_count, F.max("metres") < 0.03).first()
    ) == (3 * HOT_KEY_ROW_COUNT, HOT_KEY_ROW_COUNT, True)


def test_nearest_neighbours_in_adjacent_grid_lie_on_closest_edge(crowd):
    shifted_east_df = crowd.select(
        "id", col("point").withField("lon", col("point.lon") + 3e-4)
    ).toDF("other", "spot")
    neighbours_df = nearest_neighbours(
        crowd, shifted_east_df, "point", "spot", "other", k=3, radius_m=500
    )
    assert tuple(
        neighbours_df.agg(count("*"), count_if(col("other") % 250 == 0)).first()
    ) == (3 * HOT_KEY_ROW_COUNT, 3 * HOT_KEY_ROW_COUNT)
