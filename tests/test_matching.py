"""Tests for the match rule and the mart using hand-computed expected results."""

from datetime import date

import pytest

from dinelink import schemas
from dinelink.plans import candidates, mart, matching, staging
from dinelink.plans.matching import MatchRule
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparing import assert_same_rows, collect_sorted_tuples
from tests.support.rows import (
    DEFAULT_POINT,
    OTHER_SIRET,
    SIRET,
    make_logged_response,
    make_df,
    make_inspection,
    offset_point,
    make_venue,
    wkb,
)

RUN_DATE = date(2025, 6, 16)


@pytest.fixture
def sources(spark):
    def build(inspections, venues):
        return (
            matching.restaurant_inspections(
                staging.stage_inspections(
                    make_df(spark, schemas.INSPECTIONS, inspections)
                )
            ),
            matching.restaurant_venues(
                staging.stage_venues(make_df(spark, schemas.VENUES, venues))
            ),
        )

    return build


@pytest.fixture
def match(sources):
    def build(inspections, venues, **rule_options):
        return matching.matched_restaurants(
            *sources(inspections, venues), MatchRule(**rule_options)
        )

    return build


def format_history_entry(day, grade):
    return f'{{"date_inspection":{day},"app_code_synthese_eval_sanit":{grade}}}'


def test_staging_rejects_missing_or_mistyped_columns(spark):
    raw_df = make_df(spark, schemas.INSPECTIONS, [make_inspection()])
    with pytest.raises(
        schemas.SchemaError,
        match="siret should be string but is missing; geores should be binary",
    ):
        staging.stage_inspections(
            raw_df.drop("siret").withColumn("geores", raw_df.filtre)
        )


def test_nearby_pairs_are_limited_to_thirty_metres(sources):
    inside, outside = (
        wkb(*offset_point(DEFAULT_POINT, metres, bearing=1))
        for metres in (29.999, 30.001)
    )
    venues = [
        make_venue(1, meta_geo_point=inside),
        make_venue(2, meta_geo_point=outside),
    ]
    pairs_df = matching.nearby_pairs(
        *sources([make_inspection("Chez Maria")], venues * 2)
    )
    actual = collect_sorted_tuples(
        pairs_df, "meta_osm_id", "distance_name_label", "full_address"
    )
    assert actual == [(1, 1, "1 RUE HAUTE - 75001 VILLE")] * 2


def test_match_returns_latest_inspection_with_full_history(match):
    duplicate = make_inspection(
        " CHEZ MARIE\t",
        "2024-02-01T15:00",
        3,
        geores=wkb(*DEFAULT_POINT, big_endian=True),
    )
    inspections = [
        make_inspection(day="2024-02-01", grade=3),
        duplicate,
        make_inspection(day=None, grade=None),
        make_inspection(grade=2),
    ]
    (row,) = match(inspections, [make_venue()]).collect()
    assert (
        row.date_inspection,
        row.app_code_synthese_eval_sanit,
        row.nb_inspections,
    ) == (date(2025, 1, 10), 2, 3)
    assert row.inspections_dict == [
        format_history_entry('"2024-02-01"', 3),
        format_history_entry('"2025-01-10"', 2),
        format_history_entry("null", "null"),
    ]


def test_rejected_pairs_count_in_history_but_are_not_returned(match):
    inspections = [
        make_inspection("HOLDING DU NORD", "2024-01-01"),
        make_inspection("HOLDING DU NORD", siret=OTHER_SIRET),
    ]
    assert collect_sorted_tuples(
        match(inspections, [make_venue(siret=SIRET)]),
        "date_inspection",
        "nb_inspections",
    ) == [(date(2024, 1, 1), 2)]


def test_venues_with_same_name_and_point_produce_one_match(match):
    matches_df = match(
        [make_inspection()],
        [make_venue(None), make_venue(9), make_venue(4), make_venue(4)],
    )
    assert collect_sorted_tuples(matches_df, "meta_osm_id", "nb_inspections") == [
        (4, 4)
    ]


def test_null_names_match_only_with_keep_unnamed(match):
    inspections = [make_inspection(None, siret=None), make_inspection("HOLDING")]
    venues = [make_venue(1), make_venue(2, None, siret=SIRET)]
    assert match(inspections, venues).isEmpty()
    matches_df = match(inspections, venues, keep_unnamed=True)
    assert collect_sorted_tuples(matches_df, "alimconfiance_name", "meta_osm_id") == [
        ("HOLDING", 2),
        (None, 1),
        (None, 2),
    ]


def test_min_name_length_prevents_false_positives_on_short_names(match):
    inspections = [make_inspection("寿司")]
    venues = [
        make_venue(1, "Pho"),
        make_venue(2, "Пицца", siret=SIRET),
        make_venue(3, "Wok In"),
    ]
    assert collect_sorted_tuples(match(inspections, venues), "meta_osm_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        match(inspections, venues, min_name_length=4), "meta_osm_id"
    ) == [(2,)]


@pytest.mark.parametrize("rule", [{}, {"keep_unnamed": True}])
def test_venue_density_threshold_does_not_change_matches(match, monkeypatch, rule):
    tables = generate_edge_case_tables(seed=5)
    expected = match(tables["inspections"], tables["venues"], **rule).toArrow()
    monkeypatch.setattr(matching, "CROWDED_VENUES", 8)
    assert_same_rows(
        match(tables["inspections"], tables["venues"], **rule).toArrow(), expected
    )


def test_mart_fans_out_per_fetch_unless_using_latest_ratings(spark):
    matches_df = make_df(spark, "meta_osm_id long", [(1,), (2,), (None,)])
    google_df = make_df(
        spark,
        schemas.RESPONSE_LOG,
        [
            make_logged_response(1, {"rating": 4.5}, "2025-04-01"),
            make_logged_response(1, {}),
        ],
    )
    details_df = make_df(
        spark,
        schemas.RESPONSE_LOG,
        [
            make_logged_response(1, {"rating": "3.0"}),
            make_logged_response(1, {"rating": "3.5"}),
        ],
    )
    columns = ("meta_osm_id", "google_rating", "tripadvisor_rating")
    unrated_rows = [(2, None, None), (None, None, None)]

    staged_dfs = staging.stage_google_ratings(
        google_df
    ), staging.stage_tripadvisor_ratings(details_df)
    mart_df = mart.restaurant_mart(matches_df, *staged_dfs)
    assert collect_sorted_tuples(mart_df, *columns) == [
        (1, 4.5, 3.0),
        (1, 4.5, 3.5),
        (1, None, 3.0),
        (1, None, 3.5),
        *unrated_rows,
    ]
    assert collect_sorted_tuples(
        mart.mart_with_latest_ratings(matches_df, google_df, details_df), *columns
    ) == [(1, None, 3.5), *unrated_rows]


@pytest.mark.parametrize(
    "fetches, quota, expected",
    [
        ([], 3, [(1, 2), (2, 3), (None, 1)]),
        ([(1, "2025-05-31T23:59:59")], 2, [(1, 2), (None, 1)]),
        (
            [(9, "2025-06-01"), (9, "2025-06-02")],
            4,
            [(1, 1), (2, 2), (3, 3), (3, 3), (3, 3)],
        ),
        ([(1, "2025-06-01")], 2, [(2, 1)]),
        ([(8, "2025-06-01"), (9, "2025-06-01")], 1, []),
    ],
    ids=[
        "null id counts",
        "last month is free",
        "ties exceed the quota",
        "fetched are skipped",
        "quota used up",
    ],
)
def test_quota_candidates(spark, fetches, quota, expected):
    matches_df = make_df(
        spark,
        "meta_osm_id long",
        [(venue_id,) for venue_id in (None, 1, 2, 3, 3, 3, 4)],
    )
    log_df = make_df(
        spark,
        schemas.RESPONSE_LOG,
        [
            make_logged_response(venue_id, {}, fetched_at)
            for venue_id, fetched_at in fetches
        ],
    )
    unrated_inputs = candidates.MartInputs(matches_df, log_df.limit(0), log_df.limit(0))
    assert (
        collect_sorted_tuples(
            candidates.quota_candidates(unrated_inputs, log_df, RUN_DATE, quota)
        )
        == expected
    )


def test_distinct_candidates_use_log_with_highest_quota_usage(spark):
    matches_df = make_df(
        spark,
        "meta_osm_id long, osm_name string",
        [(1, "a"), (2, "b"), (2, "B"), (3, "c"), (4, "d")],
    )
    rows_per_log = [
        [make_logged_response(venue_id, {}, "2025-06-02") for venue_id in ids]
        for ids in ([1], [2, 8])
    ]
    log_dfs = [make_df(spark, schemas.RESPONSE_LOG, rows) for rows in rows_per_log]
    assert collect_sorted_tuples(
        candidates.distinct_venue_candidates(matches_df, log_dfs, RUN_DATE, 4)
    ) == [(2, "B", 1), (3, "c", 2)]


def test_refetch_schedule_batches_queue_by_quota(spark):
    matches_df = make_df(spark, "meta_osm_id long", [(1,), (2,), (3,), (3,), (None,)])
    log_df = make_df(
        spark,
        schemas.RESPONSE_LOG,
        [
            make_logged_response(1, {}, "2025-01-01"),
            make_logged_response(1, {}),
            make_logged_response(2, {}, "2025-02-01"),
        ],
    )
    queue_df = candidates.refetch_schedule(matches_df, log_df, quota=2)
    assert collect_sorted_tuples(
        queue_df, "queue_position", "meta_osm_id", "run_number"
    ) == [(1, 3, 1), (2, 2, 1), (3, 1, 2)]
