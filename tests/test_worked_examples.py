"""Test reports on small synthetic inputs against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime

import pytest

from dinelink.queries import all_queries
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import (
    DEFAULT_POINT,
    OTHER_SIRET,
    SIRET,
    make_logged_response,
    make_inspection,
    offset_point,
    make_api_reply,
    make_venue,
    wkb,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects sorted rows, optionally selecting columns."""
    return lambda query_name, *columns, **tables: collect_sorted_tuples(
        all_queries()[query_name](spark, write_tables(tmp_path, tables)), *columns
    )


def make_wkb_point_north(metres):
    return wkb(*offset_point(DEFAULT_POINT, metres))


def siret(number):
    return f"{number:014}"


def make_place(name, rating, metres=0):
    lon, lat = offset_point(DEFAULT_POINT, metres)
    return {
        "displayName": {"text": name},
        "rating": rating,
        "location": {"latitude": lat, "longitude": lon},
    }


def make_matched_restaurants(grades):
    """Build one matching inspection and venue per grade, with pairs spaced 1 km apart and venue IDs starting at 1."""
    return {
        "inspections": [
            make_inspection(grade=grade, geores=make_wkb_point_north(1000 * n))
            for n, grade in enumerate(grades, 1)
        ],
        "venues": [
            make_venue(n, meta_geo_point=make_wkb_point_north(1000 * n))
            for n, _ in enumerate(grades, 1)
        ],
    }


@pytest.mark.parametrize(
    "names, mapped",
    [(["Stand 50", "Stand 51", "Stand 52"], 2), (["Le Nord", "Le Bord"], 2)],
)
def test_ownership_changes_ignore_adjacent_stalls_with_similar_names(
    run, names, mapped
):
    stalls = list(enumerate(names, 1))
    inspections = [
        make_inspection(
            name, f"2025-0{n}-01", siret=siret(n), geores=make_wkb_point_north(3 * n)
        )
        for n, name in stalls
    ]
    venues = [
        make_venue(n, name, meta_geo_point=make_wkb_point_north(3 * n))
        for n, name in stalls[:mapped]
    ]
    assert run("ownership_changes", inspections=inspections, venues=venues) == []


def test_ownership_changes_require_non_overlapping_date_ranges(run):
    visits = [
        (1, "2024-01-01", 4),
        (2, "2024-06-01", 3),
        (3, "2024-06-01", 2),
        (3, "2025-01-01", 1),
    ]
    inspections = [
        make_inspection(day=day, grade=grade, siret=siret(business_id))
        for business_id, day, grade in visits
    ]
    changes = run("ownership_changes", inspections=inspections, venues=[make_venue(7)])
    assert changes == [
        (7, siret(1), date(2024, 1, 1), 4, siret(3), date(2024, 6, 1), 1)
    ]


def test_verified_google_ratings_use_best_matching_place(run):
    places_by_venue_name = {
        "Pho": [make_place("KFC", 1.0), make_place("Pho", 4.1, 20)],
        "Wok": [make_place("KFC", 1.0), make_place("Wok", 1.0, 31)],
        "寿司": [make_place("拉面", 1.0), make_place("KFC", 1.0)],
        "Chez Marie": [
            make_place("Chez Maria", 1.0),
            make_place("CHEZ MARIE", 1.0, 9),
            make_place("Chez Marie", 4.4, 8),
        ],
        "Le Stand 53": [make_place("Le Stand 54", 1.0)],
        "Pizzeria Roma": [make_place("Pizeria Rome", 4.6)],
    }
    venues = [make_venue(n, name) for n, name in enumerate(places_by_venue_name, 1)]
    responses = [
        make_logged_response(n, {"places": places})
        for n, places in enumerate(places_by_venue_name.values(), 1)
    ]
    verified = run(
        "verified_google_ratings",
        "meta_osm_id",
        "rating",
        venues=venues,
        google_responses=responses,
    )
    assert verified == [(1, 4.1), (4, 4.4), (6, 4.6)]


def test_flags_suspect_inspection_coordinates(run):
    points = [(0.0, 0.0), DEFAULT_POINT[::-1], (2.35, 49.05), (2.35, 49.0)]
    inspections = [make_inspection(geores=wkb(*point)) for point in points]
    for lat, address_count in ((48.86, 40), (48.87, 41)):
        inspections += [
            make_inspection(geores=wkb(2.35, lat), adresse_2_ua=str(n))
            for n in range(address_count)
        ]
    assert run(
        "suspect_inspection_points",
        "lat",
        "suspicion",
        inspections=inspections,
        venues=[make_venue()],
    ) == [
        (0.0, "zero"),
        (2.35, "swapped"),
        (48.87, "shared"),
        (49.05, "outside_town"),
    ]


def test_reinspection_is_overdue_91_days_after_poor_grade(run):
    visits = [
        (1, "2025-03-17", 3),
        (2, "2025-03-18", 3),
        (3, "2024-01-01", 2),
        (4, None, 4),
    ]
    visits += [(5, "2024-01-01", 4), (5, "2024-02-01", 1)]
    inspections = [
        make_inspection(day=day, grade=grade, siret=siret(business_id))
        for business_id, day, grade in visits
    ]
    assert run(
        "overdue_reinspections", "siret", "days_overdue", inspections=inspections
    ) == [(siret(1), 1)]


def test_landed_calls_are_deduplicated_and_classified_by_first_failed_check(run):
    calls = [
        *[make_api_reply(1, "google_search", 1, {}, "2025-06-10T23:59:59")] * 2,
        make_api_reply(
            2, "google_search", 1, {"_end_of_text": False, "a": 1}, "2025-06-11"
        ),
        make_api_reply(3, "google_search", None, None, status_code=500),
        # Intentionally malformed JSON.
        make_api_reply(
            4, "google_search", 1, '{"a":1}, {"_end_of_text": true}] <html>'
        ),
    ]
    assert run(
        "landed_call_outcomes", "call_date", "outcome", "calls", api_replies=calls
    ) == [
        (date(2025, 6, 10), "error_status", 1),
        (date(2025, 6, 10), "malformed_response", 1),
        (date(2025, 6, 10), "usable", 1),
        (date(2025, 6, 11), "usable", 1),
    ]


def test_opening_periods_are_counted_regardless_of_content(run):
    places = [
        {"regularOpeningHours": {"periods": periods}}
        for periods in ([1, 2, 3], [], [{"open": {}}, None], None)
    ]
    parsed = run(
        "google_places_parsed",
        "opening_periods",
        google_responses=[make_logged_response(1, {"places": places})],
    )
    assert parsed == [(0,), (2,), (3,), (None,)]


def test_grade_transitions(run):
    visits = [
        (1, "01", 1),
        (1, "01", 3),
        (1, "05", 9),
        (1, "11", 1),
        (2, "01", 3),
        (2, "21", 1),
        (2, "22", 1),
    ]
    visits += [(3, "01", 3), (3, "08", 3), (4, "01", 2), (0, "01", 1), (0, "02", 2)]
    inspections = [
        make_inspection(day=f"2025-01-{day}", grade=grade, siret=siret(n))
        for n, day, grade in visits
    ]
    transitions = run(
        "grade_transitions",
        inspections=[*inspections, make_inspection(day=None, siret=siret(4))],
    )
    assert transitions == [
        (1, 1, 1, 1.0, 1.0),
        (3, 1, 2, 2 / 3, 15.0),
        (3, 3, 1, 1 / 3, 7.0),
    ]


def test_rating_changes(run):
    responses = [
        make_logged_response(1, {"rating": 1.0, "userRatingCount": 99}, "2025-01-01"),
        make_logged_response(1, {"rating": 4.5}, "2025-01-31T23:59:59"),
        make_logged_response(
            1, {"rating": 4.5, "userRatingCount": 10}, "2025-01-31T23:59:59"
        ),
        make_logged_response(1, {}, "2025-02-01"),
        make_logged_response(1, {"rating": 4.0, "userRatingCount": 8}, "2025-04-01"),
        make_logged_response(1, {"rating": 4.0}, "2025-05-01"),
    ]
    assert [row[2:] for row in run("rating_changes", google_responses=responses)] == [
        (date(2025, 1, 1), 4.5, 10, None, None, None),
        (date(2025, 4, 1), 4.0, 8, date(2025, 1, 1), -0.5, -2),
        (date(2025, 5, 1), 4.0, None, date(2025, 4, 1), 0.0, None),
    ]


def test_match_threshold_sweep(run):
    venues = [
        make_venue(
            1, "Chez Marie", siret=SIRET, meta_geo_point=make_wkb_point_north(19.9)
        ),
        make_venue(
            2,
            "Chez Mario",
            siret=OTHER_SIRET,
            meta_geo_point=make_wkb_point_north(20.1),
        ),
        make_venue(
            3, "Chez Marie", siret="17", meta_geo_point=make_wkb_point_north(99.9)
        ),
        make_venue(
            4, "Elsewhere", siret=SIRET, meta_geo_point=make_wkb_point_north(5000)
        ),
        make_venue(5, None, siret=SIRET),
    ]
    sweep = {
        row[:2]: row[2:]
        for row in run(
            "match_threshold_sweep", inspections=[make_inspection()], venues=venues
        )
    }
    assert len(sweep) == 30
    assert sweep[10, 5] == (0, 0, 0, None, 0.0)
    assert sweep[20, 1] == sweep[30, 0] == (1, 1, 0, 1.0, 0.5)
    assert sweep[30, 1] == (2, 1, 1, 0.5, 0.5)
    assert sweep[100, 5] == (3, 1, 1, 0.5, 0.5)


def test_rating_at_inspection_uses_only_ratings_before_inspection_date(run):
    inspections = [
        make_inspection(day="2025-01-10", grade=None),
        *(make_inspection(day="2025-01-11", grade=g) for g in (1, 2)),
    ]
    responses = [
        make_logged_response(1, {"rating": rating}, "2025-01-10")
        for rating in (3.0, 3.5)
    ]
    responses += [
        make_logged_response(1, {}, "2025-01-10T12:00"),
        make_logged_response(1, {"rating": 5.0}, "2025-01-11"),
    ]
    assert run(
        "rating_at_inspection",
        inspections=inspections,
        venues=[make_venue(1)],
        google_responses=responses,
    ) == [
        (1, date(2025, 1, 10), None, None, None, None),
        (1, date(2025, 1, 11), 2, datetime(2025, 1, 10), 3.5, None),
    ]


def test_hygiene_trend_uses_rolling_window_of_three_calendar_months(run):
    visits = [
        ("2024-11-30", 3, 1),
        ("2025-01-01", 1, 1),
        ("2025-01-02", 2, 0),
        ("2025-01-03", 6, 2),
    ]
    visits += [("2025-02-01", 5, 1)]
    inspections = [
        make_inspection(day=day, grade=grade, siret=siret(business_id))
        for day, grade, business_id in visits
    ]
    assert run("hygiene_by_area_and_month", inspections=inspections) == [
        (None, date(2024, 11, 1), 1, 1, 1, 3.0, 1.0),
        (None, date(2025, 1, 1), 2, 1, 0, 1.5, 1 / 3),
        (None, date(2025, 2, 1), 1, 1, 1, 5.0, 1 / 3),
    ]


def test_top_ten_per_town_are_ranked_by_rating_then_review_count_then_id(run):
    payload_overrides = {
        1: {"rating": 5.0},
        2: {},
        13: {"rating": 4.0, "userRatingCount": 0},
        14: {"rating": 4.1},
    }
    responses = [
        make_logged_response(venue_id, payload_overrides.get(venue_id, {"rating": 4.0}))
        for venue_id in range(1, 15)
    ]
    tables = make_matched_restaurants([2] + [1] * 13) | {"google_responses": responses}
    rankings = run("best_restaurants_per_town", "town_rank", "meta_osm_id", **tables)
    assert rankings == list(enumerate([14, 13, 3, 4, 5, 6, 7, 8, 9, 10], 1))


def test_ratings_by_hygiene_grade(run):
    ratings_and_counts = [(1.0, 1), (2.0, None), (3.0, 0), (5.0, 3), (4.0, 0)]
    responses = [
        make_logged_response(n, {"rating": rating, "userRatingCount": count})
        for n, (rating, count) in enumerate(ratings_and_counts, 1)
    ]
    assert run(
        "ratings_by_hygiene_grade",
        **make_matched_restaurants([1, 1, 1, 1, None, 2]),
        google_responses=responses,
    ) == [
        ("google", 1, 4, 2.75, 2.5, 4.0),
        ("google", None, 1, 4.0, 4.0, None),
    ]


def test_establishment_status_selects_one_row_from_latest_inspection_date(run):
    tied_rows = [
        make_inspection(name, "2025-02-01", grade)
        for name, grade in [("A", 1), ("A", None), (None, 2), ("b", 2)]
    ]
    other_rows = [
        make_inspection("Z", "2025-02-01", 2),
        make_inspection("A", None, 5),
        make_inspection("A", "2024-01-01", 5),
    ]
    columns = ("last_date", "grade", "name", "first_date", "inspection_rows")
    status = run(
        "establishment_status",
        *columns,
        inspections=[
            *tied_rows,
            *tied_rows,
            *other_rows,
            make_inspection(siret=siret(0)),
        ],
    )
    assert status == [(date(2025, 2, 1), 2, "Z", date(2024, 1, 1), 7)]


def test_snapshot_gap_or_attribute_change_starts_new_venue_version(run):
    snapshot_dates = [date(2025, 6, day) for day in range(1, 6)]
    records = [(1, None, 0), (1, None, 1), (None, "x", 2), (1, None, 3), (1, " ", 4)]
    exports = [
        make_venue(venue_id, name, snapshot_date=snapshot_dates[date_index])
        for venue_id, name, date_index in records
    ]
    history = run(
        "venue_version_history",
        "version_number",
        "name",
        "valid_from",
        "valid_to",
        venue_exports=exports,
    )
    assert history == [
        (1, None, snapshot_dates[0], snapshot_dates[2]),
        (2, None, snapshot_dates[3], snapshot_dates[4]),
        (3, " ", snapshot_dates[4], None),
    ]


def test_details_are_flagged_without_same_venue_search_within_one_hour(run):
    searches = [
        make_logged_response(
            venue_id, {"data": [{"location_id": "a"}]}, "2025-05-10T08:00"
        )
        for venue_id in (1, 2)
    ]
    fetch_times = {1: "09:00:00", 2: "09:00:01", 3: "08:00:00"}
    details = [
        make_logged_response(venue_id, {"location_id": "a"}, f"2025-05-10T{time}")
        for venue_id, time in fetch_times.items()
    ]
    tables = {"tripadvisor_searches": searches, "tripadvisor_details": details}
    assert run(
        "tripadvisor_misfiled_details", "meta_osm_id", "searched_for", **tables
    ) == [(2, None), (3, 1)]


def test_refetch_schedule_orders_unfetched_venues_first_then_by_staleness(run):
    fetches = [
        (1, "2025-01-01"),
        (1, "2025-05-01"),
        (2, "2025-03-01"),
        (3, "2025-03-01"),
        (9, "2024-01-01"),
    ]
    tables = make_matched_restaurants([1] * 4) | {
        "google_responses": [
            make_logged_response(venue_id, {}, fetched_at)
            for venue_id, fetched_at in fetches
        ]
    }
    assert run("refetch_schedule", "queue_position", "meta_osm_id", **tables) == [
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 1),
    ]


def test_export_changes_compare_occurrence_counts_of_raw_rows(run):
    names = {
        date(2025, 6, 1): ["A", "A", None, "B"],
        date(2025, 6, 5): ["A", None, "B "],
    }
    exports = [
        make_inspection(name, snapshot_date=day) for day in names for name in names[day]
    ]
    columns = ("app_libelle_etablissement", "copies_before", "copies_after")
    changes = run("inspection_export_changes", *columns, inspection_exports=exports)
    assert changes == [("A", 2, 1), ("B", 1, 0), ("B ", 0, 1)]


def test_column_drift_compares_with_previous_snapshot(run):
    names = {
        1: ["a", "a", "b", None],
        2: ["a", "A", " \xa0", ""],
        3: [None],
        4: ["a", "b"],
    }
    exports = [
        make_venue(name=name, snapshot_date=date(2025, 6, day))
        for day in names
        for name in names[day]
    ]
    assert [
        row[3:]
        for row in run("export_column_drift", venue_exports=exports)
        if row[2] == "name"
    ] == [
        (1, 0.25, 2, 2, None, None, None),
        (2, 0.5, 2, 1, 1, 1, 0.25),
        (1, 1.0, 0, 0, 0, 2, 0.5),
        (0, 0.0, 2, 1, 2, 0, 1.0),
    ]


def add_snapshot_date(day, *rows):
    return [row | {"snapshot_date": date(2025, 6, day)} for row in rows]


def test_export_catalog_treats_whitespace_padded_values_as_distinct(run):
    inspections = add_snapshot_date(
        14, make_inspection(), make_inspection(), make_inspection(" CHEZ MARIE")
    ) + add_snapshot_date(16, make_inspection(None))
    assert run(
        "export_catalog",
        inspection_exports=inspections,
        venue_exports=add_snapshot_date(2, make_venue()),
    ) == [
        ("inspection_exports", date(2025, 6, 14), 3, 2, None, False, False),
        ("inspection_exports", date(2025, 6, 16), 1, 1, -2, True, False),
        ("venue_exports", date(2025, 6, 2), 1, 1, None, True, False),
    ]


def test_duplicate_source_id_blocks_merge_only_if_present_in_target(run):
    exports = add_snapshot_date(
        2,
        make_venue(1),
        make_venue(1),
        make_venue(" 1"),
        make_venue(2),
        make_venue(2, "Other"),
        make_venue(None),
        make_venue(None),
    )
    exports += add_snapshot_date(9, make_venue(2), make_venue(2, outdoor_seating="yes"))
    assert run(
        "venue_merge_conflicts", venues=[make_venue(1)], venue_exports=exports
    ) == [
        (date(2025, 6, 2), "1", 2, 1, 1, True),
        (date(2025, 6, 2), "2", 2, 2, 0, False),
        (date(2025, 6, 9), "2", 2, 1, 0, False),
    ]


def test_archive_retains_removed_rows_and_counts_distinct_snapshots(run):
    current_row = make_inspection(grade=1)
    removed_row = make_inspection(grade=None)
    exports = (
        add_snapshot_date(14, current_row, current_row, removed_row)
        + add_snapshot_date(15, removed_row)
        + add_snapshot_date(16, current_row)
    )
    columns = [
        "app_code_synthese_eval_sanit",
        "first_seen",
        "last_seen",
        "exports_seen",
        "in_latest",
    ]
    assert run("inspection_archive", *columns, inspection_exports=exports) == [
        (1, date(2025, 6, 14), date(2025, 6, 16), 2, True),
        (None, date(2025, 6, 14), date(2025, 6, 15), 2, False),
    ]


def test_repeated_fetches_cause_join_fan_out_in_mart(run):
    google = [make_logged_response(1, {})] * 2 + [make_logged_response(9, {})]
    details = [make_logged_response(1, {})] * 3 + [make_logged_response(2, "")]
    assert run(
        "mart_fan_out",
        **make_matched_restaurants([1, 1, 1]),
        google_responses=google,
        tripadvisor_details=details,
    ) == [
        (1, 1, 2, 3, 6, 0.75),
        (2, 1, 0, 1, 1, 0.125),
        (3, 1, 0, 0, 1, 0.125),
    ]


def test_duplicate_venues_match_on_non_empty_name_or_siret(run):
    venues = [
        make_venue(1, "Café Léo", siret=SIRET),
        make_venue(2, "CAFE LEO!", meta_geo_point=make_wkb_point_north(29)),
        make_venue(3, "Cafe Leo", meta_geo_point=make_wkb_point_north(60)),
        make_venue(4, None, siret=SIRET),
        make_venue(5, "寿司", siret=""),
        make_venue(6, "拉面", siret=""),
    ]
    pairs = run("duplicate_venue_pairs", venues=venues)
    assert pairs == [(1, 2, True, False, pytest.approx(29)), (1, 4, False, True, 0)]


def test_siret_match_is_distant_when_outside_radius_or_missing_coordinates(run):
    venues = [
        make_venue(1, siret=SIRET, meta_geo_point=make_wkb_point_north(29)),
        make_venue(
            2, "Chez Maria", siret=f" {SIRET} ", meta_geo_point=make_wkb_point_north(31)
        ),
        make_venue(3, None, siret=SIRET, meta_geo_point=None, meta_code_com=None),
        make_venue(4, siret=OTHER_SIRET, meta_geo_point=make_wkb_point_north(500)),
    ]
    assert run(
        "distant_siret_matches", inspections=[make_inspection()], venues=venues
    ) == [
        (SIRET, 2, pytest.approx(31), 1, True),
        (SIRET, 3, None, None, False),
    ]


def test_one_to_one_matching_falls_back_to_next_best_venue(run):
    inspections = [
        make_inspection(siret=siret(1)),
        make_inspection("SARL DUPONT", siret=siret(2), geores=make_wkb_point_north(20)),
    ]
    venues = [
        make_venue(1, siret=siret(2)),
        make_venue(2, "Chez Maria", meta_geo_point=make_wkb_point_north(10)),
        make_venue(3, "Chez Marcel"),
    ]
    matches = run(
        "one_to_one_matches",
        "siret",
        "meta_osm_id",
        "same_siret",
        inspections=inspections,
        venues=venues,
    )
    assert matches == [(siret(1), 2, False), (siret(2), 1, True)]


def test_map_tiles_average_only_valid_grades(run):
    tiles = run("hygiene_map_tiles", **make_matched_restaurants([1, 4, 9, None]))
    assert tiles[0] == (6, 32, 22, 4, 2, 1, 2.5)
    assert [
        sum(tile[3] for tile in tiles if tile[0] == zoom) for zoom in (6, 10, 14)
    ] == [4, 4, 4]


def test_uninspected_venues_count_rejected_candidate_pairs(run):
    inspections = [make_inspection(), make_inspection(day="2025-02-01")]
    venues = [
        make_venue(1),
        make_venue(2, "Pizza Roma"),
        make_venue(3, None),
        make_venue(4, meta_geo_point=None),
    ]
    uninspected = run(
        "uninspected_venues",
        "meta_osm_id",
        "rejected_pairs",
        inspections=inspections,
        venues=venues,
    )
    assert uninspected == [(2, 2), (3, 2), (4, 0)]


def test_siret_match_overrides_dissimilar_name_but_not_null_name(run):
    venues = [
        make_venue(1),
        make_venue(2, "Chez Maria", siret=""),
        make_venue(3, "Pizza Roma", siret=SIRET),
    ]
    venues += [
        make_venue(4, "Pizza Roma"),
        make_venue(5, "Wok", meta_geo_point=make_wkb_point_north(10)),
        make_venue(6, None, siret=SIRET),
    ]
    assert run(
        "match_rule_breakdown", inspections=[make_inspection()], venues=venues
    ) == [
        ("close", "different", 1, 0, True),
        ("equal", "missing", 1, 0, True),
        ("far", "equal", 1, 0, True),
        ("far", "missing", 2, pytest.approx(5), False),
        ("missing", "equal", 1, 0, False),
    ]


def test_monthly_quota_counts_distinct_venues_and_resets_at_month_boundary(run):
    google = [
        make_logged_response(1, {}),
        make_logged_response(1, "", "2025-05-31T23:59:59"),
        make_logged_response(2, {}),
        make_logged_response(1, {}, "2025-06-01T00:00"),
    ]
    assert run(
        "monthly_quota_usage",
        google_responses=google,
        tripadvisor_details=[make_logged_response(1, {})],
    ) == [
        (
            "google_search",
            date(2025, 5, 1),
            3,
            2,
            datetime(2025, 5, 31, 23, 59, 59),
            4998,
        ),
        ("google_search", date(2025, 6, 1), 1, 1, datetime(2025, 6, 1), 4999),
        ("tripadvisor_details", date(2025, 5, 1), 1, 1, datetime(2025, 5, 10, 8), 2374),
    ]
