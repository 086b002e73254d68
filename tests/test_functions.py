import json
import math
import random
import re
import sys
import unicodedata
from datetime import date, datetime
from urllib.parse import quote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from dinelink.functions import answers, geo, numbers, ratings, requests, text, times
from dinelink.functions.hygiene import is_valid_siret
from dinelink.functions.wkb import point_from_wkb, point_to_wkb
from tests.support.rows import make_df, great_circle_distance_m, wkb
from tests.support.sessions import session_settings

POINT = "struct<lon: double, lat: double>"


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input value."""

    def apply(function, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


@pytest.fixture
def assert_maps(evaluate):
    def check(function, expected, data_type="string"):
        assert dict(zip(expected, evaluate(function, expected, data_type))) == expected

    return check


def test_trimming_removes_all_unicode_whitespace_and_nothing_else(assert_maps):
    separators = "".join(
        c for c in map(chr, range(0x10000)) if unicodedata.category(c).startswith("Z")
    )
    padding = separators + "\t\n\v\f\r\x85"
    non_whitespace = "\N{ZERO WIDTH SPACE}a\x1f"
    expected = {
        f"{padding}É  é{padding}": "É  é",
        padding: "",
        "": "",
        None: None,
        non_whitespace: non_whitespace,
    }
    assert_maps(
        text.trimmed,
        expected | {"a ": "a", " a": "a", "a\xa0": "a", "voilà": "voilà", "~a~": "~a~"},
    )


def test_clean_names(assert_maps):
    expected = {
        "Café  de l’Été": "cafedelete",
        "Cafe\N{COMBINING ACUTE ACCENT}": "cafe",
        "PIZZA S.A.R.L.": "pizza",
        "Sassafras": "safras",
        "SASU Midi": "umidi",
        "sasarlrl": "arlrl",
        "ssasas": "sas",
        "Le Bœuf n°1": "lebufn1",
        "寿司": "",
        None: None,
    }
    assert_maps(text.clean_name, expected)


def test_clean_name_matches_nfd_normalization_for_every_character(evaluate):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    chunks = [
        "0".join(characters[start : start + 5000])
        for start in range(0, len(characters), 5000)
    ]
    expected = [
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", chunk)).lower()
        for chunk in chunks
    ]
    assert evaluate(text.clean_name, chunks) == expected


def test_within_edit_distance_matches_unbounded_edit_distance(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60)] + [None]
    pairs_df = make_df(
        spark, "a string, b string", [(a, b) for a in words for b in words]
    )
    assert pairs_df.filter(
        ~text.within_edit_distance("a", "b", 3).eqNullSafe(
            text.edit_distance("a", "b") <= 3
        )
    ).isEmpty()


def test_trigrams(assert_maps):
    assert_maps(text.trigrams, {"ababa": ["aba", "bab"], "ab": [], None: None})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_numbers_become_null(spark, assert_maps, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        invalid = dict.fromkeys(
            [
                "4S",
                "4d",
                "4f",
                "3,5",
                "NaN",
                "Infinity",
                "1e400",
                "0x1p3",
                ".",
                "",
                "٤",
                None,
            ]
        )
        assert_maps(
            numbers.double_or_null,
            {"4": 4.0, "\xa0-3.5 ": -3.5, ".5": 0.5, "+1E2": 100.0} | invalid,
        )
        invalid = dict.fromkeys(["12.0", "way/12", "1e3", "12L", str(2**63), "", None])
        assert_maps(
            numbers.long_or_null,
            {" 12\n": 12, "+007": 7, str(-(2**63)): -(2**63)} | invalid,
        )


def test_valid_sirets(assert_maps):
    invalid = dict.fromkeys(
        ["0" * 14, "1" * 13, "1" * 15, "1" * 14 + "\n", "١" * 14, ""], False
    )
    assert_maps(is_valid_siret, {"00000000000001": True, None: None} | invalid)


def edge_case_points():
    rng = random.Random(2)
    near_powers_of_two = [
        math.nextafter(2.0**power, towards)
        for power in range(-8, 7)
        for towards in (0, 2.0**power, 99)
    ]
    values = [
        0.0,
        5e-324,
        -2.2250738585072014e-308,
        1e-310,
        -1e-200,
        90.0,
        -90.0,
        *near_powers_of_two,
    ]
    random_points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(500)]
    return [
        (180.0, 0.0),
        (-180.0, 0.0),
        *((0.0 - value, value) for value in values),
        *random_points,
    ]


def test_wkb_decoding_and_encoding_are_bit_exact(evaluate):
    points = edge_case_points()
    for big_endian in (False, True):
        assert (
            evaluate(
                point_from_wkb, [wkb(*point, big_endian) for point in points], "binary"
            )
            == points
        )
    assert evaluate(point_to_wkb, [*points, None], POINT) == [
        *(wkb(*point) for point in points),
        None,
    ]


def test_invalid_wkb_becomes_null(assert_maps):
    # Synthetic values, deliberately corrupted for this test.
    valid = wkb(1, 2)
    malformed = [
        None,
        b"",
        valid[:-1],
        valid + b"\0",
        b"\2" + valid[1:],
        b"\1\2" + valid[2:],
        b"\0" + valid[1:],
    ]
    out_of_range = [
        wkb(math.nan, 0),
        wkb(0, -math.inf),
        wkb(math.nextafter(180, 181), 0),
        wkb(0, -91, True),
    ]
    assert_maps(
        point_from_wkb,
        dict.fromkeys(malformed + out_of_range + [valid[:5] + b"\xff" * 16]),
        "binary",
    )


def test_wkb_round_trip_normalizes_negative_zero(assert_maps):
    assert_maps(
        lambda value: point_to_wkb(point_from_wkb(value)),
        {wkb(-0.0, -0.0): wkb(0.0, 0.0)},
        "binary",
    )


def test_wkt_round_trip_preserves_points(evaluate, assert_maps):
    points = edge_case_points()
    assert (
        evaluate(
            lambda point: geo.point_from_wkt(geo.point_to_wkt(point)), points, POINT
        )
        == points
    )
    assert_maps(
        geo.point_from_wkt,
        {"point ( 1 -2 )": (1, -2), "POINT(1)": None, "POINT(1 91)": None, None: None},
    )


def test_haversine_distance(spark):
    points = [
        (2.35, 48.85),
        (2.3501, 48.85),
        (-177.65, -48.85),
        (180.0, 0.0),
        (-179.9999, 0.0),
        (17.0, 90.0),
    ]
    pairs = [(first, second) for first in points for second in points]
    df = make_df(spark, f"a {POINT}, b {POINT}", [*pairs, (points[0], None)])
    *distances_m, null_distance = (
        row[0]
        for row in df.select(geo.haversine_distance_m(col("a"), col("b"))).collect()
    )
    assert distances_m == pytest.approx(
        [great_circle_distance_m(*pair) for pair in pairs], rel=1e-7, abs=1e-6
    )
    assert null_distance is None


def test_google_extractors_use_first_occurrence_in_response(assert_maps):
    places = [
        {"userRatingCount": 3, "primaryTypeDisplayName": {"text": "Bar", "x": 1}},
        {"rating": 4.5},
        {"rating": 1},
    ]
    response = json.dumps({"places": places})
    assert_maps(
        ratings.google_rating,
        {response: 4.5, '"rating":\n4': 4.0, '{"rating": "4"}': None, "{}": None},
    )
    assert_maps(ratings.google_rating_count, {response: 3, "{}": None})
    assert_maps(ratings.google_display_name, {response: None})
    assert_maps(
        lambda value: answers.parse_first_google_place(value)["rating"],
        {response: None},
    )


def test_google_display_names_preserve_escape_sequences(assert_maps):
    def make_response(name):
        return json.dumps({"displayName": {"text": name, "languageCode": "fr"}})

    expected = {
        make_response('Café "B", x'): r"Caf\\u00e9 \\\"B\\",
        make_response("$1"): "$1",
        make_response(""): "",
    }
    assert_maps(ratings.google_display_name, expected)


def test_tripadvisor_numbers_must_be_quoted(assert_maps):
    response = json.dumps(
        {"rating_image_url": "1", "a": {"rating": "3.5"}, "num_reviews": "12"}
    )
    assert_maps(ratings.tripadvisor_rating, {response: 3.5, '{"rating": 4}': None})
    assert_maps(
        ratings.tripadvisor_review_count, {response: 12, '{"num_reviews": ""}': None}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, response",
    [
        (ratings.google_rating, '"rating": 4.5.1'),
        (ratings.google_rating_count, '"userRatingCount": 1.5'),
    ],
)
def test_unparseable_rating_fails_the_job(spark, evaluate, ansi, function, response):
    with (
        session_settings(spark, {"spark.sql.ansi.enabled": ansi}),
        pytest.raises(PySparkException, match="not a valid"),
    ):
        evaluate(function, [response])


def test_is_json_object_accepts_only_a_single_complete_object(assert_maps):
    # Synthetic documents, deliberately corrupted for this test.
    malformed = [None, "", "[]", "null", "1", "{} x", "{}{}", "{},{}", "{}]"]
    malformed += ['{"a": 1,}', "{'a': 1}", '{"a": NaN}', '{"a": [']
    well_formed = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    assert_maps(
        answers.is_json_object,
        dict.fromkeys(malformed, False) | dict.fromkeys(well_formed, True),
    )


def test_invalid_array_element_does_not_affect_other_places(assert_maps):
    expected = {
        '{"places": [{"rating": 4}, 7, null, {"rating": "x"}, {"rating": 1.5}]}': [
            4.0,
            None,
            None,
            None,
            1.5,
        ]
    }
    without_places = dict.fromkeys(
        ["{}", '{"places": {"rating": 4}}', '{"places": [{"rating": 4}]} x']
    )
    assert_maps(
        lambda value: answers.parse_google_places(value)["rating"],
        expected | without_places,
    )


def test_location_id_comes_only_from_first_search_result(assert_maps):
    without_id = [
        '{"data": [{}, {"location_id": "2"}]}',
        '{"data": [{"location_id": null}]}',
    ]
    without_id += ['{"Data": [{"location_id": "1"}]}']
    without_id += [
        '{"data": {"location_id": "1"}}',
        '{"data": [{"location_id": "1"}], ',
    ]
    with_id = {
        '{"data": [{"location_id": " 1"}, 7]}': " 1",
        '{"data": [{"location_id": 12}]}': "12",
    }
    assert_maps(answers.first_location_id, with_id | dict.fromkeys(without_id))


def test_search_texts(spark):
    rows = [("Chez X", None, "Ville"), ("", "1 rue", ""), (None, "", None)]
    df = make_df(spark, "a string, b string, c string", rows)
    texts = df.select(
        requests.build_search_text("a", "b", "c"),
        requests.build_clean_search_text("a", "b", "c"),
    ).collect()
    assert texts == [
        ("Chez X None Ville", "Chez X Ville"),
        (" 1 rue ", "1 rue"),
        ("None  None", ""),
    ]


def test_percent_encoding(assert_maps):
    names = ["".join(map(chr, range(1, 300))), "%2F %7E+", "寿司 🍣"]
    assert_maps(requests.percent_encoded, {name: quote(name) for name in names})


def test_search_query_coordinate_formatting(assert_maps):
    cases = {48.0: "48.0", 180.0: "180.0", -0.0005: "-0.0005", -0.00004: "0.0"}
    cases |= {2.00005: "2.0001", -2.00015: "-2.0002"}
    expected = {
        value: f"searchQuery=a%20b&latLong={formatted}%2C{formatted}&language=fr"
        for value, formatted in cases.items()
    }
    assert_maps(
        lambda value: requests.build_location_search_query(lit("a b"), value, value),
        expected,
        "double",
    )


def test_time_arithmetic_ignores_daylight_saving(assert_maps):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    epoch_minutes = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds()) // 60
    assert_maps(
        lambda timestamp: times.time_bucket(timestamp, 60),
        {dst_gap_time: epoch_minutes},
        "timestamp_ntz",
    )
    assert_maps(
        times.month_start,
        {datetime(2025, 6, 1): date(2025, 6, 1), None: None},
        "timestamp_ntz",
    )
