"""Generate a small synthetic dataset with many ties, nulls, hot keys and intentionally invalid values."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support.rows import (
    DEFAULT_POINT,
    make_logged_response,
    make_inspection,
    offset_point,
    make_api_reply,
    make_venue,
    wkb,
)

_CENTRES = [
    DEFAULT_POINT,
    DEFAULT_POINT,
    DEFAULT_POINT,
    (179.9999, -16.8),
    (40.0, 89.9998),
    (-0.00005, 0.00005),
    (5.37, 43.29),
]
_NAMES = [
    "Chez Marie",
    "CHEZ MARIE S.A.R.L.",
    " Chez Mario\t",
    "Café de l’Été",
    "Cafe\N{COMBINING ACUTE ACCENT} de l'Ete",
    "Le Bœuf *~/+",
    "寿司",
    "ABC",
    "xy",
    "",
    None,
    "SASU Midi",
    "Pizzeria Napoli",
    "Pizzeria Napolitana",
]
_SIRETS = [
    None,
    "",
    "00000000000000",
    "123",
    " 00000000000001",
    *(f"{number:014d}" for number in range(1, 25)),
]
_DAYS = [
    None,
    "2024-11-03T01:30",
    "2024-12-31T23:59:59",
    "2025-01-01",
    "2025-03-09T02:30",
    "2025-04-01",
    "2025-05-10",
]
_INVALID_POINTS = [
    None,
    b"",
    b"\x01\x01",
    wkb(math.nan, 1),
    wkb(181, 0),
    wkb(0, -90.5),
    b"\x02" + wkb(*DEFAULT_POINT)[1:],
]
_MALFORMED_DOCUMENTS = [
    "{}",
    '{"data": [',
    '{"places": [{"rating": 2.5}]} trailing',
    "[]",
    "<html>",
    "null",
]
_ENDPOINTS = ["google_search", "tripadvisor_search", "tripadvisor_details"]
_VENUE_IDS = range(1, 70)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    locations = [
        offset_point(choice(_CENTRES), rng.uniform(0, 70), rng.uniform(0, math.tau))
        for _ in range(50)
    ]

    def skewed_choice(hot_value, values):
        return hot_value if rng.random() < 1 / 3 else choice(values)

    def random_point() -> bytes | None:
        return (
            choice(_INVALID_POINTS)
            if rng.random() < 0.08
            else wkb(*skewed_choice(locations[0], locations), choice([False, True]))
        )

    def random_inspection() -> dict:
        return make_inspection(
            choice(_NAMES),
            choice(_DAYS),
            choice([None, 0, 1, 1, 1, 2, 3, 4, 5, 9]),
            siret=skewed_choice(_SIRETS[-1], _SIRETS),
            geores=random_point(),
            filtre=choice(
                ["Restaurants"] * 6 + ["\xa0Restaurants\n", "restaurants", None]
            ),
            code_postal=choice(["75001", "75001", "7500", "", None]),
            adresse_2_ua=choice(["1 RUE HAUTE", "", None]),
            **{
                name: choice(["01", "01", " 2A", None])
                for name in ("reg_code", "dep_code", "com_code", "com_name")
            },
        )

    def random_venue(venue_id: int | str | None) -> dict:
        return make_venue(
            venue_id,
            choice(_NAMES),
            siret=choice([None, *_SIRETS]),
            meta_geo_point=random_point(),
            type=choice(["restaurant"] * 4 + [" fast_food", "fast_food", "bar", None]),
            stars=choice(
                [None, None, "4", " 3.5 ", "4d", "7", "", "1e400", "NaN", "-.5e1"]
            ),
            brand=choice([None, "", "Éclair ", "éclair"]),
            cuisine=choice([None, "", "pizza", "Pizza; pizza;;french", ";thai"]),
            meta_code_com=choice(["01", "2A ", None]),
            meta_last_update=choice(
                [None, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 15)]
            ),
            opening_hours=choice(
                [None, "", "24/7", "Mo-Fr 18:00-02:00; PH off", "ask"]
            ),
        )

    def random_timestamp(days: list[str]) -> str:
        delay = timedelta(
            minutes=choice([0, 0, 5, 10, 15, 60, 61]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )
        return (datetime.fromisoformat(choice(days)) + delay).isoformat()

    def sample_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def random_place() -> dict:
        lon, lat = skewed_choice(locations[0], locations)
        fields = {
            "types": choice([[], ["restaurant", "food"]]),
            "location": sample_fields({"latitude": lat, "longitude": lon}),
            "rating": choice([3, 4.5, 4.7]),
            "regularOpeningHours": sample_fields(
                {"periods": choice([[], [{"open": {"day": 1}}, {}]])}
            ),
            "businessStatus": "OPERATIONAL",
            "userRatingCount": choice([0, 7, 120]),
            "displayName": sample_fields(
                {"text": choice([*_NAMES, 'Bar "A", b\\c']), "languageCode": "fr"}
            ),
        }
        return sample_fields(fields)

    def random_payload(endpoint: str) -> str:
        if rng.random() < 0.15:
            return choice(_MALFORMED_DOCUMENTS)
        if endpoint == "google_search":
            return json.dumps(
                {"places": [random_place() for _ in range(choice([0, 1, 1, 3]))]}
            )
        if endpoint == "tripadvisor_search":
            return json.dumps(
                {
                    "data": [
                        sample_fields({"location_id": choice("778")})
                        for _ in range(choice([0, 1, 1, 2]))
                    ]
                }
            )
        fields = {
            "location_id": choice("7789"),
            "name": choice(_NAMES),
            "latitude": choice(["48.85", "north"]),
            "rating": choice(["4.0", "3.5"]),
            "num_reviews": choice(["0", "31"]),
            "review_rating_count": sample_fields(
                {stars: choice(["0", "12"]) for stars in "12345"}
            ),
            "cuisine": choice([[], [{"name": "thai"}, {}]]),
        }
        return json.dumps(sample_fields(fields))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_response_log(endpoint: str) -> list[dict]:
        days = [*_DAYS[1:], "2025-06-01"]
        return with_duplicates(
            [
                make_logged_response(
                    skewed_choice(40, _VENUE_IDS),
                    random_payload(endpoint),
                    random_timestamp(days),
                )
                for _ in range(70)
            ]
        )

    def random_api_reply(call_id: int) -> dict:
        endpoint = choice([*_ENDPOINTS * 4, "Google_Search"])
        return make_api_reply(
            call_id,
            endpoint,
            choice([None, *_VENUE_IDS[:12]]),
            random_payload(endpoint) if rng.random() < 0.95 else None,
            random_timestamp(["2025-06-01", "2025-06-01", "2025-06-09T23:55"]),
            status_code=choice([200] * 7 + [429, 500, None]),
            location_id=choice(["7", "7", "8", None]),
        )

    inspections = with_duplicates([random_inspection() for _ in range(150)])
    edge_case_ids = [None, None, "way/3", " 4 ", "+5", "6.0", "-7", "9" * 20]
    venues = [random_venue(venue_id) for venue_id in [*_VENUE_IDS, *edge_case_ids]]

    # For every seed, this venue gets a new poor grade in each export and is the second result in its Google response.
    fixed_venue = make_venue(100, "Chez Marie")
    fixed_place = {
        "location": {"latitude": DEFAULT_POINT[1], "longitude": DEFAULT_POINT[0]},
        "displayName": {"text": "Chez Marie"},
    }
    # This venue is far from all others and has a change of ownership (two SIRETs).
    sold_venue = make_venue(101, "Chez Paul", meta_geo_point=wkb(7, 47))
    sold_venue_inspections = [
        make_inspection(
            "CHEZ PAUL", f"2024-0{n}-01", siret=f"9{n:013}", geores=wkb(7, 47)
        )
        for n in (1, 2)
    ]

    def make_inspection_export(day: int) -> list[dict]:
        rows = rng.sample(inspections, 160) + [random_inspection() for _ in range(5)]
        rows.append(make_inspection("CHEZ MARIE", f"2025-06-{day}", 4))
        return [row | {"snapshot_date": date(2025, 6, day)} for row in rows]

    def make_venue_export(day: int, duplicate_id: int) -> list[dict]:
        sampled_rows = [
            row if rng.random() < 0.85 else random_venue(row["meta_osm_id"])
            for row in rng.sample(venues, 65)
        ]
        rows = sampled_rows + [random_venue(duplicate_id), random_venue(duplicate_id)]
        return [
            row
            | {
                "snapshot_date": date(2025, 6, day),
                "outdoor_seating": choice([None, "yes"]),
            }
            for row in rows
        ]

    return {
        "inspections": inspections + sold_venue_inspections,
        "inspection_exports": make_inspection_export(12)
        + make_inspection_export(15)
        + make_inspection_export(16),
        "venues": [
            *with_duplicates(
                venues + [random_venue(choice([1, 1, 1, 2, 3])) for _ in range(15)]
            ),
            *(fixed_venue, sold_venue),
        ],
        # The second export has duplicates of an id already stored by the first, so the catch-up load rejects it.
        "venue_exports": make_venue_export(2, 8)
        + make_venue_export(9, 8)
        + make_venue_export(16, 99),
        "google_responses": make_response_log("google_search")
        + [make_logged_response(100, {"places": [{"rating": 1}, fixed_place]})],
        "tripadvisor_searches": make_response_log("tripadvisor_search"),
        "tripadvisor_details": make_response_log("tripadvisor_details"),
        "api_replies": with_duplicates(
            [random_api_reply(call_id) for call_id in range(260)]
        ),
    }
