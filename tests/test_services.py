"""Tests for external API calls. The API key and all responses are fake, and no network requests are made."""

import io
import json
from datetime import date
from unittest.mock import patch
from urllib.error import HTTPError, URLError
from urllib.request import Request

from dinelink.endpoints import GOOGLE_SEARCH
from dinelink.jobs import enrichment, loads
from dinelink.sources import services
from dinelink.sources.services import ServiceClient
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df, make_inspection, make_venue, wkb, write_tables

FAKE_API_KEY = "made-up-key"


def test_google_search_sends_key_and_query_and_retries_throttled_calls(spark):
    sent_queries = []

    def fake_send(request):
        query = json.loads(request.data)["textQuery"]
        sent_queries.append(query)
        if request.get_header(
            "X-goog-api-key"
        ) != FAKE_API_KEY or "places.rating" not in request.get_header(
            "X-goog-fieldmask"
        ):
            return 403, "{}"
        if query == "silent":
            return None, None
        if query == "unknown":
            return 404, "<html>"
        return (
            (429, "{}")
            if sent_queries.count(query) == 1
            else (200, '{\n  "name":"Café"\n}')
        )

    requests_df = make_df(
        spark,
        "meta_osm_id long, question string",
        [(1, "busy"), (2, "silent"), (3, "unknown")],
    )
    client = ServiceClient(
        FAKE_API_KEY,
        calls_per_second=20,
        connections=1,
        first_retry_seconds=0,
        send=fake_send,
    )
    responses = client.call(GOOGLE_SEARCH, requests_df).collect()

    assert sorted(
        (row.meta_osm_id, row.status_code or 0, row.response or "") for row in responses
    ) == [
        (1, 200, json.dumps({"name": "Café"})),
        (1, 429, "{}"),
        *[(2, 0, "")] * 3,
        (3, 404, "<html>"),
    ]
    assert len({row.call_id for row in responses}) == len(responses)
    assert all(
        (next_row.created_at - row.created_at).total_seconds() >= 0.049
        for row, next_row in zip(responses, responses[1:])
    )
    assert FAKE_API_KEY not in repr(client) + repr(responses)


def test_tripadvisor_fetches_details_after_search_and_rerun_makes_no_calls(
    spark, warehouse, tmp_path
):
    def fake_send(request):
        if (
            "searchQuery=Chez%20Marie&latLong=45.0%2C1.0&language=fr"
            in request.full_url
        ):
            return 200, '{"data": [{"location_id": "77"}]}'
        if "/77/details" in request.full_url and request.full_url.endswith(
            f"key={FAKE_API_KEY}"
        ):
            return 200, '{"rating": "4.5"}'
        return 400, "{}"

    tables = {
        "inspections": [make_inspection(geores=wkb(i, 45)) for i in (1, 2)],
        "venues": [make_venue(i, meta_geo_point=wkb(i, 45)) for i in (1, 2)],
    }
    folder = write_tables(tmp_path, tables)
    for name in tables:
        loads.import_table(warehouse, name, [f"{folder}/{name}.parquet"])
    for _ in range(2):
        enrichment.enrich_with_tripadvisor(
            warehouse,
            date(2025, 6, 16),
            client=ServiceClient(FAKE_API_KEY, 1000, send=fake_send),
        )

    assert collect_sorted_tuples(
        warehouse.landed_replies(), "meta_osm_id", "status_code", "location_id"
    ) == [
        (1, 200, "77"),
        (1, 200, None),
        (2, 400, None),
    ]
    mart_df = warehouse.table("mart", "restaurants").read()
    assert collect_sorted_tuples(mart_df, "meta_osm_id", "tripadvisor_rating") == [
        (1, 4.5),
        (2, None),
    ]


def test_http_failures_are_returned_instead_of_raised():
    request = Request("https://service.example/")
    rate_limit_error = HTTPError(
        request.full_url, 429, "", {}, io.BytesIO(b"slow down")
    )
    with patch.object(services, "urlopen", side_effect=rate_limit_error):
        assert services.send_over_http(request) == (429, "slow down")
    for error in (URLError("no route"), TimeoutError()):
        with patch.object(services, "urlopen", side_effect=error):
            assert services.send_over_http(request) == (None, None)
