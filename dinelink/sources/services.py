"""Calling the rating services from executors, at a set pace."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dinelink import schemas
from dinelink.endpoints import (
    ENDPOINTS,
    GOOGLE_SEARCH,
    TRIPADVISOR_DETAILS,
    TRIPADVISOR_SEARCH,
    Endpoint,
)
from dinelink.session import register_module_by_value

register_module_by_value(__name__)

# The public addresses of the two services, and the members of a Google place that the models read.
GOOGLE_SEARCH_URL = "https://places.googleapis.com/v1/places:searchText"
TRIPADVISOR_LOCATION_URL = "https://api.content.tripadvisor.com/api/v1/location"
GOOGLE_PLACE_FIELDS = (
    "types formattedAddress location rating regularOpeningHours businessStatus priceLevel userRatingCount "
    "displayName primaryTypeDisplayName primaryType"
)

# A call id is the time of the call in microseconds, followed by this many bits for endpoint and connection.
_LANE_BITS = 11
MAX_CONNECTIONS = 2**_LANE_BITS // len(ENDPOINTS)

HttpResponse = tuple[int | None, str | None]


def send_over_http(request: Request, timeout_seconds: float = 30) -> HttpResponse:
    """The status and the body of the answer; both are None if none came."""
    try:
        try:
            answer = urlopen(request, timeout=timeout_seconds)
        except HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class ServiceClient:
    """Access to one service. `calls_per_second` holds for all `connections` together.

    The key travels only inside the tasks; it never enters a DataFrame, a plan or a stored row.
    """

    api_key: str = field(repr=False)
    calls_per_second: float = 10.0
    connections: int = 4
    attempts: int = 3
    first_retry_seconds: float = 1.0
    send: Callable[[Request], HttpResponse] = send_over_http

    def __post_init__(self) -> None:
        if not 1 <= self.connections <= MAX_CONNECTIONS:
            raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}")

    def call(self, endpoint: Endpoint, questions: DataFrame) -> DataFrame:
        """One landing row per attempt at each row of `meta_osm_id` and `question`.

        The question is a search text, a URL query or a location id, by endpoint. Timeouts, throttling and server
        errors are tried again after growing pauses. Every action on the result calls the service anew.
        """
        name = endpoint.name
        first_lane = ENDPOINTS.index(endpoint) * MAX_CONNECTIONS
        request_for = _REQUEST_BUILDERS[endpoint]
        asks_for_location = endpoint == TRIPADVISOR_DETAILS
        arrow_schema = to_arrow_schema(schemas.API_REPLIES)
        api_key = self.api_key
        send = self.send
        backoffs = [
            0,
            *(
                self.first_retry_seconds * 2**retry
                for retry in range(self.attempts - 1)
            ),
        ]
        pauses = [
            self.connections / self.calls_per_second + backoff for backoff in backoffs
        ]

        def call_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lane = first_lane + TaskContext.get().partitionId()
            called_at = 0
            for row in (row for batch in batches for row in batch.to_pylist()):
                for status, body in _send_with_retries(
                    request_for(row["question"], api_key), send, pauses
                ):
                    called_at = max(time.time_ns() // 1000, called_at + 1)
                    reply = {
                        "call_id": called_at << _LANE_BITS | lane,
                        "endpoint": name,
                        "meta_osm_id": row["meta_osm_id"],
                        "location_id": row["question"] if asks_for_location else None,
                        "status_code": status,
                        "response": _normalize_json_body(body),
                        "created_at": datetime(1970, 1, 1)
                        + timedelta(microseconds=called_at),
                    }
                    yield pa.RecordBatch.from_pylist([reply], arrow_schema)

        lanes = questions.select("meta_osm_id", "question").repartition(
            self.connections, "meta_osm_id"
        )
        return lanes.mapInArrow(call_partition, schemas.API_REPLIES)


def _send_with_retries(
    request: Request, send: Callable[[Request], HttpResponse], pauses: list[float]
) -> Iterator[HttpResponse]:
    for seconds in pauses:
        time.sleep(seconds)
        status, body = send(request)
        yield status, body
        if status is not None and status != 429 and status < 500:
            return


def _build_google_search_request(text: str, api_key: str) -> Request:
    field_mask = ",".join(f"places.{name}" for name in GOOGLE_PLACE_FIELDS.split())
    headers = {
        "Content-Type": "application/json",
        "X-Goog-Api-Key": api_key,
        "X-Goog-FieldMask": field_mask,
    }
    return Request(GOOGLE_SEARCH_URL, json.dumps({"textQuery": text}).encode(), headers)


def _build_tripadvisor_search_request(url_query: str, api_key: str) -> Request:
    return _build_tripadvisor_request(f"search?{url_query}", api_key)


def _build_tripadvisor_details_request(location_id: str, api_key: str) -> Request:
    return _build_tripadvisor_request(
        f"{quote(location_id, safe='')}/details?language=fr&currency=EUR", api_key
    )


def _build_tripadvisor_request(resource: str, api_key: str) -> Request:
    url = f"{TRIPADVISOR_LOCATION_URL}/{resource}&key={quote(api_key, safe='')}"
    return Request(url, headers={"Accept": "application/json"})


def _normalize_json_body(body: str | None) -> str | None:
    """A JSON body on one line with non-ASCII escaped, which the rating patterns rely on; any other body as it is."""
    try:
        return json.dumps(json.loads(body))
    except (TypeError, ValueError):
        return body


_REQUEST_BUILDERS = {
    GOOGLE_SEARCH: _build_google_search_request,
    TRIPADVISOR_SEARCH: _build_tripadvisor_search_request,
    TRIPADVISOR_DETAILS: _build_tripadvisor_details_request,
}
