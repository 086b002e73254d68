"""The three rating API endpoints, each with its response log table and monthly venue quota."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when


@dataclass(frozen=True)
class Endpoint:
    name: str
    log: str
    monthly_quota: int


GOOGLE_SEARCH = Endpoint("google_search", "google_responses", 5000)
TRIPADVISOR_SEARCH = Endpoint("tripadvisor_search", "tripadvisor_searches", 2375)
TRIPADVISOR_DETAILS = Endpoint("tripadvisor_details", "tripadvisor_details", 2375)

ENDPOINTS = (GOOGLE_SEARCH, TRIPADVISOR_SEARCH, TRIPADVISOR_DETAILS)
ENDPOINT_NAMES = [endpoint.name for endpoint in ENDPOINTS]


def remaining_quota(endpoint_name: Column, used_quota: Column) -> Column:
    """Return the endpoint's monthly venue quota minus `used_quota`, floored at 0."""
    quota = coalesce(
        *(
            when(endpoint_name == endpoint.name, endpoint.monthly_quota)
            for endpoint in ENDPOINTS
        )
    )
    return greatest(quota - used_quota, lit(0)).cast("long")
