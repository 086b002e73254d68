"""JSON parsing for API responses. Malformed documents and missing fields yield null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get_json_object,
    lit,
    md5,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_GOOGLE_PLACE_SCHEMA = """struct<
    types: array<string>, formattedAddress: string, location: struct<latitude: double, longitude: double>,
    rating: double, regularOpeningHours: struct<periods: array<string>>,
    businessStatus: string, priceLevel: string, userRatingCount: bigint, displayName: struct<text: string>
>"""

_TRIPADVISOR_DETAILS_SCHEMA = """struct<
    location_id: string, name: string, latitude: string, longitude: string, rating: string, num_reviews: string,
    review_rating_count: map<string, string>, price_level: string, cuisine: array<struct<name: string>>
>"""


def is_json_object(text: Column | str) -> Column:
    """Check whether `text` is exactly one well-formed JSON object. Null input yields false.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array
    with a sentinel as the second element, and is valid only if the parser reaches that sentinel next. The sentinel
    is a hash of the text, so the text cannot contain it.
    """
    sentinel = md5(text)
    wrapped_json = concat(
        lit("["), text, lit(', {"_end_of_text": "'), sentinel, lit('"}]')
    )

    def is_valid_element(element: Column, index: Column) -> Column:
        return when(index == 0, element.isNotNull()).otherwise(
            element["_end_of_text"] == sentinel
        )

    elements = from_json(
        wrapped_json, "array<struct<_end_of_text: string>>", _STRICT_JSON_OPTIONS
    )
    return transform(elements, is_valid_element).eqNullSafe(lit([True, True]))


def parse_google_places(response: Column | str) -> Column:
    """Parse all places in a Google response, preserving their order."""

    def parse_places_as(element_type: str) -> Column:
        return from_json(
            response, f"struct<places: array<{element_type}>>", _STRICT_JSON_OPTIONS
        )["places"]

    # A single non-object element makes the whole array unparseable, so fall back to parsing each element separately.
    fallback_places = transform(
        parse_places_as("string"),
        lambda place: from_json(place, _GOOGLE_PLACE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return when(
        is_json_object(response),
        coalesce(parse_places_as(_GOOGLE_PLACE_SCHEMA), fallback_places),
    )


def parse_first_google_place(response: Column | str) -> Column:
    """Parse the top-ranked place in a Google response."""
    return from_json(
        _extract_json_field(response, "$.places[0]"),
        _GOOGLE_PLACE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def first_location_id(search_response: Column | str) -> Column:
    """Extract the location ID of the first Tripadvisor search result, with no fallback to later results."""
    return _extract_json_field(search_response, "$.data[0].location_id")


def extract_details_location_id(details_response: Column | str) -> Column:
    """Extract the location ID from a Tripadvisor details response."""
    return _extract_json_field(details_response, "$.location_id")


def tripadvisor_details(response: Column | str) -> Column:
    """Parse the top-level fields of a Tripadvisor details response, leaving numbers as strings."""
    return when(
        is_json_object(response),
        from_json(response, _TRIPADVISOR_DETAILS_SCHEMA, _STRICT_JSON_OPTIONS),
    )


def _extract_json_field(response: Column | str, path: str) -> Column:
    return when(is_json_object(response), get_json_object(response, path))
