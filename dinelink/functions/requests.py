"""Search text and query string builders for rating API requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    format_string,
    lit,
    regexp_replace,
    replace,
    url_encode,
)

COORDINATE_DECIMALS = 4

# Replacements that convert Spark's form encoding to URL query percent-encoding.
_FORM_TO_PERCENT_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def build_search_text(*parts: Column | str) -> Column:
    """Join the parts with spaces, replacing nulls with the string 'None'."""
    return array_join(array(*parts), " ", "None")


def build_clean_search_text(*parts: Column | str) -> Column:
    """Join the parts with spaces, skipping nulls and empty strings."""
    return array_join(array_remove(array(*parts), ""), " ")


def round_coordinate(degrees: Column) -> Column:
    """Round a coordinate to a precision of about ten metres, with ties rounded away from zero."""
    return F.round(degrees, COORDINATE_DECIMALS)


def percent_encoded(text: Column | str) -> Column:
    """Percent-encode `text` as UTF-8, leaving ASCII letters, digits and `_.-~/` unescaped."""
    encoded = url_encode(text)
    for form_token, replacement in _FORM_TO_PERCENT_ENCODING.items():
        encoded = replace(encoded, lit(form_token), lit(replacement))
    return encoded


def build_location_search_query(name: Column | str, lat: Column, lon: Column) -> Column:
    """Build the query string for a Tripadvisor location search, excluding the API key."""
    template = "searchQuery=%s&latLong=%s%%2C%s&language=fr"
    return format_string(
        template,
        percent_encoded(name),
        _format_coordinate(lat),
        _format_coordinate(lon),
    )


def _format_coordinate(degrees: Column) -> Column:
    """Format the rounded coordinate without an exponent or trailing zeros, keeping at least one decimal place."""
    fixed_point = round_coordinate(degrees).cast(
        f"decimal({COORDINATE_DECIMALS + 3}, {COORDINATE_DECIMALS})"
    )
    return regexp_replace(fixed_point.cast("string"), r"(?<=[0-9])0+$", "")
