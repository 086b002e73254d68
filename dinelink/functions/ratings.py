"""Regex-based rating extraction for the mart, using the first match anywhere in the raw API response.

The JSON is not parsed, so a rating and its count may come from different places in the same response.
See `dinelink.functions.answers` for schema-based parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, regexp_substr

from dinelink.functions.numbers import parse_number_strict

# Patterns for each field in the raw response. Tripadvisor encodes numbers as strings.
GOOGLE_RATING_PATTERN = r'"rating":\s*([0-9.]+)'
GOOGLE_RATING_COUNT_PATTERN = r'"userRatingCount":\s*([0-9.]+)'
GOOGLE_DISPLAY_NAME_PATTERN = r'displayName":\s*\{"text": "((?s:.*?))",'
TRIPADVISOR_RATING_PATTERN = r'"rating":\s*"([0-9.]+)'
TRIPADVISOR_REVIEW_COUNT_PATTERN = r'"num_reviews":\s*"([0-9.]+)'


def google_rating(response: Column | str) -> Column:
    return _extract_first_number(response, GOOGLE_RATING_PATTERN, "double")


def google_rating_count(response: Column | str) -> Column:
    return _extract_first_number(response, GOOGLE_RATING_COUNT_PATTERN, "bigint")


def google_display_name(response: Column | str) -> Column:
    """Extract the first display name without JSON decoding, then backslash-escape its backslashes and double quotes."""
    name = regexp_extract(
        regexp_substr(response, lit(GOOGLE_DISPLAY_NAME_PATTERN)),
        GOOGLE_DISPLAY_NAME_PATTERN,
        1,
    )
    return regexp_replace(name, r'[\\"]', r"\\$0")


def tripadvisor_rating(response: Column | str) -> Column:
    return _extract_first_number(response, TRIPADVISOR_RATING_PATTERN, "double")


def tripadvisor_review_count(response: Column | str) -> Column:
    return _extract_first_number(response, TRIPADVISOR_REVIEW_COUNT_PATTERN, "bigint")


def _extract_first_number(
    response: Column | str, pattern: str, data_type: str
) -> Column:
    return parse_number_strict(regexp_extract(response, pattern, 1), data_type)
