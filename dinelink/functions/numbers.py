"""Numeric string parsing that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, regexp_extract, when

from dinelink.functions.text import trimmed

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def long_or_null(text: Column | str) -> Column:
    """Parse trimmed `text` as a 64-bit integer. Return null on overflow or invalid input such as '12.0' or 'way/12'."""
    return regexp_extract(trimmed(text), _INTEGER_PATTERN, 0).try_cast("long")


def double_or_null(text: Column | str) -> Column:
    """Parse trimmed `text` as a finite double. Return null for '3,5', and for '4d' or 'NaN', which a cast accepts."""
    number = regexp_extract(trimmed(text), _DECIMAL_PATTERN, 0).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_number_strict(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`. Null or empty input yields null; any other unparseable value fails the job."""
    parse_error = raise_error(concat(lit(f"not a valid {data_type}: "), text))
    return when(
        text.try_cast(data_type).isNull() & (text != ""), parse_error
    ).otherwise(text.try_cast(data_type))
