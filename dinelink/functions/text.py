"""Trimming, name normalisation and name comparison."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# French legal forms, which appear in registered business names but not in trading names.
LEGAL_FORMS = ("sarl", "sas", "eurl", "scs", "scop", "scic")

_ASCII_ALPHANUMERICS = frozenset(string.ascii_letters + string.digits)
_BMP_CODE_POINTS = range(0x10000)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's default `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


@cache
def _build_folding_table() -> tuple[str, str]:
    """Map each character whose canonical decomposition contains an ASCII letter to that letter in lowercase.

    No decomposition contains more than one, so this translation table can replace NFD normalisation,
    for which Spark has no built-in function.
    """
    char_map = {
        character: component.lower()
        for character in map(chr, _BMP_CODE_POINTS)
        for component in unicodedata.normalize("NFD", character)
        if component in _ASCII_ALPHANUMERICS and component.lower() != character
    }
    return "".join(char_map), "".join(char_map.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase Latin letters and strip accents from their precomposed forms."""
    return translate(text, *_build_folding_table())


def clean_name(name: Column | str) -> Column:
    """Normalise a name for matching: fold case and accents, keep ASCII alphanumerics, and remove legal forms.

    Separators are stripped before legal forms, so 'S.A.R.L.' is removed, but so is the 'sas' in 'Sassafras'.
    Names in non-Latin scripts become empty strings.
    """
    alphanumeric_name = regexp_replace(fold_case_and_accents(name), "[^a-z0-9]+", "")
    return regexp_replace(alphanumeric_name, "|".join(LEGAL_FORMS), "")


def edit_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein distance, or null if either input is null."""
    return levenshtein(left, right).cast("long")


def within_edit_distance(
    left: Column | str, right: Column | str, max_edits: int
) -> Column:
    """Check whether the Levenshtein distance is at most `max_edits`, stopping early above that threshold."""
    return levenshtein(left, right, max_edits) >= 0


def numbers_differ(left: Column | str, right: Column | str) -> Column:
    """Check whether both names contain digits and those digits differ, e.g. numbered market stalls. Never null."""
    left_digits, right_digits = (
        null_if_empty(regexp_replace(name, "[^0-9]+", "")) for name in (left, right)
    )
    return (left_digits != right_digits).eqNullSafe(True)


def trigrams(text: Column | str) -> Column:
    """Return the distinct 3-character substrings of `text`."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))


def full_address(
    street: Column | str, postcode: Column | str, town: Column | str
) -> Column:
    """Format an address as 'street - postcode town', or return null if any part is null."""
    return concat(street, lit(" - "), postcode, lit(" "), town)
