"""Text cleansing for hand-typed address fields.

All patterns use explicit ASCII classes so results do not depend on the
regex engine's Unicode settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions._col import ColumnOrName, as_col

# First run of ASCII digits, with everything before it.
_LEADING_NUMBER = r"^[^0-9]*([0-9]+)"
# The same prefix plus spaces, tabs, dots and commas that follow the number.
_LEADING_NUMBER_AND_SEPARATORS = r"^[^0-9]*[0-9]+[ \t.,]*"
# Characters allowed in a place name; any other becomes a space.
_NOT_PLACE_CHAR = r"[^a-zA-Z \-]"


def collapse_spaces(c: ColumnOrName) -> Column:
    """Runs of white space become one space, then leading/trailing spaces go."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def title_case(c: ColumnOrName) -> Column:
    """First character and every character after a space upper-cased, rest lower."""
    return F.initcap(as_col(c))


def normalize_title(c: ColumnOrName) -> Column:
    """Collapse white space, trim and title-case (streets, cities, states)."""
    return title_case(collapse_spaces(c))


def normalize_upper(c: ColumnOrName) -> Column:
    """Collapse white space, trim and upper-case (countries)."""
    return F.upper(collapse_spaces(c))


def match_key(c: ColumnOrName) -> Column:
    """Join key for place names: lower-cased with everything but a-z deleted."""
    return F.regexp_replace(F.lower(as_col(c)), r"[^a-z]", "")


def house_number(line: ColumnOrName) -> Column:
    """First run of digits in an address line as a bigint.

    NULL when the line is NULL, has no digit, or the number overflows bigint.
    """
    digits = F.regexp_extract(as_col(line), _LEADING_NUMBER, 1)
    return digits.try_cast("bigint")


def street_name(line: ColumnOrName) -> Column:
    """Address line without its leading number and the separators after it.

    A line without digits is kept whole. Text before the first number is
    dropped too, so 'PO Box 77' leaves an empty street and '5th Avenue'
    leaves 'Th Avenue'. The result is white-space collapsed and title-cased.
    """
    rest = F.regexp_replace(as_col(line), _LEADING_NUMBER_AND_SEPARATORS, "")
    return normalize_title(rest)


def scrub_place_name(c: ColumnOrName) -> Column:
    """Each character other than an ASCII letter, space or hyphen becomes a
    space; the result is then collapsed, trimmed and title-cased."""
    return normalize_title(F.regexp_replace(as_col(c), _NOT_PLACE_CHAR, " "))
