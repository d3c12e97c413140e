"""Whitespace handling, blank checks and number parsing for user-entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_NON_SPACE = r"\P{IsWhite_Space}"

DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"


def clean(text: Column) -> Column:
    """Lowercase the text and trim Unicode whitespace, which the default ``trim`` would leave."""
    return trim(lower(text), lit(_WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; never null."""
    return coalesce(text.rlike(_NON_SPACE), lit(False))


def words(text: Column) -> Column:
    """Split the text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(f"{_NON_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words; 0 for null."""
    return coalesce(regexp_count(text, lit(f"{_NON_SPACE}+")), lit(0))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def decimal_number(text: Column) -> Column:
    """Parse the text as a double; null for values like 'NaN' or '1d', which a cast would accept."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse the text as a 64-bit integer; null if it is not an integer or overflows."""
    return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))
