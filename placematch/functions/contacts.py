"""Normalize phone numbers and websites for comparison across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
)

from placematch.functions.text import clean, empty_to_null


def phone_key(phone: Column) -> Column:
    """Extract the Unicode decimal digits of a phone number; null if there are none."""
    return empty_to_null(regexp_replace(phone, r"\P{Nd}+", ""))


def website_key(website: Column) -> Column:
    """Clean a URL and strip its scheme, 'www.' and trailing slashes; null if the result is empty."""
    url = regexp_replace(clean(website), r"\A(?:https?://)?(?:www\.)?", "")
    return empty_to_null(rtrim(url, lit("/")))


def is_plausible_phone(key: Column) -> Column:
    """Check that a ``phone_key`` has at least 7 digits, 3 of them distinct, to skip placeholders."""
    return (length(key) >= 7) & (size(array_distinct(split(key, ""))) >= 3)


def is_plausible_website(key: Column) -> Column:
    """Check that a ``website_key`` starts with a hostname, to skip values like 'none' or 'n/a'."""
    return key.rlike(r"\A[^ /]+\.\p{L}{2,}(?:[/:?#]|\z)")
