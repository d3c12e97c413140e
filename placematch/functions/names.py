"""Normalization and similarity metrics for place names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    crc32,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    trim,
    when,
)

from placematch.functions.reuse import let
from placematch.functions.text import empty_to_null, word_count

# Legal entity abbreviations that appear at the end of business names.
LEGAL_SUFFIXES = (
    "inc llc ltd corp co pllc plc gmbh ag sa sarl bv oy ab nv spa sas kft sro as aps oyj pty pte"
).split()

WORD_CHARACTERS = r"\p{L}\p{Nd}"


def to_alphanumeric(name: Column) -> Column:
    """Lowercase the name and keep only a-z and 0-9."""
    return regexp_replace(lower(name), "[^a-z0-9]+", "")


def strip_punctuation(name: Column) -> Column:
    """Lowercase the name and keep only a-z, 0-9 and ASCII spaces."""
    return regexp_replace(lower(name), "[^a-z0-9 ]+", "")


def match_name(name: Column) -> Column:
    """Normalize the name and strip one trailing legal suffix; null for a null or empty name."""
    normalized = trim(
        regexp_replace(strip_punctuation(empty_to_null(name)), " {2,}", " ")
    )
    return regexp_replace(normalized, f"(?:^| )(?:{'|'.join(LEGAL_SUFFIXES)})$", "")


def words(name: Column) -> Column:
    """Split the name into lowercase tokens of Unicode letters and digits; empty for a null name."""
    lowercased = lower(coalesce(name, lit("")))
    return regexp_extract_all(lowercased, lit(f"[{WORD_CHARACTERS}]+"), 0)


def heuristic_name_features(name: Column) -> list[Column]:
    """Return four normalized forms of the name, its token count and length as aliased columns."""
    non_empty_name = empty_to_null(name)
    return [
        lower(non_empty_name).alias("name_lower"),
        strip_punctuation(non_empty_name).alias("name_no_punct"),
        to_alphanumeric(non_empty_name).alias("name_no_punct_space"),
        match_name(name).alias("name_no_legal_suffix"),
        word_count(name).alias("name_token_count"),
        coalesce(length(name), lit(0)).alias("name_length"),
    ]


def _distinct_trigrams(name: Column, convert: Callable[[Column], Column]) -> Column:
    def extract_trigrams(text: Column) -> Column:
        starts = when(length(text) >= 3, sequence(lit(1), length(text) - 2))
        starts = starts.otherwise(array().cast("array<int>"))
        return transform(starts, lambda start: convert(substring(text, start, 3)))

    # The normalized name is ASCII, so slice it as binary to avoid scanning for character offsets.
    return array_distinct(let(to_alphanumeric(name).cast("binary"), extract_trigrams))


def trigrams(name: Column) -> Column:
    """Return the sorted, distinct character trigrams of the alphanumeric name; never null."""
    return sort_array(_distinct_trigrams(name, lambda trigram: trigram.cast("string")))


def trigram_codes(name: Column) -> Column:
    """Encode the set of ``trigrams`` as integers, which are cheaper to shuffle and compare.

    CRC-32 has no collisions on three-byte inputs, so the encoding is lossless.
    """
    return _distinct_trigrams(
        name, lambda trigram: (crc32(trigram) - 2**31).cast("int")
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets; 0 if either is empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )


def edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 - Levenshtein distance / max length; 0 if either string is null or empty."""
    max_length = greatest(length(left), length(right))
    both_non_empty = (left != "") & (right != "")
    return when(both_non_empty, 1 - levenshtein(left, right) / max_length).otherwise(
        0.0
    )
