"""Parse and normalize street addresses for comparison across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    create_map,
    forall,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from placematch.functions.json_text import parse_json_object, string_value
from placematch.functions.reuse import let
from placematch.functions.text import words

ADDRESS_PARTS = ("house_number", "street", "town")

# OSM tags corresponding to ADDRESS_PARTS.
_ADDRESS_TAGS = ("addr:housenumber", "addr:street", "addr:city")

# Street suffix abbreviations and their expansions.
_STREET_ABBREVIATIONS = {
    "st": "street",
    "ave": "avenue",
    "rd": "road",
    "ln": "lane",
    "sq": "square",
    "wy": "way",
}


def parse_address_text(address: Column) -> Column:
    """Parse the last line, formatted as 'number street, town', into an array of three strings."""

    def extract_parts(fields: Column) -> Column:
        street_tokens = words(get(fields, 0))
        street = array_join(F.slice(street_tokens, 2, size(street_tokens)), " ")
        return array(get(street_tokens, 0), street, get(fields, 1))

    return let(split(substring_index(address, "\n", -1), ",", 3), extract_parts)


def parse_address_tags(tags: Column) -> Column:
    """Extract the three address parts from JSON tags; null if any is missing or not a string."""

    def extract_parts(parsed_tags: Column) -> Column:
        parts = array(*(string_value(parsed_tags[tag]) for tag in _ADDRESS_TAGS))
        return when(forall(parts, isnotnull), parts)

    return let(
        parse_json_object(tags, *(f"`{tag}` variant" for tag in _ADDRESS_TAGS)),
        extract_parts,
    )


def normalize_address(parts: Column) -> Column:
    """Return a lowercase, single-spaced struct of ``ADDRESS_PARTS``.

    Expands abbreviated street suffixes and strips the postcode. Returns null if a part is empty
    or the house number does not start with a digit.
    """

    def standardize(cleaned_parts: Column) -> Column:
        number, street, town = (cleaned_parts[i] for i in range(len(ADDRESS_PARTS)))
        suffix_map = create_map(
            *(lit(word) for pair in _STREET_ABBREVIATIONS.items() for word in pair)
        )
        expanded_suffix = suffix_map[substring_index(street, " ", -1)]
        street = coalesce(
            regexp_replace(street, lit(r"(?<![^ ])[^ ]++\z"), expanded_suffix), street
        )
        town = regexp_replace(town, r"(?:\A| )[0-9]++\z", "")
        fields = (
            part.alias(name)
            for part, name in zip((number, street, town), ADDRESS_PARTS)
        )
        return when(
            number.rlike(r"\A[0-9]") & (street != "") & (town != ""), struct(*fields)
        )

    cleaned_parts = transform(parts, lambda part: array_join(words(lower(part)), " "))
    return let(cleaned_parts, standardize)
