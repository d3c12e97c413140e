"""Strict parsing of JSON string columns.

``from_json`` is permissive: it returns partial results for truncated documents, ignores anything
after the first value and coerces numbers to strings. These expressions accept only one complete
object and preserve JSON types by parsing leaf values as variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    to_json,
    try_element_at,
    when,
    zip_with,
)

from placematch.functions.reuse import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_text"


def _parse_complete_json(text: Column, element_type: str) -> Column:
    # Wrap the text in an array, followed by a sentinel. The parser reaches the sentinel as the
    # second element only if the text is exactly one JSON value.
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))

    def unwrap_if_complete(elements: Column) -> Column:
        is_complete = (size(elements) == 2) & get(elements, 1)[
            _END_SENTINEL
        ].isNotNull()
        return when(is_complete, get(elements, 0))

    return let(
        from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS),
        unwrap_if_complete,
    )


def parse_json_object(text: Column, *fields: str) -> Column:
    """Parse the text into a struct of ``fields``; null unless it is one complete JSON object."""
    return _parse_complete_json(
        text, f"struct<{', '.join([*fields, f'{_END_SENTINEL} boolean'])}>"
    )


def extract_json_entries(text: Column, key: str, entries: Column) -> Column:
    """Return the JSON text of each entry of array ``key``, given its ``entries`` parsed as strings.

    Parsing as strings strips the quotes, so a string containing JSON looks like an object. This
    can only happen with escaped quotes, so texts that have them are parsed again with a space
    inserted after every quote, which marks the string entries.
    """
    marked = parse_json_object(
        replace(text, lit('"'), lit('" ')), f"` {key}` array<string>"
    )

    def quote_if_string(entry: Column, marked_entry: Column) -> Column:
        quoted = regexp_replace(to_json(array(entry)), r"\A\[|\]\z", "")
        return when(marked_entry.startswith(" "), quoted).otherwise(entry)

    is_ambiguous = text.rlike(r'\\(?:"|u0022)(?:\s|\\[nrt])*(?::|\\u00)')
    requoted = zip_with(entries, marked[f" {key}"], quote_if_string)
    return when(is_ambiguous, requoted).otherwise(entries)


def parse_json_entry(entry: Column, schema: str) -> Column:
    """Parse an entry from ``extract_json_entries``; all fields are null unless it is an object."""
    return from_json(entry, schema, _STRICT_JSON_OPTIONS)


def parse_json_map(text: Column) -> Column:
    """Parse the text into a map of variants; null unless it is one complete JSON object."""
    return _parse_complete_json(text, "map<string, variant>")


def get_last_value(json_map: Column, key: str) -> Column:
    """Return the last value of ``key`` in a parsed map, since JSON allows duplicate keys."""
    matches = F.filter(map_entries(json_map), lambda entry: entry["key"] == key)
    return try_element_at(matches, lit(-1))["value"]


def deduplicate_entries(json_map: Column) -> Column:
    """Return the (key, value) structs of a parsed map, keeping the last entry for each key."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def string_value(variant: Column) -> Column:
    """Cast the variant to a string if it is a JSON string, else return null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def variant_to_double(variant: Column) -> Column:
    """Cast the variant to a double if it is a JSON number, else return null."""
    would_be_coerced = schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return when(~would_be_coerced, variant.try_cast("double"))


def variant_to_bigint(variant: Column) -> Column:
    """Cast the variant to a bigint if it is a JSON integer within range, else return null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
