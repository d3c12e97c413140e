"""Parse OpenStreetMap (OSM) responses: lists of nodes, ways and relations with free-form tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    map_contains_key,
    nullif,
    posexplode,
    to_json,
)

from placematch.functions.json_text import (
    variant_to_bigint,
    parse_json_entry,
    get_last_value,
    variant_to_double,
    string_value,
)
from placematch.functions.reuse import settled
from placematch.operators.ranking import first_per_group
from placematch.sources.landing import parse_bodies

CLOSED_TAG = "disused:amenity"

_ELEMENT_SCHEMA = """
    id variant, type variant, lat variant, lon variant,
    center struct<lat variant, lon variant>,
    tags map<string, variant>
"""
_HAS_ID_AND_TYPE = "id IS NOT NULL AND type IS NOT NULL"

# Sort columns for records of the same element; greater values are more recent.
RECENCY = ["fetched_at", "response_id", "entry_no"]


def parse_responses(landed_df: DataFrame) -> DataFrame:
    """Parse landed responses into ``document``, recording any failure in ``problem``."""
    return parse_bodies(landed_df, "elements")


def _explode_elements(responses: DataFrame) -> DataFrame:
    metadata_cols = ["run_id", "fetched_at", "response_id", "http_status"]
    entries = responses.select(
        *metadata_cols, posexplode("document.elements").alias("entry_no", "text")
    )
    entries = entries.withColumn(
        "element", parse_json_entry(col("text"), _ELEMENT_SCHEMA)
    )
    return settled(entries, "element").withColumns(
        {
            "id": variant_to_bigint(col("element.id")),
            "type": string_value(col("element.type")),
        }
    )


def _extract_coordinate(axis: str) -> Column:
    # Ways and relations have only a centre; some also carry a 0.0 placeholder at the top level.
    top_level = nullif(variant_to_double(col(f"element.{axis}")), lit(0.0))
    return coalesce(top_level, variant_to_double(col(f"element.center.{axis}"))).alias(
        axis
    )


def extract_response_places(responses: DataFrame) -> DataFrame:
    """Return one row per element that has an id and a type.

    Each row holds the response metadata, the raw place columns and a ``closed`` flag.
    """
    tags = col("element.tags")
    elements = _explode_elements(responses).filter(_HAS_ID_AND_TYPE)
    places = elements.select(
        *["run_id", "fetched_at", "response_id", "entry_no", "id", "type"],
        _extract_coordinate("lat"),
        _extract_coordinate("lon"),
        string_value(get_last_value(tags, "name")).alias("name"),
        string_value(get_last_value(tags, "amenity")).alias("amenity"),
        string_value(get_last_value(tags, "addr:full")).alias("address"),
        coalesce(to_json(tags), lit("{}")).alias("tags"),
        coalesce(map_contains_key(tags, CLOSED_TAG), lit(False)).alias("closed"),
    )
    return settled(places, "lat", "lon")


def rejected_entries(responses: DataFrame) -> DataFrame:
    """Return invalid responses, plus elements missing an id or type with their raw ``text``."""
    common_cols = ["response_id", "fetched_at", "http_status"]
    invalid_df = responses.filter("problem IS NOT NULL").select(*common_cols, "problem")
    missing_key_df = _explode_elements(responses).filter(f"NOT ({_HAS_ID_AND_TYPE})")
    missing_key_df = missing_key_df.selectExpr(
        *common_cols, "'unidentified' AS problem", "entry_no", "text"
    )
    return invalid_df.unionByName(missing_key_df, allowMissingColumns=True)


def flatten_responses(landed_df: DataFrame) -> DataFrame:
    """Parse landed responses and extract their places. Also supports streaming DataFrames."""
    return extract_response_places(parse_responses(landed_df))


def latest_places(places: DataFrame) -> DataFrame:
    """Return the latest flattened record for each element."""
    return first_per_group(places, ["type", "id"], [desc(name) for name in RECENCY])
