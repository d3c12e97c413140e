"""Schemas and readers for input tables, stored as ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placematch.errors import BadInputError

SCHEMAS = {
    "fsq_raw": (
        "id string, name string, lat double, lng double, formatted_address string,"
        " categories string, website string, phone string"
    ),
    "osm_raw": (
        "id bigint, type string, lat double, lon double, name string, amenity string,"
        " address string, tags string"
    ),
    "fsq_pages": (
        "page_id bigint, run_id bigint, page_no int, fetched_at timestamp_ntz, http_status int,"
        " body string"
    ),
    "osm_responses": (
        "response_id bigint, run_id bigint, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "fsq_export": (
        "fsq_id string, name string, latitude string, longitude string, address string,"
        " fsq_category_labels string, website string, tel string"
    ),
    "other_places": (
        "record_id bigint, source_name string, name string, lat double, lon double, address string"
    ),
    "match_labels": (
        "label_id bigint, fsq_id string, osm_type string, osm_id bigint, is_match boolean,"
        " labeled_at timestamp_ntz"
    ),
    "area_requests": (
        "request_id bigint, requested_at timestamp_ntz, bbox string, search_term string,"
        " distance_threshold double"
    ),
    "lookup_requests": "lookup_id bigint, requested_at timestamp_ntz, poi_id string",
    "token_vectors": "token string, vec array<float>",
    "category_rules": "rule_rank bigint, keyword string, category string",
}


def column_names(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(",")]


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate that ``df`` has every column of ``table`` with its declared type, and return it."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise BadInputError(f"{table}: {'; '.join(mismatches)}")
    return df
