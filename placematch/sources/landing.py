"""Readers for landing directories, where fetchers write raw responses as JSON Lines.

Each line is one HTTP response with its metadata. The response text is stored verbatim in ``body``,
so a truncated or HTML body does not affect other records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from placematch.functions.json_text import extract_json_entries, parse_json_object
from placematch.functions.reuse import settled
from placematch.sources.tables import SCHEMAS

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "maxStringLen": str(2**31 - 1),
}


def read_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read all records in a landing directory using the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).options(**JSON_OPTIONS).json(landing_dir)


def stream_landed(
    spark: SparkSession, landing_dir: str, table: str, max_batch_bytes: int = 16 << 30
) -> DataFrame:
    """Read a landing directory as a stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.options(**JSON_OPTIONS).json(landing_dir)


def parse_bodies(responses: DataFrame, entries_field: str, *fields: str) -> DataFrame:
    """Replace ``body`` with a parsed ``document`` and a ``problem``, exactly one of which is null.

    The document contains ``fields`` and the ``entries_field`` array, whose elements remain JSON
    strings so that a malformed entry does not affect the others. ``problem`` is 'failed' if the
    HTTP status is not 200, and 'unreadable' if the body is not a single complete JSON object.
    """
    is_success = col("http_status").eqNullSafe(200)
    body, document = col("body"), col("document")
    parsed = parse_json_object(
        when(is_success, body), f"{entries_field} array<string>", *fields
    )
    with_entries = document.withField(
        entries_field,
        extract_json_entries(body, entries_field, document[entries_field]),
    )
    parsed_df = settled(responses.withColumn("document", parsed), "document")
    parsed_df = settled(
        parsed_df.withColumn("document", with_entries).drop("body"), "document"
    )
    problem = when(~is_success, "failed").when(document.isNull(), "unreadable")
    return parsed_df.withColumn("problem", problem)
