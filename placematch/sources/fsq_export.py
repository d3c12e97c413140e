"""Read and parse bulk CSV exports of the commercial FSQ feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from placematch.functions.text import decimal_number, empty_to_null
from placematch.sources.csv_records import read_csv_columns
from placematch.sources.tables import column_names

_QUOTED_STRING_PATTERN = (
    r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
)


def _list_pattern(item: str) -> str:
    return rf"\[\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+)?\]"


_LABEL_LIST_PATTERN = rf"(?s)\A\s*+(?:{_list_pattern(_QUOTED_STRING_PATTERN)}|{_list_pattern(_list_pattern(_QUOTED_STRING_PATTERN))})\s*+\z"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the required columns from an export CSV file or a directory of CSV files."""
    return read_csv_columns(spark, path, column_names("fsq_export"))


def flatten_labels(labels: Column) -> Column:
    """Flatten a list literal (or list of lists) to comma-separated text; keep other text as is."""

    def unquote(quoted: Column) -> Column:
        return regexp_replace(quoted, r"""\A.|\\(['"\\])|.\z""", "$1")

    strings = transform(
        regexp_extract_all(labels, lit(f"(?s){_QUOTED_STRING_PATTERN}"), 0), unquote
    )
    return when(labels.rlike(_LABEL_LIST_PATTERN), array_join(strings, ", ")).otherwise(
        labels
    )


def parse_export_places(export: DataFrame) -> DataFrame:
    """Map export columns to the raw place schema, with one output row per input row."""

    def get_field(name: str, default: str | None = None) -> Column:
        return coalesce(empty_to_null(col(name)), lit(default))

    return export.select(
        get_field("fsq_id").alias("id"),
        get_field("name").alias("name"),
        decimal_number(col("latitude")).alias("lat"),
        decimal_number(col("longitude")).alias("lng"),
        get_field("address", "").alias("formatted_address"),
        flatten_labels(get_field("fsq_category_labels", "nan")).alias("categories"),
        get_field("website", "").alias("website"),
        get_field("tel", "").alias("phone"),
    )
