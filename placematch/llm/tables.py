"""Reads corpus tables, stored as ``<table>.parquet`` files or directories in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placematch.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given columns of a table, or all columns if none are specified."""
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(*columns) if columns else df
