"""Shared helpers for loading job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placematch.embeddings import NameEncoder, word_vector_encoder
from placematch.matching.labels import labeled_pairs
from placematch.matching.merging import FIELDS, merge_places
from placematch.matching.places import Snapshots
from placematch.session import repartition_for_compute
from placematch.sources.tables import read_table


def default_encoder(spark: SparkSession, data_dir: str) -> NameEncoder:
    """Build a name encoder from the data directory's ``token_vectors`` table."""
    return word_vector_encoder(read_table(spark, data_dir, "token_vectors"))


def read_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names from both sources, repartitioned, with nulls as empty strings."""
    fsq_df, osm_df = (
        read_table(spark, data_dir, table).select("name")
        for table in ("fsq_raw", "osm_raw")
    )
    return repartition_for_compute(fsq_df.union(osm_df).fillna("").distinct(), "name")


def read_labeled_pairs(spark: SparkSession, data_dir: str, *features: str) -> DataFrame:
    """Return the labeled pairs with their final labels, scores and the features of both places."""
    labels_df = read_table(spark, data_dir, "match_labels")
    return labeled_pairs(labels_df, Snapshots.read(spark, data_dir), *features)


def read_merged(
    spark: SparkSession, data_dir: str, merged_df: DataFrame | None, *fields: str
) -> DataFrame:
    """Return the merged places with the given fields, rerunning matching if none are passed in."""
    if merged_df is None:
        return merge_places(Snapshots.read(spark, data_dir), fields=fields)
    return merged_df.drop(*(name for name in FIELDS if name not in fields))
