"""Jobs that compute per-place matching features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placematch.embeddings import NameEncoder, SentenceModelEncoder
from placematch.functions.names import heuristic_name_features
from placematch.matching.category_rules import apply_category_rules
from placematch.matching.features import (
    PUBLISHED_NAMES,
    store_features,
    store_source_features,
)
from placematch.matching.places import Snapshots, normalise_other_sources
from placematch.plans.inputs import default_encoder, read_distinct_names
from placematch.session import materialize
from placematch.sources.tables import check_schema, read_table, table_path
from placematch.storage import WorkArea


def fsq_features(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: NameEncoder | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write FSQ rows with their features and name embedding; return them without the embedding."""
    raw_df = read_table(spark, data_dir, "fsq_raw")
    encoder = encoder or default_encoder(spark, data_dir)
    return store_features(area or WorkArea.fresh(spark), "fsq", raw_df, encoder).drop(
        "embedding"
    )


def osm_features(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: NameEncoder | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write OSM rows with their features and name embedding; return them without the embedding.

    The schema is inferred from the Parquet files, so existing ``phone`` and ``website`` columns
    take precedence over the tags.
    """
    raw_df = check_schema(
        spark.read.parquet(table_path(data_dir, "osm_raw")), "osm_raw"
    )
    encoder = encoder or default_encoder(spark, data_dir)
    return store_features(area or WorkArea.fresh(spark), "osm", raw_df, encoder).drop(
        "embedding"
    )


def all_source_features(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Write the places from all sources with a common feature schema, partitioned by source."""
    snapshots = Snapshots.read(spark, data_dir)
    other_places_df = normalise_other_sources(
        read_table(spark, data_dir, "other_places")
    )
    area = area or WorkArea.fresh(spark)
    return store_source_features(
        area, snapshots.fsq_rows, snapshots.osm_rows, other_places_df
    )


def _read_published_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    places_df = Snapshots.read(spark, data_dir).both("place_key", *features)
    return places_df.withColumnsRenamed(PUBLISHED_NAMES)


def category_canon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's canonical category, from the taxonomy shared by both sources."""
    return _read_published_features(spark, data_dir, "category")


def category_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each place using the ranked keywords in ``category_rules``."""
    places_df = materialize(Snapshots.read(spark, data_dir).both("place_key", "label"))
    return apply_category_rules(
        places_df, read_table(spark, data_dir, "category_rules")
    ).drop("label")


def name_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's sorted name trigrams, which are robust to typos and spacing."""
    return _read_published_features(spark, data_dir, "trigrams")


def name_heuristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised variants and length features of each place's name."""
    places_df = Snapshots.read(spark, data_dir).both("place_key", "name")
    return places_df.select("place_key", *heuristic_name_features(col("name")))


def contact_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's phone and website, normalised for comparison across sources."""
    return _read_published_features(spark, data_dir, "phone", "website")


def name_embeddings(
    spark: SparkSession, data_dir: str, *, encoder: NameEncoder | None = None
) -> DataFrame:
    """Encode each distinct name as a unit vector; word encoders also count in-vocabulary tokens."""
    encoder = encoder or default_encoder(spark, data_dir)
    return encoder.encode_distinct(read_distinct_names(spark, data_dir))


def pretrained_name_embeddings(
    spark: SparkSession, data_dir: str, *, model_dir: str, area: WorkArea | None = None
) -> DataFrame:
    """Write an embedding for each distinct name, using the ONNX sentence model in ``model_dir``."""
    names_df = read_distinct_names(spark, data_dir)
    embeddings_df = SentenceModelEncoder(spark, model_dir).encode_distinct(names_df)
    return (area or WorkArea.fresh(spark)).replace_table(
        "name_embeddings", embeddings_df
    )
