"""Feature tables: raw rows enriched with their matching features.

Features that jobs filter and join on are top-level columns. Experimental features share one JSON
column, ``extra_features``, so that they can be added or removed without a schema change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
)

from placematch.embeddings import NameEncoder
from placematch.functions import categories, contacts, names
from placematch.functions.geo import nan_to_null
from placematch.matching.places import deduplicate_places, with_tag_contacts
from placematch.session import spread, union_all
from placematch.storage import WorkArea

# Maps internal feature names to their published column names.
PUBLISHED_NAMES = {
    "trigrams": "name_trigram",
    "category": "category_canon",
    "phone": "phone_norm",
    "website": "website_norm",
}

# Unlike Zstandard's fast levels, gzip matches repeats as short as one float. These are common in
# vectors of counts or quantised weights; other vectors compress to the same size with either codec.
_FEATURE_CODEC = "gzip"


def fsq_feature_rows(fsq_raw: DataFrame) -> DataFrame:
    """Add feature columns to raw FSQ rows. Also supports streaming DataFrames."""
    return _with_contacts(
        _with_category(fsq_raw, "lng", categories.fsq_label(col("categories")))
    )


def osm_feature_rows(osm_raw: DataFrame) -> DataFrame:
    """Add feature columns to raw OSM rows, parsing missing phone and website columns from the tags."""
    categorised = _with_category(osm_raw, "lon", categories.osm_label(col("amenity")))
    return _with_contacts(with_tag_contacts(categorised))


def _with_category(raw: DataFrame, lon_column: str, label: Column) -> DataFrame:
    cleaned = {
        "lat": nan_to_null("lat"),
        lon_column: nan_to_null(lon_column),
        "_label": label,
    }
    return raw.withColumns(cleaned).select(
        *raw.columns,
        names.trigrams(col("name")).alias("name_trigram"),
        categories.canonical_category("_label").alias("category_canon"),
    )


def _with_contacts(df: DataFrame) -> DataFrame:
    extra = to_json(
        struct(*names.heuristic_name_features(col("name"))),
        {"ignoreNullFields": "false"},
    )
    return df.select(
        "*",
        contacts.phone_key(col("phone")).alias("phone_norm"),
        contacts.website_key(col("website")).alias("website_norm"),
        extra.alias("extra_features"),
    )


def store_features(
    area: WorkArea, source: str, raw: DataFrame, encoder: NameEncoder
) -> DataFrame:
    """Overwrite the 'fsq' or 'osm' feature table, including name embeddings."""
    add_features = {"fsq": fsq_feature_rows, "osm": osm_feature_rows}[source]
    # Encode first so that rows stay narrow while they are buffered for the Python worker.
    features = add_features(
        encoder.with_embedding(_sort_partitions_by_name(spread(raw)))
    )
    reordered = features.select(
        *[name for name in features.columns if name != "embedding"], "embedding"
    )
    return area.replace_table(f"{source}_features", reordered, codec=_FEATURE_CODEC)


def _sort_partitions_by_name(raw: DataFrame) -> DataFrame:
    """Sort the rows within each partition by their sorted name tokens.

    Embeddings dominate the size of a feature table, and consecutive duplicates compress to a few
    bytes. No shuffle is needed, so the locations of a large chain stay spread across partitions.
    """
    sort_key = array_join(sort_array(names.words(col("name"))), " ")
    keyed = raw.withColumn("_wording", sort_key)
    return keyed.sortWithinPartitions("_wording", "name").drop("_wording")


def store_source_features(area: WorkArea, *source_dfs: DataFrame) -> DataFrame:
    """Write the features of places in the common schema, partitioned by source.

    Only the partitions of the given sources are overwritten. Returns the places of all stored sources.
    """
    columns = ["place_key", "source", "name", "address", "lat", "lon", "match_name"]
    places = (deduplicate_places(df, *columns, *PUBLISHED_NAMES) for df in source_dfs)
    features = union_all(places).withColumnsRenamed(PUBLISHED_NAMES)
    path = area.path("source_features")
    # The prefix keeps an empty source name from being read back as null.
    writer = features.withColumn("part", concat(lit("source-"), "source")).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "part"
    )
    return (
        area.spark.read.schema(features.schema).parquet(path).select(*features.columns)
    )
