"""Normalise places from any source to a common schema and derive matching features from it.

Each source only defines how its raw columns map to the common schema. The feature expressions are
shared by all sources, so adding a source only requires one normalisation function.

Common schema: place_key, source, name, address, lat and lon (both null unless the point is valid),
label (the cleaned category text), phone_text and website_text, plus the source's own ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, nvl, when

from placematch.functions import categories, contacts, names
from placematch.functions.geo import is_located
from placematch.functions.json_text import parse_json_object, string_value
from placematch.session import spread
from placematch.sources.tables import read_table

FSQ_ID = ["fsq_id"]
OSM_ID = ["osm_type", "osm_id"]
PAIR_ID = [*FSQ_ID, *OSM_ID]

FEATURES: dict[str, Callable[[], Column]] = {
    "category": lambda: categories.canonical_category("label"),
    "phone": lambda: contacts.phone_key(col("phone_text")),
    "website": lambda: contacts.website_key(col("website_text")),
    "match_name": lambda: names.match_name(col("name")),
    "squashed_name": lambda: names.to_alphanumeric(col("name")),
    "is_named": lambda: nvl(length(names.to_alphanumeric(col("name"))), lit(0)) >= 3,
    "trigrams": lambda: names.trigrams(col("name")),
    "trigram_codes": lambda: names.trigram_codes(col("name")),
}

# Features that are larger than the name they come from are derived after the shuffle.
_BULKY_FEATURES = {"trigrams", "trigram_codes"}


def feature(name: str) -> Column:
    """Return the derived feature or common-schema column with the given name."""
    return FEATURES[name]().alias(name) if name in FEATURES else col(name)


def fsq_key(fsq_id: str = "fsq_id") -> Column:
    return expr(f"concat('fsq/', {fsq_id})")


def osm_key(osm_type: str = "osm_type", osm_id: str = "osm_id") -> Column:
    return expr(f"concat('osm/', {osm_type}, '/', string({osm_id}))")


def with_tag_contacts(osm_raw: DataFrame) -> DataFrame:
    """Add ``phone`` and ``website`` from the JSON tags, unless those columns already exist."""
    missing_keys = [key for key in ("phone", "website") if key not in osm_raw.columns]
    # Most tags contain neither key, even in Unicode-escaped form, so skip parsing those.
    prefiltered_tags = expr(
        r"if(tags LIKE ANY ('%phone%', '%website%', r'%\\u00%'), tags, NULL)"
    )
    tags = parse_json_object(
        prefiltered_tags, *[f"{key} variant" for key in missing_keys]
    )
    values = [string_value(col(f"_tags.{key}")).alias(key) for key in missing_keys]
    return osm_raw.withColumn("_tags", tags).select(*osm_raw.columns, *values)


def _point_columns(lat: str, lon: str) -> list[Column]:
    is_valid = is_located(lat, lon)
    return [
        when(is_valid, col(lat)).alias("lat"),
        when(is_valid, col(lon)).alias("lon"),
    ]


def normalise_fsq(fsq_raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw FSQ rows to the common schema, passing through ``extra_columns``."""
    return fsq_raw.select(
        *extra_columns,
        fsq_key("id").alias("place_key"),
        expr("'fsq' AS source"),
        expr("id AS fsq_id"),
        "name",
        expr("formatted_address AS address"),
        *_point_columns("lat", "lng"),
        categories.fsq_label(col("categories")).alias("label"),
        expr("phone AS phone_text"),
        expr("website AS website_text"),
    )


def normalise_osm(osm_raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw OSM rows to the common schema, passing through ``extra_columns``."""
    return with_tag_contacts(osm_raw).select(
        *extra_columns,
        osm_key("type", "id").alias("place_key"),
        expr("'osm' AS source"),
        expr("type AS osm_type"),
        expr("id AS osm_id"),
        "name",
        "address",
        *_point_columns("lat", "lon"),
        categories.osm_label(col("amenity")).alias("label"),
        expr("phone AS phone_text"),
        expr("website AS website_text"),
    )


def normalise_other_sources(other_places: DataFrame) -> DataFrame:
    """Convert records of other sources, which have no categories or contacts, to the common schema."""
    return other_places.select(
        expr("concat('other/', string(record_id)) AS place_key"),
        expr("source_name AS source"),
        "name",
        "address",
        *_point_columns("lat", "lon"),
        *[
            expr(f"string(NULL) AS {name}")
            for name in ("label", "phone_text", "website_text")
        ],
    )


def deduplicate_places(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per place with the given schema columns and features, which must include its id.

    Raw rows with the same id are duplicates from overlapping fetches, so ``distinct`` on just the
    required columns removes them, mostly before the shuffle.
    """
    dedup_columns = dict.fromkeys(
        "name" if name in _BULKY_FEATURES else name for name in columns
    )
    places = df.select(*map(feature, dedup_columns)).distinct()
    return places.select(
        *[feature(name) if name in _BULKY_FEATURES else name for name in columns]
    )


@dataclass(frozen=True)
class Snapshots:
    """The raw FSQ and OSM snapshots, from which each job derives the features it needs."""

    fsq_raw: DataFrame
    osm_raw: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Snapshots:
        return cls(
            read_table(spark, data_dir, "fsq_raw"),
            read_table(spark, data_dir, "osm_raw"),
        )

    @cached_property
    def fsq_rows(self) -> DataFrame:
        """FSQ rows in the common schema, including duplicates."""
        return normalise_fsq(spread(self.fsq_raw))

    @cached_property
    def osm_rows(self) -> DataFrame:
        """OSM rows in the common schema, including duplicates."""
        return normalise_osm(spread(self.osm_raw))

    def fsq(self, *features: str) -> DataFrame:
        """Return one row per FSQ place with ``fsq_id`` and the given features."""
        return deduplicate_places(self.fsq_rows, "fsq_id", *features)

    def osm(self, *features: str) -> DataFrame:
        """Return one row per OSM place with ``osm_type``, ``osm_id`` and the given features."""
        return deduplicate_places(self.osm_rows, "osm_type", "osm_id", *features)

    def both(self, *features: str) -> DataFrame:
        """Return one row per place of either source with only the given features."""
        return (
            self.fsq(*features)
            .select(*features)
            .union(self.osm(*features).select(*features))
        )
