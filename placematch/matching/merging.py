"""Merge the places of both sources into one table, keeping the preferred value of each field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, coalesce, count_if, explode, lit

from placematch.errors import IntegrityError
from placematch.functions.scores import DEFAULT_THRESHOLD_M
from placematch.matching.pairs import NearbyPlaces, mutual_best_pairs
from placematch.matching.places import (
    FSQ_ID,
    OSM_ID,
    PAIR_ID,
    Snapshots,
    fsq_key,
    osm_key,
)

FIELDS = ("name", "address", "category", "phone", "website")


def matches_with_features(snapshots: Snapshots, *features: str) -> DataFrame:
    """Return the mutual best pairs with their ``confidence`` and the features of both places."""
    nearby = NearbyPlaces(snapshots, store=features)
    fsq, osm = nearby.sides(*features)
    matches = mutual_best_pairs(nearby.contenders()).selectExpr(
        *PAIR_ID, "score AS confidence"
    )
    return matches.join(fsq, FSQ_ID).join(osm, OSM_ID)


def merge_places(
    snapshots: Snapshots,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return one row per mutual best pair and per unmatched place, keyed by ``poi_key``.

    FSQ values take precedence unless missing. ``provenance`` is the source of the coordinates and
    ``confidence`` is the pair's score. Requesting fewer ``fields`` avoids reading the others.
    """
    nearby = NearbyPlaces(snapshots, threshold_m, store=fields)
    return merge_matches(nearby, mutual_best_pairs(nearby.contenders()), fields)


def merge_matches(
    nearby: NearbyPlaces, matches: DataFrame, fields: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Merge like ``merge_places`` using the given one-to-one ``matches``, keeping their ``extra_columns``."""
    fsq, osm = nearby.sides(*fields)
    match_keys = matches.select(
        *OSM_ID, fsq_key().alias("poi_key"), "score", *extra_columns
    )
    # Unmatched OSM places use their own key, since null join keys would skew them into one task.
    osm = osm.join(match_keys, OSM_ID, "left").withColumn(
        "poi_key", coalesce("poi_key", osm_key())
    )
    return (
        fsq.withColumn("poi_key", fsq_key())
        .join(osm, "poi_key", "full")
        .selectExpr(
            "poi_key",
            *PAIR_ID,
            *[
                f"nvl(nullif(fsq_{name}, ''), nullif(osm_{name}, '')) AS {name}"
                for name in fields
            ],
            "nvl(fsq_lat, osm_lat) AS lat",
            "nvl(fsq_lon, osm_lon) AS lon",
            "nvl2(fsq_lat, 'fsq', nvl2(osm_lat, 'osm', NULL)) AS provenance",
            "score AS confidence",
            *extra_columns,
        )
    )


def validate_each_place_once(merged: DataFrame, snapshots: Snapshots) -> None:
    """Raise ``IntegrityError`` unless the merged table contains every source place exactly once."""
    actual = merged.select(
        explode(array(fsq_key(), osm_key())).alias("place_key"), lit(True)
    )
    expected = snapshots.fsq_raw.select(fsq_key("id"), lit(False)).union(
        snapshots.osm_raw.select(osm_key("type", "id"), lit(False))
    )
    violations = (
        actual.union(expected)
        .toDF("place_key", "is_merged")
        .filter("place_key IS NOT NULL")
        .groupBy("place_key")
        .agg(
            count_if("is_merged").alias("times"),
            bool_and("is_merged").alias("is_unknown"),
        )
        .filter("times != 1 OR is_unknown")
        .take(5)
    )
    if violations:
        raise IntegrityError(
            f"places are not merged exactly once, for example: {violations}"
        )
