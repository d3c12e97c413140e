"""Incrementally refresh stored pairs and merged places without a full rematch.

A fetch covers a small fraction of all places and only affects matches within a few distance
thresholds of them. The large tables are scanned for that neighbourhood without a shuffle, and only
the neighbourhood is rematched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import (
    DEFAULT_THRESHOLD_M,
    SCORE_COLUMNS,
    SCORE_FEATURES,
)
from placematch.matching.merging import merge_places
from placematch.matching.pairs import NearbyPlaces, with_scores
from placematch.matching.places import PAIR_ID, Snapshots, fsq_key, osm_key
from placematch.operators.sieve import BloomFilter
from placematch.operators.skew import broadcast_if_small
from placematch.operators.spatial_join import RadiusJoin
from placematch.session import run_in_parallel, materialize, materialize_all
from placematch.sources import fsq_pages, osm_responses
from placematch.sources.tables import column_names
from placematch.storage import DELETED, KeyedTable, WorkArea

SCORE_TOLERANCE = 1e-6

# Small grid cells bound the neighbourhood tightly, so few places are rematched unnecessarily.
_CUBE_SIDE_IN_RADII = 3


def _extract_points(snapshots: Snapshots, prefix: str) -> DataFrame:
    """Return the ``place_key`` and prefixed coordinates of every raw row."""
    fsq = snapshots.fsq_raw.select(fsq_key("id"), "lat", "lng")
    osm = snapshots.osm_raw.select(osm_key("type", "id"), "lat", "lon")
    return fsq.union(osm).toDF("place_key", f"{prefix}_lat", f"{prefix}_lon")


@dataclass(frozen=True)
class Fetches:
    """Place records parsed from landed FSQ pages and OSM responses.

    ``places`` holds the latest row of each open place, ``keys`` the key of every place, including
    closed ones, and ``sightings`` all rows before deduplication.
    """

    places: Snapshots
    keys: DataFrame
    sightings: Snapshots

    @classmethod
    def of(cls, landed_pages: DataFrame, landed_responses: DataFrame) -> Fetches:
        all_fsq, all_osm = materialize_all(
            fsq_pages.flatten_pages(landed_pages),
            osm_responses.flatten_responses(landed_responses),
        )
        fsq, osm = materialize_all(
            fsq_pages.get_latest_places(all_fsq), osm_responses.latest_places(all_osm)
        )
        keys = broadcast_if_small(
            _extract_points(Snapshots(fsq, osm), "new").select("place_key")
        )
        open_osm = osm.filter("NOT closed").select(*column_names("osm_raw"))
        places = Snapshots(fsq.select(*column_names("fsq_raw")), open_osm)
        return cls(places, keys, Snapshots(all_fsq, all_osm))

    @cached_property
    def sieve(self) -> BloomFilter:
        """Bloom filter over the ``place_key`` values of the fetched places."""
        return BloomFilter(self.keys)

    def with_neighbours(
        self, old_snapshots: Snapshots, centres: DataFrame, radius_m: float
    ) -> Snapshots:
        """Return the fetched places plus a superset of the other existing places near a centre."""
        join = RadiusJoin(
            threshold_to_km(radius_m),
            "centre",
            "old",
            side_in_radii=_CUBE_SIDE_IN_RADII,
        )
        cell_filter = BloomFilter(
            materialize(join.visits(centres).select(*join.keys).distinct())
        )

        def add_neighbours(
            raw: DataFrame, fetched: DataFrame, lon_col: str, key: Column
        ) -> DataFrame:
            with_coords = raw.withColumns({"old_lat": raw.lat, "old_lon": raw[lon_col]})
            candidates, _ = cell_filter.split(join.homes(with_coords))
            neighbours = self.sieve.others(
                candidates.select(*fetched.columns, key.alias("place_key"))
            )
            return fetched.union(neighbours.select(*fetched.columns))

        fsq = add_neighbours(
            old_snapshots.fsq_raw, self.places.fsq_raw, "lng", fsq_key("id")
        )
        osm = add_neighbours(
            old_snapshots.osm_raw, self.places.osm_raw, "lon", osm_key("type", "id")
        )
        return Snapshots(*materialize_all(fsq, osm))

    def involved_in(self, pairs: DataFrame) -> DataFrame:
        """Filter to the pairs with a fetched place on either side."""
        flagged = pairs.withColumns({"_fsq": fsq_key(), "_osm": osm_key()})
        for key_col in ("_fsq", "_osm"):
            flagged = self.sieve.marked(flagged, f"{key_col}_likely", key_col)
        flagged = flagged.filter("_fsq_likely OR _osm_likely")
        for key_col in ("_fsq", "_osm"):
            fetched_keys = self.keys.selectExpr(
                f"place_key AS {key_col}", f"true AS {key_col}_fetched"
            )
            flagged = flagged.join(fetched_keys, key_col, "left")
        return flagged.filter("_fsq_fetched OR _osm_fetched").select(*pairs.columns)


def pair_scores(
    snapshots: Snapshots, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Score all nearby pairs in the snapshots, using the schema of the stored pair table."""
    return (
        NearbyPlaces(snapshots, threshold_m).scored().select(*PAIR_ID, *SCORE_COLUMNS)
    )


def rescore(
    table: KeyedTable,
    old_snapshots: Snapshots,
    fetches: Fetches,
    threshold_m: float = DEFAULT_THRESHOLD_M,
) -> DataFrame:
    """Rescore pairs involving fetched places, merge them into ``table`` and return the changes.

    Pairs in which neither place was fetched are not scored or rewritten.
    """
    neighbourhood = fetches.with_neighbours(
        old_snapshots, _extract_points(fetches.places, "centre"), threshold_m
    )
    nearby = NearbyPlaces(neighbourhood, threshold_m)
    new_pairs = with_scores(
        fetches.involved_in(nearby.pairs(*SCORE_FEATURES)), nearby.threshold_km
    )
    score_struct = struct(*SCORE_COLUMNS)
    old_pairs = fetches.involved_in(table.read()).select(
        *PAIR_ID, score_struct.alias("old")
    )
    joined = new_pairs.select(*PAIR_ID, *SCORE_COLUMNS).join(old_pairs, PAIR_ID, "full")
    changes = materialize(joined.filter(~score_struct.eqNullSafe(col("old"))))
    table.merge(changes.withColumn(DELETED, isnull("score")))
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("score"), "removed")
        .when(F.abs(col("score") - col("old.score")) > SCORE_TOLERANCE, "rescored")
    )
    score_cols = col("old.score").alias("old_score"), col("score").alias("new_score")
    report = changes.select(*PAIR_ID, change_kind.alias("change_kind"), *score_cols)
    return report.filter("change_kind IS NOT NULL")


def diff_merged_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the merged table."""
    value_cols = [
        name for name in new_df.columns if name not in ("poi_key", "confidence")
    ]
    old_df, new_df = (
        df.select(
            "poi_key",
            struct(*value_cols).alias(version),
            expr(f"confidence {version}_score"),
        )
        for version, df in (("old", old_df), ("new", new_df))
    )
    same_score = (
        f"nvl(abs(new_score - old_score) <= {SCORE_TOLERANCE}, new_score <=> old_score)"
    )
    return (
        old_df.join(new_df, "poi_key", "full")
        .filter(f"NOT (old <=> new AND {same_score})")
        .selectExpr(
            "poi_key",
            "nvl2(old, nvl2(new, 'update', 'delete'), 'insert') AS change_kind",
            "nvl(new, old) AS place",
            "nvl2(new, new_score, old_score) AS confidence",
        )
        .select("poi_key", "change_kind", "place.*", "confidence")
    )


def refresh_merged(
    area: WorkArea,
    table: KeyedTable,
    old_snapshots: Snapshots,
    fetches: Fetches,
    threshold_m: float = DEFAULT_THRESHOLD_M,
) -> DataFrame:
    """Append the changes caused by ``fetches`` to the change feed, then merge them into ``table``.

    ``fetches`` must include every fetch since ``old_snapshots``. Around its current and previous
    locations, a fetched place can change top-ranked candidates within one distance threshold, and
    therefore matches within two. Recomputing those matches requires the places within four.

    The feed is written first, so a retry after a partial failure finds the same changes. Earlier
    feed batches are preserved across reruns.
    """
    old_locations = fetches.sieve.matching(_extract_points(old_snapshots, "centre"))
    centres = old_locations.union(_extract_points(fetches.sightings, "centre"))
    centres = materialize(centres.drop("place_key").distinct())
    neighbourhood = fetches.with_neighbours(old_snapshots, centres, 4 * threshold_m)

    def build_affected_filter() -> BloomFilter:
        join = RadiusJoin(threshold_to_km(2 * threshold_m), "centre", "place")
        points = _extract_points(neighbourhood, "place")
        # Detect hot cells on the materialized rows, so that deduplication runs only once.
        hot_cells = join.crowded_cells(centres, points)
        nearby_keys = join.pairs(centres, points.distinct(), hot_cells).select(
            "place_key"
        )
        return BloomFilter(
            materialize(nearby_keys.union(fetches.keys).distinct().toDF("poi_key"))
        )

    affected_filter, merged = run_in_parallel(
        area.spark,
        build_affected_filter,
        lambda: merge_places(neighbourhood, threshold_m),
    )
    before = affected_filter.matching(table.read())
    after = affected_filter.matching(merged)
    changes = area.append_batch(
        "merged_place_changes", diff_merged_tables(before, after)
    )
    table.merge(changes.withColumn(DELETED, col("change_kind") == "delete"))
    return changes
