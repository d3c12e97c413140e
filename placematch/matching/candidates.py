"""Row-level candidate pair tables for the reconciliation.

These tables identify an OSM place by id alone and are not deduplicated, so duplicate rows and ids
shared between element types cause join fan-out. ``placematch.matching.pairs`` returns each pair
of places once and is the preferred base for new work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, expr, lit

from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import SCORE_COLUMNS
from placematch.matching.crowds import CrowdedPlaces
from placematch.matching.pairs import with_scores
from placematch.operators import skew
from placematch.operators.skew import HotKeys
from placematch.operators.spatial_join import RadiusJoin
from placematch.session import run_in_parallel, materialize_all

SCORED_COLUMNS = ["fsq_id", "osm_id", *SCORE_COLUMNS]


def select_points(df: DataFrame, source: str) -> DataFrame:
    """Select source-prefixed id and coordinates from raw or feature rows of 'fsq' or 'osm'."""
    points = df.select("id", "lat", "lng" if source == "fsq" else "lon")
    return points.toDF(f"{source}_id", f"{source}_lat", f"{source}_lon")


def find_candidates(
    fsq_df: DataFrame, osm_df: DataFrame, threshold_m: float
) -> DataFrame:
    """Return ``fsq_id``, ``osm_id`` and ``distance_km`` for row pairs closer than the threshold."""
    join = RadiusJoin(threshold_to_km(threshold_m), "fsq", "osm")
    sides = select_points(fsq_df, "fsq"), select_points(osm_df, "osm")
    pairs = join.pairs(*sides, join.crowded_cells(*sides).with_copies())
    return pairs.select("fsq_id", "osm_id", "distance_km")


def score_candidates(
    candidates: DataFrame,
    fsq_features: DataFrame,
    osm_features: DataFrame,
    threshold_m: float,
) -> DataFrame:
    """Score materialized candidates once per combination of feature rows matching their ids."""
    fsq = _select_scoring_features(fsq_features, "fsq")
    osm = _select_scoring_features(osm_features, "osm")
    fsq_hot_keys, osm_hot_keys = run_in_parallel(
        candidates.sparkSession,
        lambda: HotKeys.find(candidates, fsq, ["fsq_id"], skew.PAIRING_SLICE_ROWS),
        lambda: HotKeys.find(candidates, osm, ["osm_id"], skew.PAIRING_SLICE_ROWS),
    )
    joined = osm_hot_keys.with_copies().join(
        fsq_hot_keys.with_copies().join(candidates, fsq), osm
    )
    return with_scores(joined, threshold_to_km(threshold_m)).select(*SCORED_COLUMNS)


def top_candidate_scores(
    fsq_features: DataFrame, osm_features: DataFrame, threshold_m: float, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` best ``score_candidates`` rows, with duplicates as ``copies``.

    Output duplicates grow quadratically with a raw row's duplicates, and pairs with the size of a
    crowded cell, so a top-N report should generate neither. Features are joined before pairing,
    so the pairs are never shuffled.
    """

    def collapse_duplicates(features: DataFrame, source: str) -> DataFrame:
        points = select_points(features, source)
        scoring_features = _select_scoring_features(features, source)
        points = points.groupBy(*points.columns).agg(count("*").alias("at_point"))
        variants = points.join(
            scoring_features.groupBy(*scoring_features.columns).count(), f"{source}_id"
        )
        copies = expr("double(at_point) * count")
        return variants.withColumn(f"{source}_copies", copies).drop("at_point", "count")

    join = RadiusJoin(threshold_to_km(threshold_m), "fsq", "osm")
    # CrowdedPlaces breaks ties by type and id. Use a constant type, since only the id matters here.
    untyped_osm = collapse_duplicates(osm_features, "osm").withColumn(
        "osm_type", lit("")
    )
    sides = materialize_all(collapse_duplicates(fsq_features, "fsq"), untyped_osm)
    if crowded_cells := join.crowded_cells(*sides):
        pairs, crowded_fsq, crowded_osm = join.apart_from_crowds(*sides, crowded_cells)
        pairs = pairs.unionByName(
            CrowdedPlaces(join, crowded_fsq, crowded_osm, top_n).leading_pairs()
        )
    else:
        pairs = join.pairs(*sides, crowded_cells)
    scored = with_scores(pairs, join.radius_km)
    return scored.selectExpr(*SCORED_COLUMNS, "fsq_copies * osm_copies AS copies")


def _select_scoring_features(features: DataFrame, source: str) -> DataFrame:
    output_cols = [
        f"{source}_{name}" for name in ("id", "category", "phone", "website")
    ]
    # These tables treat two empty categories as equal, so add a prefix to make them non-empty.
    category = concat(lit(":"), "category_canon")
    return features.select("id", category, "phone_norm", "website_norm").toDF(
        *output_cols
    )
