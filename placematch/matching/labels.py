"""Manually labeled pairs, used as ground truth for evaluation and training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct

from placematch.functions.geo import distance_km, threshold_to_km
from placematch.functions.scores import DEFAULT_THRESHOLD_M, SCORE_FEATURES
from placematch.matching.pairs import with_name_jaccard, with_scores
from placematch.matching.places import FSQ_ID, OSM_ID, PAIR_ID, Snapshots
from placematch.operators import skew
from placematch.operators.ranking import first_per_group
from placematch.operators.spatial_join import prefixed

# Sort columns that order verdicts from oldest to newest.
RECENCY_COLUMNS = ["labeled_at", "label_id"]


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` of each labeled pair, with its ``RECENCY_COLUMNS``."""
    latest_first = [desc(name) for name in RECENCY_COLUMNS]
    verdicts = labels.filter("is_match IS NOT NULL")
    return first_per_group(verdicts, PAIR_ID, latest_first).select(
        *PAIR_ID, "is_match", *RECENCY_COLUMNS
    )


def labeled_pairs(labels: DataFrame, snapshots: Snapshots, *features: str) -> DataFrame:
    """Return the latest verdicts on existing places, at any distance, with scores and features.

    Few places are labeled, so features are derived only for those. To avoid skew, the pairs of a
    heavily labeled place are spread across several tasks.
    """
    labeled = Snapshots(
        snapshots.fsq_raw.join(
            labels.selectExpr("fsq_id AS id").distinct(), "id", "left_semi"
        ),
        snapshots.osm_raw.join(
            labels.selectExpr("osm_id AS id").distinct(), "id", "left_semi"
        ),
    )
    columns = dict.fromkeys(["lat", "lon", "trigram_codes", *SCORE_FEATURES, *features])
    fsq = prefixed(labeled.fsq(*columns), "fsq")
    osm = prefixed(labeled.osm(*columns), "osm")
    pairs = get_latest_verdicts(labels)
    for places, join_keys in ((fsq, FSQ_ID), (osm, OSM_ID)):
        pairs = skew.HotKeys.find(labels, None, join_keys, skew.LOOKUP_SLICE_ROWS).join(
            pairs, places
        )
    pairs = pairs.withColumn(
        "distance_km", distance_km("fsq_lat", "fsq_lon", "osm_lat", "osm_lon")
    )
    return with_name_jaccard(with_scores(pairs, threshold_to_km(DEFAULT_THRESHOLD_M)))


def confusion_counts(
    pairs: DataFrame, rule_column: str, rules: dict[object, Column]
) -> DataFrame:
    """Compute confusion counts, precision and recall on labeled pairs, one row per named rule.

    All rules are evaluated in one pass, and each gets a row even if there are no pairs.
    """
    is_match = col("is_match")
    outcomes = [
        struct(
            lit(name).alias(rule_column),
            count_if(prediction & is_match).alias("true_pos"),
            count_if(prediction & ~is_match).alias("false_pos"),
            count_if(~prediction & is_match).alias("false_neg"),
        )
        for name, prediction in rules.items()
    ]
    counts = pairs.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
    return counts.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS match_precision",
        "try_divide(true_pos, true_pos + false_neg) AS match_recall",
    )
