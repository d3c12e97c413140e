"""Merge places using reviewer verdicts: confirmed pairs override the rules, rejected pairs never match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from placematch.functions.scores import SCORE_COLUMNS, SCORE_FEATURES
from placematch.matching.labels import RECENCY_COLUMNS, labeled_pairs
from placematch.matching.merging import FIELDS, merge_matches
from placematch.matching.pairs import (
    NearbyPlaces,
    top_pair_candidates,
    mutual_best_pairs,
    with_scores,
)
from placematch.matching.places import (
    FSQ_ID,
    OSM_ID,
    PAIR_ID,
    Snapshots,
    fsq_key,
    osm_key,
)
from placematch.operators.greedy_matching import greedy_matching
from placematch.session import materialize, materialize_all, union_all


def reviewed_places(
    snapshots: Snapshots, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merged places with verdicts applied, and the confirmed pairs superseded by newer ones.

    ``basis`` records how a row was matched, and ``changed`` whether it differs from the rule-only result.
    """
    nearby = NearbyPlaces(snapshots, store=FIELDS)
    verdicts = labeled_pairs(labels, snapshots).select(
        *PAIR_ID, "is_match", *RECENCY_COLUMNS, "score"
    )
    verdicts = materialize(verdicts)
    positive_pairs = verdicts.filter("is_match").drop("is_match")
    edges = positive_pairs.withColumns({"left": fsq_key(), "right": osm_key()})
    confirmed = greedy_matching(edges, [desc(name) for name in RECENCY_COLUMNS])
    rule_matches = _rematch_unconfirmed(
        nearby, confirmed, verdicts.filter("NOT is_match")
    )
    matches = union_all(
        pairs.select(*PAIR_ID, "score", lit(basis).alias("basis"))
        for pairs, basis in ((confirmed, "reviewer"), (rule_matches, "rule"))
    )
    baseline = mutual_best_pairs(nearby.contenders()).select(
        explode(array(fsq_key(), osm_key())).alias("poi_key"),
        struct(*PAIR_ID).alias("before"),
    )
    current_pair = when(isnotnull("basis"), struct(*PAIR_ID))
    merged = merge_matches(nearby, matches, FIELDS, "basis").join(
        baseline, "poi_key", "left"
    )
    merged = merged.withColumn("changed", ~current_pair.eqNullSafe(col("before"))).drop(
        "before"
    )
    return merged, positive_pairs.join(confirmed, PAIR_ID, "left_anti")


def _rematch_unconfirmed(
    nearby: NearbyPlaces, confirmed: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the mutual best pairs after excluding rejected pairs and places with a confirmed match."""
    fsq, osm = nearby.sides(*SCORE_FEATURES)
    fsq, osm = materialize_all(
        fsq.join(confirmed, FSQ_ID, "left_anti"),
        osm.join(confirmed, OSM_ID, "left_anti"),
    )
    pairs = top_pair_candidates(nearby.join, fsq, osm, nearby.crowded)
    if nearby.crowded:
        # In a crowded cell, the only candidate kept for a place may be rejected, so add all its pairs.
        fallback_pairs = [
            nearby.join.pairs(
                fsq.join(rejected, FSQ_ID, "left_semi"), osm, nearby.crowded
            ),
            nearby.join.pairs(
                fsq, osm.join(rejected, OSM_ID, "left_semi"), nearby.crowded
            ),
        ]
        scored = [
            pairs,
            *(with_scores(df, nearby.threshold_km) for df in fallback_pairs),
        ]
        pairs = union_all(
            df.select(*PAIR_ID, *SCORE_COLUMNS) for df in scored
        ).distinct()
    return mutual_best_pairs(pairs.join(rejected, PAIR_ID, "left_anti"))
