"""Jobs that evaluate matching thresholds, scores and strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from placematch.embeddings import NameEncoder
from placematch.functions.categories import canonical_category
from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import (
    MAX_SCORE,
    NAME_SIMILARITY_THRESHOLD,
    WIDE_THRESHOLD_M,
    quantize,
)
from placematch.matching.agreement import NameThresholds, count_agreement_patterns
from placematch.matching.labels import confusion_counts
from placematch.matching.pairs import NearbyPlaces, mutual_best_pairs
from placematch.matching.places import PAIR_ID, Snapshots
from placematch.matching.sampling import sample_by_band
from placematch.matching.strategies import SPATIAL_KM, strategy_verdicts
from placematch.operators.name_join import find_similar_nearby_pairs
from placematch.operators.skew import lookup_join
from placematch.plans.inputs import default_encoder, read_labeled_pairs
from placematch.session import materialize
from placematch.sources.tables import read_table
from placematch.storage import WorkArea

_CUTOFFS_PER_POINT = 4
_SAMPLE_BANDS_PER_POINT = 2


def labeled_pair_features(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Write the training table: each labeled pair with its final label and features."""
    feature_cols = [
        "distance_km",
        "category_score",
        "phone_website_score",
        "name_jaccard",
        "score",
    ]
    pairs_df = read_labeled_pairs(spark, data_dir).select(
        *PAIR_ID, "is_match", *feature_cols
    )
    return (area or WorkArea.fresh(spark)).replace_table("labeled_pairs", pairs_df)


def strategy_overlap(
    spark: SparkSession, data_dir: str, *, encoder: NameEncoder | None = None
) -> DataFrame:
    """Count the pairs within 100 metres, grouped by which of the five strategies match them."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), WIDE_THRESHOLD_M)
    flags = {f"by_{name}": predicate for name, predicate in strategy_verdicts().items()}
    name_thresholds = NameThresholds(encoder or default_encoder(spark, data_dir))
    counts_df = count_agreement_patterns(
        nearby, flags, ["category", "match_name"], [SPATIAL_KM], name_thresholds
    )
    by_pattern = counts_df.groupBy(*flags)
    return by_pattern.agg(F.sum("pairs").alias("pairs"), count("*").alias("fsq_places"))


def strategy_quality(
    spark: SparkSession, data_dir: str, *, encoder: NameEncoder | None = None
) -> DataFrame:
    """Compute each strategy's precision and recall on labeled pairs, with a 100-metre limit."""
    pairs_df = read_labeled_pairs(spark, data_dir, "name", "match_name")
    pairs_df = (encoder or default_encoder(spark, data_dir)).with_cosine(
        pairs_df, "fsq_name", "osm_name"
    )
    in_range = coalesce(
        col("distance_km") < threshold_to_km(WIDE_THRESHOLD_M), lit(False)
    )
    predictions = {
        name: in_range & predicate for name, predicate in strategy_verdicts().items()
    }
    return confusion_counts(pairs_df, "strategy", predictions)


def score_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the rule-based score on labeled pairs at each cutoff."""
    cutoffs = [
        (step + 1) / _CUTOFFS_PER_POINT
        for step in range(_CUTOFFS_PER_POINT * MAX_SCORE)
    ]
    score = quantize(col("score")) / 1e6
    predictions = {cutoff: score >= cutoff for cutoff in cutoffs}
    counts_df = confusion_counts(
        read_labeled_pairs(spark, data_dir), "cutoff", predictions
    )
    f1 = expr("try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg)")
    return counts_df.withColumn("f1", f1)


def distance_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds_m: Sequence[int] = (5, 10, 25, 50, 100),
) -> DataFrame:
    """Report candidate volume, coverage and ambiguity at each distance threshold.

    All thresholds are evaluated from a single join at the largest one.
    """
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), max(thresholds_m))
    pairs_df = nearby.contenders(
        rings_km=[threshold_to_km(threshold_m) for threshold_m in thresholds_m]
    )
    exploded_df = pairs_df.withColumn("is_fsq", explode(lit([True, False])))
    place_key = [expr("if(is_fsq, fsq_id, osm_type)"), expr("if(is_fsq, 0, osm_id)")]
    place_aggs, threshold_aggs = [], []
    for i, threshold_m in enumerate(thresholds_m):
        in_range = f"distance_km < {threshold_to_km(threshold_m)}D"
        place_aggs += [
            expr(
                f"sum(if({in_range}, if(is_fsq, fsq_pairs, osm_pairs), 0)) AS pairs_{i}"
            ),
            expr(f"sum(if({in_range}, fsq_supported, 0)) AS supported_{i}"),
        ]
        threshold_aggs.append(
            struct(
                lit(threshold_m).alias("threshold_m"),
                expr(f"nvl(sum(if(is_fsq, pairs_{i}, 0)), 0) AS pairs"),
                expr(f"nvl(sum(if(is_fsq, supported_{i}, 0)), 0) AS supported_pairs"),
                expr(f"count_if(is_fsq AND pairs_{i} > 0) AS fsq_paired"),
                expr(f"count_if(NOT is_fsq AND pairs_{i} > 0) AS osm_paired"),
                expr(f"count_if(is_fsq AND pairs_{i} > 1) AS fsq_ambiguous"),
            )
        )
    place_counts_df = exploded_df.groupBy("is_fsq", *place_key).agg(*place_aggs)
    return place_counts_df.agg(array(*threshold_aggs).alias("sweep")).select(
        inline("sweep")
    )


def review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample unlabeled pairs for manual review, stratified evenly by half-point score band.

    Sampling is uniform within a band and deterministic for a given seed, regardless of input order.
    """
    labels_df = read_table(spark, data_dir, "match_labels").filter(
        "is_match IS NOT NULL"
    )
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), store=())
    return sample_by_band(nearby, labels_df, _SAMPLE_BANDS_PER_POINT, size, seed)


def match_offset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance between matched places, per FSQ category and overall."""
    pairs_df = NearbyPlaces(Snapshots.read(spark, data_dir)).contenders()
    matches_df = mutual_best_pairs(pairs_df, "fsq_category").withColumnRenamed(
        "fsq_category", "category"
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "distance_km", [pct / 100 for pct in percentiles], 2000
    )
    quantile_cols = [
        quantiles[i].alias(f"p{pct}_km") for i, pct in enumerate(percentiles)
    ]
    by_category = matches_df.fillna("", "category").rollup("category")
    return by_category.agg(count("*").alias("matches"), *quantile_cols)


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate FSQ labels against OSM amenities for places matched by name.

    A high ``label_share`` where ``rules_agree`` is false indicates a gap in the category rules.
    """
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir))
    source_dfs = nearby.sides("label", "squashed_name")
    counts_df = materialize(
        find_similar_nearby_pairs(
            nearby.join, *source_dfs, nearby.crowded, NAME_SIMILARITY_THRESHOLD
        )
        .filter("fsq_label != '' AND osm_label != ''")
        .groupBy("fsq_label", col("osm_label").alias("osm_amenity"))
        .agg(count("*").alias("pairs"))
    )
    totals_df = counts_df.groupBy("fsq_label").agg(F.sum("pairs").alias("label_pairs"))
    return lookup_join(counts_df, totals_df, ["fsq_label"], "inner").select(
        *counts_df.columns,
        expr("pairs / label_pairs AS label_share"),
        (canonical_category("fsq_label") == canonical_category("osm_amenity")).alias(
            "rules_agree"
        ),
    )
