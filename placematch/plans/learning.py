"""Jobs that train, store and apply models."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from placematch.embeddings import NameEncoder
from placematch.functions.geo import threshold_to_km
from placematch.functions.reuse import settled
from placematch.functions.scores import (
    DEFAULT_THRESHOLD_M,
    SCORE_FEATURES,
    NAME_SIMILARITY_THRESHOLD,
    WIDE_THRESHOLD_M,
    agrees,
    shares_contact,
)
from placematch.matching import blocking_rules
from placematch.matching.agreement import NameThresholds, count_agreement_patterns
from placematch.matching.labels import get_latest_verdicts
from placematch.matching.pairs import NearbyPlaces, with_name_jaccard
from placematch.matching.places import PAIR_ID, Snapshots
from placematch.models import (
    agreement_mixture,
    calibration,
    category_classifier,
    match_classifier,
    name_clusters,
)
from placematch.operators.skew import broadcast_if_small
from placematch.plans.inputs import (
    default_encoder,
    read_distinct_names,
    read_labeled_pairs,
)
from placematch.session import run_in_parallel, materialize, create_literal_df
from placematch.sources.tables import read_table
from placematch.storage import WorkArea

log = logging.getLogger(__name__)

_BLOCKING_STEPS_SCHEMA = """
    step_no int, rule_name string, comparisons bigint, new_matches bigint, candidates bigint,
    match_recall double
"""
# Roughly one in N labeled examples is held out for model evaluation.
_HOLDOUT_MODULUS = 5
_VERY_CLOSE_KM = 0.01


def learned_match_model(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = WIDE_THRESHOLD_M,
    area: WorkArea | None = None,
) -> DataFrame:
    """Train and save a classifier on labeled pairs, then predict nearby pairs' match probability.

    The train/test split is by OSM id, so all labels for one OSM place fall in the same split.
    Evaluation metrics for the test set are logged.
    """
    split = when(col("osm_id") % _HOLDOUT_MODULUS == 0, "test").otherwise("train")
    labeled = read_labeled_pairs(spark, data_dir, *match_classifier.PLACE_FEATURES)
    labeled = materialize(labeled.withColumn("split", split))
    model_path = (area or WorkArea.fresh(spark)).path("match_model")
    match_classifier.train(labeled.filter("split = 'train'")).write().overwrite().save(
        model_path
    )
    probability = match_classifier.probability(LogisticRegressionModel.load(model_path))
    test_pairs = labeled.filter("split = 'test'").withColumn("probability", probability)
    log.info("match model on held-out pairs: %s", match_classifier.quality(test_pairs))

    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    return (
        with_name_jaccard(nearby.scored(*match_classifier.PLACE_FEATURES))
        .select(*PAIR_ID, probability.alias("probability"))
        .join(
            broadcast_if_small(labeled.select(*PAIR_ID, "split", "is_match")),
            PAIR_ID,
            "left",
        )
        .fillna("unlabeled", "split")
        .select(*PAIR_ID, "split", "is_match", "probability")
    )


def calibrated_confidence(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Calibrate each pair's rule-based score into a match probability using the labeled pairs."""
    is_near = col("distance_km") < threshold_to_km(DEFAULT_THRESHOLD_M)
    fitted_bands = calibration.fit_bands(
        read_labeled_pairs(spark, data_dir).filter(is_near)
    )
    bands = (area or WorkArea.fresh(spark)).replace_table("score_bands", fitted_bands)
    pairs = (
        NearbyPlaces(Snapshots.read(spark, data_dir)).scored().select(*PAIR_ID, "score")
    )
    return calibration.calibrate(pairs, bands)


def unsupervised_match_model(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 25,
    area: WorkArea | None = None,
) -> DataFrame:
    """Estimate the match probability of each agreement pattern with an unsupervised model."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir))
    flags = {
        "is_close": col("distance_km") < _VERY_CLOSE_KM,
        "same_category": agrees("category"),
        "same_contact": shares_contact(),
        "similar_name": col("name_jaccard") >= NAME_SIMILARITY_THRESHOLD,
    }
    counts = count_agreement_patterns(
        nearby, flags, SCORE_FEATURES, [_VERY_CLOSE_KM], NameThresholds()
    )
    model = agreement_mixture.fit(counts, list(flags), col("pairs"), iterations)
    (area or WorkArea.fresh(spark)).replace_table("agreement_model", model.parameters)
    return model.patterns


def learn_blocking_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_per_place: float = 5.0,
    area: WorkArea | None = None,
) -> DataFrame:
    """Select the blocking rules that cover the most confirmed matches within a comparison budget.

    The rules and their pairs are stored. ``candidates`` and ``match_recall`` are cumulative.
    """
    area = area or WorkArea.fresh(spark)
    places = blocking_rules.prepare_blocking_places(Snapshots.read(spark, data_dir))
    matches = get_latest_verdicts(read_table(spark, data_dir, "match_labels")).filter(
        "is_match"
    )
    costs, patterns, *place_counts = run_in_parallel(
        spark,
        lambda: blocking_rules.count_comparisons(places),
        lambda: blocking_rules.count_patterns(matches, places),
        *(side.count for side in places),
    )
    selected = blocking_rules.choose_rules(
        costs, patterns, budget_per_place * sum(place_counts)
    )
    pairs = blocking_rules.generate_candidate_pairs(
        places, [choice.rule for choice in selected]
    )
    step_counts = dict(
        area.replace_table("blocked_pairs", pairs).groupBy("step_no").count().collect()
    )
    steps, candidates, covered = [], 0, 0
    for step_no, choice in enumerate(selected, 1):
        candidates = candidates + step_counts[step_no]
        covered = covered + choice.new_matches
        metrics = (
            choice.comparisons,
            choice.new_matches,
            candidates,
            covered / sum(patterns.values()),
        )
        steps.append((step_no, choice.rule.name, *metrics))
    return area.replace_table(
        "blocking_rules", create_literal_df(spark, steps, _BLOCKING_STEPS_SCHEMA)
    )


def predict_missing_category(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Train a classifier on place names and predict the category where it is missing.

    The train/test split is by name length, so a chain never appears in both splits. Predictions
    for the test set are also returned, and their accuracy is logged.
    """
    label = when(col("category").isin(category_classifier.CATEGORIES), col("category"))
    split = (
        when(expr("nvl(category, '') IN ('', 'nan')"), "missing")
        .when(label.isNotNull() & (length("name") % _HOLDOUT_MODULUS == 0), "test")
        .when(label.isNotNull(), "train")
    )
    places = Snapshots.read(spark, data_dir).both("place_key", "name", "category")
    places = places.filter("name != ''").withColumns(
        {"split": split, "known_category": label}
    )
    places = materialize(places)
    trained_model = category_classifier.train(places.filter("split = 'train'"))
    model = (area or WorkArea.fresh(spark)).replace_table(
        "category_model", trained_model
    )
    predictions = category_classifier.predict(places.filter("split != 'train'"), model)
    columns = ["place_key", "split", "known_category", "predicted_category"]
    predictions = materialize(predictions.select(*columns))
    accuracy = predictions.selectExpr(
        "avg(int(known_category = predicted_category))"
    ).first()[0]
    log.info("category model on held-out places: accuracy %s", accuracy)
    return predictions


def name_embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 40,
    encoder: NameEncoder | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Cluster distinct names by embedding, and store the centroids for assigning new names."""
    encoder = encoder or default_encoder(spark, data_dir)
    names = read_distinct_names(spark, data_dir)
    embeddings = materialize(encoder.encode_distinct(names).select("name", "embedding"))
    fitted = name_clusters.fit_centres(embeddings, clusters)
    centroids = (area or WorkArea.fresh(spark)).replace_table(
        "name_cluster_centres", fitted
    )
    assignments = name_clusters.with_cluster(embeddings, centroids).select(
        "name", "cluster_no"
    )
    return settled(assignments, "cluster_no").filter("cluster_no IS NOT NULL")
