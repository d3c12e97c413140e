"""Jobs that find and score pairs of nearby places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placematch.embeddings import NameEncoder
from placematch.functions.geo import threshold_to_km, register_sql_functions
from placematch.functions.names import edit_similarity
from placematch.functions.scores import (
    DEFAULT_THRESHOLD_M,
    SCORE_COLUMNS,
    SEMANTIC_SIMILARITY_THRESHOLD,
    WIDE_THRESHOLD_M,
)
from placematch.matching.best_partners import Weights, best_weighted_partners
from placematch.matching.candidates import find_candidates, score_candidates
from placematch.matching.features import fsq_feature_rows, osm_feature_rows
from placematch.matching.meanings import find_semantic_pairs
from placematch.matching.pairs import NearbyPlaces, with_name_jaccard
from placematch.matching.places import FSQ_ID, OSM_ID, PAIR_ID, Snapshots
from placematch.operators.nearest import nearest_targets
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.plans.inputs import default_encoder
from placematch.session import run_in_parallel, materialize, materialize_all, spread
from placematch.storage import WorkArea


def candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    area: WorkArea | None = None,
) -> DataFrame:
    """Store every pair of FSQ and OSM rows that are closer than the distance threshold.

    Also registers ``haversine_distance`` for SQL queries on the stored tables.
    """
    register_sql_functions(spark)
    snapshots = Snapshots.read(spark, data_dir)
    candidates = find_candidates(snapshots.fsq_raw, snapshots.osm_raw, threshold_m)
    return (area or WorkArea.fresh(spark)).replace_table("candidate_pairs", candidates)


def candidate_pairs_scored(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    area: WorkArea | None = None,
) -> DataFrame:
    """Store the candidate pairs scored from 0 to 3 on distance, category and contact details.

    Features are joined on id alone, so duplicate rows and shared ids cause join fan-out.
    """
    area, snapshots = area or WorkArea.fresh(spark), Snapshots.read(spark, data_dir)
    feature_columns = ["id", "category_canon", "phone_norm", "website_norm"]
    fsq = fsq_feature_rows(spread(snapshots.fsq_raw)).select(*feature_columns)
    osm = osm_feature_rows(spread(snapshots.osm_raw)).select(*feature_columns)
    tables = run_in_parallel(
        spark,
        lambda: candidate_pairs(spark, data_dir, threshold_m=threshold_m, area=area),
        lambda: area.replace_table("fsq_score_features", fsq),
        lambda: area.replace_table("osm_score_features", osm),
    )
    return area.replace_table(
        "candidate_pairs_scored", score_candidates(*tables, threshold_m)
    )


def place_pair_scores(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Score each distinct pair of nearby places, and rank pairs per FSQ place and per OSM place."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    pairs = nearby.scored().select(*PAIR_ID, *SCORE_COLUMNS)
    return nearby.ranked(pairs, fsq_rank=FSQ_ID, osm_rank=OSM_ID)


def nearby_name_similarity(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Compute the trigram Jaccard and edit similarity of the names in every nearby pair."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    pairs = with_name_jaccard(nearby.pairs("squashed_name", "trigram_codes"))
    similarity = edit_similarity(col("fsq_squashed_name"), col("osm_squashed_name"))
    return pairs.select(*PAIR_ID, "name_jaccard", similarity.alias("edit_similarity"))


def nearby_embedding_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = WIDE_THRESHOLD_M,
    min_cosine: float = SEMANTIC_SIMILARITY_THRESHOLD,
    encoder: NameEncoder | None = None,
) -> DataFrame:
    """Find nearby pairs with semantically similar names, across synonyms, word order and scripts."""
    snapshots = Snapshots.read(spark, data_dir)
    named = Snapshots(
        snapshots.fsq_raw.filter("name != ''"), snapshots.osm_raw.filter("name != ''")
    )
    encoder = encoder or default_encoder(spark, data_dir)
    return find_semantic_pairs(NearbyPlaces(named, threshold_m), encoder, min_cosine)


def category_blocked_pairs(
    spark: SparkSession, data_dir: str, *, threshold_m: float = WIDE_THRESHOLD_M
) -> DataFrame:
    """Pair same-category places within a wider radius, with the category in the join key."""
    snapshots = Snapshots.read(spark, data_dir)
    columns = ("lat", "lon", "category")
    fsq, osm = materialize_all(snapshots.fsq(*columns), snapshots.osm(*columns))
    pairs = RadiusJoin(threshold_to_km(threshold_m), "fsq", "osm", ("category",)).pairs(
        prefixed(fsq.filter("category != ''"), "fsq", "category"),
        prefixed(osm.filter("category != ''"), "osm", "category"),
    )
    return pairs.select(*PAIR_ID, "category", "distance_km")


def nearest_osm_places(
    spark: SparkSession, data_dir: str, *, neighbors: int = 3
) -> DataFrame:
    """Find the k nearest OSM places for each FSQ place with coordinates, at any distance."""
    snapshots = Snapshots.read(spark, data_dir)
    fsq = materialize(snapshots.fsq("lat", "lon"))
    nearest = nearest_targets(fsq, snapshots.osm("lat", "lon"), neighbors, OSM_ID)
    pairs = lookup_join(fsq, nearest, ["lat", "lon"], "inner")
    return pairs.select("fsq_id", "neighbor_no", *OSM_ID, "distance_km")


def weighted_pair_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = WIDE_THRESHOLD_M,
    weights: Weights = Weights(),
    encoder: NameEncoder | None = None,
) -> DataFrame:
    """Select each FSQ place's best candidate by a weighted score that includes name similarity."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    return best_weighted_partners(
        nearby, encoder or default_encoder(spark, data_dir), weights
    )
