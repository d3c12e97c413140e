"""Data quality jobs that report coordinates, lookups and labels for data stewards to fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from placematch.functions.geo import distance_km, threshold_to_km
from placematch.functions.scores import NAME_SIMILARITY_THRESHOLD
from placematch.functions.text import whole_number
from placematch.matching.geocoding import (
    extract_place_addresses,
    build_gazetteer,
    geocode,
)
from placematch.matching.pairs import NearbyPlaces, mutual_best_pairs, with_name_jaccard
from placematch.matching.places import OSM_ID, PAIR_ID, Snapshots
from placematch.matching.serving import best_pair_by_id, find_pairs
from placematch.matching.strategies import unique_contact_pairs
from placematch.plans.inputs import read_labeled_pairs
from placematch.session import materialize
from placematch.sources.tables import read_table
from placematch.storage import WorkArea


def coordinate_repairs(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 500.0
) -> DataFrame:
    """Suggest coordinates for FSQ places with no valid location or far from their contact match.

    A contact match is the only OSM place with the same phone or website, provided that value is
    not a placeholder and no other FSQ place has it. Places with conflicting contact matches, or
    whose match is at (0, 0), are skipped. ``fault`` classifies the error. Plausible coordinates are
    flagged 'far_off' only if the names are also similar. ``matched_nearby`` means the place already
    has a match at its current location, so the OSM coordinates may be the incorrect ones.
    """
    snapshots = Snapshots.read(spark, data_dir)
    tolerance_km = threshold_to_km(tolerance_m)
    contact_match = struct(*OSM_ID, "osm_lat", "osm_lon", "distance_km", "name_jaccard")
    misplaced = (
        with_name_jaccard(unique_contact_pairs(snapshots, "trigram_codes"))
        .groupBy("fsq_id")
        .agg(F.min(contact_match).alias("twin"), F.max(contact_match).alias("other"))
        .filter("twin = other AND (twin.osm_lat != 0 OR twin.osm_lon != 0)")
        .select("fsq_id", "twin.*")
        .filter(isnull("distance_km") | (col("distance_km") >= tolerance_km))
    )
    coords = snapshots.fsq_raw.selectExpr(
        "id fsq_id", "nanvl(lat, NULL) y", "nanvl(lng, NULL) x"
    )
    fault = (
        when(expr("y IS NULL OR x IS NULL"), "missing")
        .when(distance_km("x", "y", "osm_lat", "osm_lon") < tolerance_km, "swapped")
        .when(isnull("distance_km"), "out_of_range")
        .when(expr("y = 0 AND x = 0"), "zero_point")
        .when(col("name_jaccard") >= NAME_SIMILARITY_THRESHOLD, "far_off")
    )
    matches = mutual_best_pairs(NearbyPlaces(snapshots).contenders()).select(
        "fsq_id", "score"
    )
    return (
        misplaced.join(coords.distinct(), "fsq_id")
        .join(matches, "fsq_id", "left")
        .select(
            "fsq_id",
            fault.alias("fault"),
            *OSM_ID,
            col("osm_lat").alias("suggested_lat"),
            col("osm_lon").alias("suggested_lon"),
            "distance_km",
            isnotnull("score").alias("matched_nearby"),
        )
        .filter("fault IS NOT NULL")
    )


def geocode_by_address(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_m: float = 1000.0,
    area: WorkArea | None = None,
) -> DataFrame:
    """Store a gazetteer of all sources' address points and geocode places without coordinates.

    ``method`` is 'exact', 'interpolated' or 'nearest' on success, and 'no_address' or
    'unknown_street' on failure.
    """
    other_places = read_table(spark, data_dir, "other_places")
    places = materialize(
        extract_place_addresses(Snapshots.read(spark, data_dir), other_places)
    )
    gazetteer = (area or WorkArea.fresh(spark)).replace_table(
        "gazetteer", build_gazetteer(places)
    )
    return geocode(places.filter("lat IS NULL"), gazetteer, threshold_to_km(max_gap_m))


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested ids that have no lookup result, with request counts and a reason.

    The ``reason`` is 'unpaired' for a known place without a pair, 'misspelt' if trimming and
    lowercasing would give an FSQ id, and 'unknown' otherwise.
    """
    snapshots = Snapshots.read(spark, data_dir)
    poi_id = col("poi_id")
    requests = materialize(
        read_table(spark, data_dir, "lookup_requests")
        .filter(poi_id.isNotNull())
        .groupBy("poi_id")
        .agg(
            count("*").alias("lookups"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    resolved = find_pairs(
        requests, best_pair_by_id(NearbyPlaces(snapshots).contenders())
    )
    known_ids = snapshots.fsq_raw.selectExpr("'fsq' AS source", "id")
    known_ids = known_ids.union(
        snapshots.osm_raw.selectExpr("'osm'", "string(id)")
    ).distinct()
    id_variants = requests.withColumn(
        "number", whole_number(poi_id).cast("string")
    ).selectExpr(
        "poi_id",
        "stack(3, 'fsq', poi_id, 'unpaired', 'osm', number, 'unpaired',"
        " 'fsq', lower(trim(poi_id)), 'misspelt') AS (source, id, reason)",
    )
    reasons = id_variants.join(known_ids, ["source", "id"]).groupBy("poi_id")
    return (
        requests.join(resolved, "poi_id", "left_anti")
        .join(reasons.agg(F.max("reason").alias("reason")), "poi_id", "left")
        .fillna("unknown", "reason")
    )


def disputed_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    sure_score: float = 2.5,
    sure_jaccard: float = 0.8,
) -> DataFrame:
    """Return the match labels that should be reviewed before they are used for training.

    A pair is 'contradicted' if it has both positive and negative labels. A negative label is a
    'doubtful_rejection' if the pair meets both the ``sure_score`` and ``sure_jaccard`` thresholds.
    A positive label with zero score and name similarity is a 'doubtful_match' if both places have
    names, and an 'unverifiable_match' otherwise.
    """
    vote_counts = read_table(spark, data_dir, "match_labels").groupBy(*PAIR_ID)
    vote_counts = vote_counts.agg(
        count_if("is_match").alias("votes_for"),
        count_if(~col("is_match")).alias("votes_against"),
    )
    is_likely_match = (col("score") >= sure_score) & (
        col("name_jaccard") >= sure_jaccard
    )
    is_unsupported_match = expr("is_match AND score = 0 AND name_jaccard = 0")
    reason = (
        when(expr("votes_for > 0 AND votes_against > 0"), "contradicted")
        .when(~col("is_match") & is_likely_match, "doubtful_rejection")
        .when(
            is_unsupported_match & expr("fsq_is_named AND osm_is_named"),
            "doubtful_match",
        )
        .when(is_unsupported_match, "unverifiable_match")
    )
    detail_cols = ["is_match", "votes_for", "votes_against", "score", "name_jaccard"]
    pairs = read_labeled_pairs(spark, data_dir, "is_named").join(vote_counts, PAIR_ID)
    return pairs.select(*PAIR_ID, reason.alias("doubt"), *detail_cols).filter(
        "doubt IS NOT NULL"
    )
