"""Jobs that decide which scored pairs are matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from placematch.functions.scores import (
    DEFAULT_THRESHOLD_M,
    SCORE_COLUMNS,
    SCORE_FEATURES,
    quantize,
    is_supported,
    can_outrank_supported,
)
from placematch.matching.interchangeable import EquivalentPlaces, expand_group_edges
from placematch.matching.next_choices import match_remaining_places
from placematch.matching.pairs import (
    NearbyPlaces,
    mutual_best_pairs,
    rank_order,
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
from placematch.operators.components import connected_components
from placematch.operators.greedy_matching import greedy_matching
from placematch.operators.optimal_matching import optimal_matching, uncontested_matching
from placematch.operators.ranking import top_per_group
from placematch.operators.skew import lookup_join
from placematch.session import materialize, materialize_all


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({"left": fsq_key(), "right": osm_key()})


def _weighted_edges(scored_pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    edges = _to_edges(scored_pairs.filter(is_supported()))
    return edges.selectExpr("left", "right", "score AS weight", *extra_exprs)


def _cluster_sizes(labels: DataFrame, place_col: str, cluster_col: str) -> DataFrame:
    is_fsq = col(place_col).startswith("fsq/")
    sizes = count_if(is_fsq).alias("fsq_places"), count_if(~is_fsq).alias("osm_places")
    return labels.groupBy(cluster_col).agg(*sizes)


def mutual_best_matches(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Return the mutual best pairs that are supported by evidence other than distance."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    return mutual_best_pairs(nearby.contenders()).select(
        *PAIR_ID, "distance_km", "score"
    )


def one_to_one_matches(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Greedily match supported pairs best first, falling back to the next unmatched candidate."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m, store=())
    columns = [*PAIR_ID, "score", "fsq_rank"]
    mutual_best = mutual_best_pairs(nearby.contenders()).withColumn("fsq_rank", lit(1))
    mutual_best = materialize(mutual_best.select(*columns))
    # Only FSQ places without a mutual best match need more candidate pairs.
    fsq, osm = nearby.sides(*SCORE_FEATURES)
    fsq = fsq.join(mutual_best, FSQ_ID, "left_anti")
    if nearby.crowded:
        return mutual_best.union(
            match_remaining_places(nearby, fsq, osm, taken=mutual_best).select(*columns)
        )
    pairs = nearby.join.pairs(fsq, osm, nearby.crowded)
    pairs = with_scores(pairs, nearby.threshold_km).filter(can_outrank_supported())
    ranked = nearby.ranked(pairs.select(*PAIR_ID, *SCORE_COLUMNS), fsq_rank=FSQ_ID)
    edges = (
        ranked.filter(is_supported())
        .select(*columns)
        .join(mutual_best, OSM_ID, "left_anti")
    )
    return mutual_best.union(
        greedy_matching(_to_edges(edges), rank_order()).select(*columns)
    )


def optimal_assignment(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Find the maximum-weight one-to-one matching within each cluster of supported pairs."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    candidates = materialize(_weighted_edges(nearby.contenders(connected=True)))
    labels = materialize(connected_components(candidates.select("left", "right")))
    sizes = _cluster_sizes(labels, "node", "component")
    labels = labels.toDF("left", "component")
    uncontested_matches = materialize(
        uncontested_matching(lookup_join(candidates, labels, ["left"]))
    )
    solved_components = uncontested_matches.select("component").distinct()
    contested_labels = materialize(
        lookup_join(labels, solved_components, ["component"], "anti")
    )
    if nearby.crowded and not contested_labels.isEmpty():
        contested_matches = _assign_by_groups(nearby, contested_labels)
    else:
        edges = materialize(
            lookup_join(candidates, contested_labels, ["left"], "inner")
        )
        contested_matches = optimal_matching(
            edges, spots=_spatial_sort_keys(nearby)
        ).drop("times")
    # Strip the source prefix ('fsq/' or 'osm/') from both keys.
    pair_key = expr("concat(substring(left, 5), '>', substring(right, 5))")
    assignments = uncontested_matches.unionByName(contested_matches).groupBy(
        "component"
    )
    assignments = assignments.agg(
        F.sum("weight").alias("total_score"),
        sort_array(collect_list(pair_key)).alias("assigned"),
    )
    return sizes.join(assignments, "component").withColumnRenamed(
        "component", "cluster_key"
    )


def _spatial_sort_keys(nearby: NearbyPlaces) -> DataFrame:
    """Return locality-preserving sort keys: latitude strip (about 100 metres), then longitude."""
    places = nearby.snapshots.both("place_key", "lat", "lon")
    return places.selectExpr(
        "place_key AS key", "struct(floor(lat * 1000) AS strip, lon) AS spot"
    )


def _assign_by_groups(nearby: NearbyPlaces, labels: DataFrame) -> DataFrame:
    """Optimally match the places in ``labels``, pairing one representative per equivalence group."""
    fsq, osm = materialize_all(
        *(
            places.join(labels, key == col("left"), "left_semi")
            for places, key in zip(
                nearby.sides(*SCORE_FEATURES), (fsq_key(), osm_key())
            )
        )
    )
    fsq_groups = EquivalentPlaces(fsq, "fsq", osm)
    osm_groups = EquivalentPlaces(osm, "osm", fsq)
    scored = with_scores(
        nearby.join.pairs(fsq_groups.leaders, osm_groups.leaders), nearby.threshold_km
    )
    edges = materialize(
        _weighted_edges(scored, "fsq_places left_size", "osm_places right_size")
    )
    edges = materialize(lookup_join(edges, labels, ["left"]))
    matches = optimal_matching(edges, spots=_spatial_sort_keys(nearby))
    return osm_groups.deal_out(
        fsq_groups.deal_out(expand_group_edges(matches), "left"), "right"
    )


def match_clusters(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """Cluster places into connected components of supported pairs, with each cluster's size."""
    pairs = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m).contenders(
        connected=True
    )
    labels = connected_components(
        pairs.filter(is_supported()).select(fsq_key(), osm_key())
    )
    labels = materialize(labels.toDF("place_key", "cluster_key"))
    sizes = _cluster_sizes(labels, "place_key", "cluster_key")
    labels_with_sizes = lookup_join(labels, sizes, ["cluster_key"], "inner")
    return labels_with_sizes.select(
        "place_key", "cluster_key", "fsq_places", "osm_places"
    )


def ambiguous_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    margin: float = 0.25,
) -> DataFrame:
    """List FSQ places whose top two supported candidates score less than ``margin`` apart."""
    pairs = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m).contenders(
        depth=2
    )
    pairs = materialize(
        pairs.filter(is_supported()).select(*PAIR_ID, "score", "fsq_supported")
    )
    counts = pairs.groupBy("fsq_id").agg(F.sum("fsq_supported").alias("candidates"))
    pivot_exprs = [
        expr(f"max(if(position = {position}, {name}, NULL)) AS {prefix}_{name}")
        for position, prefix in enumerate(("best", "second"), 1)
        for name in (*OSM_ID, "score")
    ]
    top_two = top_per_group(pairs, FSQ_ID, rank_order(), 2, "position").groupBy(
        "fsq_id"
    )
    is_ambiguous = quantize(col("best_score") - col("second_score")) < quantize(
        lit(margin)
    )
    return counts.join(top_two.agg(*pivot_exprs).filter(is_ambiguous), "fsq_id")


def unmatched_places(
    spark: SparkSession, data_dir: str, *, threshold_m: float = DEFAULT_THRESHOLD_M
) -> DataFrame:
    """List the places that have no mutual best match, with the reason for each."""
    nearby = NearbyPlaces(Snapshots.read(spark, data_dir), threshold_m)
    pairs = nearby.contenders().select(
        *PAIR_ID, *SCORE_COLUMNS, "fsq_pairs", "osm_pairs"
    )
    pairs = materialize(pairs)
    exploded_keys = posexplode(array(fsq_key(), osm_key())).alias("side", "place_key")
    candidate_stats = (
        pairs.select("*", exploded_keys, is_supported().alias("supported"))
        .groupBy("place_key")
        .agg(
            expr("sum(if(side = 0, fsq_pairs, osm_pairs)) AS candidates"),
            F.max("score").alias("best_score"),
            bool_or("supported").alias("supported"),
        )
    )
    reason = (
        when(isnull("lat"), "no_coordinates")
        .when(isnull("best_score"), "nothing_near")
        .when(~col("supported"), "no_agreement")
        .otherwise("outranked")
    )
    return (
        nearby.snapshots.both("place_key", "lat")
        .join(mutual_best_pairs(pairs).select(exploded_keys), "place_key", "left_anti")
        .join(candidate_stats, "place_key", "left")
        .select("place_key", reason.alias("reason"), "candidates", "best_score")
        .fillna(0, "candidates")
    )
