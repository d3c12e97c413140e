"""Count candidates per feed place and agreement pattern, without enumerating pairs in hot cells.

In hot cells, the size of a map cohort is the number of candidates that agree on at least its subset
of features, and inclusion-exclusion converts these into counts for each exact subset. Name
similarity is not transitive, so it is counted in layers instead. The base layer counts all pairs as
having dissimilar names. Each link between semantically similar names, and then between lexically
similar names, subtracts its pairs from their previous outcome and adds them to the corrected one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placematch.embeddings import NameEncoder
from placematch.embeddings.threshold_join import cosine_similarity_join
from placematch.functions.scores import (
    SEMANTIC_SIMILARITY_THRESHOLD,
    NAME_SIMILARITY_THRESHOLD,
)
from placematch.matching.cohorts import SUBSET, Cohorts, distinct_values_by_cell
from placematch.matching.meanings import with_name_embeddings
from placematch.matching.pairs import NearbyPlaces, with_name_jaccard
from placematch.operators.name_join import similar_names
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import CELL_COLUMN
from placematch.session import run_in_parallel, materialize, materialize_all, union_all

_SIDES = ("fsq", "osm")

# The ``*_guise`` columns hold a place's join key in one layer: a wildcard, its semantic key
# (``meaning``) or its name.
_WILDCARD = "''"
_LINK_COLUMNS = [
    CELL_COLUMN,
    "fsq_guise",
    "osm_guise",
    "name_jaccard",
    "name_cosine",
    "sign",
]


@dataclass(frozen=True)
class NameThresholds:
    """Thresholds that outcomes apply to ``name_jaccard`` and, given an encoder, ``name_cosine``.

    A similarity below its threshold may be reported as 0.
    """

    encoder: NameEncoder | None = None
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD
    min_cosine: float = SEMANTIC_SIMILARITY_THRESHOLD


def count_agreement_patterns(
    nearby: NearbyPlaces,
    outcomes: dict[str, Column],
    features: Sequence[str],
    rings_km: Sequence[float],
    thresholds: NameThresholds | None = None,
) -> DataFrame:
    """Count the candidate ``pairs`` for each ``fsq_id`` and combination of ``outcomes``.

    An outcome may depend on which ``features`` the two places agree on, on whether their names meet
    the ``thresholds``, and on ``distance_km`` as long as it changes only at one of ``rings_km``.
    """
    columns = [*features, *(["name", "trigram_codes"] if thresholds else [])]
    pairs, *hot_cell_dfs = nearby.apart_from_crowds(*columns)
    if thresholds:
        pairs = with_name_jaccard(pairs)
    if thresholds and thresholds.encoder:
        pairs = thresholds.encoder.with_cosine(pairs, "fsq_name", "osm_name")
    terms = pairs.withColumns(outcomes).selectExpr("fsq_id", *outcomes, "1L AS pairs")
    if hot_cell_dfs:
        cohorts = Cohorts(nearby.join, tuple(features))
        terms = terms.unionByName(
            _crowded_cell_counts(
                cohorts,
                outcomes,
                rings_km,
                _build_link_layers(hot_cell_dfs, thresholds),
            )
        )
    counts = terms.groupBy("fsq_id", *outcomes).agg(F.sum("pairs").alias("pairs"))
    return counts.filter("pairs != 0")


def _crowded_cell_counts(
    cohorts: Cohorts,
    outcomes: dict[str, Column],
    rings_km: Sequence[float],
    layers: Sequence[DataFrame],
) -> DataFrame:
    """Return signed partial ``pairs`` counts that sum to the totals for places in hot cells."""
    fsq, osm, links = layers
    fsq_keys, osm_keys = ([*cohorts.identity(side), f"{side}_guise"] for side in _SIDES)
    members = cohorts.members(fsq, "fsq").select("fsq_id", *fsq_keys)
    *cohort_dfs, links = materialize_all(
        members.select(*fsq_keys).distinct(),
        cohorts.members(osm, "osm").groupBy(*osm_keys).count(),
        links,
    )
    joined = cohorts.meet_lumps(*cohort_dfs, ["count"], rings_km, links)
    terms = cohorts.exactly(joined.withColumn("pairs", expr("sign * count")), "pairs")
    # SUBSET now refers to the inclusion-exclusion term, so drop it from the key. The shared
    # feature values still identify the cohort.
    fsq_keys.remove(SUBSET)
    grouped = (
        cohorts.as_pairs(terms).withColumns(outcomes).groupBy(*fsq_keys, *outcomes)
    )
    cohort_counts = grouped.agg(F.sum("pairs").alias("pairs")).filter("pairs != 0")
    return lookup_join(members, cohort_counts, fsq_keys, "inner").select(
        "fsq_id", *outcomes, "pairs"
    )


def _build_link_layers(
    hot_cell_dfs: Sequence[DataFrame], thresholds: NameThresholds | None
) -> list[DataFrame]:
    """Return both sides' places, exploded by layer key, and the signed links between those keys."""
    cells = hot_cell_dfs[0].select(CELL_COLUMN).distinct()
    key_exprs = [_WILDCARD]
    builders = [
        lambda: cells.selectExpr(CELL_COLUMN, _WILDCARD, _WILDCARD, "0D", "0D", "1")
    ]

    def to_signed_links(
        links: DataFrame, layer: str, before: str, after: str
    ) -> DataFrame:
        link_keys = (f"concat('{layer}:', {side}_name)" for side in ("left", "right"))
        return materialize(links).selectExpr(
            CELL_COLUMN, *link_keys, f"stack(2, {before}, -1, {after}, 1)"
        )

    def build_semantic_links() -> DataFrame:
        semantic_keys = distinct_values_by_cell(hot_cell_dfs, "meaning")
        links = cosine_similarity_join(
            *semantic_keys, thresholds.encoder, thresholds.min_cosine, [CELL_COLUMN]
        )
        return to_signed_links(
            links, "meaning", before="0D, 0D", after="0D, name_cosine"
        )

    def build_lexical_links() -> DataFrame:
        links = similar_names(
            *distinct_values_by_cell(hot_cell_dfs, "name"),
            thresholds.min_jaccard,
            [CELL_COLUMN],
        )
        if thresholds.encoder:
            links = thresholds.encoder.with_cosine(links, "left_name", "right_name")
        cosine = "name_cosine" if thresholds.encoder else "0D"
        return to_signed_links(
            links, "name", before=f"0D, {cosine}", after=f"jaccard, {cosine}"
        )

    if thresholds:
        key_exprs.append("concat('name:', {side}_name)")
        builders.append(build_lexical_links)
    if thresholds and thresholds.encoder:
        hot_cell_dfs = with_name_embeddings(hot_cell_dfs, thresholds.encoder)
        key_exprs.append("concat('meaning:', {side}_meaning)")
        builders.append(build_semantic_links)
    links = union_all(
        df.toDF(*_LINK_COLUMNS) for df in run_in_parallel(cells.sparkSession, *builders)
    )
    explode_expr = (
        f"explode(array_compact(array({', '.join(key_exprs)}))) AS {{side}}_guise"
    )
    exploded_dfs = (
        df.selectExpr("*", explode_expr.format(side=side))
        for df, side in zip(hot_cell_dfs, _SIDES)
    )
    return [*exploded_dfs, links]
