"""Find each FSQ place's best match by weighted score, without a cross join of co-located places.

In a crowded cell, FSQ places with the same cohort and name share one search over the OSM places
with the same feature subset. The search evaluates candidates in tiers of decreasing name
similarity, each generated by exact similarity joins. After a tier, the score of any remaining
candidate is below this upper bound:

    proximity of the nearest bounding box + score of the subset + the tier's similarity thresholds.

A search is pruned once this bound falls below the best score that each of its places has from any
search. Only searches that are still active after the last tier are compared exhaustively.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from placematch.embeddings import NameEncoder
from placematch.embeddings.threshold_join import cosine_similarity_join
from placematch.functions import scores
from placematch.functions.names import trigram_codes
from placematch.matching.cohorts import SUBSET, Cohorts, distinct_values_by_cell
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import OSM_ID
from placematch.matching.strategies import with_name_similarities
from placematch.operators.name_join import similar_names
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import CELL_COLUMN
from placematch.session import run_in_parallel, materialize, materialize_all, union_all

log = logging.getLogger(__name__)

# Direct comparison is cheaper than further similarity joins at or below these limits: distinct
# candidates for a single search, and remaining comparisons across all searches.
MAX_DIRECT_CANDIDATES = 32
FEW_COMPARISONS = 2_000_000

# Minimum (Jaccard, cosine) similarity per tier. A tier with no cosine threshold uses Jaccard only.
_TIERS = ((0.75, None), (0.5, 0.7), (0.3, 0.5), (0.15, 0.35))
_TOTALS = ("places", "names")
_DECIMALS = 4
_COSINE_ROUNDING = 1e-5


@dataclass(frozen=True)
class Weights:
    """Weights of the score components, each of which ranges from 0 to 1 before weighting."""

    distance: float = 1.0
    category: float = 0.5
    contact: float = 1.5
    spelling: float = 2.0
    meaning: float = 1.0

    def score(self, threshold_km: float) -> Column:
        """Return the weighted score expression. Requires the name similarity columns."""
        return (
            self.distance * scores.proximity_score(threshold_km)
            + self.category * scores.agrees("category").cast("int")
            + self.contact * scores.shares_contact().cast("int")
            + self.spelling * col("name_jaccard")
            + self.meaning * greatest("name_cosine", lit(0.0))
        )


def best_weighted_partners(
    nearby: NearbyPlaces, encoder: NameEncoder, weights: Weights
) -> DataFrame:
    """Return each FSQ place's match with the highest ``weighted_score`` and its candidate count.

    Scores are compared to four decimals, and ties are broken by lowest type and id. A negative
    weight invalidates the upper bounds, so in that case all pairs are compared.
    """
    features = *scores.SCORE_FEATURES, "name", "trigram_codes"
    if min(astuple(weights)) < 0:
        pairs, crowded_dfs = nearby.pairs(*features), []
    else:
        pairs, *crowded_dfs = nearby.apart_from_crowds(*features)
    score = weights.score(nearby.threshold_km)
    results = _best_pair_per_group(pairs, ["fsq_id"], encoder, score)
    if crowded_dfs:
        results = _CrowdedCellSearch(
            Cohorts(nearby.join), *crowded_dfs, encoder, score
        ).improve(results)
    best_cols = "best.osm_type", "best.osm_id", "-best.shortfall AS weighted_score"
    return results.selectExpr("fsq_id", *best_cols, "pairs AS candidates")


def _best_pair_per_group(
    pairs: DataFrame, group_cols: list[str], encoder: NameEncoder, score: Column
) -> DataFrame:
    """Return each group's ``pairs`` count and ``best`` pair, as a struct that sorts best first."""
    scored = with_name_similarities(pairs, encoder).withColumn("shortfall", -score)
    sort_key = (-scores.quantize(-col("shortfall"), _DECIMALS)).alias("standing")
    best = F.min(struct(sort_key, *OSM_ID, "shortfall")).alias("best")
    return scored.groupBy(*group_cols).agg(best, count("*").alias("pairs"))


def _merge_partial_results(*partial_results: DataFrame) -> DataFrame:
    per_place = union_all(partial_results).groupBy("fsq_id")
    return per_place.agg(F.min("best").alias("best"), F.sum("pairs").alias("pairs"))


class _CrowdedCellSearch:
    """Branch-and-bound search for the best matches of FSQ places in crowded cells.

    Each search scores a pair as if it matched only on that search's feature subset. This
    underestimates some pairs, but each pair also belongs to the search for its full set of
    matching features.
    """

    def __init__(
        self,
        cohorts: Cohorts,
        fsq: DataFrame,
        osm: DataFrame,
        encoder: NameEncoder,
        score: Column,
    ):
        self._cohorts = cohorts
        self._encoder = encoder
        self._score = score
        self._search = [*cohorts.identity("fsq"), "fsq_name"]
        members = cohorts.members(fsq.fillna("", "fsq_name"), "fsq")
        # Deduplicate OSM places by cohort and name, since only the lowest id can be a best match.
        name_groups = cohorts.members(osm, "osm").groupBy(
            *cohorts.identity("osm"), "osm_name"
        )
        first = F.min(struct(*OSM_ID, "osm_name", "osm_trigram_codes")).alias("first")
        self._members, self._namesakes = materialize_all(
            members.select("fsq_id", *self._search),
            name_groups.agg(first, count("*").alias("places")).drop("osm_name"),
        )
        self._partners = self._firsts(self._namesakes)

    def improve(self, results: DataFrame) -> DataFrame:
        """Merge crowded-cell matches into the existing ``best`` and ``pairs`` per ``fsq_id``."""
        cohorts = self._cohorts
        agg_exprs = map(
            expr, ["min(first) first", "sum(places) places", "count(*) names"]
        )
        fsq_cohorts, osm_cohorts = materialize_all(
            self._members.select(*cohorts.identity("fsq")).distinct(),
            self._namesakes.groupBy(*cohorts.identity("osm")).agg(*agg_exprs),
        )
        searches = self._searches(
            cohorts.meet_lumps(fsq_cohorts, osm_cohorts.drop("first"), _TOTALS)
        )
        candidate_totals = searches.filter(col(SUBSET) == 0).select(
            *self._search, "candidates"
        )
        counts = self._per_place(candidate_totals).selectExpr(
            "fsq_id", "NULL best", "candidates pairs"
        )

        # If a name has zero self-similarity, only distance and id determine the best match.
        is_blank = expr("name_jaccard = 0 AND name_cosine = 0")
        has_few_candidates = col("rivals") <= MAX_DIRECT_CANDIDATES
        direct_results = run_in_parallel(
            results.sparkSession,
            lambda: self._compare(searches.filter(is_blank), self._firsts(osm_cohorts)),
            lambda: self._compare(
                searches.filter(~is_blank & has_few_candidates), self._partners
            ),
        )
        results = materialize(_merge_partial_results(results, counts, *direct_results))
        searches = self._still_open(
            searches.filter(~is_blank & ~has_few_candidates), results
        )
        for min_jaccard, min_cosine in _TIERS:
            if (searches.agg(F.sum("rivals")).first()[0] or 0) <= FEW_COMPARISONS:
                break
            links = self._links(searches, min_jaccard, min_cosine)
            results = materialize(
                _merge_partial_results(
                    results, self._compare(searches, self._partners, links)
                )
            )
            upper_bounds = {"name_jaccard": min_jaccard, "name_cosine": min_cosine}
            capped_cols = {
                name: least(name, lit(bound)) for name, bound in upper_bounds.items()
            }
            searches = self._still_open(searches.withColumns(capped_cols), results)
        if searches.isEmpty():
            return results
        return _merge_partial_results(results, self._compare(searches, self._partners))

    def _searches(self, cohort_pairs: DataFrame) -> DataFrame:
        """Build one row per search with its best-case distance, similarities and candidate counts."""
        cohort_keys = self._cohorts.identity("fsq")
        stats = (
            "min(nearest_km) distance_km",
            "sum(names) rivals",
            "sum(places) candidates",
        )
        stats = cohort_pairs.groupBy(*cohort_keys).agg(*map(expr, stats))
        searches = (
            lookup_join(self._members, stats, cohort_keys, "inner")
            .drop("fsq_id")
            .distinct()
        )
        codes = trigram_codes(col("fsq_name"))
        self_match_cols = {
            "osm_name": col("fsq_name"),
            "osm_trigram_codes": col("fsq_trigram_codes"),
        }
        self_pairs = searches.withColumn("fsq_trigram_codes", codes).withColumns(
            self_match_cols
        )
        best_case = with_name_similarities(self_pairs, self._encoder).drop("osm_name")
        return materialize(best_case.withColumn("fsq_trigram_codes", codes))

    def _still_open(self, searches: DataFrame, results: DataFrame) -> DataFrame:
        """Keep searches whose upper bound ties or beats the current best of any of their places."""
        results_by_search = self._members.join(results, "fsq_id").groupBy(*self._search)
        worst = results_by_search.agg(
            expr(f"max(nvl(best.standing, {2**63 - 1})) AS worst")
        )
        best_case = self._cohorts.as_pairs(searches.join(worst, self._search))
        best_case = best_case.withColumn(
            "name_cosine", col("name_cosine") + _COSINE_ROUNDING
        )
        active = best_case.filter(
            -scores.quantize(self._score, _DECIMALS) <= col("worst")
        )
        return materialize(active.select(*searches.columns))

    def _links(
        self, searches: DataFrame, min_jaccard: float, min_cosine: float | None
    ) -> DataFrame:
        names = distinct_values_by_cell([searches, self._partners], "name")
        joins = [lambda: similar_names(*names, min_jaccard, [CELL_COLUMN])]
        if min_cosine is not None:
            joins.append(
                lambda: cosine_similarity_join(
                    *names, self._encoder, min_cosine, [CELL_COLUMN]
                )
            )
        link_cols = CELL_COLUMN, "left_name AS fsq_name", "right_name AS osm_name"
        link_dfs = run_in_parallel(searches.sparkSession, *joins)
        return materialize(
            union_all(links.selectExpr(*link_cols) for links in link_dfs).distinct()
        )

    def _compare(
        self, searches: DataFrame, candidates: DataFrame, links: DataFrame | None = None
    ) -> DataFrame:
        """Return each place's best candidate per search, limited to name ``links`` if given."""
        queries = searches.select(*self._search, "fsq_trigram_codes")
        pairs = self._cohorts.as_pairs(self._cohorts.meet(queries, candidates, links))
        best = materialize(
            _best_pair_per_group(pairs, self._search, self._encoder, self._score)
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "compared %d pairs in crowds", best.agg(F.sum("pairs")).first()[0] or 0
            )
        return self._per_place(best).selectExpr("fsq_id", "best", "0L AS pairs")

    def _per_place(self, per_search: DataFrame) -> DataFrame:
        return lookup_join(self._members, per_search, self._search, "inner")

    def _firsts(self, groups: DataFrame) -> DataFrame:
        return groups.select(*self._cohorts.identity("osm"), "first.*")
