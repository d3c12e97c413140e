"""Generate, score and rank candidate pairs of nearby FSQ and OSM places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from placematch.functions import scores
from placematch.functions.geo import threshold_to_km
from placematch.functions.names import jaccard
from placematch.functions.reuse import settled
from placematch.functions.scores import (
    DEFAULT_THRESHOLD_M,
    SCORE_COLUMNS,
    SCORE_FEATURES,
)
from placematch.matching.crowds import WEIGHTS, CrowdedPlaces
from placematch.matching.places import FSQ_ID, OSM_ID, PAIR_ID, Snapshots
from placematch.operators.greedy_matching import mutual_best_edges
from placematch.operators.ranking import add_row_numbers, add_row_numbers_skew_aware
from placematch.operators.skew import HotKeys
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import run_in_parallel, materialize_all


def with_scores(pairs: DataFrame, threshold_km: float | str) -> DataFrame:
    """Add the two agreement flags and ``score``, the sum of the flags and the pair's proximity."""
    flagged = pairs.select(
        "*",
        scores.agrees("category").cast("int").alias("category_score"),
        scores.shares_contact().cast("int").alias("phone_website_score"),
    )
    return flagged.withColumn("score", scores.rule_score(threshold_km))


def with_name_jaccard(pairs: DataFrame) -> DataFrame:
    """Replace the ``trigram_codes`` of both places with their Jaccard similarity, ``name_jaccard``."""
    code_columns = "fsq_trigram_codes", "osm_trigram_codes"
    compared = pairs.withColumn("name_jaccard", jaccard(*map(col, code_columns))).drop(
        *code_columns
    )
    return settled(compared, "name_jaccard")


def rank_order() -> list[Column | str]:
    """Return the sort order for ranking pairs: highest score first, with ties broken by id."""
    return [-scores.quantize(col("score")), *PAIR_ID]


def mutual_best_pairs(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the supported pairs in which each place is the other's top-ranked candidate."""
    pairs = scored.filter(scores.can_outrank_supported()).select(
        *PAIR_ID, *SCORE_COLUMNS, *extra_columns
    )
    return mutual_best_edges(pairs, FSQ_ID, OSM_ID, rank_order()).filter(
        scores.is_supported()
    )


def top_pair_candidates(
    join: RadiusJoin,
    fsq: DataFrame,
    osm: DataFrame,
    hot_keys: HotKeys,
    depth: int = 1,
    connected: bool = False,
    rings_km: Sequence[float] = (),
) -> DataFrame:
    """Return scored pairs of two prefixed sides, including at least the top ``depth`` of every place.

    In crowded cells most pairs are pruned, and the remaining rows are weighted to account for them:
    summed per place, ``fsq_pairs`` and ``osm_pairs`` count all its pairs and ``fsq_supported``
    its supported pairs. This also holds after filtering to rows closer than any one of ``rings_km``.
    With ``connected``, the supported rows form the same connected components as all supported pairs.
    """
    one = lit(1)
    is_supported = scores.agrees("category") | scores.shares_contact()
    weights = {
        name: value.cast("bigint")
        for name, value in zip(WEIGHTS, (one, is_supported, one))
    }
    if not hot_keys:
        return with_scores(
            join.pairs(fsq, osm, hot_keys).withColumns(weights), join.radius_km
        )
    regular_pairs, crowded_fsq, crowded_osm = join.apart_from_crowds(fsq, osm, hot_keys)
    crowded_pairs = CrowdedPlaces(join, crowded_fsq, crowded_osm, depth).contenders(
        connected, rings_km
    )
    return with_scores(
        regular_pairs.withColumns(weights).unionByName(crowded_pairs), join.radius_km
    )


class NearbyPlaces:
    """Candidate pairs of deduplicated places that are strictly closer than a distance threshold.

    Jobs that reuse the places after pairing should list the additional features they need in
    ``store``. The places are then computed once and materialized in the shared directory.
    """

    def __init__(
        self,
        snapshots: Snapshots,
        threshold_m: float = DEFAULT_THRESHOLD_M,
        store: Sequence[str] | None = None,
    ):
        self.snapshots = snapshots
        self.threshold_km = threshold_to_km(threshold_m)
        self.join = RadiusJoin(self.threshold_km, "fsq", "osm")
        self._stored = None
        if store is None:
            self.crowded = self._crowded_cells()
        else:
            self.crowded, self._stored = run_in_parallel(
                snapshots.fsq_raw.sparkSession,
                self._crowded_cells,
                lambda: materialize_all(*self.sides(*SCORE_FEATURES, *store)),
            )

    def _crowded_cells(self) -> HotKeys:
        return self.join.crowded_cells(
            self.snapshots.fsq_raw.selectExpr("lat AS fsq_lat", "lng AS fsq_lon"),
            self.snapshots.osm_raw.selectExpr("lat AS osm_lat", "lon AS osm_lon"),
        )

    def sides(self, *features: str) -> tuple[DataFrame, DataFrame]:
        """Return the FSQ and OSM places with coordinate and feature columns prefixed by source."""
        columns = dict.fromkeys(["lat", "lon", *features])
        if self._stored is None:
            fsq = self.snapshots.fsq(*columns)
            osm = self.snapshots.osm(*columns)
            return prefixed(fsq, "fsq"), prefixed(osm, "osm")
        fsq, osm = self._stored
        return (
            fsq.select(*FSQ_ID, *[f"fsq_{name}" for name in columns]),
            osm.select(*OSM_ID, *[f"osm_{name}" for name in columns]),
        )

    def pairs(self, *features: str) -> DataFrame:
        """Return every pair with ``distance_km`` and the ids, coordinates and features of both places.

        Features are carried through the spatial join, so the pairs, which outnumber the places, are
        never shuffled to look them up.
        """
        return self.join.pairs(*self.sides(*features), self.crowded)

    def apart_from_crowds(self, *features: str) -> list[DataFrame]:
        """Return the ``pairs`` of regular cells, then the materialized join inputs of any crowded cells."""
        if not self.crowded:
            return [self.pairs(*features)]
        regular_pairs, *crowded_sides = self.join.apart_from_crowds(
            *self.sides(*features), self.crowded
        )
        return [regular_pairs, *materialize_all(*crowded_sides)]

    def scored(self, *features: str) -> DataFrame:
        """Return the ``pairs`` with their rule scores."""
        return with_scores(self.pairs(*SCORE_FEATURES, *features), self.threshold_km)

    def contenders(self, **options) -> DataFrame:
        """Return the ``top_pair_candidates`` of these places, forwarding ``options``."""
        sides = self.sides(*SCORE_FEATURES)
        if self.crowded and self._stored is None:
            sides = materialize_all(*sides)
        return top_pair_candidates(self.join, *sides, self.crowded, **options)

    def ranked(self, pairs: DataFrame, **partition_keys: Sequence[str]) -> DataFrame:
        """Rank each place's scored pairs from 1, adding one column per keyword, e.g. ``fsq_rank=FSQ_ID``."""
        if self.crowded:
            return add_row_numbers_skew_aware(pairs, rank_order(), **partition_keys)
        for rank_column, partition_key in partition_keys.items():
            pairs = add_row_numbers(pairs, partition_key, rank_order(), rank_column)
        return pairs
