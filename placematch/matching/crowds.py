"""Find best matches and candidate counts in crowded cells without generating every pair.

A mall or a geocoder's default location can put very many places at the same coordinates. These
places are equally far from any candidate, so their scores differ only by which features match.
For each subset of the scoring features, places are therefore grouped by coordinates and by their
values for that subset, and only each group's representatives are compared. Each place is then
paired with the top candidates of its groups, which are guaranteed to include its best matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from placematch.functions import scores
from placematch.matching.cohorts import SUBSET, Cohorts
from placematch.matching.places import FSQ_ID, OSM_ID
from placematch.operators.ranking import top_per_group
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import RadiusJoin
from placematch.session import materialize_all, union_all

WEIGHTS = ["fsq_pairs", "fsq_supported", "osm_pairs"]

_ID_COLUMNS = {"fsq": FSQ_ID, "osm": OSM_ID}


class CrowdedPlaces:
    """Pairs the FSQ places that probe crowded cells with the OSM places located in them.

    Each group is represented by its ``depth`` members with the lowest ids, since ties are broken
    by lowest id.
    """

    def __init__(self, join: RadiusJoin, fsq: DataFrame, osm: DataFrame, depth: int):
        self._join, self._depth = join, depth
        sides = {"fsq": fsq, "osm": osm}
        cohorts = Cohorts(join)
        self._group = {side: cohorts.identity(side) for side in sides}
        self._own = {side: df.drop(*join.keys).columns for side, df in sides.items()}
        self._pair = [*join.on, *self._own["fsq"], *self._own["osm"], "distance_km"]
        members = materialize_all(
            *(cohorts.members(df, side) for side, df in sides.items())
        )
        self._members = dict(zip(sides, members))
        representatives = materialize_all(*map(self._leaders, sides))
        self._met = cohorts.meet(*representatives)

    def leading_pairs(self) -> DataFrame:
        """Return pairs of representatives, which include the top ``depth`` crowded-cell pairs."""
        return self._met.select(*self._pair).distinct()

    def contenders(self, connected: bool, rings_km: Sequence[float]) -> DataFrame:
        """Return the unscored rows for ``top_pair_candidates``."""
        # Count candidates with any matching feature by inclusion-exclusion over the subsets.
        total_expr = f"if({SUBSET} = 0, _partners, 0)"
        supported_expr = f"if({SUBSET} = 0, 0, if(bit_count({SUBSET}) % 2 = 1, _partners, -_partners))"
        pair_dfs = [
            self._inherited("fsq", "osm", rings_km).selectExpr(
                *self._pair, total_expr, supported_expr, "0L"
            ),
            self._inherited("osm", "fsq", rings_km).selectExpr(
                *self._pair, "0L", "0L", total_expr
            ),
        ]
        if connected:
            links = self._met.filter(col(SUBSET) != 0)
            pair_dfs.append(links.selectExpr(*self._pair, "0L", "0L", "0L"))
        combined = union_all(df.toDF(*self._pair, *WEIGHTS) for df in pair_dfs)
        return combined.groupBy(*self._pair).agg(
            *[F.sum(name).alias(name) for name in WEIGHTS]
        )

    def _leaders(self, side: str) -> DataFrame:
        members = self._members[side]
        group_cols = self._group[side]
        sizes = members.groupBy(*group_cols).agg(count("*").alias(f"_{side}_size"))
        representatives = top_per_group(
            members, group_cols, _ID_COLUMNS[side], self._depth, f"_{side}_rank"
        )
        return representatives.join(sizes, group_cols)

    def _inherited(
        self, side: str, other_side: str, rings_km: Sequence[float]
    ) -> DataFrame:
        """Join one side's places to their groups' top candidates and total ``_partners`` counts."""
        ring_index = sum(
            ((col("distance_km") >= km).cast("int") for km in rings_km), lit(0)
        )
        group_pairs = self._met.filter(f"_{side}_rank = 1").withColumn(
            "_ring", ring_index
        )
        ring_keys = [*self._group[side], "_ring"]
        order_by = [
            -scores.quantize(scores.proximity_score(self._join.radius_km)),
            *_ID_COLUMNS[other_side],
        ]
        candidates = group_pairs.select(
            *ring_keys, *self._own[other_side], "distance_km"
        )
        totals = group_pairs.filter(f"_{other_side}_rank = 1").groupBy(*ring_keys)
        best = top_per_group(
            candidates, ring_keys, order_by, self._depth, "_rank"
        ).join(totals.agg(F.sum(f"_{other_side}_size").alias("_total")), ring_keys)
        best = best.withColumn("_partners", expr("if(_rank = 1, _total, 0)"))
        return lookup_join(self._members[side], best, self._group[side], "inner")
