"""Cohorts: groups of places with identical coordinates and equal values for a feature subset.

All pairs between two joined cohorts have the same distance and match on at least that subset, so
crowded cells are joined per cohort instead of per place. Places at different coordinates belong to
different cohorts, but when only counts are needed, nearby ones are aggregated into a bounding box.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from placematch.functions.scores import SCORE_FEATURES
from placematch.operators.lumps import BoundingBoxTree
from placematch.operators.skew import salted_join
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin
from placematch.session import materialize

# Bitmask column with one bit set for each feature in the subset.
SUBSET = "_subset"


@dataclass(frozen=True)
class Cohorts:
    """Groups both sides of a radius join into cohorts, for every subset of ``features``."""

    join: RadiusJoin
    features: tuple[str, ...] = SCORE_FEATURES

    @property
    def keys(self) -> list[str]:
        """The join keys between cohorts."""
        return [*self.join.keys, SUBSET, *self._values]

    def identity(self, side: str) -> list[str]:
        """Return the columns that uniquely identify a cohort on the given side."""
        return [*self.keys, f"{side}_lat", f"{side}_lon"]

    def members(self, places: DataFrame, side: str) -> DataFrame:
        """Emit each place once per subset of its non-empty features, with the ``keys`` columns."""
        subsets = range(2 ** len(self.features))
        stack_args = []
        for subset in subsets:
            stack_args.append(str(subset))
            for bit, name in enumerate(self.features):
                stack_args.append(
                    f"nullif({side}_{name}, '')" if subset >> bit & 1 else "''"
                )
        aliases = ", ".join([SUBSET, *self._values])
        stacked = places.selectExpr(
            "*", f"stack({len(subsets)}, {', '.join(stack_args)}) AS ({aliases})"
        )
        return stacked.dropna(subset=self._values)

    def meet(
        self, left: DataFrame, right: DataFrame, links: DataFrame | None = None
    ) -> DataFrame:
        """Join materialized inputs on ``keys`` and keep the pairs within the radius.

        If given, ``links`` restricts the pairs as in ``join_through_links``.
        """
        return self.join.within_radius(self._joined(left, right, links), keep_cell=True)

    def meet_lumps(
        self,
        left: DataFrame,
        right: DataFrame,
        count_cols: Sequence[str],
        rings_km: Sequence[float] = (),
        links: DataFrame | None = None,
    ) -> DataFrame:
        """Join like ``meet``, with the right side aggregated by ``BoundingBoxTree``.

        Right rows that differ only in coordinates and ``count_cols`` are aggregated together.
        """
        bbox_tree = BoundingBoxTree(self.join, tuple(count_cols))
        side = self.join.right
        trees = bbox_tree.of(
            right, right.drop(f"{side}_lat", f"{side}_lon", *count_cols).columns
        )
        return bbox_tree.opened(self._joined(left, trees, links), rings_km)

    def as_pairs(self, cohort_pairs: DataFrame) -> DataFrame:
        """Add feature columns for both sides that match on exactly the row's subset."""
        feature_cols = {
            f"{side}_{name}": expr(f"if(getbit({SUBSET}, {bit}) = 1, _{name}, NULL)")
            for bit, name in enumerate(self.features)
            for side in (self.join.left, self.join.right)
        }
        return cohort_pairs.withColumns(feature_cols)

    def exactly(self, at_least_counts: DataFrame, count_col: str) -> DataFrame:
        """Expand counts of pairs matching on at least a subset into inclusion-exclusion terms.

        Summing the signed terms per subset gives the number of pairs matching on exactly that subset.
        """
        masks = explode(sequence(lit(0), col(SUBSET)))
        terms = at_least_counts.withColumn("_part", masks).filter(
            f"_part & {SUBSET} = _part"
        )
        signed_count = expr(
            f"if(bit_count({SUBSET} ^ _part) % 2 = 0, {count_col}, -{count_col})"
        )
        return terms.withColumns({count_col: signed_count, SUBSET: col("_part")}).drop(
            "_part"
        )

    def _joined(
        self, left: DataFrame, right: DataFrame, links: DataFrame | None
    ) -> DataFrame:
        if links is None:
            return salted_join(left, right, self.keys)
        return join_through_links(left, links, right)

    @property
    def _values(self) -> list[str]:
        return [f"_{name}" for name in self.features]


def distinct_values_by_cell(
    crowded_dfs: Sequence[DataFrame], feature: str
) -> list[DataFrame]:
    """Return a feature's distinct non-null values per cell as ``name``, for FSQ and for OSM."""
    return [
        places.selectExpr(CELL_COLUMN, f"{side}_{feature} AS name").dropna().distinct()
        for places, side in zip(crowded_dfs, ("fsq", "osm"))
    ]


def join_through_links(
    left: DataFrame, links: DataFrame, right: DataFrame
) -> DataFrame:
    """Join three materialized DataFrames in order, each time on all common columns."""

    def natural_join(df: DataFrame, other_df: DataFrame) -> DataFrame:
        join_keys = [name for name in df.columns if name in other_df.columns]
        return salted_join(df, other_df, join_keys)

    return natural_join(materialize(natural_join(left, links)), right)
