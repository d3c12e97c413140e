"""Exact great-circle distance join, implemented as an equi-join on grid cells.

Points are projected onto the unit sphere and indexed in a 3D grid of cubic cells, so the poles and
the antimeridian need no special handling. Each right row is assigned to the cell that contains it.
Each left row is replicated to every cell within its search radius, about two on average. Any pair
within the radius therefore matches in exactly one cell, and is then filtered on exact distance.

A side with the prefix ``p`` has its coordinates in ``p_lat`` and ``p_lon``. Rows with missing or
out-of-range coordinates are excluded from the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from placematch.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_located,
    unit_vector_sql,
)
from placematch.operators import skew
from placematch.operators.skew import HotKeys

CELL_COLUMN = "_cell"

# Larger cells mean less replication of left rows but more comparisons per cell.
_CUBE_SIDE_IN_RADII = 8

# Pads the search radius to absorb floating-point error; about six micrometres.
_FLOAT_TOLERANCE = 1e-12


def prefixed(rows: DataFrame, prefix: str, *unchanged: str) -> DataFrame:
    """Prefix column names to avoid collisions with the other side of a join."""
    exempt_cols = [
        name
        for name in rows.columns
        if name in unchanged or name.startswith(f"{prefix}_")
    ]
    return rows.toDF(
        *[name if name in exempt_cols else f"{prefix}_{name}" for name in rows.columns]
    )


def fine_grid_cell(lat: str, lon: str, radius_km: float) -> Column:
    """Return a point's cell in a grid where any two points in a cell are within ``radius_km``."""
    chord = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    cell_size = 0.99 * chord / math.sqrt(3)
    indices = [
        f"floor({coord} / {cell_size}D) AS {axis}"
        for axis, coord in unit_vector_sql(lat, lon).items()
    ]
    return expr(f"struct({', '.join(indices)})")


@dataclass(frozen=True)
class RadiusJoin:
    """Spatial join of left and right rows that are strictly closer than ``radius_km``.

    ``left`` and ``right`` are the column prefixes of the two sides. ``on`` lists additional
    equi-join keys. The radius is a number, or the name of one of those key columns if it varies
    by group. The cell side length, ``side_in_radii``, must exceed two radii.
    """

    radius_km: float | str
    left: str
    right: str
    on: tuple[str, ...] = ()
    side_in_radii: int = _CUBE_SIDE_IN_RADII

    def pairs(
        self, left: DataFrame, right: DataFrame, hot_cells: HotKeys | None = None
    ) -> DataFrame:
        """Return one row per matching pair, with all columns of both sides and ``distance_km``.

        Hot cells are salted across tasks. Detecting them takes an extra scan of both inputs;
        pass ``hot_cells`` if they can be computed from cheaper data with the same coordinates.
        """
        if hot_cells is None:
            hot_cells = self.crowded_cells(left, right)
        return self.within_radius(
            hot_cells.pair_up(self.visits(left), self.homes(right))
        )

    def apart_from_crowds(
        self, left: DataFrame, right: DataFrame, hot_cells: HotKeys
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the pairs in non-skewed cells, then the unjoined left and right rows of hot cells.

        Intended for callers that need only some pairs and can find them faster in hot cells.
        """
        left_df, hot_left_df = hot_cells.split(self.visits(left))
        right_df, hot_right_df = hot_cells.split(self.homes(right))
        non_skewed_pairs = self.within_radius(
            left_df.join(right_df.hint("merge"), self.keys)
        )
        return non_skewed_pairs, hot_left_df, hot_right_df

    def probe(self, batch_df: DataFrame, table_df: DataFrame) -> DataFrame:
        """Return the ``pairs`` between a materialized batch and a much larger table.

        A batch with a low enough row count is broadcast, so the table is scanned but not shuffled.
        """
        exploded_df = self.visits(batch_df)
        if exploded_df.count() > skew.MAX_BROADCAST_ROWS:
            return self.pairs(batch_df, table_df)
        return self.within_radius(
            self.homes(table_df).join(broadcast(exploded_df), self.keys)
        )

    def crowded_cells(self, left: DataFrame, right: DataFrame | None) -> HotKeys:
        """Detect hot cells, where either side has too many rows for one task to compare."""
        key_transforms = self.visits, self.homes
        return HotKeys.find(
            left, right, self.keys, skew.PAIRING_SLICE_ROWS, key_transforms
        )

    @property
    def keys(self) -> list[str]:
        """The join keys for the outputs of ``visits`` and ``homes``."""
        return [*self.on, CELL_COLUMN]

    def homes(self, right: DataFrame) -> DataFrame:
        """Assign each right row with valid coordinates to the cell that contains it."""
        lat_lon = f"{self.right}_lat", f"{self.right}_lon"
        cell_sql = ", ".join(
            f"floor({coord} / {self._side})"
            for coord in unit_vector_sql(*lat_lon).values()
        )
        return right.filter(is_located(*lat_lon)).selectExpr(
            "*", f"xxhash64({cell_sql}) AS {CELL_COLUMN}"
        )

    def visits(self, left: DataFrame) -> DataFrame:
        """Explode each left row with valid coordinates into one row per candidate cell."""
        lat_lon = f"{self.left}_lat", f"{self.left}_lon"
        cell_bounds = [
            f"floor(({coord} {sign} {self._reach}) / {self._side}) AS _{axis}_{bound}"
            for axis, coord in unit_vector_sql(*lat_lon).items()
            for bound, sign in (("low", "-"), ("high", "+"))
        ]
        corner_cells = ", ".join(
            f"xxhash64(_x_{x}, _y_{y}, _z_{z})"
            for x, y, z in product(("low", "high"), repeat=3)
        )
        return (
            left.filter(is_located(*lat_lon))
            .selectExpr("*", *cell_bounds)
            .selectExpr(
                *left.columns,
                f"explode(array_distinct(array({corner_cells}))) AS {CELL_COLUMN}",
            )
        )

    def within_radius(
        self, candidates: DataFrame, keep_cell: bool = False
    ) -> DataFrame:
        """Add ``distance_km`` to the candidate pairs and keep those within the radius."""
        left, right = self.left, self.right
        distance = distance_km(
            f"{left}_lat", f"{left}_lon", f"{right}_lat", f"{right}_lon"
        )
        # Prefilter on latitude difference to drop most candidates before any trigonometry.
        max_lat_diff = (
            f"degrees({self._radius} / {EARTH_RADIUS_KM}D + {_FLOAT_TOLERANCE})"
        )
        pairs = (
            candidates.filter(f"abs({left}_lat - {right}_lat) <= {max_lat_diff}")
            .withColumn("distance_km", distance)
            .filter(f"distance_km < {self._radius}")
        )
        return pairs if keep_cell else pairs.drop(CELL_COLUMN)

    @property
    def _radius(self) -> str:
        return (
            self.radius_km
            if isinstance(self.radius_km, str)
            else f"{float(self.radius_km)}D"
        )

    @property
    def _reach(self) -> str:
        """The SQL expression for the radius as a chord length on the unit sphere."""
        return f"(2 * sin(least({self._radius} / {2 * EARTH_RADIUS_KM}D, pi() / 2)) + {_FLOAT_TOLERANCE})"

    @property
    def _side(self) -> str:
        return f"({self.side_in_radii} * {self._reach})"
