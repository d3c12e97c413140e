"""Count the points in distance rings around query points without enumerating all pairs.

Points are sorted along a Hilbert curve and packed into trees. Each tree node (``_lump``) stores
its bounding box and aggregated counts. A node that lies entirely within one ring of a query point
represents all of its points. Only nodes that intersect a ring boundary are expanded, one level at
a time. A dense cluster that no boundary crosses therefore costs one row per few thousand points,
and a boundary costs about the square root of the number of points. The counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placematch.functions.geo import EARTH_RADIUS_KM, unit_vector_sql
from placematch.operators.spatial_join import RadiusJoin
from placematch.session import materialize, task_count

# A row holds at most BRANCHING_FACTOR ** LEVELS points.
BRANCHING_FACTOR = 16
LEVELS = 3

AXES = "xyz"
# Distance on the unit sphere, well above any floating-point error; about six micrometres on Earth.
TOLERANCE = 1e-12

_CURVE_BITS = 20
_CURVE_STEPS_PER_RADIUS = 4096
_BOUNDS = ("min", "max")


@dataclass(frozen=True)
class BoundingBoxTree:
    """Spatial index on the right side of a fixed-radius join. Nodes sum the ``counts`` columns."""

    join: RadiusJoin
    counts: tuple[str, ...]

    def of(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build one tree per few thousand points with the same ``keys``, returned with those keys.

        The points are read twice, so they should be materialized.
        """
        nodes = self._lined_up(points, keys)
        nodes = nodes.withColumn(
            "_tree", F.expr(f"_number div {BRANCHING_FACTOR**LEVELS}")
        )
        nodes = nodes.repartition(*keys, "_tree")
        fields = [
            "min(_lump.point) AS point",
            *(f"sum(_lump.{name}) AS {name}" for name in self.counts),
            *(
                f"{bound}(_lump.{bound}_{axis}) AS {bound}_{axis}"
                for axis in AXES
                for bound in _BOUNDS
            ),
            "collect_list(_lump) AS parts",
        ]
        for _ in range(LEVELS):
            siblings = nodes.groupBy(
                *keys, "_tree", F.expr(f"_number div {BRANCHING_FACTOR} AS _number")
            )
            nodes = siblings.agg(F.expr(f"struct({', '.join(fields)}) AS _lump"))
        return materialize(nodes.select(*keys, "_lump"))

    def opened(self, joined: DataFrame, rings_km: Sequence[float] = ()) -> DataFrame:
        """Expand left rows joined to trees into pairs within the radius, with their ``counts``.

        The right point of a pair represents a tree node whose points all lie on the same side of
        each boundary in ``rings_km``. ``nearest_km`` is a lower bound on their distance.
        """
        left, right = self.join.left, self.join.right
        unit_vector = unit_vector_sql(f"{left}_lat", f"{left}_lon")
        distance_bounds = {
            "_begins": vector_length_sql(
                "greatest(_lump.min_{a} - _at_{a}, _at_{a} - _lump.max_{a}, 0)"
            ),
            "_ends": vector_length_sql(
                "greatest(_at_{a} - _lump.min_{a}, _lump.max_{a} - _at_{a})"
            ),
        }
        summary = {
            f"{right}_lat": "_lump.point.lat",
            f"{right}_lon": "_lump.point.lon",
            "nearest_km": f"greatest(_begins - {TOLERANCE}, 0) * {EARTH_RADIUS_KM}D",
            **{name: f"_lump.{name}" for name in self.counts},
        }
        crosses_boundary = " OR ".join(
            f"(_begins <= {boundary + TOLERANCE}D AND _ends >= {boundary - TOLERANCE}D)"
            for boundary in map(chord, [*rings_km, self.join.radius_km])
        )
        # An unexpanded node is null for the remaining levels and keeps its summary columns.
        children = {
            "_lump": f"explode_outer(if({crosses_boundary}, _lump.parts, NULL))"
        }
        refined_summary = {
            name: f"nvl2(_lump, {expr}, {name})" for name, expr in summary.items()
        }
        query_point = {
            f"_at_{axis}": coordinate for axis, coordinate in unit_vector.items()
        }
        for step in [
            query_point,
            distance_bounds,
            summary,
            *[children, distance_bounds, refined_summary] * LEVELS,
        ]:
            joined = joined.withColumns(
                {name: F.expr(expr) for name, expr in step.items()}
            )
        return self.join.within_radius(
            joined.drop("_lump", *query_point, *distance_bounds), keep_cell=True
        )

    def _lined_up(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one leaf node per point, with ``_number`` assigned in Hilbert order per key."""
        lat_col = f"{self.join.right}_lat"
        lon_col = f"{self.join.right}_lon"
        unit_vector = unit_vector_sql(lat_col, lon_col)
        fields = [
            f"struct({lat_col} AS lat, {lon_col} AS lon) AS point",
            *self.counts,
            *(
                f"{unit_vector[axis]} AS {bound}_{axis}"
                for axis in AXES
                for bound in _BOUNDS
            ),
        ]
        order = [*keys, "_on_curve"]
        indexed = points.withColumn(
            "_on_curve",
            F.expr(hilbert_index_sql(lat_col, lon_col, self.join.radius_km)),
        )
        sorted_points = indexed.repartitionByRange(
            task_count(points), *order
        ).sortWithinPartitions(order)
        leaf_exprs = (
            "monotonically_increasing_id() AS _number",
            f"struct({', '.join(fields)}) AS _lump",
        )
        return materialize(sorted_points.selectExpr(*keys, *leaf_exprs))


def chord(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def vector_length_sql(component_template: str) -> str:
    """Return SQL for a vector's length, given a template for its component along axis ``{a}``."""
    return f"sqrt({' + '.join(f'pow({component_template.format(a=axis)}, 2)' for axis in AXES)})"


def hilbert_index_sql(lat_col: str, lon_col: str, radius_km: float) -> str:
    """Return SQL for a point's Hilbert curve index, rotating or reflecting the grid at each bit.

    Each point is projected along the axis that faces it, so distortion is low even at the poles.
    """
    scale = _CURVE_STEPS_PER_RADIUS * EARTH_RADIUS_KM / radius_km
    template_args = unit_vector_sql(lat_col, lon_col) | {
        "is_polar": f"abs({lat_col}) > 45"
    }
    projected_x = "if({is_polar} OR abs({x}) < abs({y}), {x}, {y})".format(
        **template_args
    )
    projected_y = "if({is_polar}, {y}, {z})".format(**template_args)
    x_bit = "getbit(at.x, bit)"
    y_bit = "getbit(at.y, bit)"
    return f"""reduce(
        sequence({_CURVE_BITS - 1}, 0),
        struct(floor({projected_x} * {scale}D) AS x, floor({projected_y} * {scale}D) AS y, 0L AS place),
        (at, bit) -> struct(
            if({y_bit} = 1, at.x, at.y ^ -{x_bit}) AS x,
            if({y_bit} = 1, at.y, at.x ^ -{x_bit}) AS y,
            4 * at.place + ((3 * {x_bit}) ^ {y_bit}) AS place
        )
    ).place"""
