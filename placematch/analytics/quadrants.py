"""Quadtree partitioning of the globe into boxes that each hold a limited number of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from placematch.operators.skew import lookup_join
from placematch.session import materialize, union_all

# Boxes at this depth are about one metre high.
MAX_DEPTH = 24

_DEPTHS_PER_PASS = (range(0, 13), range(13, 19), range(19, MAX_DEPTH + 1))
_AXIS_SPECS = {"x": ("lon", 360), "y": ("lat", 180)}


def build_quadtree_boxes(points: DataFrame, limit: int) -> DataFrame:
    """Recursively split boxes with more than ``limit`` located points and return the non-empty leaves.

    A point on a boundary is assigned to the east or north box. ``box_key`` has one digit per split:
    0 south-west, 1 south-east, 2 north-west, 3 north-east. Each pass aggregates several depths, and
    only points in boxes that still exceed the limit are carried into the next pass.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    cells = materialize(
        points.groupBy(
            *(expr(_max_depth_index_sql(axis)) for axis in _AXIS_SPECS)
        ).count()
    )
    parent_window = Window.partitionBy("depth", expr("x div 2"), expr("y div 2"))
    should_split = expr(f"places > {limit} AND depth < {MAX_DEPTH}")
    leaves = []
    for depths in _DEPTHS_PER_PASS:
        box_counts = (
            cells.withColumn("depth", explode(lit(list(depths))))
            .groupBy(
                "depth",
                *(
                    expr(f"{_index_at_depth_sql(axis, 'depth')} AS {axis}")
                    for axis in _AXIS_SPECS
                ),
            )
            .agg(F.sum("count").alias("places"))
            .withColumn("in_parent", F.sum("places").over(parent_window))
        )
        boxes = materialize(box_counts.filter(f"depth = 0 OR in_parent > {limit}"))
        leaves.append(boxes.filter(~should_split))
        to_split = boxes.filter(should_split & (col("depth") == depths[-1]))
        if to_split.isEmpty():
            break
        keyed_cells = cells.selectExpr(
            "*",
            *(f"{_index_at_depth_sql(a, depths[-1])} AS box_{a}" for a in _AXIS_SPECS),
        )
        to_split = to_split.selectExpr("x AS box_x", "y AS box_y")
        cells = materialize(
            lookup_join(keyed_cells, to_split, to_split.columns, "semi").drop(
                *to_split.columns
            )
        )
    append_digit_sql = (
        "concat(key, string(2 * getbit(y, depth - at - 1) + getbit(x, depth - at - 1)))"
    )
    return union_all(leaves).selectExpr(
        f"reduce(slice(sequence(0, depth), 1, depth), '', (key, at) -> {append_digit_sql}) AS box_key",
        "depth",
        *(
            f"{_lower_edge_sql(f'{axis} + {offset}', span, 'depth')} AS {bound}_{column}"
            for offset, bound in enumerate(("min", "max"))
            for axis, (column, span) in _AXIS_SPECS.items()
        ),
        "places",
        f"places > {limit} AS over_limit",
    )


def _lower_edge_sql(index: str, span: int, depth: int | str) -> str:
    """Return SQL for a box's lower edge in degrees, which is exactly representable as a double."""
    return f"(({index}) * {span}D / shiftleft(1, {depth}) - {span // 2})"


def _max_depth_index_sql(axis: str) -> str:
    column, span = _AXIS_SPECS[axis]
    approx_index = f"floor(({column} + {span // 2}) / {span} * {2**MAX_DEPTH})"
    # Correct for floating-point rounding, which can move a point just below an edge onto that edge.
    exact_index = f"{approx_index} - int({column} < {_lower_edge_sql(approx_index, span, MAX_DEPTH)})"
    return f"least({exact_index}, {2**MAX_DEPTH - 1}) AS {axis}"


def _index_at_depth_sql(axis: str, depth: int | str) -> str:
    return f"shiftright({axis}, {MAX_DEPTH} - {depth})"
