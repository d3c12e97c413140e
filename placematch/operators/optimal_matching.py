"""Maximum-weight bipartite matching, solved per connected component.

Components are independent, so they are solved in parallel, each with its own ``Market``.
Components too large for a single task use the distributed ``auction`` algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from placematch.operators.auction import auction
from placematch.operators.groups import map_groups
from placematch.operators.market import NO_ITEM, Market
from placematch.operators.ranking import first_per_group
from placematch.operators.skew import lookup_join
from placematch.session import materialize

EDGES_PER_TASK = 100_000

_EDGE_COLUMNS = ["component", "left", "right", "weight"]
_SIZE_COLUMNS = ["left_size", "right_size"]
_MATCHING_SCHEMA = (
    "component string, left string, right string, weight double, times bigint"
)


def uncontested_matching(edges: DataFrame) -> DataFrame:
    """Match the components in which all nodes on one side have distinct best partners.

    Assigning each of those nodes its highest-weight edge is optimal. This resolves single edges,
    star graphs and most shopping malls without a search, and ``edges`` only needs to contain each
    node's best edge.
    """
    both_directions = "stack(2, 0, left, right, 1, right, left) AS (side, node, wanted)"
    best_edges = edges.selectExpr(*_EDGE_COLUMNS, both_directions)
    best_edges = materialize(
        first_per_group(best_edges, ["node"], [desc("weight"), "wanted"])
    )
    in_degrees = best_edges.groupBy("component", "side", "wanted").count()
    max_in_degrees = in_degrees.groupBy("component", "side").agg(
        F.max("count").alias("suitors")
    )
    uncontested = (
        max_in_degrees.filter("suitors = 1")
        .groupBy("component")
        .agg(F.min("side").alias("side"))
    )
    return lookup_join(best_edges, uncontested, ["component", "side"], "semi").select(
        *_EDGE_COLUMNS
    )


def optimal_matching(
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    spots: DataFrame | None = None,
) -> DataFrame:
    """Return the edges of a maximum-weight matching.

    ``edges`` must be materialized and have ``component``, ``left``, ``right`` and ``weight``.
    Node IDs are strings, and no ID may appear on both sides. Nodes may stay unmatched. The optional
    ``left_size`` and ``right_size`` give the number of identical nodes an ID represents, and the
    output column ``times`` is how many of them an edge matches. ``spots`` speeds up ``auction``.
    """
    size_cols = (
        name if name in edges.columns else lit(1).alias(name) for name in _SIZE_COLUMNS
    )
    edges = edges.select(*_EDGE_COLUMNS, *size_cols)
    large_components = (
        edges.groupBy("component").count().filter(col("count") > edges_per_task)
    )
    if large_components.isEmpty():
        return _solve_components(edges)
    small_df, large_df = (
        lookup_join(edges, large_components, ["component"], how)
        for how in ("anti", "semi")
    )
    return _solve_components(small_df).unionByName(auction(large_df, spots))


def _solve_components(edges: DataFrame) -> DataFrame:
    return map_groups(
        edges, "component", ["left", "right"], _best_matching, _MATCHING_SCHEMA
    )


def _best_matching(edges: Iterable) -> Iterator[tuple]:
    """Yield the edges of a maximum-weight matching for one component."""
    market, left_sizes = Market(), {}
    for edge in edges:
        market.put_up(edge.right, edge.right_size)
        market.options.setdefault(edge.left, {NO_ITEM: 0.0})[edge.right] = edge.weight
        left_sizes[edge.left] = edge.left_size
    for left, size in left_sizes.items():
        market.admit(left, size)
    for left, right, match_count in market.deals():
        yield edge.component, left, right, market.options[left][right], match_count
