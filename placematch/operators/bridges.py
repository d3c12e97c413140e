"""Find the bridges of a graph (edges on no cycle) and the total node weight on each side of them.

Components that fit in one task use depth-first search. Larger ones take a number of Spark
iterations logarithmic in their size, regardless of diameter. An Euler tour of a spanning tree
visits each subtree contiguously, so subtree sums are differences of suffix sums along the tour,
computed by pointer doubling (Tarjan and Vishkin, 1985). Every non-tree edge marks both endpoints
with the same 128-bit hash, so a subtree's marks XOR to zero if no such edge leaves it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, explode, expr, struct

from placematch.operators.components import connected_components, with_components
from placematch.operators.groups import map_groups
from placematch.operators.ranking import add_row_numbers_skew_aware
from placematch.operators.skew import lookup_join
from placematch.session import materialize, union_all

MAX_EDGES_PER_TASK = 1_000_000

_ENDPOINT_COLUMNS = ["left", "right"]
_BRIDGES_SCHEMA = (
    "component string, left string, right string, left_side bigint, right_side bigint"
)
_MARK_COLUMNS = ["mark_0", "mark_1"]


def find_bridges(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each bridge's ``left``, ``right`` and ``component``, and the weight on each side.

    ``edges`` should be materialized and hold distinct pairs of string keys with no self-loops,
    plus the positive endpoint weights ``left_weight`` and ``right_weight``. Each component is
    labelled with its minimum key.
    """
    edges = with_components(
        edges.select(*_ENDPOINT_COLUMNS, "left_weight", "right_weight")
    )
    large_components = (
        edges.groupBy("component").count().filter(col("count") > max_edges_per_task)
    )
    if large_components.isEmpty():
        return map_groups(edges, "component", [], _search, _BRIDGES_SCHEMA)
    small_edges, large_edges = (
        lookup_join(edges, large_components, ["component"], how)
        for how in ("anti", "semi")
    )
    return map_groups(small_edges, "component", [], _search, _BRIDGES_SCHEMA).union(
        _find_bridges_by_euler_tour(materialize(large_edges))
    )


def _search(edges: Iterable) -> Iterator[tuple]:
    """Yield the bridges of one component by DFS: tree edges whose subtree no back edge leaves."""
    adjacency, subtree_weight = defaultdict(list), {}
    for edge in edges:
        adjacency[edge.left].append((edge.right, edge))
        adjacency[edge.right].append((edge.left, edge))
        subtree_weight |= {edge.left: edge.left_weight, edge.right: edge.right_weight}
    total_weight = sum(subtree_weight.values())
    root = edge.component
    depth = {root: 0}
    low_link = {root: 0}
    stack = [(root, None, iter(adjacency[root]))]
    while stack:
        node, parent_edge, neighbours = stack[-1]
        for neighbour, edge in neighbours:
            if neighbour not in depth:
                depth[neighbour] = low_link[neighbour] = len(stack)
                stack.append((neighbour, edge, iter(adjacency[neighbour])))
                break
            if edge is not parent_edge:
                low_link[node] = min(low_link[node], depth[neighbour])
        else:
            stack.pop()
            if stack:
                parent = stack[-1][0]
                low_link[parent] = min(low_link[parent], low_link[node])
                subtree_weight[parent] += subtree_weight[node]
                if low_link[node] == depth[node]:
                    left_side = (
                        subtree_weight[node]
                        if node == parent_edge.left
                        else total_weight - subtree_weight[node]
                    )
                    yield root, parent_edge.left, parent_edge.right, left_side, total_weight - left_side


def _find_bridges_by_euler_tour(edges: DataFrame) -> DataFrame:
    tree_edges = _spanning_forest(edges)
    tour = _tour_suffix_sums(
        _build_euler_tour(
            *(
                edges.join(tree_edges, _ENDPOINT_COLUMNS, how)
                for how in ("semi", "anti")
            )
        )
    )
    totals = tour.groupBy("component").agg(F.max("weight").alias("total"))
    forward_arcs = tour.withColumnsRenamed({"tail": "left", "head": "right"}).join(
        tree_edges, _ENDPOINT_COLUMNS, "semi"
    )
    reverse_arcs = tour.selectExpr(
        "head AS left", "tail AS right", "weight AS back_weight", *_MARK_COLUMNS
    )
    bridges = lookup_join(
        materialize(
            forward_arcs.join(reverse_arcs, [*_ENDPOINT_COLUMNS, *_MARK_COLUMNS])
        ),
        totals,
        ["component"],
    )
    # Between its two traversals of an edge, the tour visits the subtree below that edge.
    right_side = "pmod(weight - back_weight, total)"
    return bridges.selectExpr(
        "component", *_ENDPOINT_COLUMNS, f"total - {right_side}", right_side
    )


def _spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a spanning forest with Boruvka's algorithm.

    In each iteration every tree selects its minimum outgoing edge, which at least halves the
    number of trees.
    """
    active_edges = edges.selectExpr(*_ENDPOINT_COLUMNS, "left AS a", "right AS b")
    forest = []
    while not active_edges.isEmpty():
        min_edge = expr(
            "min(struct(xxhash64(left, right) AS lot, left, right, a, b)) AS edge"
        )
        selected_edges = (
            active_edges.withColumn("tree", explode(array("a", "b")))
            .groupBy("tree")
            .agg(min_edge)
        )
        forest.append(materialize(selected_edges.select("edge.*").distinct()))
        labels = materialize(connected_components(forest[-1].select("a", "b")))
        for endpoint in "ab":
            active_edges = lookup_join(
                active_edges, labels.toDF(endpoint, "merged"), [endpoint]
            ).drop(endpoint)
            active_edges = active_edges.withColumnRenamed("merged", endpoint)
        active_edges = materialize(active_edges.filter("a != b"))
    return union_all(forest).select(*_ENDPOINT_COLUMNS)


def _build_euler_tour(tree_edges: DataFrame, non_tree_edges: DataFrame) -> DataFrame:
    """Return each direction of each tree edge as an ``arc``, with the ``next`` arc of the tour.

    The tour leaves a node by the edge that follows its incoming edge, wrapping around to the
    first edge once per node. The arc that wraps carries the node's weight and marks, and at the
    root it ends the tour.
    """
    arcs_sql = "stack(2, left, right, right_weight, right, left, left_weight) (tail, head, weight)"
    arcs = add_row_numbers_skew_aware(
        tree_edges.selectExpr("component", arcs_sql), ["tail"], way_in=["head"]
    )
    arcs = materialize(add_row_numbers_skew_aware(arcs, ["head"], way_out=["tail"]))
    hashes = (
        f"xxhash64({seed}, left, right) AS {name}"
        for seed, name in enumerate(_MARK_COLUMNS)
    )
    marks = non_tree_edges.selectExpr("explode(array(left, right)) AS head", *hashes)
    nodes = arcs.select("head", "way_in").unionByName(marks, allowMissingColumns=True)
    xor_aggs = (bit_xor(name).alias(name) for name in _MARK_COLUMNS)
    nodes = nodes.groupBy("head").agg(F.max("way_in").alias("ways"), *xor_aggs)
    next_arc = "struct(head AS node, way_in % ways + 1 AS way)"
    return lookup_join(arcs, nodes, ["head"]).selectExpr(
        *["component", "tail", "head", "struct(tail AS node, way_out AS way) AS arc"],
        f"if(head = component AND way_in = ways, NULL, {next_arc}) AS next",
        *(
            f"if(way_in = ways, nvl({name}, 0L), 0) AS {name}"
            for name in ("weight", *_MARK_COLUMNS)
        ),
    )


def _tour_suffix_sums(tour: DataFrame) -> DataFrame:
    """Accumulate weight and marks from each arc to the end of its tour, using pointer doubling."""
    tour = materialize(tour)
    while not tour.filter("next IS NOT NULL").isEmpty():
        successors = tour.select("arc", struct("next", "weight", *_MARK_COLUMNS)).toDF(
            "next", "rest"
        )
        updates = {name: expr(f"{name} ^ rest.{name}") for name in _MARK_COLUMNS}
        updates |= {"weight": expr("weight + rest.weight"), "next": col("rest.next")}
        updated_arcs = tour.join(successors, "next").withColumns(updates).drop("rest")
        tour = materialize(
            updated_arcs.unionByName(tour.filter("next IS NULL")).hint("rebalance")
        )
    return tour
