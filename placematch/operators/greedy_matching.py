"""Greedy one-to-one matching: accept edges in a given order if both endpoints are unmatched."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from placematch.operators.components import with_components
from placematch.operators.ranking import (
    Order,
    first_per_group,
    add_row_numbers_by_range,
)
from placematch.operators.skew import lookup_join
from placematch.session import materialize, union_all

MAX_EDGES_PER_TASK = 1_000_000


def mutual_best_edges(
    edges: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the edges that rank first by ``order`` at both of their endpoints.

    ``left_keys`` and ``right_keys`` are the columns that identify the two endpoints. The edges
    are read once, and each task emits a single edge per endpoint.
    """
    endpoint_cols = {
        f"_end_{name}": expr(f"if(_is_left, {name}, NULL)") for name in left_keys
    }
    endpoint_cols |= {
        f"_end_{name}": expr(f"if(_is_left, NULL, {name})") for name in right_keys
    }
    exploded_edges = edges.selectExpr("*", "explode(array(true, false)) AS _is_left")
    best_edges = first_per_group(
        exploded_edges.withColumns(endpoint_cols), list(endpoint_cols), order
    )
    endpoint_counts = best_edges.groupBy(*edges.columns).agg(count("*").alias("_ends"))
    return endpoint_counts.filter("_ends = 2").drop("_ends")


def greedy_matching(
    edges: DataFrame, order: Order, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the edges that a sequential greedy scan in ``order`` would accept.

    Endpoints are string keys in the ``left`` and ``right`` columns, and no key is used on both
    sides. Connected components are processed in parallel. Those too large for one task alternate
    between scanning their first ``max_edges_per_task`` edges and accepting mutual best edges;
    both steps accept only edges that the sequential scan would.
    """

    def scan_components(active_edges: DataFrame) -> DataFrame:
        large_components = (
            active_edges.groupBy("component")
            .count()
            .filter(col("count") > max_edges_per_task)
        )
        if not large_components.isEmpty():
            small_edges, large_edges = (
                lookup_join(active_edges, large_components, ["component"], how)
                for how in ("anti", "semi")
            )
            numbered = add_row_numbers_by_range(
                large_edges, ["component"], order, "_position"
            )
            top_edges = numbered.filter(col("_position") <= max_edges_per_task).drop(
                "_position"
            )
            active_edges = small_edges.unionByName(top_edges)
        return _accept_edges_greedily(active_edges.repartition("component"), order)

    def match_mutual_best(active_edges: DataFrame) -> DataFrame:
        return mutual_best_edges(
            active_edges.drop("component"), ["left"], ["right"], order
        )

    edges = with_components(materialize(edges))
    accepted = []
    for step in cycle([scan_components, match_mutual_best]):
        accepted.append(materialize(step(edges)))
        for side in ("left", "right"):
            edges = materialize(
                lookup_join(edges, accepted[-1].select(side), [side], "anti")
            )
        if edges.isEmpty():
            return union_all(accepted)


def _accept_edges_greedily(edges: DataFrame, order: Order) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, matched_nodes = None, set()
        for batch in batches:
            accept_mask = []
            columns = (
                batch[name].to_pylist() for name in ("component", "left", "right")
            )
            for component, *endpoints in zip(*columns):
                if component != current_component:
                    current_component = component
                    matched_nodes = set()
                accept_mask.append(matched_nodes.isdisjoint(endpoints))
                if accept_mask[-1]:
                    matched_nodes.update(endpoints)
            yield batch.filter(pa.array(accept_mask, pa.bool_()))

    sorted_edges = edges.sortWithinPartitions("component", *order)
    return sorted_edges.mapInArrow(match_partition, edges.schema).drop("component")
