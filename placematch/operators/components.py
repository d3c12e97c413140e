"""Connected components by iterative star contraction.

Each task contracts the edges in its partition into stars, one bounded chunk at a time. A node
that appears in several stars links them, and these links form a much smaller graph that is solved
in the same way. Edges from a spatial join arrive grouped by area, so the first pass does nearly
all the work, and the number of passes does not grow with the length of a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from placematch.operators.skew import lookup_join
from placematch.session import materialize

CHUNK_EDGES = 250_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label every node of a two-column edge list with the minimum node of its component.

    Returns ``node`` and ``component``. No task holds more than about ``chunk_size`` edges in
    memory, regardless of component size or node degree.
    """
    edges = edges.toDF("a", "b")
    labels_by_pass = []
    for seed in count():
        stars = materialize(_contract(edges, chunk_size))
        min_labels = stars.groupBy("node").agg(F.min("component").alias("component"))
        # The join key can be skewed: a high-degree node appears in a star of every chunk.
        star_links = lookup_join(
            stars.toDF("node", "a"), min_labels.toDF("node", "b"), ["node"], "inner"
        )
        edges = materialize(star_links.filter("a != b").select("a", "b").distinct())
        remaining_count = edges.count()
        if remaining_count <= chunk_size:
            break
        labels_by_pass.append(materialize(min_labels))
        edges = _partition_by_endpoint(edges, seed)

    labels = min_labels
    if remaining_count:
        final_parents = broadcast(_as_parents(_contract(edges.coalesce(1), chunk_size)))
        labels = _follow_parents(min_labels.join(final_parents, "component", "left"))
    for pass_labels in reversed(labels_by_pass):
        labels = _follow_parents(
            lookup_join(pass_labels, _as_parents(labels), ["component"])
        )
    return labels


def with_components(edges: DataFrame, output_col: str = "component") -> DataFrame:
    """Label materialized ``left``/``right`` edges with their component's minimum key."""
    labels = connected_components(edges.select("left", "right")).toDF(
        "left", output_col
    )
    return materialize(lookup_join(edges, labels, ["left"], "inner"))


def _as_parents(labels: DataFrame) -> DataFrame:
    return labels.toDF("component", "parent")


def _follow_parents(joined: DataFrame) -> DataFrame:
    return joined.selectExpr("node", "nvl(parent, component) AS component")


def _partition_by_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Co-locate edges that share an endpoint. Rebalancing splits high-degree nodes across tasks."""
    partition_key = expr(f"least(xxhash64({seed}, a), xxhash64({seed}, b))")
    return (
        edges.withColumn("owner", partition_key)
        .hint("rebalance", "owner")
        .drop("owner")
    )


def _contract(edges: DataFrame, chunk_size: int) -> DataFrame:
    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield contract_to_stars(pa.Table.from_batches(chunk))
                chunk, row_count = [], 0
        if row_count:
            yield contract_to_stars(pa.Table.from_batches(chunk))

    key_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInArrow(contract_chunks, f"node {key_type}, component {key_type}")


def contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace the ``a``-``b`` edges with an edge from each node to its component's minimum node."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.record_batch({"node": nodes, "component": nodes.take(root)})
