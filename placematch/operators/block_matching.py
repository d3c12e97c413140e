"""Greedy one-to-one matching on edges defined implicitly by blocks, without materializing them.

Every ``node`` belongs to a few ``queues``, each ordered by the string node key. A block represents
the cross join of its ``left_queue`` and ``right_queue`` at a given ``level``. No key or queue is
used on both sides. Edges are ranked by ascending level, then by left and right key.

The next edge of a block is always the one between the heads of its two queues. A greedy scan of
all edges therefore needs only a prefix of each queue, and fetches more nodes in each iteration.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    log,
    size,
)

from placematch.operators.components import connected_components
from placematch.operators.groups import map_groups
from placematch.operators.ranking import (
    first_per_group,
    add_row_numbers_skew_aware,
    add_row_numbers_by_range,
    add_exclusive_prefix_sum,
)
from placematch.operators.skew import salted_join, lookup_join
from placematch.session import run_in_parallel, materialize, union_all

# Per-iteration limit on the blocks a task scans and the nodes it fetches per queue size bucket.
MAX_ROWS_PER_TASK = 250_000

_SIDES = ("left", "right")
_BLOCK_KEY = ["left_queue", "right_queue", "level"]
_ACCEPTED_SCHEMA = "left string, right string, level bigint"


def greedy_block_matching(
    nodes: DataFrame, blocks: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``left``, ``right`` and ``level`` for the edges a greedy scan in rank order accepts.

    Both inputs should be materialized. Connected components are processed in parallel, and those
    with up to ``task_rows`` rows finish in one iteration.
    """
    blocks = _with_components(nodes, _active_blocks(nodes, blocks.select(*_BLOCK_KEY)))
    scan_step = step = partial(_walk_fronts, task_rows=task_rows)
    accepted = []
    while True:
        accepted.append(materialize(step(nodes, blocks)))
        matched_nodes = accepted[-1].select(explode(array(*_SIDES)).alias("node"))
        nodes = materialize(nodes.join(matched_nodes, "node", "anti"))
        blocks = _active_blocks(nodes, blocks.drop(*_SIDES))
        max_matches = blocks.agg(F.max(least("left.size", "right.size"))).first()[0]
        if max_matches is None:
            return union_all(accepted)
        step = (
            _match_uncontested_blocks
            if step is scan_step and max_matches > task_rows
            else scan_step
        )


def count_preceding_edges(
    matches: DataFrame, nodes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Count, as ``ahead``, the edges of each matched ``left`` node that rank before its match.

    Each block's edges are weighted by ``times``, so negative weights can cancel out overlaps.
    """
    members = _members(nodes)
    queue_sizes = members.groupBy(col("queue").alias("right_queue")).count()
    probes = matches.join(members.toDF("left", "left_queue"), "left")
    probes = materialize(probes.select("left", "right", "level", "left_queue"))

    def sum_preceding(queries: DataFrame, edge_counts: DataFrame) -> DataFrame:
        rows = queries.unionByName(edge_counts, allowMissingColumns=True)
        order = ["position", asc_nulls_last("left")]
        prefix_sums = add_exclusive_prefix_sum(
            rows, ["queue"], order, expr("nvl(edges, 0)"), "total"
        )
        return prefix_sums.filter("left IS NOT NULL").selectExpr(
            "left", "times * total AS ahead"
        )

    def count_at_lower_levels() -> DataFrame:
        sized_blocks = lookup_join(blocks, queue_sizes, ["right_queue"], "inner")
        return sum_preceding(
            probes.selectExpr("left", "left_queue queue", "level position", "1 times"),
            sized_blocks.selectExpr(
                "left_queue queue", "level position", "times * count edges"
            ),
        )

    def count_at_same_level() -> DataFrame:
        same_level = salted_join(probes, blocks, ["left_queue", "level"])
        return sum_preceding(
            same_level.selectExpr(
                "left", "right_queue queue", "right position", "times"
            ),
            members.selectExpr("queue", "node position", "1 edges"),
        )

    partial_counts = run_in_parallel(
        nodes.sparkSession, count_at_lower_levels, count_at_same_level
    )
    return union_all(partial_counts).groupBy("left").agg(F.sum("ahead").alias("ahead"))


def _members(nodes: DataFrame, *keep: str) -> DataFrame:
    return nodes.select("node", explode("queues").alias("queue"), *keep)


def _active_blocks(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return blocks with two non-empty queues, adding each one's ``size``, ``head`` and ``content``.

    ``content`` is a 128-bit hash of the queue's set of nodes.
    """
    content_hash = "array(bit_xor(xxhash64(0, node)), bit_xor(xxhash64(1, node)))"
    summary = expr(
        f"struct(count(*) AS size, min(node) AS head, {content_hash} AS content)"
    )
    queue_stats = materialize(
        _members(nodes).groupBy("queue").agg(summary.alias("summary"))
    )
    for side in _SIDES:
        side_stats = queue_stats.toDF(f"{side}_queue", side)
        blocks = materialize(
            lookup_join(blocks, side_stats, [f"{side}_queue"], "inner")
        )
    return blocks


def _with_components(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a ``component`` label that groups blocks sharing nodes, directly or transitively."""
    queue_links = nodes.select(
        get("queues", 0), explode(F.slice("queues", 2, size("queues")))
    )
    labels = connected_components(
        blocks.select("left_queue", "right_queue").union(queue_links)
    )
    return materialize(
        lookup_join(blocks, labels.toDF("left_queue", "component"), ["left_queue"])
    )


def _walk_fronts(nodes: DataFrame, blocks: DataFrame, task_rows: int) -> DataFrame:
    """Greedily match the top-ranked blocks of each component, using a prefix of each queue."""
    order = ["level", "left.head", "right.head"]
    top_blocks = add_row_numbers_skew_aware(blocks, order, turn=["component"])
    top_blocks = materialize(top_blocks.filter(col("turn") <= task_rows + 1))
    unpivot_sql = (
        "stack(2, left_queue, left.size, right_queue, right.size) AS (queue, size)"
    )
    # Each size bucket has its own row budget, so short queues are usually fetched in full.
    size_window = Window.partitionBy("component", floor(log(16.0, "size")))
    queues = top_blocks.selectExpr("component", unpivot_sql).distinct()
    queues = queues.withColumn("depth", ceil(task_rows / count("*").over(size_window)))
    members = lookup_join(_members(nodes, "queues"), queues, ["queue"], "inner")
    prefixes = add_row_numbers_skew_aware(members, ["node"], place=["queue"]).filter(
        "place <= depth"
    )
    rows = prefixes.selectExpr(
        "component", "queue", "node", "queues", "size > depth AS goes_on"
    )
    block_rows = top_blocks.selectExpr(
        "component", *_BLOCK_KEY, f"turn > {task_rows} AS goes_on"
    )
    rows = rows.unionByName(block_rows, allowMissingColumns=True)
    return map_groups(
        rows,
        "component",
        [asc_nulls_last("node")],
        _accept_edges_greedily,
        _ACCEPTED_SCHEMA,
    )


def _accept_edges_greedily(rows: Iterable) -> Iterator[tuple]:
    """Yield the edges that a full greedy scan would accept regardless of any unfetched rows.

    A block that cannot be resolved stalls both of its queues. It is then unknown whether their
    nodes are matched, so a later block that needs one of them cannot be resolved either.
    """
    prefixes = defaultdict(deque)
    queues_by_node = {}
    truncated_queues = set()
    heap, cutoff_rank = [], None
    for row in rows:
        if row.node is not None:
            prefixes[row.queue].append(row.node)
            queues_by_node[row.node] = row.queues
            if row.goes_on:
                truncated_queues.add(row.queue)
            continue
        queues = row.left_queue, row.right_queue
        rank = row.level, [prefixes[queue][0] for queue in queues]
        heap.append((rank, queues))
        if row.goes_on:
            cutoff_rank = rank

    matched_nodes, stalled_queues = set(), set()

    def peek_unmatched(queue: str) -> str | None:
        prefix = prefixes[queue]
        while prefix and prefix[0] in matched_nodes:
            prefix.popleft()
        return prefix[0] if prefix else None

    heapq.heapify(heap)
    while heap and (cutoff_rank is None or heap[0][0] <= cutoff_rank):
        (level, expected_heads), queues = heapq.heappop(heap)
        heads = [peek_unmatched(queue) for queue in queues]
        if any(
            node is None and queue not in truncated_queues
            for node, queue in zip(heads, queues)
        ):
            continue
        if any(
            node is None or not stalled_queues.isdisjoint(queues_by_node[node])
            for node in heads
        ):
            stalled_queues.update(queues)
            continue
        if heads == expected_heads:
            matched_nodes.update(heads)
            yield *heads, level
        heapq.heappush(heap, ((level, heads), queues))


def _match_uncontested_blocks(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Bulk-match the blocks whose nodes have no competing edge at the same or a lower level.

    The n-th node of one queue is matched to the n-th of the other, regardless of queue length.
    Blocks with the same nodes at the same level are deduplicated.
    """
    blocks = blocks.withColumn("edges", expr("concat(left.content, right.content)"))
    # The min and max edge set hashes at a level are equal only if there is a single edge set.
    queue_bounds = blocks.selectExpr(
        "explode(array(left_queue, right_queue)) AS queue",
        "struct(level, edges) AS lowest",
        "struct(-level AS level, edges) AS highest",
    )
    bound_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    member_bounds = lookup_join(
        _members(nodes, "queues"),
        queue_bounds.groupBy("queue").agg(*bound_aggs),
        ["queue"],
    )
    per_node = member_bounds.groupBy("node", "queues").agg(*bound_aggs)
    per_queue = (
        _members(per_node, "lowest", "highest").groupBy("queue").agg(*bound_aggs)
    )
    uncontested = materialize(
        per_queue.filter("lowest.edges = highest.edges").select("queue", "lowest.*")
    )
    for side in _SIDES:
        side_queues = uncontested.withColumnRenamed("queue", f"{side}_queue")
        blocks = materialize(
            lookup_join(blocks, side_queues, side_queues.columns, "semi")
        )
    blocks = first_per_group(blocks, ["edges"], _BLOCK_KEY)

    def number_nodes(side: str) -> DataFrame:
        side_queues = blocks.select(
            col(f"{side}_queue").alias("queue"), "edges", "level"
        )
        members = materialize(
            lookup_join(_members(nodes), side_queues, ["queue"], "inner")
        )
        numbered = add_row_numbers_by_range(members, ["queue"], ["node"], "place")
        return numbered.select("edges", "level", "place", col("node").alias(side))

    matches = number_nodes("left").join(
        number_nodes("right"), ["edges", "level", "place"]
    )
    return matches.select(*_SIDES, "level")
