"""Compare block matching with sequential greedy matching over the fully expanded edge list."""

from __future__ import annotations

import random
from collections import defaultdict, namedtuple
from itertools import product
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.operators import block_matching
from placematch.operators.block_matching import (
    count_preceding_edges,
    greedy_block_matching,
)
from placematch.session import materialize, create_literal_df
from tests.support import collect_sorted_rows

BLOCKS_SCHEMA = "left_queue string, right_queue string, level bigint"
Row = namedtuple("Row", "queue node queues goes_on left_queue right_queue level")


def generate_random_blocks(
    seed: int, size: int = 12, num_queues: int = 4
) -> tuple[dict, list]:
    """Generate nodes in overlapping queues and blocks linking those queues, with many level ties."""
    rng = random.Random(seed)
    queue_names = {
        side: [f"{seed}{side}{i}" for i in range(num_queues)] for side in "LR"
    }
    nodes = {
        f"{seed}{side.lower()}{i:02}": rng.sample(side_queues, rng.randint(1, 2))
        for (side, side_queues), i in product(queue_names.items(), range(size))
    }
    queue_pairs = [
        pair for pair in product(*queue_names.values()) if rng.random() < 0.4
    ]
    return nodes, [(*pair, rng.randrange(3)) for pair in queue_pairs]


def group_nodes_by_queue(nodes: dict) -> dict[str, list[str]]:
    members = defaultdict(list)
    for node, queues in sorted(nodes.items()):
        for queue in queues:
            members[queue].append(node)
    return members


def expand_blocks_to_edges(nodes: dict, blocks: list) -> list[tuple]:
    members = group_nodes_by_queue(nodes)
    return sorted(
        (level, *endpoints)
        for a, b, level in blocks
        for endpoints in product(members[a], members[b])
    )


def sequential_greedy_matching(nodes: dict, blocks: list) -> list[tuple]:
    accepted, matched_nodes = [], set()
    for level, *endpoints in expand_blocks_to_edges(nodes, blocks):
        if matched_nodes.isdisjoint(endpoints):
            matched_nodes.update(endpoints)
            accepted.append((*endpoints, level))
    return sorted(accepted)


def create_input_dataframes(spark, nodes: dict, blocks: list) -> tuple:
    return (
        materialize(
            create_literal_df(spark, nodes.items(), "node string, queues array<string>")
        ),
        materialize(create_literal_df(spark, blocks, BLOCKS_SCHEMA)),
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 8))
def test_truncated_queues_yield_subset_of_greedy_matching(seed, depth, fetched_blocks):
    nodes, blocks = generate_random_blocks(seed)
    members = group_nodes_by_queue(nodes)
    rows = [
        Row(queue, node, nodes[node], len(queue_nodes) > depth, None, None, None)
        for queue, queue_nodes in members.items()
        for node in queue_nodes[:depth]
    ]
    ranked_blocks = sorted(
        (level, members[a][0], members[b][0], a, b)
        for a, b, level in blocks
        if members[a] and members[b]
    )
    for rank, (level, _, _, *queues) in enumerate(ranked_blocks[:fetched_blocks], 1):
        rows.append(Row(None, None, None, rank == fetched_blocks, *queues, level))
    accepted = set(block_matching._accept_edges_greedily(rows))
    assert accepted <= set(sequential_greedy_matching(nodes, blocks)) and bool(
        accepted
    ) == bool(ranked_blocks)


@pytest.mark.parametrize("task_rows, tangles", [(16, 2), (1_000, 30)])
def test_block_matching_equals_sequential_greedy_matching(spark, task_rows, tangles):
    subgraphs = [generate_random_blocks(seed) for seed in range(tangles)]
    nodes = {
        node: queues
        for subgraph_nodes, _ in subgraphs
        for node, queues in subgraph_nodes.items()
    }
    blocks = [block for _, subgraph_blocks in subgraphs for block in subgraph_blocks]
    result_df = greedy_block_matching(
        *create_input_dataframes(spark, nodes, blocks), task_rows
    )
    assert collect_sorted_rows(result_df) == sequential_greedy_matching(nodes, blocks)


def test_queues_exceeding_task_limit_are_matched_in_bulk(spark, monkeypatch):
    walk_spy = Mock(wraps=block_matching._walk_fronts)
    monkeypatch.setattr(block_matching, "_walk_fronts", walk_spy)
    nodes = {
        f"l{n:03}": ["L", "L twin", *["L few"] * (n % 99 == 7)] for n in range(300)
    }
    nodes |= {
        f"r{n:03}": ["R", "R twin", *["R few"] * (n % 70 == 50)] for n in range(250)
    }
    blocks = [
        ("L", "R", 1),
        ("L twin", "R twin", 1),
        ("L", "R twin", 2),
        ("L few", "R few", 0),
    ]
    result_df = greedy_block_matching(
        *create_input_dataframes(spark, nodes, blocks), task_rows=10
    )
    assert (
        collect_sorted_rows(result_df) == sequential_greedy_matching(nodes, blocks)
        and walk_spy.call_count == 1
    )


def test_counts_preceding_edges_without_expanding_blocks(spark):
    nodes, blocks = generate_random_blocks(1, size=60)
    matching, edges = sequential_greedy_matching(nodes, blocks), expand_blocks_to_edges(
        nodes, blocks
    )
    expected = [
        (left, sum(edge[1] == left and edge < (level, left, right) for edge in edges))
        for left, right, level in matching
    ]
    nodes_df, blocks_df = create_input_dataframes(spark, nodes, blocks)
    matching = create_literal_df(
        spark, matching, "left string, right string, level bigint"
    )
    signed_blocks_df = blocks_df.selectExpr("*", "explode(array(2, -1)) AS times")
    assert (
        collect_sorted_rows(count_preceding_edges(matching, nodes_df, signed_blocks_df))
        == expected
    )
