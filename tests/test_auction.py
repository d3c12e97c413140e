"""Validate the auction algorithm against exhaustive search and an optimality check."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from placematch.operators import auction as auctions
from placematch.operators.auction import auction
from placematch.operators.optimal_matching import EDGES_PER_TASK
from placematch.plans.matches import optimal_assignment
from placematch.session import create_literal_df
from tests.support import (
    fsq,
    haversine_km,
    metres_to_lat_degrees,
    osm,
    collect_sorted_rows,
    write_tables,
)
from tests.test_graph_operators import EDGE_SCHEMA, best_total, generate_random_edges


def run_auction_and_validate(
    spark, edges: list[tuple], capacities: dict | None = None, **options
) -> float:
    """Run the auction, assert that the result is a valid matching and return its total weight."""
    get_capacity = (capacities or {}).get
    rows = [
        ("all", *edge, get_capacity(edge[0], 1), get_capacity(edge[1], 1))
        for edge in edges
    ]
    schema = f"component string, {EDGE_SCHEMA}, left_size int, right_size int"
    matching = auction(create_literal_df(spark, rows, schema), **options).collect()
    match_counts = Counter(
        node for row in matching for node in (row.left, row.right) * row.times
    )
    assert all(count <= get_capacity(node, 1) for node, count in match_counts.items())
    assert {row[1:4] for row in matching} <= set(edges)
    return sum(row.weight * row.times for row in matching)


def has_improving_cycle(weights: np.ndarray, assignment: np.ndarray) -> bool:
    """Return whether any cyclic reassignment increases the total weight of a perfect matching."""
    gains = (
        weights[:, assignment]
        - weights[np.arange(len(assignment)), assignment][:, None]
    )
    for via in range(len(gains)):
        gains = np.maximum(gains, gains[:, via, None] + gains[via] - 1e-12)
        if gains.diagonal().max() > 1e-7:
            return True
    return False


@pytest.fixture
def room_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of offers per bidding group (`room`) in the first three rounds."""
    sizes = []
    original_map_groups = auctions.map_groups

    def record_group_sizes(offers_df, *args):
        if len(sizes) < 3:
            sizes.append(
                [row["count"] for row in offers_df.groupBy("room").count().collect()]
            )
        return original_map_groups(offers_df, *args)

    monkeypatch.setattr(auctions, "map_groups", record_group_sizes)
    return sizes


def test_single_component_is_split_across_bidding_groups(spark, room_sizes):
    edges = generate_random_edges(3, "", 12, 1.0)
    assert run_auction_and_validate(spark, edges, room_offers=50) == pytest.approx(
        best_total(edges), abs=1e-8
    )
    assert max(map(len, room_sizes)) == 3


@pytest.mark.parametrize("dense", [0, 8])
def test_pruning_and_capping_offers_preserves_optimality(
    spark, room_sizes, monkeypatch, dense
):
    monkeypatch.setattr(auctions, "_DENSE", dense)
    weights = np.random.default_rng(0).uniform(1, 3, (150, 3)).tolist()
    edges = [
        (f"l{i}", f"r{j}", w)
        for i, row in enumerate(weights)
        for j, w in enumerate(row)
    ]
    assert run_auction_and_validate(spark, edges, room_offers=100) == pytest.approx(
        best_total(edges), abs=1e-8
    )
    assert room_sizes[0] == [200]


def test_node_exceeding_bidding_group_capacity_is_split(spark):
    edges = [("stack", f"r{i}", 1 + i / 8) for i in range(9)]
    expected_total = sum(weight for _, _, weight in edges[-5:])
    assert run_auction_and_validate(
        spark, edges, {"stack": 5}, room_offers=100
    ) == pytest.approx(expected_total, abs=1e-8)


def test_excludes_edges_with_non_positive_weight(spark):
    assert run_auction_and_validate(spark, [("l", "r", 0.0), ("l", "s", -1.0)]) == 0


def test_dense_cluster_exceeding_task_limit_gets_optimal_assignment(spark, tmp_path):
    size = int(EDGES_PER_TASK**0.5) + 1
    points = np.random.default_rng(0).uniform(
        0, metres_to_lat_degrees(15), (2, size, 2)
    ) + (10, 20)
    fsq_points, osm_points = points.tolist()
    data_dir = write_tables(
        tmp_path,
        fsq_raw=[
            fsq(f"{n:03}", lat=y, lng=x, categories="Cafe")
            for n, (y, x) in enumerate(fsq_points)
        ],
        osm_raw=[
            osm(n, lat=y, lon=x, amenity="cafe") for n, (y, x) in enumerate(osm_points)
        ],
    )
    ((total, assigned),) = collect_sorted_rows(
        optimal_assignment(spark, data_dir), "total_score", "assigned"
    )
    assignment = np.array([int(pair.split("/")[1]) for pair in assigned])
    weights = (
        2
        - np.array([[haversine_km(*a, *b) for b in osm_points] for a in fsq_points])
        / 0.025
    )
    assert sorted(assignment) == list(range(size))
    assert total == pytest.approx(weights[np.arange(size), assignment].sum())
    assert not has_improving_cycle(weights, assignment)
    assert has_improving_cycle(weights, assignment[[1, 0, *range(2, size)]])
