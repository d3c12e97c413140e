"""Compare graph operators with sequential reference implementations, including at low per-task edge limits."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import desc

from placematch.operators.components import connected_components, with_components
from placematch.operators.greedy_matching import greedy_matching
from placematch.operators.optimal_matching import optimal_matching
from placematch.plans import sql
from placematch.plans.matches import optimal_assignment
from placematch.session import create_literal_df
from tests.support import collect_sorted_rows, run_sql

EDGE_SCHEMA = "left string, right string, weight double"


def generate_random_edges(
    seed: int, prefix: str, nodes_per_side: int, density: float
) -> list[tuple]:
    rng = random.Random(seed)
    node_pairs = [
        (f"l{prefix}{i}", f"r{prefix}{j}")
        for i in range(nodes_per_side)
        for j in range(nodes_per_side)
    ]
    weights = [1.0, 2.0, 2.5, *(rng.uniform(1, 3) for _ in range(9))]
    return [
        (*pair, rng.choice(weights)) for pair in node_pairs if rng.random() < density
    ]


def best_total(edges: list[tuple]) -> float:
    """Return the total weight of a maximum-weight matching, found by memoized exhaustive search."""
    left_nodes = sorted({left for left, _, _ in edges})
    adjacency = [[edge[1:] for edge in edges if edge[0] == left] for left in left_nodes]

    @cache
    def search(left_index: int, matched: frozenset) -> float:
        if left_index == len(left_nodes):
            return 0
        available = [
            (right, weight)
            for right, weight in adjacency[left_index]
            if right not in matched
        ]
        return max(
            [
                search(left_index + 1, matched),
                *(w + search(left_index + 1, matched | {r}) for r, w in available),
            ]
        )

    return search(0, frozenset())


@pytest.fixture
def small_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 50)
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("chunk_edges", [100, 100_000])
def test_connected_components_of_path_and_star_graphs(
    spark, small_batches, chunk_edges
):
    rng = random.Random(0)
    ascending = [f"a{i:04}" for i in range(600)]
    shuffled = rng.sample([f"b{i}" for i in range(600)], 600)
    leaves = [f"c{i}" for i in range(400)]
    edges = [
        *zip(ascending, ascending[1:]),
        *zip(shuffled, shuffled[1:]),
        *(("cz", leaf) for leaf in leaves),
    ]
    edges += [("￿", "🌟"), ("🌟", "￿"), ("self", "self")]
    rng.shuffle(edges)
    components = [ascending, shuffled, ["cz", *leaves], ["￿", "🌟"], ["self"]]
    edges_df = create_literal_df(spark, edges, "a string, b string").repartition(5)
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert collect_sorted_rows(connected_components(edges_df, chunk_edges)) == expected


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize("task_edges", [40, 100_000])
def test_greedy_matching_equals_sequential_reference(spark, small_batches, task_edges):
    path_edges = [(f"l{i // 2}", f"r{(i + 1) // 2}", 9 - i / 100) for i in range(100)]
    edges = path_edges + [
        edge
        for seed in range(8)
        for edge in generate_random_edges(seed, f"g{seed}-", 6, 0.6)
    ]
    expected, matched_nodes = [], set()
    for edge in sorted(edges, key=lambda edge: (-edge[2], edge)):
        if not matched_nodes & set(edge[:2]):
            matched_nodes |= set(edge[:2])
            expected.append(edge)
    order_by = [desc("weight"), "left", "right"]
    matching_df = greedy_matching(
        create_literal_df(spark, edges, EDGE_SCHEMA).repartition(4),
        order_by,
        task_edges,
    )
    assert collect_sorted_rows(matching_df, "left", "right", "weight") == sorted(
        expected
    )


@pytest.mark.parametrize("task_edges", [20, 100_000])
def test_optimal_matching_maximizes_total_weight(spark, small_batches, task_edges):
    graphs = [
        generate_random_edges(seed, f"g{seed}-", 9, seed / 12) for seed in range(2, 13)
    ]
    graphs.append([("la", "ra", 3.0), ("la", "rb", 1.1), ("lb", "ra", 1.1)])
    edges = [edge for graph in graphs for edge in graph]
    component_edges_df = with_components(create_literal_df(spark, edges, EDGE_SCHEMA))
    matching = collect_sorted_rows(
        optimal_matching(component_edges_df, task_edges), "left", "right", "weight"
    )
    matched_nodes = [node for edge in matching for node in edge[:2]]
    assert len(matched_nodes) == len(set(matched_nodes)) and set(matching) <= set(edges)
    assert sum(edge[2] for edge in matching) == pytest.approx(
        sum(map(best_total, graphs))
    )


@pytest.mark.parametrize("task_edges", [5, 100_000])
def test_optimal_matching_treats_node_size_as_capacity(spark, task_edges):
    graphs = [generate_random_edges(seed, f"g{seed}-", 4, 0.7) for seed in range(20)]
    capacity = cache(lambda node: random.Random(node).randint(1, 3))

    def expand_to_unit_capacity(graph: list[tuple]) -> list[tuple]:
        return [
            (f"{left}.{i}", f"{right}.{j}", weight)
            for left, right, weight in graph
            for i, j in product(range(capacity(left)), range(capacity(right)))
        ]

    edges = [
        (*edge, capacity(edge[0]), capacity(edge[1]))
        for graph in graphs
        for edge in graph
    ]
    component_edges_df = with_components(
        create_literal_df(spark, edges, f"{EDGE_SCHEMA}, left_size int, right_size int")
    )
    matching = optimal_matching(component_edges_df, task_edges).collect()
    match_counts = Counter(
        node for row in matching for node in (row.left, row.right) * row.times
    )
    assert all(count <= capacity(node) for node, count in match_counts.items())
    expected = sum(best_total(expand_to_unit_capacity(graph)) for graph in graphs)
    assert sum(row.weight * row.times for row in matching) == pytest.approx(expected)


def test_optimal_assignment_on_sample_clusters(spark, sample_dir):
    query = f"""
        SELECT cluster_key, fsq_places, osm_places, list(fsq_id) AS lefts,
               list(osm_type || '/' || osm_id) AS rights, list(score) AS scores
        FROM ({sql.build_query("supported_pairs")}) JOIN ({sql.build_query("match_clusters")})
          ON place_key = fsq_key GROUP BY ALL
    """
    clusters = run_sql(sample_dir, query).to_pylist()
    assignments = {
        row.cluster_key: row for row in optimal_assignment(spark, sample_dir).collect()
    }
    assert len(assignments) == len(clusters)
    for cluster in clusters:
        row = assignments[cluster["cluster_key"]]
        edges = list(zip(cluster["lefts"], cluster["rights"], cluster["scores"]))
        scores = {f"{left}>{right}": score for left, right, score in edges}
        matched_nodes = [node for pair in row.assigned for node in pair.split(">")]
        assert (row.fsq_places, row.osm_places) == (
            cluster["fsq_places"],
            cluster["osm_places"],
        )
        assert row.assigned == sorted(row.assigned) and len(matched_nodes) == len(
            set(matched_nodes)
        )
        assert row.total_score == pytest.approx(
            sum(scores[pair] for pair in row.assigned)
        )
        if row.osm_places <= 12:
            assert row.total_score == pytest.approx(best_total(edges))
