"""Compare single-task and distributed bridge detection with brute-force edge removal."""

from __future__ import annotations

import random

import pytest

from placematch.operators.bridges import find_bridges
from placematch.plans.merged import fragile_entity_links
from placematch.session import create_literal_df
from tests.support import fsq, collect_sorted_rows, write_tables

EDGE_SCHEMA = "left string, right string, left_weight bigint, right_weight bigint"


def find_reachable_nodes(start: str, edges: set) -> set[str]:
    visited = {start}
    while (
        frontier := {node for edge in edges if visited & set(edge) for node in edge}
        - visited
    ):
        visited |= frontier
    return visited


@pytest.mark.parametrize("task_edges", [3, 1_000])
def test_finds_edges_whose_removal_disconnects_a_component(spark, task_edges):
    rng = random.Random(0)
    names = rng.sample([f"tree{n}" for n in range(30)], 30)
    pairs = [
        (name, rng.choice(names[max(i - 3, 0) : i]))
        for i, name in enumerate(names)
        if i
    ]
    pairs += [rng.sample(names[i : i + 8], 2) for i in (0, 10, 20)]
    pairs += [(f"ring{n}", f"ring{(n + 1) % 20}") for n in range(20)] + [
        ("ring7", "a tail")
    ]
    edges = {tuple(sorted(pair)) for pair in [*pairs, ("just", "two")]}
    node_weights = {node: rng.randint(1, 5) for edge in sorted(edges) for node in edge}
    expected = []
    for edge in edges:
        components = [find_reachable_nodes(node, edges - {edge}) for node in edge]
        if components[0] != components[1]:
            component_weights = (
                sum(map(node_weights.get, component)) for component in components
            )
            expected.append(
                (min(components[0] | components[1]), *edge, *component_weights)
            )
    edges_df = create_literal_df(
        spark, [(*edge, *map(node_weights.get, edge)) for edge in edges], EDGE_SCHEMA
    )
    assert collect_sorted_rows(find_bridges(edges_df, task_edges)) == sorted(expected)


def test_colocated_duplicates_are_counted_but_have_no_fragile_links(spark, tmp_path):
    colocated = [fsq(f"stack{n}", name="Beans") for n in range(20_000)]
    chain = [fsq(key, metres, name="Beans") for key, metres in zip("abc", (20, 40, 60))]
    result_df = fragile_entity_links(
        spark, write_tables(tmp_path, fsq_raw=colocated + chain)
    )
    assert collect_sorted_rows(
        result_df, "key_a", "key_b", "entity_key", "places_a", "places_b"
    ) == [
        ("fsq/a", "fsq/b", "fsq/a", 20_001, 2),
        ("fsq/b", "fsq/c", "fsq/a", 20_002, 1),
    ]
