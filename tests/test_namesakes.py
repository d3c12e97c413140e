"""Tests for finding the nearest branch of a chain with locations worldwide."""

from __future__ import annotations

from placematch.matching import strategies
from placematch.operators import nearest as search
from placematch.plans.blocking import same_name_matches
from tests.support import (
    spy_on_first_argument,
    fsq,
    haversine_km,
    osm,
    collect_sorted_rows,
    collect_shuffle_metrics,
    random_global_points,
    write_tables,
)


def test_branches_are_not_shuffled_once_per_chain_region(spark, tmp_path):
    sites = random_global_points(2, 300)
    branches = random_global_points(3, 600)
    data_dir = write_tables(
        tmp_path,
        fsq_raw=[
            fsq(f"{i:03}", name="Acme", lat=y, lng=x) for i, (y, x) in enumerate(sites)
        ],
        osm_raw=[
            osm(i, name="Acme", lat=y, lon=x) for i, (y, x) in enumerate(branches)
        ],
    )
    matches_df = same_name_matches(spark, data_dir)
    assert max(collect_shuffle_metrics(matches_df)) < 25 * len(sites)
    expected_ids = [
        min(range(600), key=lambda i: haversine_km(*site, *branches[i]))
        for site in sites
    ]
    assert [
        osm_id for _, osm_id in collect_sorted_rows(matches_df, "fsq_id", "osm_id")
    ] == expected_ids


def assert_chain_matches_equal_brute_force(
    spark, tmp_path, chain_sizes: list[int], sites_per_chain: int
) -> None:
    """Match worldwide chains of the given sizes, and compare the result with brute force."""
    fsq_rows, osm_rows, expected = [], [], []
    for chain_id, size in enumerate(chain_sizes):
        name, branches = f"Acme {chain_id}", dict(
            enumerate(random_global_points(chain_id, size), len(osm_rows))
        )
        osm_rows += [
            osm(osm_id, name=name, lat=y, lon=x) for osm_id, (y, x) in branches.items()
        ]
        for y, x in random_global_points(1000 + chain_id, sites_per_chain):
            nearest_id = min(
                branches, key=lambda osm_id: haversine_km(y, x, *branches[osm_id])
            )
            expected.append((f"{len(fsq_rows):04}", size, nearest_id))
            fsq_rows.append(fsq(f"{len(fsq_rows):04}", name=name, lat=y, lng=x))
    matches_df = same_name_matches(
        spark, write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    )
    assert collect_sorted_rows(matches_df, "fsq_id", "osm_places", "osm_id") == expected


def test_small_chains_avoid_sorting_candidate_pairs(
    spark, tmp_path, monkeypatch, either_path
):
    ranking_inputs = spy_on_first_argument(monkeypatch, strategies, "first_per_group")
    assert_chain_matches_equal_brute_force(spark, tmp_path, [1, 2, 20, 32], 25)
    assert [df.count() for df in ranking_inputs] == [100]


def test_sparse_branches_need_few_tree_nodes(spark, tmp_path, monkeypatch, either_path):
    trees = spy_on_first_argument(monkeypatch, search._CubeTree, "candidates")
    chain_sizes = [33] * 12 + [128, 129, 6000]
    assert_chain_matches_equal_brute_force(spark, tmp_path, chain_sizes, 20)
    num_nodes = sum(
        tree.cubes.selectExpr("explode(children)").count() for tree in trees
    )
    assert 0 < num_nodes < sum(chain_sizes) / 4
