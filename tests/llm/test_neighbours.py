from __future__ import annotations

import math

import numpy as np
import pytest

from placematch.llm import neighbours, queries
from placematch.llm.neighbours import (
    PStableLSH,
    find_exact_neighbours,
    compute_recall,
    find_nearest_neighbours,
)
from placematch.llm.tables import read
from placematch.session import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def make_clustered_vectors(size: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 32))
    return centroids[rng.integers(40, size=size)] + spread * rng.standard_normal(
        (size, 32)
    )


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_recall_and_exact_distances_across_shards(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 64 * 90)
    points = make_clustered_vectors(2_000, spread)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    result = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    )
    assert [row[:2] for row in result] == [
        (q, r) for q in range(0, 2_000, 20) for r in range(1, 11)
    ]
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    hits = 0
    for query_id, _, neighbour_id, score in result:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert score == pytest.approx(distances[neighbour_id], 1e-12)
        hits += neighbour_id in np.argsort(distances)[1:11]
    assert hits / len(result) >= 0.93


def test_routing_limits_query_fanout_and_balances_duplicates_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 64 * 100)
    points = np.vstack([make_clustered_vectors(4_000, 0.03), np.ones((2_000, 32))])
    vectors_df = neighbours._filter_valid_vectors(
        embeddings(spark, enumerate(points.tolist()))
    )
    query_df = vectors_df.filter("vec_id < 100")
    routed_vectors, routed_queries = neighbours._route_to_shards(
        vectors_df, query_df, PStableLSH(radius=0.25).router
    )
    shard_sizes = [
        size for _, size in routed_vectors.groupBy("shard").count().collect()
    ]
    assert (
        len(shard_sizes) == 60 and sum(shard_sizes) == 6_000 and max(shard_sizes) < 150
    )
    assert routed_queries.count() < 100 * 60 / 10


def test_probes_start_at_query_bucket_and_skip_distant_clusters():
    points = make_clustered_vectors(2_000, 0.2)
    lsh = PStableLSH(radius=1.6)
    buckets = np.array(lsh.buckets(points).to_pylist())
    low_recall_probes, high_recall_probes = (
        lsh.probes(points[:1], recall)[0].as_py() for recall in (0.5, 0.97)
    )
    assert (
        low_recall_probes[0] in buckets[0]
        and low_recall_probes == high_recall_probes[: len(low_recall_probes)]
        and len(low_recall_probes) < len(high_recall_probes)
    )
    assert np.isin(buckets, high_recall_probes).any(axis=1).mean() < 0.05


def test_recall_on_sample_data(spark, sample_dir):
    vectors_df = read(spark, sample_dir, "embeddings")
    exact_df = find_exact_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"))
    assert (
        compute_recall(queries.embedding_neighbours(spark, sample_dir), exact_df) >= 0.9
    )


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (4, [1e6, 0.0]),
        (5, [1.0, 0.0]),
    ]
    edge_cases = [
        valid_rows[0],
        valid_rows[1],
        (2, [9.0, 9.0]),
        (None, [1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
    ]
    vectors_df = embeddings(
        spark, valid_rows + edge_cases + list(enumerate(invalid_vectors, 100))
    )
    vectors_df = with_clashing_columns(vectors_df, "buckets", "score")
    query_df = vectors_df.filter("vec_id = 0 OR vec_id > 5")
    result = find_nearest_neighbours(
        vectors_df, query_df, hashes=PStableLSH(radius=0.001)
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 5, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 4, 999_999.0),
    ]


def test_duplicate_vectors_and_empty_table(spark):
    vectors_df = embeddings(spark, [(n, [1.0, 2.0]) for n in range(500)])
    result = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"), k=3)
    assert collect_sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0))
        )
        == []
    )
