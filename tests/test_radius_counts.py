"""Tests for counts within a radius when only some sites are in dense cells."""

from __future__ import annotations

import pytest

from placematch.analytics import neighbourhoods, radius_counts
from placematch.analytics.neighbourhoods import count_competitors
from placematch.session import materialize, create_literal_df
from tests.support import (
    spy_on_first_argument,
    metres_to_lat_degrees,
    collect_sorted_rows,
    collect_shuffle_metrics,
    random_global_points,
)

PLACE_SCHEMA = "poi_key string, lat double, lon double, category string"


def test_only_sites_in_dense_cells_are_clustered(spark, tiny_slices, monkeypatch):
    offsets_m = sorted(
        [*range(1, 200, 2), *range(-24_000, 24_000, 240), *range(10**5, 10**6, 3000)]
    )
    rows = [
        ("all", 10 + metres_to_lat_degrees(offset), 20.0, 1) for offset in offsets_m
    ]
    sites_df = create_literal_df(
        spark, rows, "group string, lat double, lon double, places bigint"
    )
    clustering_inputs = spy_on_first_argument(monkeypatch, radius_counts, "_lumps")
    counts = collect_sorted_rows(
        radius_counts.count_within_radius(materialize(sites_df), 0.2505),
        "lat",
        "within",
    )
    assert [n for _, n in counts] == [
        sum(abs(a - b) <= 250 for b in offsets_m) for a in offsets_m
    ]
    assert clustering_inputs[0].count() <= 300


def test_neighbours_and_competitors_are_counted_in_one_search(spark, monkeypatch):
    rows = [
        (f"{i:03}", *point, "cafe")
        for i, point in enumerate(random_global_points(1, 500))
    ]
    materialized_dfs = spy_on_first_argument(monkeypatch, neighbourhoods, "materialize")
    counts_df = count_competitors(create_literal_df(spark, rows, PLACE_SCHEMA), 250)
    assert sum(
        sum(collect_shuffle_metrics(df)) for df in [*materialized_dfs, counts_df]
    ) < 7.5 * len(rows)
    assert collect_sorted_rows(counts_df) == [
        (key, "cafe", 0, 0, None) for key, *_ in rows
    ]


@pytest.mark.parametrize("bystanders", [1, 30])
def test_edge_cases_are_counted_consistently_in_sparse_and_dense_cells(
    spark, tiny_slices, bystanders
):
    rows = [
        ("copy", 0.0, 20.0, "cafe"),
        ("copy", -0.0, 20.0, "cafe"),
        (None, metres_to_lat_degrees(100), 20.0, "cafe"),
        ("bar", 0.0, 20.0, "bar"),
        ("empty", metres_to_lat_degrees(300), 20.0, ""),
        ("no point", None, None, "cafe"),
        ("half a point", 0.0, None, "cafe"),
        ("not a number", float("nan"), 20.0, "cafe"),
        ("off the globe", 0.0, 380.0, "cafe"),
    ]
    rows += [(f"{i}", metres_to_lat_degrees(i), 20.0, None) for i in range(bystanders)]
    assert collect_sorted_rows(
        count_competitors(create_literal_df(spark, rows, PLACE_SCHEMA), 250)
    ) == [
        ("bar", "bar", bystanders + 3, 0, None),
        ("copy", "cafe", bystanders + 3, 2, 0),
        ("copy", "cafe", bystanders + 3, 2, 0),
        ("empty", "", 2, 2, 0),
        (None, "cafe", bystanders + 5, 2, pytest.approx(0.1)),
    ]


def test_empty_input_returns_no_counts(spark):
    assert count_competitors(create_literal_df(spark, [], PLACE_SCHEMA), 250).isEmpty()
