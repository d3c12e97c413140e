"""Tests for isolation distance: remote places, edge cases and shuffle volume."""

from __future__ import annotations

import pytest

from placematch.matching import decluttering
from placematch.matching.decluttering import with_isolation
from placematch.operators import nearest as search
from placematch.session import create_literal_df
from tests.support import (
    spy_on_first_argument,
    haversine_km,
    metres_to_lat_degrees,
    collect_sorted_rows,
    collect_shuffle_metrics,
    random_global_points,
)

NAMED_PLACE_SCHEMA = (
    "name string, poi_key string, confidence double, lat double, lon double"
)


def test_remote_places_are_not_shuffled_once_per_occupied_grid_cell(spark):
    points = random_global_points(1, 600)
    rows = [(f"{i:03}", None, *point) for i, point in enumerate(points)]
    schema = "poi_key string, confidence double, lat double, lon double"
    result_df = with_isolation(create_literal_df(spark, rows, schema))
    assert max(collect_shuffle_metrics(result_df)) < 25 * len(points)
    expected_km = [
        min((haversine_km(*point, *other) for other in points[:i]), default=None)
        for i, point in enumerate(points)
    ]
    assert [
        km for _, km in collect_sorted_rows(result_df, "poi_key", "isolation_km")
    ] == pytest.approx(expected_km)


def test_payload_columns_are_shuffled_once(spark, monkeypatch):
    rows = [
        (f"{i:05}" * 4000, f"{i:03}", None, metres_to_lat_degrees(10 * i), 20.0)
        for i in range(200)
    ]
    materialized_dfs = [
        spy_on_first_argument(monkeypatch, module, "materialize")
        for module in (decluttering, search)
    ]
    result_df = with_isolation(create_literal_df(spark, rows, NAMED_PLACE_SCHEMA))
    shuffled_bytes = sum(
        sum(collect_shuffle_metrics(df, "dataSize"))
        for df in [result_df, *materialized_dfs[0], *materialized_dfs[1]]
    )
    assert shuffled_bytes < 1.2 * sum(len(name) for name, *_ in rows)
    assert collect_sorted_rows(result_df.drop("isolation_km")) == rows


def test_preserves_edge_case_rows_unless_coordinates_are_null_or_nan(
    spark, either_path
):
    rows = [
        ("off the globe", "a", 3.0, 100.0, 20.0),
        ("behind it", "b", 3.0, 100.0, 20.0),
        ("no key", None, 2.0, 0.0, 20.0),
        ("copy", "c", 2.0, metres_to_lat_degrees(10), 20.0),
        ("copy", "c", 2.0, metres_to_lat_degrees(10), 20.0),
        ("same key", "c", 1.0, metres_to_lat_degrees(5010), 20.0),
        ("negative zero", "", None, -0.0, 20.0),
        ("not a number", "d", 3.0, float("nan"), 20.0),
        ("half a point", "e", 3.0, 0.0, None),
    ]
    assert collect_sorted_rows(
        with_isolation(create_literal_df(spark, rows, NAMED_PLACE_SCHEMA)),
        "name",
        "isolation_km",
    ) == [
        ("behind it", 0),
        ("copy", 0),
        ("copy", pytest.approx(0.01)),
        ("negative zero", 0),
        ("no key", None),
        ("off the globe", None),
        ("same key", pytest.approx(5)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_isolation(create_literal_df(spark, [], NAMED_PLACE_SCHEMA)).isEmpty()
