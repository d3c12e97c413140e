"""Tests for nearest-neighbour search when every site has hundreds of targets in range."""

from __future__ import annotations

from placematch.operators import nearest
from placematch.session import create_literal_df
from tests.support import (
    spy_on_first_argument,
    metres_to_lat_degrees,
    collect_sorted_rows,
)


def test_only_a_few_pairs_per_site_are_sorted(spark, monkeypatch):
    rows = [(i, 10 + metres_to_lat_degrees(i / 4), 20.0) for i in range(400)]
    places_df = create_literal_df(spark, rows, "id int, lat double, lon double")
    ranking_inputs = spy_on_first_argument(monkeypatch, nearest, "top_per_group")
    actual = collect_sorted_rows(
        nearest.nearest_targets(places_df, places_df, 3, ["id"]),
        "lat",
        "neighbor_no",
        "id",
    )
    assert max(pairs_df.count() for pairs_df in ranking_inputs) < 15 * len(rows)
    expected = [target_id for i in range(1, 399) for target_id in (i, i - 1, i + 1)]
    assert [target_id for *_, target_id in actual[3:-3]] == expected
