"""Tests for geocoding, decluttering and co-location with synthetic places and hand-computed results."""

from __future__ import annotations

import numpy as np
import pytest

from placematch.analytics.colocations import find_colocations
from placematch.plans.publishing import declutter_map_layer
from placematch.plans.repairs import geocode_by_address
from placematch.session import create_literal_df
from tests.support import fsq, metres_to_lat_degrees, collect_sorted_rows, write_tables


def test_geocode_by_address_covers_all_methods(spark, area, tmp_path):
    reference_rows = [
        ("10 Elm St", 1.0, 179.999),
        ("10b elm street", 9.0, 179.998),
        ("40000 Elm St", 7, 7),
    ]
    reference_rows += [("20 Elm St", 1.004, -179.998), ("1234567890 Oak St", 3, 3)]
    query_addresses = [
        "010 Elm St",
        "18 Elm St",
        "20010 Elm St",
        "20011 Elm St",
        "900000 Elm St",
        "1 Oak St",
    ]
    rows = [
        *reference_rows,
        *((address, 0.0, 0.0) for address in query_addresses),
        ("1234567890 Elm St", None, None),
    ]
    fsq_rows = [
        fsq(f"{i:02}", lat=lat, lng=lon, formatted_address=f"{address}, Ash 123")
        for i, (address, lat, lon) in enumerate(rows)
    ]
    geocoded_df = geocode_by_address(
        spark, write_tables(tmp_path / "data", fsq_raw=fsq_rows), area=area
    )
    assert [row[1:] for row in collect_sorted_rows(geocoded_df)] == [
        ("exact", 1.0, 179.998),
        ("interpolated", pytest.approx(1.0032), pytest.approx(-179.9988, abs=1e-9)),
        ("nearest", 1.004, -179.998),
        ("nearest", 7, 7),
        ("nearest", 7, 7),
        ("unknown_street", None, None),
        ("no_address", None, None),
    ]
    assert collect_sorted_rows(area.table("gazetteer"), "number", "places") == [
        (10, 2),
        (20, 1),
        (40_000, 1),
    ]


def test_declutter_prioritizes_higher_confidence_markers_at_any_distance(spark, area):
    rows = [
        ("best", 0.0, 179.9, 3.0),
        ("across", 0.0, -179.9, 2.0),
        ("pole", 90.0, 0.0, None),
    ]
    rows += [
        (f"stack{i:05}", metres_to_lat_degrees(3), 179.9, 1.0) for i in range(20_000)
    ]
    rows.append(("lost", None, None, None))
    merged_df = create_literal_df(
        spark, rows, "poi_key string, lat double, lon double, confidence double"
    )
    result = collect_sorted_rows(
        declutter_map_layer(spark, "", merged=merged_df, area=area)
    )
    assert result[:5] == [
        ("across", pytest.approx(22.238985), 8),
        ("best", None, 0),
        ("pole", pytest.approx(10_007.540398, abs=1e-5), 0),
        ("stack00000", pytest.approx(0.003), None),
        ("stack00001", 0, None),
    ]
    assert area.table("decluttered_places").count() == len(result) == 20_003


def collect_colocations(spark, rows: list, min_participation: float) -> list[tuple]:
    place_rows = [
        (10 + metres_to_lat_degrees(metres), 20.0, category)
        for metres, category in rows
    ]
    places_df = create_literal_df(
        spark, place_rows, "lat double, lon double, category string"
    )
    return collect_sorted_rows(
        find_colocations(places_df, ["cafe", "bar", "bank"], 50, min_participation)
    )


def test_colocation_instance_requires_all_pairs_within_radius(spark):
    chain = [(0, "bank"), (40, "bar"), (80, "cafe"), (40, "gym")]
    clique = [(1_000, "bank"), (1_020, "bar"), (1_045, "cafe"), (1_045, "cafe")]
    full_participation = [("bank+bar", 2, 4, 1.0), ("bar+cafe", 2, 5, 1.0)]
    assert collect_colocations(spark, chain + clique, 0.51) == full_participation
    half_participation = [("bank+bar+cafe", 3, 4, 0.5), ("bank+cafe", 2, 3, 0.5)]
    assert collect_colocations(spark, chain + clique, 0.5) == sorted(
        full_participation + half_participation
    )
    assert collect_colocations(spark, [], 0.1) == []


def test_colocations_in_dense_cluster_avoid_pair_enumeration(spark):
    offsets = np.random.default_rng(0).uniform(0, 10, 60_000).tolist()
    dense_cluster = [
        (metres, ("bank", "bar", "cafe")[i % 3]) for i, metres in enumerate(offsets)
    ]
    assert [row[2:] for row in collect_colocations(spark, dense_cluster, 0.1)][:2] == [
        (40_000, 1),
        (60_000, 1),
    ]
