"""Tests comparing the spatial operators with brute force on edge cases for grid indexing."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from placematch.operators.box_join import points_in_boxes
from placematch.operators.nearest import nearest_targets
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import materialize, create_literal_df
from tests.support import haversine_km, metres_to_lat_degrees, collect_sorted_rows

BOUNDARY_COORDINATES = [
    (90, 0),
    (-90, 77),
    (0, 180),
    (0, -180),
    (0, 0),
    (45, 90),
    (89.9999, -179.9999),
]
INVALID_COORDINATES = [(None, 0), (0, None), (float("nan"), 0), (90.0001, 0), (0, 360)]


def generate_random_points(
    seed: int, count: int, spread_km: float
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    points = list(BOUNDARY_COORDINATES)
    for lat, lon in rng.choices(BOUNDARY_COORDINATES, k=count):
        spread_deg = metres_to_lat_degrees(1000 * spread_km)
        lon += (
            rng.uniform(-180, 180)
            if abs(lat) > 89
            else rng.uniform(-spread_deg, spread_deg)
        )
        lat = max(-90, min(90, lat + rng.uniform(-spread_deg, spread_deg)))
        points.append((lat, (lon + 180) % 360 - 180))
    return points


def create_points_df(spark, points):
    rows = [(i, i % 3, *point) for i, point in enumerate(points + INVALID_COORDINATES)]
    return create_literal_df(
        spark, rows, "id int, kind int, lat double, lon double"
    ).repartition(3)


@pytest.mark.parametrize("radius_km", [0.000001, 0.025, 30, 5000, 25000])
def test_radius_join_matches_brute_force(spark, either_path, radius_km):
    left, right = (generate_random_points(seed, 150, 2 * radius_km) for seed in (1, 2))
    join_inputs = prefixed(create_points_df(spark, left), "a"), prefixed(
        create_points_df(spark, right), "b"
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
        if haversine_km(*a, *b) < radius_km
    ]
    join = RadiusJoin(radius_km, "a", "b")
    assert collect_sorted_rows(join.pairs(*join_inputs), "a_id", "b_id") == expected
    assert collect_sorted_rows(join.probe(*join_inputs), "a_id", "b_id") == expected


def test_radius_join_excludes_pair_exactly_at_radius(spark):
    join_inputs = prefixed(create_points_df(spark, [(10, 20)]), "a"), prefixed(
        create_points_df(spark, [(10.0002, 20)]), "b"
    )
    distance_km = RadiusJoin(1, "a", "b").pairs(*join_inputs).first().distance_km
    assert RadiusJoin(distance_km, "a", "b").pairs(*join_inputs).isEmpty()


def test_duplicate_points_are_spread_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(9_000).selectExpr("10.0D AS lat", "20.0D AS lon")
    )
    join_inputs = prefixed(duplicates_df, "a"), prefixed(
        duplicates_df.limit(4_500), "b"
    )
    join = RadiusJoin(0.025, "a", "b")
    pairs_df = join.pairs(*join_inputs, join.crowded_cells(*join_inputs).with_copies())
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 * 4_500
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_radius_join_is_an_equi_join_without_python_udfs(spark, capsys):
    points_df = create_points_df(spark, BOUNDARY_COORDINATES)
    RadiusJoin(0.025, "a", "b").pairs(
        prefixed(points_df, "a"), prefixed(points_df, "b")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Python")
    )


@pytest.mark.parametrize("count, on", [(3, []), (1, ["kind"])])
def test_nearest_targets_match_brute_force(spark, either_path, count, on):
    sites = (
        generate_random_points(3, 60, 0.3)
        + generate_random_points(4, 40, 9000)[len(BOUNDARY_COORDINATES) :]
    )
    targets = (
        generate_random_points(5, 700, 0.05)
        + generate_random_points(6, 30, 3000)
        + [(45, 90)] * 40
    )
    targets += [
        (45 + metres_to_lat_degrees(step / 300), 90.0001) for step in range(900)
    ]
    result_df = nearest_targets(
        create_points_df(spark, sites),
        create_points_df(spark, targets),
        count,
        ["id"],
        on,
    )
    expected = set()
    for i, site in enumerate(sites):
        candidate_ids = [j for j in range(len(targets)) if not on or j % 3 == i % 3]
        candidate_ids.sort(key=lambda j: round(haversine_km(*site, *targets[j]), 6))
        expected |= {
            (*site, rank, j) for rank, j in enumerate(candidate_ids[:count], 1)
        }
    assert collect_sorted_rows(result_df, "lat", "lon", "neighbor_no", "id") == sorted(
        expected
    )


def test_nearest_targets_returns_all_targets_when_fewer_than_requested(spark):
    site_df = create_points_df(spark, [(0, 0)])
    result_df = nearest_targets(
        site_df, create_points_df(spark, [(0, 180), (0, 0.0001)]), 3, ["id"]
    )
    assert collect_sorted_rows(result_df, "neighbor_no", "id") == [(1, 1), (2, 0)]
    assert nearest_targets(site_df, create_points_df(spark, []), 3, ["id"]).isEmpty()


def test_box_join_matches_brute_force_for_all_box_sizes(spark, either_path):
    points = generate_random_points(7, 100, 2) + generate_random_points(8, 100, 3000)
    boxes = [
        (-1e300, -999, float("inf"), 999),
        (0, 0, 0, 0),
        (180, 0, 180, 0),
        (200, 0, 300, 1),
    ]
    boxes += [
        (-size, -size / 3, size, size) for size in (0.001, 0.01, 0.3, 2, 8, 31, 100)
    ]
    schema = "box int, min_lon double, min_lat double, max_lon double, max_lat double"
    boxes_df = create_literal_df(
        spark, [(i, *box) for i, box in enumerate(boxes)], schema
    )
    expected = [
        (i, j)
        for (i, box), (j, (lat, lon)) in product(enumerate(boxes), enumerate(points))
        if box[0] <= lon <= box[2] and box[1] <= lat <= box[3]
    ]
    result_df = points_in_boxes(boxes_df, create_points_df(spark, points), "lat", "lon")
    assert collect_sorted_rows(result_df, "box", "id") == expected
