"""Compare grouped spatial joins with all-pairs results on dense clusters of distinct points."""

from __future__ import annotations

import random

import numpy as np
import pytest

from placematch.functions.geo import EARTH_RADIUS_KM
from placematch.operators import skew
from placematch.operators.lumps import BoundingBoxTree
from placematch.operators.spatial_join import RadiusJoin
from placematch.plans import evaluation, pairs, sql
from placematch.session import materialize, create_literal_df
from tests.support import (
    assert_same_table,
    fsq,
    metres_to_lat_degrees,
    osm,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

RADIUS_JOIN = RadiusJoin(0.1, "a", "b")
RING_RADII_KM = [0.01, 0.025]


def generate_random_points(
    size: int, lat: float, lon: float, max_offset_metres: float, seed: int
) -> np.ndarray:
    offsets = np.random.default_rng(seed).uniform(
        -1, 1, (size, 2)
    ) * metres_to_lat_degrees(max_offset_metres)
    points = offsets / (1, np.cos(np.radians(lat))) + (lat, lon)
    return np.column_stack(
        [np.minimum(points[:, 0], 90), (points[:, 1] + 180) % 360 - 180]
    )


def pairwise_distances_km(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_rad = np.radians(left)[:, None]
    right_rad = np.radians(right)[None]
    hav_deltas = np.sin((left_rad - right_rad) / 2) ** 2
    haversine = (
        hav_deltas[..., 0]
        + np.cos(left_rad[..., 0]) * np.cos(right_rad[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine))


def collect_grouped_join_pairs(
    spark, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the joined pairs as one array per column. Each right point is weighted by its index."""
    left_df, right_df = (
        create_literal_df(
            spark, [(i, *point) for i, point in enumerate(points.tolist())], schema
        )
        for points, schema in (
            (left, "id long, a_lat double, a_lon double"),
            (right, "weight long, b_lat double, b_lon double"),
        )
    )
    bbox_tree = BoundingBoxTree(RADIUS_JOIN, ("weight",))
    trees_df = bbox_tree.of(materialize(RADIUS_JOIN.homes(right_df)), RADIUS_JOIN.keys)
    table = bbox_tree.opened(
        RADIUS_JOIN.visits(left_df).join(trees_df, RADIUS_JOIN.keys), RING_RADII_KM
    ).toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


@pytest.mark.parametrize("lat, lon", [(40, -74), (0, 180), (89.9995, 0)])
def test_counts_per_ring_are_exact_with_far_fewer_pairs(spark, lat, lon):
    left = generate_random_points(200, lat, lon, 70, 1)
    right = generate_random_points(10_000, lat, lon, 70, 2)
    joined = collect_grouped_join_pairs(spark, left, right)
    distances = pairwise_distances_km(left, right)
    for radius_km in [*RING_RADII_KM, RADIUS_JOIN.radius_km]:
        weighted_counts = np.bincount(
            joined["id"],
            joined["weight"] * (joined["distance_km"] < radius_km),
            len(left),
        )
        assert (
            weighted_counts.tolist()
            == ((distances < radius_km) @ np.arange(len(right))).tolist()
        )
    lower_bounds = np.full(len(left), np.inf)
    np.minimum.at(lower_bounds, joined["id"], joined["nearest_km"])
    assert (lower_bounds <= distances.min(axis=1)).all()
    assert len(joined["id"]) < 0.25 * (distances < RADIUS_JOIN.radius_km).sum()


def test_cluster_within_one_ring_yields_few_rows_per_left_point(spark):
    left = generate_random_points(100, 40, -74, 3, 1)
    right = generate_random_points(10_000, 40, -74, 3, 2)
    joined = collect_grouped_join_pairs(spark, left, right)
    assert joined["weight"].sum() == len(left) * sum(range(len(right)))
    assert len(joined["id"]) < 20 * len(left)
    assert not len(collect_grouped_join_pairs(spark, left, right[:0])["id"])


@pytest.fixture(scope="module")
def bazaar(tmp_path_factory) -> str:
    """Write a dense cluster of synthetic places spanning 150 metres, with some on ring boundaries."""
    rng = random.Random(0)
    vector_rng = np.random.default_rng(0)
    words = ["".join(rng.choices("abdeiklmnorstuvz", k=6)) for _ in range(60)]

    def generate_places(seed: int):
        for lat, lon in generate_random_points(300, 10, 20, 75, seed).tolist():
            category = rng.choice(["cafe", "bar", None])
            phone = rng.choice([None, *"123"])
            yield lat, lon, " ".join(
                rng.sample(words, rng.randrange(3))
            ), category, phone

    fsq_rows = [
        fsq(f"f{i}", lat=lat, lng=lon, name=name, categories=category, phone=phone)
        for i, (lat, lon, name, category, phone) in enumerate(generate_places(1))
    ]
    osm_rows = [
        osm(i, 0, {"phone": phone}, lat=lat, lon=lon, name=name, amenity=category)
        for i, (lat, lon, name, category, phone) in enumerate(generate_places(2))
    ]
    fsq_rows = fsq_rows + [fsq("centre")]
    osm_rows = osm_rows + [osm(-1), osm(-2, 0.01), osm(-3, 24.999)]
    token_vectors = [
        {"token": word, "vec": vector_rng.normal(size=384).tolist()} for word in words
    ]
    data_dir = tmp_path_factory.mktemp("bazaar")
    return write_tables(
        data_dir, fsq_raw=fsq_rows, osm_raw=osm_rows, token_vectors=token_vectors
    )


@pytest.mark.parametrize(
    "job", [evaluation.strategy_overlap, pairs.weighted_pair_scores]
)
def test_job_matches_reference_sql_on_dense_cluster(spark, bazaar, monkeypatch, job):
    monkeypatch.setattr(skew, "PAIRING_SLICE_ROWS", 50)
    assert_same_table(
        job(spark, bazaar).toArrow(), run_sql(bazaar, sql.build_query(job.__name__))
    )


def test_review_sample_matches_all_pairs_result_on_dense_cluster(
    spark, bazaar, monkeypatch
):
    all_pairs_sample = collect_sorted_rows(evaluation.review_sample(spark, bazaar))
    monkeypatch.setattr(skew, "PAIRING_SLICE_ROWS", 50)
    assert (
        collect_sorted_rows(evaluation.review_sample(spark, bazaar)) == all_pairs_sample
    )
