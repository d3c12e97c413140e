"""Skew tests: jobs that output one row per place must not cross join co-located places."""

from __future__ import annotations

import numpy as np
import pytest

from placematch.analytics.hotspots import find_hotspots
from placematch.analytics.neighbourhoods import count_competitors
from placematch.analytics.radius_counts import count_within_radius, find_radius_matches
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import Snapshots
from placematch.operators import optimal_matching
from placematch.plans import analytics, evaluation, learning, matches, merged, pairs
from placematch.session import create_literal_df
from tests.support import (
    fsq,
    haversine_km,
    metres_to_lat_degrees,
    osm,
    collect_sorted_rows,
    write_tables,
)

STACK_SIZE = 20_000


@pytest.fixture(scope="module")
def mall(tmp_path_factory) -> str:
    """Write co-located cafes that share a name; synthetic phone numbers identify the true matches."""
    fsq_rows = [
        fsq(f"f{n:05}", name="Beans", categories="Cafe", phone=str(n))
        for n in range(STACK_SIZE)
    ]
    osm_rows = [
        osm(n, 0, {"phone": str(n)}, name="Beans", amenity="cafe")
        for n in range(STACK_SIZE)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mall"), fsq_raw=fsq_rows, osm_raw=osm_rows[:-1]
    )


def test_candidates_are_pruned_but_pair_counts_are_exact(spark, mall):
    candidates_df = NearbyPlaces(Snapshots.read(spark, mall)).contenders()
    sum_exprs = [f"sum({name})" for name in ("fsq_pairs", "fsq_supported", "osm_pairs")]
    row_count, *pair_counts = candidates_df.selectExpr("count(*)", *sum_exprs).first()
    assert row_count < 4 * STACK_SIZE
    assert pair_counts == [STACK_SIZE * (STACK_SIZE - 1)] * 3


def test_mutual_best_matches_for_colocated_places(spark, mall):
    actual = collect_sorted_rows(
        matches.mutual_best_matches(spark, mall), "fsq_id", "osm_id", "score"
    )
    assert actual == [(f"f{n:05}", n, 3.0) for n in range(STACK_SIZE - 1)]


def test_one_to_one_matches_for_colocated_places(spark, mall):
    actual = collect_sorted_rows(
        matches.one_to_one_matches(spark, mall), "fsq_id", "osm_id", "fsq_rank"
    )
    assert actual == [(f"f{n:05}", n, 1) for n in range(STACK_SIZE - 1)]


def test_indistinguishable_places_are_matched_in_id_order(spark, tmp_path):
    fsq_rows = [fsq(f"f{n:05}", categories="Cafe") for n in range(STACK_SIZE)]
    osm_rows = [
        osm(n - 7, 10 * (n >= STACK_SIZE / 2), amenity="cafe")
        for n in range(STACK_SIZE - 1)
    ]
    result_df = matches.one_to_one_matches(
        spark, write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    )
    expected = [(f"f{n:05}", n - 7, n + 1) for n in range(STACK_SIZE - 1)]
    assert collect_sorted_rows(result_df, "fsq_id", "osm_id", "fsq_rank") == expected


def test_best_weighted_matches_for_colocated_places(spark, mall):
    actual = collect_sorted_rows(
        pairs.weighted_pair_scores(spark, mall).drop("osm_type")
    )
    expected = [(f"f{n:05}", n, 5.0, STACK_SIZE - 1) for n in range(STACK_SIZE - 1)]
    assert actual == [*expected, (f"f{STACK_SIZE - 1}", 0, 3.5, STACK_SIZE - 1)]


def test_colocated_pairs_are_counted_from_cohort_sizes(spark, mall):
    overlap = collect_sorted_rows(evaluation.strategy_overlap(spark, mall))
    assert overlap == [
        (True, True, True, True, False, STACK_SIZE * (STACK_SIZE - 1), STACK_SIZE)
    ]
    patterns = collect_sorted_rows(
        learning.unsupervised_match_model(spark, mall), "same_contact", "pairs"
    )
    assert patterns == [(False, (STACK_SIZE - 1) ** 2), (True, STACK_SIZE - 1)]


def test_review_sample_for_colocated_places(spark, mall):
    band_counts_df = (
        evaluation.review_sample(spark, mall)
        .groupBy("band", "band_pairs", "score")
        .count()
    )
    assert collect_sorted_rows(band_counts_df) == [
        (4, (STACK_SIZE - 1) ** 2, 2.0, 50),
        (5, STACK_SIZE - 1, 3.0, 50),
    ]


def test_colocated_out_of_vocabulary_names_are_compared_once(spark, mall):
    assert pairs.nearby_embedding_similarity(spark, mall).isEmpty()


def test_optimal_assignment_skips_solver_for_colocated_places(spark, mall, monkeypatch):
    monkeypatch.setattr(optimal_matching, "_best_matching", None)
    assigned = [f"f{n:05}>node/{n}" for n in range(STACK_SIZE - 1)]
    expected = (
        "fsq/f00000",
        STACK_SIZE,
        STACK_SIZE - 1,
        3.0 * (STACK_SIZE - 1),
        assigned,
    )
    assert collect_sorted_rows(matches.optimal_assignment(spark, mall)) == [expected]


def test_indistinguishable_places_are_assigned_in_groups(spark, tmp_path):
    categories = ["cafe", "bar", "bar", "bank"]
    fsq_rows = [
        fsq(f"f{n}", categories=categories[n % 4], phone=str(n))
        for n in range(STACK_SIZE)
    ]
    osm_rows = [
        osm(n, 5 * (n % 8 < 4), amenity=categories[n % 2]) for n in range(STACK_SIZE)
    ]
    data_dir = write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    cafes, bars = collect_sorted_rows(matches.optimal_assignment(spark, data_dir))
    assert cafes[:4] == ("fsq/f0", STACK_SIZE / 4, STACK_SIZE / 2, 2.0 * STACK_SIZE / 4)
    assert bars[:4] == (
        "fsq/f1",
        STACK_SIZE / 2,
        STACK_SIZE / 2,
        pytest.approx(1.9 * STACK_SIZE / 2),
    )
    matched_ids = [
        place_id for pair in cafes[4] + bars[4] for place_id in pair.split(">")
    ]
    assert len(set(matched_ids)) == len(matched_ids) == 1.5 * STACK_SIZE


def test_radius_counts_are_preaggregated_in_uniformly_dense_area(spark):
    points = np.random.default_rng(0).uniform(
        0, metres_to_lat_degrees(500), (10_000, 2)
    ) + (10, 20)
    rows = [("", lat, lon, 1) for lat, lon in points.tolist()]
    sites_df = create_literal_df(
        spark, rows, "group string, lat double, lon double, places bigint"
    )
    counts = collect_sorted_rows(
        count_within_radius(sites_df, 0.25), "lat", "lon", "within", "nearest_km"
    )
    for lat, lon, within, nearest_km in counts[::200]:
        distances = sorted(haversine_km(lat, lon, *other) for other in points.tolist())
        assert within == sum(km < 0.25 for km in distances)
        assert nearest_km == pytest.approx(distances[1])
    assert find_radius_matches(sites_df, 0.25).count() < 0.2 * sum(
        row[2] for row in counts
    )


def test_competitor_counts_for_colocated_places(spark, mall):
    counts_df = analytics.competitor_counts(spark, mall).drop("poi_key")
    expected = ("cafe", STACK_SIZE - 1, STACK_SIZE - 1, 0.0, STACK_SIZE)
    assert collect_sorted_rows(counts_df.groupBy(*counts_df.columns).count()) == [
        expected
    ]


def test_competitor_counts_for_clusters_straddling_the_radius(spark, either_path):
    offsets = [
        start + step * 1.3 for start in (0, 100.4, 243.5, 900) for step in range(20)
    ]
    offsets += [3 + step / 307 for step in range(400)]
    categories = ["cafe", "bar", None]
    rows = [
        (f"{n:03}", 10 + metres_to_lat_degrees(offset), 20.0, categories[n % 3])
        for n, offset in enumerate(offsets + [0] * 3)
    ]
    expected = []
    for key, *point, category in (row for row in rows if row[3]):
        others = [
            (haversine_km(*point, *row[1:3]), row[3]) for row in rows if row[0] != key
        ]
        neighbours = [
            (km, other_category) for km, other_category in others if km < 0.25
        ]
        competitor_distances = [
            km for km, other_category in neighbours if other_category == category
        ]
        expected.append(
            (
                key,
                category,
                len(neighbours),
                len(competitor_distances),
                pytest.approx(min(competitor_distances)),
            )
        )
    places_df = create_literal_df(
        spark, rows, "poi_key string, lat double, lon double, category string"
    )
    assert collect_sorted_rows(count_competitors(places_df, 250)) == expected


def test_colocated_places_with_same_name_form_one_entity(spark, mall):
    entities_df = (
        merged.multi_source_entities(spark, mall)
        .groupBy("entity_key", "members")
        .count()
    )
    assert collect_sorted_rows(entities_df) == [
        ("fsq/f00000", 2 * STACK_SIZE - 1, 2 * STACK_SIZE - 1)
    ]


def test_duplicate_places_with_different_ids_are_compared_once(spark, tmp_path):
    fsq_rows = [fsq(f"f{n}", name="Beans") for n in range(STACK_SIZE)]
    osm_rows = [osm(n, 10, name="Beans") for n in range(STACK_SIZE)]
    best_matches_df = pairs.weighted_pair_scores(
        spark, write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    )
    assert collect_sorted_rows(
        best_matches_df.groupBy("osm_id", "candidates").count()
    ) == [(0, STACK_SIZE, STACK_SIZE)]


def test_hotspots_merge_when_only_outermost_points_are_within_radius(
    spark, either_path
):
    """Dense clusters lie on a line, with gaps alternating just under and just over the radius."""
    starts = [0, 69.9, 140, 209.9, 280, 349.9]
    rows = [
        (
            f"{cluster}-{abs(step - 10):02}-{step:02}",
            10 + metres_to_lat_degrees(start + step),
            20.0,
        )
        for cluster, start in enumerate(starts)
        for step in range(21)
    ]
    result_df = find_hotspots(
        create_literal_df(spark, rows, "poi_key string, lat double, lon double"), 50, 4
    )
    expected = [("core", f"{cluster}-00-10", 42) for cluster in (0, 2, 4)]
    assert collect_sorted_rows(result_df.drop("poi_key").distinct()) == expected


def test_nearest_neighbour_ties_are_broken_by_lowest_id(spark, mall):
    nearest_df = (
        pairs.nearest_osm_places(spark, mall).groupBy("neighbor_no", "osm_id").count()
    )
    assert collect_sorted_rows(nearest_df) == [
        (1, 0, STACK_SIZE),
        (2, 1, STACK_SIZE),
        (3, 2, STACK_SIZE),
    ]
