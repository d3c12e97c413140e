"""Tests for reconciling many overlapping area requests."""

from __future__ import annotations

import random

from placematch.matching.areas import reconcile_areas
from placematch.matching.places import Snapshots
from placematch.plans import sql
from placematch.sources.tables import read_table
from tests.support import (
    assert_same_table,
    fsq,
    metres_to_lat_degrees,
    osm,
    run_sql,
    collect_shuffle_metrics,
    write_tables,
)


def reconciled(spark, output_dir):
    rng = random.Random(4)

    def make_request(request_id: int) -> dict:
        south, north = (
            10 + metres_to_lat_degrees(rng.uniform(*bounds))
            for bounds in ((-50, 200), (300, 600))
        )
        return {
            "request_id": request_id,
            "bbox": f"19.9,{south},20,{north}",
            "search_term": rng.choice([None, "HALL", "none"]),
            "distance_threshold": rng.choice([None, 3.0, 120.0, 900.0, 1e9]),
        }

    names = ["Food Hall", "Seafood", None]
    categories = ["cafe", "bank", "pharmacy"]
    data_dir = write_tables(
        output_dir,
        area_requests=[make_request(i) for i in range(150)],
        fsq_raw=[
            fsq(
                f"{i}",
                rng.uniform(0, 500),
                name=rng.choice(names),
                categories=categories[i % 3],
            )
            | {"phone": f"{i}"}
            for i in range(200)
        ],
        osm_raw=[
            osm(
                i,
                rng.uniform(0, 500),
                {"phone": f"{i}"},
                amenity=rng.choice(categories),
            )
            for i in range(300)
        ],
    )
    result_df = reconcile_areas(
        read_table(spark, data_dir, "area_requests"), Snapshots.read(spark, data_dir)
    )
    return result_df.drop("reason"), data_dir


def test_overlapping_requests_match_brute_force(spark, either_path, tmp_path):
    result_df, data_dir = reconciled(spark, tmp_path)
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, sql.build_query("run_area_requests"))
    )


def test_places_are_not_shuffled_once_per_request(spark, tmp_path):
    result_df, _ = reconciled(spark, tmp_path)
    assert max(collect_shuffle_metrics(result_df)) < 10_000
