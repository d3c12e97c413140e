"""Tests that check jobs against hand-calculated results on small synthetic datasets."""

from __future__ import annotations

import json

import pytest

from placematch.functions.geo import Box
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.serving import top_pairs
from placematch.operators.spatial_join import RadiusJoin
from placematch.plans import (
    analytics,
    areas,
    blocking,
    matches,
    merged,
    publishing,
    repairs,
    updates,
)
from placematch.plans.pairs import candidate_pairs_scored
from placematch.session import materialize, create_literal_df
from placematch.updates import releases
from tests.support import (
    fsq,
    timestamp_at_hour,
    metres_to_lat_degrees,
    osm,
    collect_sorted_rows,
    write_tables,
)


def label(label_id: int, fsq_id: str, osm_id: int, is_match: bool | None) -> dict:
    pair = {"fsq_id": fsq_id, "osm_type": "node", "osm_id": osm_id}
    return {
        "label_id": label_id,
        **pair,
        "is_match": is_match,
        "labeled_at": timestamp_at_hour(label_id),
    }


@pytest.fixture(scope="module")
def village(tmp_path_factory) -> str:
    """Write sample FSQ and OSM tables and return their directory.

    The data has a cafe duplicated in OSM, a second branch next to a bench, a third branch
    without coordinates, and a bank with no nearby places.
    """
    fsq_rows = [
        fsq(
            "a", 0, name="Beans Ltd", categories="Cafe", website="http://beans.example/"
        ),
        fsq("b", 1000, name="Beans", categories="Coffee Shop"),
        fsq("c", lat=None, name="beans", categories="Pub"),
    ]
    osm_rows = [
        osm(1, 5, name="Beans", amenity="cafe", address="1 Elm St"),
        osm(2, 10, name="Beans", amenity="cafe"),
        osm(3, 1005, amenity="bench"),
        osm(4, 3000, name="Vault", amenity="bank"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("village"), fsq_raw=fsq_rows * 2, osm_raw=osm_rows
    )


@pytest.fixture(scope="module")
def stored(spark, village):
    return merged.merged_places(spark, village)


@pytest.fixture
def no_matching(monkeypatch, stored) -> None:
    monkeypatch.delattr(NearbyPlaces, "__init__")


def test_reports_ambiguous_and_unmatched_places(spark, village):
    ambiguous_df = matches.ambiguous_matches(spark, village)
    assert collect_sorted_rows(
        ambiguous_df, "fsq_id", "candidates", "best_osm_id", "second_osm_id"
    ) == [("a", 2, 1, 2)]
    assert collect_sorted_rows(
        matches.unmatched_places(spark, village).drop("best_score")
    ) == [
        ("fsq/b", "no_agreement", 1),
        ("fsq/c", "no_coordinates", 0),
        ("osm/node/2", "outranked", 1),
        ("osm/node/3", "no_agreement", 1),
        ("osm/node/4", "nothing_near", 0),
    ]


def test_golden_record_uses_most_frequent_values(spark, village):
    golden_df = merged.golden_records(spark, village).filter("members > 1")
    expected_fields = "Beans", "1 Elm St", "cafe", None, "beans.example"
    assert collect_sorted_rows(golden_df) == [
        ("fsq/a", 3, ["fsq", "osm"], *expected_fields, 10.0, 20.0, "fsq")
    ]


def test_coverage_and_chain_reports_reuse_stored_table(
    spark, village, stored, no_matching
):
    coverage_df = analytics.coverage_dashboard(spark, village, merged=stored).filter(
        "category IS NULL"
    )
    assert collect_sorted_rows(
        coverage_df, "tile", "matched", "fsq_only", "osm_only", "match_rate"
    ) == [
        ("10_20", 1, 1, 3, 1 / 5),
        ("none", 0, 1, 0, 0),
        (None, 1, 2, 3, 1 / 6),
    ]
    chains_df = analytics.chain_footprint(spark, village, min_places=2, merged=stored)
    assert collect_sorted_rows(chains_df) == [
        ("beans", 4, 3, 2, 1, "cafe", "beans.example")
    ]
    assert set(chains_df.inputFiles()) == set(stored.inputFiles())


def test_neighbourhood_analytics_reuse_stored_table(
    spark, village, stored, no_matching
):
    underserved_df = analytics.underserved_sites(
        spark, village, services=["cafe", "bank"], merged=stored
    )
    assert collect_sorted_rows(underserved_df) == [
        ("bank", 1, 1000, 2000, 4, 4),
        ("cafe", 1, 1002, 2000, 1, 1),
    ]
    competitors_df = analytics.competitor_counts(spark, village, merged=stored).filter(
        "poi_key LIKE 'fsq%'"
    )
    expected = [
        ("fsq/a", "cafe", 1, 1, pytest.approx(0.01)),
        ("fsq/b", "cafe", 1, 0, None),
    ]
    assert collect_sorted_rows(competitors_df) == expected
    assert analytics.place_hotspots(spark, village, merged=stored).count() == 3


def test_map_layers_reuse_stored_table(spark, village, stored, no_matching):
    tiles_df = publishing.map_tile_pyramid(spark, village, zooms=[0, 4], merged=stored)
    assert collect_sorted_rows(tiles_df) == [
        (0, 0, 0, 5, 1, "cafe"),
        (4, 8, 7, 5, 1, "cafe"),
    ]
    manifest_df = publishing.merged_geojson_layer(spark, village, merged=stored)
    assert collect_sorted_rows(manifest_df, "tile", "features", "matched") == [
        ("10_20", 5, 1),
        ("none", 1, 0),
    ]


def test_pairs_are_served_from_stored_tables(spark, area, tmp_path, monkeypatch):
    tables = {"fsq_raw": [fsq("a")], "osm_raw": [osm(1, 20), osm(2, 5)]}
    input_dir = write_tables(
        tmp_path, **tables, lookup_requests=[{"lookup_id": 1, "poi_id": "1"}]
    )
    publishing.lookup_pois(spark, input_dir, area=area)
    scored_df = materialize(candidate_pairs_scored(spark, input_dir))
    monkeypatch.delattr(RadiusJoin, "visits")
    top_df = publishing.top_pois_geojson(spark, input_dir, limit=1, scored=scored_df)
    assert collect_sorted_rows(top_df, "osm_id") == [(2,)]
    lookups_df = publishing.lookup_pois(
        spark, input_dir, index=area.table("lookup_index")
    )
    assert collect_sorted_rows(lookups_df, "found", "fsq_id", "osm_id") == [
        (True, "a", 1)
    ]


def test_feature_geometry_falls_back_to_available_coordinates(spark):
    score_schema = (
        "distance_km double, category_score int, phone_website_score int, score double"
    )
    pair_rows = [(f"f{i}", i, 0.0, 0, 0, 1.0) for i in range(3)]
    fsq_rows = [("f0", 1.0, 2.0), ("f1", 1.0, None), ("f2", None, None)]
    osm_rows = [(0, 3.0, 4.0), (1, 3.0, 4.0), (2, float("nan"), 4.0)]
    top_df = top_pairs(
        create_literal_df(
            spark, pair_rows, f"fsq_id string, osm_id bigint, {score_schema}"
        ),
        create_literal_df(spark, fsq_rows, "id string, lat double, lng double"),
        create_literal_df(spark, osm_rows, "id bigint, lat double, lon double"),
    )
    features = [
        json.loads(feature_json)
        for _, feature_json in collect_sorted_rows(top_df, "row_no", "feature")
    ]
    assert [
        (f["properties"]["provenance"], f["geometry"]["coordinates"]) for f in features
    ] == [
        ("fsq", [2, 1]),
        ("osm", [4, 3]),
        (None, [None, None]),
    ]


def test_export_feed_diff_classifies_records(spark, tmp_path):
    def make_export_row(fsq_id: str, name: str) -> dict:
        point = {"latitude": " 1e1", "longitude": "20"}
        return {
            "fsq_id": fsq_id,
            "name": name,
            **point,
            "fsq_category_labels": "['Cafe']",
        }

    fsq_rows = [fsq(fsq_id, name="Elm", categories="Cafe") for fsq_id in "abcd"]
    export_rows = [
        *(make_export_row(fsq_id, "Elm") for fsq_id in "aace"),
        make_export_row("b", "Oak"),
        make_export_row("c", "Oak"),
    ]
    diff_df = updates.export_feed_diff(
        spark, write_tables(tmp_path, fsq_raw=fsq_rows, fsq_export=export_rows)
    )
    assert collect_sorted_rows(diff_df) == [
        ("a", "same", []),
        ("b", "changed", ["name"]),
        ("c", "conflicting", []),
        ("d", "only_feed", []),
        ("e", "only_export", []),
    ]


def test_coordinate_repairs_require_reliable_contact_match(spark, tmp_path):
    # Each case is (FSQ overrides, OSM overrides); by default each pair shares a unique phone number.
    cases = {
        "far": ({}, {}),
        "swapped": (
            {"lat": 20.0, "lng": 10 + metres_to_lat_degrees(9_100), "name": "Other"},
            {},
        ),
        "matched": ({"categories": "Cafe"}, {}),
        "twin at zero": ({}, {"lat": 0.0, "lon": 0.0}),
        "other name": ({}, {"name": "Tyre Depot"}),
        "junk phone": ({"lat": None, "phone": "0"}, {"tags": '{"phone": "0"}'}),
        "junk website": ({"website": "n/a"}, {"tags": '{"website": "N/A"}'}),
    }
    fsq_rows = []
    osm_rows = [osm(99, 201, amenity="cafe")]
    for i, (case, (fsq_overrides, osm_overrides)) in enumerate(cases.items()):
        fsq_rows.append(
            fsq(case, 100 * i, name="Oak Dental", phone=f"555 010{i}") | fsq_overrides
        )
        osm_rows.append(
            osm(i, 9_000 + 100 * i, {"phone": f"555010{i}"}, name="OAK DENTAL")
            | osm_overrides
        )
    repairs_df = repairs.coordinate_repairs(
        spark, write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    )
    assert collect_sorted_rows(
        repairs_df, "fsq_id", "fault", "osm_id", "matched_nearby"
    ) == [
        ("far", "far_off", 0, False),
        ("matched", "far_off", 2, True),
        ("swapped", "swapped", 1, False),
    ]


def test_missing_name_marks_label_unverifiable_not_doubtful(spark, tmp_path):
    fsq_rows = [fsq("a", name="Oak Dental")]
    osm_rows = [
        osm(i, 900, name=name)
        for i, name in enumerate(["Tyres", None, "Oak Dental", "Oak"])
    ]
    labels = [label(i, "a", i, True) for i in range(4)] + [label(9, "a", 3, False)]
    input_dir = write_tables(
        tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows, match_labels=labels
    )
    assert collect_sorted_rows(
        repairs.disputed_labels(spark, input_dir), "osm_id", "doubt"
    ) == [
        (0, "doubtful_match"),
        (1, "unverifiable_match"),
        (3, "contradicted"),
    ]


def test_review_verdicts_override_matches_and_allow_rematching(spark, area, tmp_path):
    fsq_rows = [
        fsq(fsq_id, 1000 * i, categories="Cafe") for i, fsq_id in enumerate("abcd")
    ]
    osm_rows = [
        osm(i, offset_m, amenity="cafe")
        for i, offset_m in enumerate([0, 10, 1000, 2000, 3000])
    ]
    labels = [label(1, "a", 0, False), label(2, "b", 2, True), label(3, "c", 2, True)]
    labels += [label(4, "d", 4, None), label(5, "d", 99, True)]
    input_dir = write_tables(
        tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows, match_labels=labels
    )
    places_df = merged.apply_review_verdicts(spark, input_dir, area=area)
    assert collect_sorted_rows(places_df, "poi_key", "osm_id", "basis", "changed") == [
        ("fsq/a", 1, "rule", True),
        ("fsq/b", None, None, True),
        ("fsq/c", 2, "reviewer", True),
        ("fsq/d", 4, "rule", False),
        ("osm/node/0", 0, None, True),
        ("osm/node/3", 3, None, True),
    ]
    assert collect_sorted_rows(
        area.table("displaced_verdicts"), "fsq_id", "osm_id"
    ) == [("b", 2)]


def test_address_variants_are_linked(spark, area, tmp_path):
    addresses = [
        "Floor 2, rear\n12A  Elm ST, Old Town 123, XY",
        "12a Elm St",
        "Elm St, Old Town",
    ]
    addresses += ["12a Elm St., Old Town", "3 St Ave, 123", None]
    fsq_rows = [
        fsq(f"f{i}", lat=None, formatted_address=address)
        for i, address in enumerate(addresses)
    ]
    tags = {
        "addr:housenumber": "12a",
        "addr:street": "Elm Street",
        "addr:city": "old town",
    }
    osm_rows = [
        osm(1, 0, tags, address="9 Oak Rd, Elsewhere"),
        osm(2, 0, tags | {"addr:housenumber": 7}, address="12a elm st,old town"),
    ]
    input_dir = write_tables(tmp_path, fsq_raw=fsq_rows * 2, osm_raw=osm_rows)
    assert collect_sorted_rows(
        blocking.link_by_address(spark, input_dir, area=area)
    ) == [
        ("f0", "node", osm_id, "12a", "elm street", "old town", 0.0, None)
        for osm_id in (1, 2)
    ]
    assert area.table("place_addresses").count() == 4


def test_fetch_boxes_split_until_within_limit(spark, area, tmp_path):
    points = [(0, 0), (90, 180), (-1e-300, -1e-300), (-45, 90), (-45, 90), (91, 0)]
    fsq_rows = [fsq(str(i), lat=lat, lng=lng) for i, (lat, lng) in enumerate(points)]
    input_dir = write_tables(tmp_path, fsq_raw=fsq_rows * 2)
    plan_df = areas.plan_fetch_boxes(spark, input_dir, limit=1, area=area)
    assert collect_sorted_rows(plan_df, "box_key", "places", "over_limit") == [
        ("0", 1, False),
        ("13" + "0" * 22, 2, True),
        ("30", 1, False),
        ("33", 1, False),
    ]
    boxes = collect_sorted_rows(
        area.table("fetch_plan"), "bbox", "min_lon", "min_lat", "max_lon", "max_lat"
    )
    assert boxes[0][0] == "-180,-90,0,0"
    assert all(Box.of(bbox) == Box(*bounds) for bbox, *bounds in boxes)


def test_stable_ids_persist_through_merges_and_splits_across_releases(spark):
    def make_entities_df(*clusters: str):
        rows = [
            (place_key, min(cluster), len(cluster))
            for cluster in clusters
            for place_key in cluster
        ]
        return create_literal_df(
            spark, rows, "place_key string, entity_key string, members bigint"
        )

    first_release = releases.build_first_release(
        make_entities_df("a", "b", "cd", "efg", "h")
    )
    second_release = materialize(
        releases.build_next_release(
            first_release, make_entities_df("a", "bcd", "e", "fg", "i"), 2
        )
    )
    assert collect_sorted_rows(releases.id_records(second_release)) == [
        ("1:a", "same", "1:a", "a", 1),
        ("1:b", "merged", "1:c", "b", 3),
        ("1:c", "changed", "1:c", "b", 3),
        ("1:e", "changed", "1:e", "f", 2),
        ("1:h", "retired", None, None, None),
        ("2:e", "split", "2:e", "e", 1),
        ("2:i", "new", "2:i", "i", 1),
    ]
    third_release_ids_df = releases.id_records(
        releases.build_next_release(second_release, make_entities_df("ab"), 3)
    )
    assert third_release_ids_df.count() == 7
    assert collect_sorted_rows(
        third_release_ids_df.filter("status != 'retired'"), "stable_id", "current_id"
    ) == [(f"1:{key}", "1:a") for key in "abc"]
