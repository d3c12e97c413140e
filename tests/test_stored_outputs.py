"""Tests for the tables and files that jobs write in addition to the DataFrames they return."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from placematch.errors import BadInputError, EmptySourceError, IntegrityError
from placematch.matching.features import osm_feature_rows, store_source_features
from placematch.matching.merging import validate_each_place_once
from placematch.matching.places import Snapshots, normalise_fsq
from placematch.matching.serving import filter_snapshots_near_requests
from placematch.matching.best_partners import Weights
from placematch.plans import areas, features, merged, pairs, profiling, publishing
from placematch.sources.tables import read_table, table_path
from tests.support import fsq, osm, collect_sorted_rows, write_tables

SPECIAL_CHARS_NAME = 'The "Bean"\nCafé 🌟'


@pytest.fixture
def data_dir(tmp_path) -> str:
    requests = [
        ("19,9,21,11", 25.0),
        ("19,9,21", 25.0),
        ("19,9,21,11", -1.0),
        ("0,0,1,1", None),
    ]
    return write_tables(
        tmp_path / "data",
        fsq_raw=[
            fsq("a", name=SPECIAL_CHARS_NAME, categories="Cafe, Food"),
            fsq("lost", lat=None),
        ],
        osm_raw=[
            osm(1, 20, amenity="cafe"),
            osm(1, type="way", lat=float("nan")),
            osm(2, 1),
        ],
        lookup_requests=[
            {"lookup_id": 1, "poi_id": " 2"},
            {"lookup_id": 2, "poi_id": "lost"},
        ],
        area_requests=[
            {"request_id": request_id, "bbox": bbox, "distance_threshold": threshold_m}
            for request_id, (bbox, threshold_m) in enumerate(requests)
        ],
    )


def read_json_lines(directory: str | Path) -> list[dict]:
    files = Path(directory).glob("part-*")
    return [
        json.loads(line)
        for file in files
        for line in file.read_text().split("\n")
        if line
    ]


def test_top_pairs_are_written_as_single_feature_collection(spark, data_dir, area):
    rows = sorted(
        publishing.top_pois_geojson(spark, data_dir, limit=2, area=area).collect()
    )
    (collection,) = read_json_lines(area.path("top_pois"))
    assert collection["type"] == "FeatureCollection"
    assert collection["features"] == [json.loads(row.feature) for row in rows]
    properties = rows[1].asDict() | {"fsq_id_real": "a", "osm_id_real": 1}
    del properties["row_no"], properties["feature"]
    point = {"type": "Point", "coordinates": [20.0, 10.0]}
    assert collection["features"][1] == dict(
        type="Feature", geometry=point, properties=properties
    )
    assert properties["osm_lat"] is None and properties["confidence"] == pytest.approx(
        1.2
    )


def test_top_pairs_handle_heavily_duplicated_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, fsq_raw=[fsq("a")] * 30_000, osm_raw=[osm(1)] * 30_000
    )
    top_df = publishing.top_pois_geojson(spark, input_dir)
    assert collect_sorted_rows(top_df, "row_no", "score") == [
        (i + 1, 1.0) for i in range(100)
    ]


def test_lookups_return_geojson_feature(spark, data_dir):
    hit, miss = sorted(publishing.lookup_pois(spark, data_dir).collect())
    assert json.loads(hit.feature)["properties"]["osm_id_real"] == 2
    assert set(miss[1:]) == {False, None}


def test_lookups_filter_snapshots_to_places_near_requests(spark, tmp_path, either_path):
    poi_ids = [*(f"f{i}" for i in range(10)), *(f" +{i}" for i in range(10, 20)), None]
    input_dir = write_tables(
        tmp_path,
        fsq_raw=[fsq(f"f{i}", lng=float(i)) for i in range(40)],
        osm_raw=[osm(i, 20, lon=float(i)) for i in range(40)],
        lookup_requests=[
            {"lookup_id": i, "poi_id": poi_id} for i, poi_id in enumerate(poi_ids)
        ],
    )
    requests_df = read_table(spark, input_dir, "lookup_requests")
    filtered = filter_snapshots_near_requests(
        Snapshots.read(spark, input_dir), requests_df, threshold_m=25
    )
    assert set(collect_sorted_rows(filtered.fsq_raw, "id")) == {
        (f"f{i}",) for i in range(20)
    }
    assert set(collect_sorted_rows(filtered.osm_raw, "id")) == {(i,) for i in range(20)}


def test_republishing_layer_overwrites_previous_output(spark, data_dir, area, tmp_path):
    publishing.merged_geojson_layer(spark, data_dir, area=area)
    layer_dir = Path(area.path("merged_layer"))
    assert SPECIAL_CHARS_NAME in [
        feature["properties"]["name"]
        for feature in read_json_lines(layer_dir / "tile=10_20")
    ]
    assert read_json_lines(layer_dir / "tile=none")[0]["geometry"]["coordinates"] == [
        None,
        None,
    ]
    updated_dir = write_tables(
        tmp_path / "moved", fsq_raw=[fsq("a", lat=-0.5, lng=-0.5)]
    )
    manifest_df = publishing.merged_geojson_layer(spark, updated_dir, area=area)
    assert collect_sorted_rows(manifest_df, "tile", "features") == [("-1_-1", 1)]


def test_missing_or_duplicate_places_raise_integrity_error(spark, data_dir, area):
    places_df = merged.merged_places(spark, data_dir)
    snapshots = Snapshots.read(spark, data_dir)
    for invalid_df in (
        places_df.filter("poi_key != 'fsq/lost'"),
        places_df.union(places_df.limit(1)),
    ):
        with pytest.raises(IntegrityError):
            validate_each_place_once(invalid_df, snapshots)


def test_rebuilding_one_source_leaves_other_source_unchanged(spark, data_dir, area):
    def get_osm_files(df) -> set[str]:
        return {file for file in df.inputFiles() if "source-osm" in file}

    original_osm_files = get_osm_files(
        features.all_source_features(spark, data_dir, area=area)
    )
    fsq_df = read_table(spark, data_dir, "fsq_raw").filter("id = 'a'")
    rebuilt_df = store_source_features(area, normalise_fsq(fsq_df))
    assert collect_sorted_rows(rebuilt_df.groupBy("source").count()) == [
        ("fsq", 1),
        ("osm", 3),
    ]
    assert get_osm_files(rebuilt_df) == original_osm_files != set()


def test_contact_columns_take_precedence_over_tags(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, osm_raw=[osm(1, tags=r'{"phone": "1", "website": "A.test"}')]
    )
    raw_df = read_table(spark, input_dir, "osm_raw").withColumn("phone", lit("2"))
    assert collect_sorted_rows(
        osm_feature_rows(raw_df), "phone_norm", "website_norm"
    ) == [("2", "a.test")]


def test_weights_determine_best_match(spark, data_dir):
    for weights, expected_osm_id in ((Weights(), 1), (Weights(category=0), 2)):
        best_match = pairs.weighted_pair_scores(
            spark, data_dir, weights=weights
        ).first()
        assert best_match.osm_id == expected_osm_id


def test_failed_requests_record_failure_reason(spark, data_dir, area):
    areas.run_area_requests(spark, data_dir, area=area)
    reasons = [row.reason for row in sorted(area.table("request_status").collect())]
    assert reasons == [None, "bad_box", "bad_threshold", "no_fsq_places"]


def test_empty_search_writes_no_output(spark, data_dir, area):
    assert areas.fsq_search_in_box(spark, data_dir, area=area).isEmpty()
    assert not Path(area.path("fsq_search")).exists()
    areas.fsq_search_in_box(spark, data_dir, box="20,10,20,10", term="CAFÉ", area=area)
    assert collect_sorted_rows(spark.read.parquet(area.path("fsq_search")), "id") == [
        ("a",)
    ]


def test_validation_quarantines_invalid_rows_and_rejects_invalid_tables(
    spark, data_dir, area, tmp_path
):
    profiling.validate_raw_places(spark, data_dir, area=area)
    assert collect_sorted_rows(area.table("fsq_quarantine"), "id", "reasons") == [
        ("lost", ["no_coordinates"])
    ]
    assert collect_sorted_rows(area.table("osm_valid"), "type", "id") == [
        ("node", 1),
        ("node", 2),
    ]
    invalid_dir = write_tables(tmp_path / "faulty", fsq_raw=[fsq("a")])
    with pytest.raises(EmptySourceError):
        profiling.validate_raw_places(spark, invalid_dir)
    spark.range(1).write.mode("overwrite").parquet(table_path(invalid_dir, "osm_raw"))
    with pytest.raises(BadInputError, match="type should be string but is missing"):
        profiling.validate_raw_places(spark, invalid_dir)
