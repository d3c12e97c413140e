"""Tests for ingesting landed JSON, CSV exports and raw files. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from placematch.errors import BadInputError, EmptySourceError
from placematch.plans import sql
from placematch.plans.updates import fsq_paged_fetch_limit
from placematch.sources import raw_files
from placematch.sources.tables import column_names, table_path
from tests.support import (
    assert_same_table,
    element,
    entry,
    fsq,
    write_landing_file,
    page,
    response,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def write_csv(path: Path, rows: list[dict]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.mark.parametrize(
    "table, ingest, statement",
    [
        ("fsq_pages", raw_files.ingest_fsq_pages, "page_entries"),
        ("osm_responses", raw_files.ingest_osm_responses, "response_entries"),
        ("fsq_export", raw_files.ingest_fsq_export, "export_rows"),
    ],
)
def test_ingest_matches_reference_sql(
    area, sample_dir, tmp_path, table, ingest, statement
):
    rows = run_sql(sample_dir, f"FROM {table}").to_pylist()
    is_csv = table == "fsq_export"
    path = (
        write_csv(tmp_path / "export.csv", rows)
        if is_csv
        else write_landing_file(tmp_path / "landed", *rows)
    )
    assert_same_table(
        ingest(area, path).toArrow(), run_sql(sample_dir, sql.build_query(statement))
    )


def test_mistyped_values_become_null_and_bad_pages_are_quarantined(
    spark, area, tmp_path
):
    mistyped_entry = {
        "fsq_id": 5,
        "geocodes": [1],
        "categories": [{}, 3, {"name": "Bar"}],
        "tel": "1",
    }
    landing_path = write_landing_file(
        tmp_path / "landed",
        page(
            1,
            0,
            mistyped_entry,
            None,
            7,
            {"geocodes": {"main": {"latitude": "1", "longitude": 2}}},
        ),
        page(2, 0, entry("refused"), http_status=429),
        page(3, 0, body='{"results": [{"fsq_id": "cut"}'),
        page(4, 0, body='{"results": {"fsq_id": "no list"}, "context": 1}'),
    )
    places_df = raw_files.ingest_fsq_pages(area, landing_path)
    assert collect_sorted_rows(
        places_df, "entry_no", "id", "lat", "lng", "categories", "phone"
    ) == [
        (0, None, None, None, ", , Bar", "1"),
        (1, None, None, None, "", None),
        (2, None, None, None, "", None),
        (3, None, None, 2.0, "", None),
    ]
    quarantine_df = spark.read.parquet(area.path("fsq_quarantine"))
    expected = [(2, 429, "failed"), (3, 200, "unreadable")]
    assert (
        collect_sorted_rows(quarantine_df, "page_id", "http_status", "problem")
        == expected
    )


def test_empty_pages_write_no_entries(area, tmp_path):
    assert raw_files.ingest_fsq_pages(
        area, write_landing_file(tmp_path / "landed", page(1, 0))
    ).isEmpty()
    assert not Path(area.path("fsq_entries")).exists()


def test_osm_elements_fall_back_to_centre_coordinates(spark, area, tmp_path):
    way = {
        "id": 2,
        "type": "way",
        "lat": 0.0,
        "lon": 5,
        "center": {"lat": 1.5, "lon": 9},
    }
    duplicate_tag_body = '{"elements": [{"id": 3, "type": "n", "lat": 0, "tags": {"name": "a", "name": "b"}}]}'
    records = response(1, 0, element(None), way), response(
        2, 0, body=duplicate_tag_body
    )
    landing_path = write_landing_file(
        tmp_path / "landed", *records, response(3, 0, http_status=None, body=None)
    )
    places_df = raw_files.ingest_osm_responses(area, landing_path)
    rows = collect_sorted_rows(
        places_df, "id", "entry_no", "lat", "lon", "name", "tags"
    )
    assert [row[:5] for row in rows] == [
        (2, 1, 1.5, 5.0, None),
        (3, 0, None, None, "b"),
    ]
    assert [json.loads(row[5]) for row in rows] == [{}, {"name": "b"}]
    quarantine_df = spark.read.parquet(area.path("osm_quarantine"))
    assert collect_sorted_rows(quarantine_df, "response_id", "problem") == [
        (1, "unidentified"),
        (3, "failed"),
    ]


def test_export_preserves_special_characters_and_rejects_missing_columns(
    area, tmp_path
):
    name = ' A, "b"\n\\ ç🌟\t'
    row = {
        "extra": "x",
        **dict.fromkeys(reversed(column_names("fsq_export")), ""),
        "name": name,
    }
    places_df = raw_files.ingest_fsq_export(
        area, write_csv(tmp_path / "whole.csv", [row])
    )
    assert collect_sorted_rows(places_df) == [
        (None, name, None, None, "", "nan", "", "")
    ]
    del row["tel"]
    with pytest.raises(BadInputError, match="tel"):
        raw_files.ingest_fsq_export(area, write_csv(tmp_path / "partial.csv", [row]))


@pytest.mark.parametrize("row_end", ["\r\n", "\n"])
def test_single_export_file_preserves_line_breaks_and_is_processed_in_parallel(
    area, tmp_path, row_end
):
    lines = [
        ",".join(column_names("fsq_export")),
        *(f'{n},"x\r\ny\nz",,,,,,7' for n in range(99)),
    ]
    (tmp_path / "export.csv").write_bytes(row_end.join([*lines, ""]).encode())
    places_df = raw_files.ingest_fsq_export(area, str(tmp_path / "export.csv"))
    assert collect_sorted_rows(places_df, "name", "phone") == [("x\r\ny\nz", "7")] * 99
    assert len(places_df.inputFiles()) >= area.spark.sparkContext.defaultParallelism


def test_json_encoded_strings_are_not_parsed_as_places(area, tmp_path):
    non_object_entries = [
        json.dumps(entry("ghost")),
        "{'fsq_id': 'ghost'}",
        [entry("ghost")],
    ]
    escaped_body = r'{"results": ["\u007b\u0022fsq_id\u0022 \u003a\u0022ghost\u0022}"]}'
    pages = page(1, 0, *non_object_entries, entry("real", name='a "b": c')), page(
        2, 0, body=escaped_body
    )
    places_df = raw_files.ingest_fsq_pages(
        area, write_landing_file(tmp_path / "pages", *pages)
    )
    assert collect_sorted_rows(places_df, "id", "name") == [
        ("real", 'a "b": c'),
        *[(None, None)] * 4,
    ]
    landing_path = write_landing_file(
        tmp_path / "map", response(1, 0, json.dumps(element(1)), element(2))
    )
    assert collect_sorted_rows(
        raw_files.ingest_osm_responses(area, landing_path), "entry_no", "id"
    ) == [(1, 2)]


def test_paged_fetch_ends_at_first_stop_condition(spark, area, tmp_path):
    entries = entry("a"), entry("b")
    pages = [
        page(1, 0, run_id=1, http_status=500),
        page(2, 1, *entries, cursor="x", run_id=1),
        page(3, 1, *entries, run_id=1, page_no=5),
        page(4, 1, *entries, run_id=1, page_no=6),
        page(5, 0, *entries, cursor="x", run_id=2),
        page(6, 0, *entries, run_id=2, page_no=1, http_status=401),
        page(7, 0, *entries, cursor="", run_id=3),
        page(8, 0, cursor="x", run_id=4),
    ]
    data_dir = write_tables(tmp_path / "data", fsq_pages=pages)
    assert collect_sorted_rows(
        fsq_paged_fetch_limit(spark, data_dir, limit=3, area=area)
    ) == [
        (1, 2, 4, "limit"),
        (2, 1, 2, "error"),
        (3, 1, 2, "end"),
        (4, 1, 0, "incomplete"),
    ]
    assert spark.read.parquet(area.path("fsq_fetched")).count() == 8


@pytest.mark.parametrize("state", ["present", "missing", "empty", "unreadable"])
@pytest.mark.parametrize("fetched", [0, 3])
def test_only_invalid_raw_files_are_rebuilt(spark, area, state, fetched):
    path, rebuilds = area.path("raw"), []
    if state == "unreadable":
        spark.range(1).selectExpr("'not Parquet'").write.text(path)
    elif state != "missing":
        spark.range(5 if state == "present" else 0).write.parquet(path)
    report = raw_files.ensure_raw_file(
        spark,
        path,
        lambda: rebuilds.append(area.write_parquet("raw", spark.range(fetched))),
    )
    expected_outcome = (
        ("kept", 5)
        if state == "present"
        else ("refetched" if fetched else "failed", fetched)
    )
    assert report == raw_files.RawFileReport(state, *expected_outcome)
    assert len(rebuilds) == (state != "present")


def test_load_raw_table_keeps_or_replaces_table_and_rejects_invalid_files(
    area, tmp_path
):
    old_dir = write_tables(tmp_path / "old", fsq_raw=[fsq("a"), fsq("a")])
    new_path = table_path(write_tables(tmp_path / "new", fsq_raw=[fsq("b")]), "fsq_raw")
    assert (
        raw_files.load_raw_table(area, "fsq_raw", table_path(old_dir, "fsq_raw"))
        == "created"
    )
    assert raw_files.load_raw_table(area, "fsq_raw", new_path) == "kept"
    (tmp_path / "broken").write_text("not Parquet at all")
    with pytest.raises(BadInputError):
        raw_files.load_raw_table(
            area, "fsq_raw", str(tmp_path / "broken"), replace=True
        )
    assert collect_sorted_rows(area.table("fsq_raw"), "id") == [("a",), ("a",)]
    assert (
        raw_files.load_raw_table(area, "fsq_raw", new_path, replace=True) == "replaced"
    )
    assert collect_sorted_rows(area.table("fsq_raw"), "id") == [("b",)]
    with pytest.raises(BadInputError, match="id should be bigint"):
        raw_files.load_raw_table(area, "osm_raw", new_path)
    with pytest.raises(EmptySourceError):
        raw_files.load_raw_table(area, "osm_raw", table_path(old_dir, "osm_raw"))
