"""Tests that incrementally updated tables match a full rebuild regardless of arrival order."""

from __future__ import annotations

import random
from itertools import groupby
from placematch.plans import sql
from placematch.session import create_literal_df
from placematch.sources.tables import read_table
from placematch.updates.history import build_version_history
from placematch.updates.upserts import FeedTable, MapTable
from tests.support import (
    element,
    entry,
    fsq,
    timestamp_at_hour,
    osm,
    page,
    response,
    collect_sorted_rows,
    write_tables,
)


def test_upsert_ignores_stale_and_replayed_pages(spark, area, tmp_path):
    newer_page = page(
        1, 5, entry("a", name="first"), entry("a", name="last"), entry("c"), entry(None)
    )
    older_page = page(2, 1, entry("a", name="older"), entry("c", name="older"))
    input_dir = write_tables(
        tmp_path / "data",
        fsq_raw=[fsq("a"), fsq("b")],
        fsq_pages=[newer_page, older_page],
    )
    table = FeedTable(area)
    table.start(read_table(spark, input_dir, "fsq_raw"))
    for page_id in (2, 1, 2, 1):
        table.apply(
            read_table(spark, input_dir, "fsq_pages").filter(f"page_id = {page_id}")
        )
    expected = [("a", "last", "replaced"), ("b", None, "kept"), ("c", None, "inserted")]
    assert collect_sorted_rows(table.read(), "id", "name", "outcome") == expected
    assert collect_sorted_rows(table.quarantine.read(), "page_id", "entry_no") == [
        (1, 3)
    ]


def test_only_newer_record_restores_closed_place(spark, area, tmp_path):
    closure_response = response(1, 5, element(1, **{"disused:amenity": "cafe"}))
    responses = [
        closure_response,
        response(2, 4, element(1)),
        response(3, 6, element(1)),
    ]
    input_dir = write_tables(
        tmp_path / "data", osm_raw=[osm(1)], osm_responses=responses
    )
    table = MapTable(area)
    table.start(read_table(spark, input_dir, "osm_raw"))
    for response_id, expected in ((1, []), (2, []), (3, [(1, timestamp_at_hour(6))])):
        table.apply(
            read_table(spark, input_dir, "osm_responses").filter(
                f"response_id = {response_id}"
            )
        )
        assert collect_sorted_rows(table.read(), "id", "fetched_at") == expected


def test_version_history_handles_keys_spanning_many_partitions(spark):
    rng = random.Random(0)
    names_by_id = {
        "busy": [name for _ in range(40) for name in [rng.choice(["a", "", None])] * 9],
        "still": ["same"] * 300 + ["new"],
        "once": [None],
    }
    rows = [
        (place_id, timestamp_at_hour(hour), name)
        for place_id in names_by_id
        for hour, name in enumerate(names_by_id[place_id])
    ]
    expected = []
    for place_id, names in names_by_id.items():
        hours_by_version = [
            list(hours) for _, hours in groupby(range(len(names)), names.__getitem__)
        ]
        for version, hours in enumerate(hours_by_version, 1):
            valid_to = (
                timestamp_at_hour(hours[-1] + 1)
                if version < len(hours_by_version)
                else None
            )
            expected.append(
                (
                    place_id,
                    names[hours[0]],
                    version,
                    timestamp_at_hour(hours[0]),
                    valid_to,
                    len(hours),
                )
            )
    sightings_df = create_literal_df(
        spark, rows, "id string, fetched_at timestamp_ntz, name string"
    )
    actual = collect_sorted_rows(build_version_history(sightings_df, ["name"]))
    assert set(actual) == set(expected) and len(actual) == len(expected)
