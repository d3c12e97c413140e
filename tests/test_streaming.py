"""Tests for streaming jobs restarted between micro-batches, with late and duplicate data."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pytest

from placematch import cli, streaming
from placematch.matching.places import Snapshots
from placematch.operators.spatial_join import RadiusJoin
from placematch.sources.tables import read_table
from tests.support import (
    element,
    entry,
    fsq,
    timestamp_at_hour,
    write_landing_file,
    osm,
    page,
    response,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def collect_stream_result(job: streaming.StreamJob, *columns: str) -> list[tuple]:
    job.catch_up()
    return collect_sorted_rows(job.result().selectExpr(*columns))


def delete_last_commit(area) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(area.root.path).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink()


def test_features_are_appended_exactly_once(area, inbox):
    columns = "page_id", "match_name", "category_canon"
    assert (
        collect_stream_result(streaming.FeatureFeed(area, str(inbox)), *columns) == []
    )
    write_landing_file(
        inbox,
        page(1, 99, entry("a", 0, "Pub", name="Elm Ltd.")),
        page(2, 99, http_status=502),
    )
    assert (
        cli.main(
            ["stream", "features", "--area", area.root.path, "--pages", str(inbox)]
        )
        == 0
    )
    delete_last_commit(area)
    write_landing_file(inbox, page(3, 0, entry(None)))
    job = streaming.FeatureFeed(area, str(inbox))
    assert collect_stream_result(job, *columns) == [(1, "elm", "bar"), (3, None, None)]
    assert collect_sorted_rows(job.quarantined(), "page_id", "problem") == [
        (2, "failed")
    ]


def test_late_responses_are_counted_without_overwriting_newer_state(area, inbox):
    def run_tracker() -> list[tuple]:
        job = streaming.PlaceStateTracker(area, str(inbox))
        return collect_stream_result(
            job, "id", "first_seen", "last_seen", "sightings", "name", "closed"
        )

    write_landing_file(
        inbox, response(1, 90, element(1, name="new"), element(2, name="quiet"))
    )
    unchanged_row = (2, timestamp_at_hour(90), timestamp_at_hour(90), 1, "quiet", False)
    assert run_tracker() == [
        (1, timestamp_at_hour(90), timestamp_at_hour(90), 1, "new", False),
        unchanged_row,
    ]
    write_landing_file(inbox, response(2, 0, element(1, name="old")))
    assert run_tracker() == [
        (1, timestamp_at_hour(0), timestamp_at_hour(90), 2, "new", False),
        unchanged_row,
    ]
    delete_last_commit(area)
    write_landing_file(inbox, response(3, 90, element(1, **{"disused:amenity": "bar"})))
    assert run_tracker() == [
        (1, timestamp_at_hour(0), timestamp_at_hour(90), 2, None, True),
        unchanged_row,
    ]


def test_incoming_entries_are_matched_independently(
    spark, area, inbox, tmp_path, either_path
):
    osm_rows = [osm(1, 20, amenity="cafe")] * 2 + [
        osm(osm_id, 5) for osm_id in range(2, 30)
    ]
    snapshot_df = read_table(
        spark, write_tables(tmp_path / "data", osm_raw=osm_rows), "osm_raw"
    )

    def run_matcher() -> list[tuple]:
        job = streaming.ArrivalMatcher(area, str(inbox), snapshot_df)
        return collect_stream_result(
            job, "page_id", "fsq_id", "candidates", "osm_id", "round(score, 6)"
        )

    write_landing_file(
        inbox, page(1, 9, entry("a", 0, "Cafe"), entry("b", 900), entry(None))
    )
    first_batch_rows = [
        (1, "a", 29, 1, 1.2),
        (1, "b", 0, None, None),
        (1, None, 29, 2, 0.8),
    ]
    assert run_matcher() == first_batch_rows
    delete_last_commit(area)
    write_landing_file(inbox, page(2, 0, *[entry("a", 0, "Cafe")] * 15))
    assert run_matcher() == first_batch_rows + [(2, "a", 29, 1, 1.2)] * 15


@pytest.mark.parametrize("forget_after", [None, timedelta(days=3)])
def test_stream_join_handles_either_side_arriving_first(area, tmp_path, forget_after):
    def process_batch(pages: list, responses: list) -> list[tuple]:
        landing_dirs = write_landing_file(
            tmp_path / "pages", *pages
        ), write_landing_file(tmp_path / "map", *responses)
        job = streaming.RunPairer(area, *landing_dirs, forget_after=forget_after)
        return collect_stream_result(
            job, "run_id", "page_id", "response_id", "round(score, 6)"
        )

    first_batch = [page(1, 0, entry("a"), entry(None))], [
        response(1, 0, element(7, 5), run_id=2)
    ]
    assert process_batch(*first_batch) == []
    late_responses = [
        response(2, 40, element(7, 10), element(8, 30)),
        response(3, 900, element(7)),
    ]
    pairs_beyond_retention = [] if forget_after else [(1, 1, 3, 1.0)]
    expected = [(1, 1, 2, 0.6), *pairs_beyond_retention, (2, 2, 1, 0.8)]
    assert process_batch([page(2, 1, entry("a"), run_id=2)], late_responses) == expected


def corrupt_history_part(area, table_name: str, partition_value: int) -> None:
    """Corrupt the Parquet files in one history table partition so that any read of it fails."""
    files = list(
        Path(area.root.path).rglob(f"{table_name}/*={partition_value}/*.parquet")
    )
    assert files
    for file in files:
        file.write_text("made-up damage")


def test_pairing_batch_prunes_run_partitions_and_is_idempotent(area, tmp_path):
    def process_batch(pages: list, responses: list) -> list[tuple]:
        landing_dirs = write_landing_file(
            tmp_path / "pages", *pages
        ), write_landing_file(tmp_path / "map", *responses)
        return collect_stream_result(
            streaming.RunPairer(area, *landing_dirs), "page_id", "response_id"
        )

    initial_pages = [page(run_id, 0, entry("a"), run_id=run_id) for run_id in (1, 2, 3)]
    assert process_batch(initial_pages, [response(1, 0, element(7), run_id=2)]) == [
        (2, 1)
    ]
    delete_last_commit(area)
    assert process_batch([], []) == [(2, 1)]
    for run_id in (1, 3):
        corrupt_history_part(area, "run_entries", run_id)
    late_batch = [page(4, 9_000, entry("b"), run_id=2)], [
        response(2, -9_000, element(8), run_id=2)
    ]
    assert process_batch(*late_batch) == [(2, 1), (2, 2), (4, 1), (4, 2)]
    assert not list(Path(area.root.path).rglob("state"))


def test_sightings_batch_prunes_hour_partitions(area, inbox):
    def process_batch(*responses: dict) -> list[tuple]:
        return collect_stream_result(
            streaming.PlaceStateTracker(area, write_landing_file(inbox, *responses)),
            "sightings",
        )

    assert process_batch(*(response(hour, hour, element(1)) for hour in range(3))) == [
        (3,)
    ]
    first_epoch_hour = (timestamp_at_hour(0) - datetime(1970, 1, 1)) // timedelta(
        hours=1
    )
    for hour in (0, 2):
        corrupt_history_part(area, "osm_sightings", first_epoch_hour + hour)
    assert process_batch(response(3, 1, element(1)), response(4, 1.5, element(1))) == [
        (4,)
    ]


def test_skewed_run_is_paired_across_multiple_tasks(area, tmp_path):
    pages_dir = write_landing_file(
        tmp_path / "pages", page(1, 0, *(entry(f"f{i}") for i in range(12_000)))
    )
    responses_dir = write_landing_file(
        tmp_path / "map", response(1, 0, *map(element, range(30)))
    )
    job = streaming.RunPairer(area, pages_dir, responses_dir)
    assert collect_stream_result(job, "fsq_entry_no", "osm_id") == list(
        product(range(12_000), range(30))
    )
    assert job.result().selectExpr("input_file_name()").distinct().count() >= 3


def test_colocated_osm_places_use_skew_handling_path(
    spark, area, inbox, tmp_path, monkeypatch
):
    osm_rows = [osm(i, 5, amenity="cafe" if i == 77 else None) for i in range(20_000)]
    snapshot_df = read_table(
        spark, write_tables(tmp_path / "data", osm_raw=osm_rows), "osm_raw"
    )
    write_landing_file(inbox, page(1, 0, entry("a", 0, "Cafe"), entry("b")))
    monkeypatch.delattr(RadiusJoin, "probe")
    job = streaming.ArrivalMatcher(area, str(inbox), snapshot_df)
    assert collect_stream_result(job, "fsq_id", "candidates", "osm_id") == [
        ("a", 20_000, 77),
        ("b", 20_000, 0),
    ]


def test_lookups_are_counted_exactly_once_by_event_hour(spark, area, inbox, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", fsq_raw=[fsq("a")], osm_raw=[osm(1), osm(2, 12.5)]
    )

    def process_batch(*requests: tuple) -> list[tuple]:
        write_landing_file(
            inbox,
            *(
                {"requested_at": timestamp_at_hour(hour), "poi_id": poi_id}
                for hour, poi_id in requests
            ),
        )
        job = streaming.LookupMonitor(
            area, str(inbox), Snapshots.read(spark, input_dir)
        )
        return collect_stream_result(
            job, "hour_start", "lookups", "hit_rate", "round(mean_confidence, 6)"
        )

    assert process_batch((0, "a"), (0.99, None), (1, "x")) == [
        (timestamp_at_hour(0), 2, 0.5, 1),
        (timestamp_at_hour(1), 1, 0, None),
    ]
    delete_last_commit(area)
    assert process_batch((0.5, " 2"), (0.5, "A")) == [
        (timestamp_at_hour(0), 4, 0.5, 0.75),
        (timestamp_at_hour(1), 1, 0, None),
    ]
