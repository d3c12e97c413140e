"""End-to-end tests for the reconciliation pipeline, through the Python API and the CLI."""

from __future__ import annotations

import dataclasses
import json

import pytest

from placematch import cli
from placematch.errors import EmptySourceError
from placematch.functions.geo import Box
from placematch.plans.pipeline import STAGES, Sources, reconcile
from placematch.sources.tables import table_path
from placematch.storage import WorkArea
from tests.support import (
    element,
    entry,
    fsq,
    write_landing_file,
    osm,
    page,
    response,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    fsq_rows = [
        fsq("cafe", 0, categories="Coffee Shop"),
        fsq("deli", 500, name="Seafood"),
    ]
    osm_rows = [osm(1, 5, amenity="cafe"), osm(2, 20), osm(3, 510, amenity="bench")]
    return write_tables(tmp_path / "data", fsq_raw=fsq_rows, osm_raw=osm_rows)


@pytest.fixture
def files(data_dir) -> Sources:
    fsq_path, osm_path = (table_path(data_dir, table) for table in STAGES["raw"])
    return Sources(fsq_file=fsq_path, osm_file=osm_path)


def scores(area: WorkArea) -> list[tuple]:
    scored_df = area.table("candidate_pairs_scored")
    return collect_sorted_rows(
        scored_df.selectExpr("fsq_id", "osm_id", "round(score, 6)")
    )


def test_reconcile_produces_scored_pairs_from_landing_files(area, tmp_path):
    pages = page(1, 2, entry("a", 0, "Cafe"), entry(None)), page(2, 1, entry("a", 900))
    responses = response(1, 1, element(7, 900), element(7, 5, amenity="cafe"))
    sources = Sources(
        fsq_pages=write_landing_file(tmp_path / "pages", *pages),
        osm_responses=write_landing_file(tmp_path / "map", responses),
    )
    assert reconcile(area, sources) == {
        table: 1 for stage in STAGES.values() for table in stage
    }
    assert scores(area) == [("a", 7, 1.8)]
    assert area.table("osm_features").selectExpr("size(embedding)").first()[0] == 384

    write_landing_file(tmp_path / "pages", page(3, 3, entry("a", 5)))
    reconcile(area, sources)
    assert scores(area) == [("a", 7, 1.8)]
    reconcile(area, sources, redo_from="raw")
    assert scores(area) == [("a", 7, 1.0)]


@pytest.mark.parametrize("stop_after", STAGES)
def test_stopped_run_resumes_with_new_threshold(spark, area, files, stop_after):
    reconcile(area, files, threshold_m=10, stop_after=stop_after)
    original_files = area.table("fsq_raw").inputFiles()
    resumed_area = WorkArea(spark, area.root.path)
    reconcile(resumed_area, Sources(), threshold_m=25)
    assert scores(resumed_area) == [
        ("cafe", 1, 1.8),
        ("cafe", 2, 0.2),
        ("deli", 3, 0.6),
    ]
    assert resumed_area.table("fsq_raw").inputFiles() == original_files


def test_stopped_run_leaves_no_stale_scores(area, files):
    reconcile(area, files)
    assert "candidate_pairs_scored" not in reconcile(
        area, files, None, 7, stop_after="candidates"
    )


def test_bbox_and_search_term_filter_sources_but_not_export(area, files, tmp_path):
    export_path = tmp_path / "export.csv"
    bbox_sources = dataclasses.replace(
        files, box=Box(19, 9, 21, 11), fsq_export=str(export_path)
    )
    assert reconcile(area, bbox_sources, stop_after="raw") == {
        "fsq_raw": 1,
        "osm_raw": 2,
    }
    header = "fsq_id,name,latitude,longitude,address,fsq_category_labels,website,tel"
    export_path.write_text(f"{header}\nbulk,,10,20,,['Cafe'],,\nfar,,50,50,,,,\n")
    assert reconcile(area, bbox_sources, redo_from="raw")["fsq_raw"] == 2
    assert scores(area) == [("bulk", 1, 1.8)]


def test_changed_sources_are_reloaded(spark, area, files):
    def load_raw_counts(**overrides) -> dict[str, int]:
        reopened_area = WorkArea(spark, area.root.path)
        return reconcile(
            reopened_area, dataclasses.replace(files, **overrides), stop_after="raw"
        )

    assert load_raw_counts(box=Box(19, 9, 21, 10.001), search_term="") == {
        "fsq_raw": 1,
        "osm_raw": 1,
    }
    assert load_raw_counts(box=Box(19, 9, 21, 11), search_term="") == {
        "fsq_raw": 2,
        "osm_raw": 2,
    }
    original_files = area.table("osm_raw").inputFiles()
    assert load_raw_counts(box=Box(19.0, 9, 21, 11), search_term="sea") == {
        "fsq_raw": 1,
        "osm_raw": 2,
    }
    assert area.table("osm_raw").inputFiles() == original_files


def test_empty_source_aborts_run(area, files, tmp_path):
    pages_path = write_landing_file(
        tmp_path / "pages", page(1, 0, entry("a"), http_status=500)
    )
    with pytest.raises(EmptySourceError):
        reconcile(area, Sources(fsq_pages=pages_path, osm_file=files.osm_file))
    assert area.table_names() == ["osm_raw"]


def test_cli_end_to_end_from_raw_files_to_geojson(spark, files, tmp_path, capsys):
    def run_cli(*args: str):
        exit_code = cli.main([*args, "--area", str(tmp_path / "area")])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if exit_code == 0 else exit_code

    counts = run_cli(
        "reconcile", "--fsq-file", files.fsq_file, "--osm-file", files.osm_file
    )
    assert counts["candidate_pairs_scored"] == 3
    top_features = run_cli("top", "--limit", "2")["features"]
    assert [feature["properties"]["osm_id"] for feature in top_features] == [1, 3]
    assert run_cli("lookup", "2")["properties"]["fsq_id"] == "cafe"
    assert run_cli("lookup", "cafe")["properties"]["osm_id"] == 1
    assert run_cli("lookup", "unknown") == run_cli("top", "--limit", "1001") == 1
    purge_result = run_cli("purge")
    assert len(purge_result["dropped"]) == 6 and run_cli("top") == 1
    assert purge_result["left_on_disk"] == [str(tmp_path / "area" / "generation-0001")]


def test_cli_runs_job_with_settings(spark, area, data_dir, capsys):
    args = ["run", "place_pair_scores", "--data", data_dir, "--area", area.root.path]
    assert cli.main([*args, "--set", "threshold_m=6", "--save-as", "result"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(area.path("result")), "fsq_id", "osm_id"
    ) == [("cafe", 1)]
    assert cli.main([*args, "--set", "radius=6"]) == 1
    assert (
        cli.main(["jobs"]) == 0
        and "merged_places(threshold_m)" in capsys.readouterr().out
    )


def test_cli_runs_job_from_stored_table(area, data_dir):
    def run_job(job: str, *extra_args: str) -> int:
        return cli.main(["run", job, "--area", area.root.path, *extra_args])

    assert run_job("chain_footprint", "--data", data_dir, "--stored") == 1
    assert run_job("merged_places", "--data", data_dir) == 0
    assert run_job("chain_footprint", "--data", f"{data_dir}/missing", "--stored") == 0
