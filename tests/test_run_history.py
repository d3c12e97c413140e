"""Tests for storing the history of many small fetch runs."""

from __future__ import annotations

from placematch.streaming import RunPairer
from tests.support import (
    element,
    entry,
    write_landing_file,
    page,
    response,
    collect_sorted_rows,
)


def test_history_bounds_file_count_and_pairs_late_responses(area, tmp_path):
    run_ids = range(-5, 395)
    pages_path = write_landing_file(
        tmp_path / "pages",
        *(page(run_id, 0, entry("a"), run_id=run_id) for run_id in run_ids),
    )
    for batch in (run_ids[:1], run_ids[1:]):
        responses = (response(run_id, 1, element(1), run_id=run_id) for run_id in batch)
        job = RunPairer(
            area, pages_path, write_landing_file(tmp_path / "responses", *responses)
        )
        job.catch_up()
    assert collect_sorted_rows(job.result(), "page_id", "response_id") == [
        (run_id, run_id) for run_id in run_ids
    ]
    assert 0 < len(list(tmp_path.rglob("history_part=*/*.parquet"))) <= 128
