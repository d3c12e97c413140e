from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from placematch.errors import IntegrityError, PlacematchError
from placematch.session import is_small, materialize, get_scratch_dir, create_literal_df
from placematch.storage import DELETED, KeyedTable, WorkArea
from tests.support import collect_sorted_rows


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    return spark.range(40, numPartitions=4).filter(assert_true(col("id") < 39).isNull())


def reopen_work_area(area: WorkArea) -> WorkArea:
    """Drop the catalog entries and reopen the area, simulating a new application with no metastore."""
    for name in area.table_names():
        area.spark.sql(f"DROP TABLE IF EXISTS {area.database}.{name}")
    return WorkArea(area.spark, area.root.path)


def test_tables_are_replaced_and_visible_to_sql(spark, area):
    original_df = area.replace_table("numbers", spark.range(2))
    area.replace_table("numbers", spark.range(5))
    assert spark.sql(f"SELECT * FROM {area.database}.numbers").count() == 5
    assert original_df.count() == 2
    area.replace_table("numbers", spark.range(3).selectExpr("string(id) AS text"))
    assert collect_sorted_rows(reopen_work_area(area).table("numbers")) == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_relative_and_absolute_roots_resolve_to_same_area(spark, tmp_path):
    root = tmp_path / "it's 100% mine"
    relative_area = WorkArea(spark, os.path.relpath(root))
    for num_rows in (2, 3):
        assert (
            relative_area.replace_table("numbers", spark.range(num_rows)).count()
            == num_rows
        )
    assert WorkArea(spark, f"{root}/").database == relative_area.database


def test_failed_write_is_not_visible_to_readers(spark, area, failing):
    with pytest.raises(PySparkException):
        area.replace_table("numbers", failing)
    assert not area.has_table("numbers")
    area.replace_table("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        area.replace_table("numbers", failing)
    assert reopen_work_area(area).row_counts() == {"numbers": 2}


def test_failed_check_keeps_previous_table_version(spark, area):
    def raise_integrity_error(written_df):
        raise IntegrityError(written_df.count())

    area.replace_table("numbers", spark.range(2))
    with pytest.raises(IntegrityError, match="7"):
        area.replace_table("numbers", spark.range(7), check=raise_integrity_error)
    assert area.row_counts() == {"numbers": 2}


def test_dropped_table_stays_dropped_after_reopen(spark, area):
    area.replace_table("numbers", spark.range(2))
    area.drop_table("numbers")
    with pytest.raises(FileNotFoundError):
        reopen_work_area(area).table("numbers")


def test_purge_ignores_other_areas_and_unmanaged_files(spark, area, tmp_path):
    assert area.purge() == []
    other_area = WorkArea(spark, str(tmp_path / "other"))
    unmanaged_file = Path(area.root.path) / "input"
    unmanaged_file.write_text("not the job's")
    other_area.replace_table("numbers", spark.range(1))
    area.replace_table("numbers", spark.range(2))
    area.write_parquet("raw", spark.range(3))
    assert area.purge() == ["numbers"]
    assert not list(Path(area.root.path).rglob("*.parquet"))
    assert not spark.catalog.tableExists(f"{area.database}.numbers")
    assert unmanaged_file.exists() and other_area.row_counts() == {"numbers": 1}


def test_purge_soft_deletes_files_from_previous_runs(spark, area):
    area.replace_table("numbers", spark.range(2))
    area.write_parquet("raw", spark.range(3))
    reopened_area = reopen_work_area(area)
    assert reopened_area.purge() == ["numbers"]
    assert (
        reopen_work_area(reopened_area).table_names() == []
        and not Path(reopened_area.path("raw")).exists()
    )
    assert Path(area.path("raw")).exists()
    assert [
        area.path("raw").startswith(folder)
        for folder in reopened_area.retired_folders()
    ] == [True]


def test_replace_table_deletes_old_versions_from_current_run(spark, area):
    area.replace_table("numbers", spark.range(1))
    reopened_area = reopen_work_area(area)
    for num_rows in range(2, 6):
        reopened_area.replace_table("numbers", spark.range(num_rows))
    assert sorted(int(v.name[1:]) for v in Path(area.root.path).rglob("v0*")) == [
        1,
        4,
        5,
    ]


@pytest.mark.parametrize("name", ["../outside", "a.b", "", "/"])
def test_path_rejects_unsafe_names(area, name):
    with pytest.raises(ValueError):
        area.path(name)


def test_merges_survive_compaction_and_ignore_replayed_batches(spark, area):
    table = KeyedTable(
        area.keyed_table("stock", "key").folder, ["key"], max_change_sets=2
    )
    batches = [
        ([(1, "a", False), (2, "b", False), (9, "z", True)], [(1, "a"), (2, "b")]),
        ([(1, None, False), (3, "c", False)], [(1, None), (2, "b"), (3, "c")]),
        ([(2, None, True), (3, "d", False)], [(1, None), (3, "d")]),
        ([(2, "back", False), (1, None, True)], [(2, "back"), (3, "d")]),
    ]
    schema = f"key int, value string, {DELETED} boolean"
    for batch_id, (changes, expected) in enumerate(batches):
        table.merge(create_literal_df(spark, changes, schema), batch_id)
        table.merge(create_literal_df(spark, [(7, "repeat", False)], schema), batch_id)
        assert collect_sorted_rows(area.keyed_table("stock", "key").read()) == expected


def test_compaction_deletes_only_files_from_current_run(spark, area):
    previous_run_table = area.keyed_table("numbers", "id")
    previous_run_table.merge(spark.range(1))
    table = KeyedTable(previous_run_table.folder, ["id"], max_change_sets=1)
    for i in range(1, 5):
        table.merge(spark.range(i, i + 1))
    assert table.read().count() == 5
    assert [int(name[1:9]) for name in table.folder.names()] == [1, 7, 8, 9]


def test_failed_merge_leaves_table_unchanged(spark, area, failing):
    table = area.keyed_table("numbers", "id")
    table.create_if_absent(lambda: spark.range(2))
    with pytest.raises(PySparkException):
        table.merge(failing)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert is_small(df, 2**256) and collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(PlacematchError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_dir(configured_session) == "hdfs:///shared"
