"""Tests for data skipping in indexed table lookups and batch history reads."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from placematch.matching import serving
from placematch.session import create_literal_df
from placematch.storage import history, indexes
from placematch.storage.indexes import prefilter_by_keys
from tests.support import collect_sorted_rows

ROWS, GROUP_ROWS = 100_000, 500


@pytest.fixture(autouse=True)
def small_row_groups(monkeypatch) -> None:
    monkeypatch.setattr(indexes, "ROW_GROUP_ROWS", GROUP_ROWS)


def collect_with_scan_row_count(df: DataFrame) -> tuple[list, int]:
    """Return the collected rows and the number of rows read by the plan's Parquet scans."""

    def count_scanned_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scanned_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scanned_rows(node.plan())
        return sum(
            count_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return df.collect(), count_scanned_rows(df._jdf.queryExecution().executedPlan())


def test_point_lookups_prune_row_groups(spark, area):
    scored_df = spark.range(ROWS // 2).selectExpr(
        "concat('it''s ', id) AS fsq_id",
        "'node' AS osm_type",
        "id AS osm_id",
        *(f"1D AS {name}" for name in serving.SCORE_COLUMNS),
        *(f"0D AS {side}_{axis}" for side in ("fsq", "osm") for axis in ("lat", "lon")),
    )
    index = serving.store_index(area, serving.best_pair_by_id(scored_df))
    lookup_df = create_literal_df(
        spark, [["it's 7"], [" +49999"], ["it's 7\\"], [None]], "poi_id string"
    )
    result, scanned_rows = collect_with_scan_row_count(
        serving.find_pairs(lookup_df, index)
    )
    assert sorted(row.osm_id for row in result) == [7, 49_999]
    assert 0 < scanned_rows <= 3 * GROUP_ROWS


def test_bloom_filters_skip_row_groups_for_missing_keys(spark, area):
    table = area.replace_table("even", spark.range(0, 2 * ROWS, 2), indexed_by="id")
    keys_df = spark.range(1, 2 * ROWS, 1_000).union(spark.range(4, 5))
    result, scanned_rows = collect_with_scan_row_count(
        prefilter_by_keys(table, keys_df, "id")
    )
    assert [row.id for row in result] == [4] and scanned_rows <= ROWS / 20


def test_merged_tables_stay_indexed(spark, area):
    table = area.keyed_table("states", "id", indexed_by="id")
    table.merge(
        spark.range(ROWS).selectExpr("id * 7919 % 100000 AS id", "'old' AS state")
    )
    table.merge(spark.range(0, ROWS, 2).selectExpr("id", "'new' AS state"))
    result, scanned_rows = collect_with_scan_row_count(
        prefilter_by_keys(table.read(), spark.range(1, ROWS, 70_001), "id")
    )
    assert (
        sorted(result) == [(1, "old"), (70_002, "new")]
        and scanned_rows <= 6 * GROUP_ROWS
    )


def test_prefilter_handles_empty_and_oversized_key_sets(spark):
    table = spark.range(ROWS)
    assert prefilter_by_keys(table, table.limit(0), "id").isEmpty()
    assert (
        prefilter_by_keys(table, spark.range(indexes.MAX_PUSHDOWN_KEYS + 1), "id")
        is table
    )


@pytest.mark.parametrize("max_parts, rows", [(10, 20), (1, 100)])
def test_history_returns_earlier_batches_without_duplicates(
    spark, area, monkeypatch, max_parts, rows
):
    monkeypatch.setattr(history, "MAX_PARTS", max_parts)
    history_table = area.history("seen", part="id div 10")
    batch_df = spark.range(19, 21)
    assert history_table.before(batch_df, 0).isEmpty()
    for batch_id in (0, 0, 1):
        history_table.add(spark.range(100), batch_id)
    earlier_rows = collect_sorted_rows(history_table.before(batch_df, 1))
    assert len(earlier_rows) == rows and {(i,) for i in range(10, 30)} <= set(
        earlier_rows
    )
