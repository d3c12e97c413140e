"""Tests for incremental updates whose fetched key set is too large to broadcast."""

from __future__ import annotations

import pytest

from placematch import session
from placematch.matching.places import Snapshots
from placematch.operators import sieve, skew
from placematch.sources.tables import read_table
from placematch.updates import refresh
from tests.support import (
    entry,
    spy_on_first_argument,
    fsq,
    osm,
    page,
    collect_sorted_rows,
    collect_shuffle_metrics,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def fetched(spark, tiny_slices, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fsq_raw=[fsq(f"{i}", 1000 * i) for i in range(2000)],
        osm_raw=[osm(i, 1000 * i) for i in range(2000)],
        fsq_pages=[page(1, 0, *(entry(f"{i}", 1000 * i) for i in range(20)))],
    )
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    landing_dfs = (
        read_table(spark, data_dir, table) for table in ("fsq_pages", "osm_responses")
    )
    try:
        yield Snapshots.read(spark, data_dir), refresh.Fetches.of(*landing_dfs)
    finally:
        spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


def test_neighbour_lookup_does_not_shuffle_snapshots(fetched, monkeypatch):
    snapshots, fetches = fetched
    materialized = spy_on_first_argument(monkeypatch, refresh, "materialize_all")
    centres_df = fetches.places.fsq_raw.selectExpr(
        "lat AS centre_lat", "lng AS centre_lon"
    )
    neighbourhood = fetches.with_neighbours(snapshots, centres_df, 100)
    assert sum(collect_shuffle_metrics(materialized[0])) < 200
    assert collect_sorted_rows(neighbourhood.osm_raw.filter("id < 20"), "id") == [
        (i,) for i in range(20)
    ]
    assert neighbourhood.fsq_raw.filter("int(id) < 20").count() == 20


def test_unaffected_pairs_are_not_shuffled(spark, fetched):
    pairs_df = spark.range(2000).selectExpr(
        "string(id) fsq_id", "'node' osm_type", "id osm_id"
    )
    affected_df = fetched[1].involved_in(pairs_df)
    assert sum(collect_shuffle_metrics(affected_df)) < 500
    assert collect_sorted_rows(affected_df, "osm_id") == [(i,) for i in range(20)]


@pytest.mark.parametrize("broadcast_rows", [12, 1000])
def test_neighbour_lookup_scans_each_snapshot_once(
    fetched, monkeypatch, broadcast_rows
):
    snapshots, fetches = fetched
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    materialized = [
        spy_on_first_argument(monkeypatch, module, "materialize")
        for module in (session, sieve)
    ]
    centres_df = fetches.places.fsq_raw.selectExpr(
        "lat AS centre_lat", "lng AS centre_lon"
    )
    fetches.with_neighbours(snapshots, centres_df, 100)
    plans = [
        df._jdf.queryExecution().sparkPlan().toString() for df in sum(materialized, [])
    ]
    assert sum(plan.count("FileScan") for plan in plans) == 2


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_null_empty_and_duplicate_key_lookups_do_not_depend_on_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    def create_keys_df(*keys: str | None):
        return session.create_literal_df(spark, [(key,) for key in keys], "key string")

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = create_keys_df("", "a", "a", "b", "b", None)
    key_filter = sieve.BloomFilter(create_keys_df("", "a", "a", None))
    assert collect_sorted_rows(key_filter.matching(df)) == [("",), ("a",), ("a",)]
    assert collect_sorted_rows(key_filter.others(df)) == [("b",), ("b",), (None,)]
    assert key_filter.others(create_keys_df()).isEmpty()
    assert collect_sorted_rows(
        sieve.BloomFilter(create_keys_df()).others(df)
    ) == collect_sorted_rows(df)
