from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from placematch.operators import ranking, skew
from placematch.session import create_literal_df
from tests.support import collect_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 400 END AS key"
    return spark.range(3000, numPartitions=5).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, tiny_slices, lopsided, how):
    lookup_df = spark.range(200).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    expected = collect_sorted_rows(lopsided.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(skew.lookup_join(lopsided, lookup_df, ["key"], how))
        == expected
    )


def test_single_pass_lookup_join_matches_plain_join(spark, either_path, lopsided):
    lookup_df = spark.range(200).selectExpr("id AS key", "-id AS value")
    expected = collect_sorted_rows(lopsided.join(lookup_df, "key", "left"))
    assert (
        collect_sorted_rows(skew.single_pass_lookup_join(lopsided, lookup_df, ["key"]))
        == expected
    )


def test_salted_lookup_join_supports_unhashable_columns(spark, tiny_slices):
    df = spark.range(500).selectExpr("id", "0 AS key", "parse_json('1') AS document")
    lookup_df = spark.range(1).selectExpr("0 AS key", "map('a', 1) AS counts")
    assert (
        skew.lookup_join(df, lookup_df, ["key"]).filter("counts['a'] = 1").count()
        == 500
    )


def test_hot_key_is_spread_across_partitions(spark, tiny_slices, lopsided):
    joined_df = skew.lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert max(count for _, count in hot_key_counts) < 500


def test_salted_join_preserves_duplicates(spark, tiny_slices):
    duplicates_df = create_literal_df(spark, [(1,)] * 70 + [(2,), (None,)], "key int")
    joined_df = skew.salted_join(duplicates_df, duplicates_df, ["key"])
    assert collect_sorted_rows(joined_df.groupBy("key").count()) == [(1, 4900), (2, 1)]


def test_row_numbers_by_range_match_window_function(lopsided):
    args = lopsided.dropna(), ["key"], [desc("id")], "rank"
    expected = collect_sorted_rows(ranking.add_row_numbers(*args))
    assert collect_sorted_rows(ranking.add_row_numbers_by_range(*args)) == expected


def test_skew_aware_row_numbers_support_two_groupings(tiny_slices, lopsided):
    df = lopsided.dropna().selectExpr("*", "least(id, 900) AS other")
    numbered_df = ranking.add_row_numbers(df, ["key"], ["id"], "a")
    expected = collect_sorted_rows(
        ranking.add_row_numbers(numbered_df, ["other"], ["id"], "b")
    )
    assert (
        collect_sorted_rows(
            ranking.add_row_numbers_skew_aware(df, ["id"], a=["key"], b=["other"])
        )
        == expected
    )


@pytest.mark.parametrize("count", [2, 1200])
def test_top_per_group(lopsided, count):
    numbered_df = ranking.add_row_numbers(lopsided, ["key"], ["id"], "rank")
    top_df = ranking.top_per_group(lopsided, ["key"], ["id"], count, "rank")
    assert collect_sorted_rows(top_df) == collect_sorted_rows(
        numbered_df.filter(col("rank") <= count)
    )


def test_group_limit_is_applied_before_shuffle(lopsided, capsys):
    ranking.first_per_group(lopsided, ["key"], ["id"]).explain()
    assert "Partial" in capsys.readouterr().out


def test_plurality_vote_ignores_nulls_and_breaks_ties(spark):
    rows = [(None, 9, 0), ("b", 2, 1), ("a", 2, 2), ("c", 1, 0)]
    votes_df = create_literal_df(spark, rows, "value string, votes int, voter int")
    agg_exprs = ranking.plurality_vote("value", "votes"), ranking.plurality_vote(
        "value", "votes", "voter"
    )
    assert votes_df.agg(*agg_exprs).first() == ("a", "b")
