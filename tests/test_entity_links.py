"""Tests for the shuffle volume of linking nearby places with similar names."""

from __future__ import annotations

import pytest

from placematch.matching.entities import find_similar_neighbours
from placematch.operators import sieve
from placematch.session import materialize
from tests.support import collect_sorted_rows, collect_shuffle_metrics


def test_trigrams_are_not_shuffled(spark):
    columns = (
        "id place_key",
        "(id div 2) / 100D lat",
        "20D lon",
        "sha2(string(id div 2), 256) name",
    )
    places_df = (
        spark.range(500).selectExpr(*columns).withColumnRenamed("name", "squashed_name")
    )
    links_df = find_similar_neighbours(materialize(places_df))
    assert sum(collect_shuffle_metrics(links_df, "dataSize")) < 150 * sum(
        collect_shuffle_metrics(links_df)
    )
    assert collect_sorted_rows(links_df, "key_a", "key_b") == [
        (i, i + 1) for i in range(0, 500, 2)
    ]


@pytest.mark.parametrize("words", [1, 1_000])
def test_bloom_filter_results_are_exact_even_when_saturated(
    spark, either_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_SIEVE_WORDS", words)
    bloom_filter = sieve.BloomFilter(spark.range(0, 700, 7))
    ids_df = spark.range(700)
    assert collect_sorted_rows(bloom_filter.matching(ids_df)) == [
        (id,) for id in range(0, 700, 7)
    ]
    assert collect_sorted_rows(bloom_filter.others(ids_df)) == [
        (id,) for id in range(700) if id % 7
    ]
