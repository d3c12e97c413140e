"""Tests for the shuffle volume of the embedding-based nearest-name search."""

from __future__ import annotations

from hashlib import md5

from placematch.embeddings import search
from placematch.embeddings.encoders import HashedTrigramEncoder
from placematch.session import create_literal_df
from tests.support import (
    spy_on_first_argument,
    collect_sorted_rows,
    collect_shuffle_metrics,
)


def test_names_are_not_shuffled_once_per_key(spark, monkeypatch):
    names = sorted(md5(bytes([i])).hexdigest() for i in range(200))
    queries_df, targets_df = (
        create_literal_df(spark, [(name + suffix,) for name in names], "name string")
        for suffix in ("", "s")
    )
    materialized_dfs = spy_on_first_argument(monkeypatch, search, "materialize")
    matches_df = search.find_nearest_names(
        queries_df, targets_df, HashedTrigramEncoder(), 3, 0.8
    )
    assert collect_sorted_rows(matches_df, "query_name", "target_name") == [
        (name, name + "s") for name in names
    ]
    assert max(
        num_rows for df in materialized_dfs for num_rows in collect_shuffle_metrics(df)
    ) < 30 * len(names)
