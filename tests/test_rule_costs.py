"""Tests for counting the comparisons generated by each blocking rule."""

from __future__ import annotations

from placematch.matching.blocking_rules import EQUALITY_TESTS, RULES, count_comparisons
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import materialize


def test_radius_join_input_is_not_duplicated_per_rule(spark, monkeypatch):
    key_exprs = (f"string(id) AS {column}" for column in EQUALITY_TESTS)
    places_df = materialize(
        spark.range(300).selectExpr("id / 10 AS lat", "20D AS lon", *key_exprs)
    )
    input_counts = []
    original_visits = RadiusJoin.visits

    def spy_visits(join, df):
        input_counts.append(df.count())
        return original_visits(join, df)

    monkeypatch.setattr(RadiusJoin, "visits", spy_visits)
    comparison_counts = count_comparisons(
        [prefixed(places_df, side) for side in ("fsq", "osm")]
    )
    assert comparison_counts == dict.fromkeys(RULES, 300)
    assert max(input_counts) == 300
