"""Exact cosine similarity join of two sets of names, using pivot-based pruning.

A left embedding is a weighted sum of a few unit vectors (pivots), so its cosine with a right
embedding is the same weighted sum of the pivot cosines. Each pivot gets a threshold (``bar``) such
that their weighted sum is the join threshold, so any match must meet at least one of them.

Right names go into an inverted index keyed by nearby pivot and similarity level (``rung``). A left
name assigns higher thresholds to pivots with long posting lists, which prunes the many names that
share only a common word with it. Left names that cannot be pruned this way (all of them, if the
encoder has no pivots) fall back to the tiled matrix multiplication in ``tiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from placematch.embeddings.encoders import NameEncoder
from placematch.embeddings.tiles import find_tiled_matches
from placematch.functions.reuse import settled
from placematch.operators.skew import salted_join, lookup_join
from placematch.session import materialize, materialize_all, repartition_for_compute

# Minimum per-pivot threshold: about three times the typical cosine of unrelated embeddings.
_MIN_THRESHOLD = 0.15
_THRESHOLD_STEP = 0.05
_ROUNDING_TOLERANCE = 1e-4


def cosine_similarity_join(
    left_df: DataFrame,
    right_df: DataFrame,
    encoder: NameEncoder,
    threshold: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return all ``left_name``, ``right_name`` pairs with ``name_cosine`` at least ``threshold``.

    Only names with equal values in the ``on`` columns are compared. Each input must be unique on
    those columns and ``name``.
    """
    encoder = encoder.narrowed_to(left_df.select("name").union(right_df.select("name")))
    candidates_df = find_pivot_candidates(left_df, right_df, encoder, threshold, on)
    scored_df = settled(
        encoder.with_cosine(candidates_df, "left_name", "right_name"), "name_cosine"
    )
    grouped_matches = scored_df.filter(col("name_cosine") >= threshold).groupBy(
        *candidates_df.columns
    )
    return grouped_matches.agg(F.max("name_cosine").alias("name_cosine"))


def find_pivot_candidates(
    left_df: DataFrame,
    right_df: DataFrame,
    encoder: NameEncoder,
    threshold: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the name pairs that remain after pruning, with one row per pivot threshold met."""
    left_df, right_df = (
        repartition_for_compute(df, *on, "name") for df in (left_df, right_df)
    )
    left_df, right_df = materialize_all(
        left_df.withColumn("pivots", encoder.pivot_weights(col("name"))),
        right_df.withColumn(
            "pivots", encoder.pivot_cosines(col("name"), _MIN_THRESHOLD)
        ),
    )
    postings_df = right_df.selectExpr(*on, "name", "inline(pivots)")
    posting_counts_df = postings_df.groupBy(*on, "pivot").count()
    postings_df = postings_df.selectExpr(
        *on, "name", "pivot", f"{_threshold_level_sql('value')} AS rung"
    )

    total_weight_sql = "aggregate(pivots.value, 0D, (total, weight) -> total + weight)"
    slack = expr(
        f"nvl({threshold - _ROUNDING_TOLERANCE}D - {_MIN_THRESHOLD}D * {total_weight_sql}, 0)"
    )
    terms_df = left_df.withColumn("spare", slack).filter("spare > 0")
    terms_df = terms_df.select(*on, "name", "spare", inline("pivots"))
    terms_df = lookup_join(terms_df, posting_counts_df, [*on, "pivot"], "inner")
    posting_share = col("count") / F.sum("count").over(Window.partitionBy(*on, "name"))
    thresholds_df = terms_df.withColumn(
        "bar", _MIN_THRESHOLD + col("spare") * posting_share / col("value")
    )
    levels_sql = f"explode(sequence({_threshold_level_sql('bar')}, {_threshold_level_sql(str(1 + _ROUNDING_TOLERANCE))})) AS rung"
    probes_df = thresholds_df.filter(col("bar") <= 1 + _ROUNDING_TOLERANCE).selectExpr(
        *on, "name", "pivot", levels_sql
    )

    candidates_df = salted_join(
        materialize(probes_df.withColumnRenamed("name", "left_name")),
        postings_df.withColumnRenamed("name", "right_name"),
        [*on, "pivot", "rung"],
    ).select(*on, "left_name", "right_name")
    fallback_df = left_df.filter(slack <= 0)
    if fallback_df.isEmpty():
        return candidates_df
    return candidates_df.union(
        find_tiled_matches(
            fallback_df, right_df, encoder, threshold - _ROUNDING_TOLERANCE, on
        )
    )


def with_canonical_name(
    df: DataFrame, encoder: NameEncoder, name_column: str, output_column: str
) -> DataFrame:
    """Add each row's canonical name: the smallest name in ``df`` with the same embedding.

    Names that differ only in case, word order or unknown words then need only one comparison.
    ``df`` should already be materialized.
    """
    df = df.fillna("", name_column)
    names_df = repartition_for_compute(
        df.select(col(name_column).alias("name")).distinct(), "name"
    )
    digest_sql = "array(xxhash64(0, embedding), xxhash64(1, embedding)) AS digest"
    digests_df = materialize(
        encoder.encode_distinct(names_df).selectExpr(
            f"name AS {name_column}", digest_sql
        )
    )
    canonical_df = digests_df.groupBy("digest").agg(
        F.min(name_column).alias(output_column)
    )
    return lookup_join(
        df,
        lookup_join(digests_df, canonical_df, ["digest"]).drop("digest"),
        [name_column],
    )


def _threshold_level_sql(cosine_sql: str) -> str:
    return (
        f"greatest(floor(({cosine_sql} - {_MIN_THRESHOLD}D) / {_THRESHOLD_STEP}D), 0)"
    )
