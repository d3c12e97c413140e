"""Gradient-boosted decision trees, trained and applied using only DataFrame operations.

Features are small integers. Each tree level needs one aggregation of gradients by node, feature
and value, whose output size is independent of the row count. A model consists of plain ``CASE``
expressions, so inference runs in generated code and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from placematch.session import materialize

_ROWS_PER_TASK = 200_000
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as SQL expressions that sum to the log odds of the label."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        return expr(f"1 / (1 + exp(-({' + '.join(self.terms)})))")


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting, minimizing the log loss of the boolean ``label``.

    With empty training data, the model always predicts 0.5.
    """
    count_exprs = count("*").alias("_rows"), count_if("label").alias("_positive")
    counts_df = materialize(train_df.groupBy(*features).agg(*count_exprs))
    num_groups, num_rows, num_positive = counts_df.selectExpr(
        "count(*)", "nvl(sum(_rows), 0)", "nvl(sum(_positive), 0)"
    ).first()
    num_partitions = num_groups // _ROWS_PER_TASK + 1
    counts_df = materialize(counts_df.repartition(num_partitions)).coalesce(
        num_partitions
    )
    model = BoostedTrees(
        (f"{math.log((num_positive + 1) / (num_rows - num_positive + 1))!r}D",)
    )
    for _ in range(trees):
        probability = model.probability()
        gradients_df = counts_df.withColumn("_belief", probability).selectExpr(
            *features,
            "_positive - _rows * _belief AS _gradient",
            "_rows * _belief * (1 - _belief) AS _curvature",
        )
        splits, node_values = _grow_tree(gradients_df, features, depth)
        if not splits:
            break
        tree_sql = _tree_to_sql(
            splits, {node: f"{learning_rate * v!r}D" for node, v in node_values.items()}
        )
        model = BoostedTrees((*model.terms, tree_sql))
    return model


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], depth: int
) -> tuple[dict, dict]:
    """Return split conditions and values by node; node ``n`` has children ``2n`` and ``2n+1``."""
    splits, node_values = {}, {1: 0.0}
    for level in range(depth):
        if max(node_values) < 2**level:
            break
        exploded_df = gradients_df.selectExpr(
            f"{_tree_to_sql(splits, {node: str(node) for node in node_values})} AS node",
            f"posexplode(array({', '.join(features)})) AS (feature, value)",
            "_gradient",
            "_curvature",
        )
        sum_exprs = F.sum("_gradient").alias("gradient"), F.sum("_curvature").alias(
            "curvature"
        )
        histogram = sorted(
            exploded_df.groupBy("node", "feature", "value").agg(*sum_exprs).collect()
        )
        for node, bins in groupby(histogram, lambda row: row.node):
            if split := _find_best_split(list(bins)):
                feature, threshold, node_values[2 * node], node_values[2 * node + 1] = (
                    split
                )
                splits[node] = f"{features[feature]} <= {threshold}"
    return splits, node_values


def _find_best_split(histogram: list[Row]) -> tuple | None:
    """Return the best (feature, threshold, left value, right value); ties go to the first split."""
    best_split, min_gain = None, _MIN_SPLIT_GAIN
    for feature, bins in groupby(histogram, lambda row: row.feature):
        bins = list(bins)
        gradient = math.fsum(row.gradient for row in bins)
        hessian = math.fsum(row.curvature for row in bins)
        left_gradient = left_hessian = 0.0
        for current_bin, next_bin in zip(bins, bins[1:]):
            left_gradient += current_bin.gradient
            left_hessian += current_bin.curvature
            left_value = left_gradient / (left_hessian + _L2_PENALTY)
            right_value = (gradient - left_gradient) / (
                hessian - left_hessian + _L2_PENALTY
            )
            split_score = left_value * left_gradient + right_value * (
                gradient - left_gradient
            )
            if (gain := split_score - gradient**2 / (hessian + _L2_PENALTY)) > min_gain:
                best_split = (
                    feature,
                    (current_bin.value + next_bin.value) // 2,
                    left_value,
                    right_value,
                )
                min_gain = gain * (1 + 1e-9)
    return best_split


def _tree_to_sql(splits: dict[int, str], leaves: dict[int, str], node: int = 1) -> str:
    if node not in splits:
        return leaves[node]
    left, right = (
        _tree_to_sql(splits, leaves, child) for child in (2 * node, 2 * node + 1)
    )
    return f"CASE WHEN {splits[node]} THEN {left} ELSE {right} END"
