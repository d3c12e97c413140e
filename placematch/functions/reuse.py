"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def settled(df: DataFrame, *columns: str) -> DataFrame:
    """Add a predicate pushdown barrier so that downstream filters do not recompute ``columns``.

    The optimizer inlines a column's expression into every filter on it, which multiplies the cost
    of parsing or of a set comparison. It does not push filters through a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    generated_df = df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
    return generated_df.selectExpr(*df.columns)
