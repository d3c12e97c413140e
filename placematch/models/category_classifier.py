"""Naive Bayes classifier that predicts a place's category from the words in its name.

The model is a table with one row per word, so it is trained, stored and applied with ordinary
aggregations and joins, and scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    log1p,
    when,
)

from placematch.functions.categories import CATEGORY_KEYWORDS
from placematch.functions.names import words
from placematch.operators.skew import lookup_join
from placematch.session import materialize

CATEGORIES = list(CATEGORY_KEYWORDS)

# Sentinel token added to every name, distinct from any real word. Its row holds the class priors.
_ALL_NAMES_TOKEN = ""

# Smoothing pseudo-count per word, distributed according to the class priors. A word seen once or
# twice, typically a proper name, therefore has little influence.
_PRIOR_NAMES = 10


def _explode_name_words(names: DataFrame) -> DataFrame:
    tokens = array_union(words(col("name")), array(lit(_ALL_NAMES_TOKEN)))
    return names.withColumn("word", explode(tokens))


def train(examples: DataFrame) -> DataFrame:
    """Train on ``name`` and ``category`` rows and return a log weight per word and category.

    Examples are deduplicated, so a chain counts once regardless of its number of branches. An
    unseen category gets a log prior of negative infinity.
    """
    tokens = _explode_name_words(examples.select("name", "category").distinct())
    count_exprs = [
        count_if(col("category") == category).alias(category) for category in CATEGORIES
    ]
    counts = materialize(tokens.groupBy("word").agg(*count_exprs))
    is_prior = col("word") == _ALL_NAMES_TOKEN
    totals = counts.filter(is_prior).select(*CATEGORIES).first() or [0] * len(
        CATEGORIES
    )
    weights = []
    for category, total in zip(CATEGORIES, totals):
        if total:
            prior = total / sum(totals)
            word_weight = log1p(col(category) / (_PRIOR_NAMES * prior))
            weights.append(
                when(is_prior, log(lit(prior))).otherwise(word_weight).alias(category)
            )
        else:
            weights.append(lit(float("-inf")).alias(category))
    return counts.select("word", *weights)


def predict(places: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to materialized rows with a ``name``; null if the model is empty."""
    tokens = _explode_name_words(materialize(places.select("name").distinct()))
    scores_sql = ", ".join(
        f"struct(sum({category}) weight, '{category}' category)"
        for category in CATEGORIES
    )
    predictions = (
        lookup_join(tokens, model, ["word"], "inner")
        .groupBy("name")
        .agg(expr(f"greatest({scores_sql}).category AS predicted_category"))
    )
    return lookup_join(places, predictions, ["name"])
