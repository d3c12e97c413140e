"""Assign categories from a user-supplied table of ranked keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    contains,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
)

from placematch.operators.skew import lookup_join

_ANCHOR_LENGTH = 4


def apply_category_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``category`` and ``rule_rank`` of the lowest-ranked keyword found in a place's ``label``.

    If no rule matches, the category falls back to the label. ``places`` should be materialized.
    Each distinct label is checked once, and only against keywords whose prefix is one of its
    n-grams, which makes this an equi-join for any number of rules.
    """
    keywords = rules.filter("keyword != ''").withColumn("keyword", lower("keyword"))
    keywords = keywords.withColumn("anchor", substring("keyword", 1, _ANCHOR_LENGTH))
    ngrams = [
        regexp_extract_all("label", lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(1, _ANCHOR_LENGTH + 1)
    ]
    best_rules = (
        places.select("label")
        .distinct()
        .withColumn("anchor", explode(array_distinct(concat(*ngrams))))
        .join(keywords, "anchor")
        .filter(contains("label", "keyword"))
        .groupBy("label")
        .agg(F.min(struct("rule_rank", "category")).alias("rule"))
    )
    return lookup_join(places, best_rules, ["label"]).selectExpr(
        *places.columns, "nvl(rule.category, label) AS category", "rule.rule_rank"
    )
