"""Filters URLs by rules, falling back to boosted trees on lexical features when no rule matches.

Uses only DataFrame and SQL functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    regexp_extract,
    size,
    sort_array,
    translate,
    when,
)

from placematch.llm.boosted_trees import BoostedTrees, fit_trees
from placematch.llm.frames import isolate_columns
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_CHAR_FREQUENCY_SQL = "(1 - length(replace(whole, letter)) / length(whole))"
_ENTROPY_SQL = f"""if(whole = '', 0, aggregate(array_distinct(split(whole, '')), 0D,
    (bits, letter) -> bits - nvl({_CHAR_FREQUENCY_SQL} * log2({_CHAR_FREQUENCY_SQL}), 0)))"""

# Each feature is scaled so that truncating it to an integer gives sufficiently fine bins.
_LEXICAL_FEATURES = {
    "url_length": "6 * log2(1 + length(whole))",
    "host_length": "6 * log2(1 + length(host))",
    "host_depth": "3 * log2(1 + regexp_count(host, '[.]'))",
    "host_hyphens": "3 * log2(1 + regexp_count(host, '-'))",
    "path_depth": "3 * log2(1 + regexp_count(path, '/[^/]'))",
    "digit_ratio": "40 * regexp_count(whole, '[0-9]') / greatest(length(whole), 1)",
    "entropy": f"8 * {_ENTROPY_SQL}",
    "parameters": "3 * log2(1 + regexp_count(query, '[^&]+'))",
    "query_length": "3 * log2(1 + length(query))",
}

# URL parts that are target-encoded as the fraction of blocked training examples.
_RATE_FEATURES = {
    "top_level_rate": "substring_index(host, '.', -1)",
    "domain_rate": "substring_index(host, '.', -2)",
    "extension_rate": "regexp_extract(path, '[.]([^./]*)$')",
    "section_rate": "substring_index(path, '/', 2)",
}
_RATE_BINS = 32
# Parts with fewer examples fall back to the overall block rate to avoid target leakage.
_MIN_EXAMPLES = 10
_FEATURES = (*_LEXICAL_FEATURES, *_RATE_FEATURES)


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees with the binned block rates, both per hashed ``part`` and overall."""

    trees: BoostedTrees
    rates: DataFrame
    usual_rate: int


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Host and path are both empty if the URL is null or has no ``://``.
    """
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` for each ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL path (null matches any path). The longest rule
    takes precedence, with ties going to block rules. Rules with a null host or verdict are ignored.
    If no rule matches, ``rule`` and ``verdict`` are null.
    """
    df, restore = isolate_columns(urls, url="string")
    df = df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
    best_match = F.expr("get(filter(rules, rule -> startswith(path, rule.prefix)), 0)")
    return restore(
        _make_lookup_join(_rules_by_host(df, rules), "host", size("rules"))(df)
        .withColumns({"rule": best_match["rule"], "verdict": best_match["verdict"]})
        .drop("rules")
    )


def train_url_model(
    labelled: DataFrame, trees: int = 12, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Train a model on each ``url`` whose ``verdict`` is allow or block, ignoring other rows."""
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = examples.selectExpr(
        "string(url) AS url", f"verdict = '{BLOCK}' AS label"
    )
    lexical_df = materialize(_with_lexical_features(examples).drop("url"))
    prior = lexical_df.selectExpr("nvl(avg(int(label)), 0)").first()[0]
    smoothed_rate = (
        f"(count_if(label) + {prior * _MIN_EXAMPLES}D) / (count(*) + {_MIN_EXAMPLES})"
    )
    rates = materialize(
        lexical_df.select("label", explode(array(*_RATE_FEATURES)).alias("part"))
        .groupBy("part")
        .agg(
            F.expr(f"int({_RATE_BINS} * {smoothed_rate}) AS rate"),
            count("*").alias("examples"),
        )
        .filter(col("examples") >= _MIN_EXAMPLES)
        .drop("examples")
    )
    default_rate = int(_RATE_BINS * prior)
    features = _with_block_rates(lexical_df, rates, default_rate)
    return UrlModel(
        fit_trees(features, _FEATURES, trees, depth, learning_rate), rates, default_rate
    )


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the probability that ``url`` should be blocked.

    A null URL is scored as an empty string.
    """
    df, restore = isolate_columns(urls, url="string")
    features = _with_block_rates(
        _with_lexical_features(df), model.rates, model.usual_rate
    )
    return restore(
        features.select(*df.columns, model.trees.probability().alias("block_score"))
    )


def filter_urls(
    urls: DataFrame, rules: DataFrame, model: UrlModel | None = None
) -> DataFrame:
    """Run ``apply_rules`` and ``score_urls``, blocking unmatched URLs that score above 0.5.

    If no ``model`` is given, one is trained on the URLs labelled by the rules.
    """
    labelled = apply_rules(urls, rules)
    scored = score_urls(labelled, model or train_url_model(labelled))
    predicted_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _make_lookup_join(
    lookup_df: DataFrame, key: str, entries_per_row: Column | None = None
) -> Callable:
    """Return a function that left-joins ``lookup_df``: broadcast if small, else skew-aware."""
    hinted_df = broadcast_if_small(lookup_df, entries_per_row)
    if hinted_df is lookup_df:
        return lambda df: lookup_join(df, lookup_df, [key])
    return lambda df: df.join(hinted_df, key, "left")


def _rules_by_host(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` matching any suffix of each distinct ``host``, in precedence order."""
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("suffix"),
        F.expr("nvl(path, '') AS prefix"),
        "verdict",
    )
    max_labels = rules.selectExpr("nvl(max(size(split(suffix, '[.]'))), 1)").first()[0]
    suffixes = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    hosts = df.select("host").distinct()
    matches = hosts.selectExpr(
        "host", f"explode(array_distinct({suffixes})) AS suffix"
    ).join(broadcast_if_small(rules.distinct()), "suffix")
    sort_keys = (
        f"-length(suffix || prefix) AS shortness, verdict != '{BLOCK}' AS lenience"
    )
    rule = F.expr(f"struct({sort_keys}, suffix || prefix AS rule, prefix, verdict)")
    sorted_rules = sort_array(collect_list(rule))
    return materialize(matches.groupBy("host").agg(sorted_rules.alias("rules")))


def _with_lexical_features(df: DataFrame) -> DataFrame:
    """Add the binned lexical features, plus each hashed URL part under its rate feature's name."""
    url_components = {
        "whole": coalesce("url", lit("")),
        "host": extract_host("url"),
        "path": extract_path("url"),
        "query": F.expr("nvl(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '')"),
    }
    return df.withColumns(url_components).selectExpr(
        *df.columns,
        *(f"int({expr}) AS {name}" for name, expr in _LEXICAL_FEATURES.items()),
        *(
            f"xxhash64('{name}', {expr}) AS {name}"
            for name, expr in _RATE_FEATURES.items()
        ),
    )


def _with_block_rates(df: DataFrame, rates: DataFrame, default_rate: int) -> DataFrame:
    join_rates = _make_lookup_join(rates, "part")
    for name in _RATE_FEATURES:
        joined = join_rates(df.withColumnRenamed(name, "part"))
        df = joined.withColumn(name, coalesce("rate", lit(default_rate))).drop(
            "part", "rate"
        )
    return df
