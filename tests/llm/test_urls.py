"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pytest

from placematch.llm import queries
from placematch.llm import urls as url_filter
from placematch.llm.boosted_trees import fit_trees
from placematch.llm.urls import apply_rules, filter_urls, score_urls, train_url_model
from placematch.operators import skew
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    records,
    with_clashing_columns,
)

# Input URL, followed by the expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://example.net?u=http://a.org/fr/", "example.net", "", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("http://x.net:80/", "x.net:80", "/", None, None),
    ("ftp://É.org/fr/\né#/x", "É.org", "/fr/\né", "org/fr/", "allow"),
    ("http://tie.test/", "tie.test", "/", "tie.test", "block"),
    (f"a://{'b.' * 20_000}net/", f"{'b.' * 20_000}net", "/", "net/", "block"),
    ("example.com/de/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]
EDGE_CASE_RULES = [
    ("allow", "Tie.test", None),
    ("block", "tie.test", ""),
    ("block", None, "/"),
]


def rules(spark, rows):
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def make_labelled_urls(seed: int, size: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)

    def pick_word() -> str:
        return rng.choice(["news", "garden", "river", "notes", "atlas", "music"])

    def make_example() -> tuple[str, str]:
        base_url = f"https://{pick_word()}{pick_word()}.example/{pick_word()}/{rng.randrange(999)}"
        return rng.choice(
            [
                (base_url, "allow"),
                (f"{base_url}.html", "allow"),
                (f"{base_url}?page=2", "allow"),
                (f"{base_url}.exe", "block"),
                (base_url.replace(".example", ".invalid"), "block"),
                (f"{base_url}?a=b&c=d&e=f&g=h", "block"),
                (
                    f"https://{rng.getrandbits(64):x}.example/{rng.getrandbits(30)}",
                    "block",
                ),
            ]
        )

    return [make_example() for _ in range(size)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_applies_longest_matching_rule(spark, tiny_slices, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    urls = create_literal_df(spark, [case[:1] for case in CASES * 9], "url string")
    urls = with_clashing_columns(urls, "host", "rules")
    result = records(
        apply_rules(urls, rules(spark, [*queries.URL_RULES, *EDGE_CASE_RULES]))
    )
    actual = [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in result]
    assert Counter(actual) == Counter(CASES * 9)
    assert_clashing_columns_preserved(result)


def test_held_out_accuracy(spark):
    schema = "url string, verdict string"
    training_rows = make_labelled_urls(0, 1_500) + [
        (None, "block"),
        ("x", None),
        ("", "unsure"),
    ]
    model = train_url_model(create_literal_df(spark, training_rows, schema))
    scored = records(
        score_urls(create_literal_df(spark, make_labelled_urls(1, 500), schema), model)
    )
    assert (
        sum((r["block_score"] > 0.5) == (r["verdict"] == "block") for r in scored)
        >= 490
    )


def test_boosting_outperforms_single_tree(spark):
    rows = [(a, b, a + b > 3) for a in range(4) for b in range(4)] * 50
    examples = create_literal_df(spark, rows, "a int, b int, label boolean")

    def count_misclassified(n_trees: int) -> int:
        model = fit_trees(examples, ["a", "b"], n_trees, depth=1, learning_rate=1.0)
        return examples.where((model.probability() > 0.5) != examples.label).count()

    assert count_misclassified(1) > 0 == count_misclassified(12)


def test_lexical_features_match_reference(spark):
    def reference_features(url: str) -> list[int]:
        _, host, path, query, _ = urlsplit(url)
        char_probs = [count / len(url) for count in Counter(url).values()]
        n_segments = sum(map(bool, path.split("/")))
        n_params = sum(map(bool, query.split("&")))
        values = [6 * math.log2(1 + len(text)) for text in (url, host)]
        values += [
            3 * math.log2(1 + n) for n in (host.count("."), host.count("-"), n_segments)
        ]
        values.append(40 * sum(map(str.isdigit, url)) / len(url))
        values.append(-8 * sum(p * math.log2(p) for p in char_probs))
        return [
            *map(int, values),
            *(int(3 * math.log2(1 + n)) for n in (n_params, len(query))),
        ]

    rows = [
        *make_labelled_urls(0, 200),
        ("http://a-b-c.example//x/y.html?a=1&&b#c?d", "allow"),
    ]
    features_df = url_filter._with_lexical_features(
        create_literal_df(spark, rows, "url string, label string")
    )
    for url, *features in features_df.select(
        "url", *url_filter._LEXICAL_FEATURES
    ).collect():
        assert features == reference_features(url)


def test_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(8, size=(500, 3))
    y = (x[:, 0] * x[:, 1] > 9) ^ (rng.random(500) < 0.1)

    def fit_predict_tree(
        node_mask: np.ndarray, probs: np.ndarray, depth: int
    ) -> np.ndarray:
        def leaf_value(mask: np.ndarray) -> float:
            return (y - probs)[mask].sum() / ((probs * (1 - probs))[mask].sum() + 1)

        def score_leaves(*masks: np.ndarray) -> float:
            return sum(leaf_value(mask) * (y - probs)[mask].sum() for mask in masks)

        cutoffs = [
            (column, cutoff)
            for column in x.T
            for cutoff, _ in pairwise(np.unique(column[node_mask]))
        ]
        splits = [
            (node_mask & (column <= cutoff), node_mask & (column > cutoff))
            for column, cutoff in cutoffs
        ]
        best_split = max(
            splits, key=lambda split: score_leaves(*split), default=[node_mask]
        )
        if depth and score_leaves(*best_split) - score_leaves(node_mask) > 1:
            return sum(
                fit_predict_tree(child_mask, probs, depth - 1)
                for child_mask in best_split
            )
        return leaf_value(node_mask) * node_mask

    log_odds = np.full(len(y), math.log((y.sum() + 1) / ((~y).sum() + 1)))
    for _ in range(3):
        log_odds += 0.5 * fit_predict_tree(
            np.ones(len(y), bool), 1 / (1 + np.exp(-log_odds)), 2
        )
    rows = zip(*x.T.tolist(), y.tolist())
    examples = create_literal_df(spark, rows, "a int, b int, c int, label boolean")
    model = fit_trees(examples, ["a", "b", "c"], trees=3, depth=2, learning_rate=0.5)
    actual = [row[0] for row in examples.select(model.probability()).collect()]
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_blocks_nothing_when_rules_or_input_are_empty(spark):
    urls = create_literal_df(spark, [case[:1] for case in CASES], "url string")
    result = records(
        filter_urls(with_clashing_columns(urls, "entropy", "label"), rules(spark, []))
    )
    assert [(row["verdict"], row["block_score"]) for row in result] == [
        ("allow", 0.5)
    ] * len(CASES)
    assert_clashing_columns_preserved(result)
    assert records(filter_urls(urls.limit(0), rules(spark, queries.URL_RULES))) == []


def test_report_applies_rules_then_model_without_python_udfs(spark, sample_dir):
    report = queries.url_verdicts(spark, sample_dir)
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    for row in report.collect():
        predicted = "block" if row.block_score > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, predicted)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
