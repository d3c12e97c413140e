"""Test importance resampling against a reference that builds every n-gram. Texts are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm import queries, sql
from placematch.llm.resampling import (
    HashedNgramFeatures,
    fit_importance,
    rank_documents,
    resample,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    make_overlapping_corpus,
    with_clashing_columns,
)
from tests.support import assert_same_table

TARGET_DOCS = [
    (1, "W1 w2, w1; Überlangeswort3 überlangeswort3 la"),
    (2, None),
    (2, "tick-tock w0"),
]


def reference_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_buckets(text: str | None, features: HashedNgramFeatures) -> list[int]:
    words = reference_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + size]).encode()) % features.buckets
        for size in range(1, features.max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_ranks(rows, target, features, percent, min_words, seed) -> Counter:
    source_counts, target_counts = (
        Counter(
            bucket for _, text in corpus for bucket in reference_buckets(text, features)
        )
        for corpus in (rows, target)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    results = []
    for doc_id, text in rows:
        buckets = reference_buckets(text, features)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        ]
        log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
        weight = sum(log_ratios) // max(len(buckets), 1)
        score = None
        if doc_id is not None:
            id_hash = int(
                hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16
            )
            score = weight + math.floor(
                -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
            )
        results.append(
            [doc_id, len(reference_words(text)), len(buckets), weight, score, None]
        )
    eligible = [row for row in results if row[1] >= min_words and row[0] is not None]
    eligible.sort(key=lambda row: (-row[4], row[0], row[2]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, results))


def collect_ranks(spark, rows, target, features, *rank_args) -> Counter:
    docs = documents(spark, rows)
    importance = fit_importance(docs, documents(spark, target), features)
    return Counter(map(tuple, rank_documents(docs, importance, *rank_args).collect()))


@settings(deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("aZ9 _\x1c\x85\xa0İ")))
def test_incremental_checksums_match_checksums_of_joined_ngrams(text):
    features = HashedNgramFeatures(max_words=3, buckets=1009)
    n_words, buckets = features.of(text.encode())
    assert (n_words, buckets.tolist()) == (
        len(reference_words(text)),
        reference_buckets(text, features),
    )


@pytest.mark.parametrize(
    "features, percent",
    [(HashedNgramFeatures(), 10), (HashedNgramFeatures(3, 97), 100)],
)
def test_ranks_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, tiny_blocks, features, percent
):
    case = make_overlapping_corpus(), TARGET_DOCS, features, percent, 20, 7
    assert collect_ranks(spark, *case) == reference_ranks(*case)


def test_breaks_score_ties_by_smallest_id(spark):
    case = (
        [(doc_id, "same") for doc_id in range(3_000)],
        TARGET_DOCS,
        HashedNgramFeatures(),
        60,
        1,
        0,
    )
    expected = reference_ranks(*case)
    sampled_scores = [row[4] for row in expected if row[5]]
    assert (
        len(set(sampled_scores)) < len(sampled_scores)
        and collect_ranks(spark, *case) == expected
    )


def test_sample_cutoff_can_split_duplicate_rows(spark, either_path):
    rng = random.Random(0)
    rows = [(5, "w1 w1")] * 200 + [(doc_id, prose(rng, 5)) for doc_id in range(10, 110)]
    actual = collect_ranks(spark, rows, TARGET_DOCS, HashedNgramFeatures(), 50, 0, 1)
    assert actual == reference_ranks(rows, TARGET_DOCS, HashedNgramFeatures(), 50, 0, 1)
    assert {row[5] is None for row in actual if row[0] == 5} == {True, False}


@pytest.mark.parametrize(
    "rows, target, percent",
    [
        ([], TARGET_DOCS, 50),
        ([(1, "a b"), (2, None)], [], 50),
        ([(1, "a"), (2, "b")], TARGET_DOCS, 0),
    ],
)
def test_handles_empty_tables_and_samples(spark, rows, target, percent):
    case = rows, target, HashedNgramFeatures(), percent, 0, 0
    assert collect_ranks(spark, *case) == reference_ranks(*case)


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 30, 5_000 if doc_id % 10 else 20))
        for doc_id in range(1_000)
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "RANK", "_row", "count"
    )
    target = with_clashing_columns(documents(spark, [(0, prose(rng, 200_000, 20))]))
    importance = fit_importance(docs, target)
    sampled = records(resample(docs, importance, percent=5))
    assert_clashing_columns_preserved(sampled)
    assert all(
        row["text"] == rows[row["doc_id"]][1] and row["_row"] == "kept"
        for row in sampled
    )
    assert sum(row["doc_id"] % 10 == 0 for row in sampled) >= 40
    ranked_df = (
        rank_documents(docs, importance, percent=5).dropna().select("doc_id", "rank")
    )
    assert {row["doc_id"]: row["rank"] for row in sampled} == dict(ranked_df.collect())
    assert sorted(row["rank"] for row in sampled) == list(range(1, 51))


def test_report_matches_reference_sql(spark, sample_dir):
    actual = queries.importance_ranks(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(sample_dir, sql.IMPORTANCE_RANKS))
