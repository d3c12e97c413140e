from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm import decontamination, queries, sql
from placematch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
    build_suffix_array,
)
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table

RNG = random.Random(0)
BENCHMARK_ITEMS = [
    (n, prose(RNG, RNG.randrange(1, 40), RNG.choice([2, 4, 50]))) for n in range(25)
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (3, "Élan, VITAL!"),
    (30, "la " * 25),
    (31, None),
    (32, "?!"),
    (None, "no id"),
]
DOCS = [
    (
        n,
        " - ".join(
            RNG.choice(BENCHMARK_ITEMS[:25])[1][RNG.randrange(30) :].upper()
            for _ in range(3)
        ),
    )
    for n in range(60)
]
DOCS += [
    DOCS[0],
    (61, "la " * 60),
    (62, "Élan vital élan vital"),
    (63, None),
    (64, ""),
    (65, "no"),
]
DOCS += [(66, "id"), (None, "No ID")]


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(text: str | None):
    """Yield every right-maximal match, with a flag for whether it covers a full window."""
    words = terms(text)
    for item_id, item in ((item_id, terms(item)) for item_id, item in BENCHMARK_ITEMS):
        lengths: dict[tuple, int] = {}
        for start in reversed(range(len(words))):
            for item_start in (
                i for i, word in enumerate(item) if word == words[start]
            ):
                length = lengths.get((start + 1, item_start + 1), 0) + 1
                lengths[start, item_start] = length
                item_key = None if item_id is None else str(item_id)
                yield length, start, item_key, item_start, length >= min(10, len(item))


def reference_contamination(doc_id, text) -> tuple:
    matches = [match[:4] for match in find_all_matches(text) if match[4]]
    hit_positions = {
        i for length, start, _, _ in matches for i in range(start, start + length)
    }
    item_ids = tuple(sorted({item_id for _, _, item_id, _ in matches} - {None}))
    longest = min(matches, key=lambda match: (-match[0], *match[1:]), default=None)
    return doc_id, len(terms(text)), len(hit_positions), item_ids, longest


def identity(row: dict) -> str:
    return repr((row["doc_id"], row["text"]))


@pytest.fixture(params=["one block", "several blocks"])
def any_blocks(request, monkeypatch, tiny_blocks) -> None:
    if request.param == "several blocks":
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 700)


def test_contamination_matches_brute_force(spark, any_blocks):
    docs = with_clashing_columns(documents(spark, DOCS), "hit_spans", "item_ids")
    result = records(find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS)))
    longest = [
        row["longest_match"] and tuple(row["longest_match"].values()) for row in result
    ]
    actual = [
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]), match)
        for row, match in zip(result, longest)
    ]
    assert Counter(actual) == Counter(reference_contamination(*row) for row in DOCS)
    assert_clashing_columns_preserved(result)


def test_only_matches_are_materialized_between_blocks(spark, monkeypatch, either_path):
    materialized = []
    materialize = decontamination.materialize

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    docs = documents(spark, DOCS + DOCS[:1] * 40)
    items = benchmark(spark, BENCHMARK_ITEMS)
    single_pass = records(find_contamination(docs, items))
    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 700)
    multi_pass = records(find_contamination(docs, items))
    assert sorted(multi_pass, key=identity) == sorted(single_pass, key=identity)
    n_contaminated = len({row["text"] for row in single_pass if row["n_hit"]})
    assert len(materialized) > 2
    assert all(
        "text" not in df.columns and df.count() <= n_contaminated for df in materialized
    )


def test_finds_longest_match_per_item(spark, any_blocks):
    ranked = sorted(
        (-length, item_start, doc_id, start, item_id)
        for doc_id, text in DOCS[:-1]
        for length, start, item_id, item_start, _ in find_all_matches(text)
        if item_id
    )
    expected = {
        item_id: (-length, *location) for length, *location, item_id in reversed(ranked)
    }
    actual = find_longest_matches(
        documents(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS[:-1])
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_very_long_match(spark):
    shared_text = prose(random.Random(1), 5_000)
    docs = documents(spark, [(1, f"{'x ' * 200_000}{shared_text} y")])
    [row] = records(
        find_contamination(docs, benchmark(spark, [(7, f"a b {shared_text}")]))
    )
    assert row["longest_match"] == dict(
        length=5_000, start=200_000, item_id="7", item_start=2
    )
    assert row["hit_spans"] == [{"start": 200_000, "end": 205_000}]


def test_only_contaminated_rows_are_dropped(spark):
    result = records(
        drop_contaminated(documents(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS))
    )
    expected = [row for row in DOCS if not reference_contamination(*row)[2]]
    assert Counter(tuple(row.values()) for row in result) == Counter(expected)


def test_empty_tables(spark):
    assert (
        records(
            find_contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        )
        == []
    )
    assert drop_contaminated(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)
    assert (
        find_longest_matches(documents(spark, DOCS), benchmark(spark, [])).count() == 0
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.BENCHMARK_CONTAMINATION)
    report = queries.benchmark_contamination(spark, sample_dir)
    assert_same_table(report.select(*expected.column_names).toArrow(), expected)
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    suffixes = [symbols[i : symbols.index(3, i) + 1] for i in range(len(symbols))]
    actual = [suffixes[i] for i in build_suffix_array(np.array(symbols), 3)]
    assert actual == sorted(suffix for suffix in suffixes if suffix != [3])
