"""Test common-line removal against a reference that compares lines directly, on synthetic text."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from placematch.llm import queries, sql
from placematch.llm.lines import remove_common_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_sorted_rows

BOILERPLATE_LINE = "All rights reserved by nobody"


def reference_clean_lines(rows, min_documents: int, min_chars: int) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            doc_id is not None and max_id_by_line.get(normalize(line), doc_id) != doc_id
            for line in lines
        ]
        dropped = tuple(i for i, is_dropped in enumerate(drop_mask) if is_dropped)
        cleaned_text = (
            "\n".join(
                line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
            )
            if dropped
            else text
        )
        results[doc_id, cleaned_text, len(lines), len(dropped), dropped] += 1
    return results


def run_line_cleaning(spark, rows, *settings) -> Counter:
    result = remove_common_lines(documents(spark, rows), *settings).collect()
    return Counter((*row[:4], tuple(row.dropped_lines)) for row in result)


@pytest.mark.parametrize("settings", [(3, 20), (2, 0)])
def test_edge_cases_and_duplicate_rows_match_reference(spark, either_path, settings):
    rng = random.Random(0)
    line_pool = [BOILERPLATE_LINE] * 30 + [
        prose(rng, rng.randrange(7)) for _ in range(150)
    ]
    line_pool += [
        "É" * 20,
        "é" * 20,
        "🌟" * 19,
        "🌟" * 20,
        "\xa0" + BOILERPLATE_LINE,
        "Zoë " + BOILERPLATE_LINE,
    ] * 2

    def make_line() -> str:
        transform = rng.choice(
            [str, str, str.upper, " {}\r".format, "\x0b\t{}\x0c".format]
        )
        return transform(rng.choice(line_pool))

    rows = [
        (n - 20, "\n".join(make_line() for _ in range(rng.randrange(9))))
        for n in range(150)
    ]
    rows += [rows[3]] * 60 + [
        (rows[4][0], BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
        (None, None),
        (2**62, "\n"),
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, f"{BOILERPLATE_LINE}\u2028\n{BOILERPLATE_LINE}\x00\n"),
    ]
    assert run_line_cleaning(spark, rows, *settings) == reference_clean_lines(
        rows, *settings
    )


def test_max_doc_id_keeps_all_occurrences_of_common_line(spark):
    rows = [
        (1, f"one\n  {BOILERPLATE_LINE.upper()}\n\ntwo"),
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE} "),
    ]
    actual = collect_sorted_rows(remove_common_lines(documents(spark, rows)))
    assert actual == [
        (1, "one\n\ntwo", 4, 1, [1]),
        (2, "", 1, 1, [0]),
        (3, rows[2][1], 2, 0, []),
    ]


def test_duplicate_lines_count_once_per_doc_id(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (2, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (None, BOILERPLATE_LINE),
    ]
    assert (
        not remove_common_lines(documents(spark, rows)).filter("n_dropped > 0").count()
    )


def test_very_long_texts_and_lines(spark):
    lines = [f"{BOILERPLATE_LINE} {number}" for number in range(150_000)] + [
        "x" * 1_000_000
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(lines[::2])),
        (3, "\n".join(lines[::3])),
    ]
    assert run_line_cleaning(spark, rows, 3, 20) == reference_clean_lines(rows, 3, 20)


def test_other_columns_pass_through(spark):
    internal_columns = "text_hash", "line_hash", "position", "keeper"
    docs = documents(spark, [(doc_id, BOILERPLATE_LINE) for doc_id in range(3)])
    result = records(
        remove_common_lines(
            with_clashing_columns(docs, *internal_columns, "dropped_lines")
        )
    )
    assert_clashing_columns_preserved(result)
    assert all(row[name] == "kept" for row in result for name in internal_columns)
    assert sorted(row["dropped_lines"] for row in result) == [[], [0], [0]]


def test_empty_table(spark):
    result = remove_common_lines(documents(spark, []))
    assert result.columns == ["doc_id", "text", "n_lines", "n_dropped", "dropped_lines"]
    assert result.isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    actual = queries.common_lines(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(sample_dir, sql.COMMON_LINES))
    assert any(actual["n_dropped"].to_pylist())
