"""Test both repeated-passage removal methods against a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm import name_exchange, queries, sparse_suffixes, sql
from placematch.llm.arrays import mix_hash
from placematch.llm.recompression import (
    HIGH_LEVEL,
    levels,
    find_long_repeats,
    remove_repeated_windows,
    covering_spans,
    window_anchors,
)
from placematch.llm.sparse_suffixes import minimisers, remove_repeated_passages
from placematch.llm.words import Words
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    records,
    run_sql,
    make_overlapping_corpus,
    with_clashing_columns,
    reference_remove_repeats,
    split_words,
)
from tests.support import assert_same_table

METHODS = [remove_repeated_windows, remove_repeated_passages]
SYMBOLS = st.integers(0, 3)


def assert_equals_brute_force(result: list[dict], rows: list, window: int) -> None:
    actual = Counter()
    for row in result:
        removed = [
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert len(removed) == row["n_removed"]
        actual[
            row["doc_id"],
            row["n_words"],
            tuple(removed),
            tuple(split_words(row["text"])),
        ] += 1
    assert actual == Counter(reference_remove_repeats(rows, window))


@pytest.mark.parametrize("window", [1, 2, 13, 50])
@pytest.mark.parametrize("remove", METHODS)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, tiny_blocks, remove, window
):
    rows = make_overlapping_corpus(window)
    result = records(
        remove(with_clashing_columns(documents(spark, rows), "N_Words"), window)
    )
    assert_equals_brute_force(result, rows, window)
    assert_clashing_columns_preserved(result)
    assert "N_Words" not in result[0]


@pytest.mark.parametrize("remove", METHODS)
def test_large_and_skewed_corpus_code_paths_match_brute_force(
    spark, monkeypatch, tiny_slices, remove
):
    monkeypatch.setattr(name_exchange, "BUCKET_RECORDS", 2_000)
    monkeypatch.setattr(sparse_suffixes, "CROWDED_HEAD", 6)
    rows = make_overlapping_corpus()
    assert_equals_brute_force(records(remove(documents(spark, rows), 20)), rows, 20)


@pytest.mark.parametrize("remove", METHODS)
def test_preserves_whitespace_and_shuffles_text_once(spark, remove):
    rows = [
        (1, " a b c\n"),
        (2, "x\ty a  b c\nz\n\nq"),
        (3, "p\na b c"),
        (4, "a b c"),
        (5, None),
    ]
    cleaned_df = remove(documents(spark, rows).checkpoint(), 3)
    texts = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert texts == {1: " a b c\n", 2: "x\ty z\n\nq", 3: "p", 4: "", 5: None}
    assert (
        "ReusedExchange" in cleaned_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("remove", METHODS)
@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "too short")]])
def test_handles_tables_without_complete_windows(spark, remove, rows):
    assert_equals_brute_force(records(remove(documents(spark, rows))), rows, 13)


@pytest.mark.parametrize(
    ("smaller_only", "expected"), [(True, [2, 3, 4]), (False, [1, 2, 3, 4])]
)
def test_hashes_are_shuffled_as_typed_rows(spark, smaller_only, expected):
    finder = name_exchange.SharedHashFinder(10**7, smaller_only, bits=64)
    batches = np.array([[[7, 7, 8], [2, 3, 5]], [[7, 7, 9], [1, 4, 6]]])
    emitted = pa.concat_tables(
        pa.table(finder.send(hashes.astype(np.uint64), mix_hash(hashes), doc_ids))
        for hashes, doc_ids in batches
    )
    candidates = [
        (row["name"], row["doc_id"])
        for row in emitted.to_pylist()
        if not row["settled"]
    ]
    assert sorted(candidates) == [(7, 1), (7, 2), (8, 5), (9, 6)]
    actual = finder.receive(spark.createDataFrame(emitted), "names").collect()
    assert dict(actual) == dict.fromkeys(expected, [7])


@pytest.mark.parametrize("place", [0, 49])
def test_distinguishes_words_with_32_bit_hash_collision(spark, place):
    colliding_words = ["k70734", "k189228"]
    rng = random.Random(0)
    rows = []
    assert len(set(Words(pa.array(colliding_words)).names().astype(np.uint32))) == 1
    for _ in range(20):
        words = prose(rng, 49).split()
        rows += [
            " ".join([*words[:place], word, *words[place:]]) for word in colliding_words
        ]
    result = records(remove_repeated_passages(documents(spark, enumerate(rows)), 50))
    assert len(result) == 40 and not any(row["n_removed"] for row in result)


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.repeated_windows(spark, sample_dir).toArrow()
    assert_same_table(report, run_sql(sample_dir, sql.REPEATED_WINDOWS))


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in run_sql(sample_dir, "FROM documents").to_pylist()
    ]
    result = records(queries.repeated_passages(spark, sample_dir))
    assert_equals_brute_force(result, [row[:2] for row in rows], 50)


@settings(deadline=None, max_examples=300)
@given(st.lists(SYMBOLS, min_size=1, max_size=40), st.lists(SYMBOLS), st.lists(SYMBOLS))
def test_anchor_and_minimiser_depend_only_on_the_window(window, prefix, suffix):
    standalone = mix_hash(np.array(window))
    embedded = mix_hash(np.array(prefix + window + suffix))
    size, offset = len(window), len(prefix)
    assert window_anchors(embedded, size)[offset] == window_anchors(standalone, size)[0]
    assert (
        minimisers(embedded, size)[0][offset] - offset
        == minimisers(standalone, size)[0][0]
    )


@pytest.mark.parametrize("level", [1, 40])
def test_result_is_independent_of_first_pass_level(spark, level):
    rows = make_overlapping_corpus()
    result = records(remove_repeated_windows(documents(spark, rows), 13, level))
    assert_equals_brute_force(result, rows, 13)


def test_high_level_symbols_resolve_exact_duplicates_and_quotation_interiors(spark):
    rng = random.Random(0)
    source = prose(rng, 5_000)
    other = prose(rng, 5_000)
    rows = [
        (1, source),
        (2, source),
        (3, f"{prose(rng, 7)} {source} {prose(rng, 300)}"),
    ]
    repeats = dict(
        find_long_repeats(documents(spark, rows), 13, HIGH_LEVEL, 0).collect()
    )
    resolved = {
        n: {pos for _, *bounds in spans for pos in range(*bounds)}
        for n, spans in repeats.items()
    }
    assert set(repeats) == {2, 3} and max(map(len, repeats.values())) < 400
    assert resolved[2] == set(range(4_988))
    assert set(range(200, 4_800)) < resolved[3] <= set(range(7, 4_995))

    rows.append((2, other))
    assert_equals_brute_force(
        records(remove_repeated_windows(documents(spark, rows))), rows, 13
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=60), min_size=1),
    st.integers(1, 9),
)
def test_spans_cover_every_window_and_equal_hashes_imply_equal_phrases(texts, window):
    words = Words(pa.array(map(" ".join, texts), pa.string()))
    phrase_by_hash = {}
    for _, symbols in zip(range(6), levels(words.names(), words.rows)):
        hashes, starts, ends = covering_spans(symbols, words.offsets[1:], window)
        covered = {
            pos
            for start, end in zip(starts, ends)
            for pos in range(start, end - window + 1)
        }
        assert covered == set(words.windows(window))
        for span_hash, phrase in zip(hashes, words.phrases(starts, ends)):
            assert phrase_by_hash.setdefault(span_hash, phrase) == phrase


def test_recompression_converges_to_one_symbol():
    parse_levels = levels(mix_hash(np.array([1, 1, 1, 2, 3] * 50 + [4])))
    assert any(len(symbols.name) == 1 for _, symbols in zip(range(60), parse_levels))


def test_only_a_fraction_of_positions_is_shuffled():
    hashes = Words(pa.array([prose(random.Random(0), 20_000)])).names()
    assert len(np.unique(window_anchors(hashes, 13))) < 0.4 * len(hashes)
    assert len(np.unique(minimisers(hashes, 50)[0])) < 0.09 * len(hashes)
