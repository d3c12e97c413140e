"""Tests for lexicon learning and stem counting. All toxic samples are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm.lexicons import stem_counts, telling_stems
from placematch.llm.words import Words
from placematch.session import create_literal_df
from tests.llm.support import prose

LABELLED_SCHEMA = "text string, flagged boolean"


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abé ", max_size=40), min_size=1, max_size=5))
def test_stem_counts_match_brute_force(texts):
    def matches_stem(word: bytes, stem: bytes) -> bool:
        if stem.endswith(b"*"):
            return word.startswith(stem[:-1]) and word != stem[:-1]
        return word == stem

    lexicon = (b"a", b"aba", b"aba*", b"abab*", "éa*".encode())
    words_per_doc = [(text or "").encode().split() for text in texts]
    expected = [
        [sum(matches_stem(word, stem) for word in words) for stem in lexicon]
        for words in words_per_doc
    ]
    assert (
        stem_counts(Words(pa.array(texts, pa.string())), lexicon).tolist() == expected
    )


def test_distinguishes_exact_matches_from_prefix_matches(spark):
    rows = [(f"you dunderhead{n}", True) for n in range(30)] + [("you dolt", True)] * 30
    rows += [(f"you dunderhead dolt{n}", False) for n in range(200)]
    assert set(telling_stems(create_literal_df(spark, rows, LABELLED_SCHEMA))) == {
        b"dunderhead*",
        b"dolt",
    }


def test_near_duplicates_do_not_displace_rarer_stems(spark):
    rng = random.Random(0)
    duplicated_text = prose(rng, 40, 10**6)
    rows = [(f"{duplicated_text} {n}", True) for n in range(300)]
    rows += [(f"{prose(rng, 20)} nincompoop", True) for _ in range(12)]
    rows += [(prose(rng, 20), False) for _ in range(600)]
    assert (
        b"nincompoop"
        in telling_stems(create_literal_df(spark, rows, LABELLED_SCHEMA))[:8]
    )


def test_every_significant_stem_is_kept(spark):
    toxic_words = [f"{n:03x}" for n in range(1_100)]
    rows = [(word, True) for word in toxic_words] * 12 + [("fine", False)] * 20_000
    assert set(telling_stems(create_literal_df(spark, rows, LABELLED_SCHEMA))) == set(
        map(str.encode, toxic_words)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("dolt", True)] * 9, [("fine", False)], [(None, True), ("", False)] * 9],
)
def test_empty_or_single_class_input_yields_no_stems(spark, rows):
    assert telling_stems(create_literal_df(spark, rows, LABELLED_SCHEMA)) == ()
