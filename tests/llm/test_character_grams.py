"""Tests for character n-gram features. The insults in the test data are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from placematch.llm.character_grams import (
    BUCKET_BITS,
    NUM_FOLDS,
    HASH_MULTIPLIER,
    compute_ngram_features,
    hash_ngrams,
    telling_grams,
)
from placematch.session import create_literal_df
from tests.llm.support import prose

LABELLED_SCHEMA = "text string, flagged boolean"


def reference_buckets(text: str) -> list[int]:
    data = text.encode().lower()
    ngrams = (
        data[i : i + size] for size in (4, 6) for i in range(len(data) - size + 1)
    )
    hashes = (
        int.from_bytes(ngram, "little") * HASH_MULTIPLIER % 2**64 for ngram in ngrams
    )
    return [hash_value >> 64 - BUCKET_BITS for hash_value in hashes]


@settings(deadline=None)
@given(st.text("aAé字 \0", max_size=30))
@example("A long text. " * 6_000)
def test_hash_ngrams_matches_reference(text):
    actual = [
        bucket for buckets in hash_ngrams(text.encode()) for bucket in buckets.tolist()
    ]
    assert actual == reference_buckets(text)


def test_weights_use_out_of_fold_counts(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 5) + "dolt" * 3 * (n % 4 == 0), n % 4 == 0) for n in range(400)]
    weights = telling_grams(
        create_literal_df(spark, rows, LABELLED_SCHEMA).repartition(3)
    )
    (bucket,) = reference_buckets("dolt")
    for fold in range(NUM_FOLDS):
        labels = [
            label
            for text, label in rows
            if zlib.crc32(text.encode()) % NUM_FOLDS != fold
        ]
        assert weights[fold, bucket] == int(
            16 * math.log((labels.count(False) + 1) / 0.5)
        )
    features = compute_ngram_features([b"", b"fine", b"whataDOLTheis"], [weights])
    assert not features[:2].any() and features[2].all()


@pytest.mark.parametrize(
    "rows", [[], [("dolt", True)] * 9, [(None, True), ("", False)] * 9]
)
def test_weights_are_zero_without_discriminative_ngrams(spark, rows):
    assert not np.any(telling_grams(create_literal_df(spark, rows, LABELLED_SCHEMA)))


def test_duplicate_texts_do_not_leak_labels_across_folds(spark):
    rows = [("you dolt", True)] * 30 + [(f"fine {n}", False) for n in range(300)]
    weights = telling_grams(create_literal_df(spark, rows, LABELLED_SCHEMA))
    assert weights.any() and not compute_ngram_features([b"you dolt"], [weights]).any()
