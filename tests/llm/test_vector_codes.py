"""Test product quantisation against a reference that compares every subvector to every centroid."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placematch.llm import part_trie, queries
from placematch.llm.part_trie import PartTrie
from placematch.llm.tables import read
from placematch.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from placematch.session import create_literal_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    records,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return create_literal_df(spark, rows, schema).repartition(3)


def plain_nearest(part, entries) -> tuple[int, int]:
    """Return the squared distance and index of the centroid nearest to a subvector."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(part, centroid)), i)
        for i, centroid in enumerate(entries)
    )


def reference_codes(
    rows, n_subvectors: int, entries: int, rounds: int, scale: int
) -> tuple[Counter, list]:
    """Return (id, label, code, error, label error) for every valid row, and the codebooks."""
    valid_rows = [
        (
            vec_id,
            np.floor(np.array(vector) * scale)
            .astype(int)
            .reshape(n_subvectors, -1)
            .tolist(),
            label,
        )
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    codebooks = [
        [row[1][subspace] for row in valid_rows[:entries]]
        for subspace in range(n_subvectors)
    ]
    for _ in range(rounds):
        for subspace, codebook in enumerate(codebooks):
            clusters = [[] for _ in codebook]
            for _, subvectors, _ in valid_rows:
                clusters[plain_nearest(subvectors[subspace], codebook)[1]].append(
                    subvectors[subspace]
                )
            means = [
                [sum(values) // len(cluster) for values in zip(*cluster)]
                for cluster in clusters
            ]
            codebook[:] = [mean or centroid for mean, centroid in zip(means, codebook)]
    encoded, error_by_label = [], Counter()
    for vec_id, subvectors, label in valid_rows:
        distances, indexes = zip(*map(plain_nearest, subvectors, codebooks))
        encoded.append((vec_id, label, bytes(indexes), sum(distances)))
        error_by_label[label] += sum(distances)
    return Counter((*row, error_by_label[row[1]]) for row in encoded), codebooks


def codes(spark, rows, *train_args) -> tuple[Counter, list]:
    df = vectors(spark, rows)
    codebooks = train_codebooks(df, *train_args)
    encoded_df = with_label_errors(encode_vectors(df, codebooks))
    return Counter(map(tuple, encoded_df.collect())), codebooks.entries.tolist()


SUBVECTORS = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=60
)


@settings(deadline=None)
@given(SUBVECTORS, SUBVECTORS, st.sampled_from([1, 50, 10_000]))
def test_trie_finds_nearest_centroid_and_breaks_ties_by_index(
    rows, entries, visit_numbers
):
    trie, leaves = PartTrie.of(np.array(rows))
    assert list(map(tuple, trie.parts.tolist())) == sorted(set(map(tuple, rows)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(part_trie, "_VISIT_NUMBERS", visit_numbers)
        indexes, distances = trie.nearest(np.array(entries))
    actual = list(zip(distances[leaves].tolist(), indexes[leaves].tolist()))
    assert actual == [plain_nearest(row, entries) for row in rows]


@pytest.mark.parametrize("settings", [(8, 16, 6, 4096), (2, 5, 3, 2)])
def test_codes_match_reference_for_ties_duplicates_and_invalid_rows(
    spark, either_path, settings
):
    rng = random.Random(0)

    def make_vector() -> list[float]:
        return [rng.choice([-0.75, -1e-9, 0.0, 0.5]) for _ in range(16)]

    rows = [
        (rng.randrange(-9, 200), make_vector(), rng.choice([None, 0, 1]))
        for _ in range(300)
    ]
    rows += [(-10, rows[0][1], None)] * 3 + [(None, rows[1][1], 1)] * 150
    rows += [
        (-20, [invalid, *make_vector()[1:]], 0)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows.append((-21, None, None))
    assert codes(spark, rows, *settings) == reference_codes(rows, *settings)


def test_encoding_is_exact_with_fewer_rows_than_centroids(spark):
    rows = [(2, [1.0, 2.0], 0), (1, [-1.0, 0.5], 0)]
    actual, codebooks = codes(spark, rows, 2, 16, 6, 2)
    assert codebooks == [[[-2], [2]], [[1], [4]]]
    assert sorted(actual) == [(1, 0, b"\0\0", 0, 0), (2, 0, b"\1\1", 0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [math.nan], 0)]])
def test_no_valid_vectors(spark, rows):
    assert codes(spark, rows) == (Counter(), [[]] * 8)


def test_unencodable_vectors_are_kept_with_null_codes(spark):
    valid_rows = [(3, [0.5, 0.5, 1.0], 0), (4, [0.0, 1.0, 1.0], 0)]
    unencodable_rows = [(0, [], 0), (1, [1.0], 1), (2, [1e30, 0.0, 0.0], 0)]
    actual, codebooks = codes(spark, valid_rows + unencodable_rows, 2, 4, 1, 2)
    assert codebooks == [[[1, 1], [0, 2]], [[2, 0], [2, 0]]]
    assert sorted(actual)[:3] == [
        (0, 0, None, None, 0),
        (1, 1, *[None] * 3),
        (2, 0, None, None, 0),
    ]


def test_high_dimensional_vectors_round_trip(spark):
    centroids = np.random.default_rng(0).normal(size=(4, 3_001))
    rows = [(vec_id, centroids[vec_id % 4].tolist(), 0) for vec_id in range(40)]
    df = with_clashing_columns(vectors(spark, rows), "code", "vector", "part", "_label")
    codebooks = train_codebooks(df, parts=2, entries=4)
    decoded = records(
        decode_vectors(with_label_errors(encode_vectors(df, codebooks)), codebooks)
    )
    assert_clashing_columns_preserved(decoded)
    for row in decoded:
        assert (row["code"], row["error"]) == (bytes([row["vec_id"] % 4] * 2), 0)
        assert (
            np.abs(row["embedding"] - centroids[row["vec_id"] % 4]).max() < 0.51 / 4096
        )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = read(
        spark, sample_dir, "embeddings", "vec_id", "embedding", "label"
    ).collect()
    encoded, codebooks = reference_codes(rows, 8, 16, 6, 4096)
    serialised = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    digest = hashlib.sha256(serialised.encode()).hexdigest()
    expected = sorted(
        (vec_id, code.hex(), *errors, digest) for vec_id, _, code, *errors in encoded
    )
    assert collect_sorted_rows(queries.embedding_codes(spark, sample_dir)) == expected
