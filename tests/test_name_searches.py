"""Tests for name-matching jobs on co-located places with mostly distinct, synthetic names."""

from __future__ import annotations

import logging
import random

import numpy as np
import pytest

from placematch.embeddings import DIMENSIONS, HashedTrigramEncoder, tiles
from placematch.embeddings.threshold_join import (
    find_pivot_candidates,
    cosine_similarity_join,
)
from placematch.embeddings.word_vectors import (
    BroadcastWordEncoder,
    JoinedWordEncoder,
    word_vector_encoder,
)
from placematch.matching import best_partners
from placematch.matching.best_partners import Weights
from placematch.operators import skew
from placematch.plans import evaluation, pairs, sql
from placematch.plans.inputs import default_encoder
from placematch.sources.tables import read_table
from tests.support import assert_same_table, fsq, osm, run_sql, write_tables

STACK_SIZE = 500


def write_colocated_places(output_dir, num_places: int, vocab_size: int = 1_500) -> str:
    """Write places at two locations, most present in both sources under different name variants."""
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    words = sorted(
        {"".join(rng.choices("abdeiklmnorstuvz", k=7)) for _ in range(vocab_size)}
    )
    vectors = {
        word: np_rng.normal(size=DIMENSIONS) * rng.uniform(0.7, 1.3) for word in words
    }
    vectors |= {
        word[::-1]: vectors[word] + np_rng.normal(0, 0.3, DIMENSIONS) for word in words
    }
    vectors |= {"void": np.zeros(DIMENSIONS), "anti": -vectors[words[0]]}
    edge_cases = [
        None,
        "",
        "void",
        "кафе",
        "unknown words",
        f"anti {words[0]}",
        " ".join(words[:40]),
    ]

    def random_name_variant(name: list[str]) -> str | None:
        first, *rest = name
        variants = [name, name[::-1], rest, [first[::-1], *rest], [first[1:], *rest]]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.03
            else " ".join(rng.choice(variants)).title()
        )

    fsq_rows, osm_rows = [], []
    for i in range(num_places):
        category_idx = rng.randrange(4)
        category, name = ["cafe", "bar", "bank", None][category_idx], [
            *rng.sample(words, 2),
            words[category_idx],
        ]
        fsq_phone, osm_phone = (rng.choice([None, None, str(i), "0"]) for _ in range(2))
        offset_m = 30 * (i % 9 == 0)
        fsq_rows.append(
            fsq(
                f"f{i}",
                offset_m,
                name=random_name_variant(name),
                categories=category,
                phone=fsq_phone,
            )
        )
        name = rng.sample(words, 3) if i % 10 == 0 else name
        osm_rows.append(
            osm(
                i,
                offset_m,
                {"phone": osm_phone},
                name=random_name_variant(name),
                amenity=category,
            )
        )
    token_rows = [
        {"token": word, "vec": vector.tolist()} for word, vector in vectors.items()
    ]
    return write_tables(
        output_dir, fsq_raw=fsq_rows, osm_raw=osm_rows, token_vectors=token_rows
    )


@pytest.fixture(scope="module")
def stack(tmp_path_factory) -> str:
    return write_colocated_places(tmp_path_factory.mktemp("stack"), STACK_SIZE)


@pytest.fixture(autouse=True)
def crowded(monkeypatch) -> None:
    monkeypatch.setattr(skew, "PAIRING_SLICE_ROWS", STACK_SIZE // 2)
    monkeypatch.setattr(best_partners, "FEW_COMPARISONS", 0)


def load_distinct_names(spark, data_dir: str) -> list:
    source_dfs = (
        read_table(spark, data_dir, table) for table in ("fsq_raw", "osm_raw")
    )
    return [df.select("name").dropna().distinct() for df in source_dfs]


@pytest.mark.parametrize(
    "has_pivots, threshold", [(True, 0.9), (True, 0.3), (True, 0), (False, 0.7)]
)
def test_cosine_join_matches_brute_force(spark, stack, has_pivots, threshold):
    encoder = default_encoder(spark, stack) if has_pivots else HashedTrigramEncoder()
    name_dfs = load_distinct_names(spark, stack)
    left, right = (encoder.with_embedding(df).toArrow().to_pydict() for df in name_dfs)
    similarities = np.array(left["embedding"]) @ np.array(right["embedding"]).T
    expected = [
        (left["name"][i], right["name"][j])
        for i, j in np.argwhere(similarities >= threshold)
    ]
    actual = cosine_similarity_join(*name_dfs, encoder, threshold).toArrow().to_pydict()
    assert expected and sorted(
        zip(actual["left_name"], actual["right_name"])
    ) == sorted(expected)


def test_cosine_join_prunes_most_comparisons(spark, stack):
    candidates_df = find_pivot_candidates(
        *load_distinct_names(spark, stack), default_encoder(spark, stack), 0.7
    )
    assert candidates_df.count() < 0.02 * STACK_SIZE**2


def test_tiled_join_without_pivots_emits_only_matching_pairs(spark, stack, monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_NAMES", 50)
    encoder, (left_df, right_df) = HashedTrigramEncoder(), load_distinct_names(
        spark, stack
    )
    # Cell 2 has no rows on the right side, and both sides contain null cells.
    left_df = left_df.selectExpr("nullif(length(name) % 4, 3) AS cell", "name")
    right_df = right_df.selectExpr("nullif(length(name) % 4, 3) % 2 AS cell", "name")
    left, right = (
        encoder.with_embedding(df).toArrow().to_pydict() for df in (left_df, right_df)
    )
    match_indices = np.argwhere(
        np.array(left["embedding"]) @ np.array(right["embedding"]).T >= 0.4321
    )
    expected = [
        (left["cell"][i], left["name"][i], right["name"][j])
        for i, j in match_indices
        if left["cell"][i] is not None and left["cell"][i] == right["cell"][j]
    ]
    actual = tiles.find_tiled_matches(
        left_df, right_df, encoder, 0.4321, ["cell"]
    ).collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)

    tile_counts_df = (
        tiles.assign_tiles(left_df, right_df, encoder)
        .groupBy("left_strip", "right_strip")
        .count()
    )
    tile_sizes = [row["count"] for row in tile_counts_df.collect()]
    assert len(tile_sizes) > 50 and max(tile_sizes) < 3 * 50
    assert tiles.find_tiled_matches(left_df, right_df.limit(0), encoder, 0.5).isEmpty()


def test_vocabulary_too_large_to_broadcast_still_yields_pivots(spark, stack):
    vectors_df = read_table(spark, stack, "token_vectors")
    name_dfs = load_distinct_names(spark, stack)
    encoder = word_vector_encoder(vectors_df, max_broadcast_words=2_000)
    assert isinstance(encoder, JoinedWordEncoder)
    assert isinstance(
        encoder.narrowed_to(name_dfs[0].union(name_dfs[1])), BroadcastWordEncoder
    )
    assert isinstance(
        word_vector_encoder(vectors_df, 10).narrowed_to(name_dfs[0]), JoinedWordEncoder
    )
    expected = cosine_similarity_join(
        *name_dfs, default_encoder(spark, stack), 0.7
    ).toArrow()
    for joined_encoder in (encoder, word_vector_encoder(vectors_df, 10)):
        assert_same_table(
            cosine_similarity_join(*name_dfs, joined_encoder, 0.7).toArrow(), expected
        )


@pytest.mark.parametrize(
    "job", [pairs.nearby_embedding_similarity, evaluation.strategy_overlap]
)
def test_job_matches_reference_sql_for_colocated_places(spark, stack, job):
    assert_same_table(
        job(spark, stack).toArrow(), run_sql(stack, sql.build_query(job.__name__))
    )


def test_score_bounds_prune_best_match_search(spark, stack, caplog):
    with caplog.at_level(logging.INFO, best_partners.__name__):
        actual = pairs.weighted_pair_scores(spark, stack).toArrow()
    assert_same_table(actual, run_sql(stack, sql.build_query("weighted_pair_scores")))
    log_records = [
        record for record in caplog.records if record.name == best_partners.__name__
    ]
    assert 0 < sum(record.args[0] for record in log_records) < 0.15 * STACK_SIZE**2


@pytest.mark.parametrize("weights", [Weights(5, 0, 0.1, 0, 3), Weights(contact=-1)])
def test_custom_weights_match_exhaustive_search(spark, stack, monkeypatch, weights):
    actual = pairs.weighted_pair_scores(spark, stack, weights=weights).toArrow()
    monkeypatch.undo()
    assert_same_table(
        actual, pairs.weighted_pair_scores(spark, stack, weights=weights).toArrow()
    )
