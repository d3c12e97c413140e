"""Tests for the on-disk size of feature tables."""

from __future__ import annotations

import numpy as np

from placematch.embeddings.encoders import DIMENSIONS, HashedTrigramEncoder
from placematch.matching.features import store_features
from placematch.plans.inputs import default_encoder
from placematch.sources.tables import read_table
from tests.support import fsq, random_global_points, write_tables


def test_stored_features_are_smaller_than_default_parquet(spark, area, tmp_path):
    rows = [
        fsq(f"{i}", name=f"{point}")
        for i, point in enumerate(random_global_points(5, 3000))
    ]
    raw_df = read_table(spark, write_tables(tmp_path / "data", fsq_raw=rows), "fsq_raw")
    store_features(area, "fsq", raw_df, HashedTrigramEncoder()).write.parquet(
        str(tmp_path / "plain")
    )
    stored_bytes, default_bytes = (
        sum(file.stat().st_size for file in (tmp_path / folder).rglob("part-*.parquet"))
        for folder in ("area", "plain")
    )
    assert 0 < stored_bytes < 0.8 * default_bytes


def store_features_and_measure_bytes(
    spark, area, tmp_path, vectors: np.ndarray, name_templates: list[str]
) -> int:
    """Store one place per token and name template, verify the embeddings and return the size in bytes."""
    token_ids = range(len(vectors))
    data_dir = write_tables(
        tmp_path / "data",
        fsq_raw=[
            fsq(f"{i}/{template}", name=template.format(i))
            for template in name_templates
            for i in token_ids
        ],
        token_vectors=[
            {"token": f"w{i}", "vec": vectors[i].tolist()} for i in token_ids
        ],
    )
    raw_df = read_table(spark, data_dir, "fsq_raw")
    encoder = default_encoder(spark, data_dir)
    stored = (
        store_features(area, "fsq", raw_df, encoder).select("id", "embedding").toArrow()
    )
    assert (
        len(set(stored["id"].to_pylist()))
        == len(stored)
        == len(vectors) * len(name_templates)
    )
    expected = vectors[
        [int(place_id.split("/")[0]) for place_id in stored["id"].to_pylist()]
    ]
    expected = expected / np.linalg.norm(expected, axis=1, keepdims=True)
    np.testing.assert_allclose(
        np.stack(stored["embedding"].to_numpy()), expected, rtol=1e-6
    )
    return sum(
        file.stat().st_size for file in (tmp_path / "area").rglob("part-*.parquet")
    )


def test_duplicate_embeddings_in_non_adjacent_rows_are_compressed(
    spark, area, tmp_path, monkeypatch
):
    # Skip repartitioning so the rows stay in one task, as they would for a split of a large input.
    monkeypatch.setattr("placematch.matching.features.spread", lambda df: df)
    vectors = (
        np.random.default_rng(1).normal(size=(1500, DIMENSIONS)).astype(np.float32)
    )
    name_templates = ["w{}", "W{}", " w{}!"]
    assert (
        store_features_and_measure_bytes(spark, area, tmp_path, vectors, name_templates)
        < 1.3 * vectors.nbytes
    )


def test_repeated_values_within_an_embedding_are_compressed(spark, area, tmp_path):
    vectors = (
        np.random.default_rng(2)
        .normal(0, 16, (3000, DIMENSIONS))
        .round()
        .astype(np.float32)
    )
    assert (
        store_features_and_measure_bytes(spark, area, tmp_path, vectors, ["w{}"])
        < 0.55 * vectors.nbytes
    )
