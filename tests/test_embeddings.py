from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from placematch.embeddings import (
    DIMENSIONS,
    HashedTrigramEncoder,
    SentenceModelEncoder,
    sentence_model,
    word_vector_encoder,
)
from placematch.embeddings.arrays import to_list_array
from placematch.embeddings.search import BlockingConfig
from placematch.errors import BadInputError
from placematch.models import name_clusters
from placematch.plans import blocking, features, learning, sql
from placematch.session import create_literal_df
from tests.support import collect_sorted_rows, run_sql


def vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (DIMENSIONS - len(leading_values))]


@pytest.fixture(params=["broadcast", "joined"])
def encoder(request, spark):
    token_vectors = {
        "red": vector(3),
        "кафе": vector(0, 2),
        "anti": vector(-3),
        "": vector(9),
    }
    token_vectors |= {
        "short": [1.0],
        "nan": vector(float("nan")),
        "gap": vector(1, None),
    }
    vectors_df = create_literal_df(
        spark, token_vectors.items(), "token string, vec array<float>"
    )
    return word_vector_encoder(vectors_df, 100 if request.param == "broadcast" else 0)


@pytest.fixture(scope="module")
def true_vectors(sample_dir) -> dict[str, np.ndarray]:
    rows = run_sql(sample_dir, sql.build_query("name_vectors")).to_pylist()
    return {row["name"]: np.array(row["vector"] or vector()) for row in rows}


def test_name_embedding_is_normalized_sum_of_known_word_vectors(spark, encoder):
    expected = {
        "RED-Кафе кафе": (3, vector(0.6, 0.8)),
        "red " * 500 + "unknown": (500, vector(1)),
        "red anti": (2, vector()),
        "short nan gap!": (0, vector()),
        "": (0, vector()),
    }
    rows = encoder.encode_distinct(
        create_literal_df(spark, zip(expected), "name string")
    ).collect()
    assert {
        row.name: (row.known_words, pytest.approx(row.embedding)) for row in rows
    } == expected


def test_cosine_similarity_of_name_pairs(spark, encoder):
    cases = [("red!", "кафе Red кафе", 0.6), ("red", "anti", -1.0), (None, "red", 0.0)]
    pairs_df = create_literal_df(spark, cases, "a string, b string, expected double")
    rows = encoder.with_cosine(pairs_df, "a", "b").collect()
    assert [row.name_cosine for row in rows] == pytest.approx(
        [row.expected for row in rows]
    )
    assert len(rows) == len(cases)


def test_hashed_trigrams_reflect_spelling_similarity(spark):
    cases = [
        (1, "Elm Bakery", "ELM-bakery"),
        (2, "Elm Bakery", "Elm Bakers"),
        (3, "Elm", None),
    ]
    pairs_df = create_literal_df(spark, cases, "case int, a string, b string")
    same_row, typo_row, null_row = collect_sorted_rows(
        HashedTrigramEncoder().with_cosine(pairs_df, "a", "b")
    )
    assert (
        same_row[-1] == pytest.approx(1)
        and 0.7 < typo_row[-1] < 1
        and null_row[-1] == 0
    )


def test_sentence_pooling_covers_every_window_and_skips_padding():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    model = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [np.eye(DIMENSIONS)[inputs["input_ids"][:, :2]]],
    )
    pooled = sentence_model.mean_pool_embeddings(
        model, tokenizer, ["a a a b b b b", "b", ""], 2
    )
    np.testing.assert_allclose(
        pooled, [vector(0, 0.6, 0.8), vector(0, 0, 1), vector()], atol=1e-6
    )


def test_missing_sentence_model_raises_error(spark, tmp_path):
    with pytest.raises(BadInputError, match="model.onnx"):
        SentenceModelEncoder(spark, str(tmp_path))


def test_name_embeddings_match_reference_sql(spark, sample_dir, true_vectors):
    actual = features.name_embeddings(spark, sample_dir).toArrow().to_pydict()
    assert sorted(actual["name"]) == sorted(true_vectors)
    expected = [true_vectors[name] for name in actual["name"]]
    np.testing.assert_allclose(actual["embedding"], expected, atol=1e-6)


@pytest.mark.parametrize(
    "setting", [BlockingConfig(), BlockingConfig(512, 2), BlockingConfig(4096, 2)]
)
def test_nearest_names_recall(spark, sample_dir, true_vectors, setting):
    fsq_names, osm_names = (
        run_sql(sample_dir, f"SELECT DISTINCT name FROM {table}")["name"]
        .drop_null()
        .to_pylist()
        for table in ("fsq_raw", "osm_raw")
    )
    osm_vectors = np.array([true_vectors[name] for name in osm_names])
    cosines_by_name = defaultdict(list)
    result_df = blocking.nearest_names_by_embedding(spark, sample_dir, blocking=setting)
    for row in sorted(result_df.collect()):
        true_cosine = true_vectors[row.fsq_name] @ true_vectors[row.osm_name]
        assert row.cosine >= 0.8 and row.cosine == pytest.approx(true_cosine, abs=1e-6)
        cosines_by_name[row.fsq_name].append(row.cosine)
        assert row.neighbor_no == len(cosines_by_name[row.fsq_name]) <= 3
    hits = expected_hits = 0
    for name in fsq_names:
        assert cosines_by_name[name] == sorted(cosines_by_name[name], reverse=True)
        top_cosines = [
            cosine
            for cosine in np.sort(osm_vectors @ true_vectors[name])[-3:]
            if cosine >= 0.8
        ]
        expected_hits += len(top_cosines)
        hits += sum(cosine >= top_cosines[0] - 1e-6 for cosine in cosines_by_name[name])
    assert hits >= 0.96 * expected_hits > 0


def test_name_clusters_converge_and_are_deterministic(
    spark, sample_dir, area, true_vectors
):
    rows = collect_sorted_rows(
        learning.name_embedding_clusters(spark, sample_dir, area=area)
    )
    assert [name for name, _ in rows] == sorted(
        n for n, v in true_vectors.items() if v.any()
    )
    points = np.array([true_vectors[name] for name, _ in rows])
    cluster_ids, labels = np.unique(
        [cluster_id for _, cluster_id in rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
    assert set(cluster_ids) <= set(range(40)) and (nearest == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.85 * (
        (points - points.mean(0)) ** 2
    ).sum()
    assert area.table("name_cluster_centres").count() == 40
    assert (
        collect_sorted_rows(learning.name_embedding_clusters(spark, sample_dir)) == rows
    )


@pytest.mark.parametrize(
    "vectors", [[], [vector()], [vector(1), vector(1), vector(0, 1)]]
)
def test_fewer_embeddings_than_clusters(spark, vectors):
    embeddings_df = create_literal_df(
        spark, zip("abc", vectors), "name string, embedding array<float>"
    )
    assigned = name_clusters.with_cluster(
        embeddings_df, name_clusters.fit_centres(embeddings_df, 40)
    ).collect()
    clusters = {row.cluster_no for row in assigned} - {None}
    assert len(clusters) == len({tuple(values) for values in vectors if any(values)})


def test_centroids_are_fitted_on_all_names(spark, caplog):
    """The data has two large clusters and a single outlier that sampling would miss."""
    points = np.zeros((30_001, DIMENSIONS), np.float32)
    labels = np.append(np.arange(30_000) % 2, 2)
    points[np.arange(len(points)), labels] = 1
    points[:, 3] = np.random.default_rng(0).normal(0, 0.003, len(points))
    names = np.arange(len(points)).astype(str)
    table = pa.table({"name": names, "embedding": to_list_array(points)})
    embeddings_df = spark.createDataFrame(table).checkpoint()
    centroids = [
        centroid
        for _, centroid in name_clusters.fit_centres(
            embeddings_df, 3, max_passes=1
        ).collect()
    ]
    means = [points[labels == label].mean(axis=0, dtype=float) for label in range(3)]
    np.testing.assert_allclose(sorted(centroids, reverse=True), means, atol=1e-7)
    assert "not settled" in caplog.text
