"""Error bounds of approximate jobs and model quality on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from placematch.models import calibration
from placematch.plans import evaluation, learning, profiling, sql
from placematch.session import create_literal_df
from tests.support import fsq, osm, collect_sorted_rows, run_sql, write_tables


def read_source_rows(data_dir: str, query_name: str, columns: str = "*") -> list[tuple]:
    table = run_sql(data_dir, f"SELECT {columns} FROM ({sql.build_query(query_name)})")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def roc_area(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(scope="module")
def key_counts(sample_dir) -> dict[tuple[str, str], Counter]:
    counts = defaultdict(Counter)
    for kind, value, fsq_count, osm_count in read_source_rows(sample_dir, "key_counts"):
        for source, place_count in (
            ("fsq", fsq_count),
            ("osm", osm_count),
            ("both", fsq_count + osm_count),
        ):
            if place_count:
                counts[source, kind][value] = place_count
    return counts


@pytest.fixture
def unlabeled_dir(tmp_path) -> str:
    """Write a dataset with one pair of name-only places and no labels."""
    return write_tables(
        tmp_path, fsq_raw=[fsq("a", name="Elm")], osm_raw=[osm(1, name="Elm")]
    )


def test_distinct_key_estimates(spark, sample_dir, key_counts, unlabeled_dir):
    rows = profiling.distinct_keys_approx(spark, sample_dir).collect()
    assert len(rows) == 9
    for source, kind, place_count, estimate in rows:
        assert place_count == key_counts[source, kind].total()
        assert estimate == pytest.approx(len(key_counts[source, kind]), rel=0.03)
    sparse_rows = collect_sorted_rows(
        profiling.distinct_keys_approx(spark, unlabeled_dir)
    )
    assert len(sparse_rows) == 9 and sparse_rows[:2] == [
        ("both", "name", 2, 1),
        ("both", "phone", 0, 0),
    ]


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_frequent_key_counts_are_within_error_bounds(
    spark, sample_dir, key_counts, share
):
    rows = profiling.frequent_keys_approx(spark, sample_dir, share=share).collect()
    for kind in ("name", "phone", "website"):
        exact_counts = key_counts["both", kind]
        kind_rows, threshold = [
            row for row in rows if row.key_kind == kind
        ], share * exact_counts.total()
        assert {
            value for value in exact_counts if exact_counts[value] >= threshold
        } <= {row[1] for row in kind_rows}
        for _, value, estimate, kind_total in kind_rows:
            assert (
                kind_total == exact_counts.total()
                and exact_counts[value] >= threshold / 2
            )
            assert abs(estimate - exact_counts[value]) <= threshold / 2


def test_offset_quantiles_are_within_one_percentile(spark, sample_dir):
    distances_by_category = defaultdict(list)
    for category, distance in read_source_rows(
        sample_dir, "matched_places", "f.category, distance_km"
    ):
        distances_by_category[category or ""].append(distance)
        distances_by_category[None].append(distance)
    rows = evaluation.match_offset_quantiles(spark, sample_dir).collect()
    assert len(rows) == len(distances_by_category)
    for category, match_count, *estimates in rows:
        distances = sorted(distances_by_category[category])
        assert match_count == len(distances)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.01) * match_count)
            high = math.ceil((quantile + 0.01) * match_count)
            assert distances[max(low, 1) - 1] <= estimate + 1e-12
            assert estimate - 1e-12 <= distances[min(high, match_count) - 1]


def test_review_sample_is_stratified_unlabeled_and_deterministic(spark, sample_dir):
    labeled_pairs = set(
        read_source_rows(
            sample_dir, "labeled_pair_features", "fsq_id, osm_type, osm_id"
        )
    )
    eligible_by_band = defaultdict(set)
    for *ids, score in read_source_rows(
        sample_dir, "place_pair_scores", "fsq_id, osm_type, osm_id, score"
    ):
        eligible_by_band[min(int(2 * score), 5)] |= {tuple(ids)} - labeled_pairs
    sample = collect_sorted_rows(evaluation.review_sample(spark, sample_dir))
    for band, eligible in eligible_by_band.items():
        rows = [row for row in sample if row[0] == band]
        expected = [(i + 1, len(eligible)) for i in range(min(50, len(eligible)))]
        assert [row[1:3] for row in rows] == expected
        assert len({row[3:6] for row in rows} & eligible) == len(rows)
    assert collect_sorted_rows(evaluation.review_sample(spark, sample_dir)) == sample
    assert (
        collect_sorted_rows(evaluation.review_sample(spark, sample_dir, seed=1))
        != sample
    )


def test_learned_model_outperforms_rule_score_on_held_out_pairs(
    spark, sample_dir, area
):
    rows = learning.learned_match_model(spark, sample_dir, area=area).collect()
    id_columns = "fsq_id, osm_type, osm_id"
    assert sorted(row[:3] for row in rows) == sorted(
        read_source_rows(sample_dir, "wide_pairs", id_columns)
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    rule_scores = {
        row[:3]: row[-1]
        for row in read_source_rows(sample_dir, "labeled_pair_features")
    }
    held_out = [row for row in rows if row.split == "test"]
    labels, probabilities = zip(*((row.is_match, row.probability) for row in held_out))
    rule_auc = roc_area([rule_scores[row[:3]] for row in held_out], labels)
    assert roc_area(probabilities, labels) > max(0.9, rule_auc)
    assert np.mean(np.subtract(probabilities, labels) ** 2) < 0.1
    assert Path(area.path("match_model")).exists()


def test_mixture_model_matches_em_fit_on_individual_pairs(spark, sample_dir):
    columns = (
        "distance_km, category_score = 1, phone_website_score = 1, name_jaccard >= 0.5"
    )
    pairs = read_source_rows(sample_dir, "wide_pairs", columns)
    flags = np.array([(km < 0.01, *rest) for km, *rest in pairs if km < 0.025])
    prior = 0.1
    m_probs = np.full(4, 0.9)
    u_probs = np.full(4, 0.1)
    for _ in range(26):
        match_joint = prior * np.where(flags, m_probs, 1 - m_probs).prod(axis=1)
        posterior = match_joint / (
            match_joint
            + (1 - prior) * np.where(flags, u_probs, 1 - u_probs).prod(axis=1)
        )
        fitted = (
            posterior.mean(),
            np.average(flags, 0, posterior),
            np.average(flags, 0, 1 - posterior),
        )
        prior, m_probs, u_probs = (np.clip(value, 1e-6, 1 - 1e-6) for value in fitted)
    rows = learning.unsupervised_match_model(spark, sample_dir).collect()
    assert sum(row.pairs for row in rows) == len(flags)
    for row in rows:
        pattern_posteriors = posterior[(flags == row[:4]).all(axis=1)]
        assert (row.pairs, row.probability) == (
            len(pattern_posteriors),
            pytest.approx(pattern_posteriors[0]),
        )


def test_categories_are_predicted_from_names(spark, sample_dir):
    rows = learning.predict_missing_category(spark, sample_dir).collect()
    held_out = [row for row in rows if row.split == "test"]
    assert len(held_out) > 500 and all(row.predicted_category for row in rows)
    assert (
        np.mean([row.known_category == row.predicted_category for row in held_out])
        > 0.8
    )
    places = read_source_rows(sample_dir, "places", "place_key, name, category")
    uncategorized_keys = [
        key for key, name, category in places if name and category in (None, "", "nan")
    ]
    assert sorted(row.place_key for row in rows if row.split == "missing") == sorted(
        uncategorized_keys
    )


def test_calibration_pools_non_monotonic_bands(spark):
    labeled_scores = [
        (0.55, True),
        (0.55, False),
        (1.0, False),
        (1.0, False),
        (3.0, True),
    ]
    bands_df = calibration.fit_bands(
        create_literal_df(spark, labeled_scores, "score double, is_match boolean")
    )
    assert [probability for _, probability in collect_sorted_rows(bands_df)] == [
        0.25
    ] * 29 + [1.0]


def test_models_handle_empty_training_data(spark, unlabeled_dir):
    assert (
        0 <= learning.learned_match_model(spark, unlabeled_dir).first().probability <= 1
    )
    assert (
        learning.calibrated_confidence(spark, unlabeled_dir).first().probability is None
    )
    predictions_df = learning.predict_missing_category(spark, unlabeled_dir)
    assert (
        collect_sorted_rows(predictions_df, "split", "predicted_category")
        == [("missing", None)] * 2
    )
