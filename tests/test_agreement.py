"""Compare pair counts and samples derived from cohort sizes with a full enumeration of pairs."""

from __future__ import annotations

from collections import Counter

import pytest

from placematch.plans import evaluation, learning, sql
from tests.awkward_data import write_edge_case_tables
from tests.support import fsq, osm, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    return sorted(zip(*run_sql(data_dir, query).to_pydict().values()))


def test_agreement_pattern_counts_are_exact_for_skewed_cells(
    spark, awkward, tiny_slices
):
    query = f"""
        SELECT distance_km < 0.01, category_score = 1, phone_website_score = 1, name_jaccard >= 0.5,
               count(*)
        FROM ({sql.build_query("wide_pairs")}) WHERE distance_km < 0.025 GROUP BY ALL
    """
    patterns_df = learning.unsupervised_match_model(spark, awkward).drop("probability")
    assert collect_sorted_rows(patterns_df) == run_reference_query(awkward, query)


def test_review_sample_is_independent_of_skew_handling(spark, awkward, request):
    baseline = collect_sorted_rows(evaluation.review_sample(spark, awkward))
    request.getfixturevalue("tiny_slices")
    assert collect_sorted_rows(evaluation.review_sample(spark, awkward)) == baseline
    query = f"""
        SELECT least(floor(2 * score), 5)::INT, fsq_id, osm_type, osm_id
        FROM ({sql.build_query("place_pair_scores")})
        ANTI JOIN (FROM match_labels WHERE is_match IS NOT NULL) USING (fsq_id, osm_type, osm_id)
    """
    eligible = run_reference_query(awkward, query)
    assert {row[0]: row[2] for row in baseline} == Counter(row[0] for row in eligible)
    assert len({(row[0], *row[3:6]) for row in baseline} & set(eligible)) == len(
        baseline
    )


def test_review_sample_is_uniform_across_dense_and_sparse_places(spark, tmp_path):
    """Half of all pairs belong to 4 co-located places, the rest to 2,000 widely spaced ones."""
    fsq_rows = [fsq(f"busy{n}") for n in range(4)] + [
        fsq(f"f{n}", n * 99) for n in range(1, 2_001)
    ]
    osm_rows = [osm(-n) for n in range(500)] + [osm(n, n * 99) for n in range(1, 2_001)]
    data_dir = write_tables(tmp_path, fsq_raw=fsq_rows, osm_raw=osm_rows)
    sample = evaluation.review_sample(spark, data_dir, size=800).collect()
    dense_counts = Counter(
        row.fsq_id for row in sample if row.fsq_id.startswith("busy")
    )
    assert len(sample) == 800 and dense_counts.total() == pytest.approx(400, abs=45)
    assert list(dense_counts.values()) == pytest.approx([100] * 4, abs=30)
