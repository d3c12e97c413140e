from __future__ import annotations

import random
from functools import partial
from itertools import product

import pytest

from placematch.operators import name_join
from placematch.plans import sql
from placematch.plans.blocking import similar_names_approx
from placematch.session import create_literal_df
from tests.support import collect_sorted_rows, run_sql


def generate_name_variants(seed: int) -> list[str]:
    """Generate base names of 2 to 200 characters, each with a few misspelt and truncated variants."""
    base_rng = random.Random(0)
    variant_rng = random.Random(seed)
    names = {"aaa", "aaaa", "abab", "baba"}
    for length in [*range(2, 30), *range(50, 85, 3), 200]:
        base_name = "".join(base_rng.choices("abcdefgh", k=length))
        for position in variant_rng.choices(range(length), k=2):
            names |= {
                base_name,
                base_name[:position] + "z" + base_name[position:],
                base_name[: length - position // 4],
            }
    return sorted(names)


def jaccard_similarity(left: str, right: str) -> float:
    left_trigrams, right_trigrams = (
        set(zip(name, name[1:], name[2:])) for name in (left, right)
    )
    return len(left_trigrams & right_trigrams) / max(
        len(left_trigrams | right_trigrams), 1
    )


@pytest.mark.parametrize(
    "threshold, width",
    [
        (0.8, 2),
        (0.8, 4),
        (0.5, 2),
        (0.7, 3),
        (1.0, 2),
        (0.5, None),
        (0.8, None),
        (1.0, None),
    ],
)
def test_exact_similarity_joins_match_brute_force(spark, threshold, width):
    prefix_join = partial(name_join.similar_names_by_prefix, width=width)
    similarity_join = prefix_join if width else name_join.similar_names_by_partition
    left = generate_name_variants(1)
    right = generate_name_variants(2)
    name_dfs = (
        create_literal_df(spark, zip(names), "name string") for names in (left, right)
    )
    scored_pairs = ((a, b, jaccard_similarity(a, b)) for a, b in product(left, right))
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert collect_sorted_rows(similarity_join(*name_dfs, threshold)) == expected


@pytest.mark.parametrize("band_width", [4, 6, 8])
def test_minhash_has_high_recall_and_no_false_positives(spark, sample_dir, band_width):
    query = f"""
        SELECT fsq_name, osm_name, jaccard FROM ({sql.build_query("name_overlaps")})
        WHERE jaccard >= 0.7 AND fsq_name <> osm_name
    """
    true_pairs = set(zip(*run_sql(sample_dir, query).to_pydict().values()))
    approx_pairs = collect_sorted_rows(
        similar_names_approx(spark, sample_dir, band_width=band_width)
    )
    assert (
        len(approx_pairs) == len(set(approx_pairs)) and set(approx_pairs) <= true_pairs
    )
    assert len(approx_pairs) >= 0.96 * len(true_pairs)
    assert (
        collect_sorted_rows(
            similar_names_approx(spark, sample_dir, band_width=band_width)
        )
        == approx_pairs
    )
