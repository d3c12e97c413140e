"""Compare learned blocking rules with a brute-force greedy selection over all pairs."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product

import pytest

from placematch.matching.places import PAIR_ID
from placematch.plans import sql
from placematch.plans.learning import learn_blocking_rules
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    fsq,
    haversine_km,
    osm,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def get_matching_rules(a: dict, b: dict) -> list[str]:
    def get_blocking_keys(place: dict) -> dict:
        name = place["match_name"] or ""
        other_keys = {field: place[field] for field in ("category", "phone", "website")}
        return {"name": name, "word": name.split(" ")[0], **other_keys}

    rules = [
        rule
        for rule, value in get_blocking_keys(a).items()
        if value and value == get_blocking_keys(b)[rule]
    ]
    if a["lat"] is not None and b["lat"] is not None:
        metres = 1000 * haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])
        rules += [f"near{radius}" for radius in (25, 100) if metres < radius]
    return sorted(rules)


def compute_reference_blocking_steps(
    data_dir: str, budget_per_place: float
) -> tuple[list, dict]:
    """Return the expected report rows and a mapping from each pair to the first step selecting it."""
    places = run_sql(data_dir, sql.build_query("places")).to_pylist()
    labeled_pairs = run_sql(
        data_dir, sql.build_query("labeled_pair_features")
    ).to_pylist()
    matches = {
        tuple(row[name] for name in PAIR_ID) for row in labeled_pairs if row["is_match"]
    }
    pairs_by_rule = {}
    for a, b in product(
        *([p for p in places if p["source"] == source] for source in ("fsq", "osm"))
    ):
        matching_rules = get_matching_rules(a, b)
        for rule in [*matching_rules, *map("+".join, combinations(matching_rules, 2))]:
            pairs_by_rule.setdefault(rule, set()).add(
                (a["fsq_id"], b["osm_type"], b["osm_id"])
            )
    budget, steps, first_step = budget_per_place * len(places), [], {}
    while candidates := [
        (Fraction(len(pairs), new_matches), rule.count("+"), rule, new_matches)
        for rule, pairs in pairs_by_rule.items()
        if len(pairs) <= budget
        and (new_matches := len(pairs & matches - first_step.keys()))
    ]:
        *_, rule, new_matches = min(candidates)
        budget -= len(pairs_by_rule[rule])
        first_step = dict.fromkeys(pairs_by_rule[rule], len(steps) + 1) | first_step
        recall = len(matches & first_step.keys()) / len(matches)
        steps.append(
            (
                len(steps) + 1,
                rule,
                len(pairs_by_rule[rule]),
                new_matches,
                len(first_step),
                recall,
            )
        )
    return steps, first_step


@pytest.mark.parametrize("budget, is_skewed", [(5, True), (60, False)])
def test_rules_and_pairs_match_brute_force(
    spark, area, tmp_path, request, budget, is_skewed
):
    if is_skewed:
        request.getfixturevalue("tiny_slices")
    data_dir = write_edge_case_tables(tmp_path / "data")
    steps, first_step = compute_reference_blocking_steps(data_dir, budget)
    report_df = learn_blocking_rules(
        spark, data_dir, budget_per_place=budget, area=area
    )
    assert (
        len(steps) > 1
        and collect_sorted_rows(report_df)
        == collect_sorted_rows(area.table("blocking_rules"))
        == steps
    )
    stored_pairs = collect_sorted_rows(area.table("blocked_pairs").drop("rule_name"))
    assert stored_pairs == sorted((*pair, step) for pair, step in first_step.items())


def test_selects_no_rules_without_confirmed_matches(spark, area, tmp_path):
    data_dir = write_tables(tmp_path / "data", fsq_raw=[fsq("a")], osm_raw=[osm(1)])
    assert learn_blocking_rules(spark, data_dir, area=area).isEmpty()
    assert area.table("blocked_pairs").isEmpty()
