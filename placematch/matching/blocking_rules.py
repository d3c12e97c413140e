"""Select blocking rules that cover most known matches with few comparisons.

A rule selects the pairs that satisfy one or two simple predicates. Its cost is computed from block
sizes, and its coverage from the agreement patterns of the known matches. Candidate pairs are
generated only for the chosen rules, so their number is bounded by the budget.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from placematch.functions.geo import distance_km
from placematch.functions.reuse import settled
from placematch.functions.scores import agrees
from placematch.matching.places import FSQ_ID, OSM_ID, PAIR_ID, Snapshots
from placematch.operators.skew import salted_join, lookup_join
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import (
    run_in_parallel,
    materialize,
    materialize_all,
    create_literal_df,
    union_all,
)

# Blocking predicates: SQL for values that must be equal and non-empty, and radii in kilometres.
EQUALITY_TESTS = {
    "category": "category",
    "name": "match_name",
    "phone": "phone",
    "website": "website",
    "word": "substring_index(match_name, ' ', 1)",
}
DISTANCE_TESTS_KM = {"near100": 0.1, "near25": 0.025}

_SIDES = ("fsq", "osm")
_BLOCK_KEY = ["key", "high", "low"]
_PAIRS_SCHEMA = (
    "fsq_id string, osm_type string, osm_id bigint, step_no int, rule_name string"
)


@dataclass(frozen=True)
class BlockingRule:
    tests: tuple[str, ...]

    @property
    def name(self) -> str:
        return "+".join(self.tests)

    @property
    def equal(self) -> tuple[str, ...]:
        return tuple(test for test in self.tests if test in EQUALITY_TESTS)

    @property
    def radius_km(self) -> float | None:
        return min(
            (
                DISTANCE_TESTS_KM[test]
                for test in self.tests
                if test in DISTANCE_TESTS_KM
            ),
            default=None,
        )

    def selects(self) -> Column:
        """Return the rule's condition on pairs of ``prepare_blocking_places`` rows; never null."""
        conditions = [agrees(test) for test in self.equal]
        if self.radius_km:
            distance = distance_km("fsq_lat", "fsq_lon", "osm_lat", "osm_lon")
            conditions.append(coalesce(distance < self.radius_km, lit(False)))
        return reduce(and_, conditions)


@dataclass(frozen=True)
class RuleChoice:
    rule: BlockingRule
    comparisons: int
    new_matches: int


TESTS = sorted([*EQUALITY_TESTS, *DISTANCE_TESTS_KM])
RULES = [BlockingRule(tests) for size in (1, 2) for tests in combinations(TESTS, size)]


def prepare_blocking_places(snapshots: Snapshots) -> list[DataFrame]:
    """Materialize the places of both sources with source-prefixed blocking columns."""
    features = "lat", "lon", "category", "match_name", "phone", "website"
    blocking_cols = {
        test: expr(f"nullif({sql}, '')") for test, sql in EQUALITY_TESTS.items()
    }
    sides = snapshots.fsq(*features), snapshots.osm(*features)
    prepared = (df.withColumns(blocking_cols).drop("match_name") for df in sides)
    return materialize_all(*map(prefixed, prepared, _SIDES))


def count_comparisons(places: Sequence[DataFrame]) -> dict[BlockingRule, int]:
    """Count the pairs that each rule selects."""

    def explode_block_keys(df: DataFrame, side: str, keys: list[tuple]) -> DataFrame:
        """Emit a row per blocking key with no null values, adding its index and 96-bit hash."""
        digests = []
        for key_index, key in enumerate(keys):
            values = [lit(key_index), *(col(f"{side}_{test}") for test in key)]
            digest = struct(
                xxhash64(*values).alias("high"), F.hash(*values).alias("low")
            )
            digests.append(when(reduce(and_, map(isnotnull, values)), digest))
        keyed = df.select("*", posexplode(array(*digests)).alias("key", "digest"))
        return keyed.filter("digest IS NOT NULL").select(*df.columns, "key", "digest.*")

    pair_count = col("fsq_size").cast("decimal(19)") * col("osm_size")

    def count_equality_rule_pairs() -> dict:
        keys = [rule.equal for rule in RULES if not rule.radius_km]
        combined = union_all(
            explode_block_keys(df, side, keys).select(
                *_BLOCK_KEY, lit(side == "fsq").alias("is_fsq")
            )
            for df, side in zip(places, _SIDES)
        )
        sizes = expr("count_if(is_fsq) AS fsq_size"), expr(
            "count_if(NOT is_fsq) AS osm_size"
        )
        key_counts = (
            combined.groupBy(*_BLOCK_KEY)
            .agg(*sizes)
            .groupBy("key")
            .agg(F.sum(pair_count))
            .collect()
        )
        return {(keys[key], None): count for key, count in key_counts}

    def count_radius_rule_pairs() -> dict:
        """Count pairs for all radius rules with one shared spatial join.

        Only crowded cells are split into blocks, so that co-located rows can be pre-aggregated.
        """
        keys = sorted({rule.equal for rule in RULES if rule.radius_km})
        join = RadiusJoin(max(DISTANCE_TESTS_KM.values()), *_SIDES)
        sides = [df.drop(*PAIR_ID) for df in places]
        crowded_cells = join.crowded_cells(*sides)
        sparse_pairs, *crowded_dfs = join.apart_from_crowds(*sides, crowded_cells)
        count_exprs = (
            count_if(reduce(and_, map(agrees, key), lit(True))) for key in keys
        )
        counts = Counter()
        for radius, *per_key in (
            _explode_by_radius(sparse_pairs)
            .groupBy("radius")
            .agg(*count_exprs)
            .collect()
        ):
            counts.update({(key, radius): count for key, count in zip(keys, per_key)})
        if crowded_cells:
            point_counts = (
                explode_block_keys(df, side, keys)
                .groupBy(*_BLOCK_KEY, *join.keys, f"{side}_lat", f"{side}_lon")
                .agg(F.count("*").alias(f"{side}_size"))
                for df, side in zip(crowded_dfs, _SIDES)
            )
            joined = salted_join(
                *materialize_all(*point_counts), [*_BLOCK_KEY, *join.keys]
            )
            grouped = _explode_by_radius(join.within_radius(joined)).groupBy(
                "key", "radius"
            )
            for key, radius, count in grouped.agg(F.sum(pair_count)).collect():
                counts[keys[key], radius] += count
        return dict(counts)

    counts = reduce(
        or_,
        run_in_parallel(
            places[0].sparkSession, count_equality_rule_pairs, count_radius_rule_pairs
        ),
    )
    return {rule: int(counts.get((rule.equal, rule.radius_km), 0)) for rule in RULES}


def _explode_by_radius(pairs: DataFrame) -> DataFrame:
    """Emit each pair once for every blocking ``radius`` that it falls within."""
    exploded = pairs.withColumn(
        "radius", explode(lit(list(DISTANCE_TESTS_KM.values())))
    )
    return exploded.filter("distance_km < radius")


def count_patterns(
    matches: DataFrame, places: Sequence[DataFrame]
) -> dict[frozenset, int]:
    """Count matches between existing places by agreement pattern (the exact set of tests passed)."""
    for df, id_cols in zip(places, (FSQ_ID, OSM_ID)):
        matches = lookup_join(materialize(matches), df, id_cols, "inner")
    pattern = array_compact(
        array(*(when(BlockingRule((t,)).selects(), t) for t in TESTS))
    )
    return {
        frozenset(tests): count
        for tests, count in matches.groupBy(pattern).count().collect()
    }


def choose_rules(
    costs: dict[BlockingRule, int], patterns: dict[frozenset, int], budget: float
) -> list[RuleChoice]:
    """Greedily select the rules with the fewest comparisons per new match, within the budget."""

    def sort_key(choice: RuleChoice) -> tuple:
        rule = choice.rule
        return (
            Fraction(choice.comparisons, choice.new_matches),
            len(rule.tests),
            rule.name,
        )

    chosen = []
    while True:
        candidates = [
            RuleChoice(
                rule,
                cost,
                sum(n for pattern, n in patterns.items() if pattern >= {*rule.tests}),
            )
            for rule, cost in costs.items()
            if cost <= budget
        ]
        best = min(
            (choice for choice in candidates if choice.new_matches),
            key=sort_key,
            default=None,
        )
        if best is None:
            return chosen
        chosen.append(best)
        budget -= best.comparisons
        patterns = {
            pattern: n
            for pattern, n in patterns.items()
            if not pattern >= {*best.rule.tests}
        }


def generate_candidate_pairs(
    places: Sequence[DataFrame], rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return each selected pair with the ``step_no`` and ``rule_name`` of its first matching rule.

    Each rule's pairs are checked against the earlier rules, which deduplicates them without a
    shuffle. Outside crowded cells, all radius rules share one join.
    """
    pair_dfs = [create_literal_df(places[0].sparkSession, [], _PAIRS_SCHEMA)]

    def append_pairs(pairs: DataFrame, *source_rules: BlockingRule) -> None:
        first_step = coalesce(
            *(when(rule.selects(), step_no) for step_no, rule in enumerate(rules, 1))
        )
        numbered = settled(
            pairs.select(*PAIR_ID, first_step.alias("step_no")), "step_no"
        )
        new_pairs = numbered.filter(
            col("step_no").isin([rules.index(rule) + 1 for rule in source_rules])
        )
        rule_name = element_at(lit([rule.name for rule in rules]), col("step_no"))
        pair_dfs.append(new_pairs.withColumn("rule_name", rule_name))

    def equi_join(
        sides: Sequence[DataFrame], rule: BlockingRule, *extra_keys: str
    ) -> DataFrame:
        fsq, osm = (
            df.withColumns({test: col(f"{side}_{test}") for test in rule.equal})
            for df, side in zip(sides, _SIDES)
        )
        for test in rule.equal:
            fsq = fsq.dropna(subset=test)
            osm = osm.dropna(subset=test)
        return salted_join(fsq, osm, [*rule.equal, *extra_keys])

    distinct_rules = list(dict.fromkeys(rules))
    for rule in distinct_rules:
        if not rule.radius_km:
            append_pairs(equi_join(places, rule), rule)
    if radius_rules := [rule for rule in distinct_rules if rule.radius_km]:
        join = RadiusJoin(max(rule.radius_km for rule in radius_rules), *_SIDES)
        crowded_cells = join.crowded_cells(*places)
        sparse_pairs, *crowded_dfs = join.apart_from_crowds(*places, crowded_cells)
        append_pairs(sparse_pairs, *radius_rules)
        if crowded_cells:
            crowded_dfs = materialize_all(*crowded_dfs)
            for rule in radius_rules:
                append_pairs(
                    join.within_radius(equi_join(crowded_dfs, rule, *join.keys)), rule
                )
    return union_all(pair_dfs)
