"""Match places that lost their top candidate to the next available one, even with many co-located places.

In crowded cells each cohort is a queue, and two joined cohorts form a block of pairs scored on
their feature subset. A pair can belong to several blocks, but ranks highest in the one that covers
all its shared features. In regular cells each place is its own queue and each pair its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sha2,
    struct,
    to_json,
)

from placematch.functions import scores
from placematch.functions.geo import distance_km
from placematch.matching.cohorts import Cohorts
from placematch.matching.pairs import NearbyPlaces, with_scores
from placematch.operators.block_matching import (
    count_preceding_edges,
    greedy_block_matching,
)
from placematch.session import materialize_all

# String keys that preserve the sort order of the ids used to rank pairs.
_NODE_KEYS = {
    "fsq": "concat('fsq/', fsq_id)",
    "osm": f"concat('osm/', hex(osm_type), '/', lpad(hex(osm_id ^ {-(2**63)}L), 16, '0'))",
}
_QUEUE_COLUMNS = {"fsq": "left_queue", "osm": "right_queue"}


def match_remaining_places(
    nearby: NearbyPlaces, fsq: DataFrame, osm: DataFrame, taken: DataFrame
) -> DataFrame:
    """Greedily match supported pairs in rank order and return them with scores and ``fsq_rank``.

    The OSM places in ``taken`` cannot be matched again, but still count towards ranks.
    """
    cohorts = Cohorts(nearby.join)
    places = dict(zip(_NODE_KEYS, materialize_all(fsq, osm)))
    regular_pairs, *crowded_sides = nearby.join.apart_from_crowds(
        *places.values(), nearby.crowded
    )
    singletons = with_scores(regular_pairs, nearby.threshold_km).filter(
        scores.can_outrank_supported()
    )
    singletons = singletons.withColumns(
        {_QUEUE_COLUMNS[side]: expr(key) for side, key in _NODE_KEYS.items()}
    )
    singletons, *members = materialize_all(
        _as_blocks(singletons, lit(1)),
        *(
            _assign_queues(cohorts, df, side)
            for df, side in zip(crowded_sides, _NODE_KEYS)
        ),
    )
    queues = (
        df.select(*cohorts.identity(side), _QUEUE_COLUMNS[side]).distinct()
        for df, side in zip(members, _NODE_KEYS)
    )
    cohort_pairs, nodes = materialize_all(
        cohorts.meet(*materialize_all(*queues)).withColumn("times", lit(1)),
        _collect_node_queues(singletons, members),
    )

    def build_blocks(pairs: DataFrame) -> DataFrame:
        scored = with_scores(cohorts.as_pairs(pairs), nearby.threshold_km)
        return _as_blocks(
            scored.filter(scores.can_outrank_supported()), col("times")
        ).union(singletons)

    available_nodes, supported_blocks, competing_blocks = materialize_all(
        nodes.join(taken.selectExpr(f"{_NODE_KEYS['osm']} AS node"), "node", "anti"),
        build_blocks(cohort_pairs).filter("is_supported"),
        build_blocks(cohorts.exactly(cohort_pairs, "times")),
    )
    pairs = greedy_block_matching(available_nodes, supported_blocks)
    pairs = pairs.join(count_preceding_edges(pairs, nodes, competing_blocks), "left")
    for (side, df), join_key in zip(places.items(), ("left", "right")):
        pairs = pairs.join(df.withColumn(join_key, expr(_NODE_KEYS[side])), join_key)
    metrics = {
        "distance_km": distance_km("fsq_lat", "fsq_lon", "osm_lat", "osm_lon"),
        "fsq_rank": expr("int(ahead + 1)"),
    }
    return with_scores(pairs.withColumns(metrics), nearby.threshold_km)


def _assign_queues(cohorts: Cohorts, places: DataFrame, side: str) -> DataFrame:
    """Return one row per ``node`` and cohort, with a 128-bit hash of the cohort key as its queue id."""
    cohort_key = cohorts.identity(side)
    queue_id = (
        sha2(to_json(struct(*cohort_key)), 256)
        .substr(1, 32)
        .alias(_QUEUE_COLUMNS[side])
    )
    return cohorts.members(places, side).select(
        expr(f"{_NODE_KEYS[side]} node"), queue_id, *cohort_key
    )


def _collect_node_queues(singletons: DataFrame, members: list[DataFrame]) -> DataFrame:
    singleton_nodes = singletons.select(
        explode(array(*_QUEUE_COLUMNS.values())).alias("node")
    )
    node_queues = singleton_nodes.withColumn("queue", col("node"))
    for df, queue_column in zip(members, _QUEUE_COLUMNS.values()):
        node_queues = node_queues.union(df.select("node", queue_column))
    return node_queues.groupBy("node").agg(collect_set("queue").alias("queues"))


def _as_blocks(scored: DataFrame, weight: Column) -> DataFrame:
    return scored.select(
        *_QUEUE_COLUMNS.values(),
        (-scores.quantize(col("score"))).alias("level"),
        scores.is_supported().alias("is_supported"),
        weight.alias("times"),
    )
