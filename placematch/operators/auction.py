"""Maximum-weight bipartite matching using a distributed auction algorithm with epsilon scaling.

The nodes on one side (bidders) bid for the nodes on the other (items). Each round has two phases:

1. All edges are valued at the current prices, and each bidder shortlists its best offers. A bidder
   is satisfied if its assignment, or staying unassigned, is within the bid step (epsilon) of its
   best offer.
2. The items are split into partitions of bounded size (the ``room`` column), each solved by one
   task. Unsatisfied bidders bid in the partition of their best offer, raising its prices. A bidder
   that ends up a bid step worse off than with an offer from another partition drops out and bids
   again in the next round.

When all bidders are satisfied, the total weight is within one step per node of the optimum. The
step then shrinks and the sides swap roles (a reverse auction), which lowers the prices of items
that are no longer in demand. Large steps move prices far in few rounds, and small steps make the
result exact (Bertsekas and Castañon, 1993).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from placematch.operators import skew
from placematch.operators.groups import map_groups
from placematch.operators.market import NO_ITEM, Market
from placematch.operators.ranking import top_per_group, add_exclusive_prefix_sum
from placematch.operators.skew import lookup_join
from placematch.session import (
    materialize,
    repartition_for_compute,
    materialize_as_parquet,
    create_literal_df,
)

log = logging.getLogger(__name__)

OFFERS_PER_PARTITION = 250_000

# Number of offers shortlisted for each unit that a bidder can assign to a different item.
_SHORTLIST_SIZE = 32
# Prune offers before sorting if they exceed both shortlist and partition capacity by this factor.
_DENSE = 8

# Initial and final bid steps as fractions of the maximum weight, and the scaling factor.
_FIRST_STEP = 1 / 8
_LAST_STEP = 1e-10
_SHRINKAGE = 4
_ROUNDING_MARGIN = 1.01

# Offers less than this fraction of a step apart are shortlisted in a per-bidder pseudo-random
# order. Otherwise bidders with similar weights would all contend for the same few items.
_JITTER = 0.45

_GOLDEN_RATIO = (5**0.5 - 1) / 2
_ASSIGNMENTS_SCHEMA = (
    "bidder bigint, item bigint, weight double, times bigint, price double"
)


def auction(
    edges: DataFrame,
    spots: DataFrame | None = None,
    room_offers: int = OFFERS_PER_PARTITION,
) -> DataFrame:
    """Compute a maximum-weight matching of materialized edges.

    Returns ``component``, ``left``, ``right``, ``weight`` and ``times`` for each matched edge. A
    node can be matched up to ``left_size`` or ``right_size`` times. The total weight is optimal to
    within 1e-10 of the maximum edge weight per node. Each task holds at most roughly
    ``room_offers`` edges, and the driver collects one scalar per round.

    A component that spans several partitions converges in fewer rounds if neighbours are
    co-located. ``spots`` optionally maps each node's ``key`` to a locality sort key, ``spot``.
    """
    edges = edges.filter("weight > 0")
    nodes = _build_nodes(edges, spots, room_offers)
    stat_exprs = (
        "count(*)",
        "max(highest)",
        "max(side_load)",
        "sum(degree)",
        "sum(load)",
    )
    stats = (stat or 0 for stat in nodes.selectExpr(*stat_exprs).first())
    n_nodes, max_weight, max_load, n_offers, n_shortlisted = stats
    state = _AuctionState(
        edges=_index_edges(edges, nodes),
        nodes=nodes,
        deals=create_literal_df(edges.sparkSession, [], _ASSIGNMENTS_SCHEMA),
        room_offers=room_offers,
        can_overflow=max_load > room_offers,
        is_dense=n_offers > _DENSE * max(n_shortlisted, room_offers),
        few_nodes=n_nodes <= skew.MAX_BROADCAST_ROWS,
    )
    step = max_weight * _FIRST_STEP
    min_step = max_weight * _LAST_STEP
    converged_sides = 0
    for round_no in count():
        offers = state.offers(
            step, _JITTER * step if step > min_step else 0.0, round_no
        )
        max_regret = offers.agg(F.max("regret")).first()[0] or 0.0
        log.debug(
            "auction round %d: step %.3g, largest regret %.3g",
            round_no,
            step,
            max_regret,
        )
        if max_regret > step * _ROUNDING_MARGIN:
            state = state.after_bids(offers, step)
            continue
        converged_sides = (
            converged_sides + 1 if max_regret <= min_step * _ROUNDING_MARGIN else 0
        )
        if converged_sides == 2:
            return state.chosen_edges()
        state = state.with_sides_swapped(offers)
        step = max(step / _SHRINKAGE, min_step)


def _build_nodes(
    edges: DataFrame, spots: DataFrame | None, room_offers: int
) -> DataFrame:
    """Build the node table with each ``node``'s capacity (``units``) and offer count (``load``).

    ``start`` is the offset of a node's offers within its side. ``lanes`` is the number of distinct
    partners a node can have at once, and each lane has its own shortlist. A node whose shortlists
    would overflow a partition is split into several shards that share its units.
    """
    endpoints_sql = "stack(2, true, left, left_size, false, right, right_size) AS (is_left, key, size)"
    nodes = edges.selectExpr("component", "weight", endpoints_sql).groupBy(
        "component", "is_left", "key"
    )
    nodes = nodes.agg(
        *map(expr, ["max(size) size", "count(*) degree", "max(weight) highest"])
    )
    n_shards_sql = (
        f"ceil(least(size, degree) / {max(room_offers // _SHORTLIST_SIZE, 1)})"
    )
    nodes = (
        nodes.withColumn("share", expr(f"explode(sequence(0, {n_shards_sql} - 1))"))
        .withColumn("units", expr(f"(size + share) div {n_shards_sql}"))
        .withColumn("lanes", least("units", "degree"))
        .withColumn("load", least("degree", col("lanes") * _SHORTLIST_SIZE))
    )
    with_sort_key = (
        nodes.selectExpr("*", "0 spot")
        if spots is None
        else nodes.join(spots, "key", "left")
    )
    side_keys = ["component", "is_left"]
    with_offsets = add_exclusive_prefix_sum(
        materialize(with_sort_key), side_keys, ["spot", "key"], col("load"), "start"
    )
    side_loads = with_offsets.groupBy(*side_keys).agg(F.sum("load").alias("side_load"))
    initial_columns = {"node": monotonically_increasing_id(), "price": lit(0.0)}
    return materialize(
        lookup_join(with_offsets, side_loads, side_keys)
        .drop("spot")
        .withColumns(initial_columns)
    )


def _index_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace endpoint keys with node ids and hash each edge to a lane of each endpoint."""
    edges = edges.select("left", "right", "weight")
    for endpoint, role in (("left", "bidder"), ("right", "item")):
        node_ids = nodes.select("key", "node", "lanes").toDF(
            endpoint, role, f"{role}_lanes"
        )
        edges = lookup_join(edges, node_ids, [endpoint], "inner").drop(endpoint)
    lane_exprs = (
        f"pmod(hash(bidder, item), {role}_lanes) {role}_lane"
        for role in ("bidder", "item")
    )
    indexed = edges.selectExpr("bidder", "item", "weight", *lane_exprs)
    return materialize_as_parquet(repartition_for_compute(indexed, "bidder", "item"))


@dataclass(frozen=True)
class _AuctionState:
    """Materialized state between rounds. A bidder's ``price`` is unused until the sides swap."""

    edges: DataFrame
    nodes: DataFrame
    deals: DataFrame
    room_offers: int
    can_overflow: bool
    is_dense: bool
    few_nodes: bool

    def offers(self, step: float, jitter: float, number: int) -> DataFrame:
        """Return shortlisted and assigned edges with the endpoint data that their partitions need."""
        # Shift partition boundaries every round so that competing items do not stay separated.
        shift = int(number * _GOLDEN_RATIO % 1 * self.room_offers)
        partition_sql = f"xxhash64(component, (start + {shift}) % side_load div {self.room_offers}) AS room"
        items = self.nodes.selectExpr(
            "node AS item", "price", "units AS supply", partition_sql
        )
        valued_edges = self._join(self.edges, items.select("item", "price")).withColumn(
            "appeal",
            expr(f"weight - price + {jitter}D * (hash(item, bidder) / {2**32} + 0.5)"),
        )
        valued_edges = (
            self._with_floors(valued_edges)
            if self.is_dense
            else valued_edges.selectExpr("*", "0D floor")
        )
        lane_keys = ["bidder", "bidder_lane"]
        order = [desc("appeal"), "item"]
        shortlists = top_per_group(
            valued_edges.filter("appeal >= floor"),
            lane_keys,
            order,
            _SHORTLIST_SIZE,
            "rank",
        )
        # The ``appeal`` of a shortlist's last entry is an upper bound on any excluded offer's value.
        upper_bound_sql = f"if(rank = {_SHORTLIST_SIZE}, appeal, floor) AS unlisted"
        edge_columns = ["bidder", "item", "weight"]
        candidates = shortlists.selectExpr(
            *edge_columns, "0L AS times", upper_bound_sql
        )
        candidates = self._join(
            candidates.union(self.deals.selectExpr(*edge_columns, "times", "0D")), items
        )
        candidates = self._join(
            candidates, self.nodes.selectExpr("node AS bidder", "units AS demand")
        )
        merged = repartition_for_compute(candidates, "bidder").groupBy(
            candidates.drop("times", "unlisted").columns
        )
        merged = merged.agg(
            F.sum("times").alias("times"), F.max("unlisted").alias("unlisted")
        )
        return materialize(_with_bidder_decisions(merged, step * _ROUNDING_MARGIN))

    def after_bids(self, offers: DataFrame, step: float) -> _AuctionState:
        """Run the auction in every partition and return the updated state."""
        admitted = offers.filter("is_present")
        max_offers = 2 * self.room_offers
        if self.can_overflow:
            admitted = top_per_group(
                admitted, ["room"], ["urgency", "lot", "item"], max_offers, "turn"
            )
        run_partition = partial(
            _run_partition_auction, step=step, most_offers=max_offers
        )
        assignments = materialize(
            map_groups(
                admitted,
                "room",
                ["lot", "bidder", "item"],
                run_partition,
                _ASSIGNMENTS_SCHEMA,
            )
        )
        prices = (
            assignments.select("item", "price").distinct().toDF("node", "new_price")
        )
        return replace(
            self, deals=assignments, nodes=self._repriced(prices, otherwise="price")
        )

    def with_sides_swapped(self, offers: DataFrame) -> _AuctionState:
        """Swap bidders and items, pricing each former bidder at its expected profit."""
        profits = (
            offers.filter("is_best")
            .select("bidder", "profit")
            .toDF("node", "new_price")
        )
        reversed_edges = self.edges.toDF(
            "item", "bidder", "weight", "item_lane", "bidder_lane"
        )
        return replace(
            self,
            edges=reversed_edges.select(self.edges.columns),
            deals=self.deals.withColumns(
                {"bidder": col("item"), "item": col("bidder")}
            ),
            nodes=self._repriced(profits, otherwise="0D"),
        )

    def chosen_edges(self) -> DataFrame:
        bidders = self.nodes.selectExpr(
            "node AS bidder", "component", "is_left", "key AS a"
        )
        items = self.nodes.selectExpr("node AS item", "key AS b")
        endpoints = expr("if(is_left, a, b) AS left"), expr(
            "if(is_left, b, a) AS right"
        )
        with_keys = self.deals.join(bidders, "bidder").join(items, "item")
        return with_keys.groupBy("component", *endpoints, "weight").agg(
            F.sum("times").alias("times")
        )

    def _with_floors(self, valued_edges: DataFrame) -> DataFrame:
        """Add ``floor``, a lower bound on the ``appeal`` needed to be shortlisted.

        Offers are hashed into one bucket per shortlist slot, so enough offers to fill a shortlist
        reach the smallest bucket maximum.
        """
        buckets = valued_edges.groupBy(
            "bidder", "bidder_lane", pmod(xxhash64("item"), _SHORTLIST_SIZE)
        )
        bucket_maxima = buckets.agg(F.max("appeal").alias("top")).groupBy("bidder")
        floor_sql = (
            f"if(count(*) < {_SHORTLIST_SIZE}, 0, greatest(min(top), 0)) AS floor"
        )
        return self._join(valued_edges, bucket_maxima.agg(expr(floor_sql)))

    def _repriced(self, prices: DataFrame, otherwise: str) -> DataFrame:
        price = expr(f"nvl(new_price, {otherwise})")
        joined = self._join(self.nodes, prices, "left")
        return materialize(joined.withColumn("price", price).drop("new_price"))

    def _join(
        self, df: DataFrame, node_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with at most one row per node, using its first column as the key."""
        join_keys = node_lookup.columns[:1]
        if self.few_nodes:
            return df.join(broadcast(node_lookup), join_keys, how)
        return lookup_join(df, node_lookup, join_keys, how)


def _with_bidder_decisions(offers: DataFrame, step: float) -> DataFrame:
    """Add the columns that determine each bidder's next bids.

    ``profit`` is the bidder's maximum possible gain per unit, and ``regret`` is its shortfall from
    that. ``kept`` counts the assigned units within one step of ``profit``, and ``wanted`` the units
    to bid for in the partition of the best offer. ``outside`` is the maximum gain available outside
    an offer's partition.
    """
    bidder_window = "OVER (PARTITION BY bidder)"
    projections = [
        {"value": "weight - price", "lot": "xxhash64(bidder)"},
        {
            "best": f"max(struct(value, room, item)) {bidder_window}",
            "unlisted": f"max(unlisted) {bidder_window}",
        },
        {"profit": "greatest(best.value, unlisted)", "is_best": "item = best.item"},
        {"kept": f"if(profit - value > {step}D, 0, times)"},
        {
            "regret": f"greatest(if(times > 0, profit - value, 0),"
            f" if(sum(times) {bidder_window} < demand, profit, 0))",
            "wanted": f"if(room = best.room AND profit > {step}D, demand - sum(kept) {bidder_window}, 0)",
            "outside": "greatest(unlisted, if(room = best.room,"
            f" max(if(room = best.room, 0, value)) {bidder_window}, best.value))",
        },
        {
            "is_present": "wanted > 0 OR sum(kept) OVER (PARTITION BY bidder, room) > 0",
            "urgency": "CASE WHEN kept > 0 THEN -2 WHEN wanted > 0 AND is_best THEN -1"
            " ELSE profit - value END",
        },
    ]
    for columns in projections:
        offers = offers.withColumns({name: expr(sql) for name, sql in columns.items()})
    return offers.drop("best", "unlisted", "times", "demand")


def _run_partition_auction(
    admitted: Iterable, step: float, most_offers: int
) -> Iterator[tuple]:
    """Yield the assignments of one partition. Each bidder's offers must be contiguous."""
    offers = list(admitted)
    # A full partition may have dropped offers, but only those further from their bidder's best.
    is_full = len(offers) >= most_offers
    min_dropped_gap = (
        max(0.0, *(offer.urgency for offer in offers)) if is_full else float("inf")
    )
    market, pending_units, weights = Market(), {}, {}
    for bidder, bidder_offers in groupby(offers, attrgetter("bidder")):
        bidder_offers = list(bidder_offers)
        profit, wanted_units, outside_value = (
            bidder_offers[0].profit,
            bidder_offers[0].wanted,
            bidder_offers[0].outside,
        )
        reservation_value = max(
            max(outside_value, profit - min_dropped_gap) - step, 0.0
        )
        weights[bidder] = {NO_ITEM: reservation_value} | {
            offer.item: offer.weight for offer in bidder_offers
        }
        for offer in bidder_offers:
            market.put_up(offer.item, offer.supply, offer.price)
        if wanted_units:
            market.options[bidder, "new"], pending_units[bidder, "new"] = (
                weights[bidder],
                wanted_units,
            )
        # An assigned bidder ignores offers that are better by less than a step. Units close to that
        # limit form a separate group; otherwise its other units would be just as easy to outbid.
        for status, is_marginal in (("settled", False), ("restless", True)):
            assigned = [
                o
                for o in bidder_offers
                if o.kept and (profit - o.value > step / 2) == is_marginal
            ]
            if assigned:
                min_value = min(offer.value for offer in assigned)
                market.options[bidder, status] = {
                    item: min(weight, min_value + market.price[item])
                    for item, weight in weights[bidder].items()
                }
            for offer in assigned:
                market.hand_over(offer.item, (bidder, status), offer.kept)
    for bidder_key, units in pending_units.items():
        market.admit(bidder_key, units)
    for (bidder, _), item, units in market.deals():
        yield bidder, item, weights[bidder][item], units, market.price[item]
