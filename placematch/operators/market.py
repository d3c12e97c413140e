"""Shortest augmenting path solver for assignment problems small enough for a single task."""

from __future__ import annotations

import heapq
import math
from collections.abc import Hashable, Iterator
from itertools import count

# Dummy item for staying unassigned. Every bidder can take it, at zero price and unlimited capacity.
NO_ITEM = None


class Market:
    """An assignment with item prices at which every assigned bidder holds a maximum-profit option.

    Prices only increase, and by the minimum needed. An item that reaches capacity stays full.
    """

    def __init__(self):
        self.options: dict[Hashable, dict[Hashable, float]] = {}
        self.price = {NO_ITEM: 0.0}
        self.stock = {NO_ITEM: math.inf}
        self.holders: dict[Hashable, dict[Hashable, int]] = {NO_ITEM: {}}

    def put_up(self, item: Hashable, capacity: int, price: float = 0.0) -> None:
        """Register an item with its capacity and initial price, unless it already exists."""
        if item not in self.price:
            self.price[item], self.stock[item], self.holders[item] = price, capacity, {}

    def hand_over(self, item: Hashable, bidder: Hashable, units: int) -> None:
        """Assign units of an item to a bidder, or release them if ``units`` is negative."""
        self.stock[item] -= units
        if units_held := self.holders[item].pop(bidder, 0) + units:
            self.holders[item][bidder] = units_held

    def admit(self, new_bidder: Hashable, demand: int) -> None:
        """Assign ``demand`` units to a new bidder, reassigning other bidders at minimum cost."""
        while demand:
            path = self._cheapest_chain(new_bidder)
            capacities = (
                self.holders[old_item][bidder] for bidder, old_item, _ in path[:-1]
            )
            flow = min(demand, self.stock[path[0][2]], *capacities)
            for bidder, old_item, _ in path[:-1]:
                self.hand_over(old_item, bidder, -flow)
            for bidder, _, new_item in path:
                self.hand_over(new_item, bidder, flow)
            demand -= flow

    def deals(self) -> Iterator[tuple]:
        """Yield ``(bidder, item, units)`` for each assignment, excluding ``NO_ITEM``."""
        for item, holders in self.holders.items():
            if item is not NO_ITEM:
                yield from ((bidder, item, units) for bidder, units in holders.items())

    def _cheapest_chain(self, new_bidder: Hashable) -> list[tuple]:
        """Find the shortest augmenting path with Dijkstra's algorithm and update the prices.

        Returns the ``(bidder, old_item, new_item)`` reassignments in reverse order.
        """
        price = self.price
        stock = self.stock
        tiebreaker = count()
        heap, costs, prev_bidder, visited, prev_item = (
            [],
            {},
            {},
            {},
            {new_bidder: NO_ITEM},
        )
        frontier = {new_bidder: 0.0}
        end_item = NO_ITEM
        best_cost = math.inf
        while True:
            for bidder, base_cost in frontier.items():
                for item, weight in self.options[bidder].items():
                    cost = base_cost + price[item] - weight
                    if (
                        cost >= best_cost
                        or item in visited
                        or cost >= costs.get(item, math.inf)
                    ):
                        continue
                    costs[item], prev_bidder[item] = cost, bidder
                    if stock[item]:
                        end_item, best_cost = item, cost
                    else:
                        heapq.heappush(heap, (cost, next(tiebreaker), item))
            while heap and heap[0][2] in visited:
                heapq.heappop(heap)
            if not heap or heap[0][0] >= best_cost:
                break
            cost, _, item = heapq.heappop(heap)
            visited[item] = cost
            frontier = {
                bidder: cost + self.options[bidder][item] - price[item]
                for bidder in self.holders[item]
                if bidder not in prev_item
            }
            prev_item |= dict.fromkeys(frontier, item)
        for item, cost in visited.items():
            price[item] += max(best_cost - cost, 0)
        path = [(prev_bidder[end_item], prev_item[prev_bidder[end_item]], end_item)]
        while path[-1][0] != new_bidder:
            item = path[-1][1]
            path.append((prev_bidder[item], prev_item[prev_bidder[item]], item))
        return path
