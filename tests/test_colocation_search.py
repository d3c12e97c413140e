"""Tests for finding co-location pattern instances around a single site."""

from __future__ import annotations

from collections import namedtuple

from placematch.analytics import colocations
from tests.support import spy_on_first_argument, metres_to_lat_degrees

Neighbour = namedtuple("Neighbour", "lat lon mask near_lat near_lon near_mask")


def test_neighbour_distances_are_computed_only_for_larger_patterns(monkeypatch):
    masks = {0: 0b0001, 40: 0b0010, -40: 0b0100, 30: 0b1000}
    neighbours = [
        Neighbour(0.0, 0.0, 1, metres_to_lat_degrees(metres), 0.0, mask)
        for metres, mask in masks.items()
    ]
    distance_calls = spy_on_first_argument(monkeypatch, colocations, "_close_to")

    def find_patterns(*candidates: int) -> list[int]:
        cache = colocations._CandidatePatternCache(candidates)
        return [
            pattern
            for *_, pattern in colocations._find_site_patterns(neighbours, cache, 0.05)
        ]

    assert find_patterns(0b0011, 0b0101, 0b0110, 0b10001) == [0b0011, 0b0101]
    assert not distance_calls
    assert find_patterns(0b0111, 0b1011, 0b1111) == [0b1011]
    assert len(distance_calls) == 1
