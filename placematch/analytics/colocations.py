"""Co-location pattern mining: find sets of categories whose places are often all near each other.

Places with the same coordinates form a site, and a set of categories is encoded as a bitmask. A
site can participate in a pattern only if all the pattern's categories occur in its neighbourhood.
Counting such sites gives an upper bound that prunes nearly all patterns. For the remaining
candidates, each site searches its neighbours for a single instance, so instances are never
enumerated. A site skips both the neighbour join and the search if its fine grid cell (``lump``),
whose sites are all mutual neighbours, contains every nearby category. This is typical of dense areas.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import cache, partial
from math import cos, pi, radians, sin

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    struct,
)

from placematch.functions.geo import EARTH_RADIUS_KM, threshold_to_km
from placematch.operators.groups import map_groups
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import RadiusJoin, fine_grid_cell, prefixed
from placematch.session import materialize, create_literal_df

# Limits the size of the (category, category set) count table collected to the driver.
MAX_PATTERN_CATEGORIES = 16

_PATTERN_SCHEMA = (
    "pattern string, pattern_size int, places bigint, participation double"
)
_SITE_COLUMNS = ["lat", "lon"]


def find_colocations(
    places: DataFrame,
    categories: Sequence[str],
    radius_m: float,
    min_participation: float,
) -> DataFrame:
    """Return each ``pattern`` of two or more categories that meets ``min_participation``.

    An instance has one place per category, with all pairwise distances below the radius.
    ``participation`` is the minimum, over the pattern's categories, of the fraction of places that
    belong to an instance. The ``places`` column is the total number of participating places.
    """
    names = sorted(set(categories))
    if len(names) > MAX_PATTERN_CATEGORIES or min_participation <= 0:
        raise ValueError(
            f"use at most {MAX_PATTERN_CATEGORIES} categories and a positive participation"
        )
    min_ratio = Fraction(str(min_participation))
    radius_km = threshold_to_km(radius_m)
    located = places.filter(isnotnull("lat") & col("category").isin(names))
    bit = (array_position(lit(names), col("category")) - 1).cast("int").alias("bit")
    site_counts = materialize(located.groupBy(*_SITE_COLUMNS, bit).count())
    category_totals = dict(site_counts.groupBy("bit").sum("count").collect())

    def count_by_mask(site_masks: DataFrame) -> np.ndarray:
        """Return a matrix of place counts indexed by category and site mask."""
        matrix = np.zeros((len(names), 1 << len(names)), np.int64)
        aggregated = (
            site_counts.join(site_masks, _SITE_COLUMNS)
            .groupBy("bit", "mask")
            .sum("count")
        )
        for bit, mask, count in aggregated.collect():
            matrix[bit, mask] = count
        return matrix

    def get_frequent_patterns(counts: np.ndarray) -> dict[int, Fraction]:
        ratios = {
            mask: min(
                Fraction(int(counts[bit, mask]), category_totals[bit])
                for bit in _bits(mask)
            )
            for mask in np.flatnonzero(counts.any(axis=0)).tolist()
            if mask.bit_count() > 1
        }
        return {mask: ratio for mask, ratio in ratios.items() if ratio >= min_ratio}

    resolved_sites, neighbours = _find_site_neighbours(site_counts, radius_km)
    nearby_masks = neighbours.groupBy(*_SITE_COLUMNS).agg(
        bit_or("near_mask").alias("mask")
    )
    resolved_counts = _accumulate_subset_counts(count_by_mask(resolved_sites))
    candidates = list(
        get_frequent_patterns(
            resolved_counts + _accumulate_subset_counts(count_by_mask(nearby_masks))
        )
    )
    search_fn = partial(
        _find_site_patterns,
        possible=_CandidatePatternCache(candidates),
        radius_km=radius_km,
    )
    keyed_neighbours = neighbours.withColumn("site", concat_ws(" ", *_SITE_COLUMNS))
    site_patterns = map_groups(
        keyed_neighbours, "site", [], search_fn, "lat double, lon double, mask int"
    )
    participant_counts = resolved_counts + count_by_mask(site_patterns)
    rows = []
    for mask, ratio in get_frequent_patterns(participant_counts).items():
        bits = list(_bits(mask))
        pattern = "+".join(names[bit] for bit in bits)
        rows.append(
            (
                pattern,
                len(bits),
                int(participant_counts[bits, mask].sum()),
                float(ratio),
            )
        )
    return create_literal_df(places.sparkSession, rows, _PATTERN_SCHEMA)


def _find_site_neighbours(
    site_counts: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sites resolved by their grid cell, with its ``mask``, and neighbour pairs for the rest."""
    sites = site_counts.groupBy(*_SITE_COLUMNS).agg(
        expr("bit_or(shiftleft(1, bit)) AS mask")
    )
    sites = materialize(
        sites.withColumn("lump", fine_grid_cell(*_SITE_COLUMNS, radius_km))
    )
    agg_exprs = bit_or("mask").alias("mask"), F.min(struct(*_SITE_COLUMNS)).alias(
        "first"
    )
    cells = materialize(
        sites.groupBy("lump").agg(*agg_exprs).select("lump", "mask", "first.*")
    )
    # Each site is within one radius of its cell's first site, so the first sites of two
    # neighbours' cells are within three radii of each other.
    cell_pairs = _join_within_radius(cells, cells, 3 * radius_km)
    cell_coverage = cell_pairs.groupBy(col("own_lump").alias("lump"), "own_mask")
    cell_coverage = cell_coverage.agg(
        expr("bit_or(near_mask) = own_mask AS is_complete")
    )
    flagged_sites = materialize(lookup_join(sites, cell_coverage, ["lump"]))
    resolved_sites = flagged_sites.filter("is_complete").selectExpr(
        *_SITE_COLUMNS, "own_mask AS mask"
    )
    unresolved_sites = flagged_sites.filter("NOT is_complete").select(
        *_SITE_COLUMNS, "mask"
    )
    pairs = _join_within_radius(unresolved_sites, sites.drop("lump"), radius_km)
    rename_map = {f"own_{name}": name for name in (*_SITE_COLUMNS, "mask")}
    return resolved_sites, materialize(
        pairs.withColumnsRenamed(rename_map).drop("distance_km")
    )


def _join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float
) -> DataFrame:
    return RadiusJoin(radius_km, "own", "near").pairs(
        prefixed(left, "own"), prefixed(right, "near")
    )


def _find_site_patterns(
    neighbours: Iterable, possible: Callable, radius_km: float
) -> Iterator:
    """Yield the candidate patterns that a site participates in, in ascending mask order."""
    rows = list(neighbours)
    site = rows[0]
    masks = [row.near_mask for row in rows]
    # Sets of neighbours are stored as integer bitsets, with one bit per neighbour.
    neighbours_by_category = [0] * MAX_PATTERN_CATEGORIES
    nearby_mask = 0
    adjacency = {}
    for idx, mask in enumerate(masks):
        nearby_mask |= mask
        for bit in _bits(mask):
            neighbours_by_category[bit] |= 1 << idx

    def can_complete_instance(missing_mask: int, eligible: int) -> bool:
        if missing_mask.bit_count() < 2:
            return not missing_mask or bool(
                eligible & neighbours_by_category[missing_mask.bit_length() - 1]
            )
        smallest_set = min(
            [eligible & neighbours_by_category[bit] for bit in _bits(missing_mask)],
            key=int.bit_count,
        )
        while smallest_set:
            idx = smallest_set.bit_length() - 1
            if idx not in adjacency:
                adjacency[idx] = _close_to(rows[idx], rows, radius_km)
            if can_complete_instance(
                missing_mask & ~masks[idx], eligible & adjacency[idx]
            ):
                return True
            smallest_set ^= 1 << idx
        return False

    failed_patterns = set()
    for pattern in possible(site.mask, nearby_mask):
        has_failed_subset = failed_patterns and any(
            pattern ^ 1 << bit in failed_patterns for bit in _bits(pattern)
        )
        if not has_failed_subset and can_complete_instance(
            pattern & ~site.mask, (1 << len(rows)) - 1
        ):
            yield site.lat, site.lon, pattern
        else:
            failed_patterns.add(pattern)


def _close_to(origin, rows: Sequence, radius_km: float) -> int:
    """Return a bitset of the neighbour rows that are within the radius of ``origin``."""
    max_haversine = sin(min(radius_km / (2 * EARTH_RADIUS_KM), pi / 2)) ** 2
    lat = radians(origin.near_lat)
    lon = radians(origin.near_lon)
    bitset = 0
    for idx, other in enumerate(rows):
        other_lat = radians(other.near_lat)
        lon_term = (
            cos(other_lat) * cos(lat) * sin((radians(other.near_lon) - lon) / 2) ** 2
        )
        if sin((other_lat - lat) / 2) ** 2 + lon_term < max_haversine:
            bitset |= 1 << idx
    return bitset


class _CandidatePatternCache:
    """Look up a site's candidate patterns, cached because many sites share a neighbourhood mask."""

    def __init__(self, candidates: Sequence[int]):
        self._candidates = np.array(sorted(candidates), np.int64)
        self._within = {}

    def __call__(self, site_mask: int, nearby_mask: int) -> list[int]:
        if nearby_mask not in self._within:
            self._within[nearby_mask] = array(
                "H", self._candidates[self._candidates & ~nearby_mask == 0]
            )
        return [pattern for pattern in self._within[nearby_mask] if pattern & site_mask]


def _accumulate_subset_counts(counts: np.ndarray) -> np.ndarray:
    """Add each mask's count to all of its subsets, in place."""
    for bit in range(len(counts)):
        halves = counts.reshape(len(counts), -1, 2, 1 << bit)
        halves[:, :, 0] += halves[:, :, 1]
    return counts


@cache
def _bits(mask: int) -> tuple[int, ...]:
    return tuple(bit for bit in range(mask.bit_length()) if mask >> bit & 1)
