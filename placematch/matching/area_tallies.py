"""Count places and pairs for many overlapping searches, without replicating places per search.

Places are grouped by grid cell, and each search is replicated to the non-empty cells that its box
intersects. Feed places stay in their own cell and map places are replicated to all cells in range,
so each pair occurs in exactly one cell. A task computes its cell's partial counts for every search,
and Spark aggregates them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, lower, struct

from placematch.functions.geo import EARTH_RADIUS_KM
from placematch.functions.scores import SCORE_FEATURES
from placematch.operators import skew
from placematch.operators.box_join import points_in_boxes
from placematch.operators.skew import HotKeys, broadcast_if_small
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin
from placematch.session import materialize

BBOX_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]

_TEXT_COLUMNS = ["name", "categories"]
_GRID_JOIN = RadiusJoin("reach_km", "place", "place", ("reach_km",))
_PARTIAL_COUNTS_SCHEMA = "search binary, fsq_places bigint, osm_places bigint, pairs bigint, best_score double"

# Thresholds are bucketed into a few shared grids, with radii of 500 m, 2 km and so on up to
# global coverage.
_GRID_RADIUS_KM = (
    "0.5D * pow(4, greatest(floor(log(4, least(threshold_km, 30000) / 0.5D)) + 1, 0))"
)

# Boxes are mapped to cells through the south-west corners of the non-empty tiles of this size.
_TILE_DEGREES = 1 / 32
_TILE_KEY = ["reach_km", "square_lat", "square_lon"]

# Comparisons are vectorised, so these tasks can handle more rows than join tasks.
_SLICES_PER_GROUP = 5
_BLOCK_PLACES = 256
_BLOCK_SEARCHES = 512
_BLOCK_PAIRS = 4_096


def aggregate_searches(
    searches: DataFrame, fsq: DataFrame, osm: DataFrame
) -> DataFrame:
    """Compute ``fsq_places``, ``osm_places``, ``pairs`` and ``best_score`` per ``search``.

    Searches with no place nearby are omitted. All inputs must be materialized. Searches have
    ``BBOX_COLUMNS``, ``term`` and ``threshold_km``. Places have ``lat``, ``lon`` and the score
    features; feed places also have ``name`` and ``categories``.
    """
    searches = searches.withColumns(
        {"reach": expr(_GRID_RADIUS_KM), "term": lower("term")}
    )
    grid_radii = [radius for (radius,) in searches.select("reach").distinct().collect()]

    def assign_cells(places: DataFrame, *text_columns: str) -> DataFrame:
        corner_expr = (
            f"floor({{0}} / {_TILE_DEGREES}D) * {_TILE_DEGREES}D AS square_{{0}}"
        )
        return _GRID_JOIN.homes(
            places.select(
                *(col(axis).alias(f"place_{axis}") for axis in ("lat", "lon")),
                *(expr(corner_expr.format(axis)) for axis in ("lat", "lon")),
                *(expr(f"nullif({name}, '') AS {name}") for name in SCORE_FEATURES),
                *(lower(column).alias(column) for column in text_columns),
                explode(lit(grid_radii).cast("array<double>")).alias("reach_km"),
            )
        )

    fsq, osm = assign_cells(fsq, *_TEXT_COLUMNS), assign_cells(osm)
    tiles = materialize(
        fsq.select(*_TILE_KEY, CELL_COLUMN)
        .union(osm.select(*_TILE_KEY, CELL_COLUMN))
        .distinct()
    )
    padded_bounds = {
        bound: col(bound) - _TILE_DEGREES for bound in ("min_lon", "min_lat")
    }
    boxes = searches.withColumn("box", struct(*BBOX_COLUMNS)).withColumns(padded_bounds)
    search_tiles = points_in_boxes(boxes, tiles, "square_lat", "square_lon").filter(
        "reach = reach_km"
    )
    search_tiles = materialize(
        search_tiles.select(
            "search", "box.*", "term", "threshold_km", *_TILE_KEY, CELL_COLUMN
        )
    )
    required_tiles = broadcast_if_small(
        materialize(search_tiles.select(*_TILE_KEY).distinct())
    )
    fsq, osm = (
        df.join(required_tiles, _TILE_KEY, "left_semi").drop(*_TILE_KEY[1:])
        for df in (fsq, osm)
    )
    osm = _GRID_JOIN.visits(osm.withColumnRenamed(CELL_COLUMN, "home"))
    osm = osm.withColumn("is_home", col("home") == col(CELL_COLUMN)).drop("home")

    hot_keys = HotKeys.find(
        fsq, osm, _GRID_JOIN.keys, _SLICES_PER_GROUP * skew.PAIRING_SLICE_ROWS
    )
    cells = hot_keys.grouped(fsq, osm, search_tiles.drop(*_TILE_KEY[1:]).distinct())
    sums = (F.sum(name).alias(name) for name in ("fsq_places", "osm_places", "pairs"))
    partial_counts = cells.applyInArrow(_aggregate_cell, _PARTIAL_COUNTS_SCHEMA)
    return partial_counts.groupBy("search").agg(
        *sums, F.max("best_score").alias("best_score")
    )


class _Cell:
    """The rows of a cell, or of a slice of a hot cell, sorted by latitude.

    Methods refer to places and searches by row index.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows = rows.sort_by("place_lat").combine_chunks()
        side = rows["_side"].to_numpy()
        self.fsq, self.osm, self.searches = (
            np.flatnonzero(side == side_id) for side_id in range(3)
        )
        self.lat = rows["place_lat"].to_numpy()
        self.lon = rows["place_lon"].to_numpy()
        lat = np.radians(self.lat)
        lon = np.radians(self.lon)
        self.cos_lat = np.cos(lat)
        self.position = np.c_[
            self.cos_lat * np.cos(lon), self.cos_lat * np.sin(lon), np.sin(lat)
        ]
        self.edges = np.array([rows[bound].to_numpy() for bound in BBOX_COLUMNS])
        self.codes = {
            name: rows[name]
            .chunk(0)
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
            for name in SCORE_FEATURES
        }

    def mentioning(self, term: str) -> np.ndarray:
        matches = (
            pc.match_substring(self.rows[column], term).fill_null(False)
            for column in _TEXT_COLUMNS
        )
        return np.flatnonzero(pc.or_(*matches).to_numpy())

    def inside(self, searches: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each search's bounding box contains each place."""
        west, south, east, north = self.edges[:, searches, None]
        lat, lon = self.lat[places], self.lon[places]
        return (west <= lon) & (lon <= east) & (south <= lat) & (lat <= north)

    def pairs(self, fsq: np.ndarray, threshold_km: float) -> tuple[np.ndarray, ...]:
        """Return the feed index, map index and rule score of each pair for these feed places."""
        angle = min(threshold_km / EARTH_RADIUS_KM, np.pi)
        lat_margin = np.degrees(angle) + 1e-9
        lat_band = np.searchsorted(
            self.lat[self.osm], self.lat[fsq[[0, -1]]] + [-lat_margin, lat_margin]
        )
        osm = self.osm[slice(*lat_band)]
        candidates = np.nonzero(
            self.position[fsq] @ self.position[osm].T >= np.cos(angle) - 1e-14
        )
        left, right = fsq[candidates[0]], osm[candidates[1]]
        hav_lat, hav_lon = (
            np.sin(np.radians(coord[right] - coord[left]) / 2) ** 2
            for coord in (self.lat, self.lon)
        )
        haversine = hav_lat + self.cos_lat[left] * self.cos_lat[right] * hav_lon
        distance_km = (
            2
            * EARTH_RADIUS_KM
            * np.arctan2(np.sqrt(haversine), np.sqrt((1 - haversine).clip(0)))
        )
        left, right, distance_km = (
            values[distance_km < threshold_km] for values in (left, right, distance_km)
        )
        matches = {
            name: (code[left] == code[right]) & (code[left] >= 0)
            for name, code in self.codes.items()
        }
        return (
            left,
            right,
            1
            - distance_km / threshold_km
            + matches["category"]
            + (matches["phone"] | matches["website"]),
        )


def _split_into_blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _aggregate_cell(rows: pa.Table) -> pa.Table:
    cell = _Cell(rows)
    fsq_places, osm_places, pairs = np.zeros((3, len(rows)), np.int64)
    best_scores = np.full(len(rows), -1.0)

    def accumulate_pairs(
        searches: np.ndarray, fsq: np.ndarray, osm: np.ndarray, scores: np.ndarray
    ):
        (fsq, fsq_idx), (osm, osm_idx) = (
            np.unique(side, return_inverse=True) for side in (fsq, osm)
        )
        has_fsq = cell.inside(searches, fsq)
        has_osm = cell.inside(searches, osm)
        adjacency = np.zeros((len(fsq), len(osm)), np.float32)
        adjacency[fsq_idx, osm_idx] = 1
        pair_counts = ((has_fsq @ adjacency) * has_osm).sum(axis=1, dtype=np.int64)
        pairs[searches] += pair_counts
        # Scan pairs in descending score order, so the first one inside a search's box is its best.
        pending = np.flatnonzero(pair_counts)
        for block in _split_into_blocks(np.argsort(-scores), _BLOCK_PAIRS):
            pending = pending[best_scores[searches[pending]] < scores[block[0]]]
            if not len(pending):
                break
            has_pair = (
                has_fsq[pending][:, fsq_idx[block]]
                & has_osm[pending][:, osm_idx[block]]
            )
            block_best = np.where(
                has_pair.any(axis=1), scores[block[has_pair.argmax(axis=1)]], -1
            )
            np.maximum.at(best_scores, searches[pending], block_best)

    # Each slice is paired with every slice of the other side. To avoid double counting, count its
    # places only when it is paired with the first.
    include_fsq, include_osm = (
        rows[f"_{side}_slice"][0].as_py() == 0 for side in ("right", "left")
    )
    local_osm = np.flatnonzero(cell.rows["is_home"].fill_null(False).to_numpy())
    for searches in _split_into_blocks(cell.searches, _BLOCK_SEARCHES):
        osm_places[searches] = include_osm * cell.inside(searches, local_osm).sum(
            axis=1
        )
    search_rows = cell.rows.take(cell.searches)
    searches_by_term = {}
    search_params = (search_rows[name].to_pylist() for name in ("term", "threshold_km"))
    for row, term, threshold_km in zip(cell.searches, *search_params):
        searches_by_term.setdefault(term, {}).setdefault(threshold_km, []).append(row)
    for term, by_threshold in searches_by_term.items():
        term_matches = cell.mentioning(term)
        for threshold_km, search_indexes in by_threshold.items():
            for searches in _split_into_blocks(
                np.array(search_indexes), _BLOCK_SEARCHES
            ):
                in_box = cell.inside(searches, term_matches)
                fsq_places[searches] = include_fsq * in_box.sum(axis=1)
                for fsq in _split_into_blocks(
                    term_matches[in_box.any(axis=0)], _BLOCK_PLACES
                ):
                    accumulate_pairs(searches, *cell.pairs(fsq, threshold_km))
    counts = {"fsq_places": fsq_places, "osm_places": osm_places, "pairs": pairs}
    score_column = pa.array(best_scores, mask=best_scores < 0)
    partial_counts = pa.table(
        {"search": cell.rows["search"], **counts, "best_score": score_column}
    )
    return partial_counts.take(cell.searches)
