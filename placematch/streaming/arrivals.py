"""Match FSQ places against a stored OSM snapshot as their pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import DEFAULT_THRESHOLD_M, SCORE_FEATURES
from placematch.matching.pairs import top_pair_candidates, rank_order, with_scores
from placematch.matching.places import (
    OSM_ID,
    deduplicate_places,
    feature,
    normalise_fsq,
    normalise_osm,
)
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin, prefixed
from placematch.session import materialize, spread, task_count
from placematch.sources.fsq_pages import flatten_pages
from placematch.sources.landing import stream_landed
from placematch.storage import WorkArea
from placematch.streaming.job import StreamJob

_TARGETS_TABLE = "osm_targets_by_tile"
_MATCHES_TABLE = "arrival_matches"
_MATCH_SCHEMA = """
    page_id bigint, entry_no int, fsq_id string, candidates bigint,
    osm_type string, osm_id bigint, distance_km double, score double
"""
# Tiles are this join's grid cells: 160 km cubes, about 30,000 of which meet the Earth's surface.
_TILE_JOIN = RadiusJoin(20.0, "fsq", "osm")
_ENTRY_KEY = ["page_id", "entry_no"]
_FEED_PLACE_COLUMNS = ["fsq_id", "lat", "lon", *SCORE_FEATURES]
_MAP_PLACE_COLUMNS = [*OSM_ID, "lat", "lon", *SCORE_FEATURES]


def build_match_targets(osm_raw: DataFrame) -> DataFrame:
    """Return OSM places that have coordinates, with score features, clustered by ``tile``."""
    places = prefixed(
        deduplicate_places(normalise_osm(spread(osm_raw)), *_MAP_PLACE_COLUMNS), "osm"
    )
    tiled_df = materialize(
        _TILE_JOIN.homes(places).withColumnRenamed(CELL_COLUMN, "tile")
    )
    partitioned_df = tiled_df.repartitionByRange(task_count(tiled_df), "tile", "osm_id")
    return partitioned_df.sortWithinPartitions("tile")


def _filter_to_nearby_tiles(
    targets: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Filter targets to the tiles near ``places`` so that the Parquet scan can skip the rest."""
    if radius_km <= _TILE_JOIN.radius_km:
        tiles = _TILE_JOIN.visits(places).select(CELL_COLUMN).distinct().collect()
        targets = targets.filter(
            f"tile IN ({', '.join(f'{tile}L' for (tile,) in tiles) or 'NULL'})"
        )
    return targets.drop("tile")


def match_entries(
    entries: DataFrame, targets: DataFrame, threshold_m: float
) -> DataFrame:
    """Return each flattened FSQ entry with its candidate count and best OSM match, if any."""
    # Use a surrogate id so that each entry is matched independently, regardless of its source id.
    arrivals = entries.withColumns(
        {"given_id": col("id"), "id": concat_ws("/", *_ENTRY_KEY)}
    )
    id_cols = [*_ENTRY_KEY, "given_id"]
    arrivals = materialize(
        normalise_fsq(arrivals, *id_cols).select(
            *id_cols, *map(feature, _FEED_PLACE_COLUMNS)
        )
    )
    places = prefixed(arrivals.select(*_FEED_PLACE_COLUMNS), "fsq")
    join = RadiusJoin(threshold_to_km(threshold_m), "fsq", "osm")
    targets = _filter_to_nearby_tiles(targets, places, join.radius_km)
    if dense_cells := join.crowded_cells(places, targets):
        pairs = top_pair_candidates(join, places, targets, dense_cells)
    else:
        pairs = with_scores(join.probe(places, targets), join.radius_km)
        pairs = pairs.withColumn("fsq_pairs", lit(1))
    top_candidate = F.min(struct(*rank_order(), "distance_km", "score"))
    best_matches = pairs.groupBy("fsq_id").agg(
        F.sum("fsq_pairs").alias("pairs"), top_candidate.alias("best")
    )
    return arrivals.join(best_matches, "fsq_id", "left").selectExpr(
        *_ENTRY_KEY,
        "given_id AS fsq_id",
        "nvl(pairs, 0) AS candidates",
        *[f"best.{name}" for name in (*OSM_ID, "distance_km", "score")],
    )


class ArrivalMatcher(StreamJob):
    """Streaming job that appends the best OSM match for each incoming entry to a match table.

    OSM features are computed and stored on the first start.
    """

    def __init__(
        self,
        area: WorkArea,
        pages_folder: str,
        osm_raw: DataFrame,
        threshold_m: float = DEFAULT_THRESHOLD_M,
    ):
        super().__init__(area)
        self._entries = flatten_pages(
            stream_landed(self.spark, pages_folder, "fsq_pages")
        )
        self._osm_raw = osm_raw
        self._threshold_m = threshold_m

    def writers(self) -> dict[str, DataStreamWriter]:
        if not self.area.has_table(_TARGETS_TABLE):
            self.area.replace_table(_TARGETS_TABLE, build_match_targets(self._osm_raw))
        targets = self.area.table(_TARGETS_TABLE)

        def match_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Each batch overwrites its own partition, so replaying a batch is idempotent.
            matches = match_entries(batch_df, targets, self._threshold_m)
            matches.write.parquet(
                f"{self.area.path(_MATCHES_TABLE)}/batch={batch_id}", "overwrite"
            )

        return {_MATCHES_TABLE: self._entries.writeStream.foreachBatch(match_batch)}

    def result(self) -> DataFrame:
        return self._appended(_MATCHES_TABLE, _MATCH_SCHEMA).drop("batch")
