"""Jobs that publish pairs and merged places for maps and applications.

Each job accepts a precomputed input table and only runs matching if none is provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit

from placematch.functions.geo import degree_tile, web_tile
from placematch.functions.geojson import point_feature
from placematch.functions.scores import DEFAULT_THRESHOLD_M
from placematch.matching import serving
from placematch.matching.candidates import top_candidate_scores
from placematch.matching.decluttering import min_zoom, with_isolation
from placematch.matching.features import fsq_feature_rows, osm_feature_rows
from placematch.matching.merging import FIELDS
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import Snapshots
from placematch.operators.ranking import plurality_vote
from placematch.plans.inputs import read_merged
from placematch.session import materialize, spread
from placematch.sources.tables import read_table
from placematch.storage import WorkArea

_MAX_ZOOM = 30
_LAYER_SCHEMA = """
    geometry struct<coordinates array<double>>, properties struct<confidence double>, tile string
"""


def top_pois_geojson(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = serving.DEFAULT_LIMIT,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    scored: DataFrame | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write the top-scoring candidate pairs as one GeoJSON FeatureCollection and return them."""
    snapshots = Snapshots.read(spark, data_dir)
    fsq, osm = snapshots.fsq_raw, snapshots.osm_raw
    if scored is None:
        features = fsq_feature_rows(spread(fsq)), osm_feature_rows(spread(osm))
        scored = top_candidate_scores(
            *features, threshold_m, serving.validate_limit(limit)
        )
    top_pairs = materialize(serving.top_pairs(scored, fsq, osm, limit))
    path = (area or WorkArea.fresh(spark)).path("top_pois")
    serving.as_feature_collection(top_pairs).write.mode("overwrite").text(path)
    return top_pairs


def lookup_pois(
    spark: SparkSession,
    data_dir: str,
    *,
    index: DataFrame | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Return the best pair as GeoJSON for each requested FSQ or OSM id, or a not-found result.

    Without an ``index``, only places near the requested ones are matched. If an ``area`` is given,
    all places are matched instead and the index is saved there as 'lookup_index' for reuse.
    """
    requests = read_table(spark, data_dir, "lookup_requests").select(
        "lookup_id", "poi_id"
    )
    if index is None:
        snapshots = Snapshots.read(spark, data_dir)
        if area is None:
            snapshots = serving.filter_snapshots_near_requests(
                snapshots, requests, DEFAULT_THRESHOLD_M
            )
        index = serving.best_pair_by_id(
            NearbyPlaces(snapshots, DEFAULT_THRESHOLD_M).contenders()
        )
        index = serving.store_index(area, index) if area else index
    return serving.answer_lookups(requests, index).drop("poi_id")


def merged_geojson_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    merged: DataFrame | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write merged places as line-delimited GeoJSON partitioned by tile and return the manifest.

    The manifest is computed from the written files, so it reflects what consumers will read.
    """
    merged = read_merged(spark, data_dir, merged, *FIELDS)
    properties = [name for name in merged.columns if name not in ("lat", "lon")]
    features = merged.select(
        point_feature("lat", "lon", properties).alias("feature"),
        coalesce(degree_tile("lat", "lon"), lit("none")).alias("tile"),
    )
    path = (area or WorkArea.fresh(spark)).path("merged_layer")
    # Rebalance to write one file per small tile and split skewed tiles across several tasks.
    features.hint("rebalance", "tile").write.mode("overwrite").partitionBy("tile").text(
        path
    )
    written = spark.read.schema(_LAYER_SCHEMA).json(path)
    return written.groupBy("tile").agg(
        count("*").alias("features"),
        count("properties.confidence").alias("matched"),
        *[
            expr(f"{bound}(geometry.coordinates[{i}]) AS {bound}_{axis}")
            for bound in ("min", "max")
            for i, axis in enumerate(("lon", "lat"))
        ],
    )


def map_tile_pyramid(
    spark: SparkSession,
    data_dir: str,
    *,
    zooms: Sequence[int] = (4, 8, 12, 16),
    merged: DataFrame | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write the counts and top category of each non-empty web map tile, partitioned by zoom.

    Places are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    if not zooms or not all(0 <= zoom <= _MAX_ZOOM for zoom in zooms):
        raise ValueError(f"name one or more zoom levels between 0 and {_MAX_ZOOM}")
    max_zoom = max(zooms)
    x, y = web_tile("lat", "lon", max_zoom)
    totals = F.sum("places").alias("places"), F.sum("matched").alias("matched")
    tiles = (
        read_merged(spark, data_dir, merged, "category")
        .filter("lat IS NOT NULL")
        .groupBy(x.alias("x"), y.alias("y"), "category")
        .agg(count("*").alias("places"), count("confidence").alias("matched"))
        .withColumn("zoom", explode(lit(sorted(set(zooms)))))
        .withColumns(
            {f"tile_{a}": expr(f"shiftright({a}, {max_zoom} - zoom)") for a in "xy"}
        )
        .groupBy("zoom", "tile_x", "tile_y", "category")
        .agg(*totals)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*totals, plurality_vote("category", "places").alias("top_category"))
    )
    return (area or WorkArea.fresh(spark)).write_parquet("map_tiles", tiles, "zoom")


def declutter_map_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    spacing_km: float = 5000.0,
    max_zoom: int = 20,
    merged: DataFrame | None = None,
    area: WorkArea | None = None,
) -> DataFrame:
    """Store the minimum zoom at which each place's marker overlaps no higher-confidence marker.

    Marker spacing is ``spacing_km`` at zoom 0 and halves with each zoom level. ``min_zoom`` is null
    for places that still overlap at ``max_zoom``.
    """
    places = with_isolation(read_merged(spark, data_dir, merged, *FIELDS))
    layer = places.withColumn("min_zoom", min_zoom(spacing_km, max_zoom))
    stored = (area or WorkArea.fresh(spark)).replace_table("decluttered_places", layer)
    return stored.select("poi_key", "isolation_km", "min_zoom")
