"""Density-based clustering (DBSCAN) of places.

Places are aggregated into distinct weighted points. Where those are still dense, most pairwise
comparisons can be skipped: points in the same fine grid cell (``quarters``) are always neighbours,
so they can be linked through one representative point, the cell's leader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from placematch.analytics.neighbourhoods import POINT_COLUMNS, NeighbourSearch
from placematch.functions.geo import distance_km, threshold_to_km
from placematch.operators.components import connected_components
from placematch.operators.ranking import first_per_group
from placematch.operators.skew import salted_join, lookup_join
from placematch.operators.spatial_join import fine_grid_cell, prefixed
from placematch.session import materialize


def find_hotspots(places: DataFrame, radius_m: float, min_neighbors: int) -> DataFrame:
    """Return the DBSCAN ``role``, hotspot key and hotspot size for each place with coordinates.

    A hotspot's key is the smallest ``poi_key`` among its core places. A border place adjacent to
    several hotspots is assigned to the one with the smallest key.
    """
    places = materialize(
        places.filter("lat IS NOT NULL").select("poi_key", *POINT_COLUMNS)
    )
    agg_exprs = F.min("poi_key").alias("point"), count("*").alias("places")
    grid_cell = fine_grid_cell(*POINT_COLUMNS, threshold_to_km(radius_m))
    points = materialize(
        places.groupBy(*POINT_COLUMNS).agg(*agg_exprs).withColumn("quarters", grid_cell)
    )
    neighbour_search = NeighbourSearch(points, radius_m)
    points = materialize(_with_core_flag(points, neighbour_search, min_neighbors))
    cores = points.filter("is_core")
    non_cores = points.filter("NOT is_core")
    if neighbour_search.crowded:
        cores = _cluster_via_leaders(cores, neighbour_search, radius_m)
    else:
        cores = _assign_hotspot_keys(
            cores, neighbour_search.pairs(cores, cores).filter("point <= other_point")
        )
    borders = neighbour_search.pairs(non_cores, cores).groupBy(*non_cores.columns)
    borders = borders.agg(F.min("other_hotspot_key").alias("hotspot_key"))
    members = materialize(cores.unionByName(borders))
    hotspot_sizes = members.groupBy("hotspot_key").agg(
        F.sum("places").alias("hotspot_places")
    )
    members_with_size = lookup_join(members, hotspot_sizes, ["hotspot_key"], "inner")
    role_sql = "CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role"
    labeled = lookup_join(places, members_with_size, POINT_COLUMNS)
    return labeled.selectExpr("poi_key", role_sql, "hotspot_key", "hotspot_places")


def _with_core_flag(
    points: DataFrame, neighbour_search: NeighbourSearch, min_neighbors: int
) -> DataFrame:
    known_cores = points.limit(0)
    unclassified = points
    if neighbour_search.crowded:
        cell_totals = points.groupBy("quarters").agg(F.sum("places").alias("total"))
        dense_cells = cell_totals.filter(col("total") > min_neighbors)
        known_cores, unclassified = (
            lookup_join(points, dense_cells, ["quarters"], how)
            for how in ("left_semi", "left_anti")
        )
    classified = neighbour_search.pairs(unclassified, points).groupBy(*points.columns)
    classified = classified.agg(
        (F.sum("other_places") > min_neighbors).alias("is_core")
    )
    return classified.unionByName(known_cores.withColumn("is_core", lit(True)))


def _assign_hotspot_keys(cores: DataFrame, edges: DataFrame) -> DataFrame:
    hotspots = connected_components(edges.select("point", "other_point"))
    return materialize(cores.join(hotspots.toDF("point", "hotspot_key"), "point"))


def _cluster_via_leaders(
    cores: DataFrame, neighbour_search: NeighbourSearch, radius_m: float
) -> DataFrame:
    """Cluster core points via nearby cell leaders, then compare points only across distinct clusters."""

    def get_cell_leaders(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["quarters"], ["point"])

    cores = _assign_hotspot_keys(
        cores, neighbour_search.pairs(cores, get_cell_leaders(cores))
    )
    # Each point is within one radius of its leader, so a neighbour's leader is within two radii.
    merge_candidates = NeighbourSearch(cores, 2 * radius_m).pairs(
        cores, get_cell_leaders(cores)
    )
    merge_candidates = merge_candidates.filter("hotspot_key < other_hotspot_key")
    merge_candidates = materialize(
        merge_candidates.select(*POINT_COLUMNS, "hotspot_key", "other_quarters")
    )
    pairs = salted_join(merge_candidates, prefixed(cores, "other"), ["other_quarters"])
    edges = pairs.filter(
        distance_km(*POINT_COLUMNS, "other_lat", "other_lon")
        < threshold_to_km(radius_m)
    )
    components = connected_components(
        edges.select("hotspot_key", "other_hotspot_key").distinct()
    )
    relabeled = lookup_join(
        cores, components.toDF("hotspot_key", "joined_key"), ["hotspot_key"]
    )
    final_key = coalesce("joined_key", "hotspot_key")
    return materialize(
        relabeled.withColumn("hotspot_key", final_key).drop("joined_key")
    )
