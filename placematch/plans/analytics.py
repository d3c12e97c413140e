"""Analytics jobs on the merged places: coverage, chains, competition and districts.

Each job accepts the saved output of ``merged_places`` as ``merged``, and reruns matching only if
it is omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
)

from placematch.analytics.colocations import find_colocations
from placematch.analytics.hotspots import find_hotspots
from placematch.analytics.neighbourhoods import count_competitors, count_unserved
from placematch.functions.categories import CATEGORY_KEYWORDS
from placematch.functions.geo import degree_tile
from placematch.functions.names import match_name
from placematch.operators.ranking import unpivot_fields, top_per_group, plurality_vote
from placematch.plans.inputs import read_merged


def coverage_dashboard(
    spark: SparkSession, data_dir: str, *, merged: DataFrame | None = None
) -> DataFrame:
    """Count matched and single-source places by tile and category, with subtotals and totals."""
    tile = coalesce(degree_tile("lat", "lon"), lit("none")).alias("tile")
    counts_df = (
        read_merged(spark, data_dir, merged, "category")
        .groupBy(tile, expr("nvl(category, '') AS category"))
        .agg(
            count("confidence").alias("matched"),
            count_if(isnull("osm_id")).alias("fsq_only"),
            count_if(isnull("fsq_id")).alias("osm_only"),
            F.sum("confidence").alias("confidence"),
        )
    )
    return counts_df.cube("tile", "category").agg(
        *[F.sum(name).alias(name) for name in ("matched", "fsq_only", "osm_only")],
        expr("sum(matched) / sum(matched + fsq_only + osm_only) AS match_rate"),
        expr("try_divide(sum(confidence), sum(matched)) AS mean_confidence"),
    )


def chain_footprint(
    spark: SparkSession,
    data_dir: str,
    *,
    min_places: int = 5,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Find chains among the merged places, with their size, tile count and coverage by source."""
    places_df = read_merged(
        spark, data_dir, merged, "name", "category", "website"
    ).select(
        match_name(col("name")).alias("chain_name"),
        expr("nvl2(fsq_id, nvl2(osm_id, 'both', 'fsq'), 'osm') AS known_to"),
        degree_tile("lat", "lon").alias("tile"),
        "category",
        "website",
    )
    value_counts_df = (
        unpivot_fields(
            places_df, ["chain_name"], ["known_to", "tile", "category", "website"]
        )
        .groupBy("chain_name", "field", "value")
        .agg(count("*").alias("votes"))
    )
    chains_df = value_counts_df.groupBy("chain_name").agg(
        expr("sum(if(field = 'known_to', votes, 0)) AS places"),
        expr("sum(if(field = 'known_to' AND value != 'osm', votes, 0)) AS in_fsq"),
        expr("sum(if(field = 'known_to' AND value != 'fsq', votes, 0)) AS in_osm"),
        expr("count_if(field = 'tile') AS tiles"),
        plurality_vote("value", "votes", among="field = 'category'").alias(
            "top_category"
        ),
        plurality_vote("value", "votes", among="field = 'website'").alias(
            "top_website"
        ),
    )
    return chains_df.filter((col("chain_name") != "") & (col("places") >= min_places))


def competitor_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = 250.0,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Count the competitors and other places within ``radius_m`` of each merged place."""
    return count_competitors(read_merged(spark, data_dir, merged, "category"), radius_m)


def underserved_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    services: Sequence[str] = ("cafe", "pharmacy", "bank"),
    radius_m: float = 250.0,
    sites: int = 50,
    merged: DataFrame | None = None,
) -> DataFrame:
    """For each service, rank grid cells by the number of places without that service nearby."""
    cells_df = count_unserved(
        read_merged(spark, data_dir, merged, "category"), services, radius_m
    )
    order_by = [desc("unserved"), "cell_y", "cell_x"]
    ranked_df = top_per_group(
        cells_df.filter("unserved > 0"), ["category"], order_by, sites, "site_no"
    )
    return ranked_df.select(
        "category", "site_no", "cell_y", "cell_x", "places", "unserved"
    )


def place_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = ("restaurant", "cafe", "bar"),
    radius_m: float = 50.0,
    min_neighbors: int = 4,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Find dining and nightlife districts by density-based clustering of the merged places."""
    places_df = read_merged(spark, data_dir, merged, "category")
    venues_df = places_df.filter(col("category").isin(*categories))
    return find_hotspots(venues_df, radius_m, min_neighbors)


def category_colocations(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = tuple(CATEGORY_KEYWORDS),
    radius_m: float = 50.0,
    min_participation: float = 0.1,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Mine co-location patterns: sets of categories whose places are often all near each other."""
    places_df = read_merged(spark, data_dir, merged, "category")
    return find_colocations(places_df, categories, radius_m, min_participation)
