"""Jobs that operate on bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, format_string, regexp_replace

from placematch.analytics.quadrants import build_quadtree_boxes
from placematch.functions.geo import Box
from placematch.matching import areas
from placematch.matching.places import Snapshots
from placematch.session import materialize
from placematch.sources.fsq_pages import DEFAULT_RESULT_LIMIT
from placematch.sources.raw_files import save_places
from placematch.sources.tables import read_table
from placematch.storage import WorkArea


def osm_amenities_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box | str | Sequence[float] = areas.DEFAULT_BOX,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write the OSM amenities inside a bounding box to Parquet."""
    amenities_df = areas.filter_map_amenities(
        read_table(spark, data_dir, "osm_raw"), Box.of(box)
    )
    return save_places(
        area or WorkArea.fresh(spark), "osm_extract", amenities_df.distinct()
    )


def fsq_search_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box | str | Sequence[float] = areas.DEFAULT_BOX,
    term: str = areas.DEFAULT_SEARCH_TERM,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write the FSQ places in a bounding box that match ``term``; skip the write if none do."""
    results_df = areas.search_feed(
        read_table(spark, data_dir, "fsq_raw"), Box.of(box), term
    )
    places_df = materialize(results_df.distinct())
    return save_places(
        area or WorkArea.fresh(spark), "fsq_search", places_df, keep_empty=False
    )


def run_area_requests(
    spark: SparkSession, data_dir: str, *, area: WorkArea | None = None
) -> DataFrame:
    """Reconcile a batch of requests, each with its own bounding box, search term and threshold.

    An invalid request does not fail the batch. The saved status table also includes the reason
    for each error.
    """
    requests_df = read_table(spark, data_dir, "area_requests")
    status_df = areas.reconcile_areas(requests_df, Snapshots.read(spark, data_dir))
    return (
        (area or WorkArea.fresh(spark))
        .replace_table("request_status", status_df)
        .drop("reason")
    )


def plan_fetch_boxes(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_RESULT_LIMIT,
    area: WorkArea | None = None,
) -> DataFrame:
    """Write the bounding boxes to request for a full FSQ refetch, each within the result limit."""
    places_df = (
        Snapshots.read(spark, data_dir).fsq("lat", "lon").filter("lat IS NOT NULL")
    )
    # Every bound is a multiple of 2^-22, so 22 decimal places represent it exactly.
    bounds = (format_string("%.22f", field.name) for field in fields(Box))
    bbox = concat_ws(",", *(regexp_replace(bound, r"\.?0+$", "") for bound in bounds))
    fetch_plan_df = build_quadtree_boxes(places_df, limit).withColumn("bbox", bbox)
    return (
        (area or WorkArea.fresh(spark))
        .replace_table("fetch_plan", fetch_plan_df)
        .drop("bbox")
    )
