"""Filter places by bounding box and search term, and reconcile many areas in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    contains,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    md5,
    split,
    unhex,
    when,
)

from placematch.functions.geo import Box
from placematch.functions.scores import DEFAULT_THRESHOLD_M, SCORE_FEATURES
from placematch.functions.text import decimal_number
from placematch.matching.area_tallies import BBOX_COLUMNS, aggregate_searches
from placematch.matching.places import (
    FSQ_ID,
    OSM_ID,
    Snapshots,
    deduplicate_places,
    normalise_fsq,
)
from placematch.operators.skew import lookup_join
from placematch.session import materialize_all, spread

DEFAULT_BOX = Box(-74.020325, 40.700292, -73.907, 40.877483)
DEFAULT_SEARCH_TERM = "food"

_SEARCH_KEY = [*BBOX_COLUMNS, "threshold_km", "term"]


def contains_term(term: Column, *text_columns: str) -> Column:
    """Return whether any text column contains the term as a case-insensitive literal substring."""
    condition = lit(False)
    for column in text_columns:
        condition |= contains(lower(column), lower(term))
    return condition


def search_feed(
    fsq_raw: DataFrame, box: Box, term: str = DEFAULT_SEARCH_TERM
) -> DataFrame:
    """Return the feed rows inside the bounding box whose name or categories contain the term."""
    return fsq_raw.filter(
        box.contains("lat", "lng") & contains_term(lit(term), "name", "categories")
    )


def filter_map_amenities(osm_raw: DataFrame, box: Box) -> DataFrame:
    """Return the map rows inside the bounding box that have a non-null amenity."""
    return osm_raw.filter(box.contains("lat", "lon") & isnotnull("amenity"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate requests, filling in defaults and setting ``reason`` on invalid ones."""
    bbox_parts = split("bbox", ",")
    bounds = [
        decimal_number(get(bbox_parts, i)).alias(name)
        for i, name in enumerate(BBOX_COLUMNS)
    ]
    typed_df = requests.select(
        "request_id",
        array_size(bbox_parts).alias("parts"),
        *bounds,
        expr(f"lower(nvl(nullif(search_term, ''), '{DEFAULT_SEARCH_TERM}')) AS term"),
        expr(f"nvl(distance_threshold, {DEFAULT_THRESHOLD_M}D) AS metres"),
    )
    reason = (
        when(
            expr(f"parts != 4 OR {' OR '.join(f'isnull({c})' for c in BBOX_COLUMNS)}"),
            "bad_box",
        )
        .when(expr("min_lon > max_lon OR min_lat > max_lat"), "inverted_box")
        .when(expr("NOT (metres > 0 AND metres < double('inf'))"), "bad_threshold")
    )
    # Invalid requests get a null threshold, so their join key never matches a valid search.
    validated_df = typed_df.withColumn("reason", reason)
    validated_df = validated_df.withColumn(
        "threshold_km", expr("if(reason IS NULL, metres / 1000, NULL)")
    )
    return validated_df.select("request_id", *_SEARCH_KEY, "reason")


def reconcile_areas(requests: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the status, place counts, pair count, best score and any error reason per request.

    Identical requests are deduplicated and computed once. Large distance thresholds use separate
    grids, so they do not slow down other requests.
    """
    parsed_df = parse_requests(requests)
    searches = parsed_df.filter("reason IS NULL").select(*_SEARCH_KEY).distinct()
    searches = searches.withColumn("search", unhex(md5(concat_ws(",", *_SEARCH_KEY))))
    columns = ["lat", "lon", *SCORE_FEATURES]
    fsq = normalise_fsq(spread(snapshots.fsq_raw), "categories")
    fsq = deduplicate_places(fsq, "fsq_id", "name", "categories", *columns)
    osm = Snapshots(
        snapshots.fsq_raw, snapshots.osm_raw.filter("amenity IS NOT NULL")
    ).osm(*columns)
    searches, fsq, osm = materialize_all(searches, fsq.drop(*FSQ_ID), osm.drop(*OSM_ID))

    results_df = searches.join(aggregate_searches(searches, fsq, osm), "search", "left")
    results_df = results_df.fillna(0, ["fsq_places", "osm_places", "pairs"])
    empty_reason = "CASE 0 WHEN fsq_places THEN 'no_fsq_places' WHEN osm_places THEN 'no_osm_places' END"
    return (
        lookup_join(parsed_df, results_df, _SEARCH_KEY)
        .withColumn("reason", expr(f"nvl(reason, {empty_reason})"))
        .withColumn("status", expr("nvl2(reason, 'error', 'success')"))
        .select(
            "request_id",
            "status",
            "fsq_places",
            "osm_places",
            "pairs",
            "best_score",
            "reason",
        )
    )
