"""Serve scored pairs as GeoJSON features: the top pairs overall and the best pair for an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
)

from placematch.functions.geo import threshold_to_km, nan_to_null
from placematch.functions.geojson import feature_collection, point_feature
from placematch.functions.scores import SCORE_COLUMNS, quantize
from placematch.functions.text import whole_number
from placematch.matching.candidates import SCORED_COLUMNS, select_points
from placematch.matching.pairs import rank_order
from placematch.matching.places import PAIR_ID, Snapshots
from placematch.operators.ranking import first_per_group
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin
from placematch.session import materialize, materialize_all
from placematch.storage import WorkArea
from placematch.storage.indexes import prefilter_by_keys

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000
LOOKUP_INDEX = "lookup_index"

_COORDINATES = ["fsq_lat", "fsq_lng", "osm_lat", "osm_lon"]
PROPERTIES = [*SCORED_COLUMNS, *_COORDINATES, "provenance", "confidence"]


def validate_limit(limit: int) -> int:
    """Return ``limit``, or raise if it is negative or too large to serve as one document."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}, not {limit}")
    return limit


def with_geojson_feature(pairs: DataFrame) -> DataFrame:
    """Add the pair's point (``lat``, ``lon``), ``provenance``, ``confidence`` and ``feature``.

    Uses the FSQ point if both of its coordinates are present, otherwise the OSM point.
    """

    def choose_by_source(fsq_expr: str, osm_expr: str) -> Column:
        return expr(
            f"CASE WHEN fsq_lat IS NOT NULL AND fsq_lng IS NOT NULL THEN {fsq_expr}"
            f" WHEN osm_lat IS NOT NULL AND osm_lon IS NOT NULL THEN {osm_expr} END"
        )

    with_point = pairs.withColumns(
        {
            "lat": choose_by_source("fsq_lat", "osm_lat"),
            "lon": choose_by_source("fsq_lng", "osm_lon"),
            "provenance": choose_by_source("'fsq'", "'osm'"),
            "confidence": col("score"),
        }
    )
    id_aliases = [col(name).alias(f"{name}_real") for name in ("fsq_id", "osm_id")]
    return with_point.withColumn(
        "feature", point_feature("lat", "lon", [*PROPERTIES, *id_aliases])
    )


def top_pairs(
    scored: DataFrame,
    fsq_rows: DataFrame,
    osm_rows: DataFrame,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top scored candidates as features, repeated for each raw row with their ids.

    ``scored`` may have a ``copies`` column with each row's multiplicity. Joining coordinates can
    only multiply rows, so the top ``limit`` rows are selected before the join.
    """
    if "copies" not in scored.columns:
        scored = scored.withColumn("copies", lit(1.0))
    order = [
        -quantize(col("score")),
        "fsq_id",
        "osm_id",
        "category_score",
        "phone_website_score",
    ]
    top_scored = materialize(scored.orderBy(*order).limit(validate_limit(limit)))
    enriched = top_scored
    for source, rows in (("fsq", fsq_rows), ("osm", osm_rows)):
        matched = select_points(rows, source).join(
            broadcast(top_scored), f"{source}_id", "left_semi"
        )
        points = matched.groupBy(*matched.columns).count()
        enriched = points.join(enriched, f"{source}_id").withColumn(
            "copies", expr("copies * count")
        )
        enriched = enriched.drop("count")
    enriched = enriched.withColumnRenamed("fsq_lon", "fsq_lng")
    order += [
        asc_nulls_last(name) for name in ("osm_lat", "osm_lon", "fsq_lat", "fsq_lng")
    ]
    # The window has a single partition, which the preceding limit keeps small.
    ranked = (
        enriched.withColumns({name: nan_to_null(name) for name in _COORDINATES})
        .withColumn(
            "report", expr(f"explode(array_repeat(1, int(least(copies, {limit}))))")
        )
        .orderBy(*order)
        .limit(limit)
        .withColumn(
            "row_no", row_number().over(Window.partitionBy("report").orderBy(*order))
        )
    )
    return with_geojson_feature(ranked).select("row_no", *PROPERTIES, "feature")


def lookup_pair(
    scored: DataFrame, fsq_rows: DataFrame, osm_rows: DataFrame, poi_id: str
) -> DataFrame:
    """Return the best scored candidate for an FSQ or OSM id, or no rows if the id is unknown."""
    id_literal = lit(poi_id)
    matches = scored.filter(
        (col("fsq_id") == id_literal) | (col("osm_id") == whole_number(id_literal))
    )
    return top_pairs(matches, fsq_rows, osm_rows, limit=1)


def as_feature_collection(features: DataFrame) -> DataFrame:
    """Aggregate ``top_pairs`` output (at most ``MAX_LIMIT`` rows) into a FeatureCollection string."""
    sorted_features = sort_array(collect_list(struct("row_no", "feature")))["feature"]
    return features.agg(feature_collection(sorted_features).alias("collection"))


def _lookup_keys(fsq_id: Column, osm_id: Column) -> Column:
    keys = array(
        concat(lit("fsq/"), fsq_id), concat(lit("osm/"), osm_id.cast("string"))
    )
    return explode(keys).alias("lookup_key")


def best_pair_by_id(scored: DataFrame) -> DataFrame:
    """Build the lookup index, which holds the best scored pair for each ``lookup_key``."""
    keyed = scored.withColumnRenamed("fsq_lon", "fsq_lng").select(
        _lookup_keys(col("fsq_id"), col("osm_id")),
        *PAIR_ID,
        *SCORE_COLUMNS,
        *_COORDINATES,
    )
    return first_per_group(keyed, ["lookup_key"], rank_order())


def store_index(area: WorkArea, index: DataFrame) -> DataFrame:
    """Write a lookup index to a work area, laid out so that point lookups skip most of the data."""
    return area.replace_table(LOOKUP_INDEX, index, indexed_by="lookup_key")


def filter_snapshots_near_requests(
    snapshots: Snapshots, requests: DataFrame, threshold_m: float
) -> Snapshots:
    """Filter the raw rows to the grid cells where a requested ``poi_id`` can have a match.

    These rows cover every candidate pair of every requested place, so feature extraction and
    scoring can skip the rest.
    """
    radius_join = RadiusJoin(threshold_to_km(threshold_m), "fsq", "osm")
    poi_id = col("poi_id")
    fsq = snapshots.fsq_raw.selectExpr("*", "lat AS fsq_lat", "lng AS fsq_lon")
    osm = snapshots.osm_raw.selectExpr("*", "lat AS osm_lat", "lon AS osm_lon")
    requested_ids = requests.select(poi_id).distinct()
    fsq_cells = radius_join.visits(fsq.join(requested_ids, col("id") == poi_id, "semi"))
    osm_cells = radius_join.homes(
        osm.join(requested_ids, col("id") == whole_number(poi_id), "semi")
    )
    cells = materialize(
        fsq_cells.select(CELL_COLUMN).union(osm_cells.select(CELL_COLUMN)).distinct()
    )
    hinted_cells = broadcast_if_small(cells)
    nearby_dfs = (
        (
            lookup_join(df, cells, [CELL_COLUMN], "semi")
            if hinted_cells is cells
            else df.join(hinted_cells, CELL_COLUMN, "semi")
        )
        for df in (radius_join.visits(fsq), radius_join.homes(osm))
    )
    raw_dfs = snapshots.fsq_raw, snapshots.osm_raw
    return Snapshots(
        *materialize_all(
            *(df.select(raw_df.columns) for df, raw_df in zip(nearby_dfs, raw_dfs))
        )
    )


def find_pairs(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the best pair for each distinct ``poi_id`` that identifies an FSQ or OSM place.

    Small requests read only the matching row groups of a stored index. Large requests scan the
    index, and shuffle it only if the ids are too many to broadcast.
    """
    poi_id = col("poi_id")
    requested = requests.select(poi_id).distinct()
    requested = materialize(
        requested.select(poi_id, _lookup_keys(poi_id, whole_number(poi_id)))
    )
    matches = prefilter_by_keys(index, requested, "lookup_key").join(
        broadcast_if_small(requested), "lookup_key"
    )
    return first_per_group(matches.drop("lookup_key"), ["poi_id"], rank_order())


def answer_lookups(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``found`` and the best pair's feature, if any, to each request, looking up each id once."""
    best_pairs = with_geojson_feature(find_pairs(requests, index))
    columns = [*PAIR_ID, "lat", "lon", "provenance", "confidence", "feature"]
    joined = lookup_join(requests, best_pairs.select("poi_id", *columns), ["poi_id"])
    return joined.select(
        *requests.columns, isnotnull("fsq_id").alias("found"), *columns
    )
