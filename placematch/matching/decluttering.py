"""Compute the minimum web map zoom at which a place does not overlap a higher-confidence one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from placematch.functions.geo import is_located
from placematch.functions.scores import quantize
from placematch.operators.nearest import nearest_targets
from placematch.session import materialize

_POINT_COLUMNS = ["lat", "lon"]
_RANK_COLUMNS = ["doubt", "poi_key"]
_EXACT_DECIMALS = 12


def with_isolation(places: DataFrame) -> DataFrame:
    """Add ``isolation_km``, the distance to the nearest higher-ranked place, to merged places.

    Places without coordinates are dropped. The rest are ranked by descending confidence (nulls
    last), then by key, and the top-ranked place has null isolation. The nearest-neighbour search
    runs only for the top-ranked place at each point; the others at that point have isolation 0.
    """
    sort_key = coalesce(-quantize(col("confidence")), lit(2**63 - 1))
    located = places.dropna(subset=_POINT_COLUMNS).withColumn(
        "_row", monotonically_increasing_id()
    )
    located = materialize(located)
    # Project away the other columns so that they are shuffled only in the final join on ``_row``.
    ranked = located.select("_row", *_POINT_COLUMNS, "poi_key", sort_key.alias("doubt"))
    ranked = ranked.repartitionByRange(*_RANK_COLUMNS).sortWithinPartitions(
        *_RANK_COLUMNS
    )
    # A single id that increases with rank is much cheaper to carry through the search than the key.
    rank_id = monotonically_increasing_id().alias("standing")
    points = materialize(ranked.select("_row", *_POINT_COLUMNS, rank_id))
    agg_exprs = F.min("standing").alias("standing"), min_by("_row", "standing").alias(
        "_row"
    )
    top_per_point = materialize(points.groupBy(*_POINT_COLUMNS).agg(*agg_exprs))
    nearest = nearest_targets(
        top_per_point,
        top_per_point,
        1,
        ["standing"],
        tied_decimals=_EXACT_DECIMALS,
        lower_in="standing",
        site_id="_row",
    )
    # The search returns no row for the top-ranked valid point or for invalid coordinates.
    is_valid = is_located(*_POINT_COLUMNS)
    unmatched = (
        top_per_point.filter(is_valid)
        .orderBy("standing")
        .limit(1)
        .union(top_per_point.filter(~is_valid))
    )
    distances = nearest.select("_row", "distance_km").union(
        unmatched.select("_row", lit(None))
    )
    distances = distances.withColumn("is_first", lit(True))
    isolation = expr("if(is_first, distance_km, 0) AS isolation_km")
    return located.join(distances, "_row", "left").select(*places.columns, isolation)


def min_zoom(spacing_km: float, max_zoom: int) -> Column:
    """Return the lowest zoom whose marker spacing, halved per level, is at most ``isolation_km``."""
    zoom_cases = (
        when(expr(f"nvl(isolation_km >= {spacing_km / 2**zoom}D, true)"), zoom)
        for zoom in range(max_zoom + 1)
    )
    return coalesce(*zoom_cases)
