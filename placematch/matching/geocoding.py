"""Build a gazetteer of address points and use it to geocode places without coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    nvl,
    signum,
    struct,
    when,
)

from placematch.functions import addresses
from placematch.functions.geo import distance_km
from placematch.functions.reuse import settled
from placematch.matching.places import Snapshots, normalise_osm, normalise_other_sources
from placematch.operators.ranking import add_row_numbers_skew_aware
from placematch.operators.skew import lookup_join
from placematch.session import spread, union_all

STREET_KEY = ["town", "street"]
ADDRESS_KEY = [*STREET_KEY, "number"]

# House numbers have at most nine digits, so this value bounds both the house numbers per bucket
# and the buckets per street.
_HOUSE_NUMBER_BUCKET_SIZE = 1 << 15


def extract_place_addresses(snapshots: Snapshots, other_places: DataFrame) -> DataFrame:
    """Return each ``place_key`` of all sources with its coordinates and ``ADDRESS_KEY`` columns.

    Either may be null. Failed geocoders return (0, 0), so that point is treated as missing.
    """
    text_address = addresses.parse_address_text(col("address"))
    tag_address = addresses.parse_address_tags(col("tags"))
    sources = (
        (snapshots.fsq_rows, text_address),
        (
            normalise_osm(spread(snapshots.osm_raw), "tags"),
            nvl(tag_address, text_address),
        ),
        (normalise_other_sources(other_places), text_address),
    )
    places = union_all(
        df.select(
            "place_key",
            "lat",
            "lon",
            addresses.normalize_address(parts).alias("standard"),
        )
        for df, parts in sources
    )
    digits = r"regexp_extract(standard.house_number, r'\A[0-9]{1,9}(?![0-9])', 0)"
    coordinates = (
        f"if(lat = 0 AND lon = 0, NULL, {axis}) AS {axis}" for axis in ("lat", "lon")
    )
    columns = "standard.town", "standard.street", f"try_cast({digits} AS int) AS number"
    return (
        settled(places, "standard")
        .selectExpr("place_key", *coordinates, *columns)
        .distinct()
    )


def build_gazetteer(places: DataFrame) -> DataFrame:
    """Compute the lower median ``lat`` and ``lon`` per ``ADDRESS_KEY`` from materialized places.

    Places without coordinates or a complete address are ignored.
    """
    values = places.dropna().unpivot(
        ["place_key", *ADDRESS_KEY], ["lat", "lon"], "axis", "value"
    )
    ranked = add_row_numbers_skew_aware(
        values, ["value", "place_key"], position=[*ADDRESS_KEY, "axis"]
    )
    counts = places.dropna().groupBy(*ADDRESS_KEY).agg(count("*").alias("places"))
    median_ranks = counts.withColumn("position", expr("int((places + 1) div 2)"))
    medians = (
        expr(f"max(if(axis = '{axis}', value, NULL)) {axis}") for axis in ("lat", "lon")
    )
    return (
        ranked.join(median_ranks, [*ADDRESS_KEY, "position"])
        .groupBy(*ADDRESS_KEY, "places")
        .agg(*medians)
    )


def geocode(places: DataFrame, gazetteer: DataFrame, max_gap_km: float) -> DataFrame:
    """Geocode materialized places, returning ``place_key``, ``method``, ``lat`` and ``lon``.

    A house number missing from the gazetteer is interpolated between its two neighbours if they are
    less than ``max_gap_km`` apart. Otherwise the nearest number is used, with ties going to the lower.
    """
    neighbours = _with_neighbours(
        places.select(*ADDRESS_KEY).dropna().distinct(), gazetteer
    )
    gap_km = distance_km("below.lat", "below.lon", "above.lat", "above.lon")
    method = (
        when(expr("below IS NULL AND above IS NULL"), "unknown_street")
        .when(expr("below.number = number"), "exact")
        .when(gap_km < max_gap_km, "interpolated")
        .otherwise("nearest")
    )
    is_above_nearer = "below IS NULL OR above.number - number < number - below.number"
    nearest = expr(f"if({is_above_nearer}, above, below)")
    ratio = expr("(number - below.number) / (above.number - below.number)")
    interpolated = {
        "lat": col("below.lat") + ratio * expr("above.lat - below.lat"),
        "lon": _wrap_longitude(
            col("below.lon") + ratio * _wrap_longitude(expr("above.lon - below.lon"))
        ),
    }
    coordinates = (
        when(col("method") == "interpolated", value)
        .otherwise(nearest[axis])
        .alias(axis)
        for axis, value in interpolated.items()
    )
    positions = neighbours.withColumn("method", method).select(
        *ADDRESS_KEY, "method", *coordinates
    )
    geocoded = lookup_join(
        places.select("place_key", *ADDRESS_KEY), positions, ADDRESS_KEY
    )
    return geocoded.selectExpr(
        "place_key", "nvl(method, 'no_address') AS method", "lat", "lon"
    )


def _with_neighbours(query_addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the street's nearest gazetteer points at or ``below`` and at or ``above`` each house number.

    Searches the number's own bucket (``stretch``) first and falls back to the endpoints of the
    street's other buckets, so no task has to sort a whole street.
    """
    points = gazetteer.select(
        *ADDRESS_KEY, struct("number", "lat", "lon").alias("point")
    )
    df = points.unionByName(query_addresses, allowMissingColumns=True)
    df = df.withColumn("stretch", expr(f"number div {_HOUSE_NUMBER_BUCKET_SIZE}"))
    bucket_key = [*STREET_KEY, "stretch"]
    sides = {"below": (F.max, asc), "above": (F.min, desc)}
    bounds = df.groupBy(*bucket_key).agg(
        *(agg_fn("point").alias(s) for s, (agg_fn, _) in sides.items())
    )
    for side, (agg_fn, direction) in sides.items():
        preceding_buckets = Window.partitionBy(*STREET_KEY).orderBy(
            direction("stretch")
        )
        preceding_buckets = preceding_buckets.rowsBetween(Window.unboundedPreceding, -1)
        bounds = bounds.withColumn(side, agg_fn(side).over(preceding_buckets))
    df = df.join(bounds, bucket_key)
    for side, (agg_fn, direction) in sides.items():
        bucket_window = Window.partitionBy(*bucket_key).orderBy(direction("number"))
        df = df.withColumn(side, coalesce(agg_fn("point").over(bucket_window), side))
    return df.filter("point IS NULL")


def _wrap_longitude(degrees: Column) -> Column:
    return degrees - when(F.abs(degrees) > 180, 360 * signum(degrees)).otherwise(0)
