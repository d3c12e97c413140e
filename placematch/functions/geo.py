"""Distances, bounding boxes and map tiles on a spherical Earth.

Coordinates are in degrees and are passed by column name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from numbers import Real

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr

from placematch.functions.text import DECIMAL_PATTERN

EARTH_RADIUS_KM = 6371.0
MAX_WEB_MAP_LATITUDE = 85.0511


def threshold_to_km(threshold_m: float) -> float:
    """Convert a threshold from metres to kilometres, validating that it is positive and finite."""
    if not 0 < threshold_m < math.inf:
        raise ValueError(
            f"a distance must be a positive number of metres, not {threshold_m}"
        )
    return threshold_m / 1000


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build the SQL expression for ``distance_km``."""
    haversine = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1}))"
        f" * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    # For antipodal points, rounding error can push the haversine above 1.
    return f"{2 * EARTH_RADIUS_KM}D * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0)))"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    return expr(distance_sql(lat1, lon1, lat2, lon2))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``haversine_distance(lat1, lon1, lat2, lon2)`` as a SQL UDF that Spark inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION"
        " haversine_distance(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE"
        f" RETURN {distance_sql('lat1', 'lon1', 'lat2', 'lon2')}"
    )


def is_located(lat: str, lon: str) -> Column:
    """Check that the coordinates are in the valid range; false for NaN, null for null."""
    return expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def nan_to_null(coordinate: str) -> Column:
    return expr(f"nanvl({coordinate}, NULL)")


def unit_vector_sql(lat: str, lon: str) -> dict[str, str]:
    """Build SQL expressions for a point's position on the unit sphere, keyed by axis."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }


def degree_tile(lat: str, lon: str) -> Column:
    """Return a point's one-degree tile ID, such as '40_-74', or null if a coordinate is null."""
    return expr(f"concat(string(floor({lat})), '_', string(floor({lon})))")


def web_tile(lat: str, lon: str, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing a point."""
    tiles_per_axis = 2**zoom
    clamped_lat = (
        f"least(greatest({lat}, -{MAX_WEB_MAP_LATITUDE}D), {MAX_WEB_MAP_LATITUDE}D)"
    )

    def to_index(fraction: str) -> Column:
        return expr(
            f"int(least(greatest(floor({tiles_per_axis} * {fraction}), 0), {tiles_per_axis - 1}))"
        )

    return to_index(f"({lon} + 180) / 360"), to_index(
        f"(1 - asinh(tan(radians({clamped_lat}))) / pi()) / 2"
    )


@dataclass(frozen=True)
class Box:
    """A bounding box with inclusive bounds."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self):
        if not all(
            isinstance(bound, Real) and math.isfinite(bound) for bound in astuple(self)
        ):
            raise ValueError(f"the edges of a box must be numbers: {self}")
        if self.min_lon > self.max_lon or self.min_lat > self.max_lat:
            raise ValueError(f"a minimum exceeds its maximum: {self}")

    @classmethod
    def of(cls, box: Box | str | Sequence[float]) -> Box:
        """Coerce a box, four numbers or a 'min_lon,min_lat,max_lon,max_lat' string to a box."""
        if isinstance(box, cls):
            return box
        bounds = box
        if isinstance(box, str):
            bounds = [
                float(p) if re.fullmatch(DECIMAL_PATTERN, p) else p
                for p in box.split(",")
            ]
        if not isinstance(bounds, Sequence) or len(bounds) != 4:
            raise ValueError(f"a box is min_lon,min_lat,max_lon,max_lat, not {box!r}")
        return cls(*bounds)

    def contains(self, lat: str, lon: str) -> Column:
        in_lat_range = col(lat).between(self.min_lat, self.max_lat)
        return in_lat_range & col(lon).between(self.min_lon, self.max_lon)
