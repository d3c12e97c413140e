"""Neighbourhood counts and service coverage gaps.

Places are first aggregated into distinct weighted points, so a mall with thousands of places at
the same coordinates becomes a single row instead of millions of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from placematch.analytics.radius_counts import count_within_radius
from placematch.functions.geo import threshold_to_km
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import RadiusJoin, fine_grid_cell, prefixed
from placematch.session import materialize

POINT_COLUMNS = ["lat", "lon"]
_MAX_SERVICES = 63


class NeighbourSearch:
    """Radius joins over materialized points, with hot cells detected once and reused by every join."""

    def __init__(self, points: DataFrame, radius_m: float):
        self._join = RadiusJoin(threshold_to_km(radius_m), "site", "other")
        join_sides = prefixed(points, "site"), prefixed(points, "other")
        self.crowded = self._join.crowded_cells(*join_sides)

    def pairs(self, sites: DataFrame, others: DataFrame) -> DataFrame:
        """Join ``sites`` to nearby ``others``, prefixing only the latter's columns with ``other_``."""
        pairs = self._join.pairs(
            prefixed(sites, "site"), prefixed(others, "other"), self.crowded
        )
        return pairs.withColumnsRenamed(
            {f"site_{name}": name for name in sites.columns}
        )


def count_competitors(places: DataFrame, radius_m: float) -> DataFrame:
    """Return each place's neighbour count, competitor count and distance to the nearest competitor.

    Only places with coordinates and a category get an output row.
    """
    places = materialize(
        places.filter("lat IS NOT NULL").select("poi_key", *POINT_COLUMNS, "category")
    )
    # The empty string is also the key of the all-places group, so a place with an empty category
    # belongs to that group twice.
    weight = expr("sum(if(category = '', 2, 1)) AS places")
    sites = materialize(
        places.groupBy(col("category").alias("group"), *POINT_COLUMNS).agg(weight)
    )
    counts = materialize(
        count_within_radius(sites, threshold_to_km(radius_m))
    ).selectExpr(
        *POINT_COLUMNS,
        "group AS category",
        "overall - 1 AS neighbors",
        "within - 1 AS competitors",
        "nearest_km AS nearest_competitor_km",
    )
    places_with_counts = lookup_join(
        places, counts, [*POINT_COLUMNS, "category"], "inner"
    )
    return places_with_counts.select("poi_key", *counts.drop(*POINT_COLUMNS).columns)


def count_unserved(
    places: DataFrame, services: Sequence[str], radius_m: float
) -> DataFrame:
    """Count places with no such service within the radius, per service category and 0.01-degree cell.

    Services are encoded as a bitmask. In dense areas, nearly every place has all services in its
    own fine grid cell, which requires no pairwise comparison. The radius join only covers the
    services that a place is still missing.
    """
    if not 0 < len(services) <= _MAX_SERVICES:
        raise ValueError(f"name between 1 and {_MAX_SERVICES} service categories")
    service_bits = {
        category: 1 << position
        for position, category in enumerate(dict.fromkeys(services))
    }
    category_bit = sum(
        when(col("category") == name, bit).otherwise(0)
        for name, bit in service_bits.items()
    )
    points = materialize(
        places.filter("lat IS NOT NULL")
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("places"), bit_or(category_bit).alias("own"))
        .withColumn(
            "quarters", fine_grid_cell(*POINT_COLUMNS, threshold_to_km(radius_m))
        )
    )
    cell_services = points.groupBy("quarters").agg(bit_or("own").alias("offers"))
    points = materialize(
        lookup_join(points, cell_services, ["quarters"]).drop("quarters")
    )
    points_by_service = points.withColumn(
        "service", explode(lit(list(service_bits.values())))
    )
    service_matches = RadiusJoin(
        threshold_to_km(radius_m), "site", "other", ("service",)
    ).pairs(
        prefixed(points_by_service.filter("(offers & service) = 0"), "site", "service"),
        prefixed(points_by_service.filter("(own & service) != 0"), "other", "service"),
    )
    coverage = (
        points.select(*POINT_COLUMNS, "places", "offers")
        .union(service_matches.select("site_lat", "site_lon", "site_places", "service"))
        .groupBy(*POINT_COLUMNS, "places")
        .agg(bit_or("offers").alias("offers"))
    )
    unserved_exprs = [
        struct(
            lit(category).alias("category"),
            expr(f"sum(if((offers & {bit}) = 0, places, 0)) AS unserved"),
        )
        for category, bit in service_bits.items()
    ]
    cell_keys = expr("int(floor(100 * lat)) AS cell_y"), expr(
        "int(floor(100 * lon)) AS cell_x"
    )
    cells = coverage.groupBy(*cell_keys).agg(
        F.sum("places").alias("places"), array(*unserved_exprs).alias("gaps")
    )
    return cells.select("cell_y", "cell_x", "places", inline("gaps"))
