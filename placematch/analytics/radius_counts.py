"""Count the places within a radius of every site without generating all pairs.

A site in a non-hot cell is keyed by that cell, and its neighbours are replicated to it. All of its
pairs are therefore produced in one task, regardless of group, and aggregated there into a single
row of counts.

Sites in a hot cell are sorted along a Hilbert curve and split into clusters (``lump``) with a fixed
number of sites, so clusters cover less ground in denser areas. A cluster entirely inside a site's
radius contributes its precomputed total. Sites are compared individually only in clusters on the
radius boundary, and in the few that may contain the nearest neighbour. With ``n`` sites inside the
radius, the number of such comparisons grows as sqrt(n).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from placematch.functions.geo import distance_km, unit_vector_sql
from placematch.operators.lumps import (
    AXES,
    TOLERANCE,
    chord,
    hilbert_index_sql,
    vector_length_sql,
)
from placematch.operators.skew import HotKeys
from placematch.operators.spatial_join import CELL_COLUMN, RadiusJoin, prefixed
from placematch.session import materialize, task_count

SITES_PER_CLUSTER = 32

_EXPLODE_GROUPS_SQL = "explode(array_distinct(array('', nvl(site_group, '')))) AS group"


def count_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Count the places strictly within the radius of each site.

    ``sites`` must be materialized and distinct, with ``group``, ``lat``, ``lon`` and a ``places``
    count. In the result, ``overall`` counts all places in the radius, including the site's own;
    ``within`` counts those in the site's group; and ``nearest_km`` is the distance from one of the
    site's places to the nearest other place counted in ``within``. The empty group matches every
    group. Sites with a null group contribute to the counts but get no output row.
    """
    site_keys = [col(f"site_{name}").alias(name) for name in ("group", "lat", "lon")]
    agg_exprs = (
        "sum(overall) AS overall",
        "sum(within) AS within",
        "min(apart_km) AS nearest_km",
    )
    return (
        find_radius_matches(sites, radius_km)
        .groupBy(*site_keys)
        .agg(*map(expr, agg_exprs))
    )


def find_radius_matches(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return each site's count contributions from whole clusters and individual sites in its radius."""
    join = RadiusJoin(radius_km, "other", "site")
    sites, others = prefixed(sites, "site"), prefixed(sites, "other")
    hot_cells = join.crowded_cells(others, None)
    # Outside hot cells, comparing all nearby sites is cheaper than building clusters.
    cold_sites, hot_sites = hot_cells.split(join.homes(sites))
    cold_probes, _ = hot_cells.split(join.visits(others))
    pairs = join.within_radius(
        hot_cells.cleared().pair_up(cold_probes, cold_sites.dropna(subset="site_group"))
    )
    cold_counts = _count_contributions(
        pairs, is_overall="true", is_within="site_group IN ('', other_group)"
    )
    if not hot_cells:
        return cold_counts
    join = replace(join, left="site")
    _, boundary_sites = hot_cells.split(join.visits(cold_sites.drop(CELL_COLUMN)))
    members = _members(
        hot_sites.drop(CELL_COLUMN), boundary_sites.drop(CELL_COLUMN).distinct()
    )
    hot_pairs = _join_nearby_clusters(members, replace(join, on=("group",)))
    return cold_counts.union(
        _count_contributions(
            hot_pairs, is_overall="group = ''", is_within="group = site_group"
        )
    )


def _count_contributions(
    pairs: DataFrame, is_overall: str, is_within: str
) -> DataFrame:
    """Compute each pair's contribution to its site's counts, using the two SQL predicates."""
    has_other_place = (
        "other_lat != site_lat OR other_lon != site_lon OR other_places > 1"
    )
    return pairs.selectExpr(
        "site_group",
        "site_lat",
        "site_lon",
        f"if({is_overall}, other_places, 0) AS overall",
        f"if({is_within}, other_places, 0) AS within",
        f"if({is_within} AND ({has_other_place}), distance_km, NULL) AS apart_km",
    )


def _members(hot_sites: DataFrame, boundary_sites: DataFrame) -> DataFrame:
    """Aggregate the points in and around hot cells, per group and again across all groups.

    ``asks`` flags the query sites: rows that represent a hot-cell site in its own group.
    """
    all_sites = hot_sites.withColumn("asks", lit(True)).union(
        boundary_sites.withColumn("asks", lit(False))
    )
    grouped_points = all_sites.selectExpr("*", _EXPLODE_GROUPS_SQL).groupBy(
        "group", "site_lat", "site_lon"
    )
    is_query_site = expr("bool_or(asks AND group <=> site_group) AS asks")
    return materialize(
        grouped_points.agg(F.sum("site_places").alias("places"), is_query_site)
    )


def _join_nearby_clusters(members: DataFrame, join: RadiusJoin) -> DataFrame:
    """Join each query site to the nearby clusters and members of its own group and the empty group."""
    radius_chord = chord(join.radius_km)
    clusters = materialize(_lumps(members, join))
    probes = join.visits(_with_nearest_bound(clusters))
    min_dist_sql = vector_length_sql(
        "greatest(min_{a} - site_{a}, site_{a} - max_{a}, 0)"
    )
    max_dist_sql = vector_length_sql("greatest(site_{a} - min_{a}, max_{a} - site_{a})")
    can_use_total = f"{max_dist_sql} < {radius_chord - TOLERANCE}D AND {min_dist_sql} > nearest_bound + {TOLERANCE}"
    other_columns = (
        "member.lat other_lat",
        "member.lon other_lon",
        "nvl(member.places, total) other_places",
    )
    return (
        join.crowded_cells(members, None)
        .pair_up(probes, clusters)
        .filter(f"{min_dist_sql} <= {radius_chord + TOLERANCE}D")
        .withColumn(
            "member", expr(f"explode_outer(if({can_use_total}, NULL, members))")
        )
        .filter(
            f"member IS NULL OR {vector_length_sql('member.{a} - site_{a}')} <= {radius_chord + TOLERANCE}D"
        )
        .withColumn(
            "distance_km",
            distance_km("site_lat", "site_lon", "member.lat", "member.lon"),
        )
        .filter(f"member IS NULL OR distance_km < {join.radius_km}D")
        .selectExpr("*", *other_columns)
    )


def _lumps(sites: DataFrame, join: RadiusJoin) -> DataFrame:
    """Return one row per cluster with its group, cell, ``members``, ``total`` places and bounding box."""
    point_columns = "site_lat", "site_lon"
    indexed_sites = sites.withColumn(
        "on_curve", expr(hilbert_index_sql(*point_columns, join.radius_km))
    )
    sort_keys = [*join.keys, "on_curve"]
    partitioned = join.homes(indexed_sites).repartitionByRange(
        task_count(sites), *sort_keys
    )
    with_cluster_id = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "lump", expr(f"monotonically_increasing_id() div {SITES_PER_CLUSTER}")
    )
    # Compute the members' unit vectors after the shuffle that collects them.
    vector_sql = ", ".join(
        f"{coord} AS {a}" for a, coord in unit_vector_sql("m.lat", "m.lon").items()
    )
    collect_sql = "collect_list(struct(site_lat AS lat, site_lon AS lon, places, asks))"
    member_sql = f"struct(m.lat AS lat, m.lon AS lon, m.places AS places, m.asks AS asks, {vector_sql})"
    agg_exprs = [
        f"transform({collect_sql}, m -> {member_sql}) AS members",
        "sum(places) AS total",
    ]
    for axis, coord in unit_vector_sql(*point_columns).items():
        agg_exprs += [f"min({coord}) AS min_{axis}", f"max({coord}) AS max_{axis}"]
    clusters = materialize(with_cluster_id.drop("on_curve")).groupBy(*join.keys, "lump")
    return clusters.agg(*map(expr, agg_exprs))


def _with_nearest_bound(clusters: DataFrame) -> DataFrame:
    """Return one row per query site and ``group`` to count, with a ``nearest_bound``.

    In the site's own group, the distance to another member of its cluster is an upper bound on the
    nearest-neighbour distance. Other groups need no nearest neighbour, so their bound is negative.
    """
    sites = clusters.selectExpr(
        "group AS site_group", "members", "posexplode(members) AS (at, site)"
    )
    adjacent_member_sql = "get(members, if(at = 0, 1, at - 1)) AS fellow"
    sites = sites.filter("site.asks").selectExpr(
        "site_group", "site", adjacent_member_sql
    )
    return sites.selectExpr("*", _EXPLODE_GROUPS_SQL).selectExpr(
        "group",
        "site_group",
        *(f"site.{name} AS site_{name}" for name in ("lat", "lon", *AXES)),
        f"if(group = site_group, {vector_length_sql('fellow.{a} - site.{a}')}, -1) AS nearest_bound",
    )
