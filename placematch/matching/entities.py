"""Entity resolution: cluster records from any source by proximity and name similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array

from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import DEFAULT_THRESHOLD_M, NAME_SIMILARITY_THRESHOLD
from placematch.matching.merging import FIELDS
from placematch.matching.places import (
    Snapshots,
    deduplicate_places,
    normalise_other_sources,
)
from placematch.operators.bridges import find_bridges
from placematch.operators.components import connected_components
from placematch.operators.name_join import find_similar_nearby_pairs
from placematch.operators.ranking import unpivot_fields, plurality_vote
from placematch.operators.sieve import BloomFilter
from placematch.operators.skew import lookup_join
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import materialize

LINK_FEATURES = ("place_key", "lat", "lon", "squashed_name")

_NAME_POINT_KEY = ["lat", "lon", "squashed_name"]
_IS_LINKABLE = "lat IS NOT NULL AND length(squashed_name) >= 3"


def prepare_linkable_records(
    snapshots: Snapshots, other_places: DataFrame, *features: str
) -> DataFrame:
    """Union and materialize the places of all sources with ``LINK_FEATURES`` and ``features``."""
    columns = [*LINK_FEATURES, *features]
    others = deduplicate_places(normalise_other_sources(other_places), *columns)
    return materialize(snapshots.both(*columns).union(others))


def find_similar_neighbours(
    places: DataFrame,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find unordered pairs of nearby places with similar names and equal ``within`` columns.

    ``places`` must be materialized and have ``place_key``, ``lat``, ``lon`` and ``squashed_name``.
    Returns ``key_a`` (lower), ``key_b`` (higher), ``within``, ``distance_km`` and ``name_jaccard``.
    """
    places = places.select("place_key", "lat", "lon", "squashed_name", *within)
    join = RadiusJoin(threshold_to_km(threshold_m), "a", "b", tuple(within))
    sides = prefixed(places, "a", *within), prefixed(places, "b", *within)
    pairs = find_similar_nearby_pairs(
        join, *sides, join.crowded_cells(*sides), min_jaccard
    )
    return pairs.filter("a_place_key < b_place_key").selectExpr(
        "a_place_key AS key_a",
        "b_place_key AS key_b",
        *within,
        "distance_km",
        "name_jaccard",
    )


def resolve_entities(
    places: DataFrame,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Add ``entity_key`` and the ``members`` count to each place.

    ``places`` must be materialized and have the columns ``find_similar_neighbours`` requires.
    An entity is a connected component of the link graph, identified by its lowest place key.
    Records with the same name and coordinates are linked to one representative, and only that one
    is compared with its neighbours, so the cost is linear in the number of duplicates.
    """
    groups = _group_by_name_and_point(places)
    duplicate_groups = groups.filter("height > 1")
    maybe_duplicates, _ = BloomFilter(duplicate_groups.select(*_NAME_POINT_KEY)).split(
        places.filter(_IS_LINKABLE)
    )
    duplicates = lookup_join(
        maybe_duplicates, duplicate_groups, _NAME_POINT_KEY, "inner"
    )
    representatives = groups.withColumnRenamed("first", "place_key")
    links = find_similar_neighbours(representatives, threshold_m, min_jaccard)
    edges = links.select("key_a", "key_b").union(
        duplicates.select("first", "place_key")
    )

    labels = materialize(connected_components(edges).toDF("place_key", "entity_key"))
    sizes = labels.groupBy("entity_key").agg(count("*").alias("members"))
    linked = lookup_join(labels, sizes, ["entity_key"], "inner")
    return places.join(linked, "place_key", "left").withColumns(
        {
            "entity_key": expr("nvl(entity_key, place_key)"),
            "members": expr("nvl(members, 1)"),
        }
    )


def find_bridge_links(
    places: DataFrame,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    min_jaccard: float = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find bridges: links whose removal would split an entity of three or more records.

    Links come from ``find_similar_neighbours``. ``places_a`` and ``places_b`` count the records on
    either side. Records with the same name and coordinates are collapsed into one graph node. A
    record linked to one of them is linked to all of them, so none of their links is a bridge.
    """
    representatives = _group_by_name_and_point(places).withColumnRenamed(
        "first", "place_key"
    )
    links = find_similar_neighbours(representatives, threshold_m, min_jaccard)
    links = materialize(links.withColumnsRenamed({"key_a": "left", "key_b": "right"}))
    for endpoint in ("left", "right"):
        node_weights = representatives.select("place_key", "height").toDF(
            endpoint, f"{endpoint}_weight"
        )
        links = materialize(lookup_join(links, node_weights, [endpoint]))
    bridges = find_bridges(links).filter("left_side + right_side >= 3")
    singleton_links = links.filter("left_weight = 1 AND right_weight = 1")
    return bridges.join(singleton_links, ["left", "right"]).selectExpr(
        *["left AS key_a", "right AS key_b", "component AS entity_key"],
        *[
            "distance_km",
            "name_jaccard",
            "left_side AS places_a",
            "right_side AS places_b",
        ],
    )


def _group_by_name_and_point(places: DataFrame) -> DataFrame:
    """Return the lowest key (``first``) and record count (``height``) per name and point."""
    agg_exprs = F.min("place_key").alias("first"), count("*").alias("height")
    return materialize(
        places.filter(_IS_LINKABLE).groupBy(*_NAME_POINT_KEY).agg(*agg_exprs)
    )


def build_golden_records(members: DataFrame) -> DataFrame:
    """Build one golden record per entity from the materialized output of ``resolve_entities``.

    Each field takes its most frequent value, with ties broken by the lowest member key. The
    coordinates come from the lowest-keyed member that has them. Votes are pre-aggregated before
    the shuffle.
    """
    linked = members.filter("members > 1")
    vote_counts = (
        unpivot_fields(linked, ["entity_key", "place_key"], FIELDS)
        .groupBy("entity_key", "field", "value")
        .agg(count("*").alias("votes"), F.min("place_key").alias("voter"))
    )
    field_values = vote_counts.groupBy("entity_key").agg(
        *[
            plurality_vote("value", "votes", "voter", f"field = '{name}'").alias(name)
            for name in FIELDS
        ]
    )
    # All linked members have coordinates, since linking is based on distance.
    locations = linked.groupBy("entity_key", "members").agg(
        sort_array(collect_set("source")).alias("sources"),
        expr("min_by(struct(lat, lon, source AS provenance), place_key) AS point"),
    )
    columns = ["entity_key", "members", "sources", *FIELDS]
    singletons = members.filter("members = 1").selectExpr(
        *["entity_key", "members", "array(source) AS sources"],
        *[f"nullif({name}, '') AS {name}" for name in FIELDS],
        *["lat", "lon", "nvl2(lat, source, NULL) AS provenance"],
    )
    return (
        locations.join(field_values, "entity_key")
        .select(*columns, "point.*")
        .unionByName(singletons)
    )
