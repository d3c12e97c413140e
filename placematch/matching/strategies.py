"""Name-based and contact-based matching strategies that complement the rule score."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from placematch.embeddings import NameEncoder
from placematch.functions import scores
from placematch.functions.contacts import is_plausible_phone, is_plausible_website
from placematch.functions.geo import distance_km, distance_sql, threshold_to_km
from placematch.matching.pairs import with_name_jaccard
from placematch.matching.places import OSM_ID, PAIR_ID, Snapshots
from placematch.operators.nearest import nearest_targets
from placematch.operators.ranking import first_per_group
from placematch.operators.skew import lookup_counted, lookup_join
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import materialize, materialize_all

# Names shared by at most this many OSM places are searched by brute force.
_MAX_COLLECTED_BRANCHES = 32
_BRANCH_SEARCH_KM = 0.5

_CONTACT_KEY = ("kind", "value")

SPATIAL_KM = threshold_to_km(scores.DEFAULT_THRESHOLD_M)


def strategy_verdicts() -> dict[str, Column]:
    """Return each strategy's predicate for pairs with match names and ``with_name_similarities``."""
    return {
        "spatial": col("distance_km") < SPATIAL_KM,
        "category": scores.agrees("category"),
        "string": scores.agrees("match_name"),
        "ngram": col("name_jaccard") >= scores.NAME_SIMILARITY_THRESHOLD,
        "semantic": col("name_cosine") >= scores.SEMANTIC_SIMILARITY_THRESHOLD,
    }


def with_name_similarities(pairs: DataFrame, encoder: NameEncoder) -> DataFrame:
    """Add ``name_jaccard`` and ``name_cosine`` to pairs with names and trigram codes."""
    return encoder.with_cosine(with_name_jaccard(pairs), "fsq_name", "osm_name")


def find_nearest_same_name(snapshots: Snapshots) -> DataFrame:
    """Find the nearest OSM place with the same match name for each FSQ place that has one.

    For names with few branches, the branches are collected into an array and each place selects
    the nearest, so no pairs are sorted or shuffled. Chains use a nearest-neighbour search to avoid
    a cross join of their branches.
    """
    join_keys = ["match_name"]
    fsq, osm = materialize_all(
        snapshots.fsq("match_name", "lat", "lon"),
        snapshots.osm("match_name", "lat", "lon"),
    )
    fsq, osm = (side.filter("match_name != ''") for side in (fsq, osm))
    place_count = count("*").alias("osm_places")
    chain_sizes = materialize(
        osm.groupBy(*join_keys)
        .agg(place_count)
        .filter(f"osm_places > {_MAX_COLLECTED_BRANCHES}")
    )
    join_chains = partial(
        lookup_counted, lookup=chain_sizes, size=chain_sizes.count(), on=join_keys
    )
    columns = ["fsq_id", "match_name", "osm_places", *OSM_ID, "distance_km"]

    fsq_non_chains, osm_non_chains = (
        join_chains(side, how="left_anti") for side in (fsq, osm)
    )
    branch_list = collect_list(when(isnotnull("lat"), struct(*OSM_ID, "lat", "lon")))
    branches = (
        osm_non_chains.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(place_count, branch_list.alias("branches"))
    )
    candidates = lookup_join(fsq_non_chains, branches, join_keys, "inner").select(
        "*", _nearest_branch()
    )
    order = [scores.quantize(col("distance_km")), *OSM_ID]
    non_chain_matches = first_per_group(candidates.select(*columns), ["fsq_id"], order)

    fsq_chains, osm_chains = (join_chains(side, how="inner") for side in (fsq, osm))
    fsq_chains = materialize(fsq_chains)
    nearest = nearest_targets(
        fsq_chains, osm_chains, 1, OSM_ID, join_keys, _BRANCH_SEARCH_KM
    )
    return non_chain_matches.union(
        lookup_join(fsq_chains, nearest, [*join_keys, "lat", "lon"]).select(*columns)
    )


def _nearest_branch() -> Column:
    """Return the id and ``distance_km`` of the nearest entry in ``branches``, or null if none."""
    distance = distance_sql("lat", "lon", "b.lat", "b.lon")
    branch = (
        f"struct(b.osm_type AS osm_type, b.osm_id AS osm_id, {distance} AS distance_km)"
    )
    ranked = transform(
        expr(f"transform(branches, b -> {branch})"),
        lambda b: struct(
            scores.quantize(b["distance_km"]).alias("steps"), b.alias("branch")
        ),
    )
    return inline(array(when(isnotnull("lat"), array_min(ranked)["branch"])))


def _explode_contacts(snapshots: Snapshots, *extra_features: str) -> list[DataFrame]:
    """Return each source's places with prefixed columns, one row per contact (``kind``, ``value``)."""
    features = ("lat", "lon", "phone", "website", *extra_features)
    contacts = "posexplode(array(phone, website)) AS (kind, value)"
    return [
        prefixed(
            places.selectExpr("*", contacts).filter("value IS NOT NULL"),
            source,
            *_CONTACT_KEY,
        )
        for source, places in (
            ("fsq", snapshots.fsq(*features)),
            ("osm", snapshots.osm(*features)),
        )
    ]


def _join_on_unique_contact(fsq: DataFrame, osm: DataFrame) -> DataFrame:
    def filter_unique_contacts(contacts: DataFrame) -> DataFrame:
        place = first(
            struct(*[name for name in contacts.columns if name not in _CONTACT_KEY])
        )
        counts = contacts.groupBy(*_CONTACT_KEY).agg(
            count("*").alias("holders"), place.alias("place")
        )
        return counts.filter("holders = 1").select(*_CONTACT_KEY, "place.*")

    pairs = filter_unique_contacts(fsq).join(
        filter_unique_contacts(osm), list(_CONTACT_KEY)
    )
    return pairs.withColumn(
        "distance_km", distance_km("fsq_lat", "fsq_lon", "osm_lat", "osm_lon")
    )


def unique_contact_pairs(snapshots: Snapshots, *features: str) -> DataFrame:
    """Return a pair for each plausible phone or website that occurs exactly once in each source."""
    is_plausible = when(col("kind") == 0, is_plausible_phone(col("value"))).otherwise(
        is_plausible_website(col("value"))
    )
    plausible_contacts = (
        side.filter(is_plausible) for side in _explode_contacts(snapshots, *features)
    )
    return _join_on_unique_contact(*plausible_contacts)


def contact_matches(snapshots: Snapshots, threshold_m: float) -> DataFrame:
    """Return pairs sharing a phone or website, if they are nearby or it is unique in both sources.

    The contact is part of the spatial join key, so a chain's branches are paired only with nearby
    branches, and places in a dense area such as a mall only with those that share a contact.
    """
    fsq, osm = materialize_all(*_explode_contacts(snapshots))
    nearby_pairs = RadiusJoin(
        threshold_to_km(threshold_m), "fsq", "osm", _CONTACT_KEY
    ).pairs(fsq, osm)
    unique_pairs = _join_on_unique_contact(fsq, osm)
    flags = [scores.agrees(kind).alias(f"same_{kind}") for kind in ("phone", "website")]
    nearby_pairs, unique_pairs = (
        pairs.select(*PAIR_ID, *flags, lit(is_unique).alias("sole"), "distance_km")
        for pairs, is_unique in ((nearby_pairs, False), (unique_pairs, True))
    )
    return (
        nearby_pairs.union(unique_pairs)
        .groupBy(*PAIR_ID, "same_phone", "same_website")
        .agg(bool_or("sole").alias("sole"), F.max("distance_km").alias("distance_km"))
    )
