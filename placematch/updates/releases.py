"""Assign entity ids that are stable across releases, so that references to them stay valid.

A release is a single table. It has one row per place, with its ``place_key`` and its entity's
``stable_id``, and one row with a null ``place_key`` per merged or retired id. ``status`` records
what happened to the id; ``current_id``, ``entity_key`` and ``members`` describe the entity it now
resolves to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    when,
)

from placematch.operators.ranking import first_per_group
from placematch.operators.skew import lookup_join
from placematch.session import materialize

ID_COLUMNS = ["stable_id", "status", "current_id", "entity_key", "members"]


def build_first_release(entities: DataFrame) -> DataFrame:
    """Build release 1 from a table of ``place_key``, ``entity_key`` and ``members``."""
    new_id = concat(lit("1:"), "entity_key")
    with_ids = entities.withColumns(
        dict(stable_id=new_id, status=lit("new"), current_id=new_id)
    )
    return with_ids.select("place_key", *ID_COLUMNS)


def build_next_release(
    previous_release: DataFrame, entities: DataFrame, release_no: int
) -> DataFrame:
    """Build release ``release_no`` from the stored ``entities``, carrying over previous ids.

    An old entity's successor is the new entity that holds the largest share of its places. A
    successor inherits the id of the predecessor that contributed the most places; ties are broken
    by the lowest entity key. Ids deactivated in earlier releases are retained and redirected to
    their successors through later merges.
    """
    old_places = previous_release.filter("place_key IS NOT NULL").selectExpr(
        "place_key",
        "stable_id AS old_id",
        "entity_key AS old_key",
        "members AS old_members",
    )
    transitions = old_places.join(entities, "place_key")
    overlaps = transitions.groupBy("old_id", "old_key", "old_members", "entity_key")
    overlaps = materialize(overlaps.count())
    successors = materialize(
        first_per_group(overlaps, ["old_id"], [desc("count"), "entity_key"])
    )
    inherited_ids = first_per_group(
        successors, ["entity_key"], [desc("count"), "old_key"]
    )
    status = (
        when(expr("count = members AND count = old_members"), "same")
        .when(isnotnull("old_id"), "changed")
        .when(col("has_old_places"), "split")
        .otherwise("new")
    )
    stable_id = coalesce("old_id", concat(lit(f"{release_no}:"), "entity_key"))
    with_old_places = overlaps.selectExpr(
        "entity_key", "true AS has_old_places"
    ).distinct()
    active_ids = materialize(
        entities.filter("place_key = entity_key")
        .join(inherited_ids, "entity_key", "left")
        .join(with_old_places, "entity_key", "left")
        .withColumns(
            {"stable_id": stable_id, "status": status, "current_id": stable_id}
        )
        .select(*ID_COLUMNS)
    )
    redirects = lookup_join(successors, active_ids, ["entity_key"]).select(
        "old_id", *ID_COLUMNS[2:]
    )
    inactive_ids = id_records(previous_release).join(
        active_ids, "stable_id", "left_anti"
    )
    inactive_ids = lookup_join(
        inactive_ids.selectExpr("stable_id", "current_id AS old_id"),
        redirects,
        ["old_id"],
    )
    inactive_ids = inactive_ids.withColumn(
        "status", expr("nvl2(current_id, 'merged', 'retired')")
    )
    places = lookup_join(
        entities.select("place_key", "entity_key"), active_ids, ["entity_key"]
    )
    return places.unionByName(inactive_ids, allowMissingColumns=True).select(
        "place_key", *ID_COLUMNS
    )


def id_records(release: DataFrame) -> DataFrame:
    """Return one row per id in a release, including merged and retired ids."""
    return release.filter("place_key IS NULL OR place_key = entity_key").select(
        *ID_COLUMNS
    )
