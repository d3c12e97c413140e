"""Group places that score the same against every candidate and are interchangeable in an assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_json

from placematch.functions.scores import SCORE_FEATURES
from placematch.matching.places import fsq_key, osm_key
from placematch.operators.ranking import add_row_numbers_skew_aware
from placematch.operators.skew import lookup_join
from placematch.session import materialize

_KEYS = {"fsq": fsq_key, "osm": osm_key}


class EquivalentPlaces:
    """The materialized, prefixed places of one source, grouped by coordinates and score features.

    A phone or website that does not occur in ``candidates`` cannot affect a score and is ignored.
    ``leaders`` holds the first place of each group, with the group size in ``<source>_places``.
    """

    def __init__(self, places: DataFrame, source: str, candidates: DataFrame):
        (other_source,) = _KEYS.keys() - {source}
        for contact in ("phone", "website"):
            column = f"{source}_{contact}"
            known_contacts = candidates.selectExpr(
                f"{other_source}_{contact} AS {column}", "true AS is_known"
            )
            places = lookup_join(places, known_contacts.distinct(), [column])
            places = materialize(
                places.withColumn(column, expr(f"if(is_known, {column}, NULL)"))
            )
            places = places.drop("is_known")
        group_key = to_json(
            struct(*(f"{source}_{n}" for n in ("lat", "lon", *SCORE_FEATURES)))
        )
        keyed = places.withColumns({"traits": group_key, "member": _KEYS[source]()})
        members = materialize(
            add_row_numbers_skew_aware(keyed, ["member"], number=["traits"])
        )
        aggregates = F.min("member").alias("leader"), count("*").alias(
            f"{source}_places"
        )
        members = lookup_join(
            members, members.groupBy("traits").agg(*aggregates), ["traits"]
        )
        self._members = materialize(members)
        self.leaders = self._members.filter("number = 1").select(
            *places.columns, f"{source}_places"
        )

    def deal_out(self, matches: DataFrame, side: str) -> DataFrame:
        """Replace the leader key in ``side`` with the key of the member ``expand_group_edges`` assigned."""
        members = self._members.selectExpr(
            f"leader AS {side}", f"number AS {side}_no", "member"
        )
        assigned = matches.join(members, [side, f"{side}_no"])
        return assigned.withColumn(side, col("member")).drop("member", f"{side}_no")


def expand_group_edges(edges: DataFrame) -> DataFrame:
    """Explode each edge between groups into ``times`` rows, each with an unused member on both sides."""
    for side, other_side in (("left", "right"), ("right", "left")):
        running_total = F.sum("times").over(
            Window.partitionBy(side).orderBy(other_side)
        )
        edges = edges.withColumn(f"{side}_no", running_total)
    exploded = edges.withColumn("back", expr("explode(sequence(0, times - 1))"))
    member_numbers = {
        f"{side}_no": expr(f"int({side}_no - back)") for side in ("left", "right")
    }
    return exploded.withColumns(member_numbers).drop("back", "times")
