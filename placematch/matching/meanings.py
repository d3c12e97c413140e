"""Find nearby places with semantically similar names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placematch.embeddings import NameEncoder
from placematch.embeddings.threshold_join import (
    cosine_similarity_join,
    with_canonical_name,
)
from placematch.functions.reuse import settled
from placematch.matching.cohorts import join_through_links, distinct_values_by_cell
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import PAIR_ID
from placematch.operators.spatial_join import CELL_COLUMN
from placematch.session import run_in_parallel, materialize


def find_semantic_pairs(
    nearby: NearbyPlaces, encoder: NameEncoder, min_cosine: float
) -> DataFrame:
    """Return ids, ``distance_km`` and ``name_cosine`` of all nearby pairs that reach ``min_cosine``.

    Regular cells compare all their nearby pairs. Crowded cells first run a similarity join on their
    distinct canonical names, then generate only the pairs whose names matched.
    """
    columns = [*PAIR_ID, "distance_km", "name_cosine"]
    pairs, *crowded_sides = nearby.apart_from_crowds("name")
    pairs = encoder.with_cosine(pairs, "fsq_name", "osm_name").select(*columns)
    pairs = settled(pairs, "name_cosine").filter(col("name_cosine") >= min_cosine)
    if not crowded_sides:
        return pairs
    fsq, osm = crowded_sides = with_name_embeddings(crowded_sides, encoder)
    links = cosine_similarity_join(
        *distinct_values_by_cell(crowded_sides, "meaning"),
        encoder,
        min_cosine,
        [CELL_COLUMN],
    )
    links = materialize(
        links.toDF(CELL_COLUMN, "fsq_meaning", "osm_meaning", "name_cosine")
    )
    return pairs.union(
        nearby.join.within_radius(join_through_links(fsq, links, osm)).select(*columns)
    )


def with_name_embeddings(
    crowded_sides: Sequence[DataFrame], encoder: NameEncoder
) -> list[DataFrame]:
    """Add canonical names (``fsq_meaning``, ``osm_meaning``) to the crowded sides and materialize them."""

    def materialize_side(places: DataFrame, side: str) -> DataFrame:
        return materialize(
            with_canonical_name(places, encoder, f"{side}_name", f"{side}_meaning")
        )

    jobs = (
        partial(materialize_side, places, side)
        for places, side in zip(crowded_sides, ("fsq", "osm"))
    )
    return run_in_parallel(crowded_sides[0].sparkSession, *jobs)
