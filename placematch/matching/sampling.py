"""Sample pairs uniformly within each score band, without generating all pairs of co-located places.

Conceptually, each pair gets an exponentially distributed random key and the smallest keys are
sampled. The minimum key among a place's ``n`` pairs is also exponential, scaled by ``1 / n``, so it
can be drawn from the count alone. Only the places with the smallest minimums can contribute to the
sample, so only their pairs are generated. Since the distribution is memoryless, a place's other
keys are its minimum plus independent exponential draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    ln,
    shiftrightunsigned,
    xxhash64,
)

from placematch.functions.scores import SCORE_FEATURES, rule_score, score_band
from placematch.matching.agreement import count_agreement_patterns
from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import FSQ_ID, OSM_ID, PAIR_ID
from placematch.operators.ranking import top_per_group
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.session import materialize


def sample_by_band(
    nearby: NearbyPlaces,
    excluded: DataFrame,
    bands_per_point: int,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``size`` pairs per ``band``, with ``draw_no``, ``score`` and the total ``band_pairs``.

    Pairs whose ids are in ``excluded`` are neither counted nor sampled. Random keys are seeded
    hashes of ids, so the result is independent of input order and partitioning.
    """
    score = rule_score(nearby.threshold_km)
    band = score_band(bands_per_point, score).alias("band")
    fsq, osm = nearby.sides(*SCORE_FEATURES)
    excluded = materialize(excluded.select(*PAIR_ID).distinct())
    excluded_pairs = materialize(lookup_join(excluded, fsq, FSQ_ID, "inner"))
    excluded_pairs = nearby.join.within_radius(
        lookup_join(excluded_pairs, osm, OSM_ID, "inner")
    )
    band_edges = [
        nearby.threshold_km * step / bands_per_point for step in range(bands_per_point)
    ]
    counts = count_agreement_patterns(
        nearby, {"band": band}, SCORE_FEATURES, band_edges
    )
    counts = counts.union(excluded_pairs.select("fsq_id", band, lit(-1))).groupBy(
        "fsq_id", "band"
    )
    counts = materialize(counts.agg(F.sum("pairs").alias("pairs")).filter("pairs > 0"))

    min_keys = counts.withColumn(
        "lowest", _exponential_variate(seed, "fsq_id", "band") / col("pairs")
    )
    top_places = materialize(
        top_per_group(min_keys, ["band"], ["lowest", "fsq_id"], size, "place_no")
    )
    selected_fsq = materialize(fsq.join(broadcast_if_small(top_places), FSQ_ID, "semi"))
    pairs = nearby.join.probe(selected_fsq, osm).select(
        *PAIR_ID, band, score.alias("score")
    )
    pairs = pairs.join(excluded, PAIR_ID, "anti").withColumn(
        "draw", _exponential_variate(seed, *PAIR_ID)
    )
    top_pairs = top_per_group(
        pairs, ["fsq_id", "band"], ["draw", *OSM_ID], size, "pair_no"
    )
    random_key = expr("lowest + (draw - min(draw) OVER (PARTITION BY fsq_id, band))")
    keyed_pairs = top_pairs.join(top_places, ["fsq_id", "band"]).withColumn(
        "lot", random_key
    )

    sample = top_per_group(keyed_pairs, ["band"], ["lot", *PAIR_ID], size, "draw_no")
    band_sizes = counts.groupBy("band").agg(F.sum("pairs").alias("band_pairs"))
    sample = sample.join(broadcast(band_sizes), "band")
    return sample.select("band", "draw_no", "band_pairs", *PAIR_ID, "score")


def _exponential_variate(seed: int, *key_columns: str) -> Column:
    """Return a standard exponential variate that depends only on the seed and the key columns."""
    top_bits = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12)
    return -ln((top_bits + 0.5) / 2**52)
