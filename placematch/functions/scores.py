"""Rule-based scoring of place pairs.

The expressions expect one row per pair, with ``distance_km`` and the features of both places,
prefixed ``fsq_`` and ``osm_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, least, lit

DEFAULT_THRESHOLD_M = 25.0
WIDE_THRESHOLD_M = 100.0
MAX_SCORE = 3

SCORE_FEATURES = ("category", "phone", "website")
SCORE_COLUMNS = ["distance_km", "category_score", "phone_website_score", "score"]

# Minimum trigram Jaccard and embedding cosine similarity for two names to count as similar.
NAME_SIMILARITY_THRESHOLD = 0.5
SEMANTIC_SIMILARITY_THRESHOLD = 0.7


def agrees(feature: str) -> Column:
    """Check whether both places have the same non-empty value for a feature; never null."""
    return expr(
        f"coalesce(fsq_{feature} = osm_{feature} AND fsq_{feature} != '', false)"
    )


def shares_contact() -> Column:
    """Check whether the places have the same phone or the same website."""
    return agrees("phone") | agrees("website")


def proximity_score(threshold_km: float | str) -> Column:
    """Return a score that decays linearly from 1 at zero distance to 0 at the threshold.

    The threshold is a number or a column name. Larger or null distances score 0.
    """
    threshold = col(threshold_km) if isinstance(threshold_km, str) else threshold_km
    return 1 - least(col("distance_km") / threshold, lit(1.0))


def rule_score(threshold_km: float | str) -> Column:
    """Return the proximity score, plus 1 for a category match and 1 for a phone or website match."""
    return (
        proximity_score(threshold_km)
        + agrees("category").cast("int")
        + shares_contact().cast("int")
    )


def is_supported() -> Column:
    """Check whether a scored pair matches on category, phone or website, not just proximity."""
    return expr("category_score = 1 OR phone_website_score = 1")


def can_outrank_supported() -> Column:
    """Check whether a scored pair could outrank a supported pair, which always scores above 1."""
    return expr("category_score = 1 OR phone_website_score = 1 OR score > 0.999999")


def quantize(value: Column, decimals: int = 6) -> Column:
    """Round to a fixed-point integer so that floating-point error does not break ties."""
    return floor(value * 10.0**decimals + 0.5)


def score_band(bands_per_point: int, score: Column | None = None) -> Column:
    """Return the equal-width band index of ``score``; the maximum score falls in the last band."""
    band = floor(bands_per_point * (col("score") if score is None else score))
    return least(band, lit(bands_per_point * MAX_SCORE - 1)).cast("int")
