"""Isotonic calibration of the rule score, mapping score bands to match probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if

from placematch.functions.scores import MAX_SCORE, score_band
from placematch.session import create_literal_df

BANDS_PER_POINT = 10
BANDS = BANDS_PER_POINT * MAX_SCORE


def fit_bands(pairs: DataFrame) -> DataFrame:
    """Fit a non-decreasing ``probability`` per ``band`` to ``is_match`` (pool adjacent violators).

    Spark aggregates the pairs to counts per band. Empty bands are forward-filled, and leading
    empty bands take the first fitted value. If there are no pairs, all probabilities are null.
    """
    counts = pairs.groupBy(score_band(BANDS_PER_POINT)).agg(
        count_if("is_match"), count("*")
    )
    pools: list[tuple[int, int, int]] = []
    for first_band, matches, total in sorted(counts.collect()):
        while pools and pools[-1][1] * total > matches * pools[-1][2]:
            first_band, prev_matches, prev_total = pools.pop()
            matches, total = matches + prev_matches, total + prev_total
        pools.append((first_band, matches, total))

    rates = {first_band: matches / total for first_band, matches, total in pools}
    rate, rows = next(iter(rates.values()), None), []
    for band in range(BANDS):
        rate = rates.get(band, rate)
        rows.append((band, rate))
    return create_literal_df(pairs.sparkSession, rows, "band int, probability double")


def calibrate(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``band`` and ``probability`` to scored pairs, using the output of ``fit_bands``."""
    banded = pairs.withColumn("band", score_band(BANDS_PER_POINT))
    return banded.join(broadcast(bands), "band").select(*banded.columns, "probability")
