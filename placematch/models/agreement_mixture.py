"""Unsupervised Fellegi-Sunter model that estimates a match probability per agreement pattern."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placematch.session import create_literal_df

_MAX_FLAGS = 16
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class AgreementMixture:
    """A fitted model. ``parameters`` has one row per flag and ``patterns`` one row per pattern."""

    parameters: DataFrame
    patterns: DataFrame


def fit(
    pairs: DataFrame, flags: Sequence[str], copies: Column, iterations: int = 25
) -> AgreementMixture:
    """Fit a mixture of matches and non-matches by expectation-maximisation.

    Flags are assumed conditionally independent, and each row represents ``copies`` pairs. Pairs
    with the same flags are interchangeable, so Spark counts the patterns in a single pass and the
    iterations run on the driver over those few counts.
    """
    if len(flags) > _MAX_FLAGS:
        raise ValueError(f"at most {_MAX_FLAGS} flags are supported")
    pattern_rows = pairs.groupBy(*flags).agg(F.sum(copies)).collect()
    agreements = np.array([row[:-1] for row in pattern_rows], bool).reshape(
        -1, len(flags)
    )
    counts = np.array([row[-1] for row in pattern_rows], float)

    # Index 0 is the match class and index 1 the non-match class.
    priors = np.array([0.1, 0.9])
    agreement_probs = np.repeat([[0.9], [0.1]], len(flags), axis=1)

    def compute_posteriors() -> np.ndarray:
        likelihoods = np.where(
            agreements, agreement_probs[:, None], 1 - agreement_probs[:, None]
        ).prod(axis=2)
        joint = priors[:, None] * likelihoods
        return joint / joint.sum(axis=0)

    for _ in range(iterations if pattern_rows else 0):
        expected_counts = compute_posteriors() * counts
        class_sizes = expected_counts.sum(axis=1)
        priors = np.clip(
            class_sizes / counts.sum(), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        agreement_probs = np.clip(
            expected_counts @ agreements / class_sizes[:, None],
            _MIN_PROBABILITY,
            1 - _MIN_PROBABILITY,
        )

    spark = pairs.sparkSession
    parameters = create_literal_df(
        spark,
        [(flag, priors[0], *agreement_probs[:, i]) for i, flag in enumerate(flags)],
        "flag string, match_share double, chance_if_match double, chance_if_non_match double",
    )
    patterns = create_literal_df(
        spark,
        [
            (*row, match_prob)
            for row, match_prob in zip(pattern_rows, compute_posteriors()[0])
        ],
        "".join(f"{flag} boolean, " for flag in flags)
        + "pairs bigint, probability double",
    )
    return AgreementMixture(parameters, patterns)
