"""K-means clustering of name embeddings for semantic blocking.

Every pass scans all names. Initialisation uses k-means|| (Bahmani et al., 2012): a few passes
sample candidate centres far from the existing candidates, another weights each candidate by the
number of names nearest to it, and the weighted candidates are reduced to the initial centres.
Lloyd passes then refine the centres until almost no names are reassigned.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from placematch.embeddings import DIMENSIONS
from placematch.embeddings.arrays import to_matrix
from placematch.session import create_literal_df

log = logging.getLogger(__name__)

MAX_CLUSTERS = 1_000

_SEEDING_PASSES = 3
_CANDIDATES_PER_CLUSTER = 3
_TRIALS_PER_CENTRE = 6
_REDUCTION_PASSES = 20
_CONVERGENCE_TOLERANCE = 0.02

# Sums use integer multiples of this step, so the result does not depend on summation order.
_QUANTISATION_STEP = 2.0**-24


def fit_centres(
    embedded: DataFrame, n_clusters: int, seed: int = 0, max_passes: int = 50
) -> DataFrame:
    """Fit up to ``n_clusters`` centres to materialized rows of distinct ``name`` and ``embedding``.

    Each centre is the mean of all embeddings assigned to it in the last pass. All-zero embeddings
    are ignored. The result does not depend on row order.
    """
    if not 1 <= n_clusters <= MAX_CLUSTERS:
        raise ValueError(
            f"ask for between 1 and {MAX_CLUSTERS} clusters, not {n_clusters}"
        )
    centres = np.empty((0, DIMENSIONS))
    for pass_no in range(_SEEDING_PASSES):
        candidates = _sample_candidate_centres(
            embedded,
            centres,
            _CANDIDATES_PER_CLUSTER * n_clusters,
            f"{seed}, {pass_no}",
        )
        centres = np.vstack([centres, candidates])
    if len(centres):
        means, sizes, _ = _lloyd_pass(embedded, centres, centres[:1])
        centres = _run_lloyd_until_converged(
            embedded,
            _reduce_candidate_centres(means, sizes, n_clusters, seed),
            max_passes,
        )
    schema = "cluster_no int, centre array<double>"
    return create_literal_df(embedded.sparkSession, enumerate(centres.tolist()), schema)


def with_cluster(embedded: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centre's ``cluster_no`` to seen or unseen names; null for zero embeddings."""
    centre_rows = sorted(centres.take(MAX_CLUSTERS + 1))
    if len(centre_rows) > MAX_CLUSTERS:
        raise ValueError(f"there may be at most {MAX_CLUSTERS} centres")
    centre_matrix = np.array([row.centre for row in centre_rows]).reshape(
        -1, DIMENSIONS
    )

    @arrow_udf("int")
    def assign_cluster(embeddings: pa.Array) -> pa.Array:
        if not len(centre_matrix):
            return pa.nulls(len(embeddings), pa.int32())
        points = to_matrix(embeddings, DIMENSIONS)
        return pa.array(
            _nearest_centres(points, centre_matrix),
            pa.int32(),
            mask=~points.any(axis=1),
        )

    return embedded.withColumn("cluster_no", assign_cluster("embedding"))


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)


def _sample_candidate_centres(
    embedded: DataFrame, candidates: np.ndarray, sample_size: int, salt: str
) -> np.ndarray:
    """Sample embeddings, weighted by their squared distance to the nearest existing candidate.

    Each name draws an exponential sort key with its weight as the rate, and the names with the
    smallest keys are selected.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["embedding"], DIMENSIONS).astype(np.float64)
            nearest = (
                candidates[_nearest_centres(points, candidates)]
                if len(candidates)
                else 0
            )
            weights = np.square(points - nearest).sum(axis=1) * points.any(axis=1)
            eligible = np.flatnonzero(weights)
            sort_keys = batch["draw"].to_numpy()[eligible] / weights[eligible]
            selected = np.argsort(sort_keys)[:sample_size]
            sampled = batch["embedding"].take(eligible[selected])
            yield pa.record_batch({"time": sort_keys[selected], "point": sampled})

    draw_sql = f"-ln((pmod(xxhash64({salt}, name), {2**52}) + 1) / {2**52}D) AS draw"
    draws = embedded.selectExpr(draw_sql, "cast(embedding AS array<float>)")
    sampled_rows = (
        draws.mapInArrow(sample_batches, "time double, point array<float>")
        .orderBy("time")
        .take(sample_size)
    )
    return np.array([row.point for row in sampled_rows]).reshape(-1, DIMENSIONS)


def _reduce_candidate_centres(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Reduce the candidates to initial centres with weighted greedy k-means++ and Lloyd passes."""
    rng, selected = np.random.default_rng(seed), []
    min_sq_distances = np.full(len(points), 4.0)
    while len(selected) < n_clusters and (costs := weights * min_sq_distances).any():
        trials = rng.choice(len(points), _TRIALS_PER_CENTRE, p=costs / costs.sum())
        trial_sq_distances = np.minimum(
            min_sq_distances, np.square(points - points[trials, None]).sum(axis=2)
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    centres = points[selected]
    for _ in range(_REDUCTION_PASSES):
        membership = np.eye(len(centres))[_nearest_centres(points, centres)].T * weights
        centres = _cluster_means(membership @ points, membership.sum(axis=1), centres)
    return centres


def _run_lloyd_until_converged(
    embedded: DataFrame, centres: np.ndarray, max_passes: int
) -> np.ndarray:
    means, _, reassigned_fraction = _lloyd_pass(embedded, centres, centres[:1])
    for _ in range(1, max_passes):
        centres, (means, _, reassigned_fraction) = means, _lloyd_pass(
            embedded, means, centres
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return means
    log.warning(
        "name clusters have not settled: %.0f%% of names still move",
        100 * reassigned_fraction,
    )
    return means


def _cluster_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], fallback)


def _lloyd_pass(
    embedded: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return cluster means, sizes and the fraction of names reassigned since ``previous_centres``."""
    # One row of totals per cluster: embedding sum, size and number of names reassigned to it.
    shape = len(centres), DIMENSIONS + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            points = to_matrix(batch["embedding"], DIMENSIONS)
            points = points[points.any(axis=1)].astype(np.float64)
            nearest = _nearest_centres(points, centres)
            is_reassigned = nearest != _nearest_centres(points, previous_centres)
            rows = np.column_stack(
                [
                    np.rint(points / _QUANTISATION_STEP),
                    np.ones(len(points)),
                    is_reassigned,
                ]
            )
            for cluster in np.unique(nearest):
                totals[cluster] += rows[nearest == cluster].sum(axis=0).astype(np.int64)
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partials = embedded.select("embedding").mapInArrow(
        aggregate_partition, "slot bigint, total bigint"
    )
    summed = (
        partials.groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("slot")
    )
    totals = summed["total"].to_numpy().reshape(shape)
    sums = totals[:, :DIMENSIONS] * _QUANTISATION_STEP
    sizes = totals[:, -2]
    reassigned_counts = totals[:, -1]
    return (
        _cluster_means(sums, sizes, centres),
        sizes,
        reassigned_counts.sum() / sizes.sum(),
    )
