"""Approximate nearest neighbor search over name embeddings, without shuffling the vectors.

Uses locality-sensitive hashing: each embedding is projected onto fixed random directions. Similar
vectors have their largest projections along the same few (leading) directions, so small subsets
of these serve as join keys. Spark groups the vectors by the first direction of each key, and full
keys are generated only inside the task. There, a 512-bit sketch of the projection signs filters
out most random collisions, as well as pairs that clearly rank outside the top k. Only the
remaining name pairs are re-encoded to compute their exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nth_value,
)

from placematch.embeddings.arrays import to_list_array, to_matrix, normalize_rows
from placematch.embeddings.encoders import DIMENSIONS, NameEncoder
from placematch.functions.reuse import settled
from placematch.operators import skew
from placematch.operators.ranking import top_per_group
from placematch.operators.skew import HotKeys, lookup_join
from placematch.operators.spatial_join import prefixed
from placematch.session import materialize, repartition_for_compute

_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(8)]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
_SIMULATED_PAIRS = 2_000

# Tolerance for sketch noise, in standard deviations. This misses 1% of borderline pairs.
_NOISE_STD_DEVS = 2.3

# Block sizes that limit task memory: queries expanded into keys, and collisions compared at once.
_QUERIES_PER_BLOCK = 1_024
_COLLISIONS_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class BlockingConfig:
    """LSH settings: two names collide if they share ``width`` of their leading ``directions``.

    Increasing either reduces random collisions at the cost of more keys per name. ``recall`` is
    the collision probability at the minimum cosine; more similar pairs almost always collide.
    """

    directions: int = 1024
    width: int = 3
    recall: float = 0.8

    def leading(self, min_cosine: float) -> int:
        """Estimate by simulation how many leading directions per vector achieve ``recall``."""
        if self.directions < _SKETCH_BITS or self.width < 1 or not 0 < self.recall < 1:
            raise ValueError(
                f"need {_SKETCH_BITS} directions or more and a recall below 1: {self}"
            )
        rng = np.random.default_rng(0)
        left, noise = rng.standard_normal((2, _SIMULATED_PAIRS, self.directions))
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * noise
        ranks = (
            np.argsort(np.argsort(-np.abs(projections)))
            for projections in (left, right)
        )
        shared_ranks = np.where(
            left * right > 0, np.maximum(*ranks) + 1, self.directions - 1
        )
        required_counts = np.sort(shared_ranks)[:, self.width - 1]
        return int(np.quantile(required_counts, self.recall, method="higher"))


def find_nearest_names(
    queries_df: DataFrame,
    targets_df: DataFrame,
    encoder: NameEncoder,
    count: int,
    min_cosine: float,
    blocking: BlockingConfig = BlockingConfig(),
    seed: int = 0,
) -> DataFrame:
    """Find up to ``count`` target names per query with an exact cosine of at least ``min_cosine``.

    Each input must be unique on ``name``. Returns ``query_name``, ``neighbor_no``,
    ``target_name`` and ``cosine``. Names with identical embeddings are searched only once.
    """
    names_df = queries_df.selectExpr("true is_query", "name").union(
        targets_df.selectExpr("false", "name")
    )
    names_df = materialize(repartition_for_compute(names_df, "name"))
    num_leading = blocking.leading(min_cosine)
    signature = _compute_signature(
        col("embedding"), blocking.directions, num_leading, seed
    ).alias("code")
    signatures_df = encoder.with_embedding(names_df).select(
        "is_query", "name", signature
    )
    signatures_df = materialize(
        signatures_df.select("is_query", "name", "code.*")
    ).filter("vector_id IS NOT NULL")
    vectors_df = signatures_df.groupBy(
        "is_query", "vector_id", *_SKETCH_COLUMNS, "leading"
    )
    vectors_df = materialize(vectors_df.agg(F.min("name").alias("name")))

    candidates_df = _candidates(
        vectors_df, num_leading, blocking.width, count, min_cosine
    )
    scored_df = encoder.with_cosine(candidates_df, "query_name", "target_name")
    scored_df = scored_df.selectExpr(
        "query_vector_id", "target_vector_id", "name_cosine AS cosine"
    )
    matches_df = settled(scored_df, "cosine").filter(col("cosine") >= min_cosine)

    signatures_df = signatures_df.select("is_query", "vector_id", "name")
    target_names_df = _side(signatures_df, "target")
    target_names_df = top_per_group(
        target_names_df, ["target_vector_id"], ["target_name"], count, "_rank"
    )
    order_by = [desc("cosine"), "target_name"]
    named_matches_df = lookup_join(
        materialize(matches_df), target_names_df, ["target_vector_id"], "inner"
    )
    top_matches_df = top_per_group(
        named_matches_df, ["query_vector_id"], order_by, count, "neighbor_no"
    )
    neighbors_df = lookup_join(
        _side(signatures_df, "query"), top_matches_df, ["query_vector_id"], "inner"
    )
    return neighbors_df.select("query_name", "neighbor_no", "target_name", "cosine")


def _side(df: DataFrame, side: str) -> DataFrame:
    side_df = df.filter(col("is_query") == (side == "query")).drop("is_query")
    return prefixed(side_df, side)


def _candidates(
    vectors_df: DataFrame, num_leading: int, width: int, count: int, min_cosine: float
) -> DataFrame:
    # Each sketch bit differs with probability angle / pi.
    max_distance = _max_hamming_distance(_SKETCH_BITS * math.acos(min_cosine) / math.pi)
    distance_cutoffs = [
        _max_hamming_distance(distance) for distance in range(max_distance + 1)
    ]

    def find_group_candidates(group: pa.Table) -> pa.Table:
        return _find_sketch_candidates(group, width, count, np.array(distance_cutoffs))

    first_direction = explode(F.slice("leading", 1, num_leading - width + 1))
    exploded_df = vectors_df.drop("name").withColumn("direction", first_direction)
    side_dfs = exploded_df.filter("is_query"), exploded_df.filter("NOT is_query")
    groups = HotKeys.find(*side_dfs, ["direction"], skew.LOOKUP_SLICE_ROWS).grouped(
        *side_dfs
    )
    collisions_df = groups.applyInArrow(
        find_group_candidates,
        "query_vector_id bigint, target_vector_id bigint, flips int",
    )
    query_window = Window.partitionBy("query_vector_id").orderBy("flips")
    kth_distance = coalesce(nth_value("flips", count).over(query_window), "flips")
    candidates_df = (
        collisions_df.withColumn(
            "allowed", lit(np.array(distance_cutoffs))[kth_distance]
        )
        .filter("flips <= allowed")
        .select("query_vector_id", "target_vector_id")
    )
    names_df = vectors_df.select("is_query", "vector_id", "name")
    for side in ("target", "query"):
        candidates_df = lookup_join(
            materialize(candidates_df), _side(names_df, side), [f"{side}_vector_id"]
        )
    return repartition_for_compute(candidates_df, "query_vector_id", "target_vector_id")


def _max_hamming_distance(expected_distance: float) -> int:
    """Return the largest plausible Hamming distance between sketches, given its expected value."""
    variance = max(expected_distance * (1 - expected_distance / _SKETCH_BITS), 1)
    return math.ceil(expected_distance + _NOISE_STD_DEVS * math.sqrt(variance))


class _SketchGroup:
    """The query or target side of a group of vectors that share a leading ``direction``."""

    def __init__(self, group: pa.Table, side: int):
        rows = group.filter(pc.equal(group["_side"], side))
        self.direction = group["direction"][0].as_py()
        self.ids = rows["vector_id"].to_numpy()
        self.bits = np.column_stack(
            [rows[column].to_numpy() for column in _SKETCH_COLUMNS]
        ).view(np.uint64)
        self.leading = to_matrix(
            rows["leading"].combine_chunks(), len(group["leading"][0])
        )

    def keys(
        self, row_indices: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted join keys starting with the group's direction, and their row indices."""
        leading = self.leading[row_indices].astype(np.int64)
        subsets = np.array(list(combinations(range(leading.shape[1]), width)))
        key_rows, subset_indices = np.nonzero(
            (leading == self.direction)[:, subsets[:, 0]]
        )
        keys = np.zeros(len(key_rows), np.int64)
        for positions in subsets.T[1:]:
            keys = keys * 1_000_003 + leading[key_rows, positions[subset_indices]]
        order = np.argsort(keys)
        return keys[order], row_indices[key_rows[order]]


def _iter_key_collisions(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of equal keys, one block at a time."""
    starts = np.searchsorted(sorted_keys, keys)
    match_counts = np.searchsorted(sorted_keys, keys, "right") - starts
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _COLLISIONS_PER_BLOCK)) + 1
    )
    for block in np.split(np.arange(len(keys)), split_points):
        block_counts = match_counts[block]
        offsets = starts[block] - (np.cumsum(block_counts) - block_counts)
        yield block.repeat(block_counts), offsets.repeat(block_counts) + np.arange(
            block_counts.sum()
        )


def _find_sketch_candidates(
    group: pa.Table, width: int, count: int, distance_cutoffs: np.ndarray
) -> pa.Table:
    """Find the pairs in a group that share a key and may rank in their query's top ``count``.

    A pair may outrank one at Hamming distance ``n`` if its own distance is at most
    ``distance_cutoffs[n]``. Pairs whose distance is past the end of that array are dropped. To
    avoid duplicates, a pair is emitted only by the group of its first shared direction.
    """
    queries = _SketchGroup(group, 0)
    targets = _SketchGroup(group, 1)
    target_keys, target_rows = targets.keys(np.arange(len(targets.ids)), width)
    shape = len(queries.ids) + 1, len(distance_cutoffs), len(targets.ids) + 1
    tables = []
    for block in np.array_split(
        np.arange(len(queries.ids)), len(queries.ids) // _QUERIES_PER_BLOCK + 1
    ):
        query_keys, query_rows = queries.keys(block, width)
        packed_pairs = []
        for left_idx, right_idx in _iter_key_collisions(query_keys, target_keys):
            query_idx = query_rows[left_idx]
            target_idx = target_rows[right_idx]
            differing_bits = queries.bits.take(query_idx, axis=0) ^ targets.bits.take(
                target_idx, axis=0
            )
            distances = np.einsum(
                "ij->i", np.bitwise_count(differing_bits), dtype=np.int32
            )
            in_range = distances < len(distance_cutoffs)
            packed_pairs.append(
                np.ravel_multi_index(
                    (query_idx[in_range], distances[in_range], target_idx[in_range]),
                    shape,
                )
            )
        query_idx, distances, target_idx = np.unravel_index(
            np.unique(np.concatenate(packed_pairs)), shape
        )
        _, starts, pair_counts = np.unique(
            query_idx, return_index=True, return_counts=True
        )
        query_cutoffs = distance_cutoffs[
            distances[starts + np.minimum(pair_counts, count) - 1]
        ]
        selected = np.flatnonzero(distances <= query_cutoffs.repeat(pair_counts))
        query_leading = queries.leading[query_idx[selected], :, None]
        target_leading = targets.leading[target_idx[selected], None, :]
        selected = selected[
            ~(
                (query_leading == target_leading) & (query_leading < queries.direction)
            ).any(axis=(1, 2))
        ]
        columns = [
            queries.ids[query_idx[selected]],
            targets.ids[target_idx[selected]],
            np.int32(distances[selected]),
        ]
        tables.append(
            pa.table(columns, ["query_vector_id", "target_vector_id", "flips"])
        )
    return pa.concat_tables(tables).combine_chunks()


def _compute_signature(
    embedding: Column, num_directions: int, num_leading: int, seed: int
) -> Column:
    """Compute a vector's hash (null for a zero vector), sketch and sorted leading directions."""
    fields = ["vector_id", *_SKETCH_COLUMNS]

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in fields), "leading array<int>"])
    )
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        rng = np.random.default_rng(seed)
        directions = normalize_rows(
            rng.standard_normal((num_directions, DIMENSIONS), np.float32)
        )
        multipliers = rng.integers(2**63, size=DIMENSIONS) | 1
        matrix = to_matrix(embeddings, DIMENSIONS)
        vector_ids = pa.array(
            matrix.view(np.int32) @ multipliers, mask=~matrix.any(axis=1)
        )
        projections = matrix @ directions.T
        sketch = np.packbits(projections[:, :_SKETCH_BITS] > 0, axis=1).view(np.int64)
        top_indices = np.argpartition(-np.abs(projections), num_leading, axis=1)[
            :, :num_leading
        ]
        signed_directions = 2 * top_indices + (
            np.take_along_axis(projections, top_indices, axis=1) > 0
        )
        columns = [
            vector_ids,
            *sketch.T,
            to_list_array(np.sort(signed_directions).astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(columns, [*fields, "leading"])

    return compute_signatures(embedding)
