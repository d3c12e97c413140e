"""Similarity joins of two sets of names on the Jaccard similarity of their trigrams.

Candidate pairs come from an equi-join on signatures, each of which hashes several trigrams. A
128-bit sketch of each trigram set then filters out nearly all false positives inside the join, and
the few remaining candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, length

from placematch.functions.names import jaccard, trigram_codes
from placematch.functions.reuse import settled
from placematch.operators.skew import HotKeys, salted_join
from placematch.operators.spatial_join import RadiusJoin
from placematch.session import (
    materialize,
    materialize_all,
    repartition_for_compute,
    task_count,
)

_FLOAT_TOLERANCE = 1e-9

# Below this threshold, partition signatures cover too few trigrams to be selective.
_PARTITION_THRESHOLD = 0.75
_DIFFERENCES_PER_GROUP = 4

# Names with more trigrams than this have too many combinations and use single-trigram signatures.
_LONG_NAME_THRESHOLD = 64


def similar_names(
    left: DataFrame, right: DataFrame, threshold: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return every (``left_name``, ``right_name``) pair whose ``jaccard`` meets the threshold.

    Only names that match on the ``on`` columns are compared, and each input must be distinct on
    those columns and ``name``. The faster of two exact algorithms is chosen based on the threshold.
    """
    use_partition = threshold >= _PARTITION_THRESHOLD
    join_fn = similar_names_by_partition if use_partition else similar_names_by_prefix
    return join_fn(left, right, threshold, on)


def similar_names_by_partition(
    left: DataFrame, right: DataFrame, threshold: float, on: Sequence[str] = ()
) -> DataFrame:
    """Compute ``similar_names`` using partition signatures (Arasu et al., 2006).

    If two sets differ in at most ``h`` trigrams and all trigrams are hashed into ``h + 2`` parts,
    the sets agree on two whole parts. Such a signature covers much of a name, so it stays selective
    as the number of names grows. ``h`` is determined by the shorter name's size class.
    """
    names = _build_trigram_sets(left, right, threshold, on)
    signatures = _with_name_sketches(names, partial(_partition_signatures, threshold))
    signatures = signatures.selectExpr(
        "*", "size AS room", "explode(keys) AS signature"
    )
    return _verify_candidate_pairs(signatures, threshold, on)


def similar_names_by_prefix(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    on: Sequence[str] = (),
    width: int = 2,
) -> DataFrame:
    """Compute ``similar_names`` using prefix filtering on combinations of ``width`` trigrams.

    With trigrams sorted by ascending frequency, the first few that two similar names share must
    fall in a short prefix of both. A larger ``width`` gives more selective signatures.
    """
    names = _build_trigram_sets(left, right, threshold, on)
    # Safe to collect: at most 36**3 rows, regardless of the number of names.
    counts = (
        names.select(explode("codes").alias("code")).groupBy("code").count().toArrow()
    )
    codes_by_frequency = counts.sort_by([("count", "ascending")])[
        "code"
    ].combine_chunks()

    def compute_sorted_ranks(codes: pa.Array, offsets: np.ndarray) -> pa.Array:
        ranks = pc.index_in(codes, codes_by_frequency).to_numpy().astype(np.int64)
        set_ids = np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, np.sort(set_ids + ranks) - set_ids)

    ranked = _with_name_sketches(names, compute_sorted_ranks)
    short_df = _prefix_combinations(
        ranked.filter(f"size <= {_LONG_NAME_THRESHOLD}"), threshold, width
    )
    long_df = _prefix_combinations(
        ranked.filter(f"size >= {threshold * _LONG_NAME_THRESHOLD}"), threshold, 1
    )
    return _verify_candidate_pairs(short_df.union(long_df), threshold, on)


def similar_names_by_minhash(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    miss_rate: float = 0.03,
    width: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``similar_names`` using MinHash locality-sensitive hashing (LSH).

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs
    are missed far less often. Signatures are bands of ``width`` MinHash values, which stay
    selective at low thresholds. Wider bands have fewer random collisions, but more of them are
    needed for the same miss rate.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"the miss rate must lie between 0 and 1, not {miss_rate}")
    names = _build_trigram_sets(left, right, threshold)
    band_miss_rate = max(1 - threshold**width, _FLOAT_TOLERANCE)
    num_bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
    salts = np.random.default_rng(seed).integers(
        2**64, size=(num_bands, width), dtype=np.uint64
    )

    def compute_minhash_bands(codes: pa.Array, offsets: np.ndarray) -> pa.Array:
        unique_codes, inverse = np.unique(
            codes.to_numpy().astype(np.uint64), return_inverse=True
        )
        signatures = np.zeros((num_bands, len(offsets) - 1), np.uint64)
        for signature, band_salts in zip(signatures, salts):
            for salt in band_salts:
                signature += np.minimum.reduceat(
                    _splitmix64(unique_codes + salt)[inverse], offsets[:-1]
                )
        band_offsets = np.arange(len(offsets), dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            band_offsets, signatures.T.ravel().view(np.int64)
        )

    bands_df = _with_name_sketches(names, compute_minhash_bands)
    signatures_df = bands_df.selectExpr(
        "*", "size AS room", "explode(keys) AS signature"
    )
    return _verify_candidate_pairs(signatures_df, threshold)


def find_similar_nearby_pairs(
    radius_join: RadiusJoin,
    left: DataFrame,
    right: DataFrame,
    hot_cells: HotKeys,
    threshold: float,
) -> DataFrame:
    """Return the pairs of a radius join whose ``name_jaccard`` meets the threshold.

    Each side must have a ``squashed_name`` column with its prefix. In normal cells, all pairs
    within the radius are compared. Hot cells join on name similarity first, which yields far
    fewer candidates.
    """
    name_cols = [
        f"{side}_squashed_name" for side in (radius_join.left, radius_join.right)
    ]
    left, right = (
        df.filter(length(name_col) >= 3)
        for df, name_col in zip((left, right), name_cols)
    )

    def with_trigrams(df: DataFrame, name_col: str) -> DataFrame:
        return df.withColumn(f"_{name_col}", trigram_codes(col(name_col)))

    normal_dfs, hot_dfs = zip(
        hot_cells.split(radius_join.visits(left)),
        hot_cells.split(radius_join.homes(right)),
    )
    # Trigrams are several times larger than the name, so compute them after the shuffle.
    repartitioned = (
        df.repartition(task_count(left), *radius_join.keys) for df in normal_dfs
    )
    left_cells, right_cells = map(with_trigrams, repartitioned, name_cols)
    pairs = radius_join.within_radius(
        left_cells.join(right_cells.hint("merge"), radius_join.keys)
    )
    if hot_cells:
        left_cells, right_cells = materialize_all(
            *map(with_trigrams, hot_dfs, name_cols)
        )
        distinct_names = (
            df.selectExpr(*radius_join.keys, f"{name_col} AS name").distinct()
            for df, name_col in zip((left_cells, right_cells), name_cols)
        )
        name_pairs = similar_names(*distinct_names, threshold, radius_join.keys).drop(
            "jaccard"
        )
        name_pairs = materialize(name_pairs.toDF(*radius_join.keys, *name_cols))
        left_matches = salted_join(
            left_cells, name_pairs, [*radius_join.keys, name_cols[0]]
        )
        hot_pairs = salted_join(
            materialize(left_matches), right_cells, [*radius_join.keys, name_cols[1]]
        )
        pairs = pairs.unionByName(radius_join.within_radius(hot_pairs))
    code_cols = [f"_{name_col}" for name_col in name_cols]
    scored = pairs.withColumn("name_jaccard", jaccard(*map(col, code_cols))).drop(
        *code_cols
    )
    return settled(scored, "name_jaccard").filter(col("name_jaccard") >= threshold)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a well-mixed permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _build_trigram_sets(
    left: DataFrame, right: DataFrame, threshold: float, on: Sequence[str] = ()
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not {threshold}"
        )
    names = left.selectExpr("true AS is_left", *on, "name")
    names = names.union(right.selectExpr("false", *on, "name"))
    names = repartition_for_compute(names, *on, "name")
    trigram_sets = materialize(names.withColumn("codes", trigram_codes(col("name"))))
    return trigram_sets.filter("size(codes) > 0")


def _size_class(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum Hamming distance to a similar, larger set, rounding large values up."""
    max_diff = np.floor(sizes * (1 - threshold) / threshold + _FLOAT_TOLERANCE).astype(
        np.int64
    )
    step = 1 << np.maximum(np.frexp(max_diff)[1] - 3, 0)
    return -(-max_diff // step) * step


def _partition_signatures(
    threshold: float, codes: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Return each set's signatures for its own size class and those of possible smaller matches."""
    sizes = np.diff(offsets)
    hashes = _splitmix64(codes.to_numpy().astype(np.uint64))
    min_class = _size_class(np.ceil(threshold * sizes - _FLOAT_TOLERANCE), threshold)
    max_class = _size_class(sizes, threshold)
    set_ids = []
    signatures = []
    for max_diff in np.unique(
        _size_class(np.arange(sizes.max(initial=0) + 1), threshold)
    ).tolist():
        in_class = (min_class <= max_diff) & (max_diff <= max_class)
        # Split long names into groups first; at least one group has only a few of the differences.
        num_groups = max_diff // (_DIFFERENCES_PER_GROUP + 1) + 1
        num_parts = max_diff // num_groups + 2
        salts = _splitmix64(
            np.arange(num_groups * num_parts, dtype=np.uint64) + (max_diff + 1 << 32)
        )
        sums = np.tile(salts, (in_class.sum(), 1))
        class_hashes = hashes[np.repeat(in_class, sizes)]
        row_indices = np.repeat(np.arange(len(sums)), sizes[in_class])
        np.add.at(sums, (row_indices, (class_hashes >> 32) % len(salts)), class_hashes)
        sums, (first, second) = _splitmix64(sums).reshape(
            -1, num_parts
        ), np.triu_indices(num_parts, 1)
        signatures.append((sums[:, first] + sums[:, second]).ravel().view(np.int64))
        set_ids.append(np.repeat(np.flatnonzero(in_class), num_groups * len(first)))
    order = np.argsort(set_ids := np.concatenate(set_ids), kind="stable")
    starts = np.searchsorted(set_ids[order], np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(starts, np.concatenate(signatures)[order])


def _with_name_sketches(
    names: DataFrame, derive_keys: Callable[[pa.Array, np.ndarray], pa.Array]
) -> DataFrame:
    """Replace each name's trigrams with their ``size``, 128 parity bits and derived ``keys``.

    The Hamming distance between the parity bits is a lower bound on the size of the symmetric
    difference of two sets.
    """

    @arrow_udf("bits_0 bigint, bits_1 bigint, keys array<bigint>")
    def compute_sketch(sets: pa.Array) -> pa.Array:
        codes = sets.flatten()
        offsets = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        bit_indices = _splitmix64(codes.to_numpy().astype(np.uint64)) % 128
        masks = [
            np.where(bit_indices // 64 == word, 1 << bit_indices % 64, 0)
            for word in (0, 1)
        ]
        parities = [
            np.bitwise_xor.reduceat(mask, offsets[:-1]).view(np.int64) for mask in masks
        ]
        fields = [*parities, derive_keys(codes, offsets)]
        return pa.StructArray.from_arrays(fields, ["bits_0", "bits_1", "keys"])

    sketches = names.withColumn("summary", compute_sketch("codes"))
    keep_cols = names.drop("codes").columns
    return materialize(
        sketches.selectExpr(*keep_cols, "size(codes) AS size", "summary.*")
    )


def _prefix_combinations(ranked: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return one row per combination of ``width`` trigrams that could be the first shared ones.

    ``room`` is the upper bound on the overlap in that case. Positions past the end of a very
    short name are null, which acts as padding shared by all names.
    """
    max_unshared = f"int(size - ceil({threshold}D * size - {_FLOAT_TOLERANCE}))"
    keep_cols = ranked.drop("keys").columns
    prev_position = "-1"
    for i in range(width):
        positions = f"sequence({prev_position} + 1, {max_unshared} + {i})"
        ranked = ranked.selectExpr("*", f"explode({positions}) AS at{i}")
        prev_position = f"at{i}"
    selected_keys = ", ".join(f"get(keys, at{i})" for i in range(width))
    return ranked.selectExpr(
        *keep_cols,
        f"size - {prev_position} + {width - 1} AS room",
        f"xxhash64({selected_keys}) AS signature",
    )


def _verify_candidate_pairs(
    signatures: DataFrame, threshold: float, on: Sequence[str] = ()
) -> DataFrame:
    def select_side(prefix: str, condition: str) -> DataFrame:
        columns = [
            f"{c} AS {prefix}_{c}" for c in ("name", "size", "room", "bits_0", "bits_1")
        ]
        return signatures.filter(condition).selectExpr(*on, "signature", *columns)

    min_overlap = f"{threshold / (1 + threshold)}D * (left_size + right_size) - {_FLOAT_TOLERANCE}"
    hamming_distance = (
        "bit_count(left_bits_0 ^ right_bits_0) + bit_count(left_bits_1 ^ right_bits_1)"
    )
    sides = select_side("left", "is_left"), select_side("right", "NOT is_left")
    candidates = (
        salted_join(*sides, [*on, "signature"])
        .filter(f"least(left_room, right_room) >= {min_overlap}")
        .filter(f"(left_size + right_size - ({hamming_distance})) / 2 >= {min_overlap}")
        .select(*on, "left_name", "right_name")
        .distinct()
    )
    code_cols = {
        f"{side}_codes": trigram_codes(col(f"{side}_name"))
        for side in ("left", "right")
    }
    scored = candidates.withColumns(code_cols).withColumn(
        "jaccard", jaccard(*map(col, code_cols))
    )
    return settled(scored.drop(*code_cols), "jaccard").filter(
        col("jaccard") >= threshold
    )
