"""Approximate nearest neighbour search with multiprobe p-stable LSH (Lv et al., 2007).

Each table hashes a vector by quantizing a few Gaussian projections into slots. A query's position
within its slots gives the probability that a neighbour is in each adjacent bucket. The query
probes buckets in descending order of probability until it reaches the target recall. Candidates
from all tables are merged and ranked by exact distance.

An additional table with much wider slots routes the search. Its buckets, called regions, are
sorted and split into equal-sized shards, so vectors are not replicated per table, and a skewed
region holding a third of all rows simply spans more shards. A query probes the regions like any
other table and is sent only to their shards, where its fine-grained probes are computed. Queries
are processed in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, row_number, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from placematch.llm.arrays import (
    group_into_lists,
    lists_to_matrix,
    expand_ranges,
    matrix_to_lists,
    find_runs,
)
from placematch.operators.ranking import add_exclusive_prefix_sum
from placematch.operators.skew import lookup_join
from placematch.session import materialize, repartition_for_compute

# Vector components per task, applied separately to the index shard and the query block.
SHARD_VALUES = 1 << 20

_ROUTING_RECALL = 0.997
_RADIUS_QUANTILE = 0.9
_VECTORS_PER_CHUNK = 128
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"

_Z_SCORES = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _Z_SCORES])


@dataclass(frozen=True)
class PStableLSH:
    """LSH tables for neighbours within about ``radius``, with a slot size of ``width * radius``."""

    radius: float
    tables: int = 32
    projections: int = 14
    probes_per_table: int = 64
    seed: int = 0
    width: float = 3.0

    @property
    def router(self) -> PStableLSH:
        """The single coarse routing table, whose buckets are the regions."""
        return PStableLSH(self.radius, 1, 10, 128, self.seed + 1, width=12.0)

    def bucket_and_slots(self, vectors: np.ndarray) -> pa.ListArray:
        """Return each vector's bucket in the first table, followed by that bucket's slots."""
        buckets, slots, _, _ = self._locate(vectors)
        return matrix_to_lists(np.hstack([buckets[:, :1], slots[:, 0]]))

    def buckets(self, vectors: np.ndarray) -> pa.ListArray:
        """Return each vector's bucket in every table."""
        return matrix_to_lists(self._locate(vectors)[0])

    def probes(self, vectors: np.ndarray, recall: float) -> pa.ListArray:
        """Return the buckets each vector must probe to reach ``recall``, most probable first."""
        buckets, probs = self._likeliest_buckets(vectors)
        # Buckets within a table are mutually exclusive, and tables are independent.
        log_miss_probs = np.log(np.maximum(1 - probs.cumsum(axis=2), 1e-12))
        gains = -np.diff(log_miss_probs, axis=2, prepend=0)
        order = np.argsort(-probs.reshape(len(vectors), -1), axis=1, kind="stable")
        buckets, gains = (
            np.take_along_axis(values.reshape(order.shape), order, 1)
            for values in (buckets, gains)
        )
        should_probe = gains.cumsum(axis=1) - gains < -math.log1p(-recall)
        return group_into_lists(
            np.nonzero(should_probe)[0], buckets[should_probe], len(vectors)
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the buckets, slots, fractional positions within the slots, and bucket strides."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        strides = rng.integers(1, 2**62, shape)
        salts = rng.integers(2**62, size=self.tables)
        shifts = rng.random(shape)
        directions = rng.standard_normal(
            (vectors.shape[1], self.tables * self.projections)
        )
        scaled = (vectors @ directions).reshape(-1, *shape) / (self.width * self.radius)
        slots, fractions = np.divmod(
            np.nan_to_num(scaled + shifts).clip(-(2**52), 2**52), 1
        )
        slots = slots.astype(np.int64)
        return (slots * strides).sum(axis=2) + salts, slots, fractions, strides

    def _likeliest_buckets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top perturbed buckets and their probabilities per vector and table.

        Results are sorted by descending probability.
        """
        base_buckets, _, fractions, strides = self._locate(vectors)
        edges = (np.arange(-1, 3) - fractions[..., None]) * self.width
        step_probs = np.diff(np.interp(edges, _Z_SCORES, _NORMAL_CDF))
        buckets, probs = base_buckets[..., None], np.ones((*base_buckets.shape, 1))
        for projection in range(self.projections):
            steps = strides[:, projection, None, None] * np.arange(-1, 2)
            buckets = (buckets[..., None] + steps).reshape(*base_buckets.shape, -1)
            probs = (probs[..., None] * step_probs[:, :, None, projection]).reshape(
                buckets.shape
            )
            best = np.argsort(-probs, axis=2)[..., : self.probes_per_table]
            buckets, probs = (
                np.take_along_axis(values, best, 2) for values in (buckets, probs)
            )
        return buckets, probs


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    hashes: PStableLSH | None = None,
    fit_queries: int = 64,
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` to each query, by Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and the exact distance as ``score``; ties go to the smaller id. A query never
    matches its own id. Queries with fewer than ``k`` candidates fall back to brute-force search.

    Every row is indexed. If ``hashes`` is not given, the LSH radius is estimated from the exact
    neighbours of at most ``fit_queries`` queries. Rows with a null id are ignored, as are vectors
    that are null, all zero, or contain a null or non-finite value. Only vectors of equal length
    are compared, and duplicate ids count once, at their smallest distance.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive and recall lie between 0 and 1")
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    hashes = hashes or PStableLSH(_estimate_radius(vectors, queries, k, fit_queries))
    search = partial(_search_shard, k, partial(_probe_candidates, hashes, recall))
    neighbours = materialize(
        _search(*_route_to_shards(vectors, queries, hashes.router), search, k)
    )
    complete_ids = neighbours.filter(col("rank") == k).selectExpr("query_id AS vec_id")
    fallback_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    if fallback_queries.isEmpty():
        return neighbours
    complete_results = neighbours.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_results.unionByName(
        _brute_force_search(vectors, fallback_queries, k)
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the exact result of ``find_nearest_neighbours`` by blocked brute-force search."""
    return _brute_force_search(
        materialize(_filter_valid_vectors(vectors)),
        materialize(_filter_valid_vectors(queries)),
        k,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    total = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, value -> nvl(abs(value) < double('inf'), false))"
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
        )
        .distinct()
    )


def _route_to_shards(
    vectors: DataFrame, queries: DataFrame, router: PStableLSH
) -> list[DataFrame]:
    """Assign each vector to one ``shard``, and each query to all shards of its probed regions."""
    region_keys = ["dimensions", "region"]
    bucketed = _with_buckets(vectors, router.bucket_and_slots)
    bucketed = materialize(bucketed.withColumn("region", get("buckets", 0)))
    slots = expr(f"min(slice(buckets, 2, {router.projections})) AS slots")
    region_sizes = materialize(
        bucketed.groupBy(*region_keys).agg(slots, count("*").alias("size"))
    )
    # Order regions by their slots so that adjacent regions mostly land in the same shard.
    regions = add_exclusive_prefix_sum(
        region_sizes, ["dimensions"], ["slots"], col("size"), "start"
    ).drop("slots")
    regions = materialize(regions)

    shard_sql = (
        f"(start + pmod(xxhash64(vec_id), size)) div {_rows_per_shard_sql()} AS shard"
    )
    stored = lookup_join(bucketed.drop("buckets"), regions, region_keys).selectExpr(
        *vectors.columns, shard_sql
    )
    probes = _with_buckets(queries, partial(router.probes, recall=_ROUTING_RECALL))
    probes = materialize(
        probes.selectExpr("vec_id", "dimensions", "explode(buckets) AS region")
    )
    shard_range_sql = f"sequence(start div {_rows_per_shard_sql()}, (start + size - 1) div {_rows_per_shard_sql()})"
    routes = lookup_join(probes, regions, region_keys, "inner")
    routes = routes.selectExpr(
        "vec_id", "dimensions", f"explode({shard_range_sql}) AS shard"
    ).distinct()
    return [stored, materialize(queries.join(routes, ["vec_id", "dimensions"]))]


def _rows_per_shard_sql() -> str:
    """Return SQL for the number of rows per shard or query block.

    The dimension has a lower bound because short vectors still need memory for their buckets.
    """
    return f"ceil({SHARD_VALUES} / greatest(dimensions, 64))"


def _estimate_radius(
    vectors: DataFrame, queries: DataFrame, k: int, sample_size: int
) -> float:
    sample = materialize(
        queries.orderBy(xxhash64("vec_id", "embedding")).limit(sample_size)
    )
    max_distances = (
        _brute_force_search(vectors, sample, k)
        .groupBy("query_id")
        .agg(F.max("score"))
        .collect()
    )
    distances = [distance for _, distance in max_distances if 0 < distance < math.inf]
    return float(np.quantile(distances, _RADIUS_QUANTILE)) if distances else 1.0


def _with_buckets(
    rows: DataFrame, bucket_fn: Callable[[np.ndarray], pa.ListArray]
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique():
                group = batch.filter(pc.equal(batch["dimensions"], dimensions))
                for start in range(0, group.num_rows, _VECTORS_PER_CHUNK):
                    chunk = group.slice(start, _VECTORS_PER_CHUNK)
                    yield chunk.append_column(
                        "buckets", bucket_fn(_to_float64_matrix(chunk["embedding"]))
                    )

    buckets_field = StructField("buckets", ArrayType(LongType()))
    return rows.mapInArrow(
        add_buckets, StructType([*rows.schema.fields, buckets_field])
    )


def _brute_force_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    n_shards = vectors.selectExpr(
        f"nvl(ceil(sum(1 / {_rows_per_shard_sql()})), 1)"
    ).first()[0]
    stored = vectors.withColumn("shard", expr(f"pmod(xxhash64(vec_id), {n_shards})"))
    routed_queries = queries.withColumn(
        "shard", expr(f"explode(sequence(0L, {n_shards - 1}))")
    )
    return _search(
        stored, routed_queries, partial(_search_shard, k, _all_candidates), k
    )


def _search(
    stored: DataFrame, queries: DataFrame, search: Callable, k: int
) -> DataFrame:
    """Search each shard one query block at a time, then merge into the top ``k`` per query."""
    shard_keys = ["dimensions", "shard"]
    block_keys = [*shard_keys, "block"]
    block_counts = queries.groupBy(*shard_keys).agg(
        expr(f"ceil(count(*) / {_rows_per_shard_sql()}) AS blocks")
    )
    block_counts = materialize(block_counts)
    stored = stored.join(block_counts, shard_keys).selectExpr(
        "*", "explode(sequence(0, blocks - 1)) block"
    )
    queries = lookup_join(queries, block_counts, shard_keys).selectExpr(
        "*", "pmod(hash(vec_id), blocks) block"
    )
    # Re-alias the columns: both sides may come from one table, and cogroup needs them unambiguous.
    queries = queries.selectExpr(*(f"{name} AS {name}" for name in queries.columns))
    stored, queries = (
        repartition_for_compute(df, *block_keys).groupBy(*block_keys)
        for df in (stored, queries)
    )
    pairs = stored.cogroup(queries).applyInArrow(search, _PAIR_SCHEMA)
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_shard(
    k: int, candidates: Callable, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and queries.num_rows:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_float64_matrix(shard["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_float64_matrix(queries["embedding"])
        for query_id, query, rows in zip(
            query_ids, query_vectors, candidates(vectors, query_vectors)
        ):
            rows = rows[ids[rows] != query_id]
            diffs = vectors[rows]
            diffs -= query
            run_starts, _ = find_runs(ids[rows])
            distances = np.minimum.reduceat(
                np.sqrt(np.square(diffs).sum(axis=1)), run_starts
            )
            top_k = _smallest_k_indices(distances, k)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows[run_starts[top_k]]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _all_candidates(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    return [np.arange(len(vectors))] * len(queries)


def _probe_candidates(
    hashes: PStableLSH, recall: float, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each query, the indices of the vectors in any bucket that it probes."""
    buckets = np.vstack(
        [
            lists_to_matrix(hashes.buckets(chunk))
            for chunk in _split_into_chunks(vectors)
        ]
    )
    order = np.argsort(buckets, axis=None)
    keys = buckets.ravel()[order]
    vector_indices = order // buckets.shape[1]
    for chunk in _split_into_chunks(queries):
        for probes in hashes.probes(chunk, recall):
            ranges = (
                np.searchsorted(keys, probes.values, side) for side in ("left", "right")
            )
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[vector_indices[expand_ranges(*ranges)[1]]] = True
            yield np.flatnonzero(is_candidate)


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(_VECTORS_PER_CHUNK, len(vectors), _VECTORS_PER_CHUNK)
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


def _to_float64_matrix(embeddings: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return lists_to_matrix(embeddings).astype(np.float64)
