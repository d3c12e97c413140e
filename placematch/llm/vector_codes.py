"""Product quantisation: compress each vector to a few bytes that index into small codebooks.

Components are scaled to integers and vectors are split into equal-width subvectors. Each subvector
position gets a codebook trained by k-means in integer arithmetic, so results do not depend on
partitioning or row order.

Training first counts the distinct subvectors and materializes them in lexicographic order. In each
iteration, tasks traverse their range partition as a ``PartTrie`` and emit only one weighted sum per
centroid. Encoding builds the same tries over batches of vectors and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    desc,
    expr,
    lit,
    posexplode,
    size,
    struct,
    try_sum,
    when,
)

from placematch.llm.arrays import lists_to_matrix, matrix_to_lists, find_runs
from placematch.llm.frames import limit_arrow_batch_size, isolate_columns
from placematch.llm.part_trie import PartTrie
from placematch.operators.skew import lookup_join
from placematch.session import materialize, task_count

# A centroid index must fit in one byte. This also caps the codebooks at the size of 256 vectors.
MAX_ENTRIES = 256

_IS_FINITE = "forall(embedding, x -> abs(x) < double('inf'))"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks for vectors of length ``dimensions``.

    ``entries[position, index]`` is a subvector centroid, multiplied by ``scale``.
    """

    entries: np.ndarray
    dimensions: int
    scale: int

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialized as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()


def train_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit codebooks to the ``embedding`` column.

    A component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the rows
    with the smallest ``vec_id``, with ties broken by vector and null ids last. With fewer rows than
    ``entries`` there is one centroid per row, so empty input gives empty codebooks. Each iteration
    assigns every subvector to its nearest centroid (the lower index on ties) and updates every
    non-empty cluster's centroid to its mean, rounded down. Duplicate rows are all counted.

    The dimensionality is the most common length among the finite, non-empty vectors (the larger on
    ties), and vectors are zero-padded to a multiple of ``parts``. Vectors that ``encode_vectors``
    drops or cannot encode are excluded from training.
    """
    if min(parts, entries, scale) < 1 or entries > MAX_ENTRIES or rounds < 0:
        raise ValueError(
            f"codes need a part, a positive scale, and 1 to {MAX_ENTRIES} entries"
        )
    df = isolate_columns(vectors, vec_id="bigint", embedding="array<double>")[0].filter(
        _IS_FINITE
    )
    length_counts = (
        df.groupBy(size("embedding").alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    dimensions = most_common.length if most_common else parts
    width = -(-dimensions // parts)
    scaled_df = df.filter(_is_encodable(dimensions, scale))
    scaled_df = scaled_df.select(
        "vec_id", _scale_and_pad(dimensions, parts * width, scale).alias("vector")
    )

    seed_rows = scaled_df.orderBy(asc_nulls_last("vec_id"), "vector").take(entries)
    initial_centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        len(seed_rows), parts, width
    )
    codebooks = Codebooks(initial_centroids.swapaxes(0, 1), dimensions, scale)
    if seed_rows and rounds:
        subvector_counts = materialize(
            _count_distinct_subvectors(scaled_df, parts, width)
        )
        for _ in range(rounds):
            new_centroids = _run_kmeans_iteration(subvector_counts, codebooks.entries)
            if np.array_equal(new_centroids, codebooks.entries):
                break
            codebooks = replace(codebooks, entries=new_centroids)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``embedding`` with its ``code`` and squared quantisation ``error``.

    The code has one byte per subvector, and the error is measured on the scaled vector.

    Rows whose vector is null or has a null or non-finite component are dropped. Code and error
    are null if the vector's dimensions differ from the codebooks', if its distances could overflow
    64 bits, or if the codebooks are empty. Ties resolve to the lower index. Duplicate rows are
    preserved, and other columns pass through unless an output column has the same name.
    """
    df, restore_columns = isolate_columns(vectors, embedding="array<double>")
    entries = codebooks.entries
    dimensions = codebooks.dimensions
    scale = codebooks.scale
    parts, _, width = entries.shape

    @arrow_udf("struct<code: binary, error: bigint>")
    def encode(scaled: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(scaled.drop_null())
        codes = np.zeros((len(matrix), parts), np.uint8)
        errors = np.zeros(len(matrix), np.int64)
        for position in range(parts if len(matrix) else 0):
            trie, leaves = PartTrie.of(
                matrix[:, position * width : (position + 1) * width]
            )
            indexes, distances = trie.nearest(entries[position])
            codes[:, position] = indexes[leaves]
            errors += distances[leaves]
        code = pa.array(codes.view(f"V{parts}").ravel().tolist(), pa.binary())
        return _restore_nulls(
            pa.StructArray.from_arrays([code, errors], ["code", "error"]), scaled
        )

    can_encode = _is_encodable(dimensions, scale) & lit(entries.size > 0)
    finite_df = df.filter(_IS_FINITE)
    result = encode(when(can_encode, _scale_and_pad(dimensions, parts * width, scale)))
    limit_arrow_batch_size(vectors.sparkSession)
    encoded_df = finite_df.withColumn("_result", result)
    return restore_columns(
        encoded_df.select(*df.drop("embedding").columns, "_result.*")
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``embedding`` reconstructed from each ``code``, or null if the code is null."""
    df, restore_columns = isolate_columns(encoded_df, code="binary")
    # A quantised value n represents the interval [n, n + 1), so its midpoint is the best estimate.
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)
    (parts, _, width), dimensions = centroids.shape, codebooks.dimensions

    @arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        matrix = centroids[np.arange(parts), indexes.reshape(-1, parts)].reshape(
            -1, parts * width
        )
        return _restore_nulls(matrix_to_lists(matrix[:, :dimensions]), codes)

    return restore_columns(df.withColumn("embedding", decode("code")))


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows with the same ``label``.

    Null labels form one group. The sum is null if all errors are null or it overflows 64 bits.
    """
    df, restore_columns = isolate_columns(
        encoded_df, label=encoded_df.select("label").dtypes[0][1], error="bigint"
    )
    # Wrap the label in a struct to make the join key null-safe.
    df = materialize(df).withColumn("_label", struct("label"))
    label_errors = df.groupBy("_label").agg(try_sum("error").alias("label_error"))
    return restore_columns(lookup_join(df, label_errors, ["_label"]).drop("_label"))


def _restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Realign ``results`` with ``inputs`` by inserting a null for each null input."""
    is_null = inputs.is_null().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))


def _is_encodable(dimensions: int, scale: int) -> Column:
    max_abs = (math.isqrt((2**63 - 1) // dimensions) // 2 - 1) / scale
    return expr(
        f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < {max_abs}D)"
    )


def _scale_and_pad(dimensions: int, padded_length: int, scale: int) -> Column:
    scaled_expr = f"transform(embedding, x -> int(floor(x * {scale})))"
    return expr(f"concat({scaled_expr}, array_repeat(0, {padded_length - dimensions}))")


def _count_distinct_subvectors(
    scaled_df: DataFrame, parts: int, width: int
) -> DataFrame:
    """Return the ``count`` per ``position`` and ``part``, range-partitioned and sorted by both."""
    subvectors = array(
        *(F.slice("vector", position * width + 1, width) for position in range(parts))
    )
    grouped = scaled_df.select(
        posexplode(subvectors).alias("position", "part")
    ).groupBy("position", "part")
    partitioned_df = grouped.count().repartitionByRange(
        task_count(scaled_df), "position", "part"
    )
    return partitioned_df.sortWithinPartitions("position", "part")


def _run_kmeans_iteration(
    subvector_counts: DataFrame, entries: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration for all subvector positions and return the updated centroids."""
    parts, num_centroids, width = entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last axis holds a cluster's component sums, followed by its subvector count.
        sums = np.zeros((parts, num_centroids, width + 1), np.int64)
        for batch in batches:
            positions = batch["position"].to_numpy()
            for start, length in zip(*find_runs(positions)):
                group = batch.slice(start, length)
                position = positions[start]
                trie = PartTrie(lists_to_matrix(group["part"]))
                counts = group["count"].to_numpy()[:, None]
                indexes, _ = trie.nearest(entries[position])
                np.add.at(
                    sums[position], indexes, np.hstack([trie.parts * counts, counts])
                )
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "total": sums.ravel()[slots]})

    limit_arrow_batch_size(subvector_counts.sparkSession)
    partial_sums = subvector_counts.mapInArrow(
        compute_partial_sums, "slot bigint, total bigint"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts, num_centroids, width + 1), np.int64)
    sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), entries)
