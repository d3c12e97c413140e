"""Exact cosine similarity join by tiled matrix multiplication, for embeddings that can't be pruned.

For dense vectors with hundreds of dimensions, no index prunes many pairs without missing matches,
but a row per pair can still be avoided. Each side is hash-partitioned into strips, and a task
multiplies one left strip by one right strip (a tile). Only pairs that meet the threshold are
emitted, and each vector is shuffled once per strip of the other side instead of once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from placematch.embeddings.arrays import to_matrix
from placematch.embeddings.encoders import DIMENSIONS, NameEncoder
from placematch.operators.skew import lookup_join
from placematch.session import materialize, repartition_for_compute

# Target number of names per strip. A task holds two strips, about 12 MB of vectors.
STRIP_NAMES = 4_096

_ROWS_PER_CHUNK = 128
_STRIP_COLUMNS = ["left_strip", "right_strip"]


def find_tiled_matches(
    left: DataFrame,
    right: DataFrame,
    encoder: NameEncoder,
    threshold: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return ``on``, ``left_name`` and ``right_name`` for pairs whose cosine meets the threshold.

    Cosines are computed in single precision, so exact joins should allow a tolerance and recheck.
    Each input must be unique on ``on`` and ``name``. Rows with a null join key never match.
    """

    def multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        left_batch = tile.filter(tile["is_left"])
        right_batch = tile.filter(pc.invert(tile["is_left"]))
        right_matrix = to_matrix(right_batch["embedding"], DIMENSIONS).T
        for start in range(0, left_batch.num_rows, _ROWS_PER_CHUNK):
            chunk = left_batch.slice(start, _ROWS_PER_CHUNK)
            cosines = to_matrix(chunk["embedding"], DIMENSIONS) @ right_matrix
            left_indices, right_indices = np.nonzero(cosines >= threshold)
            matches = (
                chunk.select([*on, "name"])
                .take(left_indices)
                .rename_columns([*on, "left_name"])
            )
            yield matches.append_column(
                "right_name", right_batch["name"].take(right_indices)
            )

    schema = left.selectExpr(
        *on, "name AS left_name", "name AS right_name"
    ).schema.toNullable()
    return (
        assign_tiles(left, right, encoder, on)
        .groupBy(*on, *_STRIP_COLUMNS)
        .applyInArrow(multiply_tile, schema)
    )


def assign_tiles(
    left: DataFrame, right: DataFrame, encoder: NameEncoder, on: Sequence[str] = ()
) -> DataFrame:
    """Hash each name and its ``embedding`` to a strip, replicated for every strip of the other side.

    Each left-right pair in a group shares exactly one tile. Groups missing a side are not encoded.
    """
    side_dfs = (
        df.selectExpr(*on, "name", f"{is_left} AS is_left")
        for df, is_left in ((left, True), (right, False))
    )
    names_df = DataFrame.union(*side_dfs).dropna(subset=list(on))
    names_df = materialize(names_df.withColumn("group_key", xxhash64(lit(0), *on)))
    side_predicates = dict(zip(_STRIP_COLUMNS, ("is_left", "NOT is_left")))
    count_exprs = (
        f"ceil(count_if({predicate}) / {STRIP_NAMES}) {strip}s"
        for strip, predicate in side_predicates.items()
    )
    groups_df = names_df.groupBy("group_key").agg(*map(expr, count_exprs))
    groups_df = groups_df.filter("left_strips > 0 AND right_strips > 0")
    joined_df = repartition_for_compute(
        lookup_join(names_df, groups_df, ["group_key"], "inner"), *on, "name"
    )
    tiles_df = encoder.with_embedding(joined_df)
    for strip, predicate in side_predicates.items():
        strip_ids_sql = f"if({predicate}, array(pmod(xxhash64(name), {strip}s)), sequence(0, {strip}s - 1))"
        tiles_df = tiles_df.withColumn(strip, expr(f"explode({strip_ids_sql})"))
    return repartition_for_compute(
        tiles_df.select(*on, *_STRIP_COLUMNS, "is_left", "name", "embedding"),
        *on,
        *_STRIP_COLUMNS,
    )
