"""Bin-packs document pieces into as few training sequences as it can, without splitting any.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed by best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, which
merges them across fewer shards. This repeats until one shard remains or no more bins can be
merged. Only ids and lengths are shuffled between levels.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from placematch.errors import BadInputError
from placematch.llm.frames import isolate_columns
from placematch.session import materialize

SHARD_ITEMS = 100_000

# ``bin`` is the id of the bin's first item, and ``fill`` is the total size of its items.
_PLACEMENT_SCHEMA = "item bigint, bin bigint, offset bigint, fill bigint"


def pack(
    pieces: DataFrame, capacity: int = 1024, fill_threshold: float = 0.995
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. A
    bin whose fill ratio reaches ``fill_threshold`` is not repacked at higher levels. Every row is
    placed exactly once, including duplicates. A null length counts as 0; a length that is negative
    or exceeds the capacity raises ``BadInputError``. The placement of equal-length pieces depends
    on the row order.
    """
    rows, restore = isolate_columns(pieces, length="bigint")
    rows = materialize(rows.withColumn("item", monotonically_increasing_id()))
    is_full = col("length").eqNullSafe(capacity)
    items = rows.filter(~is_full).selectExpr("item", "nvl(length, 0) AS size")
    placements = _resolve_sequence_offsets(
        _pack_levels(items, capacity, fill_threshold)
    )
    packed_rows = rows.filter(~is_full).join(placements, "item")
    full_rows = rows.filter(is_full).selectExpr("*", "item AS bin", "0L AS offset")
    return restore(
        packed_rows.unionByName(full_rows)
        .drop("item")
        .withColumnRenamed("bin", "sequence_id")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed ``tokenize_into_pieces`` output into one row per training sequence.

    Returns ``sequence_id``, the concatenated ``token_ids``, and the ``doc_ids`` and ``offsets`` of
    the pieces.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "reduce(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_levels(
    items: DataFrame, capacity: int, fill_threshold: float
) -> list[DataFrame]:
    """Return the placements (``_PLACEMENT_SCHEMA``) of every level, from the leaves up."""
    n_items, min_size, max_size = items.selectExpr(
        "count(*)", "min(size)", "max(size)"
    ).first()
    if n_items and (min_size < 0 or max_size > capacity):
        raise BadInputError(f"lengths must lie between 0 and {capacity}")
    levels = []
    for level in count():
        n_shards = max(-(-n_items // SHARD_ITEMS), 1)
        sharded = items.withColumn(
            "shard", expr(f"pmod(xxhash64(item, {level}), {n_shards})")
        )
        by_shard = sharded.groupBy("shard")
        packed = by_shard.applyInArrow(
            lambda shard: _pack_shard(shard, capacity), _PLACEMENT_SCHEMA
        )
        levels.append(materialize(packed))
        if n_shards == 1:
            return levels
        underfull = levels[-1].filter(
            f"item = bin AND fill < {fill_threshold * capacity}"
        )
        items = underfull.selectExpr("item", "fill AS size")
        prev_n_items = n_items
        n_items, min_size = items.selectExpr("count(*)", "min(size)").first()
        if n_items in (0, 1, prev_n_items) or 2 * min_size > capacity:
            return levels


def _resolve_sequence_offsets(levels: list[DataFrame]) -> DataFrame:
    """Resolve each piece to its top-level bin, summing the offsets across levels."""
    *lower_levels, placements = (level.drop("fill") for level in levels)
    for lower_level in reversed(lower_levels):
        placements = lower_level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).selectExpr(
            "item", "nvl(outer, bin) AS bin", "offset + nvl(shift, 0) AS offset"
        )
    return placements


def _pack_shard(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    sizes = items["size"].to_numpy()
    bins, offsets = pack_best_fit(sizes.tolist(), capacity)
    fill = np.bincount(bins, sizes).astype(np.int64)
    return pa.table(
        {"item": ids, "bin": ids[bins], "offset": offsets, "fill": fill[bins]}
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin that fits it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset.
    """
    bins_by_space: dict[int, list[int]] = {}
    space_mask = 0  # Bit r is set while some bin has a remaining capacity of exactly r.
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        bins_by_space.setdefault(free_space - size, []).append(bin_id)
        space_mask |= 1 << free_space - size
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets
