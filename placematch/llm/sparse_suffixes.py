"""Deduplicates long repeated passages using a sparse suffix array.

Among the suffixes starting in the first half of a window, the *minimiser* is the one whose *head*
(a prefix of half a window of words) has the lowest hash. Identical windows share a minimiser, as do
most adjacent windows, so only about one suffix in thirteen is sampled and no duplicate is missed.

1. Count heads and prune suffixes whose head occurs in no other document, as they cannot match.
2. Sort the remaining suffixes in Spark and compare adjacent ones.
3. Extend matches in both directions and remove those that span a full window from all but the
   first document. Overlapping windows merge into passages of any length.

Each block of texts is sorted and compared locally first, so a duplicated passage is shuffled only
once per block. For a hot head that is still too frequent for one task, every window becomes its
own suffix, with the whole window as its head.

Short hashes are only used to sample suffixes. A match requires equal 128-bit digests of the head's
words, and is extended by comparing the words directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    struct,
)

from placematch.llm.arrays import (
    group_into_lists,
    range_coverage_mask,
    expand_ranges,
    flatten_lists,
    is_in_row_list,
    mix_hash,
    find_runs,
    hash_windows,
)
from placematch.llm.frames import (
    isolate_id_and_text,
    with_block_columns,
    map_blocks,
    rebatch_by_key,
)
from placematch.llm.words import SPAN_REMOVAL_SCHEMA, Words, to_utf8_bytes
from placematch.operators.skew import lookup_join
from placematch.session import materialize

# Maximum number of suffixes per head to sort in one task; above this the head is a hot key.
CROWDED_HEAD = 20_000

# The suffix at word ``position`` is the minimiser of the windows starting in ``[first, end)``.
# ``right`` and ``left`` hold the words of those windows after and before its head. ``variant``
# distinguishes texts that share an id. A row with a null ``position`` is a confirmed match.
_WINDOWS_SCHEMA = "doc_id bigint, variant bigint, first bigint, end bigint"
_SUFFIXES_SCHEMA = (
    f"{_WINDOWS_SCHEMA}, position bigint, head binary, right binary, left binary"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching runs on the
    original input, and repeats within a single document are kept. Returns each row with the
    remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans``; texts with nothing to
    remove, including nulls, are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least one")
    df, restore = isolate_id_and_text(docs)

    def extract_suffixes(block: pa.RecordBatch) -> dict:
        block = block.select(["doc_id", "text", "shared", "crowded"])
        candidate_batches = _select_suffixes(
            block.filter(block["shared"].is_valid()), min_words
        )
        resolved = [
            part
            for candidates in candidate_batches
            for part in _resolve_within_block(candidates, min_words)
        ]
        batch = pa.concat_batches(resolved)
        return dict(zip(batch.column_names, batch.columns))

    def remove_spans(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        starts = _repeated_windows(block, words, min_words)
        return words.cut(range_coverage_mask(starts, starts + min_words, len(words)))

    # Both joins read all rows and columns so that the second can reuse the first one's shuffle.
    heads = _find_shared_heads(
        df.select("doc_id", "text").filter("doc_id IS NOT NULL"), min_words
    )
    suffixes = map_blocks(
        df.join(heads.hint("merge"), "doc_id", "left"),
        extract_suffixes,
        _SUFFIXES_SCHEMA,
    )
    suffix_array = suffixes.repartition("head").sortWithinPartitions("head", "right")
    compare_suffixes = partial(_compare_sorted_suffixes, window=min_words)
    matches = suffix_array.mapInArrow(compare_suffixes, _WINDOWS_SCHEMA).repartition(
        "doc_id"
    )
    windows = collect_set(struct("variant", "first", "end")).alias("repeated")
    annotated = df.join(
        matches.groupBy("doc_id").agg(windows).hint("merge"), "doc_id", "left"
    )
    return restore(
        with_block_columns(
            annotated, remove_spans, SPAN_REMOVAL_SCHEMA, drop=["repeated"]
        )
    )


def _reach(window: int) -> int:
    """Return the number of words in a window that fall outside its minimiser's head."""
    return (window - 1) // 2


def minimisers(word_hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and head hash of each window's minimiser; ties go to the leftmost."""
    num_candidates = _reach(window) + 1
    heads = hash_windows(word_hashes, window - _reach(window))
    rolling_min = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    positions = rolling_min.astype(np.uint32).astype(np.int64)
    return positions, heads[positions]


def _find_shared_heads(docs: DataFrame, window: int) -> DataFrame:
    """List each document's heads that occur in another: ``crowded`` if hot, else ``shared``."""

    def extract_heads(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        starts = words.windows(window)
        positions, heads = minimisers(words.names(), window)
        starts = starts[find_runs(positions[starts])[0]]
        head_lists = group_into_lists(
            words.rows[starts], heads[starts].view(np.int64), block.num_rows
        )
        return {"doc_id": block["doc_id"], "heads": head_lists}

    doc_heads = materialize(
        map_blocks(docs, extract_heads, "doc_id bigint, heads array<bigint>")
    )
    occurrences = doc_heads.select("doc_id", explode("heads").alias("head"))
    shared_heads = (
        occurrences.groupBy("head")
        .agg(
            expr("min(doc_id) < max(doc_id) AS is_shared"), count("*").alias("suffixes")
        )
        .filter("is_shared")
        .select("head", (col("suffixes") > CROWDED_HEAD).alias("is_crowded"))
    )
    distinct_heads = doc_heads.select(
        "doc_id", explode(array_distinct("heads")).alias("head")
    )
    return (
        lookup_join(distinct_heads, shared_heads, ["head"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            expr("collect_set(head) FILTER (WHERE NOT is_crowded) AS shared"),
            expr("collect_set(head) FILTER (WHERE is_crowded) AS crowded"),
        )
    )


def _select_suffixes(block: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the minimisers with shared heads, then one suffix per distinct window for hot heads."""
    words = Words(block["text"])
    word_hashes = words.names()
    starts = words.windows(window)
    positions, heads = minimisers(word_hashes, window)
    doc_ids = block["doc_id"].to_numpy()
    variants = _variant_hashes(block)

    def build_batch(first, num_windows, position, head_words: int) -> pa.RecordBatch:
        rows = words.rows[first]
        head_end = position + head_words
        doc_offsets = words.offsets[rows]
        window_columns = [
            doc_ids[rows],
            variants[rows],
            first - doc_offsets,
            first + num_windows - doc_offsets,
        ]
        head = map(xxhash.xxh3_128_digest, words.phrases(position, head_end))
        right = words.phrases(head_end, first + num_windows - 1 + window)
        left = words.phrases(first, position)
        binary_columns = [
            pa.array(list(values), pa.binary()) for values in (head, right, left)
        ]
        columns = [*window_columns, position - doc_offsets, *binary_columns]
        return pa.record_batch(
            columns, [column.split()[0] for column in _SUFFIXES_SCHEMA.split(",")]
        )

    sparse_starts = starts[
        is_in_row_list(words.rows[starts], heads[starts], block["shared"])
    ]
    run_starts, run_lengths = find_runs(positions[sparse_starts])
    yield build_batch(
        sparse_starts[run_starts],
        run_lengths,
        positions[sparse_starts[run_starts]],
        window - _reach(window),
    )

    dense_starts = starts[
        is_in_row_list(words.rows[starts], heads[starts], block["crowded"])
    ]
    if len(dense_starts):
        dedup_keys = hash_windows(word_hashes, window)[dense_starts] + mix_hash(
            words.rows[dense_starts]
        )
        distinct_starts = dense_starts[np.unique(dedup_keys, return_index=True)[1]]
        yield build_batch(distinct_starts, 1, distinct_starts, window)


def _resolve_within_block(
    suffixes: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes that still have an unresolved window, then the block's local matches."""
    suffixes = suffixes.sort_by([("head", "ascending"), ("right", "ascending")])
    matches, is_resolved = _compare_adjacent_suffixes(suffixes, window)
    yield suffixes.filter(~is_resolved)
    partition_key = matches["doc_id"].cast(pa.string()).cast(pa.binary())
    null_position, null_words = (
        pa.nulls(matches.num_rows, dtype) for dtype in (pa.int64(), pa.binary())
    )
    yield pa.record_batch(
        [*matches.columns, null_position, partition_key, null_words, null_words],
        suffixes.schema,
    )


def _compare_sorted_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "head"):
        yield batch.filter(batch["position"].is_null()).select(range(4))
        is_head_only = _is_head_only(batch)
        for flag in is_head_only.drop_null().unique():
            yield _compare_adjacent_suffixes(
                batch.filter(pc.equal(is_head_only, flag)), window
            )[0]


def _is_head_only(suffixes: pa.RecordBatch) -> pa.Array:
    return pc.and_(pc.equal(suffixes["right"], b""), pc.equal(suffixes["left"], b""))


def _compare_adjacent_suffixes(
    suffixes: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Find the windows of sorted suffixes that also occur under a smaller ``doc_id``.

    Returns the matches as ``_WINDOWS_SCHEMA`` rows, and a mask of suffixes whose windows all match.
    """
    doc_ids, variants, first, end, position = (
        c.to_numpy() for c in suffixes.columns[:5]
    )
    max_extension = _reach(window) if _is_head_only(suffixes).false_count else 0
    head = suffixes["head"].dictionary_encode().indices.to_numpy()
    right = _encode_phrases(suffixes["right"], max_extension)
    left = _encode_phrases(pc.binary_reverse(suffixes["left"]), max_extension)
    # Longest common prefix (LCP) with the previous suffix, counted in words after the head.
    lcp = np.full(len(doc_ids), -1)
    right_lcp = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    lcp[1:] = np.where(head[1:] == head[:-1], right_lcp, -1)

    is_duplicate = np.zeros((len(doc_ids), max_extension + 1), bool)
    left_ranks = np.zeros(len(doc_ids), np.int64)
    for shift in range(max_extension + 1):
        candidates = np.flatnonzero(
            (first <= position - shift) & (position - shift < end)
        )
        lcp_interval = np.cumsum(lcp < max_extension - shift)
        match_keys = lcp_interval[candidates] << 32 | left_ranks[candidates]
        order = np.argsort(match_keys)
        candidates, (run_starts, run_lengths) = candidates[order], find_runs(
            match_keys[order]
        )
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[candidates], run_starts), run_lengths
        )
        is_duplicate[candidates, max_extension - shift] = (
            doc_ids[candidates] > min_doc_ids
        )
        if shift < max_extension:
            left_ranks = np.unique(
                left_ranks << 32 | left[:, shift], return_inverse=True
            )[1]

    suffix_idx, window_idx = np.nonzero(is_duplicate)
    run_starts, run_lengths = find_runs(
        suffix_idx, window_idx - np.arange(len(window_idx))
    )
    suffix_idx, start = (
        suffix_idx[run_starts],
        position[suffix_idx[run_starts]] - max_extension + window_idx[run_starts],
    )
    matches = [doc_ids[suffix_idx], variants[suffix_idx], start, start + run_lengths]
    return (
        pa.record_batch(matches, suffixes.column_names[:4]),
        is_duplicate.sum(axis=1) == end - first,
    )


def _repeated_windows(block: pa.RecordBatch, words: Words, window: int) -> np.ndarray:
    """Return the start of each matched window and of its other occurrences in the same text."""
    rows, matches = flatten_lists(block["repeated"])
    variant, first, end = (column.to_numpy() for column in matches.flatten())
    is_same_variant = variant == _variant_hashes(block)[rows]
    doc_offsets = words.offsets[rows]
    _, matches = expand_ranges(
        (doc_offsets + first)[is_same_variant], (doc_offsets + end)[is_same_variant]
    )
    window_hashes = hash_windows(words.names(), window)
    starts = words.windows(window)
    matched_hashes = group_into_lists(
        words.rows[matches], window_hashes[matches], block.num_rows
    )
    return starts[
        is_in_row_list(words.rows[starts], window_hashes[starts], matched_hashes)
    ]


def _variant_hashes(block: pa.RecordBatch) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, to_utf8_bytes(block["text"]))
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _encode_phrases(phrases: pa.Array, width: int) -> np.ndarray:
    """Dictionary-encode each phrase as a row of word ids, zero-padded to ``width``."""
    words = Words(phrases)
    word_ids = np.zeros((len(phrases), width), np.int32)
    positions = np.arange(len(words)) - words.offsets[words.rows]
    word_ids[words.rows, positions] = (
        words.strings().dictionary_encode().indices.to_numpy() + 1
    )
    return word_ids
