"""Passage-level deduplication by recompressing the corpus.

Recompression (Jez, 2015) alternates two steps: replace each run of one symbol with a new symbol,
then split the alphabet into left and right halves and replace each left-right pair. Identical
passages get identical symbols, except near their boundaries, where the parse depends on context.
Here a symbol's id and half are derived by hashing its children, so no global dictionary is needed.

Three Spark rounds shuffle symbols, from high levels to low. Each handles only unresolved windows:

1. Match long repeats. High-level symbols cover dozens of words, and equal hashes imply equal
   words. One row for a span that an earlier document has thus marks all its windows as duplicates.
2. Generate candidates. What remains is unique text, short repeats and the edges of long ones. Each
   unresolved window picks an *anchor*: a span of the highest-level symbols determined by its own
   words. Equal windows have equal anchors, so only those with an anchor in several documents
   can be duplicates.
3. Verify. The few candidates are compared by their lowest-level symbols, the words.

A window is never resolved early in the first document that contains it, so that occurrence takes
part in every round and no duplicate is missed. The texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

from placematch.llm.arrays import (
    range_coverage_mask,
    expand_ranges,
    flatten_lists,
    is_in_row_list,
    mix_hash,
    hash_pairs,
    find_runs,
    hash_windows,
)
from placematch.llm.frames import isolate_id_and_text, with_block_columns, map_blocks
from placematch.llm.name_exchange import OCCURRENCE_SCHEMA, SharedHashFinder
from placematch.llm.words import SPAN_REMOVAL_SCHEMA, Words, to_utf8_bytes

# Each level reduces the symbol count by a quarter, so a symbol at this level covers about 18 words.
HIGH_LEVEL = 10

_LEVEL_BITS = 6
_LOWEST_RANK = (1 << _LEVEL_BITS) - 1
_MIN_WINDOWS_COVERED = 3
_OUT_OF_BOUNDS = 1 << 29
# Estimates used only to size the buckets of the three shuffles.
_BYTES_PER_SPAN = 100
_BYTES_PER_ANCHOR = 12
_BYTES_PER_WINDOW = 6


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, high_level: int = HIGH_LEVEL
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on
    the original input, and repeats within a document are kept. Returns each row with the remaining
    ``text``, ``n_words``, ``n_removed`` and ``removed_spans``; texts without duplicates, including
    nulls, are unchanged. Rows that share an id are not deduplicated against each other, and rows
    with a null id are excluded from matching.
    ``high_level`` only affects which round finds a duplicate, not the result.
    """
    if window < 1 or high_level < 1:
        raise ValueError("window and high_level must be at least one")
    rows, restore = isolate_id_and_text(docs)
    valid_df = rows.select("doc_id", "text").filter("doc_id IS NOT NULL")
    text_bytes = valid_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_finder = SharedHashFinder(
        text_bytes // _BYTES_PER_ANCHOR, smaller_only=False, bits=32
    )
    window_finder = SharedHashFinder(
        text_bytes // _BYTES_PER_WINDOW, smaller_only=True, bits=64
    )

    def emit_anchors(block: pa.RecordBatch) -> dict:
        block = block.select(["doc_id", "text", "long"]).filter(
            block["doc_id"].is_valid()
        )
        words = Words(block["text"])
        starts = _unresolved_windows(words, block["long"], window)
        anchors = window_anchors(words.names(), window)[starts]
        row_indexes = words.rows[starts]
        run_starts, _ = find_runs(anchors, row_indexes)
        doc_ids = block["doc_id"].to_numpy()[row_indexes[run_starts]]
        return anchor_finder.send(
            anchors[run_starts], mix_hash(anchors[run_starts]), doc_ids
        )

    def emit_candidate_windows(block: pa.RecordBatch) -> dict:
        block = block.select(["doc_id", "text", "long", "shared"])
        block = block.filter(block["shared"].is_valid())
        words = Words(block["text"])
        word_hashes, starts = words.names(), _unresolved_windows(
            words, block["long"], window
        )
        anchors = anchor_finder.shortened(window_anchors(word_hashes, window)[starts])
        starts = starts[is_in_row_list(words.rows[starts], anchors, block["shared"])]
        window_hashes = (
            hash_windows(hashes, window)[starts]
            for hashes in (word_hashes, mix_hash(word_hashes))
        )
        return window_finder.send(
            *window_hashes, block["doc_id"].to_numpy()[words.rows[starts]]
        )

    def remove_duplicates(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        starts = words.windows(window)
        window_hashes = hash_windows(words.names(), window)[starts]
        is_verified = is_in_row_list(
            words.rows[starts], window_hashes, block["repeated"]
        )
        starts = starts[is_verified | _is_known_repeat(words, block["long"])[starts]]
        return words.cut(range_coverage_mask(starts, starts + window, len(words)))

    # Every round reads all rows and columns, so that they all reuse one shuffle of the texts.
    with_long_repeats = rows.join(
        find_long_repeats(valid_df, window, high_level, text_bytes), "doc_id", "left"
    )
    shared_anchors = anchor_finder.receive(
        map_blocks(with_long_repeats, emit_anchors, OCCURRENCE_SCHEMA), "shared"
    )
    candidates = map_blocks(
        with_long_repeats.join(shared_anchors, "doc_id", "left"),
        emit_candidate_windows,
        OCCURRENCE_SCHEMA,
    )
    with_all_repeats = with_long_repeats.join(
        window_finder.receive(candidates, "repeated"), "doc_id", "left"
    )
    return restore(
        with_block_columns(
            with_all_repeats,
            remove_duplicates,
            SPAN_REMOVAL_SCHEMA,
            drop=["long", "repeated"],
        )
    )


def find_long_repeats(
    texts: DataFrame, window: int, level: int, text_bytes: int
) -> DataFrame:
    """Find duplicate windows per ``doc_id`` by matching spans of symbols at ``level``.

    The ``long`` column lists them as ranges of window start positions. Rows that share an id may
    have different texts, so each range also carries the hash of the text it belongs to.
    """
    span_finder = SharedHashFinder(
        text_bytes // _BYTES_PER_SPAN, smaller_only=True, bits=64
    )

    def emit_spans(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        word_hashes = words.names()
        symbols = next(islice(levels(word_hashes, words.rows), level - 1, None))
        span_hashes, start, end = covering_spans(symbols, words.offsets[1:], window)
        row_indexes = words.rows[start]
        prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes))
        return span_finder.send(
            span_hashes,
            mix_hash(prefix_sums[end] - prefix_sums[start]),
            block["doc_id"].to_numpy()[row_indexes],
            text_hash=_hash_texts(words)[row_indexes],
            start=start - words.offsets[row_indexes],
            end=end - window + 1 - words.offsets[row_indexes],
        )

    # Sort for determinism: a retried task must form the same blocks to emit the same rows.
    schema = f"{OCCURRENCE_SCHEMA}, text_hash bigint, start int, end int"
    occurrences = map_blocks(texts.sortWithinPartitions("doc_id"), emit_spans, schema)
    return span_finder.receive(occurrences, "long", struct("text_hash", "start", "end"))


def _is_known_repeat(words: Words, long_repeats: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that start a window reported by ``find_long_repeats``."""
    rows, ranges = flatten_lists(long_repeats)
    text_hash, start, end = (field.to_numpy() for field in ranges.flatten())
    is_same_text = text_hash == _hash_texts(words)[rows]
    offsets = words.offsets[rows]
    return range_coverage_mask(
        (offsets + start)[is_same_text], (offsets + end)[is_same_text], len(words)
    )


def _unresolved_windows(
    words: Words, long_repeats: pa.ListArray, window: int
) -> np.ndarray:
    starts = words.windows(window)
    return starts[~_is_known_repeat(words, long_repeats)[starts]]


def _hash_texts(words: Words) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words.texts)), np.uint64
    ).view(np.int64)


class Symbols(NamedTuple):
    """One level of the parse. Each symbol has a hash (``name``), covers words ``start`` to ``end``
    of one ``text``, and is fully determined by words ``context_start`` to ``context_end``.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray
    text: np.ndarray

    def merged(self, hashes, first, last, depends_on_left, depends_on_right) -> Symbols:
        """Merge symbols ``first`` to ``last``, adding any neighbour they depend on as context."""
        context_start = np.insert(self.context_start, 0, -_OUT_OF_BOUNDS)[
            first + 1 - depends_on_left
        ]
        context_end = np.append(self.context_end, np.int32(_OUT_OF_BOUNDS))[
            last + depends_on_right
        ]
        start, end = self.start[first], self.end[last]
        return Symbols(hashes, start, end, context_start, context_end, self.text[first])


def levels(
    word_hashes: np.ndarray, text_ids: np.ndarray | None = None
) -> Iterator[Symbols]:
    """Yield the symbols of a word hash sequence after each round of run and pair compression.

    If there are several texts, ``text_ids`` maps each word to its text; no symbol spans two texts.
    """
    position = np.arange(len(word_hashes), dtype=np.int32)
    text_ids = np.zeros(len(word_hashes), np.int8) if text_ids is None else text_ids
    symbols = Symbols(
        word_hashes, position, position + 1, position, position + 1, text_ids
    )
    for level in count():
        symbols = _compress_pairs(_compress_runs(symbols), level)
        yield symbols


def _compress_runs(symbols: Symbols) -> Symbols:
    first, run_lengths = find_runs(symbols.name, symbols.text)
    hashes = symbols.name[first]
    long_runs = np.flatnonzero(run_lengths > 1)
    hashes[long_runs] = hash_pairs(hashes[long_runs], mix_hash(run_lengths[long_runs]))
    return symbols.merged(hashes, first, first + run_lengths - 1, True, True)


def _compress_pairs(symbols: Symbols, level: int) -> Symbols:
    is_left = (symbols.name >> level % 64 & 1).astype(bool)
    starts_pair = is_left & ~np.append(is_left[1:] | (np.diff(symbols.text) != 0), True)
    first = np.flatnonzero(~np.roll(starts_pair, 1))
    last = first + starts_pair[first]
    hashes = symbols.name[first]
    paired = np.flatnonzero(last > first)
    hashes[paired] = hash_pairs(hashes[paired], symbols.name[last[paired]])
    return symbols.merged(hashes, first, last, ~is_left[first], is_left[last])


def covering_spans(
    symbols: Symbols, text_ends: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, start and end of a span per symbol, covering all windows that start in it.

    Every window is contained in one of these spans. Spans shorter than a window are omitted.
    """
    window_ends = np.minimum(
        symbols.end + np.int64(window - 1), text_ends[symbols.text]
    )
    first = np.flatnonzero(window_ends - symbols.start >= window)
    last = np.searchsorted(symbols.end, window_ends[first])
    span_idx, symbol_idx = expand_ranges(first, last + 1)
    positional_hashes = hash_pairs(
        symbols.name[symbol_idx], mix_hash(symbol_idx - first[span_idx])
    )
    return (
        np.add.reduceat(positional_hashes, find_runs(span_idx)[0]),
        symbols.start[first],
        symbols.end[last],
    )


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word, based only on that window's contents.

    Candidates are the shortest symbol spans that cover half a window (shorter ones recur by
    chance) and that several windows can share. Higher levels take priority, then lower hashes, so
    adjacent windows usually get the same anchor. A window that determines no such span, such as one
    inside a long run, uses its own hash as its anchor.
    """
    anchors = _rank_by_level(hash_windows(word_hashes, window), 0)
    for level, symbols in zip(range(1, _LOWEST_RANK), levels(word_hashes)):
        last = np.searchsorted(symbols.end, symbols.start + max(window // 2, 1))
        last = last[last < len(last)]
        min_start = symbols.context_end[last] - window
        max_start = symbols.context_start[: len(last)]
        first = np.flatnonzero(max_start - min_start + 1 >= _MIN_WINDOWS_COVERED)
        if not len(first) or not len(anchors):
            break
        prefix_sums = np.cumsum(symbols.name)
        rank = _rank_by_level(
            hash_pairs(
                symbols.name[first], prefix_sums[last[first]] - prefix_sums[first]
            ),
            level,
        )
        position = np.maximum(min_start[first], 0)
        max_start = np.minimum(max_start[first], len(anchors) - 1)
        while len(position):
            np.minimum.at(anchors, position, rank)
            active = np.flatnonzero(position < max_start)
            position = position[active] + 1
            max_start = max_start[active]
            rank = rank[active]
    return anchors


def _rank_by_level(hashes: np.ndarray, level: int) -> np.ndarray:
    return hashes >> _LEVEL_BITS | np.uint64(_LOWEST_RANK - level << 64 - _LEVEL_BITS)
