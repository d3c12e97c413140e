"""Detects benchmark contamination in training documents using suffix arrays of the training data.

Each task processes a few megabytes of documents at a time as a shard, builds a word-level suffix
array, and binary-searches it for every suffix of every benchmark item, one word at a time.
The corpus is read once and never shuffled, so duplicates and common passages cannot cause skew.
The benchmark is broadcast in blocks of bounded size. Each additional block costs one more pass,
and only its results are materialized. If they are too large to broadcast, texts are shuffled once.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. They are
compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    min_by,
    sha2,
    sort_array,
    struct,
    unhex,
)

from placematch.llm.arrays import (
    group_into_lists,
    range_coverage_mask,
    expand_ranges,
    flatten_lists,
    find_runs,
)
from placematch.llm.frames import (
    Step,
    isolate_id_and_text,
    with_block_columns,
    map_blocks,
)
from placematch.llm.words import NOT_ALPHANUMERIC, SPANS_TYPE, Words
from placematch.operators.skew import broadcast_if_small, lookup_join
from placematch.session import materialize, union_all

BENCHMARK_BLOCK_BYTES = 8 << 20

_MATCH_TYPE = (
    "struct<length: bigint, start: bigint, item_id: string, item_start: bigint>"
)
_FINDINGS_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, new_items array<string>, new_match {_MATCH_TYPE}"
_ITEM_MATCH_SCHEMA = (
    "item_id string, length bigint, item_start bigint, doc_id bigint, start bigint"
)
_LONGER_MATCH_SQL = """
    CASE WHEN new_match.length > longest_match.length THEN new_match
         WHEN new_match.length < longest_match.length THEN longest_match
         ELSE least(new_match, longest_match) END
"""
# Estimated size of one text's findings, as an equivalent number of narrow rows.
_FINDINGS_SIZE_SQL = (
    "1 + size(hit_spans) + octet_length(array_join(item_ids, ',')) div 8"
)
_END_OF_ITEM = -1
_NO_MATCH_SENTINEL = np.iinfo(np.int64).max


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag the words in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item, or the whole item if it is shorter; an item with no words has no windows. Adds:

    * ``n_words``, ``n_hit`` and ``hit_spans``: the total word count, and the count and spans of
      the words covered by a matching window.
    * ``item_ids``: the distinct ids of the matched items, sorted as strings, excluding nulls.
    * ``longest_match``: ``length``, ``start``, ``item_id`` and ``item_start``, in words, of the
      longest exact match containing a window. Ties go to the earliest match; null if no hits.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    df, restore = isolate_id_and_text(docs)
    searches = (
        partial(_search_shard, items, window)
        for items in _broadcast_benchmark_blocks(benchmark)
    )
    final_search = next(searches)
    keyed_df = df.withColumn("text_key", unhex(sha2("text", 256)))
    merge_exprs = {"item_ids": "new_items", "longest_match": "new_match"}
    if prior_hits := [
        materialize(_find_block_hits(keyed_df, search)) for search in searches
    ]:
        df = _with_findings(keyed_df, union_all(prior_hits)).drop("text_key")
        all_items_sql = "concat(nvl(item_ids, array()), new_items)"
        merge_exprs = {"item_ids": all_items_sql, "longest_match": _LONGER_MATCH_SQL}
    result_df = with_block_columns(df, final_search, _FINDINGS_SCHEMA)
    result_df = result_df.withColumns(
        {name: F.expr(expr) for name, expr in merge_exprs.items()}
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return restore(
        result_df.withColumn("item_ids", item_ids).drop("new_items", "new_match")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, unchanged."""
    df, restore = isolate_id_and_text(docs)
    clean_df = find_contamination(df, benchmark, window).where("n_hit = 0")
    return restore(clean_df.select(*df.columns))


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match in any document for each ``item_id``, with no minimum length.

    Returns ``length``, ``item_start``, ``doc_id`` and ``start``. Ties go to the lowest values in
    that order. Items with no matching word and documents with a null id are excluded.
    """
    df = (
        isolate_id_and_text(docs)[0]
        .select("doc_id", "text")
        .where("doc_id IS NOT NULL")
    )
    shard_matches = union_all(
        map_blocks(df, partial(_longest_matches_in_shard, items), _ITEM_MATCH_SCHEMA)
        for items in _broadcast_benchmark_blocks(benchmark)
    )
    position_cols = ["item_start", "doc_id", "start"]
    best_match = min_by(
        struct("length", *position_cols), struct(-col("length"), *position_cols)
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


class BenchmarkBlock(NamedTuple):
    """A benchmark block encoded as one sequence of word ids, with an end marker after each item."""

    ids: pa.Array
    sizes: np.ndarray
    vocabulary: pa.Array
    symbols: np.ndarray
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> BenchmarkBlock:
        table = table.sort_by("item_id", null_placement="at_start")
        words = Words(table["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy(), words.offsets[1:], _END_OF_ITEM)
        item, position = expand_ranges(np.zeros_like(words.counts), words.counts + 1)
        ids = table["item_id"].combine_chunks()
        return cls(ids, words.counts, encoded.dictionary, symbols, item, position)

    def window_sizes(self, window: int) -> np.ndarray:
        """Return the window length at each suffix, or a sentinel where no window may start."""
        item_sizes = self.sizes[self.item]
        return np.where(
            item_sizes >= window,
            window,
            np.where(self.position == 0, item_sizes, _NO_MATCH_SENTINEL),
        )


def _broadcast_benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = F.expr(
        "sum(nvl(octet_length(text), 0) + nvl(octet_length(item_id), 0))"
    )
    num_blocks = (items.agg(total_bytes).first()[0] or 0) // BENCHMARK_BLOCK_BYTES + 1
    for block_id in range(num_blocks):
        block_df = items.where(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            tuple(BenchmarkBlock.of(block_df.toArrow()))
        )


def _find_block_hits(keyed_df: DataFrame, search: Step) -> DataFrame:
    """Return the hits for one benchmark block, deduplicated by text."""
    findings = with_block_columns(
        keyed_df.select("text_key", "text"), search, _FINDINGS_SCHEMA, drop=["text"]
    )
    return findings.where("n_hit > 0").drop("n_words", "n_hit").distinct()


def _with_findings(keyed_df: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``hit_spans``, ``item_ids`` and ``longest_match`` from ``_find_block_hits`` results."""
    agg_exprs = (
        "array_distinct(flatten(collect_list(hit_spans))) AS hit_spans",
        "flatten(collect_list(new_items)) AS item_ids",
        "min_by(new_match, struct(-new_match.length, new_match)) AS longest_match",
    )
    findings = materialize(hits.groupBy("text_key").agg(*map(F.expr, agg_exprs)))
    maybe_broadcast = broadcast_if_small(findings, F.expr(_FINDINGS_SIZE_SQL))
    if maybe_broadcast is findings:
        return lookup_join(keyed_df, findings, ["text_key"])
    return keyed_df.join(maybe_broadcast, "text_key", "left")


class SuffixArrayShard:
    """A word-level suffix array over a block of documents.

    Out-of-vocabulary words and document boundaries share a sentinel symbol that never matches.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        self.words = words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        sentinel = len(vocabulary)
        word_ids = (
            pc.index_in(words.strings(), vocabulary).fill_null(sentinel).to_numpy()
        )
        self.symbols = np.insert(word_ids, words.offsets[1:], sentinel)
        self.order = build_suffix_array(self.symbols, sentinel)
        self._word_numbers = np.insert(np.arange(len(words)), words.offsets[1:], 0)

    def word_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the index of the first word of each given suffix array entry."""
        return self._word_numbers[self.order[slots]]

    def matches(self, items: BenchmarkBlock, all_up_to: int) -> Iterator[tuple]:
        """Yield each match length, the item suffixes still matching and their suffix array ranges.

        Beyond ``all_up_to`` words, a suffix is extended only while it has an occurrence that the
        preceding suffix does not cover, which keeps the cost linear for long matches.
        """
        suffixes = np.flatnonzero(items.symbols != _END_OF_ITEM)
        low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(self.order))
        for depth in count():
            targets, occurrences = items.symbols[suffixes + depth], high - low
            low, high = (
                self._bisect(low, high, depth, targets + offset) for offset in (0, 1)
            )
            active = low < high
            if depth >= all_up_to:
                active[1:] &= (np.diff(suffixes) > 1) | (
                    occurrences[1:] > (high - low)[:-1]
                )
            suffixes, low, high = suffixes[active], low[active], high[active]
            if not len(suffixes):
                return
            yield depth + 1, suffixes, low, high

    def _bisect(self, low, high, depth: int, wanted: np.ndarray) -> np.ndarray:
        """Find the first suffix in each range whose symbol at ``depth`` is at least ``wanted``."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[middle] + depth] < wanted[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(symbols: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, up to their first ``sentinel`` (the largest symbol)."""
    order = np.flatnonzero(symbols != sentinel)
    rank = np.arange(len(symbols)) + len(order)
    tied = np.arange(len(order))
    keys = symbols[order]
    depth = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        run_starts, run_lengths = find_runs(keys[key_order])
        rank[order[tied]] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = rank[order[tied]] * 2 * len(symbols) + rank[order[tied] + depth]
        depth *= 2
    return order


def _search_shard(broadcast: Broadcast, window: int, block: pa.RecordBatch) -> dict:
    items = BenchmarkBlock(*broadcast.value)
    shard = SuffixArrayShard(block["text"], items.vocabulary)
    words = shard.words
    min_lengths = items.window_sizes(window)
    # For each word, track the length and item suffix of the longest match that starts there and
    # contains a full window.
    length, source = np.zeros((2, len(words)), np.int64)
    row_item_pairs = [np.empty((0, 2), np.int64)]
    for match_length, suffixes, low, high in shard.matches(items, all_up_to=window):
        has_window = min_lengths[suffixes] <= match_length
        suffixes = suffixes[has_window]
        low = low[has_window]
        high = high[has_window]
        _, first_idx, group_ids = np.unique(low, return_index=True, return_inverse=True)
        slot_groups, slots = expand_ranges(low[first_idx], high[first_idx])
        word_idx = shard.word_at(slots)
        length[word_idx], source[word_idx] = (
            match_length,
            suffixes[first_idx][slot_groups],
        )
        if (is_new := min_lengths[suffixes] == match_length).any():
            rows = pd.DataFrame(
                {"group": slot_groups, "row": words.rows[word_idx]}
            ).drop_duplicates()
            ids = pd.DataFrame(
                {"group": group_ids[is_new], "item": items.item[suffixes[is_new]]}
            ).drop_duplicates()
            row_item_pairs.append(
                rows.merge(ids)[["row", "item"]].drop_duplicates().to_numpy()
            )

    starts = np.flatnonzero(length)
    hit_mask = range_coverage_mask(starts, starts + length[starts], len(words))
    if "hit_spans" in block.column_names:
        rows, spans = flatten_lists(block["hit_spans"])
        prior_bounds = (
            words.offsets[rows] + bound.to_numpy() for bound in spans.flatten()
        )
        hit_mask |= range_coverage_mask(*prior_bounds, len(words))
    rows, item_idx = np.unique(np.concatenate(row_item_pairs), axis=0).T
    return {
        "n_words": words.counts,
        "n_hit": words.count(hit_mask),
        "hit_spans": words.spans(hit_mask),
        "new_items": group_into_lists(rows, items.ids.take(item_idx), block.num_rows),
        "new_match": _longest_match_per_document(words, items, length, source),
    }


def _longest_match_per_document(
    words: Words, items: BenchmarkBlock, length, source
) -> pa.Array:
    starts = np.flatnonzero(length)
    starts = starts[np.lexsort([-length[starts], words.rows[starts]])]
    starts = starts[find_runs(words.rows[starts])[0]]
    rows = words.rows[starts]
    suffixes = source[starts]
    fields = {
        "length": length[starts],
        "start": starts - words.offsets[rows],
        "item_id": items.ids.take(items.item[suffixes]),
        "item_start": items.position[suffixes],
    }
    match_idx = pc.index_in(pa.array(np.arange(len(words.counts))), pa.array(rows))
    return pa.record_batch(fields).to_struct_array().take(match_idx)


def _longest_matches_in_shard(broadcast: Broadcast, block: pa.RecordBatch) -> dict:
    items = BenchmarkBlock(*broadcast.value)
    shard = SuffixArrayShard(block["text"], items.vocabulary)
    best_matches = np.zeros((4, len(items.ids)), np.int64)
    for match_length, suffixes, low, high in shard.matches(items, all_up_to=1):
        run_starts, _ = find_runs(items.item[suffixes])
        suffixes = suffixes[run_starts]
        low = low[run_starts]
        high = high[run_starts]
        best_matches[:, items.item[suffixes]] = (
            np.full_like(suffixes, match_length),
            suffixes,
            low,
            high,
        )
    length, suffixes, low, high = best_matches
    item_idx, slots = expand_ranges(low, high)
    word_idx = shard.word_at(slots)
    rows = shard.words.rows[word_idx]
    doc_ids = block["doc_id"].to_numpy()[rows]
    starts = word_idx - shard.words.offsets[rows]
    first_idx = np.lexsort([starts, doc_ids, item_idx])[find_runs(item_idx)[0]]
    item_idx = item_idx[first_idx]
    return {
        "item_id": items.ids.take(item_idx),
        "length": length[item_idx],
        "item_start": items.position[suffixes[item_idx]],
        "doc_id": doc_ids[first_idx],
        "start": starts[first_idx],
    }
