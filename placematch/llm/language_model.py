"""Scores documents by their code length under prediction by partial matching (PPM).

The model is a trie of byte contexts, counted over all training documents and stored as a table. A
byte is coded in the longest context in which it was observed. Backing off from a longer context
costs an escape (method D) and excludes the bytes observed there (exclusion). A shorter context
counts a byte once for each longer context in which it occurs (update exclusion). A smoothed word
unigram model serves as the baseline.

Texts are lower-cased (A to Z), their words are joined by single spaces, and an end symbol is
appended. The word and n-gram tables are unbounded, so only their most frequent entries are
broadcast, which scores most of a text map-side. Rarer words and byte n-grams are looked up with
joins; scores do not depend on the broadcast cutoff.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from placematch.llm.arrays import group_into_lists, sizes_to_offsets
from placematch.llm.frames import with_block_columns, map_blocks, isolate_columns
from placematch.llm.words import Words
from placematch.operators.skew import lookup_join
from placematch.session import materialize, union_all

# Broadcast limits: maximum entries per table (words, n-grams) and maximum word length in bytes.
BROADCAST_ENTRIES = 600_000
_BROADCAST_WORD_BYTES = 32

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of a text and pads the contexts at its start.
_BOUNDARY_BYTE = b"\xff"
_END_TOKEN = b""
_SMOOTHING = 0.5

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_bytes bigint, n_known bigint, log_counts double, score double,"
    " rare_words array<binary>, rare_grams array<bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized tables of a trained model.

    ``words`` and ``grams`` hold the count ``n`` of each ``word`` and each ``gram``: a byte and
    the ``order`` bytes before it, packed into one integer. ``trie`` has one row per ``context``,
    encoded as a leading 1 followed by the context's bytes. Each row holds the change in log10
    probability relative to the next shorter context: ``gains`` for the bytes observed in the
    context, and ``escape`` for all others.
    """

    order: int
    words: DataFrame
    grams: DataFrame
    trie: DataFrame


def train(docs: DataFrame, order: int = 5) -> LanguageModel:
    """Train a model on the full ``text`` of every row. Empty input gives a uniform byte model."""
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    texts = docs.selectExpr("string(text) AS text")

    def count_words(block: pa.RecordBatch) -> dict:
        word_counts = pc.value_counts(
            _extract_tokens(Words(block["text"], lower=True))[1]
        )
        return {"word": word_counts.field("values"), "n": word_counts.field("counts")}

    def count_ngrams(block: pa.RecordBatch) -> dict:
        grams = _extract_ngrams(Words(block["text"], lower=True), order)[1]
        return dict(zip(("gram", "n"), np.unique(grams, return_counts=True)))

    def sum_counts(count_fn, key: str, key_type: str) -> DataFrame:
        block_counts = map_blocks(texts, count_fn, f"{key} {key_type}, n bigint")
        return materialize(block_counts.groupBy(key).agg(F.sum("n").alias("n")))

    words = sum_counts(count_words, "word", "binary")
    grams = sum_counts(count_ngrams, "gram", "bigint")
    return LanguageModel(order, words, grams, materialize(_build_trie(grams, order)))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` of each row with its likelihood scores under the model.

    * ``score``: the log10 probability under PPM, over ``n_bytes`` bytes including the end symbol.
    * ``n_tokens``: the word count plus one end token; ``n_known`` of them occur in training.
    * ``base_score``: the sum over tokens of log10((c + 0.5) / (N + 0.5 (V + 1))), for a token
      seen c times among N ``train_tokens`` with vocabulary size V.

    A null or empty text is scored as the end symbol alone. Duplicate rows are each scored.
    """
    rows, restore = isolate_columns(docs, text="string")
    short_words = model.words.filter(octet_length("word") <= _BROADCAST_WORD_BYTES)
    # An n-gram seen in training needs no escape, so its score depends only on its own context.
    context_total = F.sum("n").over(Window.partitionBy(shiftright("gram", 8)))
    gram_scores = model.grams.withColumn(
        "score", log10((col("n") - 0.5) / context_total)
    )
    frequent_tables = short_words.filter(_is_frequent(short_words)), gram_scores.filter(
        _is_frequent(model.grams)
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [table.toArrow() for table in frequent_tables]
    )
    score_block = partial(_score_frequent, broadcast_tables, model.order)
    scored = with_block_columns(rows, score_block, _PARTIAL_SCORE_SCHEMA, drop=["text"])
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    train_tokens, vocab_size = model.words.selectExpr(
        "nvl(sum(n), 0)", "count(*)"
    ).first()
    log_total = math.log10(train_tokens + _SMOOTHING * (vocab_size + 1))
    return restore(
        scored.join(_score_rare(scored, model), "row", "left").selectExpr(
            *rows.drop("text").columns,
            "n_tokens",
            "n_known + nvl(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"log_counts + nvl(rare_log_counts, 0) - n_tokens * {log_total!r}D AS base_score",
            "score + nvl(rare_score, 0) AS score",
            "n_bytes",
        )
    )


def score_ngrams(grams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of the last byte of each distinct ``gram`` as ``score``."""
    contexts_sql = ", ".join(
        _last_bytes_sql("shiftright(gram, 8)", n) for n in range(model.order + 1)
    )
    contexts = grams.selectExpr("gram", f"explode(array({contexts_sql})) AS context")
    delta_sql = "coalesce(gains[gram & 255], escape, 0)"
    score = expr(f"sum({delta_sql}) - log10({_ALPHABET_SIZE}) AS score")
    # Broadcast the contexts of zero or one byte: every n-gram uses them, and there are at most 257.
    is_short = col("context") < 2 * _ALPHABET_SIZE
    short_contexts = contexts.filter(is_short).join(
        broadcast(model.trie.filter(is_short)), "context", "left"
    )
    long_contexts = lookup_join(
        contexts.filter(~is_short), model.trie, ["context"], "inner"
    )
    return short_contexts.unionByName(long_contexts).groupBy("gram").agg(score)


def _last_bytes_sql(number: str, size: int | str) -> str:
    """Return SQL for the last ``size`` bytes of ``number``, prefixed with a marker bit."""
    marker = f"shiftleft(1L, 8 * ({size}))"
    return f"({number} & ({marker} - 1) | {marker})"


def _build_trie(grams: DataFrame, order: int) -> DataFrame:
    levels = [grams.selectExpr(f"{_last_bytes_sql('gram', order + 1)} AS edge", "n")]
    for size in range(order, 0, -1):
        by_suffix = levels[-1].groupBy(expr(f"{_last_bytes_sql('edge', size)} AS edge"))
        levels.append(by_suffix.agg(count("*").alias("n")))
    edges = union_all(
        level.selectExpr("*", f"{order - n_dropped} AS size")
        for n_dropped, level in enumerate(levels)
    )
    # Method D: discount each byte's count by 0.5 and assign that mass to the escape.
    weights_sql = "map_from_entries(collect_list((edge & 255, n - 0.5D))) AS weights"
    nodes = materialize(
        edges.groupBy(expr("shiftright(edge, 8) AS context"), "size")
        .agg(expr(weights_sql), F.sum("n").alias("total"))
        .withColumn(
            "suffix",
            expr(f"if(size > 0, {_last_bytes_sql('context', 'size - 1')}, NULL)"),
        )
    )
    suffixes = nodes.selectExpr(
        "context AS suffix", "weights AS below", "total AS total_below"
    )
    backoff_prob = f"nvl(below[symbol] / total_below, 1 / {_ALPHABET_SIZE})"
    excluded_mass = (
        f"aggregate(map_keys(weights), 0D, (mass, symbol) -> mass + {backoff_prob})"
    )
    gain = f"log10(weight / total / {backoff_prob})"
    return nodes.join(suffixes, "suffix", "left").selectExpr(
        "context",
        f"transform_values(weights, (symbol, weight) -> {gain}) AS gains",
        f"log10(0.5D * size(weights) / total) - log10(1 - {excluded_mass}) AS escape",
    )


def _is_frequent(counts: DataFrame) -> Column:
    """Return a filter for up to ``BROADCAST_ENTRIES`` rows with the highest ``n``.

    Uses a log-scale histogram to avoid sorting the table.
    """
    count_bin = expr("floor(8 * log2(n))")
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in histogram])
    excluded_bins = (
        bin_id
        for (bin_id, _), total in zip(histogram, totals)
        if total > BROADCAST_ENTRIES
    )
    return count_bin > next(excluded_bins, -1)


def _extract_tokens(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and bytes of every token: all words, then one end token per text."""
    end_tokens = pa.repeat(_END_TOKEN, len(words.counts))
    return np.append(words.rows, np.arange(len(end_tokens))), pa.concat_arrays(
        [words.strings(), end_tokens]
    )


def _extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and the n-grams, one for each byte and each end symbol."""
    word_lists = pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.strings()
    )
    texts = pc.binary_join(word_lists, b" ").to_pylist()
    padded = _BOUNDARY_BYTE * order + (_BOUNDARY_BYTE * (order + 1)).join(
        [*texts, _BOUNDARY_BYTE * 7]
    )
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    byte_windows = np.ndarray(len(padded) - 7 - order, ">u8", padded, strides=(1,))
    padding_indices = (offsets[1:] + order * np.arange(len(texts)))[
        :, None
    ] + np.arange(order)
    return offsets, np.delete(
        byte_windows >> 8 * (7 - order), padding_indices.ravel()
    ).view(np.int64)


def _score_frequent(known: Broadcast, order: int, block: pa.RecordBatch) -> dict:
    """Score a block against the broadcast tables, returning ``_PARTIAL_SCORE_SCHEMA`` columns.

    Words and n-grams missing from those tables are listed per row for a later join.
    """
    vocabulary, gram_scores = known.value
    words = Words(block["text"], lower=True)
    n_rows = block.num_rows
    rows, tokens = _extract_tokens(words)
    counts = (
        vocabulary["n"]
        .take(pc.index_in(tokens, vocabulary["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_words = np.flatnonzero(counts == 0)
    rare_words = rare_words[np.argsort(rows[rare_words], kind="stable")]
    offsets, grams = _extract_ngrams(words, order)
    score_indices = (
        pc.index_in(pa.array(grams), gram_scores["gram"]).fill_null(-1).to_numpy()
    )
    rare_grams = np.flatnonzero(score_indices < 0)
    rare_gram_rows = np.searchsorted(offsets, rare_grams, "right") - 1
    return {
        "n_tokens": words.counts + 1,
        "n_bytes": np.diff(offsets),
        "n_known": np.bincount(rows[counts > 0], minlength=n_rows),
        "log_counts": np.bincount(rows, np.log10(counts + _SMOOTHING) * (counts > 0)),
        "score": np.add.reduceat(
            np.append(gram_scores["score"].to_numpy(), 0)[score_indices], offsets[:-1]
        ),
        "rare_words": group_into_lists(
            rows[rare_words], tokens.take(rare_words), n_rows
        ),
        "rare_grams": group_into_lists(rare_gram_rows, grams[rare_grams], n_rows),
    }


def _score_rare(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate, per ``row``, the scores of the words and n-grams that were not broadcast."""
    words = scored.select("row", explode("rare_words").alias("word"))
    grams = scored.select("row", explode("rare_grams").alias("gram"))
    distinct_scores = score_ngrams(materialize(grams.select("gram").distinct()), model)
    word_scores = lookup_join(words, model.words, ["word"]).selectExpr(
        "row", "n", f"log10(nvl(n, 0) + {_SMOOTHING}D) AS log_count"
    )
    gram_scores = lookup_join(grams, distinct_scores, ["gram"]).select("row", "score")
    return (
        word_scores.unionByName(gram_scores, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            count("n").alias("rare_known"),
            F.sum("log_count").alias("rare_log_counts"),
            F.sum("score").alias("rare_score"),
        )
    )
