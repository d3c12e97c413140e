"""Importance resampling: sample the documents whose n-grams best match a target distribution.

The corpus and the target are each represented by hashed word n-gram counts. A bucket's gain is the
log ratio of its smoothed target and corpus frequencies, and a document's weight is the mean gain of
its features. Adding Gumbel noise and taking the top scores samples without replacement, in
proportion to exp(weight). Gains, weights and scores are integer millinats, so sums are exact.

Texts are never decoded or shuffled. A byte translation table lowercases them and replaces
separators with spaces, ``bytes.split`` tokenizes them, and the CRC-32 of each n-gram seeds that of
the (n+1)-gram, so n-gram strings are never built.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from placematch.llm.frames import (
    isolate_id_and_text,
    with_block_columns,
    split_into_blocks,
    limit_arrow_batch_size,
    isolate_columns,
)
from placematch.llm.words import NOT_ALPHANUMERIC, to_utf8_bytes
from placematch.operators.ranking import add_row_numbers_skew_aware
from placematch.session import run_in_parallel, materialize, create_literal_df

# Limits the size of the counts collected to the driver and of the broadcast gains.
MAX_BUCKETS = 1 << 22

_MILLINATS_PER_NAT = 1000
_WORD_TRANSLATION_TABLE = bytes.maketrans(
    NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC)
).lower()


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into ``buckets``.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are
    lowercased. An n-gram's bucket is the CRC-32 of its space-joined words, modulo ``buckets``.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need a word or more, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket of each of its n-grams."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        ngram_crcs = list(map(zlib.crc32, words))
        checksums = ngram_crcs.copy()
        for offset in range(1, self.max_words):
            ngram_crcs = [
                zlib.crc32(b" " + word, crc)
                for word, crc in zip(words[offset:], ngram_crcs)
            ]
            checksums += ngram_crcs
        return len(words), np.array(checksums, np.int64) % self.buckets


@dataclass(frozen=True)
class ImportanceWeights:
    """Per-bucket log ratios of target frequency to corpus frequency, in millinats."""

    features: HashedNgramFeatures
    gains: np.ndarray


def count_features(texts: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the n-grams in each bucket across the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for block in split_into_blocks(batches):
            for text in to_utf8_bytes(block["text"]):
                counts.update(features.of(text)[1].tolist())
        if counts:
            yield pa.record_batch(
                {"bucket": list(counts), "count": list(counts.values())}
            )

    limit_arrow_batch_size(texts.sparkSession)
    rows = isolate_columns(texts, text="string")[0].select("text")
    partial_counts = rows.mapInArrow(count_partition, "bucket bigint, count bigint")
    summed = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[summed["bucket"].to_numpy()] = summed["count"].to_numpy()
    return counts


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceWeights:
    """Fit importance weights from the ``text`` columns of ``docs`` and ``target``.

    Duplicate rows are counted each time. Counts use add-one smoothing, so an input with no rows
    or no words has a uniform distribution.
    """
    corpus_counts, target_counts = run_in_parallel(
        docs.sparkSession,
        lambda: count_features(docs, features) + 1,
        lambda: count_features(target, features) + 1,
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceWeights(
        features,
        np.array([math.floor(_MILLINATS_PER_NAT * math.log(r)) for r in ratios]),
    )


def rank_documents(
    docs: DataFrame,
    importance: ImportanceWeights,
    percent: float,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` per row.

    Samples ``percent`` of the documents with at least ``min_words`` words, rounded down. ``rank``
    orders the sample by descending score, then ascending id, and is null for unsampled rows.

    Null or empty texts have weight 0, and long texts are not truncated. The noise depends only on
    ``seed`` and the id, so duplicate rows get the same score and consecutive ranks. Rows with a
    null id have a null score and are neither counted nor sampled. Other columns are ignored.
    """
    rows = isolate_id_and_text(docs)[0].select("doc_id", "text")
    scored = materialize(_score_documents(rows, importance, seed, drop=["text"]))
    cutoff = _SampleCutoff(scored, percent, min_words)
    excluded_df = scored.filter(~cutoff.contends).withColumn(
        "rank", lit(None).cast("bigint")
    )
    return cutoff.ranked(scored).unionByName(excluded_df)


def resample(
    docs: DataFrame,
    importance: ImportanceWeights,
    percent: float,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``rank_documents`` samples, with its results added to their columns.

    Scoring twice avoids materializing the corpus; only the sampled texts are shuffled.
    """
    rows, restore = isolate_id_and_text(docs)
    scores = _score_documents(
        rows.select("doc_id", "text"), importance, seed, drop=["text"]
    )
    ranked = _SampleCutoff(scores, percent, min_words).ranked(
        _score_documents(rows, importance, seed)
    )
    return restore(ranked.filter("rank IS NOT NULL"))


def _score_documents(
    rows: DataFrame, importance: ImportanceWeights, seed: int, drop=()
) -> DataFrame:
    features = importance.features
    broadcast_gains = rows.sparkSession.sparkContext.broadcast(importance.gains)

    def compute_weights(block: pa.RecordBatch) -> dict:
        stats = np.zeros((3, block.num_rows), np.int64)
        for row, text in enumerate(to_utf8_bytes(block["text"])):
            n_words, buckets = features.of(text)
            stats[:, row] = n_words, len(buckets), broadcast_gains.value[buckets].sum()
        n_words, n_features, total_gain = stats
        weight = total_gain // np.maximum(n_features, 1)
        return {"n_words": n_words, "n_features": n_features, "weight": weight}

    weighted_df = with_block_columns(
        rows, compute_weights, "n_words bigint, n_features bigint, weight bigint", drop
    )
    id_hash = f"bigint(conv(left(sha2(concat('{int(seed)}:', string(doc_id)), 256), 8), 16, 10))"
    gumbel_noise = (
        f"floor(-{_MILLINATS_PER_NAT}D * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"
    )
    return weighted_df.withColumn("score", expr(f"weight + {gumbel_noise}"))


class _SampleCutoff:
    """Holds the sample size and the rank offset of each score at or above the cutoff.

    Scores are log ratios of 64-bit numbers in integer millinats, so there are fewer than 120,000
    distinct values regardless of corpus size. A histogram of them replaces a global sort.
    """

    def __init__(self, scored: DataFrame, percent: float, min_words: int):
        if not 0 <= percent <= 100:
            raise ValueError(f"a draw takes 0 to 100 percent, not {percent}")
        eligible = (col("n_words") >= min_words) & isnotnull("score")
        histogram = sorted(
            scored.filter(eligible).groupBy("score").count().collect(), reverse=True
        )
        self._size = (
            Fraction(str(percent)) * sum(count for _, count in histogram) // 100
        )
        rank_offsets, cumulative_count = {}, 0
        for score, count in histogram:
            if cumulative_count < self._size:
                rank_offsets[score] = cumulative_count
            cumulative_count += count
        self._ahead = create_literal_df(
            scored.sparkSession, rank_offsets.items(), "score long, _ahead long"
        )
        self.contends: Column = eligible & (
            col("score") >= min(rank_offsets, default=2**62)
        )

    def ranked(self, scored: DataFrame) -> DataFrame:
        """Return candidate rows with their ``rank``, null if they lose the tie at the cutoff."""
        # The row id exists only so that duplicates of one document can be ranked across tasks.
        candidates = scored.filter(self.contends).withColumn(
            "_row", monotonically_increasing_id()
        )
        numbered_df = add_row_numbers_skew_aware(
            candidates, ["doc_id", "n_features", "_row"], _place=["score"]
        )
        rank = expr(
            f"if(_ahead + _place <= {self._size}, _ahead + _place, NULL) AS rank"
        )
        return numbered_df.join(broadcast(self._ahead), "score").select(
            *scored.columns, rank
        )
