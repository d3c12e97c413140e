"""Learns which character n-grams are predictive of flagged texts from labelled data.

Word stems miss substrings inside words, and therefore nearly all text in scripts without spaces.
This module hashes every four-byte and six-byte n-gram into a fixed number of buckets. A bucket that
is far more frequent in flagged than in unflagged texts is weighted by the log of that ratio.

With so many buckets, some correlate with the label by chance. Texts are therefore split into folds,
and each is scored with weights learned from the *other* folds. These out-of-fold features behave
the same on labelled and unseen texts, so a classifier relies on them only as far as they generalize.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placematch.llm.frames import split_into_blocks, limit_arrow_batch_size
from placematch.llm.lexicons import MIN_FLAGGED_TEXTS, MIN_G_STATISTIC, g_statistic
from placematch.llm.words import to_utf8_bytes

NGRAM_SIZES = (4, 6)
NUM_FOLDS = 3
BUCKET_BITS = 19
NUM_BUCKETS = 1 << BUCKET_BITS

# 2^64 divided by the golden ratio, for Fibonacci hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Lower ratios indicate a language or topic that merely correlates with the label.
_MIN_FREQUENCY_RATIO = 8
_STEPS_PER_NAT = 16
_NGRAMS_PER_CHUNK = 1 << 16
# A megabyte of text already fills half the buckets, so fewer, larger tasks shuffle fewer rows.
_BYTES_PER_TASK = 16 << 20


def telling_grams(labelled: DataFrame) -> np.ndarray:
    """Learn a one-byte weight per fold and bucket for how strongly it predicts ``flagged`` text.

    Each task counts into a fixed-size array, and at most one row per bucket is collected.
    """
    text_counts = np.zeros((2, NUM_FOLDS), np.int64)
    num_partitions = 1.0
    grouped = labelled.groupBy(
        expr("int(flagged)"), expr(f"nvl(crc32(text), 0) % {NUM_FOLDS}")
    )
    fold_stats_df = grouped.agg(F.count("*"), expr("sum(nvl(octet_length(text), 0))"))
    for is_flagged, fold, count, num_bytes in fold_stats_df.collect():
        text_counts[is_flagged, fold] = count
        num_partitions += num_bytes / _BYTES_PER_TASK
    weights = np.zeros((NUM_FOLDS, NUM_BUCKETS), np.uint8)
    if not text_counts.sum(axis=1).all():
        return weights

    num_unflagged, num_flagged = _out_of_fold_counts(text_counts)
    count_columns = [
        f"{kind}_{fold}"
        for kind in ("false_alarms", "hits")
        for fold in range(NUM_FOLDS)
    ]
    scales = (num_unflagged + 1) / np.maximum(num_flagged, 1)
    ratio_exprs = {
        f"ratio_{fold}": expr(f"{scale}D * hits_{fold} / (false_alarms_{fold} + 0.5D)")
        for fold, scale in enumerate(scales)
    }
    candidate_filters = (
        f"hits_{fold} >= {MIN_FLAGGED_TEXTS} AND ratio_{fold} >= {_MIN_FREQUENCY_RATIO}"
        for fold in range(NUM_FOLDS)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = _count_texts_per_bucket(batches)
        used_buckets = np.flatnonzero(bucket_counts.any(axis=(0, 1)))
        columns = _out_of_fold_counts(bucket_counts[:, :, used_buckets]).reshape(
            len(count_columns), len(used_buckets)
        )
        yield pa.record_batch([used_buckets, *columns], ["bucket", *count_columns])

    limit_arrow_batch_size(labelled.sparkSession)
    candidates = (
        labelled.coalesce(int(num_partitions))
        .mapInArrow(
            count_partition,
            ", ".join(f"{name} bigint" for name in ["bucket", *count_columns]),
        )
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(ratio_exprs)
        .filter(" OR ".join(candidate_filters))
        .toArrow()
    )
    for fold in range(NUM_FOLDS):
        column_names = f"hits_{fold}", f"false_alarms_{fold}", f"ratio_{fold}", "bucket"
        hits, false_positives, ratio, bucket = (
            candidates[name].to_numpy() for name in column_names
        )
        g_scores = g_statistic(
            hits, false_positives, num_flagged[fold], num_unflagged[fold]
        )
        is_predictive = (
            (g_scores >= MIN_G_STATISTIC)
            & (hits >= MIN_FLAGGED_TEXTS)
            & (ratio >= _MIN_FREQUENCY_RATIO)
        )
        weights[fold, bucket[is_predictive]] = np.minimum(
            _STEPS_PER_NAT * np.log(ratio[is_predictive]), 255
        )
    return weights


def compute_ngram_features(
    texts: Sequence[bytes], weight_tables: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per text with the max weight, sum and density per ``telling_grams`` table."""
    max_weights, total_weights = np.zeros((2, len(texts), len(weight_tables)))
    for row, text in enumerate(texts):
        fold = zlib.crc32(text) % NUM_FOLDS
        for buckets in hash_ngrams(text):
            for column, table in enumerate(weight_tables):
                weights = table[fold].take(buckets)
                max_weights[row, column] = max(max_weights[row, column], weights.max())
                total_weights[row, column] += weights.sum(dtype=np.uint32)
    total_nats = total_weights / _STEPS_PER_NAT
    text_lengths = np.array([max(len(text), 1) for text in texts])
    density = 100 * total_nats / text_lengths[:, None]
    return np.hstack(
        [max_weights / _STEPS_PER_NAT, np.log1p(total_nats), np.log1p(density)]
    )


def hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams of a UTF-8 text in chunks, after lowercasing A-Z."""
    byte_windows = np.ndarray(len(text), "<u8", text.lower() + bytes(8), strides=(1,))
    for size in NGRAM_SIZES:
        valid_windows = byte_windows[: max(len(text) - size + 1, 0)]
        for start in range(0, len(valid_windows), _NGRAMS_PER_CHUNK):
            ngrams = (
                valid_windows[start : start + _NGRAMS_PER_CHUNK] & (1 << 8 * size) - 1
            )
            ngrams *= HASH_MULTIPLIER
            ngrams >>= 64 - BUCKET_BITS
            yield ngrams.view(np.int64)


def _count_texts_per_bucket(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the texts with at least one n-gram in each bucket, by label and fold."""
    counts = np.zeros((2, NUM_FOLDS, NUM_BUCKETS), np.int32)
    last_text_index = np.full(NUM_BUCKETS, -1, np.int32)
    rows = (
        row
        for block in split_into_blocks(batches)
        for row in zip(to_utf8_bytes(block["text"]), block["flagged"].to_pylist())
    )
    for text_index, (text, is_flagged) in enumerate(rows):
        bucket_counts = counts[int(is_flagged), zlib.crc32(text) % NUM_FOLDS]
        for buckets in hash_ngrams(text):
            bucket_counts[buckets[last_text_index[buckets] != text_index]] += 1
            last_text_index[buckets] = text_index
    return counts


def _out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True, dtype=np.int64) - counts
