"""Finds the passage hashes that occur in more than one document.

Each task first resolves the duplicates within its own block and emits a single occurrence of each
hash for global comparison, so even a passage shared by a third of all documents does not create a
hot key. Hashes are shuffled as typed rows, which Spark groups by hash (the ``name`` column) and
then by document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from placematch.llm.arrays import mix_hash, find_runs

BUCKET_RECORDS = 1_000_000

OCCURRENCE_SCHEMA = "settled boolean, doc_id bigint, name bigint, bucket int"


@dataclass(frozen=True)
class SharedHashFinder:
    """Finds, for each document, the hashes that also occur in another document.

    With ``smaller_only``, the other document must have a smaller id. Hashes are compared and
    reported by their lowest ``bits``. They are compared only within a bucket of bounded size, so
    the collision probability does not grow with the corpus.
    """

    expected_names: int
    smaller_only: bool
    bits: int

    @property
    def buckets(self) -> int:
        return self.expected_names // BUCKET_RECORDS + 1

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        return hashes << np.uint64(64 - self.bits)

    def send(
        self,
        hashes: np.ndarray,
        routing_hashes: np.ndarray,
        doc_ids: np.ndarray,
        **extra_columns,
    ) -> dict:
        """Return the ``OCCURRENCE_SCHEMA`` columns for a block, followed by ``extra_columns``.

        ``routing_hashes`` are additional hashes of the same passages, used to assign buckets.
        """
        representatives, duplicates = self._compare(hashes, doc_ids)
        indices = np.append(representatives, duplicates)
        # Known duplicates need no co-location with equal hashes, so bucket them by document.
        buckets = np.append(
            routing_hashes[representatives] % self.buckets,
            mix_hash(doc_ids[duplicates]),
        )
        columns = {
            "settled": np.arange(len(indices)) >= len(representatives),
            "doc_id": doc_ids[indices],
            "name": self.shortened(hashes[indices]).view(np.int64),
            "bucket": buckets.astype(np.int32),
            **{name: values[indices] for name, values in extra_columns.items()},
        }
        # Sort by document for better compression.
        doc_order = np.argsort(columns["doc_id"])
        return {name: values[doc_order] for name, values in columns.items()}

    def receive(
        self, occurrences: DataFrame, output_column: str, value: Column | str = "name"
    ) -> DataFrame:
        """Per ``doc_id``, collect the ``value`` of each shared hash into ``output_column``.

        The arrays grow with the corpus, so the result has a merge hint to prevent broadcasting.
        """
        hash_window = Window.partitionBy("name", "bucket")
        compared_id = (
            col("doc_id") if self.smaller_only else F.max("doc_id").over(hash_window)
        )
        is_duplicate = col("settled") | (
            F.min("doc_id").over(hash_window) < compared_id
        )
        duplicates = occurrences.withColumn("repeats", is_duplicate).filter("repeats")
        return (
            duplicates.groupBy("doc_id")
            .agg(collect_set(value).alias(output_column))
            .hint("merge")
        )

    def _compare(
        self, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of one representative per hash and of the duplicates in the block.

        Each representative comes from the document with the smallest id.
        """
        order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(hashes[order])
        doc_ids = doc_ids[order]
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), run_lengths
        )
        min_doc_indices = np.flatnonzero(~is_duplicate)
        if not self.smaller_only:
            is_duplicate = np.repeat(
                np.logical_or.reduceat(is_duplicate, run_starts), run_lengths
            )
        return (
            order[min_doc_indices[np.searchsorted(min_doc_indices, run_starts)]],
            order[is_duplicate],
        )
