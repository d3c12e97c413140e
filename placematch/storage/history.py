"""Append-only stream history, partitioned so that each batch reads only relevant partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placematch.session import is_small, repartition_for_compute
from placematch.storage.folders import Folder

# A batch spanning more partitions than this, such as a large backlog, falls back to a full scan.
MAX_PARTS = 10_000

_PART, _BATCH = "history_part", "history_batch"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of all batches, partitioned by the integer SQL expression ``part``.

    Rows are never rewritten and never expire, so late data is never dropped. Each batch is
    deduplicated on read, so it is safe to replay one after a restart, fully or partially.
    """

    folder: Folder
    part: str

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a materialized batch to the table."""
        df = self._labelled(batch_df, batch_id)
        # Both branches write one file per partition, except that rebalancing splits skewed ones.
        df = (
            repartition_for_compute(df, _PART)
            if is_small(df)
            else df.hint("rebalance", _PART)
        )
        df.write.mode("append").partitionBy(_PART).parquet(self.folder.path)

    def before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches in the partitions that this batch touches.

        Other partitions are neither read nor listed, unless the batch spans more than
        ``MAX_PARTS`` partitions, in which case their rows are returned too.
        """
        df = self._labelled(batch_df, batch_id)
        partitions = df.select(_PART).distinct().take(MAX_PARTS + 1)
        folders = [self.folder / f"{_PART}={partition}" for (partition,) in partitions]
        folders = folders if len(folders) <= MAX_PARTS else [self.folder]
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return batch_df.limit(0)
        reader = batch_df.sparkSession.read.schema(df.schema).option(
            "basePath", self.folder.path
        )
        history_df = reader.parquet(*paths).filter(col(_BATCH) < batch_id)
        return history_df.distinct().select(*batch_df.columns)

    def _labelled(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        partition_expr = f"bigint(nvl({self.part}, 0)) AS {_PART}"
        return batch_df.selectExpr("*", f"{batch_id}L AS {_BATCH}", partition_expr)
