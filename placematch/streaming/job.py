"""Base class for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from placematch.storage import Folder, WorkArea

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Streaming queries that store their output and checkpoints in a work area.

    A new instance on the same area resumes from the last checkpoint. The sinks are idempotent,
    so every landed record is processed with exactly-once semantics.
    """

    def __init__(self, area: WorkArea):
        self.area = area
        self.spark = area.spark

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, configured except for trigger and checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime='1 minute'``.

        The number of state partitions cannot be changed after the first start. It defaults to
        the session's shuffle partitions; each partition adds file I/O to every micro-batch.
        """
        writers = self.writers()
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        # Each query copies the session config when it starts, so the override can be temporary.
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions
        )
        try:
            return [
                writer.trigger(**trigger).start(checkpointLocation=self._progress(name))
                for name, writer in writers.items()
            ]
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _progress(self, name: str) -> str:
        return self.area.path(f"{name}_progress")

    def _append_to(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("parquet").option(
            "path", self.area.path(name)
        )

    def _appended(self, name: str, schema: StructType | str) -> DataFrame:
        path = self.area.path(name)
        if not Folder(self.spark, path).exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
