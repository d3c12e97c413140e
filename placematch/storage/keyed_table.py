"""A merge-on-read table that supports upserts and deletes without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from placematch.operators.ranking import first_per_group
from placematch.storage.folders import Folder, OwnedFolder
from placematch.storage.versions import (
    stage_version,
    list_committed_versions,
    commit_version,
)

DELETED = "_deleted"

_SNAPSHOT_SUFFIX = "-snapshot"
_CHANGES_SUFFIX = "-changes"
_BATCH_SUFFIX = "-batch"


class KeyedTable:
    """A table with one row per key, stored as a Parquet snapshot plus subsequent change sets.

    A merge is atomic and writes only its changes, so its cost scales with the batch rather than
    the table. Reads apply the change sets on top of the snapshot. Once ``max_change_sets`` have
    accumulated, they are compacted into a new snapshot. Versions this instance wrote before the
    previous snapshot are then deleted, so a long-running stream does not fill the disk.

    If ``indexed_by`` names a key column, filters on that column skip most row groups.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        max_change_sets: int = 16,
        indexed_by: str | None = None,
    ):
        self.folder = folder
        self.key = list(key)
        self.max_change_sets = max_change_sets
        self.indexed_by = indexed_by
        self._written: list[OwnedFolder] = []

    def exists(self) -> bool:
        return bool(self._live_versions())

    def create_if_absent(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Create the table if it does not exist.

        ``build_initial_df`` is called only when needed and must return one row per key.
        """
        if not self.exists():
            df = build_initial_df()
            self._write(df, _SNAPSHOT_SUFFIX)
            self._schema = df.schema

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key, or delete the key if the row's ``DELETED`` column is true.

        Streaming callers pass ``batch_id`` so that a batch replayed after a restart is skipped.
        """
        versions = self._live_versions()
        label = "" if batch_id is None else f"{_BATCH_SUFFIX}{batch_id}"
        if (
            label
            and versions
            and versions[0].path.endswith(
                (label + _CHANGES_SUFFIX, label + _SNAPSHOT_SUFFIX)
            )
        ):
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if not versions:
            inserts = changes.filter(~col(DELETED)).drop(DELETED)
            self._write(inserts, label + _SNAPSHOT_SUFFIX)
            return
        changes = changes.select(*self._schema.names, DELETED)
        self._write(changes, label + _CHANGES_SUFFIX)
        if len(versions) >= self.max_change_sets:
            self._write(self.read(), label + _SNAPSHOT_SUFFIX)
            while self._written[0].path < versions[-1].path:
                self._written.pop(0).remove()

    def read(self) -> DataFrame:
        """Return the current table state, which stays stable and readable over the next merges."""
        paths = [version.path for version in self._live_versions()]
        if not paths:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        spark = self.folder.spark
        snapshot = spark.read.schema(self._schema).parquet(paths.pop())
        if not paths:
            return snapshot
        change_schema = StructType([*self._schema, StructField(DELETED, BooleanType())])
        changes = spark.read.schema(change_schema).parquet(*paths)
        # Version folders are numbered, so sorting by file path gives the merge order.
        versioned_changes = changes.withColumn("_file", col("_metadata.file_path"))
        latest_changes = first_per_group(versioned_changes, self.key, [desc("_file")])
        unchanged_df = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return (
            latest_changes.filter(~col(DELETED))
            .select(*snapshot.columns)
            .unionByName(unchanged_df)
        )

    def _write(self, df: DataFrame, suffix: str) -> None:
        self._written.append(stage_version(self.folder, df, suffix, self.indexed_by))
        commit_version(self._written[-1])

    @cached_property
    def _schema(self) -> StructType:
        return self.folder.spark.read.parquet(self._live_versions()[-1].path).schema

    def _live_versions(self) -> list[Folder]:
        """Return the change sets since the last snapshot, newest first, then that snapshot."""
        versions = []
        for version in list_committed_versions(self.folder):
            versions.append(version)
            if version.path.endswith(_SNAPSHOT_SUFFIX):
                break
        return versions
