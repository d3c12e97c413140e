"""Manage the database and root folder that hold all of a job's output."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from placematch.session import run_in_parallel, get_scratch_dir
from placematch.storage.folders import Folder, OwnedFolder
from placematch.storage.history import AppendOnlyTable
from placematch.storage.keyed_table import KeyedTable
from placematch.storage.versions import (
    DEFAULT_CODEC,
    stage_version,
    list_committed_versions,
    next_version,
    commit_version,
)

log = logging.getLogger(__name__)

_GENERATION_NAME_PATTERN = re.compile(r"generation-(\d{4})")
_DROPPED_SUFFIX = "-dropped"
_RETAINED_VERSIONS = 2
_VALID_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class WorkArea:
    """Named tables and file outputs under one root folder, written by one job at a time.

    Tables are external Parquet tables in the area's own database. Replacing one writes a new
    version folder and then points the catalog at it, so readers never see a partial write. The
    folders are the source of truth: an area reopened in a new session rediscovers its tables,
    with or without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self.root = Folder(spark, root).absolute()
        self.database = f"placematch_{_digest(self.root.path)}"
        self._opened: dict[str, DataFrame] = {}
        self._written: dict[str, list[OwnedFolder]] = {}
        generations = self._generations()
        self._folder = (
            self.root / generations[-1] if generations else self._start_generation()
        )
        location = _sql_string_literal((self.root / "database").path)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")

    @classmethod
    def fresh(cls, spark: SparkSession) -> WorkArea:
        """Create an empty work area in the session's shared scratch directory."""
        return cls(spark, f"{get_scratch_dir(spark)}/area-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        """Return the path of the file output ``name``."""
        return (self._folder / "files" / _validate_name(name)).path

    def write_parquet(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the file output ``name`` and return a DataFrame that reads it back."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def keyed_table(
        self, name: str, *key_cols: str, indexed_by: str | None = None
    ) -> KeyedTable:
        """Return the keyed table ``name``, which merges changes on ``key_cols``."""
        return KeyedTable(
            self._folder / "keyed" / _validate_name(name),
            key_cols,
            indexed_by=indexed_by,
        )

    def history(self, name: str, part: str) -> AppendOnlyTable:
        """Return the stream history table ``name``, partitioned by the expression ``part``."""
        return AppendOnlyTable(self._folder / "histories" / _validate_name(name), part)

    def table_names(self) -> list[str]:
        return [
            name for name in (self._folder / "tables").names() if self.has_table(name)
        ]

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table."""
        names = self.table_names()
        return dict(
            zip(
                names,
                run_in_parallel(self.spark, *[self.table(n).count for n in names]),
            )
        )

    def has_table(self, name: str) -> bool:
        return self._current_version(name) is not None

    def table(self, name: str) -> DataFrame:
        """Return the latest committed version of a table."""
        version = self._current_version(name)
        if version is None:
            raise FileNotFoundError(f"work area {self.root.path} has no table {name}")
        if version.path not in self._opened:
            self._register(name, version, self.spark.read.parquet(version.path).schema)
        return self._opened[version.path]

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        indexed_by: str | None = None,
        codec: str = DEFAULT_CODEC,
    ) -> DataFrame:
        """Atomically replace the table ``name`` with ``df`` and return the stored table.

        ``check`` validates the staged data before the commit. If it raises, or the write fails,
        the previous version stays current. That version is also retained after a commit, for
        readers that still have it open; older ones are deleted if this instance wrote them.
        ``indexed_by`` optimises the file layout for point lookups on that column.
        ``codec`` sets the Parquet compression codec.
        """
        version = stage_version(
            self._table_folder(name), df, indexed_by=indexed_by, codec=codec
        )
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(version.path))
        stored_df = self._register(name, commit_version(version), df.schema)
        written_versions = self._written.setdefault(name, [])
        written_versions.append(version)
        while len(written_versions) > _RETAINED_VERSIONS:
            written_versions.pop(0).remove()
        return stored_df

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Atomically append ``df`` to the feed ``name`` and return the stored batch.

        Streaming callers pass ``batch_id`` so that a batch replayed after a restart is skipped.
        """
        label = "" if batch_id is None else f"-batch{batch_id}"
        version = next(list_committed_versions(self._feed_folder(name)), None)
        if not (label and version and version.path.endswith(label)):
            version = commit_version(stage_version(self._feed_folder(name), df, label))
        return self.spark.read.schema(df.schema).parquet(version.path)

    def has_feed(self, name: str) -> bool:
        return any(list_committed_versions(self._feed_folder(name)))

    def feed(self, name: str) -> DataFrame:
        """Return all rows of a feed with their ``batch_no``; later batches have higher numbers."""
        batch_paths = [
            batch.path for batch in list_committed_versions(self._feed_folder(name))
        ]
        if not batch_paths:
            raise FileNotFoundError(f"work area {self.root.path} has no feed {name}")
        batch_no = regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]+$", 1).cast(
            "int"
        )
        return self.spark.read.parquet(*batch_paths).withColumn("batch_no", batch_no)

    def record_origin(self, name: str, origin: str) -> None:
        """Record a hash of the source that the table ``name`` was built from."""
        commit_version(
            next_version(
                self._folder / "origins" / _validate_name(name), f"-{_digest(origin)}"
            )
        )

    def has_other_origin(self, name: str, origin: str) -> bool:
        """Return whether the table's last recorded source, if any, differs from ``origin``."""
        latest = next(
            list_committed_versions(self._folder / "origins" / _validate_name(name)),
            None,
        )
        return latest is not None and not latest.path.endswith(_digest(origin))

    def drop_table(self, name: str) -> None:
        """Soft-delete a table if it exists. Its files remain, but no session reads them again."""
        if self.has_table(name):
            commit_version(next_version(self._table_folder(name), _DROPPED_SUFFIX))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")

    def purge(self) -> list[str]:
        """Drop all tables and file outputs, and return the names of the dropped tables.

        The area switches to a new, empty generation folder. The old one is deleted if this
        process created it. One left by an earlier run is never read again and is listed by
        ``retired_folders``.
        """
        tables = self.spark.catalog.listTables(self.database)
        catalog_names = {table.name for table in tables if not table.isTemporary}
        dropped_names = sorted(catalog_names | set(self.table_names()))
        for name in catalog_names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")
        old_folder, self._folder = self._folder, self._start_generation()
        if isinstance(old_folder, OwnedFolder):
            old_folder.remove()
        else:
            log.warning("%s is no longer in use and can be deleted", old_folder.path)
        log.info("purged %s, dropping tables %s", self.root.path, dropped_names)
        return dropped_names

    def retired_folders(self) -> list[str]:
        """Return the folders left by purges, to be deleted manually or by a retention policy."""
        return [(self.root / name).path for name in self._generations()[:-1]]

    def _generations(self) -> list[str]:
        return [
            name
            for name in self.root.names()
            if _GENERATION_NAME_PATTERN.fullmatch(name)
        ]

    def _start_generation(self) -> OwnedFolder:
        numbers = [
            int(_GENERATION_NAME_PATTERN.fullmatch(name)[1])
            for name in self._generations()
        ]
        return self.root.create_child(f"generation-{max(numbers, default=0) + 1:04d}")

    def _table_folder(self, name: str) -> Folder:
        return self._folder / "tables" / _validate_name(name)

    def _feed_folder(self, name: str) -> Folder:
        return self._folder / "feeds" / _validate_name(name)

    def _current_version(self, name: str) -> Folder | None:
        latest = next(list_committed_versions(self._table_folder(name)), None)
        return (
            None if latest is None or latest.path.endswith(_DROPPED_SUFFIX) else latest
        )

    def _register(self, name: str, version: Folder, schema: StructType) -> DataFrame:
        table = f"{self.database}.{name}"
        catalog = self.spark.catalog
        dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
        if catalog.tableExists(table) and self.spark.table(table).dtypes == dtypes:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_sql_string_literal(version.path)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            catalog.createTable(
                table, path=version.path, source="parquet", schema=schema
            )
        self._opened[version.path] = self.spark.table(table)
        return self._opened[version.path]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
