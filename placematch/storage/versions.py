"""Atomic Parquet writes: each is staged in a new version folder and committed by a marker file."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from placematch.storage.folders import Folder, OwnedFolder
from placematch.storage.indexes import create_indexed_writer

_DONE_MARKER = "_DONE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})(-.*)?")

# Embedding values almost never repeat, so dictionary encoding them is wasted work.
_PARQUET_OPTIONS = {"parquet.enable.dictionary#embedding.list.element": "false"}

# Unlike Snappy, Zstandard has an entropy coder, so it also compresses vectors and random ids.
DEFAULT_CODEC = "zstd"


def _list_version_names(table_folder: Folder) -> list[str]:
    return [
        name for name in table_folder.names() if _VERSION_NAME_PATTERN.fullmatch(name)
    ]


def list_committed_versions(table_folder: Folder) -> Iterator[Folder]:
    """Yield the committed versions of a table, newest first."""
    for name in reversed(_list_version_names(table_folder)):
        if (table_folder / name / _DONE_MARKER).exists():
            yield table_folder / name


def next_version(table_folder: Folder, suffix: str = "") -> Folder:
    """Return the next version folder, numbered after all committed and uncommitted versions."""
    existing_names = _list_version_names(table_folder)
    number = (
        int(_VERSION_NAME_PATTERN.fullmatch(existing_names[-1])[1]) + 1
        if existing_names
        else 1
    )
    return table_folder / f"v{number:08d}{suffix}"


def stage_version(
    table_folder: Folder,
    df: DataFrame,
    suffix: str = "",
    indexed_by: str | None = None,
    codec: str = DEFAULT_CODEC,
) -> OwnedFolder:
    """Write ``df`` to the table's next version folder, invisible to readers until committed."""
    writer = df.write if indexed_by is None else create_indexed_writer(df, indexed_by)
    version = next_version(table_folder, suffix)
    writer.mode("errorifexists").options(**_PARQUET_OPTIONS).parquet(
        version.path, compression=codec
    )
    return OwnedFolder(version.spark, version.path)


def commit_version(version: Folder) -> Folder:
    """Commit a staged version, making it visible to readers."""
    version.touch(_DONE_MARKER)
    return version
