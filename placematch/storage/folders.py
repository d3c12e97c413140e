"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> Folder:
        """Return this folder with a normalised absolute path."""
        qualified_path = self._file_system.makeQualified(self._location)
        if self._location.toUri().getScheme() is None:
            return Folder(self.spark, qualified_path.toUri().getPath())
        return Folder(self.spark, qualified_path.toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._location)
        return sorted(child.getPath().getName() for child in children)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._file_system.createNewFile((self / name)._location)

    def create_child(self, name: str) -> OwnedFolder:
        """Create a subfolder and return it as a removable ``OwnedFolder``; raise if it exists."""
        child = OwnedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        self._file_system.mkdirs(child._location)
        return child

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by this process. The library only deletes folders of this type."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
