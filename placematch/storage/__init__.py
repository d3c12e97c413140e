"""Storage layer for job tables and file outputs."""

from placematch.storage.folders import Folder
from placematch.storage.keyed_table import DELETED, KeyedTable
from placematch.storage.work_area import WorkArea

__all__ = ["DELETED", "Folder", "KeyedTable", "WorkArea"]
