"""Ingest and validate a work area's raw Parquet files, and load them into tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from placematch.errors import BadInputError, EmptySourceError
from placematch.session import run_in_parallel, materialize
from placematch.sources import fsq_export, fsq_pages, osm_responses
from placematch.sources.landing import read_landed
from placematch.sources.tables import check_schema
from placematch.storage import Folder, WorkArea

log = logging.getLogger(__name__)

# Spark error messages that indicate a corrupt or non-Parquet file. Any other failure, such as a
# lost executor or a refused connection, says nothing about the file and is re-raised.
_CORRUPTION_MARKERS = (
    "CANNOT_READ_FILE_FOOTER",
    "is not a Parquet file",
    "ParquetDecodingException",
    "can not read class org.apache.parquet",
    "ChecksumException",
)


def save_places(
    area: WorkArea, name: str, places: DataFrame, keep_empty: bool = True
) -> DataFrame:
    """Overwrite the file output ``name``, log its row count and return the stored data.

    If ``keep_empty`` is false, an empty result is not written and existing output is preserved.
    """
    if not keep_empty and places.isEmpty():
        log.warning("no places for %s; nothing written", name)
        return places
    stored_df = area.write_parquet(name, places)
    log.info("saved %d rows to %s", stored_df.count(), area.path(name))
    return stored_df


def _quarantine(area: WorkArea, name: str, rejected_df: DataFrame) -> None:
    stored_df = area.write_parquet(name, rejected_df)
    for problem, status, count in (
        stored_df.groupBy("problem", "http_status").count().collect()
    ):
        log.info("%s: %d %s with status %s", name, count, problem, status)


def ingest_fsq_pages(area: WorkArea, landing_folder: str) -> DataFrame:
    """Flatten landed FSQ pages into the file ``fsq_entries`` and quarantine invalid pages."""
    pages = materialize(
        fsq_pages.parse_pages(read_landed(area.spark, landing_folder, "fsq_pages"))
    )
    places, _ = run_in_parallel(
        area.spark,
        lambda: save_places(
            area, "fsq_entries", fsq_pages.extract_page_places(pages), keep_empty=False
        ),
        lambda: _quarantine(area, "fsq_quarantine", fsq_pages.rejected_pages(pages)),
    )
    return places


def ingest_osm_responses(area: WorkArea, landing_folder: str) -> DataFrame:
    """Flatten landed OSM responses into the file ``osm_entries`` and quarantine invalid records."""
    landed_df = read_landed(area.spark, landing_folder, "osm_responses")
    responses = materialize(osm_responses.parse_responses(landed_df))
    places, _ = run_in_parallel(
        area.spark,
        lambda: save_places(
            area, "osm_entries", osm_responses.extract_response_places(responses)
        ),
        lambda: _quarantine(
            area, "osm_quarantine", osm_responses.rejected_entries(responses)
        ),
    )
    return places


def ingest_fsq_export(area: WorkArea, csv_path: str) -> DataFrame:
    """Convert a bulk FSQ CSV export to the raw file ``fsq_raw``."""
    export_df = fsq_export.read_export(area.spark, csv_path)
    return save_places(area, "fsq_raw", fsq_export.parse_export_places(export_df))


def inspect_raw_file(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a file's state and row count, reading only the Parquet footers.

    The state is 'present', 'missing', 'empty' or 'unreadable'.
    """
    if not Folder(spark, path).exists():
        return "missing", 0
    try:
        row_count = spark.read.parquet(path).count()
    except (PySparkException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return "empty", 0
        if _is_corruption_error(error):
            return "unreadable", 0
        raise
    return ("present" if row_count else "empty"), row_count


def _is_corruption_error(error: Exception) -> bool:
    return any(marker in str(error) for marker in _CORRUPTION_MARKERS)


@dataclass(frozen=True)
class RawFileReport:
    """A raw file's initial state, action ('kept', 'refetched' or 'failed') and final row count."""

    state: str
    action: str
    row_count: int


def ensure_raw_file(
    spark: SparkSession, path: str, rebuild: Callable[[], object]
) -> RawFileReport:
    """Reuse a raw file if it has rows; otherwise call ``rebuild`` once to recreate it."""
    state, row_count = inspect_raw_file(spark, path)
    if row_count:
        log.info("%s holds %d rows and is reused", path, row_count)
        return RawFileReport(state, "kept", row_count)
    log.info("%s is %s and is rebuilt", path, state)
    rebuild()
    _, row_count = inspect_raw_file(spark, path)
    return RawFileReport(state, "refetched" if row_count else "failed", row_count)


def load_raw_table(
    area: WorkArea,
    table: str,
    path: str,
    replace: bool = False,
    allow_empty: bool = False,
) -> str:
    """Load a Parquet file into 'fsq_raw' or 'osm_raw'; return 'created', 'kept' or 'replaced'.

    An existing table is kept unless ``replace`` is set. Raises if the file is missing, is corrupt,
    fails schema validation, or is empty and ``allow_empty`` is not set.
    """
    existed = area.has_table(table)
    if existed and not replace:
        return "kept"
    state, _ = inspect_raw_file(area.spark, path)
    if state == "unreadable":
        raise BadInputError(f"{path} is not readable Parquet")
    if state == "missing" or (state == "empty" and not allow_empty):
        raise EmptySourceError(f"there are no places for {table} in {path}")
    area.replace_table(table, check_schema(area.spark.read.parquet(path), table))
    return "replaced" if existed else "created"
