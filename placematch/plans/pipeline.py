"""End-to-end reconciliation pipeline: raw files, raw tables, features, candidates, scores."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame

from placematch.embeddings import HashedTrigramEncoder, NameEncoder
from placematch.errors import EmptySourceError
from placematch.functions.geo import Box, threshold_to_km, register_sql_functions
from placematch.functions.scores import DEFAULT_THRESHOLD_M
from placematch.matching.areas import (
    DEFAULT_SEARCH_TERM,
    filter_map_amenities,
    search_feed,
)
from placematch.matching.candidates import find_candidates, score_candidates
from placematch.matching.features import store_features
from placematch.session import run_in_parallel
from placematch.sources import fsq_pages, osm_responses, raw_files
from placematch.sources.tables import column_names
from placematch.storage import Folder, WorkArea

log = logging.getLogger(__name__)

# Pipeline stages in execution order, mapped to their output tables.
STAGES = {
    "raw": ("fsq_raw", "osm_raw"),
    "features": ("fsq_features", "osm_features"),
    "candidates": ("candidate_pairs",),
    "scores": ("candidate_pairs_scored",),
}


@dataclass(frozen=True)
class Sources:
    """Input locations and filters for the FSQ and OSM sources.

    FSQ is read from the first available of: a bulk CSV export, a non-empty Parquet file, landed
    pages. OSM is read from a non-empty Parquet file, falling back to landed responses. If ``box``
    is set, only places inside it are loaded: OSM amenities, and FSQ places that mention
    ``search_term``. A bulk export bypasses this filter and is always loaded in full.
    """

    fsq_export: str | None = None
    fsq_file: str | None = None
    fsq_pages: str | None = None
    osm_file: str | None = None
    osm_responses: str | None = None
    box: Box | None = None
    search_term: str = DEFAULT_SEARCH_TERM

    def origin(self, table: str) -> str | None:
        """Return a fingerprint of a raw table's source settings, or None if no location is set."""
        is_fsq = table == "fsq_raw"
        fsq_locations = self.fsq_export, self.fsq_file, self.fsq_pages
        osm_locations = self.osm_file, self.osm_responses
        locations = fsq_locations if is_fsq else osm_locations
        filters = self.box and (
            *map(float, astuple(self.box)),
            is_fsq and self.search_term,
        )
        return repr((locations, filters)) if any(locations) else None


def reconcile(
    area: WorkArea,
    sources: Sources,
    encoder: NameEncoder | None = None,
    threshold_m: float = DEFAULT_THRESHOLD_M,
    redo_from: str = "candidates",
    stop_after: str = "scores",
) -> dict[str, int]:
    """Run or resume the reconciliation, and return the row count of each stored table.

    Completed tables from stages before ``redo_from`` are reused. Downstream tables are dropped
    before any work starts, so an interrupted run never leaves stale tables alongside new ones.
    A raw table is also reloaded if its input paths or filters in ``sources`` have changed.
    """
    threshold_to_km(threshold_m)
    if not {redo_from, stop_after} <= set(STAGES):
        raise ValueError(f"the stages are {', '.join(STAGES)}")
    spark, stages = area.spark, list(STAGES)
    origins = {table: sources.origin(table) for table in STAGES["raw"]}
    changed = {
        name
        for name, origin in origins.items()
        if origin and area.has_other_origin(name, origin)
    }
    for table in changed:
        log.warning("the sources of %s have changed, so it is loaded again", table)
        area.drop_table(table)
    incomplete = [
        stage for stage in stages if not all(map(area.has_table, STAGES[stage]))
    ]
    first_stale = min(
        [stages.index(redo_from), *(stages.index(stage) + 1 for stage in incomplete)]
    )
    for stage in reversed(stages[first_stale:]):
        for table in STAGES[stage]:
            area.drop_table(table)
    register_sql_functions(spark)

    def build_raw(table: str) -> None:
        _load_source(
            area, table, sources, refetch=redo_from == "raw" or table in changed
        )
        if origins[table]:
            area.record_origin(table, origins[table])

    def build_features(source: str) -> None:
        store_features(
            area, source, area.table(f"{source}_raw"), encoder or HashedTrigramEncoder()
        )

    def build_candidates() -> None:
        candidates = find_candidates(*map(area.table, STAGES["features"]), threshold_m)
        area.replace_table("candidate_pairs", candidates)

    def build_scores() -> None:
        inputs = map(area.table, [*STAGES["candidates"], *STAGES["features"]])
        area.replace_table(
            "candidate_pairs_scored", score_candidates(*inputs, threshold_m)
        )

    builders = {
        "fsq_raw": partial(build_raw, "fsq_raw"),
        "osm_raw": partial(build_raw, "osm_raw"),
        "fsq_features": partial(build_features, "fsq"),
        "osm_features": partial(build_features, "osm"),
        "candidate_pairs": build_candidates,
        "candidate_pairs_scored": build_scores,
    }
    for stage in stages[: stages.index(stop_after) + 1]:
        run_in_parallel(
            spark,
            *[builders[name] for name in STAGES[stage] if not area.has_table(name)],
        )
    counts = area.row_counts()
    log.info("reconciled at %s metres: %s", threshold_m, counts)
    return counts


def _load_source(area: WorkArea, table: str, sources: Sources, refetch: bool) -> None:
    """Load a raw table directly from an input file, or via a raw file staged in the work area."""
    spark, is_fsq = area.spark, table == "fsq_raw"
    export_path = sources.fsq_export if is_fsq else None
    has_export = export_path is not None and Folder(spark, export_path).exists()
    file_path = sources.fsq_file if is_fsq else sources.osm_file
    has_file = (
        file_path is not None
        and raw_files.inspect_raw_file(spark, file_path)[0] == "present"
    )
    if has_file and not has_export and sources.box is None:
        raw_files.load_raw_table(area, table, file_path)
        return

    def rebuild_raw_file() -> None:
        if has_export:
            raw_files.ingest_fsq_export(area, export_path)
        else:
            places = (
                spark.read.parquet(file_path)
                if has_file
                else _fetched(area, table, sources)
            )
            raw_files.save_places(area, table, _filter_places(places, table, sources))

    if refetch:
        rebuild_raw_file()
    else:
        raw_files.ensure_raw_file(spark, area.path(table), rebuild_raw_file)
    raw_files.load_raw_table(area, table, area.path(table))


def _fetched(area: WorkArea, table: str, sources: Sources) -> DataFrame:
    """Ingest the landed pages or responses and return the latest record for each place."""
    if table == "fsq_raw" and sources.fsq_pages:
        places = fsq_pages.get_latest_places(
            raw_files.ingest_fsq_pages(area, sources.fsq_pages)
        )
    elif table == "osm_raw" and sources.osm_responses:
        entries = raw_files.ingest_osm_responses(area, sources.osm_responses)
        places = osm_responses.latest_places(entries)
    else:
        raise EmptySourceError(f"none of the sources has places for {table}")
    return places.select(*column_names(table))


def _filter_places(places: DataFrame, table: str, sources: Sources) -> DataFrame:
    if sources.box is None:
        return places
    if table == "fsq_raw":
        return search_feed(places, sources.box, sources.search_term)
    return filter_map_amenities(places, sources.box)
