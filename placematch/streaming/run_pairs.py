"""Pair FSQ and OSM places within each fetch run, from two streams that arrive in any order.

A pair must be emitted no matter how late its second side arrives, so a stream-stream join could
never evict state. Entries are persisted in a history table instead, bucketed by run id into a fixed
number of partitions. Each micro-batch reads only the partitions of its own runs, and the streaming
query itself is stateless.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from placematch.functions.geo import threshold_to_km
from placematch.functions.scores import DEFAULT_THRESHOLD_M, SCORE_FEATURES
from placematch.matching.pairs import with_scores
from placematch.matching.places import (
    FSQ_ID,
    OSM_ID,
    feature,
    normalise_fsq,
    normalise_osm,
)
from placematch.operators.skew import broadcast_if_small
from placematch.operators.spatial_join import RadiusJoin, prefixed
from placematch.session import run_in_parallel, materialize, create_literal_df
from placematch.sources.fsq_pages import flatten_pages
from placematch.sources.landing import stream_landed
from placematch.sources.osm_responses import flatten_responses
from placematch.storage import WorkArea
from placematch.streaming.job import StreamJob

# One partition per run would write a small file for every run in every batch.
_HISTORY_PARTITIONS = 64

_PAIRS_TABLE = "run_pairs"
_PAIR_SCHEMA = """
    run_id bigint, page_id bigint, fsq_entry_no int, response_id bigint, osm_entry_no int,
    fsq_id string, osm_type string, osm_id bigint, distance_km double, score double
"""
_SHARED_COLUMNS = ["run_id", "entry_no", "fetched_at", "lat", "lon", *SCORE_FEATURES]
_SOURCE_COLUMNS = {"fsq": ["page_id", *FSQ_ID], "osm": ["response_id", *OSM_ID]}


def run_entries(fsq_entries: DataFrame, osm_entries: DataFrame) -> DataFrame:
    """Union both sources' flattened entries that are eligible for pairing, with score features."""
    passthrough_cols = "run_id", "entry_no", "fetched_at"
    normalised = {
        "fsq": normalise_fsq(
            fsq_entries.filter("id IS NOT NULL"), "page_id", *passthrough_cols
        ),
        "osm": normalise_osm(osm_entries, "response_id", *passthrough_cols),
    }
    fsq, osm = (
        df.select("source", *_SOURCE_COLUMNS[source], *map(feature, _SHARED_COLUMNS))
        for source, df in normalised.items()
    )
    return fsq.unionByName(osm, allowMissingColumns=True).dropna(
        subset=["run_id", "lat"]
    )


def score_new_pairs(
    incoming: DataFrame, existing: DataFrame, threshold_m: float
) -> DataFrame:
    """Score same-run pairs of stored ``run_entries`` that have at least one side in ``incoming``."""

    def select_source(entries: DataFrame, source: str) -> DataFrame:
        source_df = entries.filter(col("source") == source).select(
            *_SOURCE_COLUMNS[source], *_SHARED_COLUMNS
        )
        return prefixed(source_df, source, "run_id", *_SOURCE_COLUMNS[source])

    join = RadiusJoin(threshold_to_km(threshold_m), *_SOURCE_COLUMNS, ("run_id",))
    combined = incoming.union(existing)
    hot_cells = join.crowded_cells(
        select_source(combined, "fsq"), select_source(combined, "osm")
    )
    incoming_fsq_pairs = join.pairs(
        select_source(incoming, "fsq"), select_source(combined, "osm"), hot_cells
    )
    existing_fsq_pairs = join.pairs(
        select_source(existing, "fsq"), select_source(incoming, "osm"), hot_cells
    )
    return with_scores(
        incoming_fsq_pairs.unionByName(existing_fsq_pairs), join.radius_km
    )


class RunPairer(StreamJob):
    """Appends the nearby pairs of each fetch run to a table once both sides have arrived.

    If ``forget_after`` is set, entries whose fetch times differ by more than that are not paired.
    """

    def __init__(
        self,
        area: WorkArea,
        pages_dir: str,
        responses_dir: str,
        threshold_m: float = DEFAULT_THRESHOLD_M,
        forget_after: timedelta | None = None,
    ):
        super().__init__(area)
        self._threshold_m = threshold_m
        self._forget_after = forget_after
        self._history = area.history(
            "run_entries", part=f"pmod(run_id, {_HISTORY_PARTITIONS})"
        )
        self._entries = run_entries(
            flatten_pages(stream_landed(self.spark, pages_dir, "fsq_pages")),
            flatten_responses(
                stream_landed(self.spark, responses_dir, "osm_responses")
            ),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {_PAIRS_TABLE: self._entries.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return (
            self.area.feed(_PAIRS_TABLE).drop("batch_no")
            if self.area.has_feed(_PAIRS_TABLE)
            else self._none
        )

    @property
    def _none(self) -> DataFrame:
        return create_literal_df(self.spark, [], _PAIR_SCHEMA)

    def _add_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        run_ids = broadcast_if_small(batch.select("run_id").distinct())
        existing = self._history.before(batch, batch_id).join(
            run_ids, "run_id", "left_semi"
        )
        existing = materialize(existing.select(*batch.columns))
        pairs = score_new_pairs(batch, existing, self._threshold_m)
        if self._forget_after is not None:
            time_diff = F.abs(col("fsq_fetched_at") - col("osm_fetched_at"))
            pairs = pairs.filter(time_diff <= self._forget_after)
        run_in_parallel(
            self.spark,
            lambda: self.area.append_batch(
                _PAIRS_TABLE, pairs.select(self._none.columns), batch_id
            ),
            lambda: self._history.add(batch, batch_id),
        )
