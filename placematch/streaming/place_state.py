"""Track the latest state and freshness of every OSM element.

Late data is always accepted, so the observation history never expires. It is partitioned by hour,
and each micro-batch reads only the partitions it overlaps to identify new observations. It then
looks up the affected elements in the state table, which is indexed by id. The streaming query
itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from placematch.operators.skew import broadcast_if_small
from placematch.session import run_in_parallel, materialize, union_all
from placematch.sources import osm_responses
from placematch.sources.landing import stream_landed
from placematch.storage import WorkArea
from placematch.storage.indexes import prefilter_by_keys
from placematch.streaming.job import StreamJob

_STATES_TABLE = "osm_element_states"
_ELEMENT_KEY = ["id", "type"]
_EPOCH_HOUR_SQL = "24 * unix_date(date(fetched_at)) + hour(fetched_at)"


def to_element_states(places: DataFrame) -> DataFrame:
    """Convert each flattened element to a state row representing a single observation."""
    attributes = struct("lat", "lon", "name", "amenity", "closed")
    return places.select(
        *_ELEMENT_KEY,
        expr("fetched_at AS first_seen"),
        expr("fetched_at AS last_seen"),
        expr("1L AS sightings"),
        struct(*osm_responses.RECENCY, attributes.alias("state")).alias("latest"),
    )


class PlaceStateTracker(StreamJob):
    """Upserts the elements of each micro-batch into a state table."""

    def __init__(self, area: WorkArea, responses_dir: str):
        super().__init__(area)
        responses = stream_landed(self.spark, responses_dir, "osm_responses")
        self._reports = to_element_states(osm_responses.flatten_responses(responses))
        self._states = area.keyed_table(_STATES_TABLE, *_ELEMENT_KEY, indexed_by="id")
        self._sightings = area.history("osm_sightings", part=_EPOCH_HOUR_SQL)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {_STATES_TABLE: self._reports.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        empty_df = self.spark.createDataFrame([], self._reports.schema)
        states = self._states.read() if self._states.exists() else empty_df
        return states.select(
            *_ELEMENT_KEY, "first_seen", "last_seen", "sightings", "latest.state.*"
        )

    def _add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Only earlier batches count as history, so replays are idempotent."""
        batch = materialize(batch)
        observations = materialize(
            batch.select(*_ELEMENT_KEY, "latest.fetched_at").distinct()
        )
        new_observations = observations.subtract(
            self._sightings.before(observations, batch_id)
        )
        count_increments = new_observations.selectExpr(
            *_ELEMENT_KEY,
            "NULL first_seen",
            "NULL last_seen",
            "1L sightings",
            "NULL latest",
        )
        partial_states = [batch.withColumn("sightings", lit(0)), count_increments]
        if self._states.exists():
            batch_keys = materialize(observations.select(*_ELEMENT_KEY).distinct())
            existing = prefilter_by_keys(self._states.read(), batch_keys, "id")
            partial_states.append(
                existing.join(broadcast_if_small(batch_keys), _ELEMENT_KEY, "left_semi")
            )
        agg_funcs = {
            "first_seen": F.min,
            "last_seen": F.max,
            "sightings": F.sum,
            "latest": F.max,
        }
        states = union_all(partial_states).groupBy(*_ELEMENT_KEY)
        states = states.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        run_in_parallel(
            self.spark,
            lambda: self._states.merge(states, batch_id),
            lambda: self._sightings.add(observations, batch_id),
        )
