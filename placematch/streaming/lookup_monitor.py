"""Hourly hit-rate metrics for place lookups against the matched data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from placematch.matching.pairs import NearbyPlaces
from placematch.matching.places import Snapshots
from placematch.matching.serving import (
    LOOKUP_INDEX,
    best_pair_by_id,
    find_pairs,
    store_index,
)
from placematch.session import materialize, create_literal_df
from placematch.sources.landing import stream_landed
from placematch.storage import WorkArea
from placematch.streaming.job import StreamJob

_HOURLY_TOTALS_TABLE = "lookup_hours"
_TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, lookups bigint, hits bigint, confidence_sum double"
)


def hourly_totals(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate lookups, hits and total confidence by hour. The totals are additive across batches.

    Requests are pre-aggregated by hour and id, so a hot id adds only one row per hour to the join.
    """
    # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
    hour_sql = "timestampadd(HOUR, hour(requested_at), cast(date(requested_at) AS timestamp_ntz))"
    request_counts = materialize(
        requests.groupBy(expr(hour_sql).alias("hour_start"), "poi_id").count()
    )
    joined = request_counts.join(
        find_pairs(request_counts, index).select("poi_id", "score"), "poi_id", "left"
    )
    return joined.groupBy("hour_start").agg(
        F.sum("count").alias("lookups"),
        expr("sum(nvl2(score, count, 0)) AS hits"),
        expr("sum(score * count) AS confidence_sum"),
    )


class LookupMonitor(StreamJob):
    """Accumulates each micro-batch of lookups into an hourly totals table.

    Late lookups count toward their event-time hour. The lookup index is built from the snapshots
    and persisted on the first run.
    """

    def __init__(self, area: WorkArea, requests_dir: str, snapshots: Snapshots):
        super().__init__(area)
        self._requests = stream_landed(self.spark, requests_dir, "lookup_requests")
        self._snapshots = snapshots
        self._hours = area.keyed_table(_HOURLY_TOTALS_TABLE, "hour_start")

    def writers(self) -> dict[str, DataStreamWriter]:
        if not self.area.has_table(LOOKUP_INDEX):
            pairs = NearbyPlaces(self._snapshots).contenders()
            store_index(self.area, best_pair_by_id(pairs))
        index = self.area.table(LOOKUP_INDEX)

        def upsert_batch(requests: DataFrame, batch_id: int) -> None:
            batch_totals = hourly_totals(requests, index)
            sum_exprs = [F.sum(name).alias(name) for name in batch_totals.columns[1:]]
            updated = (
                batch_totals.withColumn("is_new", lit(True))
                .unionByName(self._totals(), allowMissingColumns=True)
                .groupBy("hour_start")
                .agg(*sum_exprs, F.max("is_new").alias("is_new"))
            )
            self._hours.merge(updated.filter("is_new").drop("is_new"), batch_id)

        return {
            _HOURLY_TOTALS_TABLE: self._requests.writeStream.foreachBatch(upsert_batch)
        }

    def result(self) -> DataFrame:
        return self._totals().selectExpr(
            *["hour_start", "lookups", "hits"],
            "hits / lookups AS hit_rate",
            "try_divide(confidence_sum, hits) AS mean_confidence",
        )

    def _totals(self) -> DataFrame:
        if not self._hours.exists():
            return create_literal_df(self.spark, [], _TOTALS_SCHEMA)
        return self._hours.read()
