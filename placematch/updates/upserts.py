"""Source tables maintained by upserts that keep the latest record for each place.

Each row stores its provenance, and closed OSM places are retained as tombstones. The result is
therefore unaffected by batch order, late-arriving pages and replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, percentile_approx, struct

from placematch.functions.geo import nan_to_null
from placematch.operators.skew import broadcast_if_small
from placematch.session import run_in_parallel, materialize
from placematch.sources import fsq_pages, osm_responses
from placematch.sources.tables import column_names
from placematch.storage import KeyedTable, WorkArea


def split_into_arrival_batches(landed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split landed rows into similarly sized batches by the first column, an arrival sequence id."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    arrival_id = col(landed.columns[0])
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    boundaries = (
        landed.agg(percentile_approx(arrival_id, quantiles)).first()[0]
        or [0] * num_batches
    )[:-1]
    lower_filters = [lit(True), *(arrival_id > boundary for boundary in boundaries)]
    upper_filters = [*(arrival_id <= boundary for boundary in boundaries), lit(True)]
    return [
        landed.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _snapshot_rows(
    raw: DataFrame, lon_col: str, recency_cols: Sequence[str]
) -> DataFrame:
    recency_fields = zip(recency_cols, ("timestamp_ntz", "bigint", "int"))
    columns = {name: nan_to_null(name) for name in ("lat", lon_col)}
    columns |= {name: lit(None).cast(dtype) for name, dtype in recency_fields}
    return raw.distinct().withColumns(columns)


def _filter_newer_than_stored(
    latest: DataFrame, table: KeyedTable, recency_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Keep rows that are new or newer than the stored ones. Small batches avoid a table shuffle."""
    latest = materialize(latest)
    existing = table.read().join(
        broadcast_if_small(latest.select(*table.key)), table.key, "left_semi"
    )
    stored = existing.select(
        *table.key, struct(*recency_cols).alias("_stored"), *extra_cols
    )
    is_newer = isnull("_stored.fetched_at") | (struct(*recency_cols) > col("_stored"))
    return latest.join(stored, table.key, "left").filter(is_newer)


class FeedTable:
    """Current places from the commercial FSQ feed."""

    def __init__(self, area: WorkArea):
        self.table = area.keyed_table("fsq_places", "id")
        self.quarantine = area.keyed_table(
            "fsq_places_without_id", "page_id", "entry_no"
        )

    def start(self, fsq_raw: DataFrame) -> None:
        """Initialise the table from the snapshot if it does not exist."""
        snapshot = _snapshot_rows(fsq_raw, "lng", fsq_pages.RECENCY_COLUMNS)
        self.table.create_if_absent(lambda: snapshot.withColumn("outcome", lit("kept")))

    def apply(self, landed_pages: DataFrame) -> None:
        """Atomically upsert a batch of pages. Entries without an id are quarantined."""
        places = materialize(fsq_pages.flatten_pages(landed_pages))
        latest = fsq_pages.get_latest_places(places)
        changes = _filter_newer_than_stored(
            latest, self.table, fsq_pages.RECENCY_COLUMNS, "outcome"
        )
        outcome = expr("if(outcome IN ('kept', 'replaced'), 'replaced', 'inserted')")
        run_in_parallel(
            places.sparkSession,
            lambda: self.table.merge(changes.withColumn("outcome", outcome)),
            lambda: self.quarantine.merge(places.filter("id IS NULL")),
        )

    def read(self) -> DataFrame:
        """Return the raw columns, ``fetched_at`` and the ``outcome`` relative to the snapshot."""
        return self.table.read().select(
            *column_names("fsq_raw"), "fetched_at", "outcome"
        )


class MapTable:
    """Current open places from OpenStreetMap."""

    def __init__(self, area: WorkArea):
        self.table = area.keyed_table("osm_places", "type", "id")

    def start(self, osm_raw: DataFrame) -> None:
        """Initialise the table from the snapshot if it does not exist."""
        snapshot = _snapshot_rows(osm_raw, "lon", osm_responses.RECENCY)
        self.table.create_if_absent(lambda: snapshot.withColumn("closed", lit(False)))

    def apply(self, landed_responses: DataFrame) -> None:
        """Atomically insert, update and soft-delete places from a batch of responses."""
        latest = osm_responses.latest_places(
            osm_responses.flatten_responses(landed_responses)
        )
        self.table.merge(
            _filter_newer_than_stored(latest, self.table, osm_responses.RECENCY)
        )

    def read(self) -> DataFrame:
        """Return the raw columns and ``fetched_at`` for open places."""
        return (
            self.table.read()
            .filter("NOT closed")
            .select(*column_names("osm_raw"), "fetched_at")
        )
