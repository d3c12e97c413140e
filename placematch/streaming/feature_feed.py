"""Compute matching features for FSQ places as their pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from placematch.functions.names import match_name
from placematch.matching.features import PUBLISHED_NAMES, fsq_feature_rows
from placematch.sources import fsq_pages
from placematch.sources.landing import stream_landed
from placematch.storage import WorkArea
from placematch.streaming.job import StreamJob

_FEATURES_TABLE = "fsq_stream_features"
_QUARANTINE_TABLE = "fsq_stream_quarantine"


class FeatureFeed(StreamJob):
    """Streaming job that appends each entry's features to a table and quarantines invalid pages."""

    def __init__(self, area: WorkArea, pages_folder: str):
        super().__init__(area)
        pages = fsq_pages.parse_pages(
            stream_landed(self.spark, pages_folder, "fsq_pages")
        )
        self._rejected = fsq_pages.rejected_pages(pages)
        self._features = fsq_feature_rows(fsq_pages.extract_page_places(pages)).select(
            *["page_id", "entry_no", "fetched_at", "id", "name", "lat", "lng"],
            *PUBLISHED_NAMES.values(),
            match_name(col("name")).alias("match_name"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            _FEATURES_TABLE: self._append_to(_FEATURES_TABLE, self._features),
            _QUARANTINE_TABLE: self._append_to(_QUARANTINE_TABLE, self._rejected),
        }

    def result(self) -> DataFrame:
        return self._appended(_FEATURES_TABLE, self._features.schema)

    def quarantined(self) -> DataFrame:
        """Return the failed and unparseable pages quarantined so far."""
        return self._appended(_QUARANTINE_TABLE, self._rejected.schema)
