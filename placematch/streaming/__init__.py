"""Structured Streaming jobs that read from landing folders."""

from placematch.streaming.arrivals import ArrivalMatcher
from placematch.streaming.feature_feed import FeatureFeed
from placematch.streaming.job import StreamJob
from placematch.streaming.lookup_monitor import LookupMonitor
from placematch.streaming.place_state import PlaceStateTracker
from placematch.streaming.run_pairs import RunPairer

__all__ = [
    "ArrivalMatcher",
    "FeatureFeed",
    "LookupMonitor",
    "PlaceStateTracker",
    "RunPairer",
    "StreamJob",
]
