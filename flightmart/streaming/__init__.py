"""Structured Streaming variants of the loads: closed days, hourly departures, landing and refresh."""

from flightmart.streaming.common import drain, drain_batches, event_time, read_stream
from flightmart.streaming.windows import stream_airport_hourly_departures, stream_closed_days

__all__ = [
    "drain",
    "drain_batches",
    "event_time",
    "read_stream",
    "stream_airport_hourly_departures",
    "stream_closed_days",
]
