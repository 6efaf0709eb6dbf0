"""Event-time windows over the flight stream: closed business days and hourly departures.

A day closes once the latest departure seen is ``delay_hours`` past its end:
the watermark. Append mode emits each closed window once and never revises
it; rows landing after their window was emitted are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.streaming.common import event_time


def stream_closed_days(flight_stream: DataFrame, delay_hours: int = 3) -> DataFrame:
    """Flight rows per departure day (copies counted), emitted once the day has closed."""
    rows = flight_stream.select(event_time("departure").alias("event_time"))
    return (
        rows.withWatermark("event_time", f"{int(delay_hours)} hours")
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "flights")
    )


def stream_airport_hourly_departures(flight_stream: DataFrame, delay_hours: int = 3) -> DataFrame:
    """Distinct flights per origin airport and clock hour, emitted once the hour has closed.

    Re-sent copies share their flight_id and departure, so deduplicating on
    both keeps the dedupe state bounded by the watermark.
    """
    rows = flight_stream.select("flight_id", F.col("from").alias("airport_id"), event_time("departure").alias("event_time"))
    return (
        rows.withWatermark("event_time", f"{int(delay_hours)} hours")
        .dropDuplicates(["flight_id", "event_time"])
        .groupBy("airport_id", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
        .select(
            "airport_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "departures",
        )
    )
