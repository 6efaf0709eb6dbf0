"""The star schema of one window computed in memory, as lazy DataFrames.

Reports and analytics run over this without writing anything. The on-disk
warehouse builds the same tables with the same builders and merges them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import as_date, dim_date
from flightmart.operators import dimensions as dims
from flightmart.operators import facts
from flightmart.session import checkpoint_root
from flightmart.sources.scan import Sources


@dataclass(frozen=True)
class Star:
    """Dimensions and facts of one load; ``start``..``end`` are departure dates."""

    dim_date: DataFrame
    dim_airport: DataFrame
    dim_airline: DataFrame
    dim_airplane: DataFrame
    dim_route: DataFrame
    fact_flight: DataFrame
    fact_booking_by_flight: DataFrame
    fact_daily_airport_traffic: DataFrame
    fact_weather: DataFrame
    start: dt.date
    end: dt.date
    horizon: dt.date


def departure_span(flight: DataFrame) -> tuple[dt.date, dt.date, dt.date]:
    """Earliest and latest departure date and latest arrival date of the source flights."""
    row = flight.agg(
        F.min(F.to_date("departure")).alias("lo"),
        F.max(F.to_date("departure")).alias("hi"),
        F.max(F.to_date("arrival")).alias("arr"),
    ).first()
    if row["lo"] is None:
        raise ValueError("the flight source is empty")
    return row["lo"], row["hi"], max(row["hi"], row["arr"])


def build_star(sources: Sources, start: dt.date | str | None = None, end: dt.date | str | None = None) -> Star:
    """Build all dimensions and facts of ``[start, end]`` as one load on an empty warehouse.

    Without a window, the load spans the earliest to the latest departure
    date of the sources: the full load the reports are defined on.
    """
    spark = sources.flight.sparkSession
    if start is None or end is None:
        lo, hi, horizon = departure_span(sources.flight)
        start, end = as_date(start) if start else lo, as_date(end) if end else hi
        if (start, end) != (lo, hi):
            horizon = facts.arrival_horizon(sources.flight, start, end)
    else:
        start, end = as_date(start), as_date(end)
        horizon = facts.arrival_horizon(sources.flight, start, end)
    checkpoint_root(spark)
    calendar = dim_date(spark, start, horizon)
    # Dimensions are small reference tables; materialising them once keeps their
    # key numbering from being recomputed inside every fact plan.
    airport = dims.with_keys("dim_airport", dims.dim_airport(sources.airport, sources.airport_geo)).checkpoint()
    airline = dims.with_keys("dim_airline", dims.dim_airline(sources.airline, airport)).checkpoint()
    airplane = dims.with_keys(
        "dim_airplane", dims.dim_airplane(sources.airplane, sources.airplane_type, sources.airline)
    ).checkpoint()
    route = dims.with_keys("dim_route", dims.dim_route(sources.flight, airport, end)).checkpoint()
    flight = facts.fact_flight(sources.flight, airline, airplane, route, calendar, start, end)
    booking = facts.fact_booking_by_flight(sources.booking, flight)
    traffic = facts.fact_daily_airport_traffic(flight, booking, start, horizon)
    weather = facts.fact_weather(sources.weatherdata, start, end)
    return Star(calendar, airport, airline, airplane, route, flight, booking, traffic, weather, start, end, horizon)
