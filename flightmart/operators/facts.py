"""Fact builders: flights, per-flight booking measures, daily airport traffic, weather.

All are pure functions of DataFrames for one window of departure dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import as_date, date_key, date_key_of
from flightmart.functions.numeric import half_up_ratio
from flightmart.operators.merge import first_per_key
from flightmart.sources.scan import date_in_window, window_scan

FLIGHT_COLUMNS = [
    "flight_id",
    "flightno",
    "departure_date_key",
    "arrival_date_key",
    "airline_key",
    "airline_id",
    "airplane_key",
    "airplane_id",
    "route_key",
    "from_airport_id",
    "to_airport_id",
    "departure_datetime",
    "arrival_datetime",
    "duration_minutes",
    "capacity",
    "flight_count",
]

MEASURES = ["booking_count", "booked_seat_count", "total_revenue", "average_price", "min_price", "max_price"]

BOOKING_COLUMNS = ["flight_id", "departure_date_key", "airline_key", "airline_id", "route_key", *MEASURES]

TRAFFIC_MEASURES = [
    "departure_flights",
    "arrival_flights",
    "departure_bookings",
    "arrival_bookings",
    "departure_revenue",
    "arrival_revenue",
]

TRAFFIC_COLUMNS = ["date_key", "airport_id", *TRAFFIC_MEASURES]

WEATHER_COLUMNS = [
    "date_key",
    "weather_time",
    "station",
    "temperature",
    "humidity",
    "airpressure",
    "wind",
    "weather",
    "winddirection",
]


def arrival_horizon_df(flight: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row: the later of ``end`` and the latest arrival date of flights departing in the window.

    Every source row counts, including flights the fact later drops.
    """
    end = as_date(end)
    rows = flight.where(date_in_window(F.col("departure"), start, end))
    return rows.agg(F.greatest(F.lit(end), F.max(F.to_date("arrival"))).alias("horizon_date"))


def arrival_horizon(flight: DataFrame, start: dt.date | str, end: dt.date | str) -> dt.date:
    return arrival_horizon_df(flight, start, end).first()["horizon_date"]


def fact_flight(
    flight: DataFrame,
    airlines: DataFrame,
    airplanes: DataFrame,
    routes: DataFrame,
    calendar: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str,
) -> DataFrame:
    """One row per flight departing in the window whose airline, airplane and route are known.

    Re-sent copies collapse to one row. A flight whose arrival date is not in
    ``calendar`` (the stored date dimension) is dropped, as is one with any
    failed lookup. ``duration_minutes`` truncates toward zero and is negative
    when the arrival precedes the departure; ``capacity`` is the airplane's.
    """
    window = first_per_key(window_scan(flight, "departure", start, end), ["flight_id"])
    air = airlines.select("airline_id", "airline_key")
    plane = airplanes.select("airplane_id", "airplane_key", "capacity")
    route = routes.select(
        F.col("from_airport_id").alias("from"), F.col("to_airport_id").alias("to"), "route_key"
    )
    days = calendar.select(F.col("full_date").alias("_arrival_date"))
    return (
        window.join(air, "airline_id")
        .join(plane, "airplane_id")
        .join(route, ["from", "to"])
        .withColumn("_arrival_date", F.to_date("arrival"))
        .join(days, "_arrival_date", "left_semi")
        .select(
            "flight_id",
            "flightno",
            date_key(F.col("departure")).alias("departure_date_key"),
            date_key(F.col("arrival")).alias("arrival_date_key"),
            "airline_key",
            "airline_id",
            "airplane_key",
            "airplane_id",
            "route_key",
            F.col("from").alias("from_airport_id"),
            F.col("to").alias("to_airport_id"),
            F.col("departure").alias("departure_datetime"),
            F.col("arrival").alias("arrival_datetime"),
            F.timestamp_diff("MINUTE", F.col("departure"), F.col("arrival")).cast("int").alias("duration_minutes"),
            F.col("capacity").cast("int").alias("capacity"),
            F.lit(1).alias("flight_count"),
        )
    )


def booking_measures(booking: DataFrame) -> DataFrame:
    """Per flight_id: booking rows, rows with a seat, revenue, minimum and maximum price.

    Every row counts as given; copies and price corrections are not resolved.
    The aggregate is combined on the map side, so a flight holding a large
    share of the rows still leaves each task with one partial row for it.
    """
    return booking.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.count("seat").alias("booked_seat_count"),
        F.sum("price").cast("decimal(18,2)").alias("total_revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def finish_measures(measures: DataFrame) -> DataFrame:
    """Add ``average_price``: revenue over bookings, exact, half up to 2 places."""
    return measures.withColumn(
        "average_price",
        half_up_ratio(F.col("total_revenue"), F.col("booking_count")).cast("decimal(10,2)"),
    )


def fact_booking_by_flight(booking: DataFrame, flights: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Booking measures of each flight in ``flights`` that has at least one booking row.

    ``flights`` are fact_flight rows of the window and ``ids`` their flight ids,
    broadcast if the caller knows that they are few. Bookings are aggregated
    per flight before the join, which keeps the shuffle at one row per flight
    and per task. Bookings of other flights are dropped first.
    """
    ids = flights.select("flight_id") if ids is None else ids
    measures = booking_measures(booking.select("flight_id", "seat", "price").join(ids, "flight_id", "left_semi"))
    keys = flights.select("flight_id", "departure_date_key", "airline_key", "airline_id", "route_key")
    return keys.join(finish_measures(measures), "flight_id").select(*BOOKING_COLUMNS)


def fact_daily_airport_traffic(
    flights: DataFrame, bookings: DataFrame, start: dt.date | str, horizon: dt.date | str
) -> DataFrame:
    """Per (date, airport): departures and arrivals with their bookings and revenue.

    Each flight has a departure leg (origin, departure date) and an arrival leg
    (destination, arrival date), both carrying the flight's bookings and
    revenue, zero when unbooked. Legs dated in ``[start, horizon]`` are summed
    in one aggregate. Revenue is thereby credited at both ends of a flight.
    """
    lo, hi = date_key_of(as_date(start)), date_key_of(as_date(horizon))
    measured = flights.select(
        "flight_id", "from_airport_id", "to_airport_id", "departure_date_key", "arrival_date_key"
    ).join(bookings.select("flight_id", "booking_count", "total_revenue"), "flight_id", "left")
    n = F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint")
    rev = F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(18,2)")
    zero_n, zero_rev, one, none = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(18,2)"), F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    leg_fields = ["date_key", "airport_id", *TRAFFIC_MEASURES]

    def leg(date_col, airport_col, dep_flag, arr_flag, dep_n, arr_n, dep_rev, arr_rev):
        values = [F.col(date_col), F.col(airport_col), dep_flag, arr_flag, dep_n, arr_n, dep_rev, arr_rev]
        return F.struct(*[v.alias(name) for v, name in zip(values, leg_fields)])

    legs = measured.select(
        F.inline(
            F.array(
                leg("departure_date_key", "from_airport_id", one, none, n, zero_n, rev, zero_rev),
                leg("arrival_date_key", "to_airport_id", none, one, zero_n, n, zero_rev, rev),
            )
        )
    ).where(F.col("date_key").between(lo, hi))
    return legs.groupBy("date_key", "airport_id").agg(
        *[
            F.sum(m).cast("decimal(18,2)" if m.endswith("revenue") else "bigint").alias(m)
            for m in TRAFFIC_MEASURES
        ]
    )


def fact_weather(weatherdata: DataFrame, start: dt.date | str | None, end: dt.date | str) -> DataFrame:
    """Readings of the window, one row per (log_date, time, station), renamed for the fact."""
    rows = first_per_key(window_scan(weatherdata, "log_date", start, end), ["log_date", "time", "station"])
    return rows.select(
        date_key(F.col("log_date")).alias("date_key"),
        F.col("time").alias("weather_time"),
        "station",
        F.col("temp").alias("temperature"),
        "humidity",
        "airpressure",
        "wind",
        "weather",
        "winddirection",
    )
