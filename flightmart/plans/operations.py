"""Running airports and fleets: weather at departure, transfers, airplane rotations and a traffic forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.functions.dates import key_to_date
from flightmart.functions.numeric import half_up_pct
from flightmart.operators.skew import split_hot_join


def departure_weather(
    fact_flight: DataFrame, weatherdata: DataFrame, weather_station: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Each flight with the latest reading at its origin airport, at most ``max_age_hours`` before departure.

    Of equally late readings the smallest station counts. Without such a reading
    the weather columns are NULL. Flights and readings are laid out in one timeline per
    airport and stretch of ``max_age_hours``, and each flight takes the last reading before it. A
    reading also opens the next stretch, where it may still be young enough. Rows thus
    grow with flights plus readings, and a busy airport is spread over many tasks.
    """
    stretch = max_age_hours * 3600

    def stretch_of(time):
        return F.floor(F.unix_seconds(time.cast("timestamp")) / stretch)

    taken_at = F.concat_ws(" ", F.col("log_date").cast("string"), F.col("time")).cast("timestamp_ntz")
    reading = F.struct(
        F.col("station").cast("bigint").alias("station"), taken_at.alias("reading_at"), F.col("temp").alias("temperature"), "wind", "weather"
    )
    located = weatherdata.join(weather_station.where("airport_id is not null"), "station").select("airport_id", reading.alias("reading"))
    own = stretch_of(F.col("reading.reading_at"))
    readings = located.select(
        "airport_id", F.explode(F.array(own, own + 1)).alias("stretch"), F.col("reading.reading_at").alias("at"), "reading"
    )
    flights = fact_flight.select(
        F.col("from_airport_id").alias("airport_id"), stretch_of(F.col("departure_datetime")).alias("stretch"),
        F.col("departure_datetime").alias("at"), "flight_id",
    )
    # At the same moment readings come before flights, and the smallest station comes last.
    timeline = Window.partitionBy("airport_id", "stretch").orderBy("at", F.col("flight_id").asc_nulls_first(), F.col("reading.station").desc())
    latest = F.last("reading", ignorenulls=True).over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = readings.unionByName(flights, allowMissingColumns=True).withColumn("latest", latest).where("flight_id is not null")
    young = F.col("latest.reading_at") >= F.col("at") - F.make_dt_interval(hours=F.lit(max_age_hours))
    return seen.withColumn("latest", F.when(young, F.col("latest"))).select(
        "flight_id", "airport_id", F.col("at").alias("departure_datetime"),
        *[F.col(f"latest.{c}").alias(c) for c in ("station", "reading_at", "temperature", "wind", "weather")],
    )


def airport_weather_traffic(traffic: DataFrame, weatherdata: DataFrame, weather_station: DataFrame) -> DataFrame:
    """Each daily traffic row of an airport with stations, beside that day's weather at all of them.

    ``main_weather`` is the most frequent text without outer blanks and in lower case, of
    equally frequent ones the first. A re-sent reading counts once; days without readings
    have 0 readings and NULL weather.
    """
    stations = weather_station.where("airport_id is not null")
    readings = weatherdata.dropDuplicates(["log_date", "time", "station"]).join(stations, "station")
    per_text = readings.groupBy("log_date", "airport_id", F.lower(F.trim("weather")).alias("text")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp").alias("temp"), F.max("wind").alias("wind")
    )
    most_frequent = F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("n"), "text")))
    days = per_text.groupBy("log_date", "airport_id").agg(
        F.sum("n").alias("readings"),
        (F.sum("temp").cast("double") / F.sum("n")).alias("mean_temperature"),
        F.max("wind").alias("max_wind"),
        most_frequent["text"].alias("main_weather"),
    )
    rows = traffic.withColumn("log_date", key_to_date(F.col("date_key"))).join(stations.select("airport_id").distinct(), "airport_id")
    return rows.join(days, ["log_date", "airport_id"], "left").select(
        F.col("log_date").alias("traffic_date"), "airport_id", "departure_flights", "arrival_flights",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "mean_temperature", "max_wind", "main_weather",
    )


def double_booked_seats(booking: DataFrame) -> DataFrame:
    """Seats that at least two bookings hold on one flight, with their bookings and travellers.

    Seats are compared in upper case without outer blanks; rows without a seat hold none. Copies and price
    corrections of a booking count once. Distinct counts are split by booking first, so that one
    flight with a large share of all bookings is spread over tasks.
    """
    seat = F.upper(F.trim("seat"))
    held = booking.select("flight_id", seat.alias("seat"), "booking_id", "passenger_id").where("seat != ''")
    return held.groupBy("flight_id", "seat").agg(
        F.count_distinct("booking_id").alias("bookings"), F.count_distinct("passenger_id").alias("passengers")
    ).where("bookings >= 2")


def _in_order_flown() -> WindowSpec:
    return Window.partitionBy("passenger_id").orderBy("departure_datetime", "flight_id")


def traveller_flights(booking: DataFrame, fact_flight: DataFrame) -> DataFrame:
    """Each traveller's loaded flights, once each, however many bookings they hold on one."""
    flights = fact_flight.select("flight_id", "from_airport_id", "to_airport_id", "departure_datetime", "arrival_datetime")
    return split_hot_join(booking.select("passenger_id", "flight_id").distinct(), flights, "flight_id")


def _itineraries(booking: DataFrame, fact_flight: DataFrame, max_hours: int) -> DataFrame:
    """``traveller_flights``, each with ``flies_on``: the traveller's next flight continues from where this one arrives.

    It does so when it leaves from the same airport, not before the arrival and at
    most ``max_hours`` after it.
    """
    upcoming = F.lead(F.struct("from_airport_id", "departure_datetime")).over(_in_order_flown())
    wait_ends = F.col("arrival_datetime") + F.make_dt_interval(hours=F.lit(max_hours))
    flies_on = (F.col("next.from_airport_id") == F.col("to_airport_id")) & F.col("next.departure_datetime").between(
        F.col("arrival_datetime"), wait_ends
    )
    flights = traveller_flights(booking, fact_flight).withColumn("next", upcoming)
    return flights.withColumn("flies_on", F.coalesce(flies_on, F.lit(False))).drop("next")


def transfer_passengers(booking: DataFrame, fact_flight: DataFrame, max_hours: int = 24) -> DataFrame:
    """Per airport: arriving travellers and how many of them fly on from there within ``max_hours``."""
    counts = _itineraries(booking, fact_flight, max_hours).groupBy(F.col("to_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("arriving_passengers"), F.count_if("flies_on").alias("transfer_passengers")
    )
    share = half_up_pct(F.col("transfer_passengers"), F.col("arriving_passengers")).cast("double")
    return counts.withColumn("transfer_pct", share)


def origin_destination_demand(booking: DataFrame, fact_flight: DataFrame, max_hours: int = 24) -> DataFrame:
    """Per pair of airports: journeys from the first to the second, changes of flight included.

    A journey is a longest run of a traveller's flights of which each continues the one
    before; see ``transfer_passengers`` for when it does. ``direct_journeys`` have one
    flight, and ``travellers`` are counted once per pair.
    """
    begins = ~F.coalesce(F.lag("flies_on").over(_in_order_flown()), F.lit(False))
    flights = _itineraries(booking, fact_flight, max_hours).withColumn("begins", begins)
    # The origin of the latest journey begun so far belongs to the flight at hand.
    origin = F.last(F.when(F.col("begins"), F.col("from_airport_id")), ignorenulls=True).over(_in_order_flown())
    ends = flights.withColumn("origin", origin).where("not flies_on")
    return ends.groupBy(F.col("origin").alias("from_airport_id"), "to_airport_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if("begins").alias("direct_journeys"),
        F.count_distinct("passenger_id").alias("travellers"),
    )


def airplane_rotation_conflicts(fact_flight: DataFrame) -> DataFrame:
    """Consecutive flights of an airplane that overlap or do not meet at one airport.

    ``ground_minutes`` are the whole minutes from the arrival to the next departure,
    negative when the flights overlap by a minute or more.
    """
    schedule = Window.partitionBy("airplane_id").orderBy("departure_datetime", "flight_id")
    following = F.lead(F.struct("flight_id", "departure_datetime", "from_airport_id")).over(schedule)
    return (
        fact_flight.withColumn("next", following)
        .where("next is not null")
        .select(
            "airplane_id",
            "flight_id",
            F.col("next.flight_id").alias("next_flight_id"),
            F.timestamp_diff("MINUTE", F.col("arrival_datetime"), F.col("next.departure_datetime")).alias("ground_minutes"),
            (F.col("next.departure_datetime") < F.col("arrival_datetime")).alias("overlaps"),
            (F.col("next.from_airport_id") != F.col("to_airport_id")).alias("elsewhere"),
        )
        .where("overlaps or elsewhere")
    )


def forecast_airport_departures(fact_flight: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each airport's departures on every date from ``first`` to ``last``, forecast from the dates before ``first``.

    The forecast is the airport's mean daily departures times a factor of the weekday. Single
    airports have too few flights to tell weekdays apart, so the factors come from all airports together. They are
    drawn towards 1 as far as chance alone could explain them (James-Stein shrinkage), so that a
    week without a pattern forecasts the plain mean. Airports without earlier departures have no rows.
    """
    date = F.to_date("departure_datetime")
    flights = fact_flight.select(F.col("from_airport_id").alias("airport_id"), date.alias("date"))
    past = flights.where(F.col("date") < F.lit(first))
    start = past.agg(F.min("date")).first()[0] or first
    days = (first - start).days
    dates = [start + dt.timedelta(days=k) for k in range(days)]
    seen = {r["weekday"]: r["n"] for r in past.groupBy(F.weekday("date").alias("weekday")).agg(F.count(F.lit(1)).alias("n")).collect()}
    factors = weekday_factors([seen.get(w, 0) for w in range(7)], [sum(d.weekday() == w for d in dates) for w in range(7)])

    means = past.groupBy("airport_id").agg((F.count(F.lit(1)) / F.lit(max(days, 1))).alias("mean"))
    actual = flights.where(F.col("date").between(first, last)).groupBy("airport_id", "date").agg(F.count(F.lit(1)).alias("actual"))
    coming = means.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    factor = F.element_at(F.array(*map(F.lit, factors)), F.weekday("date") + 1)
    return coming.join(actual, ["airport_id", "date"], "left").select(
        "airport_id", F.col("date").alias("forecast_date"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_departures"),
        (F.col("mean") * factor).alias("predicted_departures"),
    )


def weekday_factors(flights: list[int], dates: list[int]) -> list[float]:
    """How far each weekday's departures lie above or below the mean, given its flights and dates; 1 where unknown."""
    mean = sum(flights) / max(sum(dates), 1)
    expected = [mean * n for n in dates]
    excess = [(seen / e - 1) if e else 0.0 for seen, e in zip(flights, expected, strict=True)]
    evidence = sum(x * x * e for x, e in zip(excess, expected, strict=True))
    kept = max(0.0, 1 - 5 / evidence) if evidence else 0.0
    return [1 + kept * x for x in excess]
