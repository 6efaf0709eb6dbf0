"""Bookings over time: current prices, revenue known at a day's close, and how early flights are booked.

``booking_event`` holds every price a booking ever had. A booking's history is
worked out once per booking, where no key is large; what reports need per flight is
summed before the flights are joined, since one flight may hold a large share of all bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root


def price_history(booking_event: DataFrame) -> DataFrame:
    """Each recorded price once, with the price before it (NULL for a booking's first)."""
    recorded = booking_event.select("booking_id", "recorded_at", "price").dropDuplicates(["booking_id", "recorded_at"])
    return recorded.withColumn("price_before", F.lag("price").over(Window.partitionBy("booking_id").orderBy("recorded_at")))


def current_bookings(booking: DataFrame, booking_event: DataFrame) -> DataFrame:
    """One row per booking at its latest recorded price.

    ``booked_at`` is its first event and ``price_changes`` how often a recorded
    price differs from the one before. Without events these are NULL and 0, and the
    price is the highest among the booking's rows. Where its rows differ in flight,
    traveller or seat, the smallest value counts. Copies and row order change nothing.
    """
    settled = price_history(booking_event).groupBy("booking_id").agg(
        F.min("recorded_at").alias("booked_at"),
        F.max_by("price", "recorded_at").alias("latest_price"),
        F.count_if(F.col("price") != F.col("price_before")).alias("changes"),
    )
    rows = booking.groupBy("booking_id").agg(
        F.min("flight_id").alias("flight_id"),
        F.min("passenger_id").alias("passenger_id"),
        F.min("seat").alias("seat"),
        F.max("price").alias("highest_price"),
    )
    return rows.join(settled, "booking_id", "left").select(
        "booking_id",
        "flight_id",
        "passenger_id",
        "seat",
        F.coalesce("latest_price", "highest_price").cast("decimal(10,2)").alias("price"),
        "booked_at",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("price_changes"),
    )


def store_current_bookings(booking: DataFrame, booking_event: DataFrame, path: str) -> DataFrame:
    """Write ``current_bookings`` to ``path`` in place of its previous copy, and read it back."""
    current = current_bookings(booking, booking_event)
    current.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return booking.sparkSession.read.schema(current.schema).parquet(path)


def _booked_flights(booking: DataFrame) -> DataFrame:
    """Which bookings are for which flights; a booking whose rows name several flights is for each of them."""
    return booking.select("booking_id", "flight_id").distinct()


def closed_day_revenue_restatement(
    booking: DataFrame, booking_event: DataFrame, fact_flight: DataFrame, delay_hours: int = 3
) -> DataFrame:
    """Per departure date: bookings and revenue known when the day closed, and what changed since.

    A day closes ``delay_hours`` after the following midnight. Every recorded price
    is turned into what it adds to a flight's bookings, revenue and repriced bookings
    from the first close that sees it. These steps are summed per flight and close, so that
    the values of any day are sums over the closes up to its own. Bookings without events
    are left out; days without bookings have zeros.
    """
    by_booking = Window.partitionBy("booking_id")
    latest = F.max_by("price", "recorded_at").over(by_booking)
    first = F.col("price_before").isNull()
    steps = price_history(booking_event).withColumn("latest", latest).select(
        "booking_id",
        # A price recorded at the very moment of the close is still seen by it.
        F.to_date(F.col("recorded_at") - F.make_dt_interval(hours=F.lit(delay_hours), secs=F.lit(0.000001))).alias("seen_by"),
        first.cast("bigint").alias("known"),
        (F.col("price") - F.coalesce("price_before", F.lit(0))).alias("revenue"),
        ((F.col("price") != F.col("latest")).cast("bigint")
         - F.when(first, 0).otherwise((F.col("price_before") != F.col("latest")).cast("bigint"))).alias("repriced"),
    )
    per_flight = steps.join(_booked_flights(booking), "booking_id").groupBy("flight_id", "seen_by").agg(
        *[F.sum(c).alias(c) for c in ("known", "revenue", "repriced")]
    )
    flights = fact_flight.select("flight_id", F.to_date("departure_datetime").alias("departure_date"))
    in_time = F.col("seen_by") <= F.col("departure_date")

    def total(value, kind: str, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    return flights.join(per_flight, "flight_id", "left").groupBy("departure_date").agg(
        total(F.when(in_time, F.col("known")), "bigint", "bookings_at_close"),
        total(F.when(in_time, F.col("revenue")), "decimal(28,2)", "revenue_at_close"),
        total(F.when(~in_time, F.col("known")), "bigint", "late_bookings"),
        total(F.when(in_time, F.col("repriced")), "bigint", "repriced_bookings"),
        total(F.col("revenue"), "decimal(28,2)", "revenue_now"),
    )


def _bookings_by_day(booking: DataFrame, booking_event: DataFrame, how: str) -> DataFrame:
    """Per flight and date: how many of its bookings were made then, that is at their first event."""
    made = booking_event.groupBy("booking_id").agg(F.to_date(F.min("recorded_at")).alias("made_on"))
    return _booked_flights(booking).join(made, "booking_id", how).groupBy("flight_id", "made_on").agg(F.count(F.lit(1)).alias("bookings"))


def booking_lead_days(booking: DataFrame, booking_event: DataFrame, fact_flight: DataFrame) -> DataFrame:
    """Per flight and number of days before departure: how many bookings were made then.

    Days are negative after departure and NULL for bookings without events. Each booking
    counts once per flight.
    """
    per_day = _bookings_by_day(booking, booking_event, "left")
    days = F.datediff(F.to_date("departure_datetime"), "made_on")
    return fact_flight.join(per_day, "flight_id").select("flight_id", days.alias("days_before_departure"), "bookings")


def forecast_flight_bookings(booking: DataFrame, booking_event: DataFrame, fact_flight: DataFrame, today: dt.date) -> DataFrame:
    """How many bookings each flight departing from ``today`` on will have in the end, as known when ``today`` begins.

    Flights that have departed show which share of all bookings is made by so many days
    before departure. A coming flight's bookings so far, over that share, give its
    final number. Few bookings are weak evidence, so a typical flight's number is mixed in (the
    mean of a gamma posterior whose prior is worth one booking); a flight without
    bookings thus expects a few. Nothing recorded from ``today`` on enters the forecast.

    ``final_bookings`` are those of the whole history, to judge the forecast by.
    Bookings without events are left out.
    """
    checkpoint_root(fact_flight.sparkSession)
    departs = F.to_date("departure_datetime").alias("departs")
    flights = fact_flight.select("flight_id", "departure_datetime", departs)
    per_day = _bookings_by_day(booking, booking_event, "inner").checkpoint()
    known = F.col("made_on") < F.lit(today)

    departed = flights.where(F.col("departs") < F.lit(today))
    ahead = F.datediff("departs", "made_on")
    pace = departed.join(per_day.where(known), "flight_id").groupBy(ahead.alias("ahead")).agg(F.sum("bookings").alias("n")).collect()
    total = sum(day["n"] for day in pace)
    typical = total / max(departed.count(), 1)

    coming = flights.where(F.col("departs") >= F.lit(today)).join(per_day, "flight_id", "left").groupBy("flight_id", "departure_datetime").agg(
        F.coalesce(F.sum(F.when(known, F.col("bookings"))), F.lit(0)).alias("booked_so_far"),
        F.coalesce(F.sum("bookings"), F.lit(0)).alias("final_bookings"),
    )
    # One value per day ahead at which any booking was ever made; none is made earlier still.
    shares = [sum(day["n"] for day in pace if day["ahead"] > k) / total for k in range(max((d["ahead"] for d in pace), default=0))] if total else []
    days = F.datediff(F.to_date("departure_datetime"), F.lit(today))
    share = F.coalesce(F.get(F.array(*map(F.lit, shares)), days), F.lit(0.0)) if shares else F.lit(0.0)
    still = (1 - share) * (F.col("booked_so_far") + 1) / (share + 1 / typical) if typical else F.lit(0.0)
    return coming.withColumn("predicted_bookings", F.col("booked_so_far") + still)
