"""The dashboard reports over the warehouse facts.

Money is summed exactly as decimals; ratios use exact half-up rounding and are
cast to double last. Top-k orderings add the grouping columns, ascending with
NULLs last, as tie-breakers so results are deterministic.

Traffic credits a flight's bookings and revenue to both its origin and its
destination, so airport and country revenue summed over all rows is twice the
booking revenue, and a domestic flight counts twice for its country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import key_to_date
from flightmart.functions.labels import band_label
from flightmart.functions.numeric import half_up_pct, half_up_ratio

AIRPORT_GROUP = ["airport_label", "airport_name", "city", "country", "iata", "latitude", "longitude"]
TEXT_GROUP = {"airport_label", "airport_name", "city", "country", "iata", "airline_name", "airline_iata"}


def collated(df: DataFrame, columns, collation: str | None) -> DataFrame:
    """Text grouping columns under ``collation`` (for example ``UNICODE_CI_AI``); exact when None.

    With a case- and accent-insensitive collation, spellings such as
    ``Norvia`` and ``NORVIA`` fall into one group.
    """
    if collation is None:
        return df
    for c in columns:
        if c in TEXT_GROUP and c in df.columns:
            df = df.withColumn(c, F.collate(F.col(c), collation))
    return df


def _airport_totals(
    traffic: DataFrame, dim_airport: DataFrame, mapped_only: bool, group: list[str], collation: str | None = None
) -> DataFrame:
    airports = collated(dim_airport.select("airport_id", *{*AIRPORT_GROUP, *group}), group, collation)
    if mapped_only:
        airports = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        traffic.join(airports, "airport_id")
        .groupBy(*group)
        .agg(
            F.sum("departure_flights").cast("bigint").alias("departure_flights"),
            F.sum("arrival_flights").cast("bigint").alias("arrival_flights"),
            F.sum(F.col("departure_bookings") + F.col("arrival_bookings")).cast("bigint").alias("total_bookings"),
            F.sum(F.col("departure_revenue") + F.col("arrival_revenue")).cast("decimal(28,2)").alias("total_revenue"),
        )
        .withColumn("total_flights", (F.col("departure_flights") + F.col("arrival_flights")).cast("bigint"))
    )


def _airport_columns() -> list[str]:
    return [
        *AIRPORT_GROUP,
        "departure_flights",
        "arrival_flights",
        "total_flights",
        "total_bookings",
        "total_revenue",
    ]


def top_airports_by_traffic(traffic: DataFrame, dim_airport: DataFrame, n: int = 20, collation: str | None = None) -> DataFrame:
    """Mapped airports (both coordinates known) ranked by flights handled, departures plus arrivals."""
    totals = _airport_totals(traffic, dim_airport, True, AIRPORT_GROUP, collation)
    order = [F.col("total_flights").desc(), *[F.col(c).asc_nulls_last() for c in AIRPORT_GROUP]]
    return totals.orderBy(*order).limit(n).select(*_airport_columns())


def top_airports_by_revenue(traffic: DataFrame, dim_airport: DataFrame, n: int = 20, collation: str | None = None) -> DataFrame:
    """Mapped airports with positive revenue ranked by revenue handled at both ends of each flight."""
    totals = _airport_totals(traffic, dim_airport, True, AIRPORT_GROUP, collation).where(F.col("total_revenue") > 0)
    order = [F.col("total_revenue").desc(), *[F.col(c).asc_nulls_last() for c in AIRPORT_GROUP]]
    return totals.orderBy(*order).limit(n).select(*_airport_columns())


def top_countries_by_revenue(traffic: DataFrame, dim_airport: DataFrame, n: int = 10, collation: str | None = None) -> DataFrame:
    """Countries (exact spelling unless ``collation``, NULL left out) ranked by revenue; measures as doubles."""
    totals = _airport_totals(
        traffic, dim_airport.where(F.col("country").isNotNull()), False, ["country"], collation
    )
    return (
        totals.orderBy(F.col("total_revenue").desc(), F.col("country").asc())
        .limit(n)
        .select(
            "country",
            *[
                F.col(c).cast("double").alias(c)
                for c in ["departure_flights", "arrival_flights", "total_flights", "total_bookings", "total_revenue"]
            ],
        )
    )


def _booked_flights(fact_flight: DataFrame, fact_booking: DataFrame) -> DataFrame:
    """Flights with a booking-fact row and their measures; unbooked flights are left out."""
    return fact_flight.join(fact_booking.select("flight_id", "booking_count", "total_revenue"), "flight_id")


def _revenue_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("booking_count").cast("bigint").alias("bookings"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("duration_minutes").cast("bigint").alias("_minutes"),
        F.sum("capacity").cast("bigint").alias("_seats"),
    )


def airline_revenue(fact_flight: DataFrame, fact_booking: DataFrame, dim_airline: DataFrame, collation: str | None = None) -> DataFrame:
    """Exact per-airline totals of booked flights, grouped by name and IATA code as stored."""
    airlines = collated(
        dim_airline.select("airline_id", "airline_name", F.col("iata").alias("airline_iata")),
        ["airline_name", "airline_iata"],
        collation,
    )
    booked = _booked_flights(fact_flight, fact_booking).join(airlines, "airline_id")
    return _revenue_measures(booked.groupBy("airline_name", "airline_iata")).where(F.col("revenue").isNotNull())


def _top_airlines_exact(fact_flight: DataFrame, fact_booking: DataFrame, dim_airline: DataFrame, n: int) -> DataFrame:
    order = [F.col("revenue").desc(), F.col("airline_name").asc_nulls_last(), F.col("airline_iata").asc_nulls_last()]
    return airline_revenue(fact_flight, fact_booking, dim_airline).orderBy(*order).limit(n)


def top_airlines_by_revenue(fact_flight: DataFrame, fact_booking: DataFrame, dim_airline: DataFrame, n: int = 10) -> DataFrame:
    """Airlines ranked by booking revenue, with revenue per booking, mean duration and load factor.

    Load factor is 100 x bookings / seats of booked flights, not capped; it
    counts bookings, not occupied seats.
    """
    top = _top_airlines_exact(fact_flight, fact_booking, dim_airline, n)
    return top.select(
        "airline_name",
        "airline_iata",
        "flights",
        F.col("bookings").cast("double").alias("bookings"),
        F.col("revenue").cast("double").alias("revenue"),
        half_up_ratio(F.col("revenue"), F.col("bookings")).cast("double").alias("revenue_per_booking"),
        half_up_ratio(F.col("_minutes"), F.col("flights")).cast("double").alias("avg_duration_minutes"),
        half_up_pct(F.col("bookings"), F.col("_seats")).cast("double").alias("estimated_load_factor_pct"),
    ).orderBy(F.col("revenue").desc(), F.col("airline_name").asc_nulls_last(), F.col("airline_iata").asc_nulls_last())


def airline_revenue_share(fact_flight: DataFrame, fact_booking: DataFrame, dim_airline: DataFrame, n: int = 10) -> DataFrame:
    """Each top-``n`` airline's share of the revenue of the top ``n`` only, exact then half up."""
    top = _top_airlines_exact(fact_flight, fact_booking, dim_airline, n)
    total = F.sum("revenue").over(Window.partitionBy())
    return top.select(
        "airline_name",
        "airline_iata",
        "revenue",
        half_up_pct(F.col("revenue"), total).cast("double").alias("revenue_share_pct"),
    )


def monthly_revenue_trend(fact_flight: DataFrame, fact_booking: DataFrame) -> DataFrame:
    """Booked flights per departure month with revenue, revenue per booking and mean duration.

    ``month_start_date`` is the month's first departure date of a booked
    flight, not necessarily the 1st.
    """
    booked = _booked_flights(fact_flight, fact_booking).withColumn("_day", key_to_date(F.col("departure_date_key")))
    grouped = booked.groupBy(
        F.year("_day").alias("year"), F.month("_day").alias("month"), F.date_format("_day", "MMMM").alias("month_name")
    )
    measured = grouped.agg(
        F.min("_day").alias("month_start_date"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("booking_count").cast("bigint").alias("bookings"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("duration_minutes").cast("bigint").alias("_minutes"),
    )
    return measured.select(
        "year",
        "month",
        "month_name",
        "month_start_date",
        "flights",
        F.col("bookings").cast("double").alias("bookings"),
        F.col("revenue").cast("double").alias("revenue"),
        half_up_ratio(F.col("revenue"), F.col("bookings")).cast("double").alias("revenue_per_booking"),
        half_up_ratio(F.col("_minutes"), F.col("flights")).cast("double").alias("avg_duration_minutes"),
    ).orderBy("year", "month")


def price_range_distribution(fact_booking: DataFrame, width: int = 25) -> DataFrame:
    """Booked flights banded by their stored, already rounded average price (124.99 is in 100-124)."""
    start = (F.floor(F.col("average_price") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        fact_booking.groupBy(start.alias("price_range_start"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("booking_count").cast("double").alias("bookings"),
            F.sum("total_revenue").cast("double").alias("revenue"),
        )
        .select(
            "price_range_start",
            (F.col("price_range_start") + F.lit(width - 1)).cast("bigint").alias("price_range_end"),
            band_label(F.col("price_range_start"), F.col("price_range_start") + F.lit(width - 1)).alias(
                "price_range_label"
            ),
            "flights",
            "bookings",
            "revenue",
        )
    )


def etl_current_status(etl_control: DataFrame) -> DataFrame:
    """The control row without the unused retention setting, plus closed days still waiting."""
    return etl_control.select(
        "pipeline_name",
        "as_of",
        "closed_until_date",
        "last_loaded_date",
        "initial_load_months",
        "batch_days",
        "safety_delay_hours",
        "last_status",
        "last_message",
        "updated_at",
        F.datediff("closed_until_date", "last_loaded_date").cast("int").alias("closed_days_waiting"),
    )


def etl_run_history(etl_run_log: DataFrame) -> DataFrame:
    """Every run with its loaded window, status, row counts and whole-second duration."""
    return etl_run_log.select(
        "run_id",
        "pipeline_name",
        "started_at",
        "finished_at",
        "loaded_from_date",
        "loaded_to_date",
        "status",
        "message",
        "rows_fact_flight",
        "rows_fact_booking_by_flight",
        "rows_fact_daily_airport_traffic",
        "rows_fact_weather",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("finished_at")).cast("bigint").alias("duration_seconds"),
    ).orderBy("run_id")
