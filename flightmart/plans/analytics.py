"""Route, airline, airport and fleet analytics over the loaded facts.

Measures count every loaded flight, booked or not, unless a function says
otherwise. Booking-row analytics join bookings to flights with the hot flights
split off and broadcast, since one flight may hold a large share of bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import key_to_date
from flightmart.functions.labels import band_label
from flightmart.functions.numeric import half_up_pct
from flightmart.operators.skew import split_hot_join


def flights_with_measures(fact_flight: DataFrame, fact_booking: DataFrame) -> DataFrame:
    """Every loaded flight with its bookings and revenue, zero when it has no booking row."""
    measures = fact_booking.select(
        "flight_id", "booking_count", "total_revenue", F.lit(True).alias("_booked")
    )
    return fact_flight.join(measures, "flight_id", "left").select(
        *fact_flight.columns,
        F.coalesce("booking_count", F.lit(0)).cast("bigint").alias("booking_count"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce("_booked", F.lit(False)).alias("booked"),
    )


def route_performance(fact_flight: DataFrame, fact_booking: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Per directed route: flights, booked flights, bookings, revenue, seats and load factor."""
    labels = dim_route.select("from_airport_id", "to_airport_id", "route_label")
    per_route = (
        flights_with_measures(fact_flight, fact_booking)
        .groupBy("from_airport_id", "to_airport_id")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if("booked").cast("bigint").alias("booked_flights"),
            F.sum("booking_count").cast("bigint").alias("bookings"),
            F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
            F.sum("capacity").cast("bigint").alias("seats"),
        )
    )
    return per_route.join(labels, ["from_airport_id", "to_airport_id"], "left").select(
        "from_airport_id",
        "to_airport_id",
        "route_label",
        "flights",
        "booked_flights",
        "bookings",
        "revenue",
        "seats",
        half_up_pct(F.col("bookings"), F.col("seats")).cast("double").alias("load_factor_pct"),
    )


def top_routes_by_bookings(routes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` routes of :func:`route_performance` with the most bookings."""
    return routes.orderBy(
        F.col("bookings").desc(), F.col("from_airport_id").asc(), F.col("to_airport_id").asc()
    ).limit(n).select("from_airport_id", "to_airport_id", "route_label", "flights", "bookings", "revenue")


def airline_daily_revenue(fact_flight: DataFrame, fact_booking: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Per airline and departure date: flights, bookings and revenue (zero for unbooked flights)."""
    names = dim_airline.select("airline_id", "airline_name")
    daily = (
        flights_with_measures(fact_flight, fact_booking)
        .groupBy("airline_id", key_to_date(F.col("departure_date_key")).alias("departure_date"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("booking_count").cast("bigint").alias("bookings"),
            F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    return daily.join(names, "airline_id", "left").select(
        "airline_id", "airline_name", "departure_date", "flights", "bookings", "revenue"
    )


def airline_monthly_load_factor(fact_flight: DataFrame, fact_booking: DataFrame) -> DataFrame:
    """Per airline and departure month: flights, seats offered, bookings and load factor (may pass 100)."""
    rows = flights_with_measures(fact_flight, fact_booking).withColumn("_day", key_to_date(F.col("departure_date_key")))
    monthly = rows.groupBy("airline_id", F.year("_day").alias("year"), F.month("_day").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("capacity").cast("bigint").alias("seats"),
        F.sum("booking_count").cast("bigint").alias("bookings"),
    )
    return monthly.select(
        "airline_id",
        "year",
        "month",
        "flights",
        "seats",
        "bookings",
        half_up_pct(F.col("bookings"), F.col("seats")).cast("double").alias("load_factor_pct"),
    )


def weekday_traffic_profile(fact_flight: DataFrame, fact_booking: DataFrame) -> DataFrame:
    """Per day of week (Sunday = 1): flights, bookings, revenue, operating days and flights per day."""
    rows = flights_with_measures(fact_flight, fact_booking).withColumn("_day", key_to_date(F.col("departure_date_key")))
    profile = rows.groupBy(F.dayofweek("_day").alias("day_of_week"), F.date_format("_day", "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("booking_count").cast("bigint").alias("bookings"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        F.countDistinct("_day").alias("operating_days"),
    )
    return profile.select(
        "day_of_week",
        "day_name",
        "flights",
        "bookings",
        "revenue",
        "operating_days",
        (F.col("flights") / F.col("operating_days")).cast("double").alias("avg_flights_per_day"),
    )


def airport_rolling_departures(traffic: DataFrame) -> DataFrame:
    """Each airport's daily departures with the trailing seven calendar-day total.

    The window is a range over day numbers, so days without traffic add 0.
    It is partitioned by airport; an airport holds at most one row per day.
    """
    day = key_to_date(F.col("date_key"))
    rows = traffic.select("airport_id", day.alias("traffic_date"), "departure_flights").withColumn(
        "_day_number", F.unix_date("traffic_date")
    )
    trailing = Window.partitionBy("airport_id").orderBy("_day_number").rangeBetween(-6, 0)
    return (
        rows.withColumn("departures_7d", F.sum("departure_flights").over(trailing).cast("bigint"))
        .where(F.col("departure_flights") > 0)
        .select("airport_id", "traffic_date", F.col("departure_flights").alias("departures"), "departures_7d")
    )


def fleet_type_utilization(fact_flight: DataFrame, dim_airplane: DataFrame) -> DataFrame:
    """Per airplane type flown (unknown types too): airplanes, flights, block minutes and seats."""
    planes = dim_airplane.select("airplane_id", "type_id", "type_identifier")
    return (
        fact_flight.join(planes, "airplane_id")
        .groupBy("type_id")
        .agg(
            F.first("type_identifier", ignorenulls=True).alias("type_identifier"),
            F.countDistinct("airplane_id").alias("airplanes"),
            F.count(F.lit(1)).alias("flights"),
            F.sum("duration_minutes").cast("bigint").alias("flight_minutes"),
            F.sum("capacity").cast("bigint").alias("seats"),
        )
    )


def airline_hub_share(fact_flight: DataFrame) -> DataFrame:
    """Each airline's busiest origin (ties to the smaller airport id) and its share of departures."""
    per_origin = fact_flight.groupBy("airline_id", "from_airport_id").agg(F.count(F.lit(1)).alias("n"))
    airline = Window.partitionBy("airline_id")
    ranked = per_origin.withColumn("_total", F.sum("n").over(airline)).withColumn(
        "_rank", F.row_number().over(airline.orderBy(F.col("n").desc(), F.col("from_airport_id").asc()))
    )
    return ranked.where(F.col("_rank") == 1).select(
        "airline_id",
        F.col("from_airport_id").alias("hub_airport_id"),
        F.col("n").cast("bigint").alias("hub_departures"),
        F.col("_total").cast("bigint").alias("total_departures"),
        half_up_pct(F.col("n"), F.col("_total")).cast("double").alias("hub_share_pct"),
    )


def airline_route_network_share(fact_flight: DataFrame) -> DataFrame:
    """Each airline's share of the flights on every directed route; equally busy airlines share a rank."""
    carriers = fact_flight.groupBy("from_airport_id", "to_airport_id", "airline_id").agg(F.count(F.lit(1)).alias("flights"))
    route = Window.partitionBy("from_airport_id", "to_airport_id")
    return carriers.withColumns(
        {"route_flights": F.sum("flights").over(route), "airline_rank": F.rank().over(route.orderBy(F.col("flights").desc()))}
    ).select(
        "from_airport_id",
        "to_airport_id",
        "airline_id",
        "flights",
        "route_flights",
        half_up_pct(F.col("flights"), F.col("route_flights")).cast("double").alias("share_pct"),
        "airline_rank",
    )


def overnight_flight_share(fact_flight: DataFrame) -> DataFrame:
    """Per departure date: flights and those arriving on a later calendar day."""
    daily = fact_flight.groupBy(key_to_date(F.col("departure_date_key")).alias("departure_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arrival_date_key") > F.col("departure_date_key")).cast("bigint").alias("overnight_flights"),
    )
    return daily.select(
        "departure_date",
        "flights",
        "overnight_flights",
        half_up_pct(F.col("overnight_flights"), F.col("flights")).cast("double").alias("overnight_pct"),
    )


def ticket_price_distribution(booking: DataFrame, fact_flight: DataFrame, width: int = 25) -> DataFrame:
    """Booking rows of loaded flights banded by their own ticket price.

    Bookings are first reduced per (flight, band) on the map side, then kept
    for loaded flights, so no task sees more than one row per flight and band.
    """
    start = (F.floor(F.col("price") / F.lit(width)) * F.lit(width)).cast("bigint")
    per_flight = booking.groupBy("flight_id", start.alias("price_range_start")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_revenue")
    )
    loaded = per_flight.join(fact_flight.select("flight_id"), "flight_id", "left_semi")
    bands = loaded.groupBy("price_range_start").agg(
        F.sum("_rows").cast("bigint").alias("bookings"), F.sum("_revenue").cast("decimal(28,2)").alias("revenue")
    )
    end = F.col("price_range_start") + F.lit(width - 1)
    return bands.select(
        "price_range_start",
        end.cast("bigint").alias("price_range_end"),
        band_label(F.col("price_range_start"), end).alias("price_range_label"),
        "bookings",
        "revenue",
    )


def loaded_bookings(booking: DataFrame, fact_flight: DataFrame, flight_cols: list[str]) -> DataFrame:
    """Booking rows of loaded flights with ``flight_cols`` of their flight; hot flights broadcast."""
    flights = fact_flight.select("flight_id", *flight_cols)
    return split_hot_join(booking, flights, "flight_id")


def top_passengers_by_spend(booking: DataFrame, fact_flight: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` travellers with the highest spend on loaded flights; all rows count."""
    rows = loaded_bookings(booking.select("flight_id", "passenger_id", "price"), fact_flight, [])
    spend = rows.groupBy("passenger_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("spend"),
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("flight_id").alias("flights"),
    )
    return spend.orderBy(F.col("spend").desc(), F.col("passenger_id").asc()).limit(n)


def booking_trend_by_route(fact_flight: DataFrame, fact_booking: DataFrame, origin: dt.date, min_points: int = 3) -> DataFrame:
    """Least-squares line of daily bookings per route; x counts days from ``origin``.

    Points are the route's departure dates with flights; y sums their
    bookings (0 when unbooked). Routes with fewer than ``min_points`` points
    are not fitted.
    """
    day = key_to_date(F.col("departure_date_key"))
    points = (
        flights_with_measures(fact_flight, fact_booking)
        .groupBy("from_airport_id", "to_airport_id", F.datediff(day, F.lit(origin)).alias("x"))
        .agg(F.sum("booking_count").cast("double").alias("y"))
        .withColumn("x", F.col("x").cast("double"))
    )
    sums = points.groupBy("from_airport_id", "to_airport_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).where(F.col("days") >= min_points)
    centred = points.join(sums.select("from_airport_id", "to_airport_id", "mx", "my"), ["from_airport_id", "to_airport_id"])
    fit = centred.groupBy("from_airport_id", "to_airport_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("_sxy"),
        F.sum((F.col("x") - F.col("mx")) * (F.col("x") - F.col("mx"))).alias("_sxx"),
        F.first("mx").alias("mx"),
        F.first("my").alias("my"),
    )
    slope = F.col("_sxy") / F.col("_sxx")
    return fit.select(
        "from_airport_id",
        "to_airport_id",
        F.col("days").cast("bigint").alias("days"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def daily_traffic_anomalies(traffic: DataFrame, threshold: float = 3.0, min_dates: int = 7) -> DataFrame:
    """Airport-days whose departures lie more than ``threshold`` population deviations from the mean.

    Each airport's mean and deviation run over every calendar day from its
    first to its last traffic date, days without a row counting 0. Airports
    with fewer than ``min_dates`` traffic dates are skipped.
    """
    day = key_to_date(F.col("date_key"))
    rows = traffic.select("airport_id", day.alias("traffic_date"), "departure_flights")
    spans = rows.groupBy("airport_id").agg(
        F.min("traffic_date").alias("_first"), F.max("traffic_date").alias("_last"), F.count(F.lit(1)).alias("_dates")
    ).where(F.col("_dates") >= min_dates)
    spine = spans.select("airport_id", F.explode(F.sequence("_first", "_last")).alias("traffic_date"))
    filled = spine.join(rows, ["airport_id", "traffic_date"], "left").select(
        "airport_id", "traffic_date", F.coalesce("departure_flights", F.lit(0)).cast("bigint").alias("departures")
    )
    stats = filled.groupBy("airport_id").agg(
        F.avg(F.col("departures").cast("double")).alias("mean_departures"),
        F.stddev_pop(F.col("departures").cast("double")).alias("stddev_departures"),
    )
    scored = filled.join(stats, "airport_id").withColumn(
        "z_score", (F.col("departures") - F.col("mean_departures")) / F.col("stddev_departures")
    )
    return scored.where(
        (F.col("stddev_departures") > 0)
        & (F.abs(F.col("departures") - F.col("mean_departures")) > F.lit(threshold) * F.col("stddev_departures"))
    ).select("airport_id", "traffic_date", "departures", "mean_departures", "stddev_departures", "z_score")


def approx_distinct_passengers_by_month(booking: DataFrame, fact_flight: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct travellers per departure month, with exact booking rows.

    Each flight's travellers are summarised in a mergeable HLL sketch first,
    so the shuffle carries one small sketch per flight and task; sketches of a
    month are then unioned. ``lg_config_k = 14`` gives about 0.8% standard error.
    """
    per_flight = booking.groupBy("flight_id").agg(
        F.hll_sketch_agg("passenger_id", lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("_rows")
    )
    months = fact_flight.select(
        "flight_id", key_to_date(F.col("departure_date_key")).alias("_day")
    )
    joined = per_flight.join(months, "flight_id")
    return joined.groupBy(F.year("_day").alias("year"), F.month("_day").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("bigint").alias("distinct_passengers"),
        F.sum("_rows").cast("bigint").alias("bookings"),
    )


def approx_route_price_quantiles(booking: DataFrame, fact_flight: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile ticket price per route from mergeable quantile summaries.

    The rank error is at most ``1 / accuracy`` of the route's rows; the
    returned prices are values present in the data.
    """
    rows = loaded_bookings(booking.select("flight_id", "price"), fact_flight, ["from_airport_id", "to_airport_id"])
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return rows.groupBy("from_airport_id", "to_airport_id").agg(
        F.count(F.lit(1)).alias("bookings"), q.alias("_q")
    ).select(
        "from_airport_id",
        "to_airport_id",
        "bookings",
        F.col("_q")[0].cast("double").alias("median_price"),
        F.col("_q")[1].cast("double").alias("p90_price"),
    )


def frequent_booked_flights(booking: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Flights holding at least ``min_share`` of all booking rows, counted exactly.

    The per-flight count is combined on the map side; the total is a scalar
    subquery, so the filter runs in the same plan.
    """
    total = booking.select(F.count(F.lit(1))).scalar()
    counts = booking.groupBy("flight_id").agg(F.count(F.lit(1)).alias("bookings_estimate"))
    return counts.where(F.col("bookings_estimate") >= total * F.lit(min_share)).select(
        "flight_id",
        "bookings_estimate",
        (F.lit(100.0) * F.col("bookings_estimate") / total).cast("double").alias("share_pct"),
    )
