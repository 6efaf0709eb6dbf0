"""Runnable queries: each is a function of (spark, source_dir) returning a DataFrame.

``source_dir`` holds the eight source tables as ``<table>.parquet``. Queries
over "the full load" read a warehouse loaded from the earliest to the latest
departure date; queries over "the demo state" read a warehouse after the
initial load of one month and three daily refreshes. Both warehouses are
written once per session and source folder under the checkpoint root, as the
tables a scheduled load would leave behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import add_months
from flightmart.operators import facts as facts_ops
from flightmart.plans import analytics as A
from flightmart.plans import booking_history as B
from flightmart.plans import network as N
from flightmart.plans import operations as O
from flightmart.plans import quality as Q
from flightmart.plans import reports as R
from flightmart.session import apply_job_conf, files_state, new_scratch_dir
from flightmart.sources.ingest import ingest_sources as ingest_job
from flightmart.sources.scan import Sources, flights_in_window as window_rows, read_source, source_scan
from flightmart.warehouse import jobs
from flightmart.warehouse.publish import publish_reports as publish_job
from flightmart.warehouse.store import Warehouse
from flightmart.streaming import landing as L
from flightmart.streaming import refresh as RF
from flightmart.streaming import windows as W
from flightmart.streaming.common import drain, drain_batches, read_stream

# Day zero of the booking-trend x axis.
TREND_ORIGIN = dt.date(2015, 6, 1)

# The month that departures are forecast for; all earlier dates are learned from.
FORECAST_DATES = (dt.date(2015, 8, 1), dt.date(2015, 8, 31))

# Loaded warehouses by session, source folder, state of its files and kind of load.
_STATES: dict[tuple, Warehouse] = {}


def sources(spark: SparkSession, source_dir: str) -> Sources:
    apply_job_conf(spark)
    return source_scan(spark, source_dir)


def _state(spark: SparkSession, source_dir: str, kind: str, build) -> Warehouse:
    key = (spark.sparkContext.applicationId, source_dir, files_state(spark, source_dir), kind)
    if key not in _STATES:
        wh = Warehouse(spark, new_scratch_dir(spark, kind))
        build(wh, sources(spark, source_dir))
        _STATES[key] = wh
    return _STATES[key]


def full_load(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after one load of the earliest to the latest departure date."""
    return _state(spark, source_dir, "full-load", jobs.load_full_span)


def demo_state(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after an initial month and three daily closed-day refreshes."""
    return _state(spark, source_dir, "demo", jobs.build_demo_state)


def _span(spark: SparkSession, source_dir: str) -> tuple[dt.date, dt.date]:
    row = sources(spark, source_dir).flight.agg(
        F.min(F.to_date("departure")).alias("lo"), F.max(F.to_date("departure")).alias("hi")
    ).first()
    return row["lo"], row["hi"]


# ---------------------------------------------------------------- dimensions and facts


def dim_airport(spark, source_dir):
    """Airport dimension with display labels, as merged into the stored dimension."""
    return full_load(spark, source_dir).read("dim_airport")


def dim_airline(spark, source_dir):
    """Airline dimension with the base airport's label."""
    return full_load(spark, source_dir).read("dim_airline")


def dim_airplane(spark, source_dir):
    """Airplane dimension with type and owner names."""
    return full_load(spark, source_dir).read("dim_airplane")


def dim_date(spark, source_dir):
    """Calendar from the first departure date through the last departure or arrival date."""
    return full_load(spark, source_dir).read("dim_date")


def dim_route(spark, source_dir):
    """Directed routes flown up to the latest departure date, labelled at both ends."""
    return full_load(spark, source_dir).read("dim_route")


def fact_flight(spark, source_dir):
    """Flight fact of the full departure span, one row per loaded flight."""
    return full_load(spark, source_dir).read("fact_flight").select(
        "flight_id", "flightno", "departure_date_key", "arrival_date_key", "airline_id", "airplane_id",
        "from_airport_id", "to_airport_id", "departure_datetime", "arrival_datetime", "duration_minutes",
        "capacity", "flight_count",
    )


def fact_booking_by_flight(spark, source_dir):
    """Per-flight booking measures of the full span."""
    return full_load(spark, source_dir).read("fact_booking_by_flight").select(
        "flight_id", "departure_date_key", "airline_id", *facts_ops.MEASURES
    )


def fact_daily_airport_traffic(spark, source_dir):
    """Daily departures and arrivals per airport of the full span."""
    return full_load(spark, source_dir).read("fact_daily_airport_traffic").select(*facts_ops.TRAFFIC_COLUMNS)


def fact_weather(spark, source_dir):
    """Weather readings of the full span, one per reading key."""
    return full_load(spark, source_dir).read("fact_weather").select(*facts_ops.WEATHER_COLUMNS)


def arrival_horizon(spark, source_dir):
    """How far the first month's calendar must reach to keep its overnight arrivals."""
    lo, _ = _span(spark, source_dir)
    end = add_months(lo, 1) - dt.timedelta(days=1)
    return facts_ops.arrival_horizon_df(sources(spark, source_dir).flight, lo, end)


def flights_in_window(spark, source_dir):
    """Source flight rows departing from the 15th to the 45th day of the span, copies kept."""
    lo, _ = _span(spark, source_dir)
    return window_rows(sources(spark, source_dir).flight, lo + dt.timedelta(days=14), lo + dt.timedelta(days=44))


# ---------------------------------------------------------------- reports


def _full(spark, source_dir):
    wh = full_load(spark, source_dir)
    return wh, wh.read("fact_flight"), wh.read("fact_booking_by_flight")


def top_airports_by_traffic(spark, source_dir):
    wh = full_load(spark, source_dir)
    return R.top_airports_by_traffic(wh.read("fact_daily_airport_traffic"), wh.read("dim_airport"))


def top_airports_by_revenue(spark, source_dir):
    wh = full_load(spark, source_dir)
    return R.top_airports_by_revenue(wh.read("fact_daily_airport_traffic"), wh.read("dim_airport"))


def top_countries_by_revenue(spark, source_dir):
    wh = full_load(spark, source_dir)
    return R.top_countries_by_revenue(wh.read("fact_daily_airport_traffic"), wh.read("dim_airport"))


def top_airlines_by_revenue(spark, source_dir):
    wh, ff, fb = _full(spark, source_dir)
    return R.top_airlines_by_revenue(ff, fb, wh.read("dim_airline"))


def airline_revenue_share(spark, source_dir):
    wh, ff, fb = _full(spark, source_dir)
    return R.airline_revenue_share(ff, fb, wh.read("dim_airline"))


def monthly_revenue_trend(spark, source_dir):
    _, ff, fb = _full(spark, source_dir)
    return R.monthly_revenue_trend(ff, fb)


def price_range_distribution(spark, source_dir):
    return R.price_range_distribution(full_load(spark, source_dir).read("fact_booking_by_flight"))


def etl_current_status(spark, source_dir):
    return R.etl_current_status(demo_state(spark, source_dir).read("etl_control"))


def etl_run_history(spark, source_dir):
    return R.etl_run_history(demo_state(spark, source_dir).read("etl_run_log"))


# ---------------------------------------------------------------- analytics


def route_performance(spark, source_dir):
    wh, ff, fb = _full(spark, source_dir)
    return A.route_performance(ff, fb, wh.read("dim_route"))


def top_routes_by_bookings(spark, source_dir):
    return A.top_routes_by_bookings(route_performance(spark, source_dir))


def airline_daily_revenue(spark, source_dir):
    wh, ff, fb = _full(spark, source_dir)
    return A.airline_daily_revenue(ff, fb, wh.read("dim_airline"))


def airline_monthly_load_factor(spark, source_dir):
    _, ff, fb = _full(spark, source_dir)
    return A.airline_monthly_load_factor(ff, fb)


def weekday_traffic_profile(spark, source_dir):
    _, ff, fb = _full(spark, source_dir)
    return A.weekday_traffic_profile(ff, fb)


def airport_rolling_departures(spark, source_dir):
    return A.airport_rolling_departures(full_load(spark, source_dir).read("fact_daily_airport_traffic"))


def daily_traffic_anomalies(spark, source_dir):
    return A.daily_traffic_anomalies(full_load(spark, source_dir).read("fact_daily_airport_traffic"))


def fleet_type_utilization(spark, source_dir):
    wh, ff, _ = _full(spark, source_dir)
    return A.fleet_type_utilization(ff, wh.read("dim_airplane"))


def airline_hub_share(spark, source_dir):
    return A.airline_hub_share(full_load(spark, source_dir).read("fact_flight"))


def airline_route_network_share(spark, source_dir):
    """Which carriers dominate each route flown."""
    return A.airline_route_network_share(full_load(spark, source_dir).read("fact_flight"))


def overnight_flight_share(spark, source_dir):
    return A.overnight_flight_share(full_load(spark, source_dir).read("fact_flight"))


def booking_trend_by_route(spark, source_dir):
    _, ff, fb = _full(spark, source_dir)
    return A.booking_trend_by_route(ff, fb, TREND_ORIGIN)


def ticket_price_distribution(spark, source_dir):
    ff = full_load(spark, source_dir).read("fact_flight")
    return A.ticket_price_distribution(sources(spark, source_dir).booking, ff)


def top_passengers_by_spend(spark, source_dir):
    ff = full_load(spark, source_dir).read("fact_flight")
    return A.top_passengers_by_spend(sources(spark, source_dir).booking, ff)


def approx_distinct_passengers_by_month(spark, source_dir):
    ff = full_load(spark, source_dir).read("fact_flight")
    return A.approx_distinct_passengers_by_month(sources(spark, source_dir).booking, ff)


def approx_route_price_quantiles(spark, source_dir):
    ff = full_load(spark, source_dir).read("fact_flight")
    return A.approx_route_price_quantiles(sources(spark, source_dir).booking, ff)


def frequent_booked_flights(spark, source_dir):
    return A.frequent_booked_flights(sources(spark, source_dir).booking)


def airport_network_components(spark, source_dir):
    return N.airport_network_components(full_load(spark, source_dir).read("fact_flight"))


def airport_hub_rank(spark, source_dir):
    return N.airport_hub_rank(full_load(spark, source_dir).read("fact_flight"))


def min_hops_from_hub(spark, source_dir):
    return N.min_hops_from_hub(full_load(spark, source_dir).read("fact_flight"))


def earliest_arrivals_from_hub(spark, source_dir):
    """How soon each airport can be reached from the busiest one, starting as the first departure day begins."""
    start = dt.datetime.combine(_span(spark, source_dir)[0], dt.time())
    return N.earliest_arrivals_from_hub(full_load(spark, source_dir).read("fact_flight"), start)


# ---------------------------------------------------------------- booking history


def settle_bookings(spark, source_dir):
    """The table of current bookings at their latest price, written anew."""
    booking = sources(spark, source_dir).booking
    events = read_source(spark, source_dir, "booking_event")
    return B.store_current_bookings(booking, events, new_scratch_dir(spark, "current-bookings"))


def closed_day_revenue_restatement(spark, source_dir):
    """Each departure day's revenue when the day closed and as known now."""
    events = read_source(spark, source_dir, "booking_event")
    ff = full_load(spark, source_dir).read("fact_flight")
    return B.closed_day_revenue_restatement(sources(spark, source_dir).booking, events, ff)


def booking_lead_days(spark, source_dir):
    """How many days ahead the bookings of each flight were made."""
    events = read_source(spark, source_dir, "booking_event")
    ff = full_load(spark, source_dir).read("fact_flight")
    return B.booking_lead_days(sources(spark, source_dir).booking, events, ff)


def forecast_flight_bookings(spark, source_dir):
    """Final bookings of each flight from August on, forecast from the bookings made before."""
    events = read_source(spark, source_dir, "booking_event")
    ff = full_load(spark, source_dir).read("fact_flight")
    return B.forecast_flight_bookings(sources(spark, source_dir).booking, events, ff, FORECAST_DATES[0])


# ---------------------------------------------------------------- airport and fleet operations


def departure_weather(spark, source_dir):
    """The weather at each flight's origin when it departed."""
    stations = read_source(spark, source_dir, "weather_station")
    ff = full_load(spark, source_dir).read("fact_flight")
    return O.departure_weather(ff, sources(spark, source_dir).weatherdata, stations)


def airport_weather_traffic(spark, source_dir):
    """Each airport's daily traffic beside the weather of the day."""
    stations = read_source(spark, source_dir, "weather_station")
    traffic = full_load(spark, source_dir).read("fact_daily_airport_traffic")
    return O.airport_weather_traffic(traffic, sources(spark, source_dir).weatherdata, stations)


def double_booked_seats(spark, source_dir):
    """Seats held by several bookings of one flight."""
    return O.double_booked_seats(sources(spark, source_dir).booking)


def transfer_passengers(spark, source_dir):
    """How many arriving travellers change to an onward flight, per airport."""
    ff = full_load(spark, source_dir).read("fact_flight")
    return O.transfer_passengers(sources(spark, source_dir).booking, ff)


def origin_destination_demand(spark, source_dir):
    """Whole journeys of travellers between their first origin and last destination."""
    ff = full_load(spark, source_dir).read("fact_flight")
    return O.origin_destination_demand(sources(spark, source_dir).booking, ff)


def airplane_rotation_conflicts(spark, source_dir):
    """Consecutive flights that one airplane cannot fly as scheduled."""
    return O.airplane_rotation_conflicts(full_load(spark, source_dir).read("fact_flight"))


def forecast_airport_departures(spark, source_dir):
    """Daily departures per airport in August, forecast from the dates before."""
    return O.forecast_airport_departures(full_load(spark, source_dir).read("fact_flight"), *FORECAST_DATES)


# ---------------------------------------------------------------- reconciliation and quality


def run_audit(spark, source_dir):
    return Q.run_audit(demo_state(spark, source_dir).read("etl_run_log"))


def flight_coverage(spark, source_dir):
    return Q.flight_coverage(demo_state(spark, source_dir).read("fact_flight"))


def source_window_count(spark, source_dir):
    wh = demo_state(spark, source_dir)
    return Q.source_window_count(sources(spark, source_dir).flight, wh.read("etl_control"))


def missing_flights(spark, source_dir):
    wh = demo_state(spark, source_dir)
    return Q.missing_flights(sources(spark, source_dir).flight, wh.read("fact_flight"), wh.read("etl_control"))


def missing_flights_by_day(spark, source_dir):
    wh = demo_state(spark, source_dir)
    return Q.missing_flights_by_day(sources(spark, source_dir).flight, wh.read("fact_flight"), wh.read("etl_control"))


def booking_totals(spark, source_dir):
    return Q.booking_totals(demo_state(spark, source_dir).read("fact_booking_by_flight"))


def revenue_reconciliation(spark, source_dir):
    wh = demo_state(spark, source_dir)
    src = sources(spark, source_dir)
    return Q.revenue_reconciliation(
        src.flight, src.booking, wh.read("fact_flight"), wh.read("fact_booking_by_flight"), wh.read("etl_control")
    )


def traffic_balance(spark, source_dir):
    wh, ff, fb = _full(spark, source_dir)
    return Q.traffic_balance(ff, fb, wh.read("fact_daily_airport_traffic"))


def dangling_references(spark, source_dir):
    return Q.dangling_references(sources(spark, source_dir))


def source_repeat_profile(spark, source_dir):
    return Q.source_repeat_profile(sources(spark, source_dir))


def booking_corrections(spark, source_dir):
    return Q.booking_corrections(sources(spark, source_dir).booking)


def constraint_audit(spark, source_dir):
    """Unique, foreign-key, NOT NULL and domain rules over the demo warehouse."""
    return Q.constraint_audit(demo_state(spark, source_dir).tables())


def incremental_equals_bulk(spark, source_dir):
    """Demo state (day by day) against one bulk load of the same span, fact by fact."""
    demo = demo_state(spark, source_dir)
    control = demo.read("etl_control").first()
    lo, _ = _span(spark, source_dir)

    def bulk(wh, src):
        jobs.load_range(wh, src, lo, control["last_loaded_date"])

    other = _state(spark, source_dir, "bulk-demo-span", bulk)
    names = list(Q.FACT_COMPARE)
    return Q.compare_facts({n: demo.read(n) for n in names}, {n: other.read(n) for n in names})


# ---------------------------------------------------------------- jobs


def initial_load(spark, source_dir):
    """Run the initial load of one month into a fresh warehouse; returns run 1."""
    wh = Warehouse(spark, new_scratch_dir(spark, "initial-load"))
    return jobs.initial_load(wh, sources(spark, source_dir), months=1, batch_days=1, delay_hours=3)


def refresh_closed_days(spark, source_dir):
    """Initial month, then one refresh a day later; returns the refresh's run row."""
    wh = Warehouse(spark, new_scratch_dir(spark, "refresh"))
    src = sources(spark, source_dir)
    jobs.initial_load(wh, src, months=1, batch_days=1, delay_hours=3)
    return jobs.refresh_closed_days(wh, src, jobs.demo_refresh_times(wh, 1)[0])


def catch_up_closed_days(spark, source_dir):
    """Initial month, then refreshes at one clock past the last departure date until nothing waits."""
    wh = Warehouse(spark, new_scratch_dir(spark, "catch-up"))
    src = sources(spark, source_dir)
    jobs.initial_load(wh, src, months=1, batch_days=1, delay_hours=3)
    _, hi = _span(spark, source_dir)
    return jobs.catch_up_closed_days(wh, src, dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(3)))


def load_range(spark, source_dir):
    """Load the whole departure span into an empty warehouse; returns the four fact counts."""
    wh = Warehouse(spark, new_scratch_dir(spark, "load-range"))
    counts = jobs.load_full_span(wh, sources(spark, source_dir))
    return spark.createDataFrame([counts.as_row()], "rows_fact_flight bigint, rows_fact_booking_by_flight bigint, "
                                 "rows_fact_daily_airport_traffic bigint, rows_fact_weather bigint")


def business_day_status(spark, source_dir):
    """Day status one month after the first departure date, 03:00, with a 3-hour delay."""
    lo, _ = _span(spark, source_dir)
    as_of = dt.datetime.combine(add_months(lo, 1), dt.time(3))
    wh = Warehouse(spark, new_scratch_dir(spark, "day-status"))
    stored = jobs.rebuild_business_day_status(wh, sources(spark, source_dir), as_of, 3)
    return stored.select("business_date", "status", "closed_at", "source_flights", "source_weather_rows")


def publish_reports(spark, source_dir):
    """Write the nine reports of the full-load warehouse to their folders and register them by name."""
    wh = full_load(spark, source_dir)
    return publish_job(wh, new_scratch_dir(spark, "reports"))


def ingest_sources(spark, source_dir):
    """Validate the eight sources and land accepted and rejected rows separately."""
    return ingest_job(spark, source_dir, new_scratch_dir(spark, "landing"))



# ---------------------------------------------------------------- streams


def stream_closed_days(spark, source_dir):
    """Flights per closed departure day from the flight table read as a stream in one pass."""
    apply_job_conf(spark)
    work = new_scratch_dir(spark, "stream-closed-days")
    windows = W.stream_closed_days(read_stream(spark, source_dir, "flight"))
    drain(windows, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(windows.schema).parquet(f"{work}/out")


def stream_airport_hourly_departures(spark, source_dir):
    """Distinct departures per origin and closed hour from the flight stream."""
    apply_job_conf(spark)
    work = new_scratch_dir(spark, "stream-hourly")
    windows = W.stream_airport_hourly_departures(read_stream(spark, source_dir, "flight"))
    drain(windows, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(windows.schema).parquet(f"{work}/out")


def stream_weather_landing(spark, source_dir):
    """Readings per day after landing the weather stream into the weather fact once per key."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_scratch_dir(spark, "stream-weather"))
    drain_batches(read_stream(spark, source_dir, "weatherdata"), L.weather_landing_handler(wh), f"{wh.root}/_checkpoint")
    return L.readings_per_day(wh.read("fact_weather"))


def stream_booking_measures(spark, source_dir):
    """Per-flight booking measures maintained from the booking stream against the full-load flights."""
    apply_job_conf(spark)
    flights = full_load(spark, source_dir).read("fact_flight")
    work = new_scratch_dir(spark, "stream-bookings")
    handler = L.booking_measures_handler(spark, f"{work}/measures", flights)
    drain_batches(read_stream(spark, source_dir, "booking"), handler, f"{work}/checkpoint")
    return L.stored_measures(spark, f"{work}/measures")


def stream_refresh(spark, source_dir):
    """Per loaded day after loading closed days from the flight stream into an empty warehouse."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_scratch_dir(spark, "stream-refresh"))
    first, _ = _span(spark, source_dir)
    handler = RF.refresh_handler(wh, sources(spark, source_dir), first)
    drain_batches(read_stream(spark, source_dir, "flight"), handler, f"{wh.root}/_checkpoint")
    return RF.loaded_days(wh)
