"""Load jobs: one window, the initial load, closed-day refreshes, catch-up and retry.

A job is a sequence of DataFrame writes issued from the driver, in order
where one reads what another wrote and on worker threads where it does not;
the work inside each write runs in parallel tasks. Every write is idempotent:
flights and weather are insert-only by key, booking measures are upserted per
flight into the window's partitions, traffic is replaced over its date range
and dimensions are merged by natural key. The high-water mark in the control
row moves last, so a job that stops midway is simply run again.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from bisect import bisect_left
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from flightmart.functions.dates import add_months, as_date, as_timestamp, date_key_of, dim_date, key_to_date
from flightmart.operators import dimensions as dims
from flightmart.operators import facts
from flightmart.operators.keys import assign_keys
from flightmart.operators.merge import insert_missing, load_metrics, upsert
from flightmart.sources.scan import Sources, date_in_window
from flightmart.warehouse.store import TABLE_SCHEMAS, WAREHOUSE_TABLES, Warehouse, one_row

DEFAULT_PIPELINE = "flightmart_closed_day"


COUNT_COLUMNS = [
    "rows_fact_flight",
    "rows_fact_booking_by_flight",
    "rows_fact_daily_airport_traffic",
    "rows_fact_weather",
]


# Flight ids are broadcast up to this many; larger sets are shuffled.
BROADCAST_IDS = 1_000_000

log = logging.getLogger("flightmart.jobs")


@contextmanager
def _step(name: str):
    started = time.perf_counter()
    yield
    log.info("%s took %.2fs", name, time.perf_counter() - started)


class LoadRejected(ValueError):
    """A job refused to start: no control row, no source rows or a bad setting."""


@dataclass(frozen=True)
class LoadCounts:
    rows_fact_flight: int
    rows_fact_booking_by_flight: int
    rows_fact_daily_airport_traffic: int
    rows_fact_weather: int

    def as_row(self) -> dict:
        return {c: getattr(self, c) for c in COUNT_COLUMNS}


def _observed_count(df: DataFrame, condition=None) -> tuple[DataFrame, Observation]:
    obs = Observation()
    measure = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.observe(obs, measure.cast("bigint").alias("n")), obs


def _obs_value(obs: Observation) -> int:
    return int(obs.get.get("n") or 0)


def merge_dimension(wh: Warehouse, name: str, batch: DataFrame) -> tuple[DataFrame, int]:
    """Upsert a dimension by natural key; stored members keep their surrogate keys.

    Returns the stored dimension and how many members were inserted. An exact
    count of new and changed members comes first; when both are zero the
    stored dimension is already current and nothing is written.
    """
    natural, _ = dims.DIM_KEYS[name]
    stored = wh.read(name) if wh.exists(name) else None
    if stored is not None:
        change = load_metrics(stored, batch, natural, [c for c in batch.columns if c not in natural]).first()
        if change["inserted"] == 0 and change["changed"] == 0:
            return stored, 0
        inserted = int(change["inserted"])
    else:
        inserted = batch.count()
    wh.replace(name, dims.upsert_dimension(name, stored, batch).drop("change_type"))
    return wh.read(name), inserted


def add_routes(wh: Warehouse, flight: DataFrame, airport: DataFrame, end) -> DataFrame:
    """Insert routes of flights departing up to ``end`` not yet stored; stored routes never change.

    New pairs are found on the two key columns first; only those are
    labelled and keyed after the stored maximum.
    """
    keys = ["from_airport_id", "to_airport_id"]
    stored = wh.read("dim_route") if wh.exists("dim_route") else None
    pairs = dims.route_pairs(flight, end)
    if stored is not None:
        pairs = pairs.join(stored.select(*keys), keys, "left_anti")
    fresh = dims.label_routes(pairs, airport).checkpoint(eager=True)
    if stored is not None and fresh.isEmpty():
        return stored
    keyed = assign_keys(stored, fresh, keys, "route_key")
    wh.append("dim_route", keyed.select("route_key", *fresh.columns))
    return wh.read("dim_route")


@dataclass(frozen=True)
class SourceWindow:
    """What the source flights of a window of departure dates reach, dropped ones included."""

    rows: int
    first_id: int
    last_id: int
    arrivals: list[Row]

    def horizon(self, end: dt.date) -> dt.date:
        """The later of ``end`` and the last arrival date."""
        return max([end, *[day["last"] for day in self.arrivals]])


def _source_window(flight: DataFrame) -> SourceWindow:
    """One pass over the window's flights; the driver gets one row per departure date."""
    arrival = F.to_date("arrival")
    days = flight.groupBy(F.to_date("departure").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("flight_id").alias("lo"), F.max("flight_id").alias("hi"),
        F.min(arrival).alias("first"), F.max(arrival).alias("last"),
    ).collect()
    return SourceWindow(sum(d["n"] for d in days), min((d["lo"] for d in days), default=0), max((d["hi"] for d in days), default=0), days)


def _date_of(key: int) -> dt.date:
    return dt.datetime.strptime(str(key), "%Y%m%d").date()


def _checked(ids: DataFrame, rows: int) -> DataFrame:
    """``ids``, broadcast when there are few enough of them."""
    return F.broadcast(ids) if rows <= BROADCAST_IDS else ids


def load_range(wh: Warehouse, sources: Sources, start, end, merge_dimensions: bool = True) -> LoadCounts:
    """Load or replay the departure window ``[start, end]``; returns rows inserted plus changed per fact.

    Order: arrival horizon, then dimensions, flights, booking measures and
    traffic in turn, while worker threads load the calendar (needed before
    flights) and the weather. Replaying a window over unchanged sources
    writes nothing new and returns zeros. ``merge_dimensions=False`` reuses the
    stored airport, airline and airplane dimensions, for a caller that merged
    them from the same source snapshot already; new routes are always added.
    """
    start, end = as_date(start), as_date(end)
    with _step("horizon"):
        window = _source_window(sources.flight.where(date_in_window(F.col("departure"), start, end)))
        horizon = window.horizon(end)
    # The calendar and the weather depend on no other step; their small jobs
    # run beside the flight chain instead of leaving the cluster idle.
    with ThreadPoolExecutor(max_workers=2, thread_name_prefix="load-range") as pool:
        weather_job = pool.submit(_load_weather, wh, sources, start, end)
        calendar_job = pool.submit(_load_calendar, wh, start, horizon)
        rows_flight, rows_booking, rows_traffic = _load_flight_chain(
            wh, sources, start, end, horizon, window, calendar_job, merge_dimensions
        )
        rows_weather = weather_job.result()
    return LoadCounts(rows_flight, rows_booking, rows_traffic, rows_weather)


def _load_calendar(wh: Warehouse, start: dt.date, horizon: dt.date) -> DataFrame:
    """Insert the days of ``[start, horizon]`` missing from ``dim_date``; returns the stored calendar."""
    with _step("calendar"):
        stored_days = wh.read("dim_date") if wh.exists("dim_date") else None
        days = dim_date(wh.spark, start, horizon)
        if stored_days is not None:
            days = days.join(stored_days.select("date_key"), "date_key", "left_anti")
        if not days.isEmpty():
            wh.append("dim_date", days)
        return wh.read("dim_date")


def _load_weather(wh: Warehouse, sources: Sources, start: dt.date, end: dt.date) -> int:
    """Insert the window's weather readings not yet stored; returns how many."""
    lo, hi = date_key_of(start), date_key_of(end)
    with _step("fact_weather"):
        readings = facts.fact_weather(sources.weatherdata, start, end)
        stored_weather = wh.read("fact_weather").where(F.col("date_key").between(lo, hi))
        new_weather, obs = _observed_count(insert_missing(stored_weather, readings, ["date_key", "weather_time", "station"]))
        wh.append("fact_weather", new_weather)
        return _obs_value(obs)


def _current_dimensions(wh: Warehouse, sources: Sources, merge: bool, end: dt.date) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Airlines, airplanes and routes with their keys, after merging the sources into the stored dimensions."""
    with _step("dimensions"):
        if not merge and wh.exists("dim_airport"):
            airport, airline, airplane = wh.read("dim_airport"), wh.read("dim_airline"), wh.read("dim_airplane")
            return airline, airplane, add_routes(wh, sources.flight, airport, end)
        with ThreadPoolExecutor(max_workers=1, thread_name_prefix="dimensions") as pool:
            fleet = dims.dim_airplane(sources.airplane, sources.airplane_type, sources.airline)
            airplane_job = pool.submit(merge_dimension, wh, "dim_airplane", fleet)
            airport, _ = merge_dimension(wh, "dim_airport", dims.dim_airport(sources.airport, sources.airport_geo))
            airline, _ = merge_dimension(wh, "dim_airline", dims.dim_airline(sources.airline, airport))
            route = add_routes(wh, sources.flight, airport, end)
            airplane, _ = airplane_job.result()
    return airline, airplane, route


def _not_stored(wh: Warehouse, flights: DataFrame, ids: DataFrame, window: SourceWindow) -> DataFrame:
    """Rows of ``flights`` whose id is in no stored partition, so that a flight's first version stays.

    ``ids`` are the window's flight ids. Of the stored flights only the id
    column is read, within the window's range of ids, and a small window is
    brought to them instead of shuffling all of them.
    """
    stored = wh.read("fact_flight").select("flight_id").where(F.col("flight_id").between(window.first_id, window.last_id))
    return flights.join(stored.join(_checked(ids, window.rows), "flight_id", "left_semi"), "flight_id", "left_anti")


def _widen_arrival_spans(wh: Warehouse, arrivals: list[Row]) -> None:
    """Note how far flights of each departure date reach, before the flights themselves are stored.

    The table holds one row per departure date. A span that is too wide, after
    a load that stopped, only makes later loads read more.
    """
    spans = {r["departure_date_key"]: (r["first_arrival_key"], r["last_arrival_key"]) for r in wh.read("flight_arrival_span").collect()}
    widened = dict(spans)
    for day in arrivals:
        key, first, last = date_key_of(day["day"]), date_key_of(day["first"]), date_key_of(day["last"])
        known = widened.get(key, (first, last))
        widened[key] = (min(first, known[0]), max(last, known[1]))
    if widened != spans:
        rows = [(key, first, last) for key, (first, last) in sorted(widened.items())]
        wh.replace("flight_arrival_span", wh.spark.createDataFrame(rows, TABLE_SCHEMAS["flight_arrival_span"]).coalesce(1))


def partitions_touching(wh: Warehouse, date_keys: list[int]) -> list[int]:
    """Departure dates with stored flights that may depart or arrive on one of the dates."""
    wanted = sorted(date_keys)

    def reached(first: int, last: int) -> bool:
        at = bisect_left(wanted, first)
        return at < len(wanted) and wanted[at] <= last

    return [
        r["departure_date_key"]
        for r in wh.read("flight_arrival_span").collect()
        if reached(r["departure_date_key"], r["departure_date_key"]) or reached(r["first_arrival_key"], r["last_arrival_key"])
    ]


def _load_flight_chain(
    wh: Warehouse, sources: Sources, start: dt.date, end: dt.date, horizon: dt.date, window: SourceWindow, calendar_job,
    merge_dimensions: bool,
) -> tuple[int, int, int]:
    """Dimensions, flights, booking measures and traffic of one window, in that order."""
    lo, hi = date_key_of(start), date_key_of(end)
    airline, airplane, route = _current_dimensions(wh, sources, merge_dimensions, end)
    calendar = calendar_job.result()
    with _step("fact_flight"):
        window_flights = facts.fact_flight(sources.flight, airline, airplane, route, calendar, start, end)
        ids = sources.flight.where(date_in_window(F.col("departure"), start, end)).select("flight_id")
        new_flights, obs = _observed_count(_not_stored(wh, window_flights, ids, window))
        _widen_arrival_spans(wh, window.arrivals)
        wh.append("fact_flight", new_flights)
        rows_flight = _obs_value(obs)

    with _step("fact_booking_by_flight"):
        in_window = wh.read("fact_flight").where(F.col("departure_date_key").between(lo, hi))
        reach = in_window.agg(F.count(F.lit(1)).alias("n"), F.min("arrival_date_key").alias("first")).first()
        batch = facts.fact_booking_by_flight(sources.booking, in_window, _checked(in_window.select("flight_id"), reach["n"]))
        stored_bookings = wh.read("fact_booking_by_flight").where(F.col("departure_date_key").between(lo, hi))
        merged = upsert(stored_bookings, batch, ["flight_id"], facts.MEASURES).checkpoint(eager=True)
        changed, obs = _observed_count(merged, F.col("change_type").isin("inserted", "updated"))
        wh.replace_partitions("fact_booking_by_flight", changed.drop("change_type"), materialise=False)
        rows_booking = _obs_value(obs)

    with _step("fact_daily_airport_traffic"):
        # Some flights arrive on a day before their departure; their traffic is rebuilt as well.
        first_day = min(start, _date_of(reach["first"] or lo))
        dates = [date_key_of(first_day + dt.timedelta(days=k)) for k in range((horizon - first_day).days + 1)]
        reaching = F.col("departure_date_key").isin(partitions_touching(wh, dates))
        flights, bookings = wh.read("fact_flight").where(reaching), wh.read("fact_booking_by_flight").where(reaching)
        new_traffic = facts.fact_daily_airport_traffic(flights, bookings, first_day, horizon)
        rows_traffic = replace_traffic_range(wh, new_traffic, first_day, horizon)
    return rows_flight, rows_booking, rows_traffic


def replace_traffic_range(wh: Warehouse, batch: DataFrame, start, end) -> int:
    """Replace all stored traffic rows dated ``[start, end]`` with ``batch``; returns rows inserted or changed."""
    lo, hi = date_key_of(as_date(start)), date_key_of(as_date(end))
    return _replace_traffic(wh, batch, F.col("date_key").between(lo, hi))


def _replace_traffic(wh: Warehouse, batch: DataFrame, dates) -> int:
    """Replace the stored traffic rows that the condition ``dates`` selects; only their partitions are written.

    A date that loses all its rows is emptied by itself.
    """
    batch = batch.where(dates).checkpoint(eager=True)
    stored = wh.read("fact_daily_airport_traffic").where(dates)
    by_date = load_metrics(stored, batch, ["date_key", "airport_id"], facts.TRAFFIC_MEASURES, by=["date_key"]).collect()
    wh.replace_partitions("fact_daily_airport_traffic", batch, materialise=False)
    for day in by_date:
        if day["inserted"] + day["changed"] + day["unchanged"] == 0:
            wh.empty_partition("fact_daily_airport_traffic", day["date_key"])
    return int(sum(day["inserted"] + day["changed"] for day in by_date))


def backfill_late_flights(wh: Warehouse, sources: Sources, end=None) -> DataFrame:
    """Load the flights departing up to ``end`` that landed after their day was loaded.

    ``end`` is the last loaded date unless given. Loads never revisit a day, so
    flights are looked for by key: every source flight that the fact lacks is
    built by the rules of a load, and what those rules drop stays out. The
    bookings of the added flights and the traffic of the dates they touch are
    written first and the flights last, so that a job that stops midway finds
    them missing again and repeats all of it.

    Returns ``departure_date``, ``flights_added``, ``bookings_added`` and
    ``revenue_added`` of each date that gained a flight; no rows, and no writes to
    any fact, when none did.
    """
    end = _control(wh)["last_loaded_date"] if end is None else as_date(end)
    loaded = sources.flight.where(date_in_window(F.col("departure"), None, end))
    missing = loaded.join(wh.read("fact_flight").select("flight_id"), "flight_id", "left_anti").checkpoint()
    window = _source_window(missing)
    if window.rows == 0:
        return wh.spark.createDataFrame([], BACKFILLED)
    airline, airplane, route = _current_dimensions(wh, sources, True, end)
    first = min(day["day"] for day in window.arrivals)
    calendar = _load_calendar(wh, first, window.horizon(end))
    late = facts.fact_flight(missing, airline, airplane, route, calendar, None, end).checkpoint()
    touched = late.select("departure_date_key", F.explode(F.array("departure_date_key", "arrival_date_key")).alias("date")).distinct().collect()
    if not touched:
        return wh.spark.createDataFrame([], BACKFILLED)
    days, dates = {r["departure_date_key"] for r in touched}, sorted({r["date"] for r in touched})
    bookings = facts.fact_booking_by_flight(sources.booking, late, _checked(late.select("flight_id"), window.rows)).checkpoint()
    stored = wh.read("fact_booking_by_flight").where(F.col("departure_date_key").isin(days))
    wh.append("fact_booking_by_flight", bookings.join(stored.select("flight_id"), "flight_id", "left_anti"))
    reaching = F.col("departure_date_key").isin(days.union(partitions_touching(wh, dates)))
    flights = wh.read("fact_flight").where(reaching).unionByName(late)
    traffic = facts.fact_daily_airport_traffic(
        flights, wh.read("fact_booking_by_flight").where(reaching), _date_of(dates[0]), _date_of(dates[-1])
    )
    _replace_traffic(wh, traffic, F.col("date_key").isin(dates))
    _widen_arrival_spans(wh, window.arrivals)
    wh.append("fact_flight", late)
    return (
        late.select("flight_id", key_to_date(F.col("departure_date_key")).alias("departure_date"))
        .join(bookings.select("flight_id", "booking_count", "total_revenue"), "flight_id", "left")
        .groupBy("departure_date")
        .agg(
            F.count(F.lit(1)).alias("flights_added"),
            F.coalesce(F.sum("booking_count"), F.lit(0)).cast("bigint").alias("bookings_added"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue_added"),
        )
    )


BACKFILLED = "departure_date date, flights_added bigint, bookings_added bigint, revenue_added decimal(28,2)"


def apply_source_corrections(wh: Warehouse, sources: Sources, start, end) -> DataFrame:
    """Bring the loaded departure dates ``[start, end]`` in line with the sources as they are now.

    Loads keep the first version of a flight; this job takes the present one. Flights that the source no
    longer has, or that now depart outside the dates, are removed, changed ones corrected, and
    booking measures and the traffic of every date they touch computed anew. A flight that moved in from another loaded
    date leaves that date. Weather readings are only added. Departure dates without
    differences are not written. Flights are written last, so that a job that stops midway finds their
    dates different again.

    Returns per departure date whose flights or booking measures changed ``flights_removed``,
    ``flights_added``, ``bookings_change`` and ``revenue_change``.
    """
    start, end = as_date(start), as_date(end)
    window = _source_window(sources.flight.where(date_in_window(F.col("departure"), start, end)))
    airline, airplane, route = _current_dimensions(wh, sources, True, end)
    calendar = _load_calendar(wh, start, window.horizon(end))
    _load_weather(wh, sources, start, end)
    present = facts.fact_flight(sources.flight, airline, airplane, route, calendar, start, end).checkpoint()
    ids = _checked(present.select("flight_id"), window.rows)
    measures = facts.fact_booking_by_flight(sources.booking, present, ids).checkpoint()

    date = F.col("departure_date_key")
    dates = date.between(date_key_of(start), date_key_of(end))
    outside = wh.read("fact_flight").where(~dates & F.col("flight_id").between(window.first_id, window.last_id))
    left = [r[0] for r in outside.join(ids, "flight_id", "left_semi").select(date).distinct().collect()]
    compared = dates | date.isin(left)

    def corrected(name: str, rows: DataFrame) -> DataFrame:
        return rows.unionByName(wh.read(name).where(date.isin(left)).join(ids, "flight_id", "left_anti").select(*rows.columns))

    flights, bookings = corrected("fact_flight", present), corrected("fact_booking_by_flight", measures)
    stored_flights, stored_bookings = wh.read("fact_flight").where(compared), wh.read("fact_booking_by_flight").where(compared)
    flight_changes, booking_changes = _changes_by_date(stored_flights, flights), _changes_by_date(stored_bookings, bookings)
    changed = sorted({*flight_changes, *booking_changes})
    if not changed:
        return wh.spark.createDataFrame([], CORRECTED)
    sums = [
        rows.where(date.isin(changed)).select(date, (sign * F.col("booking_count")).alias("n"), (sign * F.col("total_revenue")).alias("revenue"))
        for rows, sign in ((bookings, 1), (stored_bookings, -1))
    ]
    totals = {r[0]: r for r in sums[0].unionByName(sums[1]).groupBy(date).agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")).collect()}

    ends = stored_flights.select(date, "arrival_date_key").unionByName(flights.select(date, "arrival_date_key")).where(date.isin(changed))
    touched = sorted(r[0] for r in ends.select(F.explode(F.array(date, "arrival_date_key"))).distinct().collect())
    _widen_arrival_spans(wh, window.arrivals)
    others = date.isin(partitions_touching(wh, touched)) & ~compared
    traffic = facts.fact_daily_airport_traffic(
        flights.unionByName(wh.read("fact_flight").where(others).select(*flights.columns)),
        bookings.unionByName(wh.read("fact_booking_by_flight").where(others).select(*bookings.columns)),
        _date_of(touched[0]), _date_of(touched[-1]),
    )
    _replace_traffic(wh, traffic, F.col("date_key").isin(touched))
    for name, rows, changes in (("fact_booking_by_flight", bookings, booking_changes), ("fact_flight", flights, flight_changes)):
        wh.replace_partitions(name, rows.where(date.isin(list(changes))))
        for key, change in changes.items():
            if change["inserted"] + change["changed"] + change["unchanged"] == 0:
                wh.empty_partition(name, key)

    def summary(key: int) -> tuple:
        change, total = flight_changes.get(key), totals.get(key)
        moved = (change["stored_only"], change["inserted"]) if change else (0, 0)
        return (_date_of(key), *moved, *((total["n"], total["revenue"]) if total else (0, Decimal(0))))

    return wh.spark.createDataFrame([summary(key) for key in changed], CORRECTED)


CORRECTED = "departure_date date, flights_removed bigint, flights_added bigint, bookings_change bigint, revenue_change decimal(28,2)"


def _changes_by_date(stored: DataFrame, present: DataFrame) -> dict[int, Row]:
    """How the rows per flight of each departure date differ; dates without differences are left out."""
    keys = ["flight_id", "departure_date_key"]
    counts = load_metrics(stored, present, keys, [c for c in present.columns if c not in keys], by=["departure_date_key"])
    return {r["departure_date_key"]: r for r in counts.where("inserted + changed + stored_only > 0").collect()}


def business_day_status_frame(flight: DataFrame, weatherdata: DataFrame, as_of, delay_hours: int = 3) -> DataFrame:
    """Per departure date: flight rows, weather rows, and whether the day has closed at ``as_of``.

    A day is CLOSED when it is before ``date(as_of - delay)``; it closed at the
    following midnight plus the delay. Days with weather but no flights get no row.
    """
    as_of = as_timestamp(as_of)
    cutoff = (as_of - dt.timedelta(hours=delay_hours)).date()
    flights = flight.groupBy(F.to_date("departure").alias("business_date")).agg(
        F.count(F.lit(1)).alias("source_flights")
    )
    weather = weatherdata.groupBy(F.col("log_date").alias("business_date")).agg(
        F.count(F.lit(1)).alias("source_weather_rows")
    )
    closed = F.col("business_date") < F.lit(cutoff)
    closing = F.date_add("business_date", 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    return flights.join(weather, "business_date", "left").select(
        "business_date",
        F.when(closed, F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("status"),
        F.when(closed, closing).alias("closed_at"),
        F.col("source_flights").cast("bigint").alias("source_flights"),
        F.coalesce("source_weather_rows", F.lit(0)).cast("bigint").alias("source_weather_rows"),
    )


def rebuild_business_day_status(wh: Warehouse, sources: Sources, as_of, delay_hours: int) -> DataFrame:
    """Upsert the day-status table at ``as_of`` and return its rows."""
    batch = business_day_status_frame(sources.flight, sources.weatherdata, as_of, delay_hours).withColumn(
        "updated_at", F.current_timestamp()
    )
    stored = wh.read("source_business_day_status") if wh.exists("source_business_day_status") else None
    wh.replace("source_business_day_status", upsert(stored, batch, ["business_date"]).drop("change_type").coalesce(1))
    return wh.read("source_business_day_status")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _control(wh: Warehouse) -> Row | None:
    rows = wh.read("etl_control").limit(2).collect() if wh.exists("etl_control") else []
    if len(rows) > 1:
        raise LoadRejected("the control table holds more than one row")
    return rows[0] if rows else None


def _write_control(wh: Warehouse, current: Row | None = None, **values) -> None:
    """Store the one control row with ``values`` changed.

    ``current`` is the stored row when the caller has just read it.
    """
    row = {f.name: None for f in TABLE_SCHEMAS["etl_control"].fields}
    if current is None:
        current = _control(wh)
    if current is not None:
        row.update(current.asDict())
    row.update(values)
    row["updated_at"] = dt.datetime.now(dt.timezone.utc)
    wh.replace("etl_control", one_row(wh.spark, TABLE_SCHEMAS["etl_control"], row))


def _run_row(**values) -> dict:
    row = {f.name: None for f in TABLE_SCHEMAS["etl_run_log"].fields}
    row.update({c: 0 for c in COUNT_COLUMNS}, revision=1)
    row.update(values)
    return row


def _append_run(wh: Warehouse, **values) -> dict:
    """Append a run-log row with the next run id; returns the row as written."""
    log = wh.read("etl_run_log")
    run_id = int(log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1
    row = _run_row(**{**values, "run_id": run_id, "started_at": values.get("started_at") or _now()})
    wh.append("etl_run_log", one_row(wh.spark, TABLE_SCHEMAS["etl_run_log"], row))
    return row


def _finish_run(wh: Warehouse, run: dict, status: str, message: str | None, counts: dict | None = None) -> None:
    """Log a new state of the run; its earlier states stay in the log's files."""
    run.update(counts or {}, status=status, message=message, finished_at=_now(), revision=run["revision"] + 1)
    wh.append("etl_run_log", one_row(wh.spark, TABLE_SCHEMAS["etl_run_log"], run))


@contextmanager
def _failure_logged(wh: Warehouse, run: dict):
    """Log the run FAILED if any step inside fails, and leave the mark where it is."""
    try:
        yield
    except Exception as exc:
        _finish_run(wh, run, "FAILED", str(exc))
        _write_control(wh, last_status="FAILED", last_message=str(exc))
        raise


def run_rows(wh: Warehouse, first_run: int, last_run: int | None = None) -> DataFrame:
    log = wh.read("etl_run_log").where(F.col("run_id") >= first_run)
    if last_run is not None:
        log = log.where(F.col("run_id") <= last_run)
    return log.select(
        "run_id", "status", "loaded_from_date", "loaded_to_date", *COUNT_COLUMNS
    ).orderBy("run_id")


def _source_dates(sources: Sources) -> tuple[dt.date | None, dt.date | None]:
    row = sources.flight.agg(F.min(F.to_date("departure")).alias("lo"), F.max(F.to_date("departure")).alias("hi")).first()
    return row["lo"], row["hi"]


def initial_load(
    wh: Warehouse,
    sources: Sources,
    months: int = 1,
    batch_days: int = 1,
    delay_hours: int = 3,
    pipeline: str = DEFAULT_PIPELINE,
) -> DataFrame:
    """Empty the warehouse and load the first ``months`` months of departures as run 1.

    The window runs from the earliest departure date to that date plus
    ``max(months, 1)`` months minus one day, not clamped to the sources.
    Afterwards the control row holds the mark at the window end and a clock
    at the following midnight plus the delay. Returns run 1's log row.
    """
    if batch_days < 1:
        raise LoadRejected("batch_days must be at least 1")
    months = max(int(months), 1)
    first, _ = _source_dates(sources)
    if first is None:
        raise LoadRejected("the flight source is empty")
    end = add_months(first, months) - dt.timedelta(days=1)
    as_of = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) + dt.timedelta(hours=delay_hours)
    for name in WAREHOUSE_TABLES:
        wh.empty(name)
    _write_control(
        wh,
        pipeline_name=pipeline,
        as_of=as_of,
        closed_until_date=end,
        last_loaded_date=first - dt.timedelta(days=1),
        initial_load_months=months,
        rolling_window_months=months,
        batch_days=int(batch_days),
        safety_delay_hours=int(delay_hours),
        last_status="INITIALIZING",
        last_message="initial load started",
    )
    rebuild_business_day_status(wh, sources, as_of, delay_hours)
    run = _append_run(
        wh, pipeline_name=pipeline, requested_from_date=first, requested_to_date=end,
        loaded_from_date=first, loaded_to_date=end, status="RUNNING", message="initial load",
    )
    with _failure_logged(wh, run):
        counts = load_range(wh, sources, first, end)
        _finish_run(wh, run, "SUCCESS", f"loaded {first} to {end}", counts.as_row())
        _write_control(wh, last_loaded_date=end, closed_until_date=end, last_status="SUCCESS",
                       last_message=f"initial load of {first} to {end}")
    return run_rows(wh, run["run_id"], run["run_id"])


def closed_window(control: Row, as_of, last_source_date: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(closed_until, from, to) of the next refresh at ``as_of``."""
    as_of = as_timestamp(as_of)
    delay = int(control["safety_delay_hours"])
    closed_until = min((as_of - dt.timedelta(hours=delay)).date() - dt.timedelta(days=1), last_source_date)
    last = control["last_loaded_date"]
    start = last + dt.timedelta(days=1)
    end = min(closed_until, last + dt.timedelta(days=int(control["batch_days"])))
    return closed_until, start, end


def refresh_closed_days(wh: Warehouse, sources: Sources, as_of) -> DataFrame:
    """Load up to ``batch_days`` closed days after the mark, or log a skipped run.

    ``closed_until = min(date(as_of - delay) - 1 day, last source departure date)``.
    A failure of any step is logged FAILED and leaves the mark where it was; the
    error is raised again. Returns the appended run-log row.
    """
    run_id = _refresh(wh, sources, as_of, every_window=False)
    return run_rows(wh, run_id, run_id)


def catch_up_closed_days(wh: Warehouse, sources: Sources, as_of) -> DataFrame:
    """Bring the warehouse level with all days closed at ``as_of``; returns the appended runs in order.

    The log and the control row end as after refreshing at that ``as_of`` until a
    run is skipped, but all waiting days are loaded in one pass over the sources.
    """
    first = _refresh(wh, sources, as_of, every_window=True)
    if run_rows(wh, first, first).first()["status"] != "SKIPPED":
        _refresh(wh, sources, as_of, every_window=True)
    return run_rows(wh, first)


def _refresh(wh: Warehouse, sources: Sources, as_of, every_window: bool) -> int:
    """Load the next window of closed days, or every waiting one; returns the first run's id."""
    control = _control(wh)
    if control is None:
        raise LoadRejected("no control row: run the initial load first")
    if control["batch_days"] is None or int(control["batch_days"]) < 1:
        raise LoadRejected("batch_days must be at least 1")
    _, last_source = _source_dates(sources)
    if last_source is None:
        raise LoadRejected("the flight source is empty")
    as_of = as_timestamp(as_of)
    delay = int(control["safety_delay_hours"])
    pipeline = control["pipeline_name"]
    closed_until, start, end = closed_window(control, as_of, last_source)
    if closed_until <= control["last_loaded_date"]:
        now = _now()
        run_id = _append_run(wh, pipeline_name=pipeline, status="SKIPPED", message="no closed day waiting",
                             started_at=now, finished_at=now)["run_id"]
        rebuild_business_day_status(wh, sources, as_of, delay)
        _write_control(wh, current=control, as_of=as_of, closed_until_date=closed_until, last_status="SKIPPED",
                       last_message="no closed day waiting")
        return run_id
    windows = [(start, end)]
    while every_window and end < closed_until:
        start, end = end + dt.timedelta(days=1), min(closed_until, end + dt.timedelta(days=int(control["batch_days"])))
        windows.append((start, end))
    first_run = run = _append_run(
        wh, pipeline_name=pipeline, requested_from_date=windows[0][0], requested_to_date=closed_until,
        loaded_from_date=windows[0][0], loaded_to_date=windows[0][1], status="RUNNING", message="refresh",
    )
    with _failure_logged(wh, run):
        loaded = load_range(wh, sources, windows[0][0], end)
        counts = [loaded.as_row()] if len(windows) == 1 else _window_counts(wh, windows)
        rebuild_business_day_status(wh, sources, as_of, delay)
    for (start, end), rows in zip(windows, counts, strict=True):
        message = f"loaded {start} to {end}"
        if start > windows[0][0]:
            run = _run_row(**{**run, "run_id": run["run_id"] + 1, "requested_from_date": start, "loaded_from_date": start,
                              "loaded_to_date": end, "started_at": _now(), "revision": 0})
        with _failure_logged(wh, run):
            _finish_run(wh, run, "SUCCESS", message, rows)
            _write_control(wh, current=control, as_of=as_of, closed_until_date=closed_until, last_loaded_date=end,
                           last_status="SUCCESS", last_message=message)
    return first_run["run_id"]


def _window_counts(wh: Warehouse, windows: list[tuple[dt.date, dt.date]]) -> list[dict]:
    """What loading the windows one after the other adds to each fact, from the facts that now hold them all.

    A flight changes the traffic of its origin on the day it departs and of its
    destination on the day it arrives, so a window changes as many traffic rows
    as its flights touch.
    """
    lo, hi, days = date_key_of(windows[0][0]), date_key_of(windows[-1][1]), (windows[0][1] - windows[0][0]).days + 1

    def numbered(name: str, col: str) -> DataFrame:
        number = F.floor(F.datediff(key_to_date(F.col(col)), F.lit(windows[0][0])) / days)
        return wh.read(name).where(F.col(col).between(lo, hi)).withColumn("window", number)

    flights = numbered("fact_flight", "departure_date_key")
    ends = F.array(
        F.struct(F.col("departure_date_key").alias("date"), F.col("from_airport_id").alias("airport")),
        F.struct(F.col("arrival_date_key").alias("date"), F.col("to_airport_id").alias("airport")),
    )
    loaded = {
        "rows_fact_flight": flights,
        "rows_fact_booking_by_flight": numbered("fact_booking_by_flight", "departure_date_key"),
        "rows_fact_daily_airport_traffic": flights.select("window", F.explode(ends)).distinct(),
        "rows_fact_weather": numbered("fact_weather", "date_key"),
    }
    rows = reduce(DataFrame.unionByName, [df.select("window", F.lit(name).alias("name")) for name, df in loaded.items()])
    counts = [dict.fromkeys(COUNT_COLUMNS, 0) for _ in windows]
    for r in rows.groupBy("window", "name").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["window"]][r["name"]] = r["n"]
    return counts


def mark_stopped_run_failed(wh: Warehouse) -> int | None:
    """Mark the latest run FAILED if it is still RUNNING; returns its id (or the latest FAILED one)."""
    latest = wh.read("etl_run_log").orderBy(F.col("run_id").desc()).first()
    if latest is None:
        return None
    if latest["status"] == "RUNNING":
        _finish_run(wh, latest.asDict(), "FAILED", "stopped before finishing")
    if latest["status"] in ("RUNNING", "FAILED"):
        return int(latest["run_id"])
    return None


def retry_after_failure(wh: Warehouse, sources: Sources, as_of) -> DataFrame:
    """Record a stopped run as FAILED, then rerun the refresh at the same ``as_of``.

    The mark was not moved, so the retry loads the same window; insert-only
    flights and weather, per-flight booking upserts and range-replaced traffic
    make the rerun land every row once.
    """
    stopped = mark_stopped_run_failed(wh)
    refresh_closed_days(wh, sources, as_of)
    first = stopped if stopped is not None else int(wh.read("etl_run_log").agg(F.max("run_id")).first()[0])
    return run_rows(wh, first).select("run_id", "status", "loaded_from_date", "loaded_to_date")


def demo_refresh_times(wh: Warehouse, runs: int = 3) -> list[dt.datetime]:
    """Clocks of the next ``runs`` daily refreshes after the initial load: its clock plus k days."""
    control = _control(wh)
    return [control["as_of"] + dt.timedelta(days=k) for k in range(1, runs + 1)]


def build_demo_state(wh: Warehouse, sources: Sources, refreshes: int = 3) -> Warehouse:
    """Initial load of one month in one-day batches with a 3-hour delay, then ``refreshes`` daily refreshes."""
    initial_load(wh, sources, months=1, batch_days=1, delay_hours=3)
    for as_of in demo_refresh_times(wh, refreshes):
        refresh_closed_days(wh, sources, as_of)
    return wh


def load_full_span(wh: Warehouse, sources: Sources) -> LoadCounts:
    """Load the earliest to the latest source departure date into an empty warehouse as one window."""
    for name in WAREHOUSE_TABLES:
        wh.empty(name)
    first, last = _source_dates(sources)
    if first is None:
        raise LoadRejected("the flight source is empty")
    return load_range(wh, sources, first, last)
