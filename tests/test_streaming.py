"""Streams over files that land in several batches, with restarts from the checkpoint. Rows are made up."""

import dataclasses
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flightmart.operators import facts
from flightmart.plans.quality import FACT_COMPARE, compare_facts
from flightmart.streaming import landing as L
from flightmart.streaming import refresh as RF
from flightmart.streaming.common import drain, drain_batches, read_stream
from flightmart.streaming.windows import stream_airport_hourly_departures, stream_closed_days
from flightmart.warehouse import jobs
from flightmart.warehouse.store import Warehouse
from flightmart import catalog
from golden import AIRLINES, AIRPORTS, BOOKINGS, FLIGHTS, GEO, PLANES, TYPES, WEATHER, golden_sources, ts
from sourcefiles import write_rows


def _flight(fid, dep, arr, origin=1, dest=2):
    return (fid, f"A1{fid:04d}", origin, dest, ts(dep), ts(arr), 1, 10)


def test_closed_days_emitted_once_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    import os

    os.makedirs(src)
    write_rows(src, "flight", [_flight(1, "2015-06-01 08:00:00", "2015-06-01 09:00:00"),
                               _flight(2, "2015-06-01 20:00:00", "2015-06-01 21:00:00"),
                               _flight(2, "2015-06-01 20:00:00", "2015-06-01 21:00:00"),
                               _flight(3, "2015-06-02 04:00:00", "2015-06-02 05:00:00")], "flight_1")
    query = lambda: stream_closed_days(read_stream(spark, src, "flight", max_files_per_trigger=1))
    drain(query(), f"{scratch}/out", f"{scratch}/ck")
    first = {r.window_start: r.flights for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert first == {dt.datetime(2015, 6, 1): 3}
    # A late row for 1 June lands after that day was emitted, then 3 June closes 2 June.
    write_rows(src, "flight", [_flight(4, "2015-06-01 23:00:00", "2015-06-02 00:30:00"),
                               _flight(5, "2015-06-03 05:00:00", "2015-06-03 06:00:00")], "flight_2")
    drain(query(), f"{scratch}/out", f"{scratch}/ck")
    final = {r.window_start: r.flights for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert final == {dt.datetime(2015, 6, 1): 3, dt.datetime(2015, 6, 2): 1}


def test_hourly_departures_count_copies_once(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    write_rows(src, "flight", [_flight(1, "2015-06-01 08:10:00", "2015-06-01 09:00:00"),
                               _flight(1, "2015-06-01 08:10:00", "2015-06-01 09:00:00"),
                               _flight(2, "2015-06-01 08:50:00", "2015-06-01 10:00:00"),
                               _flight(3, "2015-06-01 09:05:00", "2015-06-01 10:00:00", origin=2),
                               _flight(4, "2015-06-01 15:00:00", "2015-06-01 16:00:00")], "flight")
    drain(stream_airport_hourly_departures(read_stream(spark, src, "flight")), f"{scratch}/out", f"{scratch}/ck")
    got = sorted((r.airport_id, r.window_start.hour, r.departures) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, 8, 2), (2, 9, 1)]


def test_weather_lands_each_key_once(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    wh = Warehouse(spark, f"{scratch}/wh")
    write_rows(src, "weatherdata", WEATHER[:2] + WEATHER[:1], "weatherdata_1")
    handler = L.weather_landing_handler(wh)
    drain_batches(read_stream(spark, src, "weatherdata"), handler, f"{scratch}/ck")
    write_rows(src, "weatherdata", WEATHER, "weatherdata_2")
    drain_batches(read_stream(spark, src, "weatherdata"), handler, f"{scratch}/ck")
    stored = wh.read("fact_weather")
    assert stored.count() == 3
    assert stored.groupBy("date_key", "weather_time", "station").count().where("count > 1").count() == 0


def test_booking_measures_count_each_row_once(spark, scratch):
    import os

    src = golden_sources(spark)
    flights = spark.createDataFrame([(100, 20150601), (101, 20150630), (102, 20150701)], "flight_id bigint, departure_date_key int")
    folder = f"{scratch}/src"
    os.makedirs(folder)
    path = f"{scratch}/measures"
    write_rows(folder, "booking", BOOKINGS[:3], "booking_1")
    handler = L.booking_measures_handler(spark, path, flights)
    drain_batches(read_stream(spark, folder, "booking"), handler, f"{scratch}/ck")
    write_rows(folder, "booking", BOOKINGS[3:], "booking_2")
    drain_batches(read_stream(spark, folder, "booking"), handler, f"{scratch}/ck")
    # Replaying an already applied batch changes nothing.
    batch = spark.createDataFrame(BOOKINGS[3:], src.booking.schema)
    last = spark.read.parquet(path).agg(F.max("applied_batch")).first()[0]
    L.apply_booking_batch(spark, path, flights, batch, last)
    got = sorted(tuple(r) for r in L.stored_measures(spark, path).collect())
    expected = facts.fact_booking_by_flight(src.booking, flights.withColumn("airline_key", F.lit(1)).withColumn("airline_id", F.lit(1)).withColumn("route_key", F.lit(1)))
    assert got == sorted(tuple(r) for r in expected.select("flight_id", *facts.MEASURES).collect())


def test_stream_refresh_equals_catch_up(spark, scratch):
    import os

    folder = f"{scratch}/src"
    os.makedirs(folder)
    flights = [f for f in FLIGHTS if f[0] != 100]
    write_rows(folder, "flight", flights[:2], "flight_1")
    src = golden_sources(spark, flights=flights)
    wh = Warehouse(spark, f"{scratch}/wh")
    handler = RF.refresh_handler(wh, src)
    drain_batches(read_stream(spark, folder, "flight", max_files_per_trigger=1), handler, f"{scratch}/ck")
    write_rows(folder, "flight", flights[2:], "flight_2")
    drain_batches(read_stream(spark, folder, "flight", max_files_per_trigger=1), handler, f"{scratch}/ck")
    got = sorted(tuple(r) for r in RF.loaded_days(wh).collect())
    bulk = Warehouse(spark, f"{scratch}/bulk")
    jobs.load_range(bulk, src, "2015-06-30", "2015-07-01")
    assert got == sorted(tuple(r) for r in RF.loaded_days(bulk).collect())
    assert wh.read("etl_control").first().last_loaded_date == dt.date(2015, 7, 1)


def test_catch_up_loads_every_day_up_to_the_last_departure(spark, scratch, monkeypatch):
    flights = [*FLIGHTS, _flight(106, "2015-07-08 08:00:00", "2015-07-08 09:00:00")]
    src = golden_sources(spark, flights=flights, bookings=[*BOOKINGS, (8, 106, "1A", 508, Decimal("10.00"))])
    for field in dataclasses.fields(src):
        src.table(field.name).write.parquet(f"{scratch}/{field.name}.parquet")
    used, catch_up = [], jobs.catch_up_closed_days
    monkeypatch.setattr(jobs, "catch_up_closed_days", lambda wh, *args: used.append(wh) or catch_up(wh, *args))
    runs = catalog.catch_up_closed_days(spark, scratch).collect()
    assert [r.status for r in runs] == ["SUCCESS"] * 8 + ["SKIPPED"]
    assert runs[-2].loaded_to_date == dt.date(2015, 7, 8)
    bulk = Warehouse(spark, f"{scratch}/bulk")
    jobs.load_range(bulk, src, "2015-06-01", "2015-07-08")
    differences = compare_facts(*({n: wh.read(n) for n in FACT_COMPARE} for wh in (used[0], bulk))).collect()
    assert all(tuple(r)[1:] == (0, 0, 0) for r in differences)


def test_a_folder_table_streams_like_a_file_and_may_close_no_day(spark, scratch):
    import os

    os.makedirs(f"{scratch}/src/flight.parquet")
    write_rows(f"{scratch}/src/flight.parquet", "flight", [_flight(1, "2015-06-01 08:00:00", "2015-06-01 09:00:00")], "part-0")
    assert catalog.stream_closed_days(spark, f"{scratch}/src").count() == 0
    write_rows(f"{scratch}/src/flight.parquet", "flight", [_flight(2, "2015-06-03 08:00:00", "2015-06-03 09:00:00")], "part-1")
    assert [r.flights for r in catalog.stream_closed_days(spark, f"{scratch}/src").collect()] == [1]
