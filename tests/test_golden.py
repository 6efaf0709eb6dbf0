"""The six-flight scenario through the on-disk jobs: an initial month, then daily refreshes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightmart.plans import quality as Q
from flightmart.plans import reports as R
from flightmart.warehouse import jobs
from flightmart.warehouse.store import Warehouse
from golden import golden_sources, ts


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    src = golden_sources(spark)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    runs = [jobs.initial_load(wh, src, months=1, batch_days=1, delay_hours=3).first()]
    for as_of in ("2015-07-02 03:00:00", "2015-07-03 03:00:00", "2015-07-04 03:00:00"):
        runs.append(jobs.refresh_closed_days(wh, src, ts(as_of)).first())
    return wh, src, runs


def test_runs(loaded):
    _, _, runs = loaded
    got = [
        (r.run_id, r.status, r.loaded_from_date, r.loaded_to_date, r.rows_fact_flight, r.rows_fact_booking_by_flight,
         r.rows_fact_daily_airport_traffic, r.rows_fact_weather)
        for r in runs
    ]
    assert got == [
        (1, "SUCCESS", dt.date(2015, 6, 1), dt.date(2015, 6, 30), 2, 2, 4, 1),
        (2, "SUCCESS", dt.date(2015, 7, 1), dt.date(2015, 7, 1), 2, 1, 3, 1),
        (3, "SUCCESS", dt.date(2015, 7, 2), dt.date(2015, 7, 2), 1, 1, 2, 0),
        (4, "SKIPPED", None, None, 0, 0, 0, 0),
    ]


def test_traffic(loaded):
    wh, _, _ = loaded
    rows = wh.read("fact_daily_airport_traffic").orderBy("date_key", "airport_id").collect()
    got = [
        (r.date_key, r.airport_id, r.departure_flights, r.arrival_flights, r.departure_bookings, r.arrival_bookings,
         r.departure_revenue, r.arrival_revenue)
        for r in rows
    ]
    z = Decimal("0.00")
    assert got == [
        (20150601, 1, 1, 0, 2, 0, Decimal("200.01"), z),
        (20150601, 2, 0, 1, 0, 2, z, Decimal("200.01")),
        (20150630, 2, 1, 0, 2, 0, Decimal("249.99"), z),
        (20150701, 1, 1, 0, 1, 0, Decimal("24.99"), z),
        (20150701, 3, 1, 2, 0, 3, z, Decimal("274.98")),
        (20150702, 1, 0, 1, 0, 1, z, Decimal("300.00")),
        (20150702, 4, 1, 1, 1, 0, Decimal("300.00"), z),
    ]


def test_airport_reports(loaded):
    wh, _, _ = loaded
    traffic, airports = wh.read("fact_daily_airport_traffic"), wh.read("dim_airport")
    r1 = [(r.airport_label, r.total_flights, r.total_bookings, r.total_revenue) for r in R.top_airports_by_traffic(traffic, airports).collect()]
    assert r1 == [
        ("AAA - Alpha", 3, 4, Decimal("525.00")),
        ("CCC - Cedar", 3, 3, Decimal("274.98")),
        ("KBBB - Bravo", 2, 4, Decimal("450.00")),
    ]
    r2 = [r.airport_name for r in R.top_airports_by_revenue(traffic, airports).collect()]
    assert r2 == ["Alpha", "Bravo", "Cedar"]
    r3 = [tuple(r) for r in R.top_countries_by_revenue(traffic, airports).collect()]
    assert r3 == [("Xland", 3.0, 2.0, 5.0, 8.0, 975.0), ("Yland", 1.0, 2.0, 3.0, 3.0, 274.98)]


def test_airline_and_month_reports(loaded):
    wh, _, _ = loaded
    ff, fb, dl = wh.read("fact_flight"), wh.read("fact_booking_by_flight"), wh.read("dim_airline")
    r4 = [tuple(r) for r in R.top_airlines_by_revenue(ff, fb, dl).collect()]
    assert r4 == [
        ("Ace Air", "A1", 3, 5.0, 750.0, 150.0, 95.0, 41.67),
        ("Blue Air", "B2", 1, 1.0, 24.99, 24.99, 60.0, 12.5),
    ]
    r5 = [(r.month_name, r.month_start_date, r.flights, r.bookings, r.revenue, r.revenue_per_booking, r.avg_duration_minutes)
          for r in R.monthly_revenue_trend(ff, fb).collect()]
    assert r5 == [
        ("June", dt.date(2015, 6, 1), 2, 4.0, 450.0, 112.5, 112.5),
        ("July", dt.date(2015, 7, 1), 2, 2.0, 324.99, 162.5, 60.0),
    ]
    r6 = sorted((r.price_range_label, r.flights, r.bookings, r.revenue) for r in R.price_range_distribution(fb).collect())
    assert r6 == [("0-24", 1, 1.0, 24.99), ("100-124", 1, 2.0, 200.01), ("125-149", 1, 2.0, 249.99), ("300-324", 1, 1.0, 300.0)]
    r7 = [(r.airline_name, r.revenue_share_pct) for r in R.airline_revenue_share(ff, fb, dl).collect()]
    assert r7 == [("Ace Air", 96.78), ("Blue Air", 3.22)]


def test_validation_queries(loaded):
    wh, src, _ = loaded
    control = wh.read("etl_control")
    assert Q.flight_coverage(wh.read("fact_flight")).first().dw_flights == 5
    assert Q.source_window_count(src.flight, control).first()[0] == 6
    assert Q.missing_flights(src.flight, wh.read("fact_flight"), control).first()[0] == 1
    assert [tuple(r) for r in Q.missing_flights_by_day(src.flight, wh.read("fact_flight"), control).collect()] == [
        (dt.date(2015, 7, 2), 1)
    ]
    assert tuple(Q.booking_totals(wh.read("fact_booking_by_flight")).first()) == (4, 6, Decimal("774.99"))


def test_control_and_status(loaded):
    wh, _, _ = loaded
    status = R.etl_current_status(wh.read("etl_control")).first()
    assert status.last_loaded_date == dt.date(2015, 7, 2)
    assert status.last_status == "SKIPPED"
    assert status.as_of == ts("2015-07-04 03:00:00")
    history = R.etl_run_history(wh.read("etl_run_log")).collect()
    assert [h.run_id for h in history] == [1, 2, 3, 4]
    assert all(h.duration_seconds is not None and h.duration_seconds >= 0 for h in history)


def test_constraints_hold(loaded):
    wh, _, _ = loaded
    bad = Q.constraint_audit(wh.tables()).where(F.col("violations") > 0).collect()
    assert bad == []


def test_a_null_is_reported_in_every_table(loaded):
    wh, _, _ = loaded
    tables = {"dim_date": "day_name", "dim_airline": "iata", "dim_airplane": "type_id", "dim_route": "route_label",
              "etl_control": "batch_days", "source_business_day_status": "source_flights", "etl_run_log": "started_at"}
    seeded = {name: wh.read(name).limit(1).withColumn(column, F.lit(None)) for name, column in tables.items()}
    found = Q.constraint_audit(seeded).where("rule like 'not null%' and violations = 1").collect()
    assert {r["table"] for r in found} == set(tables)


def test_replay_changes_nothing(loaded, spark, tmp_path):
    _, src, _ = loaded
    wh = Warehouse(spark, str(tmp_path / "replay"))
    jobs.load_range(wh, src, "2015-06-01", "2015-07-02")
    before = {n: sorted(map(tuple, wh.read(n).drop("updated_at").collect())) for n in ("fact_flight", "fact_booking_by_flight", "fact_daily_airport_traffic", "fact_weather", "dim_route")}
    counts = jobs.load_range(wh, src, "2015-06-01", "2015-06-30")
    assert counts.as_row() == {c: 0 for c in jobs.COUNT_COLUMNS}
    after = {n: sorted(map(tuple, wh.read(n).drop("updated_at").collect())) for n in before}
    assert before == after


def test_incremental_equals_bulk(loaded, spark, tmp_path):
    demo, src, _ = loaded
    bulk = Warehouse(spark, str(tmp_path / "bulk"))
    jobs.load_range(bulk, src, "2015-06-01", "2015-07-02")
    names = list(Q.FACT_COMPARE)
    diff = Q.compare_facts({n: demo.read(n) for n in names}, {n: bulk.read(n) for n in names}).collect()
    assert all(r.rows_only_incremental == 0 and r.rows_only_bulk == 0 and r.rows_differing == 0 for r in diff)
