"""Variations of the six-flight scenario that pin down single rules. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flightmart.plans import quality as Q
from flightmart.plans import reports as R
from flightmart.warehouse import jobs
from flightmart.warehouse.store import Warehouse
from golden import AIRPORTS, BOOKINGS, FLIGHTS, WEATHER, golden_sources, ts


def _initial(spark, tmp_path, **kw):
    src = golden_sources(spark, **kw)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.initial_load(wh, src, months=1, batch_days=1, delay_hours=3)
    return wh, src


def test_month_start_is_first_booked_day(spark, tmp_path):
    wh, src = _initial(spark, tmp_path, bookings=[b for b in BOOKINGS if b[1] != 102])
    for as_of in ("2015-07-02 03:00:00", "2015-07-03 03:00:00"):
        jobs.refresh_closed_days(wh, src, ts(as_of))
    july = [r for r in R.monthly_revenue_trend(wh.read("fact_flight"), wh.read("fact_booking_by_flight")).collect() if r.month == 7]
    assert july[0].month_start_date == dt.date(2015, 7, 2)


def test_weather_kept_when_last_days_have_no_flights(spark, tmp_path):
    weather = WEATHER + [(dt.date(2015, 6, 30),) + WEATHER[0][1:]]
    wh, _ = _initial(spark, tmp_path, flights=[f for f in FLIGHTS if f[0] != 101], weather=weather)
    assert wh.read("fact_weather").where(F.col("date_key") == 20150630).count() == 1


def test_one_hour_delay_closes_at_one(spark):
    src = golden_sources(spark)
    at = {r.business_date: r.status for r in jobs.business_day_status_frame(src.flight, src.weatherdata, ts("2015-07-02 00:59:59"), 1).collect()}
    assert at[dt.date(2015, 7, 1)] == "OPEN"
    at = {r.business_date: r for r in jobs.business_day_status_frame(src.flight, src.weatherdata, ts("2015-07-02 01:00:00"), 1).collect()}
    assert at[dt.date(2015, 7, 1)].status == "CLOSED"
    assert at[dt.date(2015, 7, 1)].closed_at == ts("2015-07-02 01:00:00")
    assert at[dt.date(2015, 7, 2)].status == "OPEN" and at[dt.date(2015, 7, 2)].closed_at is None


def test_replay_of_june_keeps_next_day_departures(spark, tmp_path):
    wh, src = _initial(spark, tmp_path)
    for as_of in ("2015-07-02 03:00:00", "2015-07-03 03:00:00"):
        jobs.refresh_closed_days(wh, src, ts(as_of))
    before = sorted(map(tuple, wh.read("fact_daily_airport_traffic").collect()))
    jobs.load_range(wh, src, "2015-06-01", "2015-06-30")
    assert sorted(map(tuple, wh.read("fact_daily_airport_traffic").collect())) == before


def test_changed_price_counts_one_changed_row(spark, tmp_path):
    wh, _ = _initial(spark, tmp_path)
    changed = [(b[0], b[1], b[2], b[3], Decimal("100.05")) if b[0] == 1 else b for b in BOOKINGS]
    counts = jobs.load_range(wh, golden_sources(spark, bookings=changed), "2015-06-01", "2015-06-30")
    assert counts.rows_fact_booking_by_flight == 1 and counts.rows_fact_flight == 0


def test_failure_is_logged_and_retry_completes(spark, tmp_path):
    wh, src = _initial(spark, tmp_path)
    # A made-up fault: the booking source fails after flights are written.
    broken = src.with_table("booking", src.booking.withColumn("price", F.raise_error(F.lit("lost")).cast("decimal(10,2)")))
    try:
        jobs.refresh_closed_days(wh, broken, ts("2015-07-02 03:00:00"))
        raise AssertionError("the refresh should fail")
    except Exception as exc:
        assert "lost" in str(exc)
    assert wh.read("etl_control").first().last_loaded_date == dt.date(2015, 6, 30)
    runs = jobs.retry_after_failure(wh, src, ts("2015-07-02 03:00:00")).collect()
    assert [(r.status, r.loaded_from_date) for r in runs] == [("FAILED", dt.date(2015, 7, 1)), ("SUCCESS", dt.date(2015, 7, 1))]
    clean = Warehouse(spark, str(tmp_path / "clean"))
    jobs.initial_load(clean, src, months=1, batch_days=1, delay_hours=3)
    jobs.refresh_closed_days(clean, src, ts("2015-07-02 03:00:00"))
    for name in ("fact_flight", "fact_booking_by_flight", "fact_daily_airport_traffic", "fact_weather", "dim_route"):
        assert sorted(map(tuple, wh.read(name).collect())) == sorted(map(tuple, clean.read(name).collect())), name


def test_country_spelling_is_exact(spark, tmp_path):
    from flightmart.operators import dimensions as dims
    from flightmart.sources.schemas import SOURCE_SCHEMAS

    src = golden_sources(spark)
    geo = spark.createDataFrame(
        [(1, "Aville", "Xland", Decimal("10"), Decimal("20")), (2, "Btown", "XLAND", Decimal("30"), Decimal("40")),
         (3, "Cport", "Yland", Decimal("50"), Decimal("60"))],
        SOURCE_SCHEMAS["airport_geo"],
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_range(wh, src.with_table("airport_geo", geo), "2015-06-01", "2015-07-02")
    countries = {r.country for r in R.top_countries_by_revenue(wh.read("fact_daily_airport_traffic"), wh.read("dim_airport")).collect()}
    assert countries == {"Xland", "XLAND", "Yland"}


def test_new_airport_gets_next_key(spark, tmp_path):
    wh, src = _initial(spark, tmp_path)
    airports = AIRPORTS + [(0, "ZZZ", "KZZZ", "Zero")]
    jobs.load_range(wh, golden_sources(spark, airports=airports), "2015-07-01", "2015-07-01")
    keys = {r.airport_id: r.airport_key for r in wh.read("dim_airport").collect()}
    assert keys == {1: 1, 2: 2, 3: 3, 4: 4, 0: 5}


def test_three_month_start_marks_past_the_data(spark, tmp_path):
    src = golden_sources(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.initial_load(wh, src, months=3, batch_days=1, delay_hours=3)
    assert wh.read("etl_control").first().last_loaded_date == dt.date(2015, 8, 31)
    run = jobs.refresh_closed_days(wh, src, ts("2015-09-02 03:00:00")).first()
    assert run.status == "SKIPPED"
    assert R.etl_current_status(wh.read("etl_control")).first().closed_days_waiting == -60


def test_arrival_before_calendar_is_dropped(spark, tmp_path):
    flights = [(100, "A10100", 1, 2, ts("2015-06-01 08:00:00"), ts("2015-05-31 09:30:00"), 1, 10)] + FLIGHTS[1:]
    wh, src = _initial(spark, tmp_path, flights=flights)
    assert wh.read("fact_flight").where("flight_id = 100").count() == 0
    assert Q.missing_flights(src.flight, wh.read("fact_flight"), wh.read("etl_control")).first()[0] == 1


def test_null_iata_is_stored_and_relabels(spark, tmp_path):
    wh, _ = _initial(spark, tmp_path)
    airports = [(1, None, "KAAA", "Alpha")] + AIRPORTS[1:]
    jobs.load_range(wh, golden_sources(spark, airports=airports), "2015-06-01", "2015-06-30")
    row = wh.read("dim_airport").where("airport_id = 1").first()
    assert row.iata is None and row.airport_label == "KAAA - Alpha"


def test_replacing_a_range_with_nothing_removes_it(spark, tmp_path):
    wh, _ = _initial(spark, tmp_path)
    empty = wh.read("fact_daily_airport_traffic").limit(0)
    jobs.replace_traffic_range(wh, empty, "2015-06-01", "2015-06-30")
    left = {r.date_key for r in wh.read("fact_daily_airport_traffic").collect()}
    assert left == {20150701}


def test_refresh_rejects_missing_control(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "empty"))
    try:
        jobs.refresh_closed_days(wh, golden_sources(spark), ts("2015-07-02 03:00:00"))
        raise AssertionError("expected a rejection")
    except jobs.LoadRejected:
        pass
    try:
        jobs.initial_load(wh, golden_sources(spark), batch_days=0)
        raise AssertionError("expected a rejection")
    except jobs.LoadRejected:
        pass


def test_collation_option_merges_spellings(spark, tmp_path):
    from flightmart.sources.schemas import SOURCE_SCHEMAS

    src = golden_sources(spark)
    geo = spark.createDataFrame(
        [(1, "Aville", "Xland", Decimal("10"), Decimal("20")), (2, "Btown", "XLAND", Decimal("30"), Decimal("40")),
         (3, "Cport", "Yland", Decimal("50"), Decimal("60"))],
        SOURCE_SCHEMAS["airport_geo"],
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_range(wh, src.with_table("airport_geo", geo), "2015-06-01", "2015-07-02")
    rows = R.top_countries_by_revenue(wh.read("fact_daily_airport_traffic"), wh.read("dim_airport"), collation="UNICODE_CI_AI").collect()
    assert len(rows) == 2
