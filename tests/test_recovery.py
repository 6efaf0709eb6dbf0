"""Loads that stop midway, days loaded together, and flights that land late. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart.plans.quality import FACT_COMPARE, compare_facts
from flightmart.warehouse import jobs
from flightmart.warehouse.store import Warehouse
from golden import AIRPORTS, BOOKINGS, FLIGHTS, golden_sources, ts

LATER = ts("2015-07-03 03:00:00")


def _started(spark, root, **tables):
    src = golden_sources(spark, **tables)
    wh = Warehouse(spark, str(root))
    jobs.initial_load(wh, src, months=1, batch_days=1, delay_hours=3)
    return wh, src


def _same_facts(a, b):
    rows = compare_facts(*({n: wh.read(n) for n in FACT_COMPARE} for wh in (a, b))).collect()
    return all(tuple(r)[1:] == (0, 0, 0) for r in rows)


def test_days_loaded_together_are_logged_like_single_refreshes(spark, tmp_path):
    together, src = _started(spark, tmp_path / "together")
    single, _ = _started(spark, tmp_path / "single")
    runs = [tuple(r) for r in jobs.catch_up_closed_days(together, src, LATER).collect()]
    assert runs == [tuple(jobs.refresh_closed_days(single, src, LATER).first()) for _ in range(3)]
    assert [r[1] for r in runs] == ["SUCCESS", "SUCCESS", "SKIPPED"]
    assert _same_facts(together, single)
    assert together.read("etl_control").drop("updated_at").first() == single.read("etl_control").drop("updated_at").first()


@pytest.mark.parametrize("table", ["dim_airport", "etl_control", "source_business_day_status"])
def test_a_stopped_write_leaves_keys_and_mark(spark, tmp_path, monkeypatch, table):
    wh, _ = _started(spark, tmp_path / "wh")
    # A new airport sorts before the others, so renumbering would change all keys.
    src = golden_sources(spark, airports=[*AIRPORTS, (0, "ZZZ", "KZZZ", "Zero")])
    keys = {r.airport_id: r.airport_key for r in wh.read("dim_airport").collect()}
    replace, stops = Warehouse.replace, [table]

    def stopping(self, name, df, materialise=True):
        if name in stops:
            stops.remove(name)
            # Files without the marker of a finished write stand in for a write that stopped midway.
            df.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.path(name)}/v00000099")
            raise OSError("storage lost")
        replace(self, name, df, materialise)

    monkeypatch.setattr(Warehouse, "replace", stopping)
    with pytest.raises(OSError):
        jobs.refresh_closed_days(wh, src, ts("2015-07-02 03:00:00"))
    assert wh.read("etl_control").first().last_loaded_date == dt.date(2015, 6, 30)
    assert {r.airport_id: r.airport_key for r in wh.read("dim_airport").collect()}.items() >= keys.items()
    runs = jobs.retry_after_failure(wh, src, ts("2015-07-02 03:00:00")).collect()
    assert [r.status for r in runs] == ["FAILED", "SUCCESS"]
    assert {r.airport_id: r.airport_key for r in wh.read("dim_airport").collect()} == {**keys, 0: 5}
    assert wh.read("etl_control").first().last_loaded_date == dt.date(2015, 7, 1)


def test_late_flights_are_added_even_after_a_stop(spark, tmp_path, monkeypatch):
    src = golden_sources(spark)
    late = {100, 103, 105}  # 105 has an unknown airline and stays out
    wh, whole = Warehouse(spark, str(tmp_path / "late")), Warehouse(spark, str(tmp_path / "whole"))
    jobs.load_range(wh, golden_sources(spark, flights=[f for f in FLIGHTS if f[0] not in late]), "2015-06-01", "2015-07-02")
    jobs.load_range(whole, src, "2015-06-01", "2015-07-02")
    append = Warehouse.append

    def stopping(self, name, df):
        if name == "fact_flight":
            raise OSError("storage lost")
        append(self, name, df)

    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(Warehouse, "append", stopping)
        jobs.backfill_late_flights(wh, src, "2015-07-02")
    added = sorted(tuple(r) for r in jobs.backfill_late_flights(wh, src, "2015-07-02").collect())
    assert [(r[0], r[1], r[2], float(r[3])) for r in added] == [(dt.date(2015, 6, 1), 1, 2, 200.01), (dt.date(2015, 7, 1), 1, 0, 0.0)]
    assert _same_facts(wh, whole)
    assert jobs.backfill_late_flights(wh, src, "2015-07-02").count() == 0


def test_corrections_bring_loaded_days_in_line(spark, tmp_path, monkeypatch):
    wh, whole = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "whole"))
    jobs.load_range(wh, golden_sources(spark, bookings=[b for b in BOOKINGS if b[0] != 3]), "2015-06-01", "2015-07-02")
    # Made-up changes: 100 is cancelled, 101 leaves a day later, 104 a day earlier, booking 3 landed late.
    days = {101: dt.timedelta(days=1), 104: dt.timedelta(days=-1)}
    flights = [(*f[:4], *(t + days.get(f[0], dt.timedelta()) for t in f[4:6]), *f[6:]) for f in FLIGHTS if f[0] != 100]
    src = golden_sources(spark, flights=flights)
    jobs.load_range(whole, src, "2015-06-01", "2015-07-02")
    replace = Warehouse.replace_partitions

    def stopping(self, name, df, materialise=True):
        if name == "fact_flight":
            raise OSError("storage lost")
        replace(self, name, df, materialise)

    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr(Warehouse, "replace_partitions", stopping)
        jobs.apply_source_corrections(wh, src, "2015-06-01", "2015-07-02")
    assert len(jobs.apply_source_corrections(wh, src, "2015-06-01", "2015-07-02").collect()) == 4
    assert _same_facts(wh, whole)
    assert jobs.apply_source_corrections(wh, src, "2015-06-01", "2015-07-02").count() == 0


def test_corrections_of_one_day_take_flights_from_other_days(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_range(wh, golden_sources(spark), "2015-06-01", "2015-07-02")
    # Made-up change: 104 leaves on 1 July already, and 102 only on 2 July.
    moved = {104: -1, 102: 1}
    flights = [(*f[:4], *(t + dt.timedelta(days=moved.get(f[0], 0)) for t in f[4:6]), *f[6:]) for f in FLIGHTS]
    got = sorted(map(tuple, jobs.apply_source_corrections(wh, golden_sources(spark, flights=flights), "2015-07-01", "2015-07-01").collect()))
    assert [(r[0].day, *r[1:4], float(r[4])) for r in got] == [(1, 1, 1, 0, 275.01), (2, 1, 0, -1, -300.0)]
    assert {r.flight_id: r.departure_date_key for r in wh.read("fact_flight").collect()} == {100: 20150601, 101: 20150630, 103: 20150701, 104: 20150701}
    traffic = wh.read("fact_daily_airport_traffic").groupBy("date_key").agg(F.sum("departure_flights")).collect()
    assert dict(map(tuple, traffic)) == {20150601: 1, 20150630: 1, 20150701: 2, 20150702: 0}


def test_a_day_reads_only_the_partitions_that_reach_it(spark, tmp_path):
    wh, _ = _started(spark, tmp_path / "wh")
    assert jobs.partitions_touching(wh, [20150701]) == [20150630]
    assert jobs.partitions_touching(wh, [20150615]) == []
    plan = wh.read("fact_flight").where(F.col("departure_date_key").isin(jobs.partitions_touching(wh, [20150701])))
    assert len(plan.inputFiles()) > 0 and "PartitionFilters: [isnotnull(departure_date_key" in plan._jdf.queryExecution().toString()
