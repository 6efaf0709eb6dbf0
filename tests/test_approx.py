"""Estimates against exact answers over the small tables' full load."""

from pyspark.sql import functions as F

from flightmart import catalog
from flightmart.plans import analytics as A


def test_distinct_passengers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = catalog.full_load(spark, folder)
    booking = catalog.sources(spark, folder).booking
    ff = wh.read("fact_flight").select("flight_id", "departure_date_key")
    exact = {
        (r.y, r.m): r.n
        for r in booking.join(ff, "flight_id")
        .groupBy((F.col("departure_date_key") / 10000).cast("int").alias("y"), (F.col("departure_date_key") / 100 % 100).cast("int").alias("m"))
        .agg(F.countDistinct("passenger_id").alias("n"))
        .collect()
    }
    got = {(r.year, r.month): r.distinct_passengers for r in A.approx_distinct_passengers_by_month(booking, wh.read("fact_flight")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_route_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wh = catalog.full_load(spark, folder)
    booking = catalog.sources(spark, folder).booking
    ff = wh.read("fact_flight")
    got = {(r.from_airport_id, r.to_airport_id): r for r in A.approx_route_price_quantiles(booking, ff).collect()}
    prices = {}
    for r in booking.join(ff.select("flight_id", "from_airport_id", "to_airport_id"), "flight_id").collect():
        prices.setdefault((r.from_airport_id, r.to_airport_id), []).append(float(r.price))
    assert set(got) == set(prices)
    for key, values in list(prices.items())[:200]:
        values.sort()
        n = len(values)
        row = got[key]
        assert row.bookings == n
        for q, value in ((0.5, row.median_price), (0.9, row.p90_price)):
            assert value in values
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_frequent_flights_find_the_block_booking(spark, data_dir):
    booking = catalog.sources(spark, f"{data_dir}/sf0.01").booking
    total = booking.count()
    counts = {r.flight_id: r["count"] for r in booking.groupBy("flight_id").count().collect()}
    got = {r.flight_id: r.bookings_estimate for r in A.frequent_booked_flights(booking).collect()}
    assert {f for f, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[f] >= 0.005 * total and est >= counts[f] for f, est in got.items())
