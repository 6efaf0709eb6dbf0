"""Weather, transfers, rotations and forecasts, on made-up flights and readings."""

import datetime as dt
from decimal import Decimal as D

from flightmart.plans import operations as O
from flightmart.sources.schemas import TABLE_SCHEMAS
from golden import ts

FLIGHT = "flight_id long, airplane_id long, from_airport_id long, to_airport_id long, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz"


def _readings(spark, *rows):
    full = [(dt.date.fromisoformat(day), time, station, D(temp), D("50.0"), D("1013.00"), D(wind), text, 0) for day, time, station, temp, wind, text in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["weatherdata"])


def _stations(spark):
    return spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], TABLE_SCHEMAS["weather_station"])


def test_departure_takes_the_latest_reading_of_three_hours(spark):
    departures = {
        1: (10, "2015-06-02 00:10:00"),  # the reading is of the day before
        2: (10, "2015-06-02 01:00:00"),  # two stations at this very moment
        3: (10, "2015-06-02 04:00:00"),  # exactly three hours later
        4: (10, "2015-06-02 04:00:01"),  # a second too late
        5: (30, "2015-06-02 01:00:00"),  # no station
    }
    flights = spark.createDataFrame([(i, 1, a, 99, ts(at), ts(at)) for i, (a, at) in departures.items()], FLIGHT)
    weather = _readings(
        spark, ("2015-06-01", "23:50:00", 2, "1.0", "1.00", " Fog "), ("2015-06-02", "01:00:00", 2, "2.0", "2.00", "rain"),
        ("2015-06-02", "01:00:00", 1, "3.0", "3.00", None), ("2015-06-02", "01:00:00", 1, "3.0", "3.00", None),
        ("2015-06-02", "00:30:00", 3, "9.0", "9.00", "sun"), ("2015-06-02", "00:30:00", 4, "9.0", "9.00", "sun"),
    )
    got = {r.flight_id: (r.station, r.temperature, r.weather) for r in O.departure_weather(flights, weather, _stations(spark)).collect()}
    latest = (1, D("3.0"), None)
    assert got == {1: (2, D("1.0"), " Fog "), 2: latest, 3: latest, 4: (None, None, None), 5: (None, None, None)}


def test_main_weather_of_several_stations(spark):
    traffic = spark.createDataFrame(
        [(20150601, 10, 1, 2), (20150602, 10, 3, 4), (20150601, 30, 5, 6)],
        "date_key int, airport_id long, departure_flights long, arrival_flights long",
    )
    weather = _readings(
        spark, ("2015-06-01", "01:00:00", 1, "1.0", "1.00", "Snow "), ("2015-06-01", "01:00:00", 2, "2.0", "2.00", "FOG"),
        ("2015-06-01", "02:00:00", 1, "6.0", "1.50", None), ("2015-06-01", "01:00:00", 1, "1.0", "1.00", "Snow "),
    )
    got = sorted(tuple(r) for r in O.airport_weather_traffic(traffic, weather, _stations(spark)).collect())
    assert got == [
        (dt.date(2015, 6, 1), 10, 1, 2, 3, 3.0, D("2.00"), "fog"),
        (dt.date(2015, 6, 2), 10, 3, 4, 0, None, None, None),
    ]


def test_seats_held_twice(spark):
    rows = [
        (1, 7, "23c", 50), (1, 7, " 23C ", 50), (2, 7, "23C", 50), (3, 7, "23C", 51),
        (4, 7, "1A", 52), (4, 7, "1a", 52), (5, 7, " ", 53), (6, 7, " ", 54), (7, 7, None, 55), (8, 7, None, 56), (9, 8, "1A", 57),
    ]
    booking = spark.createDataFrame(rows, "booking_id long, flight_id long, seat string, passenger_id long")
    assert [tuple(r) for r in O.double_booked_seats(booking).collect()] == [(7, "23C", 3, 2)]


def test_transfers_wait_at_most_a_day_at_the_same_airport(spark):
    flights = spark.createDataFrame(
        [
            (1, 1, 10, 20, ts("2015-06-01 08:00:00"), ts("2015-06-01 10:00:00")),
            (2, 1, 20, 30, ts("2015-06-02 10:00:00"), ts("2015-06-02 12:00:00")),
            (3, 1, 30, 10, ts("2015-06-03 12:00:01"), ts("2015-06-03 13:00:00")),
            (4, 1, 20, 10, ts("2015-06-01 09:59:00"), ts("2015-06-01 11:00:00")),
        ],
        FLIGHT,
    )
    # Traveller 1 booked flight 1 twice; traveller 2 left before arriving; traveller 3 is on an unknown flight.
    booking = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 4), (3, 77)], "passenger_id long, flight_id long")
    got = sorted(tuple(r) for r in O.transfer_passengers(booking, flights).collect())
    assert got == [(10, 2, 0, 0.0), (20, 2, 1, 50.0), (30, 1, 0, 0.0)]


def test_rotation_conflicts(spark):
    flights = spark.createDataFrame(
        [
            (1, 1, 10, 20, ts("2015-06-01 08:00:00"), ts("2015-06-01 10:00:00")),
            (2, 1, 20, 30, ts("2015-06-01 09:59:30"), ts("2015-06-01 12:00:00")),
            (3, 1, 30, 10, ts("2015-06-01 12:00:00"), ts("2015-06-01 13:00:00")),
            (4, 1, 20, 10, ts("2015-06-01 14:00:00"), ts("2015-06-01 15:00:00")),
            (5, 2, 20, 10, ts("2015-06-01 14:00:00"), ts("2015-06-01 15:00:00")),
        ],
        FLIGHT,
    )
    got = sorted(tuple(r) for r in O.airplane_rotation_conflicts(flights).collect())
    assert got == [(1, 1, 2, 0, True, False), (1, 3, 4, 60, False, True)]


def test_forecast_learns_weekdays_and_nothing_of_the_forecast_month(spark):
    start, first, last = dt.date(2015, 6, 1), dt.date(2015, 6, 29), dt.date(2015, 7, 5)

    def departures(until, busy):
        days = [start + dt.timedelta(days=k) for k in range((until - start).days)]
        return [(1, dt.datetime.combine(d, dt.time(9))) for d in days for _ in range(30 if d.weekday() < 5 else busy)]

    def forecast(rows):
        flights = spark.createDataFrame(rows, "from_airport_id long, departure_datetime timestamp_ntz")
        return {r.forecast_date: r for r in O.forecast_airport_departures(flights, first, last).collect()}

    past = departures(first, 2)
    rows = forecast(past)
    assert len(rows) == 7
    assert abs(rows[first].predicted_departures - 30) < 1 and abs(rows[last].predicted_departures - 2) < 1
    later = forecast(past + [(r[0], r[1] + dt.timedelta(days=28)) for r in past] + [(2, ts("2015-07-01 00:00:00"))])
    assert {d: r.predicted_departures for d, r in later.items()} == {d: r.predicted_departures for d, r in rows.items()}
    assert later[first].actual_departures == 30
    assert O.weekday_factors([10] * 7, [1] * 7) == [1.0] * 7
