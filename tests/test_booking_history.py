"""Bookings over time, on made-up bookings and price events."""

import datetime as dt
from decimal import Decimal as D

import pytest

from flightmart.plans import booking_history as B
from flightmart.sources.schemas import TABLE_SCHEMAS
from golden import ts

# One flight on 1 July and one without bookings on 2 July.
FLIGHTS = [(7, ts("2015-07-01 08:00:00")), (8, ts("2015-07-02 08:00:00"))]
BOOKINGS = [
    (1, 7, "b", 50, D("10.00")),
    (1, 7, "b", 50, D("10.00")),  # a re-sent copy
    (1, 7, "B ", 50, D("12.00")),  # a price correction under another seat
    (2, 7, None, 51, D("20.00")),
    (3, 7, None, 52, D("30.00")),
    (3, 7, None, 52, D("35.00")),  # never recorded as an event
    (4, 7, "1A", 53, D("40.00")),
    (5, 9, "1A", 53, D("40.00")),  # names a flight that was not loaded
]
EVENTS = [
    (1, ts("2015-06-01 10:00:00"), D("10.00")),
    (1, ts("2015-06-01 10:00:00"), D("10.00")),  # a re-sent copy
    (1, ts("2015-07-02 03:00:00"), D("12.00")),  # at the very moment when 1 July closes
    (2, ts("2015-07-02 03:01:00"), D("20.00")),  # booked after the close
    (4, ts("2015-06-30 23:59:00"), D("40.00")),
    (4, ts("2015-07-03 00:00:00"), D("41.00")),
    (4, ts("2015-07-04 00:00:00"), D("40.00")),
    (4, ts("2015-07-05 00:00:00"), D("44.00")),
    (99, ts("2015-06-01 10:00:00"), D("1.00")),  # of no booking
]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(BOOKINGS, TABLE_SCHEMAS["booking"]),
        spark.createDataFrame(EVENTS, TABLE_SCHEMAS["booking_event"]),
        spark.createDataFrame(FLIGHTS, "flight_id long, departure_datetime timestamp_ntz"),
    )


def test_current_bookings_replace_their_previous_copy(tables, tmp_path):
    booking, events, _ = tables
    B.store_current_bookings(booking.limit(0), events, str(tmp_path / "current"))
    got = {r[0]: tuple(r)[1:] for r in B.store_current_bookings(booking, events, str(tmp_path / "current")).collect()}
    assert got == {
        1: (7, 50, "B ", D("12.00"), ts("2015-06-01 10:00:00"), 1),
        2: (7, 51, None, D("20.00"), ts("2015-07-02 03:01:00"), 0),
        3: (7, 52, None, D("35.00"), None, 0),
        4: (7, 53, "1A", D("44.00"), ts("2015-06-30 23:59:00"), 3),
        5: (9, 53, "1A", D("40.00"), None, 0),
    }


def test_revenue_is_restated_after_the_close(tables):
    rows = sorted(tuple(r) for r in B.closed_day_revenue_restatement(*tables).collect())
    assert rows == [
        (dt.date(2015, 7, 1), 2, D("52.00"), 1, 1, D("76.00")),
        (dt.date(2015, 7, 2), 0, D("0.00"), 0, 0, D("0.00")),
    ]


def test_lead_days_add_up_to_the_bookings(tables):
    rows = {tuple(r) for r in B.booking_lead_days(*tables).collect()}
    assert rows == {(7, 30, 1), (7, -1, 1), (7, None, 1), (7, 1, 1)}


def test_bookings_are_forecast_from_what_is_known(spark):
    # Made-up flights: half of all bookings are made ten days ahead and half on the day before.
    first, today = dt.date(2015, 6, 1), dt.date(2015, 7, 1)
    flights, booking, events = [], [], []
    for k in range(40):
        leaves = dt.datetime.combine(first + dt.timedelta(days=k), dt.time(9))
        flights.append((k, leaves))
        for n in range(20 * (k % 3)):
            booking += [(1000 * k + n, k)] * 2
            made = leaves - dt.timedelta(days=10 if n % 2 else 1)
            events += [(1000 * k + n, made, D("5.00")), (1000 * k + n, made + dt.timedelta(days=1), D("6.00"))]
    flights = spark.createDataFrame(flights, "flight_id long, departure_datetime timestamp_ntz")
    booking = spark.createDataFrame(booking + [(-1, 35)], "booking_id long, flight_id long")
    events = spark.createDataFrame(events, "booking_id long, recorded_at timestamp_ntz, price decimal(10,2)")

    def forecast(events):
        return {r.flight_id: r for r in B.forecast_flight_bookings(booking, events, flights, today).collect()}

    got = forecast(events)
    assert sorted(got) == list(range(30, 40))
    assert (got[35].booked_so_far, got[35].final_bookings) == (20, 40) and abs(got[35].predicted_bookings - 40) < 3
    assert got[33].final_bookings == 0 and 0 < got[33].predicted_bookings < 3
    known = forecast(events.where("recorded_at < '2015-07-01'"))
    assert {i: r.predicted_bookings for i, r in known.items()} == {i: r.predicted_bookings for i, r in got.items()}
    assert all(r.predicted_bookings == r.booked_so_far == 0 for r in forecast(events.limit(0)).values())
