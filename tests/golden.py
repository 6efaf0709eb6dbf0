"""A six-flight scenario with hand-worked expected results. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal
from functools import lru_cache

from flightmart.sources.scan import Sources
from flightmart.sources.schemas import SOURCE_SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


AIRPORTS = [(1, "AAA", "KAAA", "Alpha"), (2, None, "KBBB", "Bravo"), (3, "CCC", "KCCC", "Cedar"), (4, "DDD", "KDDD", "Dune")]
GEO = [
    (1, "Aville", "Xland", Decimal("10"), Decimal("20")),
    (2, "Btown", "Xland", Decimal("30"), Decimal("40")),
    (3, "Cport", "Yland", Decimal("50"), Decimal("60")),
]
AIRLINES = [(1, "A1", "Ace Air", 1), (2, "B2", "Blue Air", 99)]
TYPES = [(1, "T1", "first type")]
PLANES = [(10, 4, 1, 1), (11, 8, 9, 2)]
FLIGHTS = [
    (100, "A10100", 1, 2, ts("2015-06-01 08:00:00"), ts("2015-06-01 09:30:00"), 1, 10),
    (101, "A10101", 2, 3, ts("2015-06-30 23:00:00"), ts("2015-07-01 01:15:00"), 1, 10),
    (102, "B20102", 1, 3, ts("2015-07-01 10:00:00"), ts("2015-07-01 11:00:59"), 2, 11),
    (103, "B20103", 3, 4, ts("2015-07-01 22:30:00"), ts("2015-07-02 00:30:00"), 2, 11),
    (104, "A10104", 4, 1, ts("2015-07-02 06:00:00"), ts("2015-07-02 07:00:00"), 1, 10),
    (105, "Z90105", 1, 2, ts("2015-07-02 12:00:00"), ts("2015-07-02 13:00:00"), 9, 10),
]
BOOKINGS = [
    (1, 100, "1A", 501, Decimal("100.00")),
    (2, 100, None, 502, Decimal("100.01")),
    (3, 101, "1A", 503, Decimal("124.99")),
    (4, 101, "1B", 504, Decimal("125.00")),
    (5, 102, "2A", 505, Decimal("24.99")),
    (6, 104, "3C", 506, Decimal("300.00")),
    (7, 105, "1A", 507, Decimal("50.00")),
]
WEATHER = [
    (d(day), "00:05:00", 1, Decimal("20.5"), Decimal("50.0"), Decimal("1013.25"), Decimal("3.50"), "Clear", 90)
    for day in ("2015-06-01", "2015-07-01", "2015-07-03")
]


@lru_cache(maxsize=None)
def _table(spark, name, rows):
    """The rows as a stored table, which is faster to read many times than rows held by Python."""
    return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name]).coalesce(1).checkpoint()


def golden_sources(spark, flights=None, bookings=None, airports=None, weather=None) -> Sources:
    rows = {
        "airport": airports or AIRPORTS,
        "airport_geo": GEO,
        "airline": AIRLINES,
        "airplane_type": TYPES,
        "airplane": PLANES,
        "flight": FLIGHTS if flights is None else flights,
        "booking": BOOKINGS if bookings is None else bookings,
        "weatherdata": WEATHER if weather is None else weather,
    }
    return Sources(**{t: _table(spark, t, tuple(r)) for t, r in rows.items()})
