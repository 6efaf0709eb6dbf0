"""Declared schemas of the eight source tables and the rules each row must meet."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS_NTZ = T.TimestampNTZType()
DATE = T.DateType()


def _fields(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in cols])


# Source tables as the loads read them. The third element says whether the
# column may be NULL; every non-nullable column is checked on ingest.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "airport": _fields(
        ("airport_id", LONG, False),
        ("iata", STR, True),
        ("icao", STR, False),
        ("name", STR, False),
    ),
    "airport_geo": _fields(
        ("airport_id", LONG, False),
        ("city", STR, True),
        ("country", STR, True),
        ("latitude", T.DecimalType(11, 8), True),
        ("longitude", T.DecimalType(11, 8), True),
    ),
    "airline": _fields(
        ("airline_id", LONG, False),
        ("iata", STR, False),
        ("airlinename", STR, True),
        ("base_airport", LONG, False),
    ),
    "airplane_type": _fields(
        ("type_id", LONG, False),
        ("identifier", STR, True),
        ("description", STR, True),
    ),
    "airplane": _fields(
        ("airplane_id", LONG, False),
        ("capacity", INT, False),
        ("type_id", LONG, False),
        ("airline_id", LONG, False),
    ),
    "flight": _fields(
        ("flight_id", LONG, False),
        ("flightno", STR, False),
        ("from", LONG, False),
        ("to", LONG, False),
        ("departure", TS_NTZ, False),
        ("arrival", TS_NTZ, False),
        ("airline_id", LONG, False),
        ("airplane_id", LONG, False),
    ),
    "booking": _fields(
        ("booking_id", LONG, False),
        ("flight_id", LONG, False),
        ("seat", STR, True),
        ("passenger_id", LONG, False),
        ("price", T.DecimalType(10, 2), False),
    ),
    "weatherdata": _fields(
        ("log_date", DATE, False),
        ("time", STR, False),
        ("station", INT, False),
        ("temp", T.DecimalType(3, 1), False),
        ("humidity", T.DecimalType(4, 1), False),
        ("airpressure", T.DecimalType(10, 2), False),
        ("wind", T.DecimalType(5, 2), False),
        ("weather", STR, True),
        ("winddirection", INT, False),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Tables that the loads do not read, but some reports do.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "booking_event": _fields(
        ("booking_id", LONG, False),
        ("recorded_at", TS_NTZ, False),
        ("price", T.DecimalType(10, 2), False),
    ),
    "weather_station": _fields(
        ("station", LONG, False),
        ("airport_id", LONG, True),
    ),
}

TABLE_SCHEMAS = SOURCE_SCHEMAS | REPORT_SCHEMAS

# Natural key of each source table; flight, booking and weatherdata may repeat it.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "airport": ("airport_id",),
    "airport_geo": ("airport_id",),
    "airline": ("airline_id",),
    "airplane_type": ("type_id",),
    "airplane": ("airplane_id",),
    "flight": ("flight_id",),
    "booking": ("booking_id",),
    "weatherdata": ("log_date", "time", "station"),
}


def required_columns(table: str) -> list[str]:
    return [f.name for f in SOURCE_SCHEMAS[table].fields if not f.nullable]
