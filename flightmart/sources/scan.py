"""Scans of the source tables: typed reads and calendar-window filters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.schemas import SOURCE_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it under another type."""


@dataclass(frozen=True)
class Sources:
    """The eight source tables as DataFrames, columns as declared."""

    airport: DataFrame
    airport_geo: DataFrame
    airline: DataFrame
    airplane_type: DataFrame
    airplane: DataFrame
    flight: DataFrame
    booking: DataFrame
    weatherdata: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        return replace(self, **{name: df})


def check_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``table``; fail on a missing column or another type."""
    declared = TABLE_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def read_source(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``location/<table>.<fmt>`` (or a folder of that name).

    Parquet keeps its own footer types, which are then checked against the
    declaration; CSV and JSON are read under the declared schema directly.
    """
    path = f"{location.rstrip('/')}/{table}.{fmt}" if fmt in ("parquet", "orc") else f"{location.rstrip('/')}/{table}"
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(TABLE_SCHEMAS[table])
        if fmt == "csv":
            reader = reader.option("header", "true")
    return check_schema(table, reader.load(path))


def read_jdbc_source(spark: SparkSession, url: str, table: str, properties: dict, partition: dict | None = None) -> DataFrame:
    """Read a source table from a live database, optionally split on a numeric column.

    ``partition`` holds ``column``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so large tables are read by many tasks in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    for key, value in (partition or {}).items():
        reader = reader.option(key, str(value))
    return check_schema(table, reader.load())


def source_scan(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """Read all eight source tables from one folder."""
    return Sources(**{t: read_source(spark, location, t, fmt) for t in SOURCE_TABLES})


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_in_window(ts: Column, start: dt.date | str | None, end: dt.date | str) -> Column:
    """True when the calendar date of ``ts`` lies in ``[start, end]``; ``start`` optional.

    Written as a half-open timestamp range so Parquet row-group statistics and
    partition filters can use it: the last day runs to 23:59:59.999999.
    """
    start, end = _as_date(start), _as_date(end)
    upper = ts < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    if start is None:
        return upper
    lower = ts >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    return lower & upper


def window_scan(df: DataFrame, col: str, start: dt.date | str | None, end: dt.date | str) -> DataFrame:
    """Rows of ``df`` whose calendar date of ``col`` is in the window; works for dates and timestamps."""
    dtype = df.schema[col].dataType.typeName()
    if dtype == "date":
        start, end = _as_date(start), _as_date(end)
        cond = F.col(col) <= F.lit(end)
        if start is not None:
            cond = cond & (F.col(col) >= F.lit(start))
        return df.where(cond)
    return df.where(date_in_window(F.col(f"`{col}`"), start, end))


def flights_in_window(flight: DataFrame, start: dt.date | str | None, end: dt.date | str) -> DataFrame:
    """Source flight rows departing on a date in ``[start, end]``, copies kept, columns unchanged."""
    return window_scan(flight, "departure", start, end)
