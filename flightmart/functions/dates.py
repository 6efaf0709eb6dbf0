"""Calendar expressions: yyyyMMdd date keys and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def date_key(col: Column) -> Column:
    """yyyyMMdd of a date or timestamp as an int; sorts like the date."""
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_of(value: dt.date) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def key_to_date(col: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.to_date(col.cast("string"), "yyyyMMdd")


def add_months(value: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day (31 Jan + 1 = 28 Feb)."""
    month_index = value.month - 1 + months
    year = value.year + month_index // 12
    month = month_index % 12 + 1
    if month == 12:
        last_day = 31
    else:
        last_day = (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(value.day, last_day))


def dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day of ``[start, end]``, empty when ``start > end``.

    Columns: date_key, full_date, year, quarter, month, month_name and day_name
    in full English, day_of_month, day_of_week (Sunday = 1) and is_weekend.
    Generated as a set from ``spark.range``, one row per day.
    """
    start, end = as_date(start), as_date(end)
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, 1, max(1, min(days // 366 + 1, 64)))
        .select(d.alias("full_date"))
        .select(
            date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.dayofmonth("full_date").alias("day_of_month"),
            F.dayofweek("full_date").alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        )
    )
