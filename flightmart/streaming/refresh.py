"""Loading the warehouse from a flight stream, one closed business day at a time.

Each micro-batch lands its flight rows once per flight_id in a landed-flight
table, then the closed-day refresh runs with the latest landed departure as
its clock until nothing waits, and flights of days loaded earlier are added. The
control row's high-water mark, the insert-only landing and the search for missing
flights by key make a replayed micro-batch harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.merge import insert_missing
from flightmart.session import path_exists
from flightmart.sources.scan import Sources
from flightmart.sources.schemas import SOURCE_SCHEMAS
from flightmart.warehouse import jobs
from flightmart.warehouse.store import Warehouse


def landed_path(wh: Warehouse) -> str:
    return f"{wh.root}/landed_flight"


def read_landed(wh: Warehouse) -> DataFrame:
    if path_exists(wh.spark, landed_path(wh)):
        return wh.spark.read.schema(SOURCE_SCHEMAS["flight"]).parquet(landed_path(wh))
    return wh.spark.createDataFrame([], SOURCE_SCHEMAS["flight"])


def start_control(wh: Warehouse, first_departure: dt.date, batch_days: int = 1, delay_hours: int = 3) -> None:
    """An empty warehouse whose mark is the day before ``first_departure``."""
    for name in jobs.WAREHOUSE_TABLES:
        wh.empty(name)
    jobs._write_control(
        wh,
        pipeline_name=jobs.DEFAULT_PIPELINE,
        as_of=None,
        closed_until_date=first_departure - dt.timedelta(days=1),
        last_loaded_date=first_departure - dt.timedelta(days=1),
        initial_load_months=0,
        rolling_window_months=0,
        batch_days=batch_days,
        safety_delay_hours=delay_hours,
        last_status="INITIALIZING",
        last_message="streaming load started",
    )


def refresh_from_batch(wh: Warehouse, sources: Sources, batch: DataFrame, first_departure: dt.date | None = None) -> None:
    """Land one micro-batch of flights, load every business day it closed and add flights of days loaded before.

    An empty warehouse starts at ``first_departure``, or else at the earliest date of
    its first batch; earlier flights of later batches are added like late ones.
    """
    stored = read_landed(wh)
    fresh = insert_missing(stored, batch, ["flight_id"]).checkpoint(eager=True)
    fresh.write.mode("append").parquet(landed_path(wh))
    landed = read_landed(wh)
    bounds = landed.agg(F.min(F.to_date("departure")).alias("lo"), F.max("departure").alias("hi")).first()
    if bounds["hi"] is None:
        return
    if jobs._control(wh) is None:
        start_control(wh, first_departure or bounds["lo"])
    seen = sources.with_table("flight", landed)
    jobs.catch_up_closed_days(wh, seen, bounds["hi"])
    jobs.backfill_late_flights(wh, seen)


def refresh_handler(wh: Warehouse, sources: Sources, first_departure: dt.date | None = None):
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        refresh_from_batch(wh, sources, batch_df, first_departure)

    return handle


def loaded_days(wh: Warehouse) -> DataFrame:
    """Per loaded departure date: flights, bookings and revenue of the warehouse."""
    flights = wh.read("fact_flight").select("flight_id", "departure_date_key")
    bookings = wh.read("fact_booking_by_flight").select("flight_id", "booking_count", "total_revenue")
    return (
        flights.join(bookings, "flight_id", "left")
        .groupBy(F.to_date(F.col("departure_date_key").cast("string"), "yyyyMMdd").alias("departure_date"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(F.coalesce("booking_count", F.lit(0))).cast("bigint").alias("bookings"),
            F.sum(F.coalesce("total_revenue", F.lit(0))).cast("decimal(28,2)").alias("revenue"),
        )
    )
