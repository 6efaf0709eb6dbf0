"""Micro-batch landing into the warehouse: weather readings and per-flight booking measures.

Each micro-batch is merged into stored Parquet partitions with the same
operators the batch loads use. A replayed batch after a restart is harmless:
weather is insert-only by reading key, and every booking partition records
the last micro-batch it absorbed, so a batch is applied to it at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.operators.facts import MEASURES, booking_measures, fact_weather, finish_measures
from flightmart.operators.merge import insert_missing
from flightmart.session import path_exists
from flightmart.warehouse.store import Warehouse

READING_KEYS = ["date_key", "weather_time", "station"]


def land_weather_batch(wh: Warehouse, batch: DataFrame) -> int:
    """Insert the batch's readings whose key is not stored yet; returns rows added."""
    readings = fact_weather(batch, None, "9999-12-31").checkpoint(eager=True)
    dates = readings.select("date_key").distinct()
    stored = wh.read("fact_weather").join(dates, "date_key", "left_semi")
    fresh = insert_missing(stored, readings, READING_KEYS).checkpoint(eager=True)
    wh.append("fact_weather", fresh)
    return fresh.count()


def weather_landing_handler(wh: Warehouse):
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        land_weather_batch(wh, batch_df)

    return handle


def readings_per_day(fact_weather_df: DataFrame) -> DataFrame:
    """Per log date: distinct reading keys and distinct reporting stations."""
    return fact_weather_df.groupBy(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("log_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("station").alias("stations")
    )


# Per-flight booking measures kept by the stream, partitioned by departure date.
STREAM_MEASURES_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("booking_count", T.LongType()),
        T.StructField("booked_seat_count", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("min_price", T.DecimalType(10, 2)),
        T.StructField("max_price", T.DecimalType(10, 2)),
        T.StructField("average_price", T.DecimalType(10, 2)),
        T.StructField("applied_batch", T.LongType()),
        T.StructField("departure_date_key", T.IntegerType()),
    ]
)


def _read_measures(spark, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(STREAM_MEASURES_SCHEMA).parquet(path)
    return spark.createDataFrame([], STREAM_MEASURES_SCHEMA)


def apply_booking_batch(spark, path: str, flights: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch of booking rows to the stored per-flight measures at ``path``.

    The batch is aggregated per flight first (combined on the map side), kept
    for flights in ``flights``, and merged into the departure-date partitions
    it touches. Partitions that already absorbed this batch are skipped.
    """
    keys = flights.select("flight_id", "departure_date_key")
    partial = booking_measures(batch.select("flight_id", "seat", "price")).join(keys, "flight_id")
    partial = partial.checkpoint(eager=True)
    stored = _read_measures(spark, path).join(partial.select("departure_date_key").distinct(), "departure_date_key", "left_semi")
    done = stored.groupBy("departure_date_key").agg(F.max("applied_batch").alias("_done"))
    todo = partial.join(done, "departure_date_key", "left").where(
        F.col("_done").isNull() | (F.col("_done") < F.lit(batch_id))
    ).drop("_done")
    old = stored.join(todo.select("departure_date_key").distinct(), "departure_date_key", "left_semi")
    o, n = old.alias("o"), todo.alias("n")
    merged = o.join(n, ["flight_id", "departure_date_key"], "full").select(
        "flight_id",
        "departure_date_key",
        (F.coalesce("o.booking_count", F.lit(0)) + F.coalesce("n.booking_count", F.lit(0))).alias("booking_count"),
        (F.coalesce("o.booked_seat_count", F.lit(0)) + F.coalesce("n.booked_seat_count", F.lit(0))).alias("booked_seat_count"),
        (F.coalesce("o.total_revenue", F.lit(0)) + F.coalesce("n.total_revenue", F.lit(0))).cast("decimal(18,2)").alias("total_revenue"),
        F.least("o.min_price", "n.min_price").alias("min_price"),
        F.greatest("o.max_price", "n.max_price").alias("max_price"),
    )
    merged = finish_measures(merged).withColumn("applied_batch", F.lit(batch_id).cast("bigint"))
    out = merged.select(*[merged[f.name].cast(f.dataType).alias(f.name) for f in STREAM_MEASURES_SCHEMA.fields])
    out = out.checkpoint(eager=True)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("departure_date_key")
        .parquet(path)
    )


def booking_measures_handler(spark, path: str, flights: DataFrame):
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        apply_booking_batch(spark, path, flights, batch_df, batch_id)

    return handle


def stored_measures(spark, path: str) -> DataFrame:
    return _read_measures(spark, path).select("flight_id", *MEASURES)

