"""The warehouse on Parquet: one folder per table, facts partitioned by date key.

Writes use Spark's own modes only: append for insert-only tables and dynamic
partition overwrite for facts whose window partitions are rebuilt. The small
tables that are replaced whole are never overwritten: each new state is a
version folder of its own, and readers take the newest one that was finished.
A write that stops midway therefore leaves the previous state in place, and a
reader keeps the state it started with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.session import checkpoint_root, hadoop_path, path_exists

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TSN, TS, B = T.TimestampNTZType(), T.TimestampType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", I), ("full_date", D), ("year", I), ("quarter", I), ("month", I), ("month_name", S),
        ("day_of_month", I), ("day_of_week", I), ("day_name", S), ("is_weekend", B),
    ),
    "dim_airport": _schema(
        ("airport_key", I), ("airport_id", L), ("iata", S), ("icao", S), ("airport_name", S), ("city", S),
        ("country", S), ("latitude", T.DecimalType(11, 8)), ("longitude", T.DecimalType(11, 8)), ("airport_label", S),
    ),
    "dim_airline": _schema(
        ("airline_key", I), ("airline_id", L), ("iata", S), ("airline_name", S), ("base_airport_id", L),
        ("base_airport_label", S),
    ),
    "dim_airplane": _schema(
        ("airplane_key", I), ("airplane_id", L), ("capacity", I), ("type_id", L), ("type_identifier", S),
        ("type_description", S), ("airline_id", L), ("airline_name", S),
    ),
    "dim_route": _schema(
        ("route_key", I), ("from_airport_id", L), ("to_airport_id", L), ("from_airport_label", S),
        ("to_airport_label", S), ("from_city", S), ("from_country", S), ("to_city", S), ("to_country", S),
        ("route_label", S),
    ),
    "fact_flight": _schema(
        ("flight_id", L), ("flightno", S), ("arrival_date_key", I), ("airline_key", I), ("airline_id", L),
        ("airplane_key", I), ("airplane_id", L), ("route_key", I), ("from_airport_id", L), ("to_airport_id", L),
        ("departure_datetime", TSN), ("arrival_datetime", TSN), ("duration_minutes", I), ("capacity", I),
        ("flight_count", I), ("departure_date_key", I),
    ),
    "fact_booking_by_flight": _schema(
        ("flight_id", L), ("airline_key", I), ("airline_id", L), ("route_key", I), ("booking_count", L),
        ("booked_seat_count", L), ("total_revenue", MONEY), ("average_price", PRICE), ("min_price", PRICE),
        ("max_price", PRICE), ("departure_date_key", I),
    ),
    "fact_daily_airport_traffic": _schema(
        ("airport_id", L), ("departure_flights", L), ("arrival_flights", L), ("departure_bookings", L),
        ("arrival_bookings", L), ("departure_revenue", MONEY), ("arrival_revenue", MONEY), ("date_key", I),
    ),
    "fact_weather": _schema(
        ("weather_time", S), ("station", I), ("temperature", T.DecimalType(3, 1)), ("humidity", T.DecimalType(4, 1)),
        ("airpressure", T.DecimalType(10, 2)), ("wind", T.DecimalType(5, 2)), ("weather", S), ("winddirection", I),
        ("date_key", I),
    ),
    "etl_control": _schema(
        ("pipeline_name", S), ("as_of", TSN), ("closed_until_date", D), ("last_loaded_date", D),
        ("initial_load_months", I), ("rolling_window_months", I), ("batch_days", I), ("safety_delay_hours", I),
        ("last_status", S), ("last_message", S), ("updated_at", TS),
    ),
    "source_business_day_status": _schema(
        ("business_date", D), ("status", S), ("closed_at", TSN), ("source_flights", L), ("source_weather_rows", L),
        ("updated_at", TS),
    ),
    "etl_run_log": _schema(
        ("pipeline_name", S), ("started_at", TSN), ("finished_at", TSN), ("requested_from_date", D),
        ("requested_to_date", D), ("loaded_from_date", D), ("loaded_to_date", D), ("status", S), ("message", S),
        ("rows_fact_flight", L), ("rows_fact_booking_by_flight", L), ("rows_fact_daily_airport_traffic", L),
        ("rows_fact_weather", L), ("run_id", L), ("revision", I),
    ),
    # The arrival dates that flights of one departure date reach, so that a load
    # finds the departure partitions whose flights arrive on a date it rebuilds.
    "flight_arrival_span": _schema(("departure_date_key", I), ("first_arrival_key", I), ("last_arrival_key", I)),
}

WAREHOUSE_TABLES = tuple(TABLE_SCHEMAS)

# Small tables replaced whole, kept as versions.
VERSIONED_TABLES = frozenset(
    ("dim_airport", "dim_airline", "dim_airplane", "etl_control", "source_business_day_status", "flight_arrival_span")
)

PARTITION_COLUMN = {
    "fact_flight": "departure_date_key",
    "fact_booking_by_flight": "departure_date_key",
    "fact_daily_airport_traffic": "date_key",
    "fact_weather": "date_key",
}


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row(spark: SparkSession, schema: T.StructType, row: dict) -> DataFrame:
    """A single row made of literals, which needs no Python worker to be written."""

    def literal(value) -> F.Column:
        return F.lit(str(value) if isinstance(value, dt.date) else value)

    return spark.range(0, 1, 1, 1).select(*[literal(row[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Access to the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """Version folders of ``name``, oldest first, unfinished ones included."""
        if not path_exists(self.spark, self.path(name)):
            return []
        files, folder = hadoop_path(self.spark, self.path(name))
        return sorted(status.getPath().getName() for status in files.listStatus(folder))

    def _stored_at(self, name: str) -> str | None:
        """The folder that holds the present rows of ``name``; None when it was never written."""
        if name not in VERSIONED_TABLES:
            return self.path(name) if path_exists(self.spark, self.path(name)) else None
        for version in reversed(self._versions(name)):
            if path_exists(self.spark, f"{self.path(name)}/{version}/_SUCCESS"):
                return f"{self.path(name)}/{version}"
        return None

    def read(self, name: str) -> DataFrame:
        """The stored rows of ``name``; an empty frame of its schema when never written.

        Of the run log, each run's latest state.
        """
        schema, path = TABLE_SCHEMAS[name], self._stored_at(name)
        if path is None:
            return no_rows(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(path)
        if name == "etl_run_log":
            state = F.struct("revision", *[c for c in rows.columns if c not in ("run_id", "revision")])
            return rows.groupBy("run_id").agg(F.max(state).alias("state")).select("run_id", "state.*").select(*rows.columns)
        return rows

    def exists(self, name: str) -> bool:
        return self._stored_at(name) is not None

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def _writer(self, name: str, df: DataFrame):
        writer = self._conform(name, df).write.format("parquet")
        part = PARTITION_COLUMN.get(name)
        return writer.partitionBy(part) if part else writer

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; existing files are untouched."""
        self._writer(name, df).mode("append").save(self.path(name))

    def replace(self, name: str, df: DataFrame, materialise: bool = True) -> None:
        """Replace the whole table with ``df``, which may be derived from the table itself."""
        if name in VERSIONED_TABLES:
            last = self._versions(name)[-1:] or ["v00000000"]
            version = f"v{int(last[0][1:]) + 1:08d}"
            # The marker file that Spark writes last tells a finished version.
            marked = self._writer(name, df).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            marked.save(f"{self.path(name)}/{version}")
            return
        if materialise:
            df = df.checkpoint(eager=True)
        (
            self._writer(name, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .save(self.path(name))
        )

    def replace_partitions(self, name: str, df: DataFrame, materialise: bool = True) -> None:
        """Replace only the date partitions present in ``df``; other partitions stay."""
        if materialise:
            df = df.checkpoint(eager=True)
        (
            self._writer(name, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .save(self.path(name))
        )

    def empty_partition(self, name: str, key: int) -> None:
        """Leave one date partition with no rows; other partitions stay."""
        part = PARTITION_COLUMN[name]
        fields = [f for f in TABLE_SCHEMAS[name].fields if f.name != part]
        nothing = no_rows(self.spark, T.StructType(fields))
        nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={key}")

    def empty(self, name: str) -> None:
        """Leave ``name`` with no rows (its folder holds only an empty table)."""
        self.replace(name, no_rows(self.spark, TABLE_SCHEMAS[name]), materialise=False)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in WAREHOUSE_TABLES}
