"""Reconciliation and data-quality checks of the sources and the warehouse.

The load window checks read the high-water mark from the control table as a
scalar subquery, so each check is one plan. Source profiles aggregate per key
first (combined on the map side) before joining, so a key holding many rows
never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import key_to_date
from flightmart.operators.facts import TRAFFIC_MEASURES, WEATHER_COLUMNS, booking_measures
from flightmart.operators.merge import first_per_key
from flightmart.sources.scan import Sources

RUN_COLUMNS = [
    "run_id",
    "status",
    "loaded_from_date",
    "loaded_to_date",
    "rows_fact_flight",
    "rows_fact_booking_by_flight",
    "rows_fact_daily_airport_traffic",
    "rows_fact_weather",
]


def run_audit(etl_run_log: DataFrame) -> DataFrame:
    """Each run's status, loaded range and four fact row counts, in run order."""
    return etl_run_log.select(*RUN_COLUMNS).orderBy("run_id")


def flight_coverage(fact_flight: DataFrame) -> DataFrame:
    """Flights held and the earliest and latest departure covered (NULL when empty)."""
    return fact_flight.agg(
        F.count(F.lit(1)).alias("dw_flights"),
        F.min("departure_datetime").alias("dw_min_departure"),
        F.max("departure_datetime").alias("dw_max_departure"),
    )


def _last_loaded(etl_control: DataFrame) -> Column:
    return etl_control.select(F.max("last_loaded_date")).scalar()


def _loaded_window_flights(flight: DataFrame, etl_control: DataFrame) -> DataFrame:
    return flight.where(F.to_date("departure") <= _last_loaded(etl_control))


def source_window_count(flight: DataFrame, etl_control: DataFrame) -> DataFrame:
    """Distinct source flights departing on or before the last loaded date."""
    return _loaded_window_flights(flight, etl_control).agg(
        F.count_distinct("flight_id").alias("source_flights_loaded_window")
    )


def _missing(flight: DataFrame, fact_flight: DataFrame, etl_control: DataFrame) -> DataFrame:
    window = _loaded_window_flights(flight, etl_control).select("flight_id", F.to_date("departure").alias("d"))
    return window.join(fact_flight.select("flight_id"), "flight_id", "left_anti")


def missing_flights(flight: DataFrame, fact_flight: DataFrame, etl_control: DataFrame) -> DataFrame:
    """Source flights of the loaded window absent from the flight fact; 0 means complete."""
    return _missing(flight, fact_flight, etl_control).agg(
        F.count_distinct("flight_id").alias("missing_flights_in_loaded_window")
    )


def missing_flights_by_day(flight: DataFrame, fact_flight: DataFrame, etl_control: DataFrame) -> DataFrame:
    """The missing flights per departure date, in date order."""
    return (
        _missing(flight, fact_flight, etl_control)
        .groupBy(F.col("d").alias("missing_departure_date"))
        .agg(F.count_distinct("flight_id").alias("missing_flights"))
        .orderBy("missing_departure_date")
    )


def booking_totals(fact_booking: DataFrame) -> DataFrame:
    """Booking-fact rows, total bookings and total revenue; the sums are NULL when empty."""
    return fact_booking.agg(
        F.count(F.lit(1)).alias("dw_booking_flight_rows"),
        F.sum("booking_count").cast("bigint").alias("dw_total_bookings"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("dw_total_revenue"),
    )


def revenue_reconciliation(
    flight: DataFrame, booking: DataFrame, fact_flight: DataFrame, fact_booking: DataFrame, etl_control: DataFrame
) -> DataFrame:
    """Per departure date up to the last loaded date: flights, bookings, revenue in source and warehouse.

    A re-sent flight counts once; all of its booking rows count. Differences
    come only from flights the load dropped.
    """
    src_flights = first_per_key(
        _loaded_window_flights(flight, etl_control).select("flight_id", F.to_date("departure").alias("departure_date")),
        ["flight_id"],
    )
    per_flight = booking_measures(booking.select("flight_id", "seat", "price")).select(
        "flight_id", "booking_count", "total_revenue"
    )
    source = (
        src_flights.join(per_flight, "flight_id", "left")
        .groupBy("departure_date")
        .agg(
            F.count(F.lit(1)).alias("source_flights"),
            F.sum(F.coalesce("booking_count", F.lit(0))).cast("bigint").alias("source_bookings"),
            F.sum(F.coalesce("total_revenue", F.lit(0))).cast("decimal(28,2)").alias("source_revenue"),
        )
    )
    dw = (
        fact_flight.select("flight_id", key_to_date(F.col("departure_date_key")).alias("departure_date"))
        .join(fact_booking.select("flight_id", "booking_count", "total_revenue"), "flight_id", "left")
        .groupBy("departure_date")
        .agg(
            F.count(F.lit(1)).alias("dw_flights"),
            F.sum(F.coalesce("booking_count", F.lit(0))).cast("bigint").alias("dw_bookings"),
            F.sum(F.coalesce("total_revenue", F.lit(0))).cast("decimal(28,2)").alias("dw_revenue"),
        )
    )
    return source.join(dw, "departure_date", "left").select(
        "departure_date",
        "source_flights",
        F.coalesce("dw_flights", F.lit(0)).cast("bigint").alias("dw_flights"),
        "source_bookings",
        F.coalesce("dw_bookings", F.lit(0)).cast("bigint").alias("dw_bookings"),
        "source_revenue",
        F.coalesce("dw_revenue", F.lit(0)).cast("decimal(28,2)").alias("dw_revenue"),
    )


def traffic_balance(fact_flight: DataFrame, fact_booking: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row comparing flight and booking fact totals with both sides of the traffic fact."""
    flights = fact_flight.agg(F.count(F.lit(1)).alias("fact_flights"))
    bookings = fact_booking.agg(
        F.sum("booking_count").cast("bigint").alias("fact_bookings"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("fact_revenue"),
    )
    sides = traffic.agg(
        *[
            F.sum(m).cast("decimal(28,2)" if m.endswith("revenue") else "bigint").alias(m)
            for m in TRAFFIC_MEASURES
        ]
    )
    columns = [
        "fact_flights",
        "departure_flights",
        "arrival_flights",
        "fact_bookings",
        "departure_bookings",
        "arrival_bookings",
        "fact_revenue",
        "departure_revenue",
        "arrival_revenue",
    ]
    stacked = flights.unionByName(bookings, allowMissingColumns=True).unionByName(sides, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


# Referring column, its table, and the table and column it must match.
RELATIONS = [
    ("flight.from", "flight", "from", "airport", "airport_id"),
    ("flight.to", "flight", "to", "airport", "airport_id"),
    ("airline.base_airport", "airline", "base_airport", "airport", "airport_id"),
    ("airport_geo.airport_id", "airport_geo", "airport_id", "airport", "airport_id"),
    ("flight.airline_id", "flight", "airline_id", "airline", "airline_id"),
    ("airplane.airline_id", "airplane", "airline_id", "airline", "airline_id"),
    ("flight.airplane_id", "flight", "airplane_id", "airplane", "airplane_id"),
    ("airplane.type_id", "airplane", "type_id", "airplane_type", "type_id"),
    ("booking.flight_id", "booking", "flight_id", "flight", "flight_id"),
]


def dangling_references(sources: Sources) -> DataFrame:
    """Per relation: referring rows whose value matches no target row, and distinct such values.

    Referring values are counted per value first, so the anti-join sees one
    row per value however many rows repeat it.
    """
    parts = []
    for name, table, col, target, target_col in RELATIONS:
        values = sources.table(table).groupBy(F.col(f"`{col}`").alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
        known = sources.table(target).select(F.col(target_col).alias("_v")).distinct()
        dangling = values.where(F.col("_v").isNotNull()).join(known, "_v", "left_anti")
        parts.append(
            dangling.agg(
                F.lit(name).alias("relation"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("dangling_rows"),
                F.count(F.lit(1)).alias("dangling_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


PROFILE_KEYS = {"flight": ["flight_id"], "booking": ["booking_id"], "weatherdata": ["log_date", "time", "station"]}


def source_repeat_profile(sources: Sources) -> DataFrame:
    """Per growing source: rows, distinct keys, distinct rows, repeated keys and conflicting keys.

    Rows are first counted per distinct full row (NULL equal to NULL), then
    per key: a key with more than one row is repeated, one with more than one
    distinct row is conflicting.
    """
    parts = []
    for table, keys in PROFILE_KEYS.items():
        df = sources.table(table)
        cols = [F.col(f"`{c}`") for c in df.columns]
        versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
        )
        parts.append(
            per_key.agg(
                F.lit(table).alias("source_table"),
                F.sum("_rows").cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.sum("_versions").cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"),
                F.count_if(F.col("_versions") > 1).cast("bigint").alias("conflicting_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def booking_corrections(booking: DataFrame) -> DataFrame:
    """Bookings seen with at least two different prices, with their row count and price range."""
    return (
        booking.groupBy("booking_id")
        .agg(
            F.min("flight_id").alias("flight_id"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("distinct_prices") >= 2)
        .select("booking_id", "flight_id", "row_count", "distinct_prices", "min_price", "max_price")
    )


def _violations(table: str, rule: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.count(F.lit(1)).alias("violations"))


def _duplicates(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _violations(table, f"unique({', '.join(keys)})", dup)


def _orphans(table: str, df: DataFrame, cols: list[str], target: str, target_df: DataFrame, target_cols: list[str]) -> DataFrame:
    keys = target_df.select(*[F.col(t).alias(c) for c, t in zip(cols, target_cols)]).distinct()
    rows = df.where(reduce(lambda a, c: a & F.col(c).isNotNull(), cols, F.lit(True))).join(keys, cols, "left_anti")
    return _violations(table, f"foreign key ({', '.join(cols)}) -> {target}", rows)


def _nulls(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    return _violations(table, f"not null({', '.join(cols)})", df.where(reduce(lambda a, c: a | F.col(c).isNull(), cols, F.lit(False))))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, violations) for the warehouse's unique keys, foreign keys, NOT NULL and domains.

    Parquet enforces none of these on write, so they are checked after each load.
    ``tables`` maps warehouse table names to DataFrames; missing ones are skipped.
    """
    t = tables
    checks: list[DataFrame] = []
    unique = {
        "dim_date": ["date_key"],
        "dim_airport": ["airport_id"],
        "dim_airline": ["airline_id"],
        "dim_airplane": ["airplane_id"],
        "dim_route": ["from_airport_id", "to_airport_id"],
        "fact_flight": ["flight_id"],
        "fact_booking_by_flight": ["flight_id"],
        "fact_daily_airport_traffic": ["date_key", "airport_id"],
        "fact_weather": ["date_key", "weather_time", "station"],
        "source_business_day_status": ["business_date"],
        "etl_run_log": ["run_id"],
        "etl_control": ["pipeline_name"],
    }
    for name, keys in unique.items():
        if name in t:
            checks.append(_duplicates(name, t[name], keys))
    for name in ("dim_airport", "dim_airline", "dim_airplane", "dim_route"):
        if name in t:
            key = {"dim_airport": "airport_key", "dim_airline": "airline_key", "dim_airplane": "airplane_key", "dim_route": "route_key"}[name]
            checks.append(_duplicates(name, t[name], [key]))
    fks = [
        ("fact_flight", ["departure_date_key"], "dim_date", ["date_key"]),
        ("fact_flight", ["arrival_date_key"], "dim_date", ["date_key"]),
        ("fact_flight", ["airline_key"], "dim_airline", ["airline_key"]),
        ("fact_flight", ["airplane_key"], "dim_airplane", ["airplane_key"]),
        ("fact_flight", ["route_key"], "dim_route", ["route_key"]),
        ("fact_booking_by_flight", ["flight_id"], "fact_flight", ["flight_id"]),
        ("fact_booking_by_flight", ["departure_date_key"], "dim_date", ["date_key"]),
        ("fact_booking_by_flight", ["airline_key"], "dim_airline", ["airline_key"]),
        ("fact_booking_by_flight", ["route_key"], "dim_route", ["route_key"]),
        ("fact_daily_airport_traffic", ["date_key"], "dim_date", ["date_key"]),
        ("fact_daily_airport_traffic", ["airport_id"], "dim_airport", ["airport_id"]),
        ("fact_weather", ["date_key"], "dim_date", ["date_key"]),
    ]
    for name, cols, target, target_cols in fks:
        if name in t and target in t:
            checks.append(_orphans(name, t[name], cols, target, t[target], target_cols))
    not_null = {
        "fact_flight": ["flight_id", "departure_date_key", "arrival_date_key", "airline_key", "airplane_key", "route_key"],
        "fact_booking_by_flight": ["flight_id", "booking_count", "total_revenue"],
        "fact_daily_airport_traffic": ["date_key", "airport_id", *TRAFFIC_MEASURES],
        "fact_weather": [c for c in WEATHER_COLUMNS if c != "weather"],
        "dim_airport": ["airport_id", "icao", "airport_name", "airport_label"],
        "dim_date": ["date_key", "full_date", "year", "quarter", "month", "month_name", "day_of_month", "day_of_week", "day_name", "is_weekend"],
        "dim_airline": ["airline_key", "airline_id", "iata", "base_airport_id"],
        "dim_airplane": ["airplane_key", "airplane_id", "capacity", "type_id", "airline_id"],
        "dim_route": ["route_key", "from_airport_id", "to_airport_id", "from_airport_label", "to_airport_label", "route_label"],
        "etl_control": ["pipeline_name", "initial_load_months", "rolling_window_months", "batch_days", "safety_delay_hours", "updated_at"],
        "source_business_day_status": ["business_date", "status", "source_flights", "source_weather_rows", "updated_at"],
        "etl_run_log": ["run_id", "pipeline_name", "started_at", "status"],
    }
    for name, cols in not_null.items():
        if name in t:
            checks.append(_nulls(name, t[name], cols))
    if "source_business_day_status" in t:
        checks.append(
            _violations(
                "source_business_day_status",
                "status in (OPEN, CLOSED)",
                t["source_business_day_status"].where(~F.col("status").isin("OPEN", "CLOSED") | F.col("status").isNull()),
            )
        )
    for name in ("dim_airplane", "fact_flight"):
        if name in t:
            checks.append(_violations(name, "capacity >= 0", t[name].where(F.col("capacity") < 0)))
    return reduce(DataFrame.unionByName, checks)


# Natural keys and compared columns of each fact.
FACT_COMPARE = {
    "fact_flight": (
        ["flight_id"],
        ["flightno", "departure_date_key", "arrival_date_key", "airline_id", "airplane_id", "from_airport_id",
         "to_airport_id", "departure_datetime", "arrival_datetime", "duration_minutes", "capacity", "flight_count"],
    ),
    "fact_booking_by_flight": (
        ["flight_id"],
        ["departure_date_key", "airline_id", "booking_count", "booked_seat_count", "total_revenue", "average_price",
         "min_price", "max_price"],
    ),
    "fact_daily_airport_traffic": (["date_key", "airport_id"], TRAFFIC_MEASURES),
    "fact_weather": (["date_key", "weather_time", "station"], [c for c in WEATHER_COLUMNS[3:]]),
}


def compare_facts(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> DataFrame:
    """Per fact: rows only on the left, only on the right, and rows whose measures differ."""
    parts = []
    for name, (keys, cols) in FACT_COMPARE.items():
        a = left[name].select(*keys, *cols).withColumn("_l", F.lit(True)).alias("a")
        b = right[name].select(*keys, *cols).withColumn("_r", F.lit(True)).alias("b")
        j = a.join(b, keys, "full")
        same = reduce(lambda acc, c: acc & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), cols, F.lit(True))
        in_a, in_b = F.col("a._l").isNotNull(), F.col("b._r").isNotNull()
        parts.append(
            j.agg(
                F.lit(name).alias("fact_name"),
                F.count_if(in_a & ~in_b).cast("bigint").alias("rows_only_incremental"),
                F.count_if(in_b & ~in_a).cast("bigint").alias("rows_only_bulk"),
                F.count_if(in_a & in_b & ~same).cast("bigint").alias("rows_differing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
