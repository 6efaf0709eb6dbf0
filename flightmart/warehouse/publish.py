"""Publishing the dashboard reports: one folder per report and a SQL name for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flightmart.plans import reports as R
from flightmart.warehouse.store import Warehouse

REPORT_NAMES = (
    "top_airports_by_traffic",
    "top_airports_by_revenue",
    "top_countries_by_revenue",
    "top_airlines_by_revenue",
    "monthly_revenue_trend",
    "price_range_distribution",
    "airline_revenue_share",
    "etl_current_status",
    "etl_run_history",
)


def reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The nine reports over the stored warehouse tables."""
    traffic, airport = wh.read("fact_daily_airport_traffic"), wh.read("dim_airport")
    flights, bookings, airline = wh.read("fact_flight"), wh.read("fact_booking_by_flight"), wh.read("dim_airline")
    return {
        "top_airports_by_traffic": R.top_airports_by_traffic(traffic, airport),
        "top_airports_by_revenue": R.top_airports_by_revenue(traffic, airport),
        "top_countries_by_revenue": R.top_countries_by_revenue(traffic, airport),
        "top_airlines_by_revenue": R.top_airlines_by_revenue(flights, bookings, airline),
        "monthly_revenue_trend": R.monthly_revenue_trend(flights, bookings),
        "price_range_distribution": R.price_range_distribution(bookings),
        "airline_revenue_share": R.airline_revenue_share(flights, bookings, airline),
        "etl_current_status": R.etl_current_status(wh.read("etl_control")),
        "etl_run_history": R.etl_run_history(wh.read("etl_run_log")),
    }


def publish_reports(wh: Warehouse, path: str | None = None) -> DataFrame:
    """Register each report under its name; with ``path``, also write it to ``path/<name>``.

    A rewrite replaces the previous copy. Returns (report_name, rows_written).
    Registered views read the written copy, so SQL clients see what was published.
    """
    spark = wh.spark
    counts = []
    for name, df in reports(wh).items():
        if path is None:
            df.createOrReplaceTempView(name)
            counts.append((name, df.count()))
            continue
        target = f"{path.rstrip('/')}/{name}"
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
        spark.read.parquet(target).createOrReplaceTempView(name)
        counts.append((name, int(obs.get["n"])))
    return spark.createDataFrame(counts, "report_name string, rows_written bigint")
