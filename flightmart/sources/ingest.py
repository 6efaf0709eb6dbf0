"""Validated landing of the source tables: accepted and rejected rows kept apart.

Each table is read as stored and checked against its declared schema before
anything is written. Every row is then tested against the table's rules; a
row breaking any rule is landed with the names of the broken rules, all other
rows are landed as given (repeats included). Counts come from observed
metrics of the two writes, so each table is scanned once per write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.scan import read_source
from flightmart.sources.schemas import SOURCE_TABLES, required_columns

# Clock time of a weather reading: hour 00-23, minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, condition that holds for a valid row) of ``table``."""
    rules = [(f"{c} is not null", F.col(f"`{c}`").isNotNull()) for c in required_columns(table)]
    if table == "flight":
        rules.append(("arrival not before departure", F.col("arrival") >= F.col("departure")))
        rules.append(("from differs from to", F.col("from") != F.col("to")))
    elif table == "booking":
        rules.append(("price not negative", F.col("price") >= 0))
    elif table == "weatherdata":
        rules.append(("time is HH:mm:ss", F.col("time").rlike(TIME_PATTERN)))
    return rules


def broken_rules(table: str) -> Column:
    """Semicolon-separated names of the rules a row breaks; NULL when it breaks none."""
    names = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules(table)]
    joined = F.concat_ws("; ", *names)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def ingest_table(df: DataFrame, table: str, landing: str) -> dict:
    checked = df.withColumn("rejected_rules", broken_rules(table))
    accepted_obs, rejected_obs = Observation(), Observation()
    accepted = checked.where(F.col("rejected_rules").isNull()).drop("rejected_rules")
    rejected = checked.where(F.col("rejected_rules").isNotNull())
    accepted.observe(accepted_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
        f"{landing}/accepted/{table}"
    )
    rejected.observe(rejected_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
        f"{landing}/rejected/{table}"
    )
    ok, bad = int(accepted_obs.get["n"]), int(rejected_obs.get["n"])
    return {"source_table": table, "rows_read": ok + bad, "rows_accepted": ok, "rows_rejected": bad}


def ingest_sources(spark: SparkSession, location: str, landing: str, fmt: str = "parquet") -> DataFrame:
    """Check and land all eight sources from ``location`` under ``landing``; one count row per table.

    Every schema is checked first, so a mismatch fails the job before any write.
    """
    frames = {t: read_source(spark, location, t, fmt) for t in SOURCE_TABLES}
    counts = [ingest_table(frames[t], t, landing.rstrip("/")) for t in SOURCE_TABLES]
    schema = "source_table string, rows_read bigint, rows_accepted bigint, rows_rejected bigint"
    return spark.createDataFrame(counts, schema)
