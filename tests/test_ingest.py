"""Validated landing: schema checks and row rules. Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightmart.sources import SchemaMismatch, check_schema
from flightmart.sources.ingest import broken_rules, ingest_sources


def test_schema_mismatch_fails(spark):
    df = spark.createDataFrame([(1, "AAA", "KAAA", "x")], "airport_id int, iata string, icao string, name string")
    with pytest.raises(SchemaMismatch):
        check_schema("airport", df)
    with pytest.raises(SchemaMismatch):
        check_schema("airport", spark.createDataFrame([(1,)], "airport_id bigint"))


def test_row_rules(spark):
    rows = [
        (dt.date(2015, 6, 1), "12:00:00", 1, Decimal("1.0"), Decimal("1.0"), Decimal("1.00"), Decimal("1.00"), None, 1),
        (dt.date(2015, 6, 1), "24:00:00", 1, Decimal("1.0"), Decimal("1.0"), Decimal("1.00"), Decimal("1.00"), "x", 1),
        (dt.date(2015, 6, 1), "7:5:00", 1, Decimal("1.0"), Decimal("1.0"), Decimal("1.00"), Decimal("1.00"), "x", 1),
    ]
    from flightmart.sources.schemas import SOURCE_SCHEMAS

    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["weatherdata"])
    got = [r.rule for r in df.select(broken_rules("weatherdata").alias("rule")).collect()]
    assert got == [None, "time is HH:mm:ss", "time is HH:mm:ss"]


def test_ingest_counts_add_up(spark, data_dir, scratch):
    out = {r.source_table: r for r in ingest_sources(spark, f"{data_dir}/odd", scratch).collect()}
    assert len(out) == 8
    for r in out.values():
        assert r.rows_read == r.rows_accepted + r.rows_rejected
    flight = spark.read.parquet(f"{data_dir}/odd/flight.parquet")
    bad = flight.where((F.col("arrival") < F.col("departure")) | (F.col("from") == F.col("to"))).count()
    assert out["flight"].rows_rejected == bad
    rejected = spark.read.parquet(f"{scratch}/rejected/flight")
    assert rejected.count() == bad and "rejected_rules" in rejected.columns
