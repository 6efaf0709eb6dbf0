"""Merges, keys, exact rounding, calendar and skew-split joins on small built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flightmart.functions import dim_date, half_up_pct, half_up_ratio
from flightmart.operators import (
    assign_keys,
    dense_index,
    first_per_key,
    insert_missing,
    load_metrics,
    replace_range,
    split_hot_join,
    upsert,
)


def test_half_up_ratio_is_exact(spark):
    rows = [(1, 8), (5, 2), (-5, 2), (2, 3), (12499, 100), (0, 7), (3, 0), (None, 2)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r.q for r in df.select(half_up_ratio(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [Decimal("0.13"), Decimal("2.50"), Decimal("-2.50"), Decimal("0.67"), Decimal("124.99"), Decimal("0.00"), None, None]
    money = spark.createDataFrame([(Decimal("200.01"), 2), (Decimal("0.05"), 2)], "m decimal(18,2), n bigint")
    assert [r.q for r in money.select(half_up_ratio(F.col("m"), F.col("n")).alias("q")).collect()] == [Decimal("100.01"), Decimal("0.03")]
    pct = spark.createDataFrame([(5, 12)], "a bigint, b bigint").select(half_up_pct(F.col("a"), F.col("b")).alias("p")).first().p
    assert pct == Decimal("41.67")


def test_dim_date(spark):
    days = dim_date(spark, "2015-06-27", "2015-07-01").orderBy("date_key").collect()
    assert [r.date_key for r in days] == [20150627, 20150628, 20150629, 20150630, 20150701]
    assert (days[0].day_name, days[0].day_of_week, days[0].is_weekend) == ("Saturday", 7, True)
    assert (days[1].day_name, days[1].day_of_week, days[1].is_weekend) == ("Sunday", 1, True)
    assert days[4].month_name == "July" and days[4].quarter == 3
    assert dim_date(spark, "2015-07-02", "2015-07-01").count() == 0


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    keyed = dense_index(df, ["k"], "key", start=1).orderBy("k").collect()
    assert [r.key for r in keyed] == list(range(1, 1001))


def test_dense_index_keeps_every_wide_row(spark):
    df = spark.range(150_000).select((F.col("id") * 7919 % 150_000).alias("k"), F.repeat(F.lit("label "), 40).alias("label"))
    keyed = dense_index(df, ["k"], "key").where(F.col("key") == F.col("k") + 1)
    assert keyed.agg(F.count_distinct("key"), F.count("label")).first() == (150_000, 150_000)


def test_assign_keys_keeps_stored(spark):
    stored = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "id bigint, key int")
    batch = spark.createDataFrame([(5,), (20,), (40,), (30,)], "id bigint")
    got = sorted(tuple(r) for r in assign_keys(stored, batch, ["id"], "key").collect())
    assert got == [(5, 4), (20, 2), (30, 3), (40, 5)]


def test_upsert_overwrites_with_nulls_and_keeps_others(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k int, v string, w int")
    batch = spark.createDataFrame([(2, None, 2), (3, "c", 3), (4, "d", 4)], "k int, v string, w int")
    got = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert got == [(1, "a", 1, "kept"), (2, None, 2, "updated"), (3, "c", 3, "unchanged"), (4, "d", 4, "inserted")]


def test_insert_missing_first_version_wins(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x"), (3, "y")], "k int, v string")
    fresh = insert_missing(target, batch, ["k"])
    assert sorted(tuple(r) for r in fresh.collect()) == [(2, "x"), (3, "y")]
    merged = target.unionByName(fresh)
    assert insert_missing(merged, batch, ["k"]).count() == 0


def test_first_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "k int, v string")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"]).collect()) == [(1, "a"), (2, None)]


def test_replace_range(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "d int, v string")
    batch = spark.createDataFrame([(2, "new")], "d int, v string")
    assert sorted(tuple(r) for r in replace_range(target, batch, "d", 2, 3).collect()) == [(1, "x"), (2, "new")]
    empty = spark.createDataFrame([], "d int, v string")
    assert sorted(tuple(r) for r in replace_range(target, empty, "d", 1, 2).collect()) == [(3, "z")]


def test_load_metrics(spark):
    target = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "k int, m int")
    batch = spark.createDataFrame([(1, 10), (2, None), (3, 31), (4, 40)], "k int, m int")
    assert tuple(load_metrics(target, batch, ["k"], ["m"]).first()) == (1, 1, 2, 0)


def test_split_hot_join_matches_plain_join(spark):
    # One key holds most rows; the others are spread out.
    big = spark.range(0, 20000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"), F.col("id"))
    small = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    plain = sorted(tuple(r) for r in big.join(small, "k").collect())
    split = sorted(tuple(r) for r in split_hot_join(big, small, "k").select("k", "id", "attr").collect())
    assert plain == split
    left = sorted(tuple(r) for r in split_hot_join(big, small, "k", how="left").select("k", "id", "attr").collect())
    assert left == sorted(tuple(r) for r in big.join(small, "k", "left").select("k", "id", "attr").collect())
