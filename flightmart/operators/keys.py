"""Surrogate keys: dense numbering in natural-key order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1

def dense_index(
    df: DataFrame, order_cols: list[str], key_col: str, start: int = 1
) -> DataFrame:
    """Number the rows of ``df`` ``start, start + 1, ...`` in ``order_cols`` order.

    The rows are range-partitioned, sorted on the order columns and checkpointed; each row's
    number is its position inside its partition plus the sizes of all earlier
    partitions. Only one small row per partition is aggregated and broadcast,
    so no task ever holds the whole table. The checkpoint fixes which partition each row
    is in, so sizes and positions come from one and the same partitioning. ``order_cols``
    must be a unique key.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = (
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(key_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def assign_keys(
    stored: DataFrame | None, batch: DataFrame, natural_key: list[str], key_col: str
) -> DataFrame:
    """Surrogate keys for ``batch``: stored members keep theirs, new ones continue after the maximum.

    Returns ``batch`` with ``key_col``. New members are numbered densely in
    natural-key order starting at the stored maximum plus one, so a dimension
    numbered only by this function runs 1..n without gaps.
    """
    if stored is None:
        return dense_index(batch, natural_key, key_col)
    known = stored.select(*natural_key, key_col)
    existing = batch.join(known, natural_key, "inner")
    fresh = batch.join(known.select(*natural_key), natural_key, "left_anti")
    top = stored.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top")).first()["_top"]
    numbered = dense_index(fresh, natural_key, key_col, start=int(top) + 1)
    return existing.unionByName(numbered)
