"""Merges of a batch into stored rows, as pure DataFrame functions.

The on-disk jobs write what these return; nothing here writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH = "_in_target"
FROM_BATCH = "_in_batch"


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order_cols`` then all other columns.

    Re-sent copies are identical, so any choice is right for them; taking the
    smallest makes the choice deterministic if versions ever conflict.
    """
    order_cols = order_cols or []
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    fields = order_cols + rest
    if not fields:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(f"`{c}`").alias(f"f{i}") for i, c in enumerate(fields)])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.f{i}").alias(c) for i, c in enumerate(fields)]).select(*df.columns)


def insert_missing(target: DataFrame | None, batch: DataFrame, keys: list[str], order_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``batch`` to append so the first stored version of each key wins.

    The batch is reduced to one row per key, then keys already stored are
    removed with an anti-join against the key columns of every stored row.
    """
    fresh = first_per_key(batch, keys, order_cols)
    if target is None:
        return fresh
    return fresh.join(target.select(*keys).distinct(), keys, "left_anti")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], update_cols: list[str] | None = None) -> DataFrame:
    """Type-1 merge: new keys inserted, matched keys overwrite ``update_cols`` (NULLs included).

    Rows only in ``target`` stay as they are; nothing is deleted. Each column
    is chosen by whether the key matched, never by ``coalesce``, so a NULL in
    the batch replaces a stored value. Adds ``change_type``: inserted, updated,
    unchanged or kept (stored only).
    """
    columns = list(batch.columns) if target is None else list(target.columns)
    if target is None:
        return batch.withColumn("change_type", F.lit("inserted"))
    update_cols = update_cols if update_cols is not None else [c for c in batch.columns if c not in keys]
    t = target.withColumn(MATCH, F.lit(True)).alias("t")
    b = batch.withColumn(FROM_BATCH, F.lit(True)).alias("b")
    joined = t.join(b, keys, "full")
    in_t = F.col(f"t.{MATCH}").isNotNull()
    in_b = F.col(f"b.{FROM_BATCH}").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_b, F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        elif c in batch.columns:
            out.append(F.when(in_t, F.col(f"t.`{c}`")).otherwise(F.col(f"b.`{c}`")).alias(c))
        else:
            out.append(F.col(f"t.`{c}`").alias(c))
    differs = reduce(
        lambda acc, c: acc | ~_same(F.col(f"t.`{c}`"), F.col(f"b.`{c}`")),
        [c for c in update_cols],
        F.lit(False),
    )
    change = (
        F.when(~in_t, F.lit("inserted"))
        .when(~in_b, F.lit("kept"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*out, change.alias("change_type"))


def replace_range(target: DataFrame | None, batch: DataFrame, col: str, lo, hi) -> DataFrame:
    """Stored rows with ``col`` outside ``[lo, hi]`` plus the batch rows.

    No stored row inside the range survives, so keys that lost all their rows
    disappear; the batch is expected to lie inside the range.
    """
    if target is None:
        return batch
    kept = target.where(~F.col(col).between(lo, hi))
    return kept.unionByName(batch.select(*target.columns))


def load_metrics(
    target: DataFrame | None, batch: DataFrame, keys: list[str], cols: list[str], by: list[str] | None = None
) -> DataFrame:
    """How merging ``batch`` affects ``target``: rows inserted, changed, unchanged, stored only.

    One row, or one per value of the key columns ``by``. Measures are compared
    with NULL equal to NULL. The counts must be taken before the write, since a
    lazy plan evaluated later sees the new state.
    """
    by = by or []
    if target is None:
        return batch.groupBy(*by).agg(
            F.count(F.lit(1)).alias("inserted"),
            F.lit(0).cast("bigint").alias("changed"),
            F.lit(0).cast("bigint").alias("unchanged"),
            F.lit(0).cast("bigint").alias("stored_only"),
        )
    t = target.select(*keys, *cols).withColumn(MATCH, F.lit(True)).alias("t")
    b = batch.select(*keys, *cols).withColumn(FROM_BATCH, F.lit(True)).alias("b")
    joined = t.join(b, keys, "full")
    in_t = F.col(f"t.{MATCH}").isNotNull()
    in_b = F.col(f"b.{FROM_BATCH}").isNotNull()
    equal = reduce(lambda acc, c: acc & _same(F.col(f"t.`{c}`"), F.col(f"b.`{c}`")), cols, F.lit(True))
    return joined.groupBy(*by).agg(
        F.count_if(in_b & ~in_t).cast("bigint").alias("inserted"),
        F.count_if(in_b & in_t & ~equal).cast("bigint").alias("changed"),
        F.count_if(in_b & in_t & equal).cast("bigint").alias("unchanged"),
        F.count_if(in_t & ~in_b).cast("bigint").alias("stored_only"),
    )
