"""Joins that stay balanced when one key holds a large share of the rows.

One flight can carry a tenth or more of all bookings. A shuffle join on
``flight_id`` would send all of that flight's rows to one task. Here the hot
keys are found first from an aggregate (one row per key, partially combined on
the map side), and their rows are joined by broadcasting the few matching rows
of the other side, while all other keys take the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows, so at most
# 1 / HOT_SHARE keys are ever broadcast.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> DataFrame:
    """Keys of ``df`` holding at least ``min_share`` of its rows (at most ``1 / min_share`` of them)."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= total * F.lit(min_share))
        .select(key)
    )


def split_hot_join(big: DataFrame, other: DataFrame, key: str, hot: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """``big.join(other, key, how)`` with the hot keys of ``big`` joined by broadcast.

    ``other`` must hold at most one row per key (a fact or dimension keyed by
    ``key``), so its rows for the hot keys are no more than the hot keys
    themselves. ``how`` is ``inner`` or ``left``. The hot keys are found once, ahead of the join.
    """
    hot = hot_keys(big, key).checkpoint() if hot is None else hot
    hot_ids = F.broadcast(hot.select(key))
    big_hot = big.join(hot_ids, key, "left_semi")
    big_cold = big.join(hot_ids, key, "left_anti")
    other_hot = other.join(hot_ids, key, "left_semi")
    return big_hot.join(F.broadcast(other_hot), key, how).unionByName(big_cold.join(other, key, how))
