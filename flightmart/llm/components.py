"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stage


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node id reachable from each linked node: columns ``node`` and ``component_id``.

    Alternates two local rewrites until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest node next
    to it. The links end as one star per component. Each rewrite is a grouped
    minimum and a join, so no task gathers the neighbours of a popular node.
    Nodes without a link to another node are absent; an empty input gives no rows.
    """
    edges = stage(
        links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).where("u > v").distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _nearest(large)
        small = large.join(near, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.unionByName(near.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
        before = state
