"""Route-network analysis as iterative DataFrame jobs.

Each iteration is a join of the current per-airport values with the route
edges and an aggregate by airport. Lineage is cut with reliable checkpoints
(``spark.checkpoint.dir``) so a lost executor recomputes one step, not the
whole history. The iteration counts are bounded by the network's diameter
(components, hops), the flights of the longest soonest way (earliest arrivals) or by the convergence rate 0.85 (hub rank).
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root

# Airports left from are broadcast up to this many; more are shuffled.
BROADCAST_AIRPORTS = 1_000_000


def _nodes(fact_flight: DataFrame) -> DataFrame:
    ends = fact_flight.select(F.col("from_airport_id").alias("airport_id")).unionByName(
        fact_flight.select(F.col("to_airport_id").alias("airport_id"))
    )
    return ends.distinct()


def airport_network_components(fact_flight: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network; ``component_id`` is the smallest member.

    Min-label propagation: every airport takes the smallest label among
    itself and its neighbours until no label changes.
    """
    checkpoint_root(fact_flight.sparkSession)
    pairs = fact_flight.select(F.col("from_airport_id").alias("a"), F.col("to_airport_id").alias("b")).distinct()
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = _nodes(fact_flight).select("airport_id", F.col("airport_id").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels.withColumnRenamed("airport_id", "a"), "a").groupBy(
            F.col("b").alias("airport_id")
        ).agg(F.min("label").alias("_offer"))
        updated = labels.join(offers, "airport_id", "left").select(
            "airport_id",
            F.least("label", F.coalesce("_offer", "label")).alias("label"),
            (F.coalesce("_offer", "label") < F.col("label")).alias("_changed"),
        ).checkpoint()
        changed = updated.where("_changed").count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "airport_id", F.col("label").alias("component_id"), F.col("component_size").cast("bigint")
    )


def airport_hub_rank(
    fact_flight: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    check_every: int = 10,
) -> DataFrame:
    """Flight-weighted random-walk score per airport, summing to 1.

    Edges ``u -> v`` weigh the flights from u to v (self-loops included);
    airports without outgoing flights spread their score evenly over all N
    airports, as does the teleport share ``1 - damping``. Because both spread
    uniformly, the fixed point is the normalised solution of
    ``y = (1 - d) / N + d * P^T y`` with dangling rows left empty, which needs
    no global sum inside the loop. Iterates until the largest relative change
    over ``check_every`` steps is below ``tolerance``; the error left is then
    about ``damping ** check_every / (1 - damping ** check_every)`` times that
    change, a quarter of it for the defaults.
    """
    checkpoint_root(fact_flight.sparkSession)
    nodes = _nodes(fact_flight).checkpoint()
    n = nodes.count()
    weights = fact_flight.groupBy(F.col("from_airport_id").alias("src"), F.col("to_airport_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    edges = weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    base = (1.0 - damping) / n
    rank = nodes.select("airport_id", F.lit(base).alias("y")).checkpoint()
    done = 0
    while True:
        previous = rank
        for _ in range(check_every):
            flow = edges.join(rank.withColumnRenamed("airport_id", "src"), "src").groupBy(
                F.col("dst").alias("airport_id")
            ).agg(F.sum(F.col("y") * F.col("p")).alias("_in"))
            rank = nodes.join(flow, "airport_id", "left").select(
                "airport_id", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y")
            )
        rank = rank.checkpoint()
        done += check_every
        change = rank.join(previous.withColumnRenamed("y", "_old"), "airport_id").agg(
            F.max(F.abs(F.col("y") - F.col("_old")) / F.col("_old")).alias("d")
        ).first()["d"]
        if change is None or change < tolerance:
            break
    total = rank.select(F.sum("y")).scalar()
    return rank.select("airport_id", (F.col("y") / total).alias("hub_rank"))


def busiest_origin(fact_flight: DataFrame) -> int | None:
    """The airport that is origin of the most flights, ties to the smallest id."""
    row = (
        fact_flight.groupBy("from_airport_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("from_airport_id").asc())
        .first()
    )
    return None if row is None else row["from_airport_id"]


def min_hops_from_hub(fact_flight: DataFrame, source: int | None = None) -> DataFrame:
    """Fewest flights from the busiest origin to every reachable airport, following direction.

    Breadth-first search by frontier: each step joins the newly reached
    airports with the routes and keeps destinations not reached before.
    """
    spark = fact_flight.sparkSession
    checkpoint_root(spark)
    source = busiest_origin(fact_flight) if source is None else source
    if source is None:
        return spark.createDataFrame([], "airport_id bigint, hops int")
    edges = fact_flight.select(F.col("from_airport_id").alias("src"), F.col("to_airport_id").alias("airport_id")).distinct().checkpoint()
    reached = spark.range(1).select(F.lit(source).cast("bigint").alias("airport_id"), F.lit(0).alias("hops")).checkpoint()
    frontier = reached.select("airport_id")
    for hop in count(1):
        step = (
            edges.join(frontier.withColumnRenamed("airport_id", "src"), "src")
            .select("airport_id")
            .distinct()
            .join(reached.select("airport_id"), "airport_id", "left_anti")
            .checkpoint()
        )
        if step.count() == 0:
            break
        reached = reached.unionByName(step.select("airport_id", F.lit(hop).alias("hops"))).checkpoint()
        frontier = step
    return reached


def earliest_arrivals_from_hub(fact_flight: DataFrame, start: dt.datetime, source: int | None = None) -> DataFrame:
    """When a traveller who is at the busiest origin at ``start`` can be at each airport at the earliest.

    ``flights`` is the fewest flights that get them there at that time. A flight can be taken from the
    moment of its departure; those that arrive before they depart are left out.

    Step k finds what k flights can improve. Only airports that the step before
    reached sooner are left from again, and only by flights that were not in reach until then.
    """
    spark = fact_flight.sparkSession
    checkpoint_root(spark)
    source = busiest_origin(fact_flight) if source is None else source
    schema = "airport_id bigint, earliest_arrival timestamp_ntz, flights int"
    if source is None:
        return spark.createDataFrame([], schema)
    timetable = fact_flight.where("arrival_datetime >= departure_datetime").select(
        F.col("from_airport_id").alias("src"), F.col("to_airport_id").alias("airport_id"), "departure_datetime", "arrival_datetime"
    )
    reached = spark.createDataFrame([(source, start, 0)], schema).checkpoint()
    frontier, airports = reached.select("airport_id", F.col("earliest_arrival").alias("at"), F.lit(None).cast("timestamp_ntz").alias("until")), 1
    for k in count(1):
        ready = frontier.withColumnRenamed("airport_id", "src")
        ready = F.broadcast(ready) if airports <= BROADCAST_AIRPORTS else ready
        in_reach = (F.col("departure_datetime") >= F.col("at")) & (F.col("until").isNull() | (F.col("departure_datetime") < F.col("until")))
        arrivals = timetable.join(ready, "src").where(in_reach).groupBy("airport_id").agg(F.min("arrival_datetime").alias("at"))
        sooner = arrivals.join(reached.select("airport_id", F.col("earliest_arrival").alias("until")), "airport_id", "left")
        frontier = sooner.where("until is null or at < until").checkpoint()
        airports = frontier.count()
        if airports == 0:
            return reached
        improved = frontier.select("airport_id", F.col("at").alias("earliest_arrival"), F.lit(k).alias("flights"))
        reached = reached.join(frontier, "airport_id", "left_anti").unionByName(improved).checkpoint()
