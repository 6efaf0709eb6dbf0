"""Near-duplicate vectors by counting collisions of one-dimensional projections.

In each of many tables a vector falls into a cell of a few coarse projections and has a
place on one fine projection. Two vectors collide when they share the cell and lie within
a window of each other. Similar vectors collide in most tables, others in few, so only
pairs with enough collisions have their cosine computed.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components
from flightmart.llm.staging import stage

# Collisions that a pair needs, and the probability with which a pair at the threshold may miss them.
COLLISIONS = 3
MISS = 1e-6
# Most vectors of a cell that are compared in one block.
BLOCK_VECTORS = 4096
# Coordinates are rounded to this grid and directions to whole numbers, so that every
# task computes exactly the same projections.
_GRID, _STEPS = 1 << 20, 64


def plan_tables(n: int, cosine: float) -> tuple[int, int, float]:
    """Coarse projections per table, number of tables, and window for ``n`` vectors.

    More vectors need finer cells, which similar pairs share less often, so more tables.
    Projections of a pair differ normally with the vectors' distance as deviation.
    """
    apart = math.sqrt(2 - 2 * cosine)
    coarse = max(4, round(math.log2(max(n, 2)) / 3))
    share = (1 - apart * math.sqrt(2 / math.pi) / (8 * apart)) ** coarse * 0.997
    tables = COLLISIONS
    while sum(math.comb(tables, k) * share**k * (1 - share) ** (tables - k) for k in range(COLLISIONS)) > MISS:
        tables += 1
    return coarse, tables, 3 * apart


@lru_cache(maxsize=4)
def _directions(width: int, tables: int, coarse: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(width)
    return np.rint(rng.normal(size=(width, tables * (coarse + 1))) * _STEPS), rng.random(tables * coarse)


def project(unit: np.ndarray, coarse: int, tables: int, window: float) -> tuple[np.ndarray, np.ndarray]:
    """Cell and fine projection of each vector in each table."""
    directions, shifts = _directions(unit.shape[1], tables, coarse)
    places = np.rint(unit * _GRID) @ directions / (_GRID * _STEPS)
    cells = np.floor(places[:, : tables * coarse] / (window * 8 / 3) + shifts).astype(np.int64).reshape(-1, tables, coarse)
    factors = np.random.default_rng(coarse).integers(1, 1 << 62, coarse) | 1
    return (cells * factors).sum(axis=2), places[:, tables * coarse :]


def _unit(packed: list[bytes], kind: type) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), dtype=kind).astype(np.float64).reshape(len(packed), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine`` and group them.

    Returns per row ``id_col``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (it is that one). Equal vectors are compared
    once. A crowded cell is compared block by block and only counts and one link per
    vector leave a task, so groups of any size fit.

    Vectors that are null, empty, zero or hold null or non-finite parts, and those without
    label, link with nothing. Only vectors of equal length are compared. Rows with a null id
    stay single; rows that repeat an id count as separate vectors of one node.
    """
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v")
    )
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    distinct = stage(usable.groupBy("label", "v").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    coarse, tables, window = plan_tables(distinct.count(), cosine)

    # Vectors given as floats travel as floats; all sums are made in double precision.
    kind = np.float32 if dict(vectors.dtypes)[vector_col] == "array<float>" else np.float64

    def placed(batches):
        for batch in batches:
            rows = [np.array(v, dtype=np.float64) for v in batch.column(3).to_pylist()]
            for width in {len(r) for r in rows}:
                own = [i for i, r in enumerate(rows) if len(r) == width]
                packed = [rows[i].astype(kind).tobytes() for i in own]
                cells, _ = project(_unit(packed, kind), coarse, tables, window)
                part = pa.table(batch.columns, names=batch.schema.names).take(pa.array(own)).combine_chunks()
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(k).combine_chunks() for k in range(3)]
                        + [pa.array(packed, pa.binary()), pa.array(np.full(len(own), t * 100_000 + width)), pa.array(cells[:, t])],
                        names=["label", "id", "copies", "v", "part", "cell"],
                    )

    label_type = dict(distinct.dtypes)["label"]
    spread = distinct.select("label", F.col("first_id").alias("id"), "copies", "v").mapInArrow(
        placed, f"label {label_type}, id long, copies long, v binary, part long, cell long"
    )
    spread = stage(spread, "placed-vectors")
    key = ["label", "part", "cell"]
    crowds = spread.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_VECTORS))
    # Each block of a cell meets itself and every later one.
    blocked = (
        spread.join(crowds, key)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compared(group: pa.Table) -> pa.Table:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        low, high, t = group["low"][0].as_py(), group["high"][0].as_py(), group["part"][0].as_py() // 100_000
        unit = _unit(group["v"].to_pylist(), kind)
        cells, places = project(unit, coarse, tables, window)
        order = np.argsort(places[:, t], kind="stable")
        ids, copies, block, unit, cells, places = (a[order] for a in (ids, copies, block, unit, cells, places))
        links, least = np.zeros(len(ids), dtype=np.int64), ids.copy()
        reach = np.searchsorted(places[:, t], places[:, t] + window, side="right")
        for i in range(len(ids)):
            near = np.arange(i + 1, reach[i])
            near = near[block[near] != block[i]] if low != high else near
            if not len(near):
                continue
            together = (cells[near] == cells[i]) & (np.abs(places[near] - places[i]) <= window)
            # A pair is judged only in the first table in which it collides.
            near = near[(together.sum(axis=1) >= COLLISIONS) & (together.argmax(axis=1) == t)]
            near = near[unit[near] @ unit[i] >= cosine]
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(np.r_[least[i], least[near]])
            if len(joined) > 1:
                least[np.isin(least, joined)] = joined[0]
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "near": least[found]})

    linked = stage(blocked.groupBy(*key, "low", "high").applyInArrow(compared, "id long, links long, near long"), "vector-links")
    groups = connected_components(linked.select("id", "near"), "id", "near")
    counted = linked.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    known = (
        distinct.join(counted, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("group_id"))
    )
    joined = given.withColumn("usable", F.coalesce(F.col("id").isNotNull() & sound, F.lit(False))).alias("g").join(
        known.alias("k"), (F.col("g.label") == F.col("k.label")) & (F.col("g.v") == F.col("k.v")) & F.col("usable"), "left"
    )
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group_id", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
