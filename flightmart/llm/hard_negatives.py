"""Hard negatives: rows of another label that score close below an anchor's best rows of its own.

Scored pairs are packed into keys of anchor, falling score and id. One shuffle by anchor sorts
them within partitions, so that a single pass over a partition opens a window at each positive and hands out
the negatives that fall into it, without holding an anchor's rows.

Anchors meet all rows in blocks, and each block sends on only the pairs that can still matter:
first its best positives, then, once the windows are known, the first negatives in each of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.staging import stage, use_text_batches

# Anchors in one block, and parts that the rows are dealt into for each block.
BLOCK_ANCHORS, PARTS = 2048, 16
# Up to so many anchors are brought to the rows; more are shuffled with them.
BROADCAST_ANCHORS = 16_384

_PAIRS = "anchor_id long, score long, other_id long"
_PACK = "width int, part int, ids array<long>, labels array<long>, coordinates array<double>"


def packed_rows(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, vector) as matrices of whole numbers, one for each length of vector, in order of ids."""
    part = 0
    for batch in batches:
        ids, labels = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        widths = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            at = at[np.argsort(ids[at], kind="stable")]
            vectors = batch.column(2).take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
            columns = [ids[at], labels[at], np.floor(vectors * scale)]
            part += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([part % PARTS], pa.int32()), *[pa.array([c]) for c in columns]],
                names=["width", "part", "ids", "labels", "coordinates"],
            )


def best_positives(scores: np.ndarray, same: np.ndarray, count: int) -> np.ndarray:
    """Which rows, given in order of ids, are among the first ``count`` of the same label."""
    order = np.argsort(np.where(same, -scores, np.inf), axis=1, kind="stable")[:, :count]
    best = np.zeros_like(same)
    np.put_along_axis(best, order, True, axis=1)
    return best & same


def first_in_windows(scores: np.ndarray, other: np.ndarray, positives: list[list[int]], count: int, low: int, high: int) -> np.ndarray:
    """Which rows of another label are among the first ``count`` in the window of one of the anchor's positives."""
    chosen = np.zeros_like(other)
    falling = np.where(other, -scores, np.inf)
    order = np.argsort(falling, axis=1, kind="stable")
    for at, windows in enumerate(positives):
        ordered = falling[at, order[at]]
        for positive in windows:
            # Whole numbers n with low * positive <= 100 * n <= high * positive.
            begin = np.searchsorted(ordered, -(high * positive // 100), "left")
            end = np.searchsorted(ordered, low * positive // -100, "right")
            chosen[at, order[at, begin : min(end, begin + count)]] = True
    return chosen


def negatives_in_order(keys: Iterable[tuple[int, int, int, int]], count: int, low: int, high: int) -> Iterator[tuple]:
    """Negatives for each positive from keys (anchor, -score, 0 for positives or 1, id) in rising order.

    Keeps only the open windows. A key that repeats counts once.
    """
    anchor = previous = None
    windows: list[list[int]] = []
    for key in keys:
        if key == previous:
            continue
        if key[0] != anchor:
            anchor, windows = key[0], []
        previous = key
        score, other = -key[1], key[3]
        if key[2] == 0:
            windows.append([other, score, 0])
            continue
        for window in windows:
            if window[2] < count and low * window[1] <= 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], other, window[1], score


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label: the first ``negatives`` of other labels.

    ``anchors`` says which rows are anchors. Coordinates become ``floor(scale * x)`` and a pair's score is the inner
    product, exact up to 2^53. Higher scores come first, equal ones by smaller id. A negative's
    score lies between ``low`` and ``high`` percent of the positive's, so positives below 0 have none.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without id, label or vector and those with null or non-finite parts take no part; vectors
    meet only others of their length. A repeated row counts once, and rows that share an id but differ count as several.
    """
    spark = vectors.sparkSession
    use_text_batches(spark)
    v = F.col("vector")
    sound = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & sound)
    packs = rows.select("id", "label", "vector").mapInArrow(lambda batches: packed_rows(batches, scale), _PACK)
    asked = stage(rows.where("is_anchor").select("id", "label", "vector").distinct(), "anchors")
    total = asked.count()
    blocks = max(1, -(-total // BLOCK_ANCHORS))

    def scored(questions: DataFrame, choose) -> DataFrame:
        """Pairs of an anchor and a row that ``choose`` keeps within their block; ``windows`` are the anchor's positive scores."""
        fields = F.struct("id", "label", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), "windows")
        grouped = questions.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(
            F.collect_list(fields).alias("anchors")
        )
        dealt = grouped.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        dealt = F.broadcast(dealt) if total <= BROADCAST_ANCHORS else dealt
        met = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(dealt, ["width", "block", "part"])

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, labels, coordinates, block in zip(*batch.columns, strict=True):
                    ids, labels = ids.values.to_numpy(), labels.values.to_numpy()
                    block = block.values
                    own, kinds = (block.field(k).to_numpy(zero_copy_only=False) for k in ("id", "label"))
                    left = block.field("vector").flatten().to_numpy().reshape(len(own), -1)
                    scores = left @ coordinates.values.to_numpy().reshape(len(ids), -1).T
                    kept = choose(scores, kinds[:, None] == labels, own[:, None] != ids, block.field("windows").to_pylist())
                    a, b = np.nonzero(kept)
                    found = [own[a], scores[a, b].astype(np.int64), ids[b]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["anchor_id", "score", "other_id"])

        return met.select("ids", "labels", "coordinates", "anchors").mapInArrow(pairs, _PAIRS).distinct()

    none = F.array().cast("array<long>").alias("windows")
    near = scored(asked.select("*", none), lambda scores, same, others, _: best_positives(scores, same & others, positives))
    ranked = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")))
    chosen = stage(ranked.where(F.col("place") <= positives).drop("place"), "positives")
    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("windows"))
    hard = scored(
        asked.join(windows, "id"),
        lambda scores, same, _, known: first_in_windows(scores, ~same, known, negatives, low, high),
    )
    # Of equal scores the positives come first, so that their windows are open.
    keyed = chosen.select("*", F.lit(0).alias("kind")).unionByName(hard.select("*", F.lit(1).alias("kind")))
    in_order = keyed.rdd.map(lambda r: ((r.anchor_id, -r.score, r.kind, r.other_id), None)).repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: hash(key[0])
    )
    mined = in_order.mapPartitions(lambda pairs: negatives_in_order((key for key, _ in pairs), negatives, low, high))
    return spark.createDataFrame(
        mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
