import math
import random

from pyspark.sql import functions as F

from flightmart.llm import hard_negatives as H


def brute_force(rows, positives=5, negatives=10):
    """All rules by plain loops."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, pid, _ in [s for s in scores if s[2]][:positives]:
            window = [s for s in scores if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(a, pid, k, n[1], -p, -n[0]) for k, n in enumerate(window, 1)}
    return found


def made_up_rows(seed, size=300):
    """Made-up vectors around a few centres, many of them equal, some odd."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-0.2, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(size):
        v = [x + rng.choice([0, 0, 0.1, 0.3]) for x in centres[rng.randrange(4)]]
        rows.append((i, v, rng.choice([0, 1, 2, 2])))
    rows[3], rows[4], rows[5] = (3, None, 1), (4, [float("nan")] * 6, 1), (5, [math.inf] * 6, 1)
    rows[6], rows[7], rows[8], rows[9] = (6, [None] * 6, 1), (7, rows[7][1], None), (8, [], 2), (9, [1.0, 2.0], 2)
    rows[10], rows[20], rows[21] = (10, [0.0] * 6, 1), (20, [1.0, 2.0], 2), (21, [0.5, 1.0], 0)
    return rows


def mine(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("extra"))
    got = H.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    return [tuple(r) for r in got.collect()]


def single(rows):
    """Coordinates as the table's single precision holds them."""
    import numpy as np

    return [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


def test_equals_brute_force(spark):
    rows = made_up_rows(1)
    got = mine(spark, rows)
    assert len(got) == len(set(got))
    assert set(got) == brute_force(single(rows)) and len(got) > 500


def test_many_blocks_and_repeated_rows_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(H, "BROADCAST_ANCHORS", 0)
    rows = made_up_rows(2)
    assert set(mine(spark, rows + rows[10:60] * 3)) == brute_force(single(rows))
    assert mine(spark, []) == []
