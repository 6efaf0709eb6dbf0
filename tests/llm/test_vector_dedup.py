import numpy as np

from flightmart.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(12, 32))
    rows = []
    for i in range(400):
        v = base[rng.integers(12)] + rng.normal(size=32) * rng.choice([0.05, 0.12, 0.2])
        rows.append((i, [float(x) for x in v.astype(np.float32)], int(rng.integers(2))))
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 3)]
    rows += [(500, None, 1), (501, [0.0] * 32, 1), (502, [float("nan")] * 32, 1), (503, rows[0][1], None), (504, [None] * 32, 1), (505, [], 1)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    x = np.array([r[1] for r in rows[:420]], dtype=np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in rows[:420]]), np.array([r[0] for r in rows[:420]])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    while True:
        smaller = np.where(linked, group, 10**9).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    for i, vec_id in enumerate(ids):
        r = got[vec_id]
        assert (r.n_links, r.component_id, r.kept) == (linked[i].sum() - 1, group[i], vec_id == group[i])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(500, 506))
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_doubles_keep_their_precision(spark):
    # The cosine of the pair is just below the threshold; rounded to floats it would reach it.
    threshold = 0.98
    angle = np.arccos(threshold) + 1e-10
    rows = [(1, [1.0, 0.0], 1), (2, [float(np.cos(angle)), float(np.sin(angle))], 1), (3, [2.0, 1e-12], 1)]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), threshold).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (0, 2), 3: (1, 1)}
