import numpy as np
import pytest

from flightmart.llm.quality import FEATURES, fit, score_quality, train_quality


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    x, begin, labels = rng.normal(size=(7, FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])
    model = fit([x[:3], x[3:4], x[4:]], labels, epochs=2)

    def loss():
        p = model.forward(x, begin)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, begin, labels).items():
        kept = model.weights[name]
        index = tuple(0 for _ in kept.shape)
        values = []
        for step in (1e-5, -1e-5):
            model.weights[name] = np.array(kept)
            model.weights[name][index] += step
            values.append(loss())
        model.weights[name] = kept
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(np.asarray(gradient)[index], abs=1e-6), name


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    train, rest = labels.where("crc32(string(doc_id)) % 3 <> 1"), labels.where("crc32(string(doc_id)) % 3 = 1")
    rows = score_quality(docs, train_quality(docs, train)).join(rest, "doc_id").collect()
    bad = [r.score < 0.5 for r in rows if r.quality == 0]
    good = [r.score >= 0.5 for r in rows if r.quality == 1]
    assert np.mean(bad) > 0.8 and np.mean(good) > 0.97, (np.mean(bad), np.mean(good), len(rows))


def test_odd_tables(spark, docs):
    labels = spark.createDataFrame([(0, None), (1, 1), (2, 0)], "doc_id long, quality int")
    df = docs([None, "good words here", "BAD BAD BAD!!", "", "x" * 50_000])
    assert all(0 <= r.score <= 1 for r in score_quality(df, train_quality(df, labels)).collect())
    empty = train_quality(docs([]), labels.limit(0))
    assert score_quality(docs([]), empty).count() == 0
    assert [r.score for r in score_quality(docs(["a"]), empty).collect()] == [0.5]
