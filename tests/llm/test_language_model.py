import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import language_model as lm

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float64) for k, v in lm.new_weights().items()}
    tokens, targets = rng.integers(0, lm.RANKS, (2, lm.WINDOW)), rng.integers(0, lm.RANKS, (2, lm.WINDOW))
    _, g = lm.gradients(w, tokens, targets)
    for name in w:
        index = (tokens[0, 0], 1) if name == "embed" else tuple(1 for _ in w[name].shape)
        kept, values = w[name][index], []
        for step in (1e-5, -1e-5):
            w[name][index] = kept + step
            values.append(lm.gradients(w, tokens, targets)[0])
        w[name][index] = kept
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(g[name][index], abs=1e-6), name


def test_each_id_is_scored_once_in_its_window():
    rng, w, texts = np.random.default_rng(2), lm.new_weights(), []
    for size in (1, 5, lm.WINDOW, lm.WINDOW + 1, 3 * lm.WINDOW):
        texts.append(np.append(rng.integers(0, lm.RANKS, size - 1), lm.END).astype(np.int16))
    got = np.split(lm.token_log_probabilities(w, texts), np.cumsum([len(t) for t in texts])[:-1])
    step = lm.WINDOW - lm.CONTEXT
    for ids, scores in zip(texts, got, strict=True):
        for i in range(len(ids)):
            start = 0 if i < lm.WINDOW else (i - lm.CONTEXT) // step * step
            window = np.full((1, lm.WINDOW), lm.BEGIN)
            given = np.r_[lm.BEGIN, ids[:-1]][start : start + lm.WINDOW]
            window[0, : len(given)] = given
            h = lm.attend(w, window)["h"][0, i - start]
            top = h + np.maximum(h @ w["up"], 0) @ w["down"]
            group, own = top @ w["group"], top @ w["out"][ids[i] // lm.GROUP]
            expected = group[ids[i] // lm.GROUP] - np.log(np.exp(group).sum()) + own[ids[i] % lm.GROUP] - np.log(np.exp(own).sum())
            assert scores[i] == pytest.approx(expected, abs=1e-4)


def test_scores(spark, data_dir, docs):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").collect()] + [(10**6, None), (10**6 + 1, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(df, F.col("doc_id") % 5 != 0, PATH).collect()}
    words = {i: [*(t or "").encode().lower().split(), "end"] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(expected, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
    held = [r for r in got.values() if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert lm.score_texts(docs([]), F.lit(True), PATH).count() == 0


def test_training_reads_every_text_in_parallel(docs, monkeypatch):
    # Made-up texts; each ends in a word pair of its own kind that only training on its task's share can teach.
    texts = docs([f"{a} {b} " * 20 for a, b in (("north", "wind"), ("south", "sea"), ("east", "hill"), ("west", "town")) for _ in range(20)]).select("text")
    monkeypatch.setattr(lm, "LEAST_STEPS", 400)
    monkeypatch.setattr(lm, "TASK_WORDS", 1000)
    trained = lm.fit(texts, 3200, PATH)
    for text in ("north wind north wind", "west town west town"):
        ids = [lm.subword_ids(PATH, text)]
        assert lm.token_log_probabilities(trained, ids).sum() > lm.token_log_probabilities(lm.new_weights(), ids).sum() + 10


def test_each_pass_predicts_every_id_once():
    stream = np.r_[np.arange(1000), np.full(lm.WINDOW + 1, 1000)].astype(np.int16)
    batches, seen = lm._batches(stream, np.random.default_rng(1)), []
    while len(seen) < 999:
        seen += [i for i in next(batches)[:, 1:].ravel() if i < 1000]
    assert sorted(seen) == [*range(1, 1000)]


def test_rare_words_count_like_common_ones(docs, monkeypatch):
    monkeypatch.setattr(lm, "LEAST_STEPS", 50)
    df = docs(["the bird flew over the hill", "the river ran by the hill", "a bird by a stream", None]).unionByName(docs(["hill hill fox"]).selectExpr("null doc_id", "text"))
    scores = []
    for common in (lm.COMMON_WORDS, 2):
        monkeypatch.setattr(lm, "COMMON_WORDS", common)
        scores.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in lm.score_texts(df, F.col("doc_id") < 2, PATH).collect()})
    assert scores[0].keys() == scores[1].keys() == {0, 1, 2, 3, None}
    for i, expected in scores[0].items():
        assert scores[1][i] == pytest.approx(expected, rel=1e-6), i


def test_longer_runs_of_letters_are_less_likely(docs, monkeypatch):
    monkeypatch.setattr(lm, "LEAST_STEPS", 50)
    # Made-up texts; the runs hold no blank and are met in no training text.
    df = docs(["the bird flew over the hill", "the river ran by the hill", "qx" * 250, "qx" * 2500, "qx" * 25_000])
    score = {r.doc_id: r.score for r in lm.score_texts(df, F.col("doc_id") < 2, PATH).collect()}
    assert 0 > score[2] > 9 * score[2] > score[3] > 9 * score[3] > score[4] > -float("inf")


def test_large_values_give_no_nan():
    w = {k: v * np.float32(100) for k, v in lm.new_weights().items()}
    ids = np.append(np.arange(100), lm.END).astype(np.int16)
    scores = lm.token_log_probabilities(w, [ids])
    assert np.isfinite(scores).all() and (scores <= 1e-3).all()


@pytest.mark.parametrize("values", ["scores", "gradients"])
def test_shifting_large_values_changes_no_result(values, monkeypatch):
    rng, w, results = np.random.default_rng(4), lm.new_weights(), []
    tokens = rng.integers(0, lm.RANKS, (3, lm.WINDOW + 1)).astype(np.int16)
    for largest in (lm._LARGE, 0):
        monkeypatch.setattr(lm, "_LARGE", largest)
        if values == "scores":
            results.append([lm.token_log_probabilities(w, list(tokens))])
        else:
            results.append([*lm.gradients(w, tokens[:, :-1], tokens[:, 1:])[1].values()])
    for usual, shifted in zip(*results, strict=True):
        assert shifted == pytest.approx(usual, abs=1e-5)


def test_training_leaves_the_given_weights_alone():
    w = lm.new_weights()
    trained = lm.train(w, [np.arange(200, dtype=np.int16)], 3)
    assert all((w[k] == v).all() for k, v in lm.new_weights().items())
    assert any((w[k] != v).any() for k, v in trained.items())
