"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole has a label. Each passage is
encoded from its bytes and words, a gated attention learns which passages decide, and
the weighted passage representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import use_text_batches
from flightmart.llm.word_hashes import hash_words, text_buffers, text_runs

PASSAGE_BYTES = 1000
# Most labelled documents that training reads.
TRAINING_DOCUMENTS = 6000
HIDDEN = 32
EPOCHS = 60
FEATURES = 129 + 4

_KIND = np.minimum(np.arange(256), 128)


def passage_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's index, a feature row per passage, and where each text's passages begin.

    Features are the square roots of byte shares (all bytes beyond ASCII together) and of
    four word measures: repeats of the word before, words seen earlier in the passage,
    words per byte, and the passage's fill. An empty text has one passage of zeros.
    """
    data, offsets = text_buffers(texts)
    for first, last in text_runs(offsets):
        at = offsets[first : last + 1]
        sizes = np.diff(at)
        passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
        begin = np.r_[0, np.cumsum(passages)]
        total = int(begin[-1])
        owner = np.repeat(begin[:-1], sizes) + (np.arange(int(at[-1] - at[0])) - np.repeat(at[:-1] - at[0], sizes)) // PASSAGE_BYTES
        part = data[int(at[0]) : int(at[-1])]
        length = np.maximum(np.bincount(owner, minlength=total), 1)
        counts = np.bincount(owner * 129 + _KIND[part], minlength=total * 129).reshape(total, 129)
        words, word_at = hash_words(data, at)
        # Words are spread evenly over their text's passages; exact borders do not matter here.
        n_words = np.diff(word_at)
        order = np.arange(len(words)) - np.repeat(word_at[:-1], n_words)
        home = np.repeat(begin[:-1], n_words) + order * np.repeat(passages, n_words) // np.maximum(np.repeat(n_words, n_words), 1)
        per_passage = np.maximum(np.bincount(home, minlength=total), 1)
        same = np.zeros(len(words), dtype=bool)
        same[1:] = (words[1:] == words[:-1]) & (home[1:] == home[:-1])
        by_word = np.lexsort((words, home))
        seen = np.zeros(len(words), dtype=bool)
        seen[by_word[1:]] = (words[by_word[1:]] == words[by_word[:-1]]) & (home[by_word[1:]] == home[by_word[:-1]])
        measures = [
            np.bincount(home, weights=same, minlength=total) / per_passage,
            np.bincount(home, weights=seen, minlength=total) / per_passage,
            np.bincount(home, minlength=total) / length,
            length / PASSAGE_BYTES,
        ]
        yield first, np.sqrt(np.column_stack([counts / length[:, None], *measures])).astype(np.float32), begin


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the final score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh((x - w["mean"]) / w["scale"] @ w["encode"] + w["encode_bias"])
        gate, view = 1 / (1 + np.exp(-h @ w["gate"])), np.tanh(h @ w["view"])
        raw = (gate * view) @ w["attend"]
        sizes = np.diff(begin)
        shifted = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begin[:-1]), sizes))
        share = shifted / np.repeat(np.add.reduceat(shifted, begin[:-1]), sizes)
        bag = np.add.reduceat(share[:, None] * h, begin[:-1])
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
        return {"h": h, "gate": gate, "view": view, "share": share, "bag": bag, "score": score}

    def gradients(self, x: np.ndarray, begin: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, f, sizes = self.weights, self.forward(x, begin), np.diff(begin)
        d_logit = (f["score"] - labels) / len(labels)
        d_bag = np.repeat(d_logit[:, None] * w["score"], sizes, axis=0)
        d_share = (d_bag * f["h"]).sum(axis=1)
        d_raw = f["share"] * (d_share - np.repeat(np.add.reduceat(f["share"] * d_share, begin[:-1]), sizes))
        d_mixed = d_raw[:, None] * w["attend"]
        d_gate = d_mixed * f["view"] * f["gate"] * (1 - f["gate"])
        d_view = d_mixed * f["gate"] * (1 - f["view"] ** 2)
        d_h = (d_bag * f["share"][:, None] + d_gate @ w["gate"].T + d_view @ w["view"].T) * (1 - f["h"] ** 2)
        return {
            "encode": ((x - w["mean"]) / w["scale"]).T @ d_h,
            "encode_bias": d_h.sum(axis=0),
            "gate": f["h"].T @ d_gate,
            "view": f["h"].T @ d_view,
            "attend": (f["gate"] * f["view"]).T @ d_raw,
            "score": f["bag"].T @ d_logit,
            "score_bias": d_logit.sum(),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Train on bags of passage features with Adam; without bags the model scores every text 0.5."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    weights = {
        "mean": every.mean(axis=0),
        "scale": every.std(axis=0) + 0.02,
        "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)),
        "encode_bias": np.zeros(HIDDEN),
        "gate": rng.normal(0, 0.2, (HIDDEN, HIDDEN)),
        "view": rng.normal(0, 0.2, (HIDDEN, HIDDEN)),
        "attend": rng.normal(0, 0.2, HIDDEN),
        "score": np.zeros(HIDDEN),
        "score_bias": np.zeros(()),
    }
    model = QualityModel(weights)
    first = {k: 0.0 for k in weights}
    second = {k: 0.0 for k in weights}
    step = 0
    for _ in range(epochs if bags else 0):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            step += 1
            begin = np.r_[0, np.cumsum([len(bags[i]) for i in batch])]
            for k, g in model.gradients(np.concatenate([bags[i] for i in batch]), begin, labels[batch]).items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Learn from at most ``most`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (1 is good, 0 bad; null is skipped).
    """
    use_text_batches(docs.sparkSession)
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, begin in passage_features(batch.column(1)):
                rows = [x[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())], names=["label", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most ``most`` ids and labels are broadcast.
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(encoded, "label int, x binary").collect()
    rows.sort(key=lambda r: (r.label, r.x))
    return fit([np.frombuffer(r.x, dtype=np.float32).reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of each whole text; null counts as empty."""
    use_text_batches(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, begin in passage_features(batch.column(1)):
                score = model.forward(x, begin)["score"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(score)), pa.array(score, pa.float64())], names=["id", "score"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(scored, "id long, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    use_text_batches(docs.sparkSession)
    text_at = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, begin in passage_features(batch.column(text_at)):
                score = model.forward(x, begin)["score"]
                yield batch.slice(first, len(score)).filter(pa.array(score >= least))

    return docs.mapInArrow(good, docs.schema)
