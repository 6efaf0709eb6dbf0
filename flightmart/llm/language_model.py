"""Log-probabilities of texts under a small causal self-attention model and corpus-wide word counts.

A word's probability mixes what the attention model gives its subword ids with the word's
discounted share of all training words, so frequent words profit from the counts and unseen ones from their parts.
"""

from __future__ import annotations

import base64
import math
import pickle
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stage, use_text_batches
from flightmart.llm.token_counts import PATTERN
from flightmart.llm.word_hashes import hash_words, text_buffers, text_runs

# Subword ids are those of the first ranks of the tokenizer's vocabulary; then come a text's end and its begin.
RANKS = 1023
END, BEGIN = RANKS, RANKS + 1
# An id's probability is that of its group of neighbouring ranks times its own within the group.
GROUP = 32
WINDOW, CONTEXT = 32, 8
WIDTH, INNER = 32, 64
# Training tasks hold about so many words each and average their weights after each round.
TASK_WORDS, ROUNDS = 2_000_000, 4
# Windows per training step and the largest step.
STEP_WINDOWS, RATE = 128, 0.02
# Steps of a task over all rounds, at least; a small corpus is read several times for them.
LEAST_STEPS = 1000
# Words common enough to be known to every task, at most; the others' counts are joined.
COMMON_WORDS = 131_072
# What the attention model's probabilities weigh at least, and what each word's count yields to them besides.
MODEL_SHARE, DISCOUNT = 0.8, 0.75
END_HASH = -1
# Windows scored at once (few, so that their states stay in the processor's cache), and words remembered by a task.
BATCH, REMEMBERED_WORDS = 32, 500_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_END_BYTES = np.int16(END).tobytes()
# What a position may see, and what is added to the rest where values are large.
_PAST = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))
_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e30, dtype=np.float32), 1)
# Larger values are shifted before their exponentials are taken.
_LARGE = 60


class _Subwords(dict):
    """Ids of each word met so far, as bytes; the tokenizer is cut to its first ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f) if int(rank) < RANKS}
        self.starts = np.zeros(RANKS + 2, dtype=bool)
        self.starts[[rank for piece, rank in ranks.items() if piece[:1] == b" "] + [END]] = True
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = array("h", self.encoding.encode_ordinary(" " + word.decode())).tobytes()
        return ids


@lru_cache(maxsize=1)
def _subwords(path: str) -> _Subwords:
    return _Subwords(path)


def subword_ids(path: str, text: str) -> np.ndarray:
    """Ids of the lower-cased words, each with a blank before it, and the end."""
    words = text.encode().translate(_LOWER).split()
    return np.frombuffer(b"".join([*map(_subwords(path).__getitem__, words), _END_BYTES]), dtype=np.int16)


def new_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    groups = (RANKS + 1) // GROUP
    shapes = {"embed": (RANKS + 2, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH)}
    shapes |= {"up": (WIDTH, INNER), "down": (INNER, WIDTH), "group": (WIDTH, groups), "group_bias": (groups,)}
    shapes |= {"out": (groups, WIDTH, GROUP), "out_bias": (groups, GROUP)}
    return {k: rng.normal(0, 0.5 if k == "embed" else 0.15, s).astype(np.float32) * ("bias" not in k) for k, s in shapes.items()}


def _exponentials(logits: np.ndarray) -> np.ndarray:
    """Exponentials in place, up to a factor for each row that keeps them finite."""
    if max(logits.max(), -logits.min()) > _LARGE:
        logits -= logits.max(axis=-1, keepdims=True)
    return np.exp(logits, out=logits)


def _sums(m: np.ndarray) -> np.ndarray:
    """Sums over the last axis, as a product, which is faster for short rows."""
    return (m.reshape(-1, m.shape[-1]) @ np.ones(m.shape[-1], m.dtype)).reshape(*m.shape[:-1], 1)


def _total(m: np.ndarray) -> np.ndarray:
    """Sum over the first axis, as a product."""
    return (np.ones(len(m), m.dtype) @ m.reshape(len(m), -1)).reshape(m.shape[1:])


def _projection(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w["q"] * np.float32(WIDTH**-0.5), w["k"], w["v"]], axis=1)


def attend(w: dict[str, np.ndarray], tokens: np.ndarray) -> dict[str, np.ndarray]:
    """States of a batch of windows after attention; each position sees itself and those before it."""
    x = w["embed"].take(tokens, axis=0)
    x += w["place"]
    q, k, v = np.split((x.reshape(-1, WIDTH) @ _projection(w)).reshape(*tokens.shape, 3 * WIDTH), 3, axis=2)
    a = q @ k.transpose(0, 2, 1)
    if max(a.max(), -a.min()) > _LARGE:
        a += _FUTURE
    a = _exponentials(a)
    a *= _PAST
    a /= _sums(a)
    h = a @ v
    h += x
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "h": h}


def _by_group(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts ids by their group, and the rows of each group in it."""
    group = (ids // GROUP).astype(np.int16)
    ends = np.cumsum(np.bincount(group, minlength=(RANKS + 1) // GROUP)).tolist()
    return np.argsort(group, kind="stable"), [(i, slice(a, b)) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _group_logits(w: dict[str, np.ndarray], top: np.ndarray, groups: list[tuple[int, slice]]) -> np.ndarray:
    logits = np.empty((len(top), GROUP), top.dtype)
    for i, rows in groups:
        np.matmul(top[rows], w["out"][i], out=logits[rows])
        logits[rows] += w["out_bias"][i]
    return logits


def _errors(logits: np.ndarray, column: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed loss of predicting one column of each row, and the mean loss' gradient."""
    p = _exponentials(logits)
    p /= _sums(p)
    chosen = np.arange(0, p.size, p.shape[1]) + column
    of_chosen = p.ravel()[chosen]
    loss = -np.log(of_chosen + 1e-30).sum()
    p.ravel()[chosen] = of_chosen - 1
    p *= p.dtype.type(1 / len(p))
    return float(loss), p


def gradients(w: dict[str, np.ndarray], tokens: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss of predicting ``targets`` and its gradient."""
    f = attend(w, tokens)

    def flat(m: np.ndarray) -> np.ndarray:
        return m.reshape(-1, m.shape[-1])

    targets, hidden = targets.ravel(), flat(f["h"])
    inner = hidden @ w["up"]
    np.maximum(inner, 0, out=inner)
    top = inner @ w["down"]
    top += hidden
    loss, p = _errors(top @ w["group"] + w["group_bias"], targets // GROUP)
    g = {"group": top.T @ p, "group_bias": _total(p), "out": np.zeros_like(w["out"]), "out_bias": np.zeros_like(w["out_bias"])}
    up = p @ w["group"].T
    order, groups = _by_group(targets)
    top = top.take(order, axis=0)
    own_loss, p = _errors(_group_logits(w, top, groups), targets[order] % GROUP)
    back = np.empty_like(top)
    for i, rows in groups:
        np.matmul(top[rows].T, p[rows], out=g["out"][i])
        np.matmul(p[rows], w["out"][i].T, out=back[rows])
        g["out_bias"][i] = _total(p[rows])
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    up += back.take(place, axis=0)
    below = up @ w["down"].T
    below *= inner > 0
    g |= {"down": inner.T @ up, "up": hidden.T @ below}
    up += below @ w["up"].T
    h, share = up.reshape(f["h"].shape), f["a"]
    a = h @ f["v"].transpose(0, 2, 1)
    a -= _sums(a * share)
    a *= share
    parts = np.empty((*tokens.shape, 3 * WIDTH), h.dtype)
    np.matmul(a, f["k"], out=parts[..., :WIDTH])
    np.matmul(a.transpose(0, 2, 1), f["q"], out=parts[..., WIDTH : 2 * WIDTH])
    np.matmul(share.transpose(0, 2, 1), h, out=parts[..., 2 * WIDTH :])
    g["q"], g["k"], g["v"] = np.split(flat(f["x"]).T @ flat(parts), 3, axis=1)
    g["q"] *= np.float32(WIDTH**-0.5)
    up += flat(parts) @ _projection(w).T
    g["place"] = _total(h)
    g["embed"] = np.zeros_like(w["embed"])
    order = np.argsort(tokens, axis=None, kind="stable")
    ids = tokens.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=-1))
    g["embed"][ids[first]] = np.add.reduceat(up.take(order, axis=0), first)
    return (loss + own_loss) / len(targets), g


def _batches(stream: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Windows in random order, some at a time; each pass over the stream predicts every id once."""
    first = 0
    while True:
        starts = rng.permutation(np.arange(first, len(stream) - WINDOW, WINDOW))
        for i in range(0, len(starts), STEP_WINDOWS):
            yield stream[starts[i : i + STEP_WINDOWS, None] + np.arange(WINDOW + 1)]
        first = int(rng.integers(0, min(WINDOW, len(stream) - WINDOW)))


def train(w: dict[str, np.ndarray], texts: list[np.ndarray], least_steps: int, done: float = 0.0, share: float = 1.0, seed: int = 5) -> dict[str, np.ndarray]:
    """Improve the attention model with Adam on all windows of the texts, once or until ``least_steps`` are made.

    ``done`` is how much of the whole training came before, and ``share`` how much this call is.
    """
    rng = np.random.default_rng(seed)
    stream = np.concatenate([np.r_[np.int16(BEGIN), t] for t in texts] + [np.full(WINDOW + 1, BEGIN, dtype=np.int16)])
    steps = max(least_steps, -(-(len(stream) - WINDOW) // (STEP_WINDOWS * WINDOW)))
    w = {k: v.copy() for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, part in zip(range(1, steps + 1), _batches(stream, rng)):
        _, g = gradients(w, part[:, :-1], np.minimum(part[:, 1:], END))
        rate = RATE * min(1, step / 50) * (1 - 0.95 * (done + share * step / steps))
        scale, root = np.float32(rate / (1 - 0.9**step)), np.float32((1 - 0.99**step) ** -0.5)
        for k, slope in g.items():
            first[k] *= np.float32(0.9)
            first[k] += np.float32(0.1) * slope
            slope *= slope
            slope *= np.float32(0.01)
            second[k] *= np.float32(0.99)
            second[k] += slope
            size = np.sqrt(second[k], out=slope)
            size *= root
            size += np.float32(1e-8)
            w[k] -= np.divide(first[k], size, out=size) * scale
    return w


def _average(models: list[tuple[bytes, int]]) -> tuple[dict[str, np.ndarray], int]:
    """Mean of pickled weights, by how many ids each was trained on."""
    total, size = {}, sum(n for _, n in models)
    for model, n in models:
        for k, v in pickle.loads(model).items():
            total[k] = total.get(k, 0) + v * np.float32(n / size)
    return total, size


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    models = [(r["weights"], r["size"]) for batch in batches for r in batch.to_pylist()]
    if models:
        weights, size = _average(models)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(weights)]), pa.array([size])], names=["weights", "size"])


def fit(texts: DataFrame, words: int, subwords_path: str) -> dict[str, np.ndarray]:
    """Weights of the attention model after training on every row of ``texts`` (one column) in parallel tasks.

    ``words`` is about how many words the texts hold. Tasks and steps grow with it.
    """
    weights, tasks = new_weights(), -(-words // TASK_WORDS)
    if not words:
        return weights
    least_steps = LEAST_STEPS // ROUNDS
    text = texts.columns[0]
    for i in range(ROUNDS):

        def fitted(batches: Iterator[pa.RecordBatch], weights=weights, done=i / ROUNDS) -> Iterator[pa.RecordBatch]:
            ids = [subword_ids(subwords_path, text or "") for batch in batches for text in batch.column(0).to_pylist()]
            if ids:
                trained = train(weights, ids, least_steps, done, 1 / ROUNDS)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trained)]), pa.array([sum(map(len, ids))])], names=["weights", "size"])

        part = texts.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == i).repartition(tasks)
        models = part.mapInArrow(fitted, "weights binary, size long")
        # Many models are first averaged in groups, so that few reach the driver.
        models = models.repartition(math.isqrt(tasks)).mapInArrow(_averaged, "weights binary, size long").collect()
        if models:
            weights, _ = _average([(m["weights"], m["size"]) for m in models])
    return weights


def token_log_probabilities(w: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each id of the texts, end to end, given up to a window of its text's ids before it.

    Windows overlap by ``CONTEXT`` ids, which a later window only reads; so each id is scored once.
    """
    step = WINDOW - CONTEXT
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    ids = np.concatenate(texts)
    given = np.concatenate([[BEGIN], ids[:-1], np.full(WINDOW, BEGIN)]).astype(np.int16)
    given[ends[:-1]] = BEGIN
    windows = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (ends - sizes)[text] + place * step
    out = np.empty(len(ids), dtype=np.float32)
    for a in range(0, len(start), 16 * BATCH):
        states, places = [], []
        for b in range(a, min(a + 16 * BATCH, len(start)), BATCH):
            at = start[b : b + BATCH, None] + np.arange(WINDOW)
            scored = at < ends[text[b : b + BATCH], None]
            scored[place[b : b + BATCH] > 0, :CONTEXT] = False
            h = attend(w, given[at])["h"][scored]
            inner = h @ w["up"]
            h += np.maximum(inner, 0, out=inner) @ w["down"]
            states.append(h)
            places.append(at[scored])
        top, at = np.concatenate(states), np.concatenate(places)
        order, groups = _by_group(ids[at])
        top, at = top.take(order, axis=0), at[order]
        out[at] = _chosen(top @ w["group"] + w["group_bias"], ids[at] // GROUP) + _chosen(_group_logits(w, top, groups), ids[at] % GROUP)
    return out


def _chosen(logits: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log-probability of one column of each row."""
    if max(logits.max(), -logits.min()) > _LARGE:
        logits -= logits.max(axis=1, keepdims=True)
    chosen = logits[np.arange(len(column)), column]
    return chosen - np.log(_sums(np.exp(logits, out=logits))[:, 0])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        words = [hash_words(data, offsets[a : b + 1])[0] for a, b in text_runs(offsets)]
        word, n = np.unique(np.concatenate(words) if words else np.zeros(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[word.view(np.int64), END_HASH]), pa.array(np.r_[n, batch.num_rows].astype(np.int64))], names=["word", "n"]
        )


def score_texts(docs: DataFrame, training: Column, subwords_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of each whole text, next to that of an add-one word model.

    ``training`` tells the rows to learn from. Tokens are the lower-cased words between
    blanks and one end. Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (add-one word model) and ``score``.

    Word counts and attention weights are learned from all training rows. Null texts count
    as empty: just an end. An empty table gives no rows.
    """
    use_text_batches(docs.sparkSession)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = given.where("training")
    counts = learned.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stage(counts, "word-counts")
    discounted = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0))
    total, distinct, kept = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", F.lit(1), discounted))).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    known, known_n = common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    weights = fit(learned.select("text"), int(total), subwords_path)
    base = float(np.log10(total + distinct + 1.0))
    model_share = 1 - (1 - MODEL_SHARE) * kept / max(total, 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = _subwords(subwords_path).starts
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            texts = batch.column(1)
            for a, b in text_runs(offsets):
                hashes, at = hash_words(data, offsets[a : b + 1])
                words = np.insert(hashes.view(np.int64), at[1:], END_HASH)
                first = at[:-1] + np.arange(b - a)
                ids = [subword_ids(subwords_path, text or "") for text in texts.slice(a, b - a).to_pylist()]
                parts = np.add.reduceat(token_log_probabilities(weights, ids).astype(np.float64), np.flatnonzero(starts[np.concatenate(ids)]))
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                n = np.where(known[place] == words, known_n[place], 0) if len(known) else np.zeros(len(words))
                # Summed as logarithms, since a long word's probability is below the smallest number.
                with np.errstate(divide="ignore"):
                    counted = np.log((1 - MODEL_SHARE) * np.maximum(n - DISCOUNT, 0) / max(total, 1))
                mixed = np.logaddexp(counted, parts + math.log(model_share)) / math.log(10)
                rare = n == 0
                columns = [np.diff(at) + 1, *(np.add.reduceat(c, first) for c in ((~rare).astype(np.int64), np.log10(n + 1), np.where(rare, 0, mixed)))]
                ends = pa.array(np.r_[0, np.cumsum(np.add.reduceat(rare.astype(np.int64), first))].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(c) for c in columns)]
                    + [pa.ListArray.from_arrays(ends, pa.array(c[rare])) for c in (words, parts)],
                    names=["id", "n_tokens", "n_common", "common_log", "common_score", "rare", "parts"],
                )

    schema = "id long, n_tokens long, n_common long, common_log double, common_score double, rare array<long>, parts array<double>"
    # Rows are numbered, as ids may be null.
    texts = stage(given.select("id", "text").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "parts")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.parts").alias("part"))
    share = F.coalesce(discounted, F.lit(0.0)) * ((1 - MODEL_SHARE) / max(total, 1))
    unseen = (F.col("part") + math.log(model_share)) / math.log(10)
    met = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("n_rare"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"),
            F.sum(F.when(share > 0, F.log10(share + model_share * F.exp("part"))).otherwise(unseen)).alias("rare_score"),
        )
    )
    zero = F.lit(0)
    return texts.join(met, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
