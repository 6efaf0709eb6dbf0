"""Spelling variants: words one edit apart, found by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in sum. Words of one
length form a tree of boxes in the space of these counts, and a word looks only into the boxes within that
distance, once among the words of its own length and once each among those a letter shorter and longer. What is
near by its counts is then compared letter by letter.

The upper levels of a tree split the words of a length over tasks. Each level asks whether one letter occurs
more often than a threshold; the letters that divide the words most evenly come first. Within a
task the same kind of tree goes on below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stage, use_text_batches

# Letters are counted in this many groups; letters of one group can only bring words nearer.
DIMENSIONS = 32
# Words that one task holds as a tree, and words in a box that is searched without splitting it further.
TREE_WORDS, BOX_WORDS = 65_536, 64
# Pairs compared at once.
_PAIRS = 1 << 18

_FOUND = "word string, n_near long, near_n long, near_word string"


def count_words(texts: DataFrame, text_col: str, least_letters: int) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs, A-Z in lower case: columns ``word`` and ``n``."""
    use_text_batches(texts.sparkSession)
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                seen.update(runs.findall(text.as_py()))
            # Bytes are lower-cased in A-Z alone.
            words = [w.encode("latin-1").lower().decode("latin-1") for w in seen]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    texts = texts.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words of one length as letters, in one byte each, and letter counts."""

    def __init__(self, words: np.ndarray, n: np.ndarray, length: int):
        self.words, self.n = words, n
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)
        places = np.arange(len(words))[:, None] * DIMENSIONS + self.letters % DIMENSIONS
        self.counts = np.bincount(places.ravel(), minlength=len(words) * DIMENSIONS).reshape(len(words), DIMENSIONS).astype(np.int16)
        # A bit for each letter that occurs, and one more if it does so again: words differ in no more bits than letters.
        once_and_again = np.concatenate([self.counts > 0, self.counts > 1], axis=1)
        self.bits = np.packbits(once_and_again, axis=1).view(np.uint64).ravel()


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each pair of words is exactly one edit apart; those of ``b`` are as long as those of ``a`` or a letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def near_pairs(asking: Words, tree: Words, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of words in ``asking`` and ``tree`` that are one edit apart.

    Walks the boxes of ``tree`` with all words that may reach them. A letter splits a path only once, so the
    steps by which a word misses the boxes' thresholds add up to a bound of its distance.
    """
    boxes = [(np.arange(len(tree.n)), np.arange(len(asking.n)), np.zeros(len(asking.n), np.int16), frozenset())]
    while boxes:
        inside, reaching, missed, used = boxes.pop()
        if not len(inside) or not len(reaching):
            continue
        split = None
        if len(inside) > BOX_WORDS:
            counts = tree.counts[inside]
            shares = np.stack([(counts > t).mean(axis=0) for t in (0, 1)])
            shares[:, list(used)] = 0
            threshold, letter = np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape)
            if 0 < shares[threshold, letter] < 1:
                split = int(threshold), int(letter)
        if split:
            threshold, letter = split
            more = counts[:, letter] > threshold
            own = asking.counts[reaching, letter]
            for side, steps in ((more, np.maximum(threshold + 1 - own, 0)), (~more, np.maximum(own - threshold, 0))):
                left = missed + steps
                near = left <= reach
                boxes.append((inside[side], reaching[near], left[near], used | {letter}))
            continue
        for part in np.array_split(inside, math.ceil(len(inside) / 1024)):
            step = _PAIRS // len(part)
            for at in range(0, len(reaching), step):
                some = reaching[at : at + step]
                apart = np.bitwise_count(asking.bits[some][:, None] ^ tree.bits[part])
                a, b = np.nonzero(apart <= reach)
                a, b = some[a], part[b]
                if asking.letters.shape[1] <= tree.letters.shape[1]:
                    good = one_edit_apart(asking.letters[a], tree.letters[b])
                else:
                    good = one_edit_apart(tree.letters[b], asking.letters[a])
                yield a[good], b[good]


def _search(members: pa.Table, asking: pa.Table) -> pa.Table:
    """Of each asking word: how many members are near it, and the most frequent of them."""
    found = []
    if members.num_rows and asking.num_rows:
        length = members.column("length")[0].as_py()
        tree = Words(*(members.column(c).to_numpy() for c in ("word", "n")), length)
        sizes = asking.column("own_length").to_numpy()
        for size in np.unique(sizes):
            group = asking.filter(pa.array(sizes == size))
            words = Words(*(group.column(c).to_numpy() for c in ("word", "n")), int(size))
            pairs = list(near_pairs(words, tree, 2 if size == length else 1))
            a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
            # The first of each word's pairs names its most frequent near word, or the smallest of those.
            order = np.lexsort((np.argsort(np.argsort(tree.words))[b], -tree.n[b], a))
            a, b = a[order], b[order]
            who, first, near = np.unique(a, return_index=True, return_counts=True)
            found.append([words.words[who], near, tree.n[b[first]], tree.words[b[first]]])
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    columns = [pa.array(np.concatenate([f[k] for f in found]) if found else [], kind) for k, kind in enumerate(kinds)]
    return pa.table(columns, names=["word", "n_near", "near_n", "near_word"])


def _letter_counts(word) -> F.Column:
    """The letter counts of a word, as ``Words`` has them."""
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) % DIMENSIONS)
    return F.transform(F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)), lambda d: F.size(F.filter(codes, lambda c: c == d)))


def plan_splits(words: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """For each length, the letters and thresholds that split its words over tasks, most even ones first.

    The driver gets a row per length that occurs, with shares of all its words.
    """
    shares = [F.avg((F.col("counts")[d] > t).cast("int")).alias(f"{d}_{t}") for d in range(DIMENSIONS) for t in (0, 1)]
    splits = {}
    for row in words.groupBy("length").agg(F.count(F.lit(1)).alias("n"), *shares).collect():
        levels = max(0, math.ceil(math.log2(row["n"] / TREE_WORDS)))
        even = sorted((abs(row[f"{d}_{t}"] - 0.5), d, t) for d in range(DIMENSIONS) for t in (0, 1))
        letters: dict[int, int] = {}
        for unevenness, letter, threshold in even:
            if len(letters) < levels and unevenness < 0.5 and letter not in letters:
                letters[letter] = threshold
        splits[row["length"]] = list(letters.items())
    return splits


def _boxes_within(counts, splits: list[tuple[int, int]], reach: int):
    """Numbers of the boxes that a word with these counts may reach: an array column."""
    boxes = F.array(F.struct(F.lit(0).alias("box"), F.lit(0).alias("missed")))

    def both_sides(sides):
        return lambda b: F.array(*[F.struct((b["box"] + bit).alias("box"), (b["missed"] + steps).alias("missed")) for bit, steps in sides])

    for level, (letter, threshold) in enumerate(splits):
        below = F.greatest(counts[letter] - threshold, F.lit(0))
        above = F.greatest(F.lit(threshold + 1) - counts[letter], F.lit(0))
        halves = F.flatten(F.transform(boxes, both_sides([(0, below), (1 << level, above)])))
        boxes = F.filter(halves, lambda b: b["missed"] <= reach)
    return F.transform(boxes, lambda b: b["box"])


def _in_boxes(words: DataFrame, splits: dict[int, list[tuple[int, int]]], shift: int, reach: int) -> DataFrame:
    """``words`` once for each box of the tree of words ``shift`` letters longer that they may reach."""
    length = F.col("length") + shift
    boxes = F.when(length.isin([k for k, s in splits.items() if not s]), F.array(F.lit(0)))
    for tree, letters in splits.items():
        if letters:
            boxes = boxes.when(length == tree, _boxes_within(F.col("counts"), letters, reach))
    return words.select("word", "n", F.col("length").alias("own_length"), length.alias("length"), F.explode(boxes).alias("box"))


def near_words(words: DataFrame) -> DataFrame:
    """Of each word with a near one: ``n_near``, and ``near_n`` and ``near_word`` of the most frequent near word."""
    words = stage(words.select("word", "n", F.length("word").alias("length"), _letter_counts(F.col("word")).alias("counts")), "words")
    splits = plan_splits(words)
    if not splits:
        return words.sparkSession.createDataFrame([], _FOUND)
    members = _in_boxes(words, splits, 0, 0)
    # Boxes that are still large, because letters go together, are dealt into parts that all get the questions.
    parts = members.groupBy("length", "box").agg(F.ceil(F.count(F.lit(1)) / TREE_WORDS).cast("int").alias("parts"))
    dealt = members.join(parts, ["length", "box"]).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    asking = _in_boxes(words, splits, 0, 2).unionByName(_in_boxes(words, splits, 1, 1)).unionByName(_in_boxes(words, splits, -1, 1))
    asked = asking.join(parts, ["length", "box"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Both sides come from the same words; new names for the columns of one tell them apart.
    asked = asked.toDF(*asked.columns)
    keys = ["length", "box", "part"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near_word")
    )


def spelling_variants(
    texts: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Group the words of all texts with the far more frequent word that they are one edit away from.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF of at least ``least_letters`` letters that occur ``least_count``
    times or more; only A-Z are lower-cased. Returns ``word``, ``form`` (its most frequent near
    word, of equal ones the smallest, if that occurs ``ratio`` times as often; else null), ``root`` (the last form
    when each form's own form is followed), ``n``, ``n_near`` (near words) and ``form_n``.

    Null and empty texts have no words, and a repeated row counts again. Texts, words and boxes of any size are handled in parts.
    """
    words = stage(count_words(texts, text_col, least_letters).where(F.col("n") >= least_count), "word-counts")
    form = F.col("near_n") >= ratio * F.col("n")
    named = stage(
        words.join(near_words(words), "word", "left").select(
            "word", F.when(form, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each round doubles the steps followed. Counts grow at every step, so paths end.
    steps = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stage(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return named.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
