"""BPE encoding by an automaton over tokens, and decoding by the labels of its arcs.

The automaton accepts a sequence of tokens exactly if BPE would leave that sequence. It starts with
a single state that every base symbol leads back to. Each merge, in order of rank, then
changes it by the same small step: the state after the merge's left token is replaced by a copy without
an arc for the right token, and a new arc for the merged token leads where the two led before. Copies
are kept as a note of the arc they lack and of the state they came from, so the whole
automaton is about as large as the list of merges.

A text's words are encoded once per worker each; documents are put together from the results.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import use_text_batches

# Distinct stretches without blanks, words, and half the arcs that a worker remembers at once.
REMEMBERED = 300_000
# Characters that the tokenizer takes for white space; Python's own set has four more.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NOT_BLANK = regex.compile(rf"[^{BLANKS}]+")
_END = "\n"


class MergeAutomaton:
    """The token automaton of a list of merges; ``vocabulary`` numbers the base symbols and the merged tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        # Of each token: when it was merged, its halves, and which arcs the state after it lacks since when.
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.lacks: list[dict[int, int]] = [{} for _ in range(size)]
        tokens = vocabulary.keys() - {a + b for a, b in merges}
        for at, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            # A merge whose halves never meet, or never arise, changes nothing.
            if a in tokens and b in tokens and self.follows(left, right):
                self.lacks[left][right] = at
                merged = vocabulary[a + b]
                self.made[merged], self.left[merged], self.right[merged] = at, left, right
                tokens.add(a + b)
        # The tokens by their letters: each node holds its token, or -1, and the nodes of longer ones.
        self.start: dict = {}
        # Of each token: its length and the longest other token that it begins with, or -1.
        self.sizes, self.shorter = [0] * size, [-1] * size
        for token in sorted(tokens, key=len):
            below, node, begin = self.start, None, -1
            for letter in token:
                node = below.setdefault(letter, [-1, {}])
                begin = node[0] if node[0] >= 0 else begin
                below = node[1]
            node[0] = vocabulary[token]
            self.sizes[node[0]], self.shorter[node[0]] = len(token), begin
        self.arcs: dict[int, bool] = {}

    def follows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc for ``token``.

        The state is a copy of that after the right half of ``last``, as it was when ``last`` was merged. It
        got the arc for ``token`` together with its arc for the left half, if it had that one at the time.
        """
        until: float = math.inf
        while last >= 0:
            lacks, label, before = self.lacks[last], token, math.inf
            while lacks and label >= 0:
                cut = lacks.get(label, math.inf)
                if cut < until and cut <= before:
                    return False
                before, label = self.made[label], self.left[label]
            until, last = self.made[last], self.right[last]
        return True

    def encode(self, word: str) -> list[int]:
        """Tokens along the one path that spells ``word``.

        Long tokens are tried first. Every beginning of a word has one path too, so a place that leads no
        further on one path never does and is closed.
        """
        if len(self.arcs) > 2 * REMEMBERED:
            self.arcs.clear()
        size, arcs, shift, first, sizes, shorter = len(word), self.arcs, len(self.made), self.start, self.sizes, self.shorter
        path: list[int] = []
        closed: set[int] = set()
        last, start = -1, 0
        while start < size:
            below, at, token = first, start, -1
            while at < size and (node := below.get(word[at])):
                at += 1
                longer, below = node
                if longer >= 0:
                    token = longer
            while True:
                if token < 0:
                    if not path:
                        return [-1]
                    closed.add(start)
                    token = path.pop()
                    start -= sizes[token]
                    last = path[-1] if path else -1
                elif start + sizes[token] not in closed:
                    if last < 0:
                        break
                    arc = last * shift + token
                    passes = arcs.get(arc)
                    if passes is None:
                        passes = arcs[arc] = self.follows(last, token)
                    if passes:
                        break
                token = shorter[token]
            path.append(token)
            last = token
            start += sizes[token]
        return path


class WordTokenizer:
    """Encodes as a tokenizer file with word ends says: lower case, no white space, bytes as letters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        model, steps = settings["model"], settings["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in settings["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] != "</w>" or settings["decoder"]:
            raise ValueError(f"{path} is not a lower-case BPE tokenizer with word ends")
        self.words = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", BLANKS))
        # A word's end is one character here, which no word holds.
        ids = {token.replace("</w>", _END): i for token, i in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        ids = {token: i for token, i in ids.items() if token not in self.added}
        self.automaton = MergeAutomaton(ids, [(a.replace("</w>", _END), b.replace("</w>", _END)) for a, b in merges])
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.marks = {token[:2] for token in self.added}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted({*range(256)} - {*shown})
        self.letters = "".join(chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256))
        self.words_known: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        """Drop the stretches; their words stay until they are too many themselves."""
        self.known: dict[str, int] = {}
        self.pieces, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_word(self, word: str) -> list[int]:
        ids = self.words_known.get(word)
        if ids is None:
            letters = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.letters)
            if len(self.words_known) >= REMEMBERED:
                self.words_known.clear()
            ids = self.words_known[word] = self.automaton.encode(letters + _END)
        return ids

    def encode_stretch(self, text: str) -> list[int]:
        """Ids of a text without blanks."""
        if text.isascii() and text.isalpha():
            return self.encode_word(text.lower())
        ids: list[int] = []
        for part in self.split_added.split(text) if any(mark in text for mark in self.marks) else [text]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            # Lower case letter by letter: a sigma does not depend on its place in the word.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in self.words.findall(plain.lower()):
                ids += self.encode_word(word)
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        stretches = [_NOT_BLANK.findall(t) if regex.search(r"[\x1c-\x1f]", t) else t.split() for t in texts]
        new = set().union(*stretches).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = set().union(*stretches)
        if new:
            found = [self.encode_stretch(s) for s in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.pieces = np.concatenate([self.pieces, np.fromiter(chain.from_iterable(found), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, found)])])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(stretches)), np.int64)
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pieces[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[np.concatenate([[0], np.cumsum([*map(len, stretches)])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by a Python worker from task to task."""
    return WordTokenizer(path)


@lru_cache(maxsize=1)
def load_labels(path: str) -> pa.Array:
    """The label of each token id of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    labels = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return pa.array([labels.get(i) for i in range(max(labels) + 1)])


def encode_words(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text, without added begin or end tokens: columns ``id_col`` and ``token_ids``.

    A row per input row, whatever its id and however often it repeats. Null and empty texts have no ids.
    Strings of special tokens inside a text are one token each, as the tokenizer's library has it. Letters that only the latest
    Unicode version knows may be told from signs differently than in that library.
    """
    use_text_batches(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = (column.slice(at, 256) for column in batch.columns)
                found = tokenizer.encode([t or "" for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([ids, found], names=["id", "token_ids"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(encoded, "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_words(tokens: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that its ids stand for in ``text_col``; no ids or null give an empty text.

    Labels are joined by a blank, as the tokenizer's library does when the file names no other way. The text
    keeps what the tokens keep: lower case, and a mark at the end of each word.
    """
    schema = tokens.drop(text_col).withColumn(text_col, F.lit("")).schema
    use_text_batches(tokens.sparkSession)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = load_labels(tokenizer_path)
        for batch in batches:
            ids = pc.fill_null(batch.column(ids_col), pa.scalar([], pa.list_(pa.int32())))
            labelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), labels.take(ids.flatten()))
            text = pc.binary_join(labelled, " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, text_col])

    return tokens.drop(text_col).mapInArrow(decoded, schema)
