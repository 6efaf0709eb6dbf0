"""SentencePiece encoding and decoding by a Viterbi pass over a trie of distinct words.

A text falls into marked words (``▁word``) that are segmented independently. The distinct
words of a batch are sorted, which is a depth-first walk of their trie: each word keeps
the forward states of the prefix it shares with the word before and only extends them.

For a unigram model a forward state is the best score and the last piece. For a BPE model
a sequence of pieces is the right one exactly if each pair of neighbours would stay apart
when merged alone; such steps score 0 and all others minus infinity, so one path survives.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flightmart.llm.staging import use_text_batches

MARK = "▁"
# Segmented words and judged piece pairs that a task remembers at once.
REMEMBERED = 500_000
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class WordSegmenter:
    """Splits marked words into pieces; ``scores`` maps pieces to their model scores."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores = scores
        self.merges = merges
        self.tails = {piece[i:] for piece in scores for i in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.apart: dict[str, dict[str, bool]] = {}
        self.judged = 0

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that form the best-scored piece, leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            best, at = -math.inf, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the two pieces would come out as they are if merged alone."""
        self.judged += 1
        return self.merge(left + right) == ([left, right] if left else [right])

    def _extend_merged(self, word: str, end: int, start: list[int], after: list[dict[str, bool]]) -> None:
        """The start of the one piece that can end at ``end`` and stays apart from the piece before it.

        ``after`` holds, for each position, what is known of the pieces that may follow there.
        """
        begin = end
        apart = False
        while not apart:
            begin -= 1
            piece = word[begin:end]
            apart = after[begin].get(piece)
            if apart is None and (piece in self.scores or begin == end - 1):
                apart = after[begin][piece] = self.stay_apart(word[start[begin] : begin], piece)
        start.append(begin)
        follow = self.apart.get(piece)
        if follow is None:
            follow = self.apart[piece] = {}
        after.append(follow)

    def _extend_scored(self, word: str, end: int, start: list[int], score: list[float]) -> None:
        """The start of the last piece of the best path to ``end``."""
        begin = best_start = end - 1
        best = score[begin] + self.scores.get(word[begin:end], self.unknown)
        while begin and word[begin - 1 : end] in self.tails:
            begin -= 1
            total = score[begin] + self.scores.get(word[begin:end], -math.inf)
            if total > best:
                best, best_start = total, begin
        score.append(best)
        start.append(best_start)

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word of a sorted list with its pieces."""
        if self.judged >= REMEMBERED:
            self.apart, self.judged = {}, 0
        score, start, after, before = [0.0], [0], [self.apart.setdefault("", {})], ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del start[shared + 1 :], score[shared + 1 :], after[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                if self.merges:
                    self._extend_merged(word, end, start, after)
                else:
                    self._extend_scored(word, end, start, score)
            pieces, end = [], len(word)
            while end:
                pieces.append(word[start[end] : end])
                end = start[end]
            yield word, pieces[::-1]
            before = word


class PieceCodec:
    """Piece ids of texts and back, for a SentencePiece model file with byte fallback."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED or MARK in p.piece.lstrip(MARK) for p in spec.pieces):
            raise ValueError(f"{path} has pieces that reach over words")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        merges = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.segmenter = WordSegmenter({p: spec.pieces[i].score for p, i in self.ids.items()}, merges)
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b"" if p.type == kinds.CONTROL else p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        self.dummy_prefix = spec.normalizer_spec.add_dummy_prefix
        self.words: dict[str, bytes] = {}

    def _word_ids(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [_WORD.findall(self.model.normalize(t)) for t in texts]
        wanted = set().union(*cut)
        new = wanted.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, wanted
        for word, pieces in self.segmenter.segment(sorted(new)):
            self.words[word] = self._word_ids(pieces)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def load_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept by a Python worker from task to task."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of each whole text: ``id_col``, ``n_pieces``, ``piece_ids``; null and empty texts have none."""
    use_text_batches(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids = codec.encode([t or "" for t in batch.column(1).slice(at, 256).to_pylist()])
                ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, 256),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    ],
                    names=["id", "n_pieces", "piece_ids"],
                )

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return given.mapInArrow(encoded, "id long, n_pieces int, piece_ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """The rows of ``encoded`` with the text that their piece ids stand for in ``text_col``; null ids give an empty text."""
    use_text_batches(encoded.sparkSession)
    kept = [c for c in encoded.columns if c != text_col]
    schema = encoded.select(*kept).schema.add(text_col, "string")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_path)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(kept.index(ids_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, text_col])

    return encoded.select(*kept).mapInArrow(decoded, schema)
