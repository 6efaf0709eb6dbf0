"""Token counts: each distinct pre-token is tokenized once, then counts are summed per document.

Texts are cut where the tokenizer always starts a new pre-token: at a blank after a
character that is not white space. The piece count of every distinct cut is looked up
in a table that a task fills as it goes, so no token ids of whole texts are ever made.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.staging import use_text_batches

# Distinct pre-tokens that a worker remembers at once.
REMEMBERED = 1_000_000
# How the byte-level pre-tokenizer splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) ")
_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]


class PreTokenCounter:
    """Counts the tokens of texts for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        if settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"] or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.merger = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=merge_ranks(settings), special_tokens={})
        self.pieces: dict[str, int] = {}

    def cut(self, text: str) -> list[str]:
        """The text in parts that are tokenized independently of each other."""
        if any(space + " " in text for space in _SPACES):
            first, *rest = _CUT.split(text)
        else:
            first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def learn(self, parts: set[str]) -> None:
        """Count the pieces of parts not met before."""
        new = parts.difference(self.pieces)
        if len(self.pieces) + len(new) > REMEMBERED:
            self.pieces, new = {}, parts
        encode = self.merger.encode_ordinary
        self.pieces.update((part, len(encode(part))) for part in new)

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.cut(t) for t in texts]
        self.learn(set().union(*cut))
        counts = [sum(map(self.pieces.__getitem__, parts)) for parts in cut]
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                counts[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return counts


def merge_ranks(settings: dict) -> dict[bytes, int]:
    """Ranks by which byte strings merge, from a tokenizer file whose ids follow the order of its merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    added = {t["content"] for t in settings["added_tokens"]}
    vocabulary = settings["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in merges]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}


@lru_cache(maxsize=1)
def load_counter(path: str) -> PreTokenCounter:
    """The counter of a tokenizer file, kept by a Python worker from task to task."""
    return PreTokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of each whole text, without added begin or end tokens.

    Returns ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), a row per input row whatever its id. Null and empty texts count 0. Strings of
    special tokens inside a text are one token each, as the tokenizer's library has it.
    """
    use_text_batches(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch.column(2).slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(at, 256) for k in (0, 1)), pa.array(counter.count(texts), pa.int64())],
                    names=["id", "n_bytes", "n_tokens"],
                )

    given = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    return given.mapInArrow(counted, "id long, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
