import os
import random

import pytest
from tokenizers import Tokenizer

from flightmart.llm import merge_automaton
from flightmart.llm.merge_automaton import MergeAutomaton, WordTokenizer, decode_words, encode_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged_by_rank(word, merges):
    """BPE as defined: apply the merges one after the other, each from left to right."""
    parts = list(word)
    for left, right in merges:
        at = 0
        while at < len(parts) - 1:
            if (parts[at], parts[at + 1]) == (left, right):
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_paths_equal_merging_by_rank(seed):
    """Random lists of merges over a made-up alphabet, pairs of equal halves included."""
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "c"], []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 16)))
        assert [tokens[i] for i in automaton.encode(word)] == merged_by_rank(word, merges), (word, merges)


def test_documents_equal_the_library(spark):
    """Made-up texts with odd blanks, letters that change when normalised, special tokens and very long words."""
    rng = random.Random(5)
    parts = ["the", "ing", " ", "\n", "\x1c", "\x85", "é", "é", "ΑΣ", "Σ", "İ", "'s", "'", "42", "中文", "　", "😀", "<|endoftext|>", "<|x", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    texts = [None, "", "  ", "ab" * 20_000, "word " * 20_000, *texts, texts[0]]
    rows = [(i, t, "extra", [1]) for i, t in enumerate(texts)] + [(None, "the end", "extra", None), (7, texts[7], "extra", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, token_ids array<int>")
    library = Tokenizer.from_file(PATH)
    got = decode_words(encode_words(docs, PATH), PATH).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode("the end" if row.doc_id is None else texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert decode_words(encode_words(docs.limit(0), PATH), PATH).count() == 0


def test_words_stay_known_when_stretches_are_dropped(monkeypatch):
    """Each word goes through the automaton once, though its stretches with signs do not fit in memory together."""
    monkeypatch.setattr(merge_automaton, "REMEMBERED", 20)
    tokenizer, library, encoded = WordTokenizer(PATH), Tokenizer.from_file(PATH), []
    encode = tokenizer.automaton.encode
    monkeypatch.setattr(tokenizer.automaton, "encode", lambda word: encoded.append(word) or encode(word))
    texts = [f"{a}{sign}{b}" for sign in ".,;" for a in ("river", "hill", "stream") for b in ("bird", "fox", "wind")]
    for text in texts:
        assert tokenizer.encode([text]).to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert len(encoded) == len(set(encoded)) == 9
