import itertools
import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flightmart.llm.sentencepiece_codec import WordSegmenter, decode_pieces, encode_pieces
from flightmart.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    rng = random.Random(3)
    parts = ["the", "ing", " ", "  ", "\n", "\n ", " \n", "é", "Über", "'s", "'", "...", "42", "中文", " ", "　 ", "\x1c ", "😀", "\t", "<|endoftext|>", "▁", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(400)]
    letters = ["".join(rng.choice("etaoin shrdlu") for _ in range(60)) for _ in range(200)]
    return [None, "", " ", "a" * 3000, "word " * 20_000, *texts, *letters]


def test_counts_equal_the_library(docs):
    texts = made_up_texts()
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in count_tokens(docs(texts), path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512), text
    assert count_tokens(docs([]), path).count() == 0


def test_pieces_equal_the_library_and_round_trip(docs):
    texts = made_up_texts()
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs(texts), path)
    for r in decode_pieces(encoded, path).collect():
        text = texts[r.doc_id] or ""
        assert r.piece_ids == library.encode(text), text
        assert r.text == text.replace("▁", " ")
        assert r.n_pieces == len(r.piece_ids)
    assert encode_pieces(docs([]), path).count() == 0


def test_unigram_paths_equal_brute_force():
    """The best of all ways to cut a word, for a small made-up unigram model."""
    rng = random.Random(1)
    scores = {"".join(p): -rng.random() * 9 for n in (1, 2, 3) for p in itertools.product("abc", repeat=n) if n == 1 or rng.random() < 0.5}
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(150)})
    for word, pieces in WordSegmenter(scores, merges=False).segment(words):
        best = max(
            sum(scores[p] for p in cut)
            for k in range(len(word))
            for at in itertools.combinations(range(1, len(word)), k)
            for cut in [[word[a:b] for a, b in zip((0, *at), (*at, len(word)), strict=True)]]
            if all(p in scores for p in cut)
        )
        assert "".join(pieces) == word
        assert abs(sum(scores[p] for p in pieces) - best) < 1e-9
