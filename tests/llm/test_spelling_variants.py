import random
import re
from collections import Counter

from flightmart.llm import spelling_variants as S


def edits(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(texts):
    """All rules by plain loops."""
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = {c for w in counts for c in w}
    near = {w: [v for v in edits(w, letters) if v in counts] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, form, root, counts[w], len(near[w]), counts[form] if form else None))
    return rows


def made_up_texts(seed, size):
    """Made-up words over few letters, so that many are close, some far more frequent than others."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeÀé÷ÿ") for _ in range(rng.randrange(6, 11))) for _ in range(size)]
    for word in words[:]:
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice("abÀ") + word[at:], word[:at] + word[at + 1 :], word[:at] + "e" + word[at + 1 :]]
    texts = [" ".join(rng.choice([w, w.upper() if w.isascii() else w]) for w in rng.choices(words, k=40)) for _ in range(size // 4)]
    chain = ["anagram x"] * 2 + ["anagrams"] * 30 + ["anagramms"] * 300 + ["anagramm, naagram"] * 20
    return [None, "", "É" * 20_000, "É" * 20_000 + "é", "aaaaaaaaaaaaaaaaaaaaaaaaaaa1" * 5000, *texts, *chain]


def variants(spark, texts):
    rows = spark.createDataFrame([(t, 5) for t in texts], "text string, n int").repartition(4)
    return [tuple(r) for r in S.spelling_variants(rows).collect()]


def test_equals_brute_force(spark):
    texts = made_up_texts(1, 600)
    got = variants(spark, texts)
    assert len(got) == len(set(got)) and set(got) == brute_force(texts)
    assert any(r[:3] == ("anagram", "anagrams", "anagramms") for r in got)


def test_trees_over_many_tasks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(S, "TREE_WORDS", 40)
    monkeypatch.setattr(S, "BOX_WORDS", 4)
    texts = made_up_texts(2, 400)
    assert set(variants(spark, texts)) == brute_force(texts)
    assert variants(spark, [None]) == []
