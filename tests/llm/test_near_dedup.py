import random

from flightmart.llm.near_dedup import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_components(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    return label


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "one two", "One  TWO", "one two three", "a b c d e", "A b c d e\n"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([20, 90, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
        texts.append(" ".join(base).upper())
    return texts


def test_components_equal_brute_force(docs):
    texts = made_up_texts()
    got = {r.doc_id: r for r in near_duplicates(docs(texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].component_id for i in range(len(texts))] == brute_components(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_odd_tables(spark, docs):
    assert near_duplicates(docs([])).count() == 0
    rows = spark.createDataFrame(
        [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (3, "a b c d e f", 2), (4, "a b c d e f", 0)],
        "doc_id long, text string, component_id int",
    )
    got = sorted((r.doc_id or -1, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(-1, True), (3, True), (3, True), (4, False)]
