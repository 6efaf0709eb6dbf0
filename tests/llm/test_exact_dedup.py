import hashlib

from flightmart.llm.exact_dedup import exact_duplicates


def lowered(text):
    return (text or "").encode().lower()


def test_groups_equal_brute_force(docs):
    texts = [None, "", "Ä b", "ä b", "Ä B", "x" * 300_000, "X" * 300_000, " a", "a", "A"] + ["Same text"] * 400 + ["sAME text "]
    df = docs(texts).repartition(37)
    got = {r.doc_id: r for r in exact_duplicates(df, fan_in=3).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if lowered(other) == lowered(text)]
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
        assert row.text_sha256 == hashlib.sha256(lowered(text)).hexdigest()


def test_odd_tables(spark, docs):
    assert exact_duplicates(docs([])).count() == 0
    rows = [(None, "a", 1), (2, "A", 1), (2, "A", 1), (None, "b", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in exact_duplicates(df).collect())
    assert got == [(-1, -1, 1, True), (-1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]
