import corpus_pipeline


def test_stages_keep_one_good_document_of_each_group(spark, scratch):
    # Made-up documents: shouted ones are labelled bad, and every good text comes with copies.
    texts = [f"the {i} small birds flew over green hills near river number {i} while rain fell on town {i} " * 3 for i in range(30)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, t.upper().replace(" ", "!! "), "en", "a", 1) for i, t in enumerate(texts)]
    rows += [(200, texts[0].upper().lower(), "en", "b", 1), (200, texts[0], "en", "b", 1), (None, texts[1] + "x", None, None, None), (None, texts[2], None, None, None), (300, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100)) for r in rows[:60]], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        docs = result
        kept.append({r.doc_id for r in docs.collect()})
    good = {*range(30), 200, None}
    assert kept[0] - {300} == good
    assert kept[1] - {300} == good - {0}
    assert docs.where("doc_id = 200").count() == 1
    assert docs.where("doc_id is null").count() == 1
    batches = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in batches.collect()} == kept[2] - {300}
