"""The whole chain of stages over a small table made up for the test."""

import random

import corpus_pipeline


def test_whole_pipeline(spark, tmp_path):
    random.seed(6)
    word = lambda kind: f"{kind}{random.randint(0, 400)}"
    good = [" ".join(word("plain") for _ in range(80)) for _ in range(60)]
    bad = [" ".join(word("junk") for _ in range(80)) for _ in range(40)]
    item = " ".join(word("quiz") for _ in range(40))
    rows = [(i, text, "en", "web" if i % 3 else "books", 1) for i, text in enumerate(good + bad)]
    rows += [(200, good[0], "en", "web", 1), (201, good[1] + " end", "en", None, 1), (202, f"{good[2]} {item} {good[3]}", "en", "web", 1), (203, None, None, None, None), (204, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    made, left = [], docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.stored(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns
        made.append({r.doc_id for r in left.collect()})
    quality, single, clean = made
    assert set(range(60)) <= quality and not quality & set(range(60, 100))
    assert quality - single == {200, 201} and single - clean == {202}

    places = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in places} <= clean and len(places) >= 30
    at = 0
    for r in sorted(places, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
