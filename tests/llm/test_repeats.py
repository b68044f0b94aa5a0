"""Removed bytes against a table of every 50-byte string."""

import hashlib
import os
import random

import numpy as np

from propwise.llm import repeats
from propwise.llm.packed import unpack


def expected(rows):
    first, texts = {}, [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - 49):
            s = t[p:p + 50]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        spans = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out)


def result(df):
    return sorted(tuple(r)[:5] for r in df.collect())


def test_made_up_passages(spark):
    random.seed(2)
    draw = lambda n: "".join(random.choice("ab é\n") for _ in range(n))
    passages = [draw(n) for n in (49, 50, 51, 80, 300)] + ["ab" * 200, "é" * 60]
    rows = [(1, None), (2, ""), (3, "x" * 5000), (4, "x" * 49), (5, "x" * 50)]
    rows += [(i, "".join(draw(random.randint(0, 60)) + random.choice(passages)[random.randint(0, 3):] for _ in range(random.randint(1, 6)))) for i in random.sample(range(10, 10_000), 80)]
    rows += [rows[-1], (20_000, rows[-1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'k' as kept")
    assert result(repeats.remove_repeats(docs)) == expected(rows)


def test_passage_in_very_many_texts(spark, monkeypatch):
    random.seed(3)
    draw = lambda n: "".join(random.choice("abcdefgh ") for _ in range(n))
    passage, copy = draw(90), draw(120) + "x" * 70
    rows = [(i, draw(random.randint(0, 40)) + passage + draw(random.randint(0, 40)) if i % 2 else copy) for i in random.sample(range(100_000), 12_000)]
    sort, crowded = repeats.repeated_spans, spark.sparkContext.accumulator(0)

    def watched(batches):
        batches = list(batches)
        names = np.concatenate([np.zeros(0, np.uint32), *[unpack(b.column(1), np.uint32) for b in batches]])
        crowded.add(int((np.unique(names, return_counts=True)[1] > 5000).sum()))
        yield from sort(batches)

    monkeypatch.setattr(repeats, "repeated_spans", watched)
    assert result(repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)
    assert crowded.value == 0


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert result(repeats.remove_repeats(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])
