"""Leaks against a search of every item in every document."""

import os
import random

import numpy as np
import pyarrow as pa

from propwise.llm import decontaminate as dc
from propwise.llm.text import buffers, span_hashes, words


def held(text, item):
    w, x = (text or "").lower().split(), item.lower().split()
    grams = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
    own = [tuple(x[i:i + 5]) for i in range(len(x) - 4)] or [tuple(x)]
    return sum(g in grams for g in own) / len(own)


def test_all_leaks_are_found(spark, sf001):
    docs, items = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "benchmark"))
    want = {(d.doc_id, i.item_id) for d in docs.collect() for i in items.collect() if held(d.text, i.text) >= 0.9}
    got = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, items).collect()}
    assert want and want <= got
    assert all(held(d.text, i.text) >= 0.4 for d in docs.collect() for i in items.collect() if (d.doc_id, i.item_id) in got)
    assert dc.without_leaks(docs, items).count() == docs.count() - len({d for d, _ in got})


def test_retrieval_equals_full_scoring():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    draw = lambda n: " ".join(rng.choice(vocabulary, n, p=np.arange(300, 0, -1) / 45_150))
    items = [draw(rng.integers(1, 150)) for _ in range(60)]
    texts = [draw(100) + " " + items[i % 60][: 30 * (i % 12)] + " " + draw(90) for i in range(120)]
    index = dc.build_index(items)
    data, offsets = buffers(pa.array(texts))
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    want = {}
    impacts = {(index.terms[t], int(index.part[j])): index.impact[j] for t in range(len(index.terms)) for j in range(index.first[t], index.first[t + 1])}
    for row in range(len(texts)):
        own = hashes[first[row]:first[row + 1]]
        for at in range(0, len(own), dc.HALF):
            passage = set(own[at:at + 2 * dc.HALF].tolist())
            scores = np.zeros(len(index.item))
            for (term, part), impact in impacts.items():
                scores[part] += impact if int(term) in passage else 0
            for part in np.flatnonzero(scores >= dc.LEAST_SCORE):
                key = (row, int(index.item[part]))
                want[key] = max(want.get(key, 0), scores[part])
    got = {(r, i): s for r, i, s in dc.retrieve(index, hashes, first)}
    assert want.keys() == got.keys() and want and all(abs(want[k] - got[k]) < 1e-9 for k in want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "one two three four five six", "b"), (3, "", "c"), (4, "One two  three four five SIX", "d"), (4, "One two three four five six", "d")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, "one two three four five six"), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in dc.find_leaks(docs, items).collect()) == [(0, 7), (4, 7), (4, 7)]
    assert dc.find_leaks(docs, items.limit(0)).count() == 0 and dc.find_leaks(docs.limit(0), items).count() == 0


def test_index_parts_change_no_score(spark, monkeypatch):
    random.seed(12)
    text = lambda n: " ".join(f"w{int(random.paretovariate(0.6)) % 900}" for _ in range(n))
    items = [(i, text(random.choice([12, 40, 150]))) for i in range(60)]
    docs = [(i, f"{text(50)} {items[i % 60][1][:random.choice([40, 90, 500])]} {text(30)}") for i in range(200)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    pairs = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in dc.find_leaks(*tables).collect())
    whole = pairs()
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 5)
    assert len(whole) > 40 and pairs() == whole
