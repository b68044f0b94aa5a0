"""Source targets against iterative resharing, and what the mix takes."""

import os
import random
from collections import Counter, defaultdict

from propwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int"


def targets(sizes):
    """Share by weight; freeze sources above their limit and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        open_ = [s for s in names if s not in fixed]
        rest = 1.5 * sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return {**fixed, **share}
        fixed |= {s: 2.0 * sizes[s] for s in over}


def check(docs, got):
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    source = {r.doc_id: r.source for r in docs}
    for r in docs:
        n = len((r.text or "").split())
        sizes[r.source] += n
        longest[r.source] = max(longest[r.source], n)
    want = targets(sizes)
    assert len(got) == len(docs)
    for r in got:
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert r.taken in (0, r.size, 2 * r.size) and r.source_size == sizes[source[r.doc_id]]
        taken[source[r.doc_id]] += r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 3 * max(longest.values())


def test_small_mix(spark):
    random.seed(3)
    rows = [(i, " ".join(["w"] * random.randint(0, 40)), random.choice(["a", "b", "B", "é", None, "c"]), 0) for i in range(400)]
    rows += [(1000, None, "a", 1), (1001, "", "empty", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    check(docs.collect(), got)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    times = {r.doc_id: r.repeats for r in got}
    clashing = docs.selectExpr("*", "1 as _id", "2 as times", "3 as row", "4 as at")
    mixed = mixing.apply_mix(clashing)
    assert mixed.columns == clashing.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in times.items() if n})


def test_empty_and_wordless(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixing.mix_sources(spark.createDataFrame([(1, " ", "a", 0)], SCHEMA)).collect()] == [0]


def test_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    check(docs.collect(), mixing.mix_sources(docs).collect())
