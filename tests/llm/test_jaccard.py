"""Groups against a comparison of all pairs."""

import os
import random

from propwise.llm import jaccard

WHITE = "\t\n\x0b\x0c\r "


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in WHITE:
        text = text.replace(c, " ")
    w = [x for x in text.split(" ") if x]
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            small, large = sorted((len(sets[i]), len(sets[j])))
            if small and 100 * small >= 75 * large and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_random_families(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 7)
    random.seed(11)
    rows, word = [(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, "A  b"), (6, "a b c"), (7, "x " * 9000)], lambda: f"w{random.randint(0, 2000)}"
    for family in range(12):
        text = [word() for _ in range(random.choice([6, 20, 60, 200]))]
        for _ in range(random.choice([1, 3, 25])):
            text = list(text)
            for _ in range(random.randint(0, max(1, len(text) // 40))):
                text[random.randrange(len(text))] = word()
            rows.append((random.randint(10, 10**12), " ".join(text + [word()] * random.randint(0, 2))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id")
    assert result(jaccard.near_duplicates(docs)) == expected(rows)


def test_repeated_and_empty(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "q")]
    assert result(jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == {1: (2, None), None: (2, None), 3: (1, 3)}
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert result(jaccard.near_duplicates(docs)) == want
    assert jaccard.without_near_duplicates(docs).count() == len({c for _, c in want.values()})


def test_shared_passages_join_no_families(spark, monkeypatch):
    random.seed(5)
    words = lambda n: [f"w{random.randint(0, 10**9)}" for _ in range(n)]
    passages, everywhere, rows = [words(25) for _ in range(31)], words(12), []
    for i in range(30):
        text = passages[i] + words(90) + everywhere + words(90) + passages[i + 1]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text + words(3)))]
    seen, tiles = [], jaccard.tiles
    monkeypatch.setattr(jaccard, "tiles", lambda members: seen.append(members) or tiles(members))
    assert result(jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)
    assert {r["count"] for r in seen[0].groupBy("family").count().collect()} == {2}


def test_long_common_passages_join_no_families(spark, monkeypatch):
    # Made-up texts: pairs of near copies around one passage that is over two thirds of every text.
    random.seed(6)
    words = lambda n: [f"w{random.randint(0, 10**9)}" for _ in range(n)]
    everywhere, rows = words(140), []
    for i in range(20):
        text = words(30) + everywhere + words(30)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text + words(3)))]
    seen, tiles = [], jaccard.tiles
    monkeypatch.setattr(jaccard, "tiles", lambda members: seen.append(members) or tiles(members))
    assert result(jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)
    assert {r["count"] for r in seen[0].groupBy("family").count().collect()} == {2}
