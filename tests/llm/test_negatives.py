"""Hard negatives against a search of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from propwise.llm import negatives


def plain(rows, step):
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows)
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = []
    for a in rows:
        if a[0] % step:
            continue
        ranked = sorted(((-score(a, b), b[0], b[1]) for b in rows if b[0] != a[0]))
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:5]:
            fits = [(n, i) for n, i, label in ranked if label != a[1] and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a[0], positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:5], 1)]
    return sorted(out)


def test_all_pairs(spark, monkeypatch):
    for name, size in (("CHUNK_ROWS", 90), ("BLOCK_ROWS", 40), ("ANCHOR_ROWS", 7)):
        monkeypatch.setattr(negatives, name, size)
    random.seed(8)
    centres = [[random.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    rows = [(i, random.choice([1, 2, 3]), [x + random.gauss(0, 0.5) for x in random.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, i % 3, centres[0]) for i in range(90)]  # ties
    unusable = [(2000, None, centres[0]), (2010, 1, None), (2020, 1, [1.0]), (2030, 1, [math.nan] * 10), (2040, 1, [None] * 10), (None, 1, centres[0])]
    table = spark.createDataFrame(rows + rows[:30] + unusable, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 as rank")
    got = negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, dims=10)
    want = plain(rows, 10)
    assert len(want) > 500 and sorted(tuple(r) for r in got.collect()) == want
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0, dims=10).count() == 0


def test_bounds_hold():
    values = np.random.default_rng(5).integers(-200, 200, (60, 64))
    scores, summary = values @ values.T, negatives.summarize(values)
    reaches = []
    for segments in negatives.SEGMENTS:
        mean, deviation = negatives.coarser(summary, segments)
        centre, reach = mean @ mean.T, deviation @ deviation.T
        assert (np.abs(scores - centre) <= reach + 5).all()
        reaches.append(reach.mean())
    assert reaches == sorted(reaches, reverse=True)
