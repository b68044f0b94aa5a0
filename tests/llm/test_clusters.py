"""Clusters against a plain k-means on integers."""

import hashlib
import math
import random

import numpy as np

from propwise.llm.clusters import cluster_vectors, inner_products, to_planes


def test_inner_products():
    values = np.random.default_rng(4).integers(-500, 500, (70, 100))
    assert (inner_products(to_planes(values, 10), to_planes(values[:9], 10)) == values @ values[:9].T).all()


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for n in range(len(centroids))}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, n, d in found)


def test_clusters(spark):
    random.seed(3)
    vector = lambda: [random.gauss(random.choice([-1, 1]), 2) for _ in range(5)]
    rows = [(i, vector()) for i in range(300)]
    rows += [(7, rows[0][1]), (7, rows[0][1]), (400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 0.0, 0.0, 0.0]),
             (404, [math.nan] * 5), (405, [math.inf] * 5), (406, [900.0, -700.0, 0.0, 1.0, 1.0])] + [(500 + i, [0.5] * 5) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "3 as cluster")
    got = cluster_vectors(table.repartition(5), k=12, rounds=3, dims=5)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 12, 3, 5)


def test_few_and_none(spark):
    one = spark.createDataFrame([(None, [0.25, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in cluster_vectors(one, dims=2).collect()] == [(None, 0, 0, 0)]
    assert cluster_vectors(one.limit(0), dims=2).count() == 0
