"""Centroid clustering (Lloyd's k-means) with exact integer distances from bit planes.

A vector's components are integers.  Bit ``p`` of 64 components fills one
unsigned 64-bit number, its plane ``p``; the top plane holds the signs and
weighs ``-2**p``.  An inner product is then the sum over all pairs of planes of
``weight * weight * popcount(plane & plane)``, and distances follow from inner
products.  Nothing is rounded, so every run gives the same clusters however the
table is split.

The planes are written once and read by every pass.  A pass sends one sum per
task, cluster and component; the driver holds the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.packed import pack, run_lengths, unpack
from propwise.llm.store import stored
from propwise.llm.vectors import integers, largest_component, usable

WORD = 64
BLOCK_ROWS = 1024
MOST = 1 << 27  # squared distances of larger components might not fit in 64 bits
RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of integers: an array (rows, planes, words)."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % WORD)))
    bits = (padded[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)


def weights(planes: int) -> np.ndarray:
    """What each plane counts for; the top plane holds the signs."""
    w = np.int64(1) << np.arange(planes)
    w[-1] = -w[-1]
    return w


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``x`` with every row of ``y``, both given as planes."""
    planes, total = x.shape[1], np.zeros((len(x), len(y)), np.int64)
    for shift in range(2 * planes - 1):
        pairs = [(i, shift - i) for i in range(max(0, shift - planes + 1), min(shift, planes - 1) + 1)]
        for negative in (False, True):
            same = [(i, j) for i, j in pairs if ((i == planes - 1) != (j == planes - 1)) == negative]
            if not same:
                continue
            common = np.zeros(total.shape, np.uint32)
            for i, j in same:
                for word in range(x.shape[2]):
                    common += np.bitwise_count(x[:, None, i, word] & y[None, :, j, word])
            part = common.astype(np.int64) << shift
            total += -part if negative else part
    return total


def nearest(x: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the first of equals) and its squared distance."""
    y, own = to_planes(centroids, x.shape[1]), (centroids * centroids).sum(1)
    cluster, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for a in range(0, len(x), BLOCK_ROWS):
        b = slice(a, a + BLOCK_ROWS)
        d = norms[b, None] - 2 * inner_products(x[b], y) + own
        cluster[b] = d.argmin(1)
        distance[b] = d[np.arange(len(d)), cluster[b]]
    return cluster, distance


def component_sums(x: np.ndarray, cluster: np.ndarray, k: int, dims: int) -> np.ndarray:
    """Sum of the rows of each cluster, counted bit by bit."""
    out = np.zeros((k, dims), np.int64)
    for a in range(0, len(x), BLOCK_ROWS):
        order = np.argsort(cluster[a:a + BLOCK_ROWS], kind="stable")
        part, names = x[a:a + BLOCK_ROWS][order], cluster[a:a + BLOCK_ROWS][order]
        bits = np.unpackbits(part.view(np.uint8), axis=2, bitorder="little")
        heads = run_lengths(names)
        counts = np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
        out[names[heads]] += np.einsum("gpd,p->gd", counts, weights(x.shape[1]))[:, :dims]
    return out


def _read(batch: pa.RecordBatch, planes: int) -> tuple[np.ndarray, np.ndarray]:
    return unpack(batch.column("planes"), np.uint64).reshape(batch.num_rows, planes, -1), batch.column("norm").to_numpy()


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 40, rounds: int = 5,
                    dims: int = 64, seed: str = "2") -> DataFrame:
    """Cluster of every usable vector; see ``RESULT`` for the columns.

    Vectors with another number of components than ``dims``, or with a null or
    non-finite one, are left out.  Component x counts as ``floor(256 * x)``.
    The first centroids are the ``k`` vectors whose key has the smallest SHA-256
    of ``<seed>:<key>`` (fewer if there are fewer; null keys last).  Ties go to
    the smaller cluster number and an empty cluster keeps its centroid.  Rows
    that repeat a key or a vector each count.  Other columns are ignored, and an
    empty table gives no rows.  Components beyond 2**27 raise a ValueError.
    """
    spark = rows.sparkSession
    kept = (rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("x"))
                .where(usable(F.col("x"), dims)))
    most = largest_component(kept, "x")
    if most is None:
        return spark.createDataFrame([], RESULT)
    if most > MOST:
        raise ValueError(f"a component of {most} is too large for exact distances")
    planes = most.bit_length() + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integers(batch.column(1), dims)
            x = to_planes(values, planes)
            cuts = np.arange(len(x) + 1) * x[:1].size
            yield pa.RecordBatch.from_arrays([batch.column(0), pack(x.ravel(), cuts), pa.array((values * values).sum(1))], ["vec_id", "planes", "norm"])

    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(first.asc_nulls_last(), "x").limit(k).collect()
    centroids = np.floor(256 * np.array([r.x for r in start])).astype(np.int64)
    table = stored(kept.mapInArrow(encode, "vec_id long, planes binary, norm long"), "bit-planes")
    for _ in range(rounds):
        centroids = _moved(table, centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(*_read(batch, planes), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.d for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(i, d, sum(inertia.values()), names[i]) for i, d in inertia.items()],
                                  "c int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), F.col("cluster") == F.col("c")).drop("c")  # at most k rows


def _moved(table: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """Centroids after one round: every non-empty cluster's mean, rounded down."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            x, norms = _read(batch, planes)
            cluster, _ = nearest(x, norms, centroids)
            rows += np.bincount(cluster, minlength=k)
            total += component_sums(x, cluster, k, dims)
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(rows[held]), pa.array(list(total[held]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = table.mapInArrow(sums, "cluster int, n long, total array<long>").select("cluster", "n", F.posexplode("total"))
    out = centroids.copy()
    for r in parts.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).collect():  # k * dims rows
        out[r.cluster, r.pos] = r.total // r.n
    return out


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the whole embeddings table."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
