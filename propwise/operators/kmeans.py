"""One-dimensional k-means banding of a numeric column.

Spark counts the distinct values and cuts them into bins at quantiles.  For one
dimension the optimal clusters are contiguous runs of sorted values, so the
bins are solved exactly by dynamic programming.  From that start, Lloyd
iterations over all distinct values move the centres until the sum of squares
stops falling; from random starts they would end in local optima several
percent worse on skewed age distributions.
Clusters are numbered by ascending centre and values are assigned by the
midpoints between centres, a plain expression at apply time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.session import written

LEAST_GAIN = 1e-9  # share of the sum of squares that another iteration must save


@dataclass(frozen=True)
class Bands:
    """Fitted centres, ascending, and the within-cluster sum of squares."""

    centres: tuple[float, ...]
    cost: float

    @property
    def midpoints(self) -> list[float]:
        c = self.centres
        return [(a + b) / 2.0 for a, b in zip(c, c[1:])]

    def band(self, value: Column) -> Column:
        """Index of the nearest centre (null for a null value)."""
        expr = F.when(value.isNull(), F.lit(None).cast("int"))
        for i, m in enumerate(self.midpoints):
            expr = expr.when(value < F.lit(m), F.lit(i))
        return expr.otherwise(F.lit(len(self.centres) - 1))

    def centre(self, value: Column) -> Column:
        """The nearest centre itself."""
        expr = F.when(value.isNull(), F.lit(None).cast("double"))
        for m, c in zip(self.midpoints, self.centres):
            expr = expr.when(value < F.lit(m), F.lit(c))
        return expr.otherwise(F.lit(self.centres[-1]))


def _summary(values: DataFrame, bins: int) -> np.ndarray:
    """Rows of (weight, sum, sum of squares) in value order, one per bin of distinct values."""
    splits = values.approxQuantile("v", [i / bins for i in range(1, bins)], 1.0 / (4 * bins))
    binned = Bucketizer(splits=[-float("inf"), *sorted(set(splits)), float("inf")], inputCol="v", outputCol="bin").transform(values)
    return _sums(binned, F.col("bin"))


def _sums(values: DataFrame, group: Column) -> np.ndarray:
    """(weight, sum, sum of squares) of each group, in group order."""
    v, n = F.col("v"), F.col("n")
    rows = values.groupBy(group.alias("g")).agg(F.sum(n).cast("double"), F.sum(v * n), F.sum(v * v * n)).collect()
    return np.array([r[1:] for r in sorted(rows)], float).reshape(-1, 3)


def optimal_segments(w: np.ndarray, s: np.ndarray, q: np.ndarray, k: int):
    """Exact k-segmentation of sorted weighted points minimising the sum of squares.

    Returns (cost, list of segment end indices).  O(k n^2) with vectorised rows.
    """
    n = len(w)
    k = min(k, n)
    cw, cs, cq = (np.concatenate([[0.0], np.cumsum(a)]) for a in (w, s, q))
    best = np.full((k + 1, n + 1), np.inf)
    arg = np.zeros((k + 1, n + 1), dtype=int)
    best[0, 0] = 0.0
    for m in range(1, k + 1):
        for j in range(m, n + 1):
            i = np.arange(m - 1, j)
            W = cw[j] - cw[i]
            S = cs[j] - cs[i]
            cost = best[m - 1, i] + (cq[j] - cq[i]) - S * S / W
            t = int(np.argmin(cost))
            best[m, j], arg[m, j] = cost[t], i[t]
    ends, j = [], n
    for m in range(k, 0, -1):
        ends.append(j)
        j = arg[m, j]
    return float(best[k, n]), sorted(ends)


def fit_bands(df: DataFrame, value: str, k: int, bins: int = 1000) -> Bands:
    """Fit ``k`` clusters to the non-null values of ``value``, repeats counted.

    Fewer distinct values than ``k`` give one cluster each; none give the centre 0.
    """
    v = F.col(value).cast("double")
    values = written(df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")), "distinct-values")
    if values.isEmpty():
        return Bands((0.0,), 0.0)
    w, s, q = _summary(values, bins).T
    _, ends = optimal_segments(w, s, q, k)
    starts = [0, *ends[:-1]]
    bands = Bands(tuple((np.add.reduceat(s, starts) / np.add.reduceat(w, starts)).tolist()), float("inf"))
    while True:
        w, s, q = _sums(values, bands.band(F.col("v"))).T
        cost = max(0.0, float(np.sum(q - s * s / w)))
        better = Bands(tuple((s / w).tolist()), cost)
        if cost >= bands.cost * (1 - LEAST_GAIN):
            return better
        bands = better
