"""Exact resampling and stratified fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.ranking import hash_rank, rank_bits


class EmptyClass(ValueError):
    """A class needed for resampling has no rows."""


def negative_resample(spark: SparkSession, labelled: DataFrame, ratio: int = 6,
                      seed: int = 7, key: str = "row_id", label: str = "label") -> DataFrame:
    """All positive rows once, plus exactly ``ratio x positives`` rows drawn
    uniformly with replacement from the negative rows.

    Negatives are numbered ``0..N-1`` in a seeded order (bucketed ranks, no
    single-task window); draw ``d`` takes number ``hash(seed, d) mod N``.  The
    draws are an equi-join of a ``range`` with the numbered negatives, so the
    result is exact, seeded and independent of partitioning, unlike
    ``DataFrame.sample``.  Repeated rows are separate candidates.
    """
    rows = labelled.where(F.col(label).isin(0, 1))
    counts = rows.agg(F.count_if(F.col(label) == 1).alias("p"),
                      F.count_if(F.col(label) == 0).alias("n")).first()
    positives_n, negatives_n = int(counts["p"]), int(counts["n"])
    if positives_n == 0 or negatives_n == 0:
        raise EmptyClass(f"resampling needs both classes: {positives_n} positive, "
                         f"{negatives_n} negative rows")
    positives = rows.where(F.col(label) == 1)
    numbered = hash_rank(rows.where(F.col(label) == 0), seed, key, rank_col="_idx",
                         bits=rank_bits(negatives_n))
    draws = (spark.range(ratio * positives_n).select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col("id")),
               F.lit(negatives_n)).alias("_idx")))
    drawn = draws.join(numbered, "_idx", "inner").drop("_idx")
    return positives.unionByName(drawn.select(*positives.columns))


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 1024,
                     key: str = "row_id", label: str = "label") -> DataFrame:
    """One fold in ``0..k-1`` per distinct ``key``, class ratio kept.

    Within each class, distinct keys are ranked in a seeded hash order and
    dealt round-robin, so the class's fold sizes differ by at most one.  Copies
    of a key (repeats or resampled draws) share its fold when joined on it.
    """
    distinct = labelled.where(F.col(label).isNotNull()).select(key, label).distinct()
    ranked = hash_rank(distinct, seed, key, group_cols=[label], rank_col="_rank")
    return ranked.select(key, label, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))
