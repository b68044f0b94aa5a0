"""Exact global ranks and running totals without a single-task window.

A window ordered over a whole table (or over one of two classes) sends every
row to one task.  Here rows are split into buckets by an expression that is
non-decreasing in the ordering, each bucket is ranked by its own window, and
the buckets' cumulative totals (a table of buckets x groups rows) are joined
back as offsets.  Bucket expressions are fixed before the job runs (hash bits,
or cut points computed once and embedded in the plan), so a recomputed task
puts every row in the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 63


def hash_order(seed: int, *cols) -> Column:
    """A seeded, non-negative 63-bit hash of the columns, for shuffled orders."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def hash_bucket(order: Column, bits: int) -> Column:
    """The top ``bits`` bits of a ``hash_order`` value: monotone in it."""
    return F.shiftrightunsigned(order, HASH_BITS - bits).cast("int")


def sums_before(df: DataFrame, bucket: str, order_cols: Sequence[str],
                value_cols: Sequence[str], group_cols: Sequence[str] = (),
                suffix: str = "_before") -> DataFrame:
    """For each row, the sums of ``value_cols`` over the rows of its group that
    come strictly before it in the order ``(bucket, *order_cols)``.

    ``bucket`` must be non-decreasing in ``order_cols`` within a group.  Rows
    tied on every ordering column are ordered arbitrarily among themselves, so
    callers order by a key that makes ties identical copies.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    totals = df.groupBy(*group_cols, bucket).agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = (Window.partitionBy(*group_cols).orderBy(bucket)
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, bucket,
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
          for v in value_cols])
    inside = (Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
                    .rowsBetween(Window.unboundedPreceding, -1))
    ranked = df.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_in_{v}")
               for v in value_cols])
    joined = ranked.join(offsets, [*group_cols, bucket], "left")
    for v in value_cols:
        joined = joined.withColumn(f"{v}{suffix}", F.col(f"_off_{v}") + F.col(f"_in_{v}"))
    return joined.drop(*[f"_off_{v}" for v in value_cols], *[f"_in_{v}" for v in value_cols])


def rank_bits(rows: int, rows_per_bucket: int = 1 << 20, low: int = 10, high: int = 20) -> int:
    """Hash-bucket bits that keep about ``rows_per_bucket`` rows in each bucket
    (each bucket is ranked by one task), between ``low`` and ``high``."""
    need = max(1, -(-rows // rows_per_bucket))
    return min(high, max(low, (need - 1).bit_length()))


def hash_rank(df: DataFrame, seed: int, key: str, group_cols: Sequence[str] = (),
              bits: int = 10, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each row within its group in a seeded shuffled order.

    The order is ``(hash(seed, key), key)``; it does not depend on
    partitioning.  Rows equal in ``key`` are expected to be copies.
    """
    ordered = (df.withColumn("_h", hash_order(seed, F.col(key)))
                 .withColumn("_hb", hash_bucket(F.col("_h"), bits))
                 .withColumn("_one", F.lit(1).cast("long")))
    ranked = sums_before(ordered, "_hb", ["_h", key], ["_one"], group_cols)
    return ranked.withColumnRenamed("_one_before", rank_col).drop("_h", "_hb", "_one")
