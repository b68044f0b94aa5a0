"""Feature encoders: indicators, interval indicators, category rates, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.session import written


def one_hot_columns(value: Column, vocabulary: Sequence, prefix: str,
                    names: Sequence[str] | None = None) -> list[Column]:
    """One 0/1 column per vocabulary entry; other values and null give zeros.

    The vocabulary is fixed ahead of time (fitted once and reused), so training
    and scoring tables always share one layout.
    """
    names = list(names) if names is not None else [str(v) for v in vocabulary]
    return [F.coalesce((value == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}_{n}")
            for v, n in zip(vocabulary, names)]


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct non-null value of each column, as text: ``category``, ``value``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(pairs.alias("pair")).select("pair.*").where("value is not null").distinct()


def known_indicators(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> Column:
    """Names (``category_value``, in code-point order) of a row's values that are in the vocabulary.

    A null or unknown value has no name.  The vocabulary is looked up as one
    value per query, so rows are neither shuffled nor repeated.
    """
    names = vocabulary.agg(F.collect_set(F.concat_ws("_", "category", "value"))).scalar()
    own = F.array_compact(F.array(*[F.concat(F.lit(f"{c}_"), F.col(c).cast("string")) for c in columns]))
    return F.sort_array(F.array_intersect(own, names))


def interval_columns(value: Column, intervals: Sequence[tuple[float, float]],
                     prefix: str) -> list[Column]:
    """One 0/1 column per half-open interval ``[lo, hi)``, named ``prefix_lo_hi``.

    Intervals may overlap or leave gaps; a null value gives zeros.
    """
    def fmt(x):
        return str(int(x)) if float(x).is_integer() else str(x)
    return [F.coalesce(((value >= F.lit(lo)) & (value < F.lit(hi))).cast("int"), F.lit(0))
              .alias(f"{prefix}_{fmt(lo)}_{fmt(hi)}") for lo, hi in intervals]


def category_rate(history: DataFrame, category: str, label: str = "label",
                  rate_name: str = "rate") -> DataFrame:
    """Per non-null category: record count, label sum (null as 0) and their ratio.

    Unsmoothed; null labels count in the denominator.  One row per category,
    a table that grows with the number of categories, not with the rows.
    """
    return (history.where(F.col(category).isNotNull())
                   .groupBy(category)
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("purchases"))
                   .withColumn(rate_name, F.col("purchases") / F.col("records")))


def minmax_scale(df: DataFrame, value: str, group_cols: Sequence[str],
                 out: str = "scaled") -> DataFrame:
    """``(v - min) / (max - min)`` per group; 0 when the group's values are equal.

    The bounds are written first, so rows are not shuffled to meet a small table.
    """
    group_cols = list(group_cols)
    bounds = written(df.groupBy(*group_cols).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")), "bounds")
    return (df.join(bounds, group_cols, "left")
              .withColumn(out, F.coalesce(
                  F.try_divide(F.col(value) - F.col("_lo"), F.col("_hi") - F.col("_lo")),
                  F.lit(0.0)).cast("double"))
              .drop("_lo", "_hi"))
