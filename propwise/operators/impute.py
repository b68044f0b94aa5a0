"""Imputation: constants, means and most-frequent values, overall or per group.

Modes use ``mode(c, deterministic=True)``, which ignores nulls and breaks ties
by the smallest value (code-point order for text).  It aggregates partially in
each task, so a hot group is merged from per-task value counts.  Overall values
are attached through one scalar subquery, computed once, instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.session import written


def group_modes(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                suffix: str = "_mode") -> DataFrame:
    """Most frequent non-null value of each column per key (smallest on ties)."""
    return df.groupBy(*keys).agg(*[F.mode(c, True).alias(f"{c}{suffix}") for c in cols])


def _with_overall(df: DataFrame, overall: DataFrame, name: str) -> DataFrame:
    """Attach a one-row struct as a column through a scalar subquery."""
    return df.withColumn(name, overall.scalar())


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value over the whole table."""
    cols = list(cols)
    overall = df.agg(F.struct(*[F.mode(c, True).alias(c) for c in cols]))
    out = _with_overall(df, overall, "_overall")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_overall.{c}")))
    return out.drop("_overall")


def fill_group_mode(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Fill each column from its key's mode, then from the mode of the
    key-filled column over all rows.  An all-null column stays null.

    Only rows with a gap are joined to their key's modes; complete rows are not
    shuffled.  The per-key modes are written before the join: an aggregate
    between the shuffle and the join would keep adaptive execution from
    splitting a hot key, and the planner then knows the modes' size.
    """
    cols, keys = list(cols), list(keys)
    gap = reduce(or_, [F.col(c).isNull() for c in cols])
    modes = written(group_modes(df, cols, keys), "group-modes")
    filled = df.where(gap).join(modes, keys, "left").select(*[F.coalesce(F.col(c), F.col(f"{c}_mode")).alias(c) if c in cols else c for c in df.columns])
    return fill_mode(df.where(~gap).unionByName(filled), cols)


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the mean of the present values (null if none)."""
    cols = list(cols)
    overall = df.agg(F.struct(*[F.avg(c).alias(c) for c in cols]))
    out = _with_overall(df, overall, "_overall")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_overall.{c}")))
    return out.drop("_overall")
