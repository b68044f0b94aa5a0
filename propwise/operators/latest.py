"""Keep one row per key: the greatest by an ordering.

Expressed as ``max(struct(order..., values))`` per key rather than a window,
so Spark combines map-side: a key that holds a large share of the rows (one
institutional customer with many accounts) is reduced within each task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
              value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_cols``.

    Null keys form one group, as equal keys.  Rows equal in every ordering
    column should be identical copies; among such rows any one is kept.
    The result has ``keys`` followed by ``value_cols`` (default: all others).
    """
    keys = list(keys)
    values = list(value_cols) if value_cols is not None else [
        c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in values]).alias("_v"),
    )
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col(f"_latest._v.{c}").alias(c) for c in values]))
