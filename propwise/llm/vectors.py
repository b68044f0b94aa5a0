"""Embedding vectors as exact integers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256  # a component x is read as the integer floor(256 * x)


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has exactly ``dims`` components, none of them null, NaN or infinite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dims) & fine, F.lit(False))


def largest_component(rows: DataFrame, vector: str) -> int | None:
    """The size of the largest integer component, or None without rows."""
    x = F.col(vector)
    most = rows.agg(F.max(F.greatest(F.array_max(x), -F.array_min(x)))).first()[0]
    return None if most is None else int(np.ceil(SCALE * most))


def integers(column: pa.Array, dims: int) -> np.ndarray:
    """A batch's usable vectors as one row of integers each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, dims)
