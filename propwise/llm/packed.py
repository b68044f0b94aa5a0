"""Arrays of numbers as binary columns, so that shuffles move bare bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[cuts[i]:cuts[i + 1]]``."""
    offsets = (np.asarray(cuts, np.int64) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.Array, dtype: type) -> np.ndarray:
    """All rows' numbers one after another; null rows have none."""
    column = column.drop_null().cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, dtype)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].copy().view(dtype)


def run_lengths(keys: np.ndarray) -> np.ndarray:
    """First position of every run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
