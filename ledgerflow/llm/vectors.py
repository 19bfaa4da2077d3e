"""Embedding columns as numpy arrays inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def packed(vectors: pa.Array, change=None) -> pa.Array:
    """List values as bytes; all lists have finite numbers. ``change`` maps the flat values first."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    flat = flat if change is None else change(flat)
    data, width = np.ascontiguousarray(flat).tobytes(), flat.itemsize
    ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))]) * width
    return pa.array([data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())


def unpacked(values, kind: str) -> np.ndarray:
    """Equally long vectors from :func:`packed`, one row each, in double precision."""
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(np.float64)
