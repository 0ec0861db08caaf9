"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this, a scaled component no longer fits a 64-bit integer and is held at the limit.
LARGEST = 2.0**62


def is_whole(name: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(name) > 0) & whole, F.lit(False))


def common_length(vectors: DataFrame, name: str) -> int:
    """The length that most vectors have (the smaller one of a tie); 0 without vectors."""
    lengths = vectors.groupBy(F.size(name).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), "length").first()
    return row["length"] if row else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row of 64-bit floats for each vector; all have ``length`` entries."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


def scaled(values: np.ndarray, factor: int) -> np.ndarray:
    """``floor(factor * value)`` as 64-bit integers."""
    return np.clip(np.floor(values * factor), -LARGEST, LARGEST).astype(np.int64)
