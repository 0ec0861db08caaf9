"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 40


def sample_by_hash(rows: DataFrame, limit: int, *key: str) -> DataFrame:
    """All of ``rows`` up to ``limit``, else about ``limit`` of them, those with the lowest hash of ``key``.

    The rows are counted first, so every task drops the others by itself and none gathers them.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(_PLACES)) < F.lit(_PLACES * limit // n))
