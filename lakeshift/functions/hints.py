"""Join hints that depend on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small side (one row per day, per requested value, per job) is broadcast.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    ``rows`` is the size when the caller knows it (a list built on the driver); otherwise the
    rows are counted, which is cheap for the small aggregated frames this is meant for. Beyond
    the limit the join falls back to Spark's own choice (a shuffled join under AQE).
    """
    size = rows if rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if size <= limit else df
