"""A current-state table of orders: one row per order, that of its latest day.

A run joins the stored table with the days it is given and writes the next copy of the table. Readers use the
newest copy that was written to its end, so a run that is stopped changes nothing, and repeating a day
changes nothing either. Older copies may be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.lakefs import LakeFS
from lakeshift.operators.snapshots import DAY, ORDER


def _copies(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders of all copies, oldest first."""
    return sorted(e.name for e in LakeFS(spark).listing(table_dir) if e.is_dir and e.name.startswith("copy-"))


def current_orders(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The stored table; empty before the first run."""
    for name in reversed(_copies(spark, table_dir)):
        if LakeFS(spark).exists(f"{table_dir}/{name}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{table_dir}/{name}")
    return spark.createDataFrame([], schema)


def upserted(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``stored`` after each day of ``snapshots``, in ascending order, replaced or added its orders' rows.

    The last day to do so is an order's latest, and within a day the row loaded last counts. So one grouping gives
    what merging the days one by one would. Rows without a day are left out.
    """
    rest = [c for c in stored.columns if c not in (ORDER, DAY, "loaded_at")]
    rows = stored.unionByName(snapshots.where(F.col(DAY).isNotNull()))
    latest = rows.groupBy(ORDER).agg(F.max(F.struct(DAY, "loaded_at", *rest)).alias("row"))
    return latest.select(ORDER, "row.*").select(*stored.columns)


def merge_current_orders(spark: SparkSession, snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Merge the days of ``snapshots`` into the table in ``table_dir`` and return it. One run at a time."""
    table_dir = table_dir.rstrip("/")
    copies = _copies(spark, table_dir)
    following = int(copies[-1].removeprefix("copy-")) + 1 if copies else 1
    merged = upserted(current_orders(spark, table_dir, snapshots.schema), snapshots)
    merged.write.parquet(f"{table_dir}/copy-{following:09d}")
    return current_orders(spark, table_dir, snapshots.schema)
