"""An upsert table for streaming results, written once per micro-batch.

Each micro-batch's rows are the complete new state of the keys they carry (as streaming
aggregations in update mode emit them). They are written to ``batch=<id>/`` with Spark's
overwrite mode, so a micro-batch replayed after a failure rewrites the same folder and
nothing is counted twice. Reading the table keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.lakefs import LakeFS


def write_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id:012d}")


def upsert_sink(table_dir: str):
    """A ``foreachBatch`` function that upserts each micro-batch into ``table_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    return sink


def read_upserts(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest micro-batch."""
    if not any(e.is_dir and e.name.startswith("batch=") for e in LakeFS(spark).listing(table_dir)):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])).parquet(
        table_dir
    )
    others = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch")).alias("row"))
    return latest.select(*keys, "row.*").select(*schema.names)
