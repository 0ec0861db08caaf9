"""Catalog tables over the lake, so that SQL users query exported tables by name.

A published table points at the lake's own files: nothing is copied. Its day column is the catalog's
partition column, so a query for one day lists and reads that day's directory only.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshift.lakefs import LakeFS
from lakeshift.operators.unload import DEFAULT_PARTITION_KEY, identity_location, key_column_from_schema


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def publish_table(
    spark: SparkSession,
    lake_root: str,
    table: str,
    schema: T.StructType,
    *,
    file_format: str = "parquet",
    partition_key: str = DEFAULT_PARTITION_KEY,
    location: Callable[[str], str] = identity_location,
) -> None:
    """Publish the day directories of ``table`` (``schema.table``) under that name, or bring the published table up to date.

    ``schema`` is the source's; the day column ``<key>_key`` comes last, in the key's type. Days exported since the last
    call become visible and days removed from the lake go. If the lake or the columns changed, the catalog's entry is
    made anew. A table of that name which holds data of its own is left alone and raises ``ValueError``.
    """
    schema_name, _, table_name = table.partition(".")
    name = _quoted(schema_name, table_name)
    path = LakeFS(spark).qualify(location(f"{lake_root.rstrip('/')}/{schema_name}/{file_format}/{table_name}"))
    label = T.StructField(f"{partition_key}_key", schema[key_column_from_schema(schema, partition_key)].dataType)
    columns = _columns(T.StructType([*schema.fields, label]))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(schema_name)}")
    if spark.catalog.tableExists(name):
        entry = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
        if entry["type"] != "EXTERNAL":
            raise ValueError(f"{table} exists and is no published lake table")
        if LakeFS(spark).qualify(entry["location"]) != path or _columns(spark.table(name).schema) != columns:
            spark.sql(f"DROP TABLE {name}")  # an external table's files stay
    listed = ", ".join(f"{_quoted(column)} {kind}" for column, kind in columns)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({listed}) USING {file_format} PARTITIONED BY ({_quoted(label.name)}) LOCATION '{place}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def paid_orders_by_day(spark: SparkSession, orders: str, payments: str) -> DataFrame:
    """Per day of two published tables: the rows of each, and how many of the day's orders were paid that day.

    Both are counted for each day and order first, so one shuffle serves all three figures.
    """
    return spark.sql(
        f"""
        SELECT snapshot_day_key, sum(order_rows) AS order_rows, sum(payment_rows) AS payment_rows,
               count_if(order_id IS NOT NULL AND order_rows > 0 AND payment_rows > 0) AS orders_paid
        FROM (
            SELECT snapshot_day_key, order_id, count_if(is_order) AS order_rows, count_if(NOT is_order) AS payment_rows
            FROM (
                SELECT snapshot_day_key, order_id, true AS is_order FROM {_quoted(*orders.split('.'))}
                UNION ALL
                SELECT snapshot_day_key, order_id, false FROM {_quoted(*payments.split('.'))}
            )
            GROUP BY snapshot_day_key, order_id
        )
        GROUP BY snapshot_day_key
        """
    )
