"""Reports over the warehouse catalog of exported tables, one row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINARY_TYPE_PREFIXES = ("varbyte", "varbinary", "binary")
NESTED_TYPE = "super"


def csv_type_compatibility(columns: DataFrame) -> DataFrame:
    """Whether CSV output can carry each source column, and why not."""
    data_type = F.lower(F.col("data_type"))
    binary = F.lit(False)
    for prefix in BINARY_TYPE_PREFIXES:
        binary = binary | data_type.startswith(prefix)
    reason = F.when(data_type == NESTED_TYPE, "nested").when(binary, "binary")
    return columns.select(
        "table_schema", "table_name", "column_name", reason.isNull().alias("csv_ok"), reason.alias("reason")
    )


def schema_drift_report(columns: DataFrame) -> DataFrame:
    """Days on which tables gained columns, with the column counts before and after.

    Columns added on one day are collected per table and day, a list no longer than the
    table's column list; the running count is a window over one row per table and day.
    """
    keys = ["table_schema", "table_name"]
    base = columns.groupBy(*keys).agg(F.count_if(F.col("added_on").isNull()).alias("base_columns"))
    added = (
        columns.where(F.col("added_on").isNotNull())
        .groupBy(*keys, "added_on")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))), lambda s: s["column_name"]
            ).alias("added_columns"),
            F.count(F.lit(1)).alias("n_added"),
        )
    )
    earlier = Window.partitionBy(*keys).orderBy("added_on").rowsBetween(Window.unboundedPreceding, -1)
    out = added.join(base, keys, "inner").withColumn(
        "columns_before", (F.col("base_columns") + F.coalesce(F.sum("n_added").over(earlier), F.lit(0))).cast("int")
    )
    return out.select(
        *keys,
        "added_on",
        "added_columns",
        "columns_before",
        (F.col("columns_before") + F.col("n_added")).cast("int").alias("columns_after"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

CSV_TYPE_COMPATIBILITY_SQL = """
SELECT table_schema, table_name, column_name,
       NOT (lower(data_type) = 'super' OR starts_with(lower(data_type), 'varbyte')
            OR starts_with(lower(data_type), 'varbinary') OR starts_with(lower(data_type), 'binary')) AS csv_ok,
       CASE WHEN lower(data_type) = 'super' THEN 'nested'
            WHEN starts_with(lower(data_type), 'varbyte') OR starts_with(lower(data_type), 'varbinary')
                 OR starts_with(lower(data_type), 'binary') THEN 'binary' END AS reason
FROM source_columns
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH days AS (SELECT DISTINCT table_schema, table_name, added_on FROM source_columns WHERE added_on IS NOT NULL)
SELECT d.table_schema, d.table_name, d.added_on,
       (SELECT list(column_name ORDER BY ordinal_position) FROM source_columns c
        WHERE c.table_schema = d.table_schema AND c.table_name = d.table_name AND c.added_on = d.added_on) AS added_columns,
       CAST((SELECT count(*) FROM source_columns c WHERE c.table_schema = d.table_schema AND c.table_name = d.table_name
             AND (c.added_on IS NULL OR c.added_on < d.added_on)) AS INTEGER) AS columns_before,
       CAST((SELECT count(*) FROM source_columns c WHERE c.table_schema = d.table_schema AND c.table_name = d.table_name
             AND (c.added_on IS NULL OR c.added_on <= d.added_on)) AS INTEGER) AS columns_after
FROM days d
"""
