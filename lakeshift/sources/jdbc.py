"""Warehouse tables over JDBC: pushed-down slices and range-split bulk reads.

The database runs the filter, so only matching rows cross the connection; the value travels
as a typed literal that Spark's JDBC dialect renders, never as SQL text built by us.
A bulk read splits a numeric column's ``[min, max]`` range into parallel reads, one task each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.names import is_identifier
from lakeshift.functions.secrets import redact_passwords_py
from lakeshift.sources.splits import even_conditions


class JdbcError(Exception):
    """A JDBC read failed; the message never carries the password."""


def _check_table(table: str) -> None:
    parts = table.split(".")
    if not parts or not all(is_identifier(p) for p in parts):
        raise JdbcError(f"not a table name: {table!r}")


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The whole table as one relation; its schema comes from the database."""
    _check_table(table)
    try:
        return _reader(spark, url, options).option("dbtable", table).load()
    except Exception as exc:
        raise JdbcError(redact_passwords_py(f"cannot read {table} from {url}: {exc}")) from exc


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The rows of the caller's own SQL, run by the database (a join or a view it does not have).

    Spark's filters on the result are pushed into an outer query around it. A query cannot
    be range-split; for bulk reads use :func:`read_jdbc_parallel` on a table or view.
    """
    try:
        return _reader(spark, url, options).option("query", query).load()
    except Exception as exc:
        raise JdbcError(redact_passwords_py(f"query failed on {url}: {exc}")) from exc


def read_jdbc_pushdown(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    value,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows whose ``key`` equals ``value``, filtered by the database.

    Equality is exact (case and spaces count); null keys never match. The filter reaches the
    database as a pushed ``EqualTo`` predicate, visible as ``PushedFilters`` in the plan.
    """
    df = read_jdbc_table(spark, url, table, options)
    if key not in df.columns:
        raise JdbcError(f"column {key!r} is not in {table}")
    key_type = df.schema[key].dataType
    return df.where(F.col(key) == F.lit(value).cast(key_type))


def column_bounds(spark: SparkSession, url: str, table: str, column: str, options=None) -> tuple:
    """Minimum and maximum of a numeric column, computed by the database in one small query."""
    _check_table(table)
    if not is_identifier(column):
        raise JdbcError(f"not a column name: {column!r}")
    quoted = f'"{column}"'
    bounds_sql = f'SELECT MIN({quoted}) AS "lo", MAX({quoted}) AS "hi" FROM {table}'
    row = _reader(spark, url, options).option("query", bounds_sql).load().first()
    return row["lo"], row["hi"]


def read_jdbc_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole table read as ``num_partitions`` range reads over ``split_column``.

    Bounds come from the column's minimum and maximum. Spark's first and last ranges are open
    ended and a null split value falls into the first one, so no row is lost or repeated.
    """
    lo, hi = column_bounds(spark, url, table, split_column, options)
    reader = _reader(spark, url, options).option("dbtable", table)
    if lo is None:
        return reader.load()
    if lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", split_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_jdbc_even(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    second_column: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole table read by about ``num_partitions`` tasks of about equal size, wherever its ids lie.

    The split points come from row counts that the database works out. Both columns hold whole numbers;
    ``second_column`` cuts values of the first that repeat very often.
    """
    _check_table(table)
    for column in filter(None, (split_column, second_column)):
        if not is_identifier(column):
            raise JdbcError(f"not a column name: {column!r}")

    def query(sql: str) -> list[tuple]:
        return [tuple(row) for row in read_jdbc_query(spark, url, sql, options).collect()]

    second = f'"{second_column}"' if second_column else None
    try:
        conditions = even_conditions(query, table, f'"{split_column}"', num_partitions, second)
        return spark.read.jdbc(url, table, predicates=conditions, properties=dict(options or {}))
    except JdbcError:
        raise
    except Exception as exc:
        raise JdbcError(redact_passwords_py(f"cannot read {table} from {url}: {exc}")) from exc
