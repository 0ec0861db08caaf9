"""Helpers for comparing query results with equivalent SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "order_snapshots",
    "payment_rows",
    "unload_requests",
    "run_events",
    "metric_points",
    "lake_objects",
    "run_outputs",
    "retention_settings",
    "source_columns",
    "lineitem",
]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, e.g. 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("dec", format(value.normalize(), "f"))
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.toLocalIterator())


def duck_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"columns differ: {got} vs {columns}"
    return collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str, exclude=None) -> None:
    """The DataFrame and the SQL give the same rows, as multisets.

    ``exclude`` drops rows (a predicate over a normalized row) from both sides first, for rows
    whose value a query leaves open.
    """
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    if exclude is not None:
        got = collections.Counter({k: v for k, v in got.items() if not exclude(k)})
        want = collections.Counter({k: v for k, v in want.items() if not exclude(k)})
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
