"""The batch runner against a plain-Python replay of the lake, and a batch stopped and resumed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshift import jobs
from lakeshift.plans import requests as req_sql
from tests.helpers import data_dir, duck

SOURCES = {"demo_master.orders": "order_snapshots", "demo_master.payments": "payment_rows"}
NESTED = {"demo_master.payments"}


def _real_day(value):
    try:
        return len(value) == 10 and dt.date.fromisoformat(value) is not None
    except (TypeError, ValueError):
        return False


def expected_ledger(folder):
    """Replay the requests in order over a model of the lake: table dir -> root files and days."""
    con = duck(folder)
    reasons = dict(con.sql("SELECT request_id, reason FROM (" + req_sql.REQUEST_VALIDATION_SQL + ")").fetchall())
    targets = {r[0]: r[1] for r in con.sql(req_sql.TARGET_PATH_RESOLUTION_SQL).fetchall()}
    defaults = {r[0]: r for r in con.sql(req_sql.REQUEST_DEFAULTS_SQL).fetchall()}
    order = con.sql(
        "SELECT DISTINCT ON (request_id) request_id, received_at, prefixed_table_name FROM unload_requests"
    ).fetchall()
    columns = {
        name: {c.lower() for c in con.sql(f"SELECT * FROM {stem} LIMIT 0").columns} for name, stem in SOURCES.items()
    }
    lake = {}
    out = {}
    for request_id, _, sent_name in sorted(order, key=lambda r: (r[1], r[0])):
        if reasons[request_id] is not None:
            out[request_id] = (sent_name, "failed", "validate", 0, None)
            continue
        (_, _, schema, table, snapshot, fmt, mode, key, value, root) = defaults[request_id]
        target = targets[request_id]
        name = f"{schema}.{table}".lower()
        if name not in SOURCES or (snapshot and (key.lower() not in columns[name] or not _real_day(value))):
            out[request_id] = (sent_name, "failed", "read", 0, target)
            continue
        table_dir = f"{root}/{schema}/{fmt}/{table}/"
        state = lake.get(table_dir)
        if snapshot:
            exists = state is not None and target in state["day_dirs"]
        else:
            exists = state is not None
        if exists and mode == "error":
            out[request_id] = (sent_name, "failed", "write", 0, target)
            continue
        if exists and mode == "ignore":
            out[request_id] = (sent_name, "skipped", None, 0, target)
            continue
        if state is not None:
            keys = {d.rsplit("/", 2)[1].split("=")[0][: -len("_key")] for d in state["day_dirs"]}
            if snapshot and (state["root"] or keys - {key}):
                out[request_id] = (sent_name, "failed", "write", 0, target)
                continue
            if not snapshot and state["day_dirs"] and mode != "overwrite":
                out[request_id] = (sent_name, "failed", "write", 0, target)
                continue
        if fmt == "csv" and name in NESTED:
            out[request_id] = (sent_name, "failed", "write", 0, target)
            continue
        stem = SOURCES[name]
        if snapshot:
            ((rows,),) = con.sql(f"SELECT count(*) FROM {stem} WHERE snapshot_day = DATE '{value}'").fetchall()
            state = lake.setdefault(table_dir, {"root": False, "day_dirs": set()})
            state["day_dirs"].add(target)
        else:
            ((rows,),) = con.sql(f"SELECT count(*) FROM {stem}").fetchall()
            if mode == "overwrite" or state is None:
                lake[table_dir] = {"root": True, "day_dirs": set()}
            else:
                state["root"] = True
        out[request_id] = (sent_name, "written", None, rows, target)
    return out


def ledger_rows(ledger):
    return {
        r["request_id"]: (r["table_name"], r["status"], r["failed_stage"], r["rows_written"], r["target"])
        for r in ledger.collect()
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batch_matches_replay(spark, tables, tmp_path):
    folder = data_dir(tables)
    ledger = jobs.unload_batch(spark, folder, lake_base=str(tmp_path / "lake"), ledger_dir=str(tmp_path / "ledger"))
    got = ledger_rows(ledger)
    want = expected_ledger(folder)
    assert got.keys() == want.keys()
    diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diffs, list(diffs.items())[:5]
    assert ledger.where(F.col("error").contains("password=") & ~F.col("error").contains("password=****")).count() == 0


def _lake_counts(spark, base):
    counts = {}
    for dirpath, dirnames, filenames in os.walk(base):
        if "_staging" in dirpath.split(os.sep):
            continue
        data = [f for f in filenames if not f.startswith((".", "_"))]
        if data:
            fmt = dirpath.split(os.sep)[-3] if "=" in os.path.basename(dirpath) else dirpath.split(os.sep)[-2]
            reader = spark.read.format(fmt)
            counts[os.path.relpath(dirpath, base)] = reader.load(dirpath).count() if fmt != "csv" else sum(
                1 for _ in spark.read.text(dirpath).toLocalIterator()
            )
    return counts


def _day_requests(spark, wanted):
    # Made up for the test: requests with placeholder connection values.
    return spark.createDataFrame(
        [(k, dt.datetime(2026, 1, 1, 0, k), "shop.items", "y", fmt, mode, "s3://lake", "jdbc:x", "c", "r", "day", day)
         for k, (fmt, mode, day) in enumerate(wanted, 1)],
        jobs.table(spark, data_dir("sf0.001"), "unload_requests").schema,
    )
