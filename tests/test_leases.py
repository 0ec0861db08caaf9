"""Leases that keep exports of one table apart, also those of other processes."""

import subprocess
import sys
import time

import pytest

from lakeshift.lakefs import LakeFS
from lakeshift.operators.leases import TableBusy, TableLease, unload_alone
from lakeshift.operators.unload import Counters, UnloadRequest
from lakeshift.sources.warehouse import Warehouse

# A process that takes the lease, reports each span in which it holds it, and in the end dies while holding it.
CALLER = """
import os, sys, time
from pyspark.sql import SparkSession
from lakeshift.operators.leases import TableBusy, TableLease
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
done = 0
while done < 6:
    try:
        with TableLease(spark, sys.argv[1], "shop.items", seconds=3):
            begin = time.time()
            time.sleep(0.05)
            print("span", begin, time.time(), flush=True)
            done += 1
            if done == 6:
                os._exit(0)
    except TableBusy:
        time.sleep(0.01)
"""


def test_processes_never_hold_a_table_together(tmp_path):
    callers = [subprocess.Popen([sys.executable, "-c", CALLER, str(tmp_path)], stdout=subprocess.PIPE, text=True) for _ in range(3)]
    lines = [line.split() for caller in callers for line in caller.communicate(timeout=120)[0].splitlines()]
    spans = sorted((float(a), float(b)) for word, a, b in lines if word == "span")
    assert len(spans) == 18
    assert all(end <= begin for (_, end), (begin, _) in zip(spans, spans[1:]))


def test_a_busy_table_refuses_and_another_does_not(spark, tmp_path):
    rows = spark.range(5)
    warehouse, counters = Warehouse.from_frames({"shop.items": rows, "shop.orders": rows}), Counters()
    with TableLease(spark, str(tmp_path), "shop.items"):
        with pytest.raises(TableBusy):
            unload_alone(spark, warehouse, UnloadRequest("Shop.Items", str(tmp_path)), counters=counters)
        assert unload_alone(spark, warehouse, UnloadRequest("shop.orders", str(tmp_path))).rows_written == 5
    assert [p[1:3] for p in counters.points] == [("Invocation errors", "Shop.Items")]
    result = unload_alone(spark, warehouse, UnloadRequest("shop.items", str(tmp_path)))
    assert result.rows_written == 5 and result.started_at < result.finished_at


def test_a_dead_holder_lets_the_table_go(spark, tmp_path):
    folder = f"{tmp_path}/_leases/shop.items"
    LakeFS(spark).mkdirs(folder)
    assert LakeFS(spark).create_exclusively(f"{folder}/4") and not LakeFS(spark).create_exclusively(f"{folder}/4")
    with pytest.raises(TableBusy):
        TableLease(spark, str(tmp_path), "shop.items", seconds=2).__enter__()
    time.sleep(2.1)
    with TableLease(spark, str(tmp_path), "shop.items", seconds=2) as lease:
        assert lease.path.endswith("/5")
        time.sleep(2.5)  # the holder keeps writing its lease
        with pytest.raises(TableBusy):
            TableLease(spark, str(tmp_path), "shop.items", seconds=2).__enter__()
        lease.check()
