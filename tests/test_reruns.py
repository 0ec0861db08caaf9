"""Repeated and mixed runs neither lose nor hide rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshift.operators.merge import current_orders, merge_current_orders
from lakeshift.operators.unload import UnloadError, UnloadRequest, unload, unload_backfill
from lakeshift.sources.warehouse import Warehouse

SCHEMA = "order_id long, snapshot_day date, order_status string, loaded_at timestamp"
DAY = dt.date(2026, 1, 2)


def _orders(spark, *rows):
    return spark.createDataFrame([(i, DAY, status, dt.datetime(2026, 1, 3, hour)) for i, status, hour in rows], SCHEMA)


def test_merging_a_stored_day_again_takes_newer_and_late_rows(spark, tmp_path):
    state = str(tmp_path / "state")
    merge_current_orders(spark, _orders(spark, (1, "paid", 1), (3, "paid", 1)), state)
    for _ in range(2):
        table = merge_current_orders(spark, _orders(spark, (1, "packed", 5), (2, "paid", 5)), state)
        assert {r["order_id"]: r["order_status"] for r in table.collect()} == {1: "packed", 2: "paid", 3: "paid"}


def test_merging_days_one_by_one_or_at_once_gives_the_same_table(spark, tmp_path):
    day = lambda n: dt.date(2026, 1, n)
    rows = [(1, day(1), "paid"), (1, day(3), "sent"), (2, day(2), "paid"), (3, None, "lost"), (2, day(1), "new"), (1, day(3), "sent")]
    orders = spark.createDataFrame([(i, d, status, dt.datetime(2026, 1, 9)) for i, d, status in rows], SCHEMA)
    state = str(tmp_path / "state")
    for n in (1, 2, 3, 1):
        table = merge_current_orders(spark, orders.where(F.col("snapshot_day") == day(n)), state)
    whole = merge_current_orders(spark, orders, str(tmp_path / "whole"))
    assert sorted(table.collect()) == sorted(whole.collect())
    assert {r["order_id"]: r["order_status"] for r in whole.collect()} == {1: "sent", 2: "paid"}


def test_a_copy_that_was_cut_off_is_not_read(spark, tmp_path):
    state = tmp_path / "state"
    merge_current_orders(spark, _orders(spark, (1, "paid", 1), (2, "paid", 1)), str(state))
    _orders(spark, (1, "cut off", 2)).write.parquet(str(state / "copy-000000002"))
    (state / "copy-000000002" / "_SUCCESS").rename(tmp_path / "mark")
    assert current_orders(spark, str(state), _orders(spark).schema).count() == 2
    table = merge_current_orders(spark, _orders(spark, (3, "paid", 1)), str(state))
    assert {r["order_id"]: r["order_status"] for r in table.collect()} == {1: "paid", 2: "paid", 3: "paid"}


def test_a_batch_does_not_write_into_a_streamed_table(spark, tmp_path):
    (tmp_path / "demo" / "parquet" / "orders" / "_spark_metadata").mkdir(parents=True)
    warehouse = Warehouse.from_frames({"demo.orders": _orders(spark, (1, "paid", 1))})
    with pytest.raises(UnloadError):
        unload(spark, warehouse, UnloadRequest("demo.orders", str(tmp_path), False, "parquet", "append"))


def test_week_dates_are_refused(spark, tmp_path):
    warehouse = Warehouse.from_frames({"demo.orders": _orders(spark, (1, "paid", 1))})
    with pytest.raises(UnloadError):
        unload(spark, warehouse, UnloadRequest("demo.orders", str(tmp_path), True, "parquet", "append", "snapshot_day", "2026-W14-2"))
