"""Physical plans: filters reach the scan, single unloads do not shuffle, reports aggregate partially."""

import pytest

from lakeshift import jobs
from lakeshift.operators import unload as u
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_into_the_scan(spark):
    df = jobs.filter_partition_equals(spark, data_dir("sf0.01"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(booked_on), EqualTo(booked_on,2026-03-31)]" in text
    assert "Exchange" not in text


def test_a_day_slice_does_not_shuffle(spark):
    warehouse = jobs.warehouse(spark, data_dir("sf0.01"))
    df = u.filter_partition_equals(warehouse.read(jobs.ORDERS), "snapshot_day", "2026-03-31")
    text = plan(df)
    assert "EqualTo(snapshot_day,2026-03-31)" in text
    assert "Exchange" not in text


def test_run_summary_is_one_shuffle_with_partial_aggregation(spark):
    text = plan(jobs.latest_run_state(spark, data_dir("sf0.01")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in text or "partial_max(" in text


def test_backfill_read_back_prunes_day_directories(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse = jobs.warehouse(spark, folder)
    source = warehouse.read(jobs.ORDERS)
    days = ["2026-03-30", "2026-03-31"]
    u.unload_backfill(spark, warehouse, jobs.ORDERS, str(tmp_path), days)
    back = u.read_lake_table(spark, str(tmp_path), jobs.ORDERS, values=days[:1], schema=source.schema)
    assert all("snapshot_day_key=2026-03-30" in f for f in back.inputFiles())


@pytest.mark.parametrize("job", [jobs.snapshot_change_capture, jobs.order_status_history])
def test_order_history_shuffles_once_on_order_id(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("order_id" in line for line in exchanges)


def test_handler_counts_one_invocation_per_request_and_one_error_per_rejection(spark):
    from lakeshift.plans.requests import handle_requests, handler_counters

    requests = jobs.table(spark, data_dir("odd"), "unload_requests")
    decisions = handle_requests(requests)
    points = handler_counters(requests)
    distinct = decisions.count()
    rejected = decisions.where(~decisions["launched"]).count()
    counts = {r["metric_name"]: r["count"] for r in points.groupBy("metric_name").count().collect()}
    assert counts == {"Invocation count": distinct, "Error": rejected} if rejected else {"Invocation count": distinct}
    assert points.where(points["table_name"].isNotNull()).count() == 0


def test_sorted_slice_is_in_key_order_and_spreads_a_heavy_day(spark):
    import datetime as dt

    from lakeshift.operators import unload as u

    day = dt.date(2026, 1, 1)
    heavy = [(i, day) for i in range(3000)] + [(i, dt.date(2026, 1, 2)) for i in range(10)] + [(1, None)]
    df = spark.createDataFrame(heavy, "id int, snapshot_day date").repartition(4)
    # At this size AQE would merge all range partitions into one; real partitions stay apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = u.sort_partition_key(df, "snapshot_day")
        days = [r["snapshot_day"] for r in out.collect()]
        sizes = out.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert days == sorted(days, key=lambda d: (d is not None, d))
    assert sum(1 for n in sizes if n) > 1 and max(sizes) < 3000
