"""Rewrites of day directories: exact rows, untouched neighbours, and stops at every step."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshift import jobs
from lakeshift.operators import rewrite
from lakeshift.operators import unload as u
from lakeshift.sources.warehouse import Warehouse
from tests.helpers import data_dir, spark_rows

ORDERS = jobs.ORDERS


@pytest.fixture(scope="module")
def source(spark):
    """The orders of some days, with rows without a day and repeated rows among them."""
    orders = jobs.warehouse(spark, data_dir("odd")).read(ORDERS)
    few = orders.where("snapshot_day is null or snapshot_day between DATE '2026-03-10' and DATE '2026-03-17'")
    return spark.createDataFrame(few.collect(), orders.schema).coalesce(1)


def days_of(df):
    return sorted(str(r[0]) for r in df.where("snapshot_day is not null").select("snapshot_day").distinct().collect())


@pytest.fixture
def table(spark, tmp_path, source):
    """Every day stored as two files."""
    for part in ("order_id % 2 = 0", "order_id % 2 <> 0"):
        rows = source.where(part)
        u.unload_backfill(spark, Warehouse.from_frames({ORDERS: rows}), ORDERS, str(tmp_path), days_of(rows))
    return rewrite.LakeTable(spark, str(tmp_path), ORDERS, source.schema)


def stored(table):
    return spark_rows(u.read_lake_table(table.spark, table.lake_root, ORDERS, schema=table.schema))


def expected(rows):
    return spark_rows(rows.withColumn("snapshot_day_key", F.col("snapshot_day")))


def contents(table):
    """Every data file under the table directory, with its time."""
    found = {}
    for folder, _, names in os.walk(table.path):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith("parquet")}
    return found


def test_compaction_keeps_rows_and_runs_once(table, source):
    rows = expected(source.where("snapshot_day is not null"))
    assert len(contents(table)) == 2 * len(days_of(source))
    assert len(rewrite.compact_days(table)) == len(days_of(source))
    after = contents(table)
    assert len(after) == len(days_of(source)) and stored(table) == rows
    assert rewrite.compact_days(table) == [] and contents(table) == after


def test_large_days_become_several_files(table, source):
    # Spark would join parts as small as these.
    table.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rewrite.compact_days(table, full=4000)
    finally:
        table.spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [len(table.files(day)) for day in table.day_directories()]
    assert max(sizes) > 1 and stored(table) == expected(source.where("snapshot_day is not null"))


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", ["before the plan", "before the overwrite", "within the overwrite", "after the overwrite"])
def test_a_stop_loses_and_repeats_nothing(table, source, monkeypatch, step):
    def stopped(*args, **kwargs):
        raise Stop

    apply, write_text = rewrite._apply, table.fs.write_text

    def overwritten_then_stopped(which, folder):
        monkeypatch.setattr(table.fs, "write_text", stopped)
        apply(which, folder)

    def cut_off(which, folder):
        # What Spark leaves when it is stopped between removing old days and putting new ones in place.
        for day in which.day_directories()[:3]:
            which.spark.createDataFrame([], which.schema).write.mode("overwrite").parquet(day)
        raise Stop

    if step == "before the plan":
        monkeypatch.setattr(table.fs, "write_text", stopped)
    else:
        steps = {"before the overwrite": stopped, "within the overwrite": cut_off, "after the overwrite": overwritten_then_stopped}
        monkeypatch.setattr(rewrite, "_apply", steps[step])
    with pytest.raises(Stop):
        rewrite.compact_days(table)
    monkeypatch.setattr(rewrite, "_apply", apply)
    monkeypatch.setattr(table.fs, "write_text", write_text)
    assert rewrite.finish_rewrites(table) == (step != "before the plan")
    rewrite.compact_days(table)
    assert stored(table) == expected(source.where("snapshot_day is not null"))
    assert len(contents(table)) == len(days_of(source)) and rewrite.finish_rewrites(table) == 0


def test_erasing_rewrites_only_days_that_hold_the_ids(table, source):
    spark, day = table.spark, days_of(source)[2]
    whole_day = source.where(F.col("snapshot_day") == day).select("customer_id").distinct()
    before = contents(table)
    erased = rewrite.erase_rows(table, whole_day.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS customer_id")))
    kept = source.where("snapshot_day is not null").join(whole_day, "customer_id", "leftanti").select(*source.columns)
    assert stored(table) == expected(kept) and f"snapshot_day_key={day}" in erased
    touched = [path for path, time in before.items() if contents(table).get(path) != time]
    assert {os.path.basename(os.path.dirname(path)) for path in touched} == set(erased)
    everything = spark.read.option("recursiveFileLookup", True).schema(source.schema).parquet(table.lake_root)
    assert everything.join(whole_day, "customer_id", "leftsemi").count() == 0
    assert rewrite.erase_rows(table, whole_day) == []


def test_a_mixed_layout_becomes_readable(table, source):
    source.write.mode("append").parquet(table.path)
    assert rewrite.repair_layout(table) == 1 and not table.files()
    days = source.where("snapshot_day is not null")
    assert stored(table) == expected(source.unionByName(days))
    after = contents(table)
    assert rewrite.repair_layout(table) == 0 and contents(table) == after


def test_days_get_the_columns_they_lack(spark, tmp_path, source):
    days = days_of(source)
    old = source.drop("note", "item_count")
    u.unload_backfill(spark, Warehouse.from_frames({ORDERS: old}), ORDERS, str(tmp_path), days[:3])
    u.unload_backfill(spark, Warehouse.from_frames({ORDERS: source}), ORDERS, str(tmp_path), days[3:])
    table = rewrite.LakeTable(spark, str(tmp_path), ORDERS, source.schema)
    before = contents(table)
    lacked = rewrite.upgrade_columns(table)
    assert lacked == {f"snapshot_day_key={d}": ["item_count", "note"] if d in days[:3] else [] for d in days}
    assert all(spark.read.parquet(path).columns == source.columns for path in contents(table))
    assert len(set(before) & set(contents(table))) == len([p for p in before if any(d in p for d in days[3:])])
    assert not any(rewrite.upgrade_columns(table).values())


def test_only_changed_days_are_exported_again(spark, tmp_path, source):
    days = days_of(source)
    swapped = F.when(F.col("snapshot_day") == days[1], F.col("ship_to"))
    changed = source.withColumns({"note": F.coalesce(swapped, "note"), "ship_to": F.when(swapped.isNull(), F.col("ship_to"))})
    first = changed.where(F.col("snapshot_day") != days[0])
    u.unload_backfill(spark, Warehouse.from_frames({ORDERS: first}), ORDERS, str(tmp_path), days[1:])
    table = rewrite.LakeTable(spark, str(tmp_path), ORDERS, source.schema)
    before = contents(table)
    warehouse = Warehouse.from_frames({ORDERS: source})
    actions = {r["day"]: r["action"] for r in rewrite.sync_changed_days(table, warehouse).collect()}
    assert actions == {d: {0: "add", 1: "replace"}.get(k, "keep") for k, d in enumerate(days)}
    assert stored(table) == expected(source.where("snapshot_day is not null"))
    assert all(contents(table).get(path) == time for path, time in before.items() if days[1] not in path)
    again = rewrite.sync_changed_days(table, warehouse).collect()
    assert {r["action"] for r in again} == {"keep"} and all(r["rows_before"] == r["rows_after"] > 0 for r in again)
