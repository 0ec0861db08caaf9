"""Lake tables under their names in the catalog."""

import datetime as dt

import pytest

from lakeshift.operators.publish import paid_orders_by_day, publish_table
from lakeshift.operators.unload import unload_backfill
from lakeshift.sources.warehouse import Warehouse

DAYS = [dt.date(2026, 1, n) for n in (1, 2, 3)]
ORDERS, PAYMENTS = "publish_test.orders", "publish_test.payments"


def test_new_days_appear_and_one_day_reads_one_directory(spark, tmp_path):
    schema = "order_id long, snapshot_day date"
    orders = spark.createDataFrame([(1, DAYS[0]), (1, DAYS[0]), (2, DAYS[0]), (1, DAYS[1]), (None, DAYS[1])], schema)
    payments = spark.createDataFrame([(1, DAYS[0]), (1, DAYS[0]), (3, DAYS[0]), (None, DAYS[1]), (2, DAYS[1]), (2, DAYS[2])], schema)
    warehouse = Warehouse.from_frames({ORDERS: orders, PAYMENTS: payments})
    lake = str(tmp_path / "it's a lake")
    expected = [(DAYS[0], 3, 3, 1), (DAYS[1], 2, 2, 0), (DAYS[2], 0, 1, 0)]
    for known, days in [(1, DAYS[:1]), (3, DAYS[1:])]:
        for name in (ORDERS, PAYMENTS):
            unload_backfill(spark, warehouse, name, lake, [d.isoformat() for d in days])
            for _ in range(2):
                publish_table(spark, lake, name, orders.schema)
        assert sorted(map(tuple, paid_orders_by_day(spark, ORDERS, PAYMENTS).collect())) == expected[:known]
    one_day = spark.sql(f"SELECT * FROM {ORDERS} WHERE snapshot_day_key = DATE '2026-01-02'")
    assert one_day.count() == 2
    assert "PartitionFilters: [isnotnull(snapshot_day_key" in one_day._jdf.queryExecution().toString()

    # Another lake under the same name, with a further column.
    wider = orders.selectExpr("*", "'x' AS note")
    unload_backfill(spark, Warehouse.from_frames({ORDERS: wider}), ORDERS, str(tmp_path / "other"), ["2026-01-01"])
    publish_table(spark, str(tmp_path / "other"), ORDERS, wider.schema)
    assert spark.table(ORDERS).columns == ["order_id", "snapshot_day", "note", "snapshot_day_key"]
    assert spark.table(ORDERS).count() == 3
    for name in (ORDERS, PAYMENTS):
        spark.sql(f"DROP TABLE {name}")


def test_a_table_with_its_own_data_is_left_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS publish_test")
    orders = spark.createDataFrame([(1, DAYS[0])], "order_id long, snapshot_day date")
    orders.write.mode("overwrite").saveAsTable("publish_test.own")
    with pytest.raises(ValueError):
        publish_table(spark, str(tmp_path), "publish_test.own", orders.schema)
    assert spark.table("publish_test.own").count() == 1
    spark.sql("DROP TABLE publish_test.own")
