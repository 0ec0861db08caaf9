"""JDBC scans against an in-memory Derby database built by the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from lakeshift import jobs
from lakeshift.sources import jdbc
from tests.helpers import data_dir, spark_rows


@pytest.fixture(scope="module")
def derby(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]}"
    orders = jobs.warehouse(spark, data_dir("odd")).read(jobs.ORDERS)
    orders.write.format("jdbc").option("url", url + ";create=true").option("dbtable", "orders").save()
    cols = ", ".join(
        f'CAST("{c}" AS VARCHAR(64)) AS "{c}"' if c in ("order_status", "currency") else f'"{c}"'
        for c in orders.columns
    )
    connection = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    statement.execute(f"CREATE VIEW orders_v AS SELECT {cols} FROM orders")
    statement.close()
    connection.close()
    return url, orders


def test_pushdown_runs_the_filter_in_the_database(spark, derby):
    url, orders = derby
    df = jdbc.read_jdbc_pushdown(spark, url, "orders_v", "order_status", "shipped")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(order_status), *EqualTo(order_status,shipped)]" in text
    assert spark_rows(df) == spark_rows(orders.where(F.col("order_status") == "shipped"))


def test_quotes_in_the_value_stay_a_literal(spark, derby):
    url, _ = derby
    # Made up for the test: a value written to break out of a quoted literal.
    df = jdbc.read_jdbc_pushdown(spark, url, "orders_v", "order_status", "x' OR '1'='1")
    assert df.count() == 0


def test_parallel_read_splits_into_ranges_and_loses_nothing(spark, derby):
    url, orders = derby
    df = jdbc.read_jdbc_parallel(spark, url, "orders_v", "order_id", 8)
    assert df.rdd.getNumPartitions() == 8
    assert spark_rows(df) == spark_rows(orders)


def test_errors_never_carry_the_password(spark):
    # Made up for the test: a URL with a placeholder password that cannot connect.
    url = "jdbc:derby:memory:nothere;user=u;password=hunter2"
    with pytest.raises(Exception) as err:
        jdbc.read_jdbc_table(spark, url, "missing").count()
    assert "hunter2" not in str(err.value)


def test_a_callers_query_runs_in_the_database(spark, derby):
    url, orders = derby
    sql = 'SELECT "currency", COUNT(*) AS "n" FROM orders_v GROUP BY "currency"'
    got = {r["currency"]: r["n"] for r in jdbc.read_jdbc_query(spark, url, sql).collect()}
    want = {r["currency"]: r["count"] for r in orders.groupBy("currency").count().collect()}
    assert got == want


def test_day_unload_from_a_jdbc_warehouse_filters_in_the_database(spark, derby, tmp_path):
    from lakeshift.operators import unload as u
    from lakeshift.sources.warehouse import Warehouse

    url, orders = derby
    warehouse = Warehouse.from_jdbc(spark, url, {"demo_master.orders": "orders_v"})
    day = u.filter_partition_equals(warehouse.read("demo_master.orders"), "snapshot_day", "2026-03-31")
    assert "EqualTo(snapshot_day,2026-03-31)" in day._jdf.queryExecution().executedPlan().toString()
    root = str(tmp_path)
    u.unload(spark, warehouse, u.UnloadRequest("demo_master.orders", root, True, partition_value="2026-03-31"))
    back = u.read_lake_table(spark, root, "demo_master.orders", values=["2026-03-31"], schema=orders.schema)
    want = orders.where(F.col("snapshot_day") == F.lit("2026-03-31").cast("date")).withColumn(
        "snapshot_day_key", F.col("snapshot_day")
    )
    assert spark_rows(back) == spark_rows(want)
