"""Small helpers: lake locations, scratch folders and size-checked broadcasts."""

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.operators.unload import identity_location, rebase_location
from lakeshift.session import checkpoint_root, scratch_dir


def test_rebased_locations_keep_the_uri_path():
    locate = rebase_location("/base/")
    assert locate("s3://bucket/exports/demo/parquet/t/") == "/base/s3/bucket/exports/demo/parquet/t/"
    assert locate("/already/local") == "/base/already/local"
    assert identity_location("s3://b/x") == "s3://b/x"


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_broadcast_only_below_the_limit(spark):
    def plan(df):
        return spark.range(100).join(df, "id")._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(broadcast_if_small(spark.range(10), limit=100))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(spark.range(1000), limit=100))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(spark.range(10), rows=5, limit=4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
