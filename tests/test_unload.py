"""Unloads on small tables built here: layout, save modes, guards, backfills and read-back."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeshift.lakefs import LakeFS
from lakeshift.operators import unload as u
from lakeshift.sinks import writers
from lakeshift.sources.warehouse import Warehouse

SCHEMA = "id int, snapshot_day date, k string, ts timestamp_ntz, v string"
D14, D15, D16 = dt.date(2026, 1, 14), dt.date(2026, 1, 15), dt.date(2026, 1, 16)
ROWS = [
    (1, D14, "a", dt.datetime(2026, 1, 14, 1, 2, 3, 456789), "x"),
    (2, D15, "007", dt.datetime(2026, 1, 15, 0, 0, 0), " padded "),
    (2, D15, "007", dt.datetime(2026, 1, 15, 0, 0, 0), " padded "),
    (3, D15, "a:b", None, "line\nbreak, \"quoted\""),
    (4, D16, None, dt.datetime(2026, 1, 16, 23, 59, 59, 999999), ""),
    (5, None, "k", None, None),
]


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}")


@pytest.fixture()
def source(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def wh(df):
    return Warehouse.from_frames({"demo.t": df})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day_request(root, value, mode="append", fmt="parquet", key="snapshot_day"):
    return u.UnloadRequest("demo.t", root, True, fmt, mode, key, value)


def read_table(spark, root, df):
    return u.read_lake_table(spark, root, "demo.t", schema=df.schema)


def test_full_unload_layout_and_round_trip(spark, source, root):
    u.unload(spark, wh(source), u.UnloadRequest("demo.t", root))
    table_dir = f"{root}/demo/parquet/t"
    assert sorted(os.listdir(root)) == ["_staging", "demo"]
    back = spark.read.parquet(table_dir)
    assert back.columns == source.columns
    assert rows(back) == rows(source)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv"])
def test_day_unload_keeps_key_and_reads_back_typed(spark, source, root, fmt):
    options = writers.LOSSLESS_CSV_WRITE if fmt == "csv" else None
    u.unload(spark, wh(source), day_request(root, "2026-01-15", fmt=fmt), options=options)
    assert os.path.isdir(f"{root}/demo/{fmt}/t/snapshot_day_key=2026-01-15")
    read_options = writers.LOSSLESS_CSV_READ if fmt == "csv" else None
    back = u.read_lake_table(spark, root, "demo.t", file_format=fmt, schema=source.schema, options=read_options)
    want = source.where(F.col("snapshot_day") == D15).withColumn("snapshot_day_key", F.col("snapshot_day"))
    assert rows(back) == rows(want)


def test_append_twice_doubles_and_overwrite_replaces_one_day(spark, source, root):
    w = wh(source)
    for _ in range(2):
        u.unload(spark, w, day_request(root, "2026-01-15"))
    u.unload(spark, w, day_request(root, "2026-01-14"))
    assert read_table(spark, root, source).where(F.col("snapshot_day") == D15).count() == 6
    changed = wh(source.where(F.col("id") == 3))
    u.unload(spark, changed, day_request(root, "2026-01-15", "overwrite"))
    back = read_table(spark, root, source)
    assert back.where(F.col("snapshot_day") == D15).count() == 1
    assert back.where(F.col("snapshot_day") == D14).count() == 1


def test_ignore_skips_existing_and_error_refuses(spark, source, root):
    w = wh(source)
    u.unload(spark, w, day_request(root, "2026-01-15"))
    before = rows(read_table(spark, root, source))
    result = u.unload(spark, wh(source.limit(0)), day_request(root, "2026-01-15", "ignore"))
    assert result.status == "skipped"
    for spelling in ("error", "errorifexists", "default"):
        with pytest.raises(u.UnloadError) as err:
            u.unload(spark, w, day_request(root, "2026-01-15", spelling))
        assert err.value.stage == "write"
    assert rows(read_table(spark, root, source)) == before
    assert u.unload(spark, w, day_request(root, "2026-01-16", "ignore")).rows_written == 1


def test_empty_slice_succeeds_with_empty_directory(spark, source, root):
    result = u.unload(spark, wh(source), day_request(root, "2027-01-01"))
    assert result.status == "written" and result.rows_written == 0
    assert os.path.isdir(f"{root}/demo/parquet/t/snapshot_day_key=2027-01-01")


@pytest.mark.parametrize("value", ["", ".", "..", "a/b", "a\\b"])
def test_bad_values_rejected_before_reading(spark, root, value):
    broken = Warehouse({"demo.t": lambda: (_ for _ in ()).throw(AssertionError("source read"))})
    with pytest.raises(u.UnloadError) as err:
        u.unload(spark, broken, day_request(root, value))
    assert err.value.stage == "validate"
    assert not os.path.exists(root)


@pytest.mark.parametrize(
    "request_kwargs",
    [
        {"table": "t"},
        {"table": "a.b.c"},
        {"file_format": "xml"},
        {"write_mode": "upsert"},
        {"partition_key": "day; drop table x", "snapshot": True},
    ],
)
def test_bad_requests_fail_validation(spark, source, root, request_kwargs):
    fields = {"table": "demo.t", "lake_root": root, **request_kwargs}
    with pytest.raises(u.UnloadError) as err:
        u.unload(spark, wh(source), u.UnloadRequest(**fields))
    assert err.value.stage == "validate"


def test_read_stage_errors(spark, source, root):
    with pytest.raises(u.UnloadError) as err:
        u.unload(spark, wh(source), u.UnloadRequest("demo.missing", root))
    assert err.value.stage == "read"
    with pytest.raises(u.UnloadError) as err:
        u.unload(spark, wh(source), day_request(root, "2026-02-30"))
    assert err.value.stage == "read"
    with pytest.raises(u.UnloadError) as err:
        u.unload(spark, wh(source), day_request(root, "2026-01-15", key="load_day"))
    assert err.value.stage == "read"


def test_layouts_are_never_mixed(spark, source, root):
    w = wh(source)
    u.unload(spark, w, day_request(root, "2026-01-15"))
    with pytest.raises(u.UnloadError, match="day directories"):
        u.unload(spark, w, u.UnloadRequest("demo.t", root, write_mode="append"))
    with pytest.raises(u.UnloadError, match="key"):
        u.unload(spark, w, day_request(root, "a", key="k"))
    u.unload(spark, w, u.UnloadRequest("demo.t", root, write_mode="overwrite"))
    assert rows(spark.read.parquet(f"{root}/demo/parquet/t")) == rows(source)
    with pytest.raises(u.UnloadError, match="full copy"):
        u.unload(spark, w, day_request(root, "2026-01-15"))


def test_default_day_is_read_once_from_the_clock(spark, source, root):
    calls = []

    def clock():
        calls.append(1)
        return D16

    u.unload(spark, wh(source), u.UnloadRequest("demo.t", root, snapshot=True), today=clock)
    assert len(calls) == 1
    assert os.path.isdir(f"{root}/demo/parquet/t/snapshot_day_key=2026-01-16")


def test_string_key_labels_are_escaped_and_stay_strings(spark, source, root):
    w = wh(source)
    for value in ("007", "a:b"):
        u.unload(spark, w, day_request(root, value, key="k"))
    assert sorted(os.listdir(f"{root}/demo/parquet/t")) == ["k_key=007", "k_key=a%3Ab"]
    back = u.read_lake_table(spark, root, "demo.t", partition_key="k", schema=source.schema)
    assert sorted(r["k_key"] for r in back.collect()) == ["007", "007", "a:b"]


def test_csv_refuses_nested_columns_without_leaving_a_target(spark, root):
    nested = spark.createDataFrame([(1, ["a"]), (2, [])], "id int, tags array<string>")
    with pytest.raises(u.UnloadError, match="tags") as err:
        u.unload(spark, Warehouse.from_frames({"demo.n": nested}), u.UnloadRequest("demo.n", root, file_format="csv"))
    assert err.value.stage == "write"
    assert not os.path.exists(f"{root}/demo/csv/n")


def test_backfill_modes_apply_per_day(spark, source, root):
    w = wh(source)
    days = ["2026-01-14", "2026-01-15"]
    u.unload_backfill(spark, w, "demo.t", root, days, write_mode="append")
    loop_root = root + "-loop"
    for day in days:
        u.unload(spark, w, day_request(loop_root, day))
    assert rows(read_table(spark, root, source)) == rows(read_table(spark, loop_root, source))

    with pytest.raises(u.UnloadError):
        u.unload_backfill(spark, w, "demo.t", root, ["2026-01-15", "2026-01-16"], write_mode="error")
    assert read_table(spark, root, source).where(F.col("snapshot_day") == D16).count() == 0

    result = u.unload_backfill(spark, w, "demo.t", root, ["2026-01-15", "2026-01-16"], write_mode="ignore")
    assert result.days_skipped == ["2026-01-15"] and result.days_written == ["2026-01-16"]

    only_three = wh(source.where(F.col("id") == 3))
    result = u.unload_backfill(
        spark, only_three, "demo.t", root, ["2026-01-14", "2026-01-15", "2027-01-01"], write_mode="overwrite"
    )
    assert result.days_emptied == ["2026-01-14"]
    back = read_table(spark, root, source)
    assert back.where(F.col("snapshot_day") == D15).count() == 1
    assert back.where(F.col("snapshot_day") == D14).count() == 0
    assert back.where(F.col("snapshot_day") == D16).count() == 1
    assert not os.path.exists(f"{root}/demo/parquet/t/snapshot_day_key=2027-01-01")


def test_read_back_opens_only_requested_days(spark, source, root):
    u.unload_backfill(spark, wh(source), "demo.t", root, ["2026-01-14", "2026-01-15", "2026-01-16"])
    back = u.read_lake_table(spark, root, "demo.t", values=["2026-01-15", "2026-01-17"], schema=source.schema)
    files = back.inputFiles()
    assert files and all("snapshot_day_key=2026-01-15" in f for f in files)
    assert back.count() == 3


def test_staged_commit_finishes_an_interrupted_move(spark, source, root):
    fs = LakeFS(spark)
    staged = f"{root}/_staging/manual"
    source.write.parquet(staged)
    target = f"{root}/demo/parquet/t/snapshot_day_key=2026-01-15"
    fs.mkdirs(target)
    first = sorted(n for n in os.listdir(staged) if n.startswith("part-"))[0]
    fs.rename(f"{staged}/{first}", f"{target}/{first}")
    u.commit_staged(fs, staged, target + "/")
    u.commit_staged(fs, staged, target + "/")
    assert spark.read.parquet(target).count() == len(ROWS)


def test_counters_count_invocations_and_errors_per_table(spark, source, root):
    counters = u.Counters()
    w = wh(source)
    u.unload(spark, w, day_request(root, "2026-01-15"), counters=counters)
    with pytest.raises(u.UnloadError):
        u.unload(spark, w, day_request(root, "2026-01-15", "error"), counters=counters)
    with pytest.raises(u.UnloadError):
        u.unload(spark, w, u.UnloadRequest("t", root), counters=counters)
    got = sorted(((p[1], p[2]) for p in counters.points), key=repr)
    assert got == sorted(
        [
            ("Invocation count", "demo.t"),
            ("Invocation count", "demo.t"),
            ("Invocation errors", None),
            ("Invocation errors", "demo.t"),
        ],
        key=repr,
    )
    assert counters.frame(spark).count() == 4


def test_staging_folders_are_emptied_after_commit(spark, source, root):
    w = wh(source)
    for _ in range(2):
        u.unload(spark, w, day_request(root, "2026-01-15"))
    assert os.listdir(f"{root}/_staging") == []


def test_a_date_against_a_timestamp_key_matches_midnight_only(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 15, 0, 0)), (2, dt.datetime(2026, 1, 15, 10, 0)), (3, None)],
        "id int, ts timestamp_ntz",
    )
    assert [r["id"] for r in u.filter_partition_equals(df, "TS", "2026-01-15").collect()] == [1]


def test_upper_case_format_is_lower_cased(spark, source, root):
    u.unload(spark, wh(source), u.UnloadRequest("demo.t", root, file_format="PARQUET", write_mode="Overwrite"))
    assert os.path.isdir(f"{root}/demo/parquet/t")
    assert spark.read.parquet(f"{root}/demo/parquet/t").count() == len(ROWS)


def test_a_failed_move_keeps_the_staged_files(spark, source, root, monkeypatch):
    fs = LakeFS(spark)
    staged = f"{root}/_staging/kept"
    source.write.parquet(staged)
    target = f"{root}/demo/parquet/t/snapshot_day_key=2026-01-15"
    fs.mkdirs(target)
    real_rename = LakeFS.rename

    def failing_rename(self, src, dst):
        return False if src.endswith(".parquet") else real_rename(self, src, dst)

    monkeypatch.setattr(LakeFS, "rename", failing_rename)
    with pytest.raises(u.UnloadError, match="could not move"):
        u.commit_staged(fs, staged, target + "/")
    assert u.staged_data_files(fs, staged)
    monkeypatch.setattr(LakeFS, "rename", real_rename)
    u.commit_staged(fs, staged, target + "/")
    assert spark.read.parquet(target).count() == len(ROWS)


def test_catalog_tables_unload_like_files(spark, source, root):
    source.createOrReplaceGlobalTempView("unload_source")
    catalog = Warehouse.from_catalog(spark, ["global_temp.unload_source"])
    result = u.unload(spark, catalog, u.UnloadRequest("global_temp.unload_source", root, True, partition_value="2026-01-15"))
    assert result.rows_written == 3
    back = u.read_lake_table(spark, root, "global_temp.unload_source", values=["2026-01-15"], schema=source.schema)
    assert rows(back.drop("snapshot_day_key")) == rows(source.where(F.col("snapshot_day") == D15))


def test_a_large_csv_copy_is_cut_into_files(spark, root, monkeypatch):
    monkeypatch.setattr(writers, "CSV_FILE_ROWS", 4)
    table = Warehouse.from_frames({"shop.items": spark.range(10).coalesce(1)})
    u.unload(spark, table, u.UnloadRequest("shop.items", root, file_format="csv"))
    assert len([name for name in os.listdir(f"{root}/shop/csv/items") if name.endswith(".csv")]) == 3
    assert sorted(r[0] for r in spark.read.csv(f"{root}/shop/csv/items", schema="id bigint").collect()) == list(range(10))
