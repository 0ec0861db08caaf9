"""Every format, save mode and unload kind, into an absent and an existing target."""

import collections
import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import unload as u
from lakeshift.sinks import writers
from lakeshift.sources.warehouse import Warehouse

SCHEMA = "id int, snapshot_day date, v string, ts timestamp"
DAY = dt.date(2026, 1, 15)
TS = dt.datetime(2026, 1, 15, 8, 30, 0, 123456, tzinfo=dt.timezone.utc)
ORIGINAL = [(1, DAY, "a", TS), (2, DAY, " b ", None), (2, DAY, " b ", None), (3, dt.date(2026, 1, 16), None, TS)]
CHANGED = [(10, DAY, "c,\"d\"", TS), (11, dt.date(2026, 1, 16), "e\nf", None)]

CASES = list(itertools.product(["parquet", "orc", "csv"], ["append", "overwrite", "ignore", "error"], [False, True], [False, True]))
# Direct writes (no staging folder) on Parquet for the modes that stage otherwise.
DIRECT = [("parquet", mode, is_day, present) for mode in ("append", "ignore", "error") for is_day in (False, True)
          for present in (False, True)]
ALL = [case + (True,) for case in CASES] + [case + (False,) for case in DIRECT]


def counted(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("fmt,mode,is_day,present,staged", ALL)
def test_save_mode_matrix(spark, tmp_path, fmt, mode, is_day, present, staged):
    root = str(tmp_path / "lake")
    original = spark.createDataFrame(ORIGINAL, SCHEMA)
    changed = spark.createDataFrame(CHANGED, SCHEMA)
    options = writers.LOSSLESS_CSV_WRITE if fmt == "csv" else None
    read_options = writers.LOSSLESS_CSV_READ if fmt == "csv" else None

    def request(write_mode):
        if is_day:
            return u.UnloadRequest("demo.t", root, True, fmt, write_mode, "snapshot_day", "2026-01-15")
        return u.UnloadRequest("demo.t", root, False, fmt, write_mode)

    def slice_of(df):
        return df.where(F.col("snapshot_day") == DAY) if is_day else df

    if present:
        u.unload(spark, Warehouse.from_frames({"demo.t": original}), request("append"), options=options,
                 staged_commit=staged)
    second = Warehouse.from_frames({"demo.t": changed})
    if present and mode == "error":
        with pytest.raises(u.UnloadError):
            u.unload(spark, second, request(mode), options=options, staged_commit=staged)
    else:
        u.unload(spark, second, request(mode), options=options, staged_commit=staged)

    if not present or mode == "overwrite":
        expected = slice_of(changed).collect()
    elif mode == "append":
        expected = slice_of(original).collect() + slice_of(changed).collect()
    else:
        expected = slice_of(original).collect()
    target = f"{root}/demo/{fmt}/t" + ("/snapshot_day_key=2026-01-15" if is_day else "")
    back = writers.read_files(spark, target, fmt, original.schema, read_options)
    assert counted(back.collect()) == counted(expected)
