"""Rewriting day directories in place, so that a stop at any moment loses and repeats no row.

Spark's overwrite deletes a day's files before the new ones are in their place. So the new rows of all days are first
written whole beside the table, under ``<root>/_rewrites``, together with a plan. Only then are the days
overwritten from that copy. A run that finds a plan without its end mark repeats the overwrite, which changes
nothing that was already done. Every function here finishes such work before its own; call :func:`finish_rewrites`
before other writes to a table whose rewrite was stopped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.functions.labels import escape_label_py
from lakeshift.lakefs import LakeFS, is_hidden
from lakeshift.operators.unload import DEFAULT_PARTITION_KEY, identity_location, key_column, unload_backfill
from lakeshift.sources.warehouse import Warehouse

REWRITE_DIR = "_rewrites"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
PART = "_file_part"
SMALL_FILE, FULL_FILE = 16 << 20, 128 << 20


@dataclass
class LakeTable:
    """A table's day directories in one format; ``schema`` is that of the source."""

    spark: SparkSession
    lake_root: str
    table: str
    schema: T.StructType
    file_format: str = "parquet"
    key: str = DEFAULT_PARTITION_KEY
    location: Callable[[str], str] = identity_location
    fs: LakeFS = field(init=False)

    def __post_init__(self):
        schema_name, _, table_name = self.table.partition(".")
        root = self.location(self.lake_root.rstrip("/"))
        self.fs, self.label = LakeFS(self.spark), f"{self.key}_key"
        self.path = f"{root}/{schema_name}/{self.file_format}/{table_name}"
        self.rewrites = f"{root}/{REWRITE_DIR}/{schema_name}.{self.file_format}.{table_name}"

    def directory(self, label: str | None) -> str:
        return f"{self.path}/{self.label}={NO_DAY if label is None else escape_label_py(label)}"

    def files(self, path: str | None = None) -> dict[str, int]:
        """The data files directly in a directory (the table's own, if none is given), with their sizes."""
        entries = self.fs.listing(path or self.path)
        return {e.name: e.size for e in entries if not e.is_dir and not is_hidden(e.name)}

    def day_directories(self) -> list[str]:
        return sorted(f"{self.path}/{e.name}" for e in self.fs.listing(self.path) if e.is_dir and e.name.startswith(f"{self.label}="))

    def read(self, directories: list[str]) -> DataFrame:
        """The rows of some day directories, with the source's columns and each directory's label as text."""
        schema = T.StructType([*self.schema.fields, T.StructField(self.label, T.StringType())])
        if not directories:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.file_format).schema(schema).option("basePath", self.path).load(directories)


def _apply(table: LakeTable, folder: str) -> None:
    """Overwrite the planned days from the copy in ``folder``, then mark the plan as done."""
    text = table.spark.read.option("wholetext", True).text(f"{folder}/plan.json").first()[0]
    plan = json.loads(text)
    stored = T.StructType.fromJson(plan["schema"])
    rows = table.spark.read.format(table.file_format).schema(stored).load(f"{folder}/rows")
    writer = rows.repartition(table.label, PART).drop(PART).write.format(table.file_format).partitionBy(table.label)
    writer.mode("overwrite").option("partitionOverwriteMode", "static" if plan["whole_table"] else "dynamic").save(table.path)
    empty = table.spark.createDataFrame([], table.schema)
    for directory in plan["emptied"]:
        empty.write.format(table.file_format).mode("overwrite").save(f"{table.path}/{directory}")
    table.fs.write_text(f"{folder}/done", "")


def finish_rewrites(table: LakeTable) -> int:
    """Complete rewrites that a stop cut off after their plan was written; returns how many there were."""
    unfinished = []
    for entry in table.fs.listing(table.rewrites):
        names = {e.name for e in table.fs.listing(f"{table.rewrites}/{entry.name}")}
        if "plan.json" in names and "done" not in names:
            unfinished.append(f"{table.rewrites}/{entry.name}")
    for folder in unfinished:
        _apply(table, folder)
    return len(unfinished)


def replace_days(table: LakeTable, rows: DataFrame, directories: list[str], files: Column | None = None, whole_table: bool = False) -> None:
    """Make ``rows`` (as :meth:`LakeTable.read` gives them) the content of the given day directories.

    Each day is overwritten once, as one file or as many as the column ``files`` says. A day that has no rows now
    keeps a file without any. With ``whole_table``, everything else in the table directory goes.
    """
    folder = f"{table.rewrites}/{uuid.uuid4().hex}"
    spread = F.pmod(F.xxhash64(*table.schema.names), F.lit(1) if files is None else files).cast("int")
    rows = rows.withColumn(PART, spread)
    rows.repartition(table.label, PART).write.format(table.file_format).partitionBy(table.label).save(f"{folder}/rows")
    filled = {e.name for e in table.fs.listing(f"{folder}/rows")}
    emptied = [name for name in (d.rsplit("/", 1)[1] for d in directories) if name not in filled]
    stored = T.StructType([*table.schema.fields, T.StructField(PART, T.IntegerType()), T.StructField(table.label, T.StringType())])
    plan = {"schema": stored.jsonValue(), "emptied": emptied, "whole_table": whole_table}
    # The plan takes effect with its name, so it is never read half-written.
    table.fs.write_text(f"{folder}/plan.tmp", json.dumps(plan))
    table.fs.rename(f"{folder}/plan.tmp", f"{folder}/plan.json")
    _apply(table, folder)
    table.fs.delete_own(folder)


def compact_days(table: LakeTable, small: int = SMALL_FILE, full: int = FULL_FILE) -> list[str]:
    """Rewrite each day directory that has two or more files under ``small`` bytes into files of about ``full`` bytes.

    Rows stay as they are; other days are not touched. Returns the directories' names.
    """
    finish_rewrites(table)
    with ThreadPoolExecutor(max_workers=8) as pool:
        days = table.day_directories()
        sizes = dict(zip(days, pool.map(lambda day: list(table.files(day).values()), days)))
    chosen = {day: -(-sum(found) // full) for day, found in sizes.items() if sum(size < small for size in found) > 1}
    if not chosen:
        return []
    # Days of more than one file are few: they hold more than ``full`` bytes.
    files = F.lit(1)
    for day, count in chosen.items():
        if count > 1:
            label = F.coalesce(F.col(table.label), F.lit(NO_DAY))
            files = F.when(label == table.read([day]).select(F.first(label)).first()[0], count).otherwise(files)
    replace_days(table, table.read(list(chosen)), list(chosen), files)
    return [day.rsplit("/", 1)[1] for day in chosen]


def erase_rows(table: LakeTable, ids: DataFrame) -> list[str]:
    """Erase all rows whose value of the one column of ``ids`` is listed there, and rewrite only days that hold any.

    ``ids`` may be large and holds no more than the values to erase. No old or temporary file keeps an erased row.
    Returns the names of the rewritten directories. Call it for each format that the table is stored in.
    """
    finish_rewrites(table)
    column = ids.columns[0]
    listed = broadcast_if_small(ids.where(F.col(column).isNotNull()).distinct())
    holding = table.read(table.day_directories()).join(listed, column, "leftsemi").select(table.label).distinct()
    days = sorted(table.directory(r[0]) for r in holding.toLocalIterator())
    if days:
        replace_days(table, table.read(days).join(listed, column, "leftanti").select(*table.schema.names, table.label), days)
    return [day.rsplit("/", 1)[1] for day in days]


def repair_layout(table: LakeTable) -> int:
    """Move a full copy that lies beside day directories into the directories of its rows' days.

    Rows without a day stay readable, under a null label. Returns the files moved: 0 if the layout is not mixed.
    """
    finish_rewrites(table)
    files, days = sorted(table.files()), table.day_directories()
    if not files or not days:
        return 0
    full = table.spark.read.format(table.file_format).schema(table.schema).load([f"{table.path}/{name}" for name in files])
    full = full.withColumn(table.label, F.col(key_column(full, table.key)).cast("string"))
    replace_days(table, full.unionByName(table.read(days)), days, whole_table=True)
    return len(files)


def upgrade_columns(table: LakeTable) -> dict[str, list[str]]:
    """Give every day's files all columns of the source, in its order; those they lacked are null.

    Returns the columns that each day directory lacked, an empty list where none did and nothing was rewritten.
    """
    finish_rewrites(table)

    def lacking(day: str) -> list[str]:
        stored = [set(table.spark.read.format(table.file_format).load(f"{day}/{name}").columns) for name in table.files(day)]
        return [c for c in table.schema.names if any(c not in columns for columns in stored)]

    with ThreadPoolExecutor(max_workers=8) as pool:
        days = table.day_directories()
        missing = dict(zip(days, pool.map(lacking, days)))
    chosen = [day for day, columns in missing.items() if columns]
    if chosen:
        replace_days(table, table.read(chosen), chosen)
    return {day.rsplit("/", 1)[1]: columns for day, columns in missing.items()}


def fingerprints(rows: DataFrame, columns: list[str], day: Column) -> DataFrame:
    """For each ``day``: ``rows`` and two sums over hashes of its rows, equal for equal multisets of rows.

    Nulls are hashed by their place, as Spark's hash passes over them.
    """
    nulls = [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.groupBy(day.alias("day")).agg(F.count("*").alias("rows"), F.array(*sums).alias("print"))


def sync_changed_days(table: LakeTable, warehouse: Warehouse) -> DataFrame:
    """Export again the days whose rows in the source differ from their directory, and days that have none.

    One row for each day of the source: ``day``, ``action`` ('add', 'replace' or 'keep'), ``rows_before`` and
    ``rows_after`` in the lake. Fingerprints are compared, not rows, so each side is read once and only small
    sums are shuffled. The files of kept days are not touched. After a stop, run it again.
    """
    finish_rewrites(table)
    source = warehouse.read(table.table)
    day = F.col(key_column(source, table.key)).cast("string")
    wanted = fingerprints(source.where(day.isNotNull()), table.schema.names, day)

    def stored(directories: list[str]) -> DataFrame:
        return fingerprints(table.read(directories), table.schema.names, F.col(table.label))

    before = stored(table.day_directories()).withColumnsRenamed({"rows": "rows_before", "print": "found"})
    same = F.col("print") == F.col("found")
    action = F.when(F.col("found").isNull(), "add").when(same, "keep").otherwise("replace")
    # One row for each calendar day.
    plan = wanted.join(before, "day", "left").select("day", action.alias("action"), F.coalesce("rows_before", F.lit(0)).alias("n")).collect()
    changed = [r["day"] for r in plan if r["action"] != "keep"]
    after = {r["day"]: r["n"] for r in plan}
    if changed:
        unload_backfill(
            table.spark, warehouse, table.table, table.lake_root, sorted(changed), partition_key=table.key,
            file_format=table.file_format, write_mode="overwrite", location=table.location,
        )
        after |= {r["day"]: r["rows"] for r in stored([table.directory(d) for d in changed]).collect()}
    rows = [(r["day"], r["action"], r["n"], after[r["day"]]) for r in plan]
    return table.spark.createDataFrame(rows, "day string, action string, rows_before bigint, rows_after bigint")
