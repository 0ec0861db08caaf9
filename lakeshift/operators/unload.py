"""Unloading warehouse tables into the lake: a whole table, one day, or many days at once.

Layout: a full copy goes to ``<root>/<schema>/<format>/<table>/``; a day goes to
``<table dir>/<key>_key=<label>/``, where the label is the requested value escaped as Spark's
``partitionBy`` escapes it, so the day reads back through partition discovery. The key column
stays in the files. The save mode applies to the target directory only.

A single unload never shuffles: the day filter is pushed into the source scan and the files
follow the scan's partitions. Writes other than overwrite are staged in a folder of their own
under ``<root>/_staging/`` and committed by renaming into the target, so a reader never sees a
half-written copy and an interrupted commit can be rolled forward instead of repeated.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.functions.labels import escape_label_py
from lakeshift.functions.names import is_identifier
from lakeshift.functions.secrets import redact_passwords_py
from lakeshift.lakefs import LakeFS, is_hidden
from lakeshift.sinks.writers import (
    WriteError,
    check_writable,
    file_options,
    normalize_format,
    normalize_mode,
    write_frame,
)
from lakeshift.sources.warehouse import SourceError, Warehouse

DEFAULT_PARTITION_KEY = "snapshot_day"
STAGING_DIR = "_staging"


class UnloadError(Exception):
    """An unload failed at ``stage`` (validate, read or write); the message carries no secret."""

    def __init__(self, stage: str, message: str):
        super().__init__(redact_passwords_py(message))
        self.stage = stage


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def identity_location(uri: str) -> str:
    return uri


def rebase_location(base: str) -> Callable[[str], str]:
    """Map lake URIs (``s3://bucket/path``) to folders under ``base``, e.g. for a local copy."""
    root = base.rstrip("/")

    def locate(uri: str) -> str:
        scheme, sep, rest = uri.partition("://")
        return f"{root}/{scheme}/{rest}" if sep else f"{root}/{uri.lstrip('/')}"

    return locate


@dataclass(frozen=True)
class UnloadRequest:
    """One unload. ``None`` fields take defaults: Parquet, append, key ``snapshot_day``, today."""

    table: str
    lake_root: str
    snapshot: bool = False
    file_format: str | None = None
    write_mode: str | None = None
    partition_key: str | None = None
    partition_value: str | None = None


@dataclass(frozen=True)
class ResolvedUnload:
    """A checked request with every default filled in and its lake paths."""

    table: str
    schema_name: str
    table_name: str
    file_format: str
    write_mode: str
    snapshot: bool
    partition_key: str | None
    partition_value: str | None
    lake_root: str
    table_dir: str
    target: str

    @property
    def directory(self) -> str:
        """The target's own name within the directory above it."""
        return self.target.rstrip("/").rsplit("/", 1)[1]


@dataclass
class UnloadResult:
    status: str  # 'written' or 'skipped'
    target: str
    rows_written: int = 0
    started_at: dt.datetime | None = None  # set by runs that hold their table
    finished_at: dt.datetime | None = None


# A stream's file sink lists its files here, and readers then see no others.
STREAM_LOG = "_spark_metadata"


@dataclass
class TableState:
    """What a table directory holds: data files at its root and day directories by key."""

    exists: bool
    root_files: int = 0
    streamed: bool = False
    days: dict[str, set[str]] = field(default_factory=dict)
    directories: set[str] = field(default_factory=set)
    made: set[str] = field(default_factory=set)  # directories whose whole content was added through `add`

    @property
    def key_names(self) -> set[str]:
        return set(self.days)

    def holds(self, unload: ResolvedUnload) -> bool:
        """Whether the unload's target exists."""
        return self.exists and (not unload.snapshot or unload.directory in self.directories)

    def add(self, unload: ResolvedUnload) -> None:
        """Note a copy written to the unload's target, so that the directory need not be listed again."""
        if not unload.snapshot:
            if unload.write_mode == "overwrite":
                self.root_files = 0
                for held in (self.days, self.directories, self.made):
                    held.clear()
            self.root_files += 1
        else:
            if unload.write_mode == "overwrite" or unload.directory not in self.directories:
                self.made.add(unload.directory)
            self.directories.add(unload.directory)
            self.days.setdefault(unload.partition_key, set()).add(unload.directory.partition("=")[2])
        self.exists = True


def _check_day_value(value: str) -> None:
    if value in ("", ".", "..") or "/" in value or "\\" in value:
        raise UnloadError("validate", f"partition value {value!r} cannot name a directory")


def resolve_unload(request: UnloadRequest, today: Callable[[], dt.date] = utc_today) -> ResolvedUnload:
    """Check a request before anything is read, and fill its defaults.

    ``today`` is read at most once, so the filter and the path always name the same day.
    """
    name = request.table
    parts = name.split(".") if name is not None else []
    if len(parts) != 2 or not all(is_identifier(p) for p in parts):
        raise UnloadError("validate", f"table name {name!r} must be schema.table")
    if not request.lake_root:
        raise UnloadError("validate", "a lake root is required")
    try:
        file_format = normalize_format(request.file_format)
        write_mode = normalize_mode(request.write_mode)
    except WriteError as exc:
        raise UnloadError("validate", str(exc)) from exc
    root = request.lake_root.rstrip("/")
    table_dir = f"{root}/{parts[0]}/{file_format}/{parts[1]}/"
    key = value = None
    target = table_dir
    if request.snapshot:
        key = request.partition_key or DEFAULT_PARTITION_KEY
        if not is_identifier(key):
            raise UnloadError("validate", f"partition key {key!r} is not a column name")
        value = request.partition_value
        if value is None:
            value = today().isoformat()
        _check_day_value(value)
        target = f"{table_dir}{key}_key={escape_label_py(value)}/"
    return ResolvedUnload(
        table=name,
        schema_name=parts[0],
        table_name=parts[1],
        file_format=file_format,
        write_mode=write_mode,
        snapshot=request.snapshot,
        partition_key=key,
        partition_value=value,
        lake_root=root,
        table_dir=table_dir,
        target=target,
    )


# ---------------------------------------------------------------- slices


def key_column(df: DataFrame, key: str) -> str:
    """The source column a key names, matched in any case."""
    for name in df.columns:
        if name.lower() == key.lower():
            return name
    raise UnloadError("read", f"column {key!r} is not in the source")


def typed_value(data_type: T.DataType, value: str):
    """The request's string read as the key's type, or an error before anything is written."""
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                raise ValueError(value)
            day = dt.date.fromisoformat(value)
        except ValueError as exc:
            raise UnloadError("read", f"value {value!r} is not a YYYY-MM-DD date") from exc
        if isinstance(data_type, T.DateType):
            return F.lit(day)
        return F.lit(value).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit(value)
    return F.lit(value).try_cast(data_type)


def filter_partition_equals(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose key equals ``value`` read as the key's type: no truncation, null never matches.

    For a timestamp key a date string matches midnight only.
    """
    column = key_column(df, key)
    literal = typed_value(df.schema[column].dataType, value)
    return df.where(F.col(column) == literal)


def sort_partition_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by the day key, ascending, and by nothing else.

    Rows are range-partitioned on the key with a row hash as a tie-break, so a heavy day can
    spread over several partitions, then sorted within each partition by the key alone. The
    partitions follow each other in key order, so the whole output is in key order.
    """
    column = key_column(df, key)
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(F.col(column).asc(), spread).sortWithinPartitions(F.col(column).asc())


def source_slice(warehouse: Warehouse, unload: ResolvedUnload) -> DataFrame:
    """The rows an unload copies: the whole table, or one day filtered at the source."""
    try:
        df = warehouse.read(unload.table)
    except SourceError as exc:
        raise UnloadError("read", str(exc)) from exc
    if not unload.snapshot:
        return df
    return filter_partition_equals(df, unload.partition_key, unload.partition_value)


# ---------------------------------------------------------------- lake state and commits


def table_state(fs: LakeFS, table_dir: str) -> TableState:
    """Inspect a table directory before writing into it."""
    entries = fs.listing(table_dir)
    if not entries and not fs.exists(table_dir):
        return TableState(exists=False)
    state = TableState(exists=True)
    for entry in entries:
        if entry.name == STREAM_LOG:
            state.streamed = True
        if entry.is_dir:
            state.directories.add(entry.name)
        if is_hidden(entry.name):
            continue
        if entry.is_dir and "=" in entry.name:
            key_dir, _, label = entry.name.partition("=")
            key_name = key_dir[: -len("_key")] if key_dir.endswith("_key") else key_dir
            state.days.setdefault(key_name, set()).add(label)
        elif not entry.is_dir:
            state.root_files += 1
    return state


def layout_conflict(state: TableState, unload: ResolvedUnload) -> str | None:
    """Why writing would mix a full copy with day directories, or two keys, if it would."""
    if not state.exists:
        return None
    if state.streamed:
        return f"{unload.table_dir} is written by a stream; its log would hide the files of a batch"
    if unload.snapshot:
        if state.root_files:
            return f"{unload.table_dir} holds a full copy; a day directory beside it would be hidden on read"
        others = state.key_names - {unload.partition_key}
        if others:
            return f"{unload.table_dir} holds day directories of key(s) {', '.join(sorted(others))}"
        return None
    if state.days and unload.write_mode != "overwrite":
        return f"{unload.table_dir} holds day directories; only overwrite may replace them with a full copy"
    return None


def may_write(state: TableState, unload: ResolvedUnload) -> bool:
    """Whether the unload writes; false if its mode skips the target, an error if mode or layout forbids it."""
    if state.holds(unload):
        if unload.write_mode == "error":
            raise UnloadError("write", f"target {unload.target} already exists")
        if unload.write_mode == "ignore":
            return False
    conflict = layout_conflict(state, unload)
    if conflict:
        raise UnloadError("write", conflict)
    return True


def stage_path(unload: ResolvedUnload, location: Callable[[str], str], token: str) -> str:
    return location(f"{unload.lake_root}/{STAGING_DIR}/{token}")


def commit_staged(fs: LakeFS, staged: str, target: str) -> None:
    """Move a complete staged copy into its target; running it again finishes an interrupted move.

    A new target takes the staged folder in one rename. Into an existing target the data files
    move one by one; a file that cannot be moved stops the commit with an error, leaving the
    rest staged for the next attempt. Copies that one job made for several requests, in folders named
    ``<column>=<request>``, share file names, so the request goes before those.
    """
    target_dir = target.rstrip("/")
    request = staged.rsplit("/", 1)[1].partition("=")[2]
    if not fs.exists(target_dir):
        fs.mkdirs(target_dir.rsplit("/", 1)[0])
        if fs.rename(staged, target_dir):
            return
        fs.mkdirs(target_dir)
    for entry in fs.listing(staged):
        if entry.is_dir or is_hidden(entry.name):
            continue
        destination = f"{target_dir}/{request}-{entry.name}" if request else f"{target_dir}/{entry.name}"
        if not fs.rename(f"{staged}/{entry.name}", destination):
            raise UnloadError("write", f"could not move staged file {entry.name} into {target}")


def commit_own(fs: LakeFS, staged: str, target: str) -> None:
    """Commit a copy that the caller staged in this run, and remove its folder once it is empty."""
    commit_staged(fs, staged, target)
    if fs.exists(staged) and not staged_data_files(fs, staged):
        # Emptied by the commit: only markers are left.
        fs.delete_own(staged)


def staged_data_files(fs: LakeFS, staged: str) -> list[str]:
    return [e.name for e in fs.listing(staged) if not e.is_dir and not is_hidden(e.name)]


def staged_complete(fs: LakeFS, staged: str) -> bool:
    """Whether the job that made a copy finished; one job's copies for several requests share its marker."""
    folder, _, name = staged.rpartition("/")
    return fs.exists(f"{folder if '=' in name else staged}/_SUCCESS")


def write_unload(
    df: DataFrame,
    unload: ResolvedUnload,
    fs: LakeFS,
    location: Callable[[str], str],
    options: Mapping[str, str] | None = None,
    token: str | None = None,
    on_staged: Callable[[str, int], None] | None = None,
    staged_commit: bool = True,
) -> int:
    """Write a slice to its target under the request's mode; return the rows written.

    With ``staged_commit=False`` the write goes straight to the target through Spark's commit
    protocol (for object stores where a rename copies data and a committer is configured).
    """
    target = location(unload.target)
    check_writable(df, unload.file_format)
    if unload.write_mode == "overwrite":
        return write_frame(df, target, unload.file_format, "overwrite", options)
    if not staged_commit:
        return write_frame(df, target, unload.file_format, "append", options)
    # A caller's token names the same folder on a retry, which so replaces what a stop left there.
    staged = stage_path(unload, location, token or uuid.uuid4().hex)
    rows = write_frame(df, staged, unload.file_format, "overwrite" if token else "errorifexists", options)
    if on_staged is not None:
        on_staged(staged, rows)
    commit_own(fs, staged, target)
    return rows


class Counters:
    """Counter points of export runs, in the layout of the monitoring service's points.

    One ``Invocation count`` per checked request and table, one ``Invocation errors`` per
    rejected request (no table) and per failed read or write (with the table). Points are a
    few per request and stay on the driver until :meth:`frame` turns them into a DataFrame.
    """

    NAMESPACE = "Glue-ETL"
    SCHEMA = (
        "namespace string, metric_name string, table_name string, metric_ts timestamp, "
        "metric_value double, unit string"
    )

    def __init__(self):
        self.points: list[tuple] = []

    def add(self, metric_name: str, table: str | None) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.points.append((self.NAMESPACE, metric_name, table, now, 1.0, "Count"))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.points, self.SCHEMA)


def unload(
    spark: SparkSession,
    warehouse: Warehouse,
    request: UnloadRequest,
    *,
    today: Callable[[], dt.date] = utc_today,
    location: Callable[[str], str] = identity_location,
    options: Mapping[str, str] | None = None,
    counters: Counters | None = None,
    staged_commit: bool | None = None,
) -> UnloadResult:
    """Copy a table, or one day of it, into the lake under the request's format and save mode.

    Raises :class:`UnloadError` with the failing stage. ``error`` fails on an existing target,
    ``ignore`` skips it, a write that would mix layouts is refused. The request is checked
    before the source is touched. Unless ``staged_commit`` says otherwise, copies are staged and
    renamed on file systems, and go through Spark's configured committer on object stores.
    """
    try:
        resolved = resolve_unload(request, today)
    except UnloadError:
        if counters is not None:
            counters.add("Invocation errors", None)
        raise
    if counters is not None:
        counters.add("Invocation count", resolved.table)
    try:
        df = source_slice(warehouse, resolved)
        return execute_unload(spark, resolved, df, location=location, options=options, staged_commit=staged_commit)
    except UnloadError:
        if counters is not None:
            counters.add("Invocation errors", resolved.table)
        raise


def execute_unload(
    spark: SparkSession,
    resolved: ResolvedUnload,
    df: DataFrame,
    *,
    location: Callable[[str], str] = identity_location,
    options: Mapping[str, str] | None = None,
    token: str | None = None,
    on_staged: Callable[[str, int], None] | None = None,
    staged_commit: bool | None = None,
    state: TableState | None = None,
) -> UnloadResult:
    """Write ``df`` as the unload's copy. ``state`` spares the listing of a table directory that is known."""
    fs = LakeFS(spark)
    if staged_commit is None:
        staged_commit = fs.renames_in_place(location(resolved.target))
    if not may_write(state or table_state(fs, location(resolved.table_dir)), resolved):
        return UnloadResult("skipped", resolved.target, 0)
    try:
        rows = write_unload(
            df, resolved, fs, location, options, token=token, on_staged=on_staged, staged_commit=staged_commit
        )
    except UnloadError:
        raise
    except WriteError as exc:
        raise UnloadError("write", str(exc)) from exc
    except Exception as exc:
        raise UnloadError("write", f"writing {resolved.target} failed: {exc}") from exc
    return UnloadResult("written", resolved.target, rows)


# ---------------------------------------------------------------- backfill


@dataclass
class BackfillResult:
    table_dir: str
    rows_written: int
    days_written: list[str]
    days_skipped: list[str]
    days_emptied: list[str]


def unload_backfill(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    lake_root: str,
    values: list[str],
    *,
    partition_key: str = DEFAULT_PARTITION_KEY,
    file_format: str | None = None,
    write_mode: str | None = None,
    location: Callable[[str], str] = identity_location,
    options: Mapping[str, str] | None = None,
) -> BackfillResult:
    """Unload many days of a table in one scan and one write, in the one-day layout.

    The mode applies to each requested day: append adds, overwrite replaces that day only,
    ignore skips days that exist, error fails before writing if any requested day exists.
    A requested day without rows gets no directory. Labels are the requested strings.
    """
    labels = list(dict.fromkeys(values))
    if not labels:
        raise UnloadError("validate", "no days requested")
    base = resolve_unload(
        UnloadRequest(table, lake_root, True, file_format, write_mode, partition_key, labels[0])
    )
    for label in labels:
        _check_day_value(label)
    fs = LakeFS(spark)
    table_dir = location(base.table_dir)
    state = table_state(fs, table_dir)
    conflict = layout_conflict(state, base)
    if conflict:
        raise UnloadError("write", conflict)
    existing = {lab for lab in labels if escape_label_py(lab) in state.days.get(base.partition_key, set())}
    if base.write_mode == "error" and existing:
        raise UnloadError("write", f"day(s) {', '.join(sorted(existing))} already exist under {base.table_dir}")
    todo = [lab for lab in labels if not (base.write_mode == "ignore" and lab in existing)]
    skipped = [lab for lab in labels if lab not in todo]
    try:
        source = warehouse.read(table)
    except SourceError as exc:
        raise UnloadError("read", str(exc)) from exc
    column = key_column(source, base.partition_key)
    key_type = source.schema[column].dataType
    if not todo:
        return BackfillResult(base.table_dir, 0, [], skipped, [])
    literals = [typed_value(key_type, lab) for lab in todo]
    label_col = f"{base.partition_key}_key"
    requested = (
        spark.createDataFrame([(lab,) for lab in todo], f"{label_col} string")
        .withColumn("__key", F.col(label_col).cast(key_type) if not isinstance(key_type, T.StringType) else F.col(label_col))
    )
    if isinstance(key_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        requested = requested.withColumn("__key", F.to_date(F.col(label_col), "yyyy-MM-dd").cast(key_type))
    # One row per requested day: its size is known before the job starts.
    slice_df = (
        source.where(F.col(column).isin(*literals))
        .join(broadcast_if_small(requested, rows=len(todo)), F.col(column) == F.col("__key"), "inner")
        .drop("__key")
        .hint("rebalance", label_col)
    )
    check_writable(slice_df, base.file_format)
    observation = Observation()
    observed = slice_df.observe(
        observation, F.count(F.lit(1)).alias("rows"), F.collect_set(label_col).alias("labels")
    )
    writer = observed.write.format(base.file_format).partitionBy(label_col)
    if base.write_mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    for key, value in file_options(base.file_format, options).items():
        writer = writer.option(key, value)
    try:
        writer.save(table_dir)
    except Exception as exc:
        raise UnloadError("write", f"writing days under {base.table_dir} failed: {exc}") from exc
    metrics = observation.get
    written = sorted(metrics["labels"])
    emptied = []
    if base.write_mode == "overwrite":
        empty = spark.createDataFrame([], source.schema)
        for lab in sorted(existing - set(written)):
            day_dir = f"{table_dir.rstrip('/')}/{label_col}={escape_label_py(lab)}"
            empty.write.format(base.file_format).mode("overwrite").save(day_dir)
            emptied.append(lab)
    return BackfillResult(base.table_dir, int(metrics["rows"]), written, skipped, emptied)


# ---------------------------------------------------------------- read back


def read_lake_table(
    spark: SparkSession,
    lake_root: str,
    table: str,
    *,
    file_format: str = "parquet",
    partition_key: str = DEFAULT_PARTITION_KEY,
    values: list[str] | None = None,
    schema: T.StructType | None = None,
    location: Callable[[str], str] = identity_location,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a lake table back with its ``<key>_key`` column, opening only the requested days.

    With ``schema`` (the source's), the label column takes the key's type and labels such as
    ``007`` stay as written where the key is text.
    """
    schema_name, _, table_name = table.partition(".")
    table_dir = location(f"{lake_root.rstrip('/')}/{schema_name}/{file_format}/{table_name}")
    label_col = f"{partition_key}_key"
    full_schema = None
    if schema is not None:
        key_type = schema[key_column_from_schema(schema, partition_key)].dataType
        full_schema = T.StructType(list(schema.fields) + [T.StructField(label_col, key_type, True)])
    reader = spark.read.format(file_format)
    if full_schema is not None:
        reader = reader.schema(full_schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if values is None:
        return reader.load(table_dir)
    fs = LakeFS(spark)
    dirs = [f"{table_dir}/{label_col}={escape_label_py(v)}" for v in dict.fromkeys(values)]
    present = [d for d in dirs if fs.exists(d)]
    if not present:
        if full_schema is None:
            raise UnloadError("read", f"no requested day exists under {table_dir}")
        return spark.createDataFrame([], full_schema)
    return reader.option("basePath", table_dir).load(present)


def key_column_from_schema(schema: T.StructType, key: str) -> str:
    for name in schema.names:
        if name.lower() == key.lower():
            return name
    raise UnloadError("read", f"column {key!r} is not in the schema")




# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_ORDER_COLUMNS = (
    "order_id, snapshot_day, customer_id, order_status, total_amount, currency, item_count, ordered_at, "
    "updated_at, loaded_at, ship_to, note"
)

SCAN_FULL_TABLE_SQL = f"SELECT {_ORDER_COLUMNS} FROM order_snapshots"

FILTER_PARTITION_EQUALS_SQL = "SELECT * FROM payment_rows WHERE booked_on = DATE '2026-03-31'"

SORT_PARTITION_KEY_SQL = (
    f"SELECT {_ORDER_COLUMNS} FROM order_snapshots WHERE snapshot_day BETWEEN DATE '2026-03-29' AND DATE '2026-03-31'"
)

UNLOAD_FULL_SQL = SCAN_FULL_TABLE_SQL

UNLOAD_PARTITION_SQL = (
    f"SELECT {_ORDER_COLUMNS}, snapshot_day AS snapshot_day_key FROM order_snapshots "
    "WHERE snapshot_day = DATE '2026-03-31'"
)
