"""Lake file formats, save modes and the CSV presets.

Formats and codecs are Spark's own: Parquet (snappy), ORC (zstd) and CSV (plain text, no
header). CSV with default options does not read back exactly; :data:`LOSSLESS_CSV_WRITE` and
:data:`LOSSLESS_CSV_READ` make a copy that does, except that a text exactly ``\\N`` reads back
as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "orc", "parquet")

# Save modes accepted in requests, and the one each spelling means.
MODES = {
    "append": "append",
    "overwrite": "overwrite",
    "ignore": "ignore",
    "error": "error",
    "errorifexists": "error",
    "default": "error",
}

_FRACTION = "yyyy-MM-dd HH:mm:ss.SSSSSS"

LOSSLESS_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _FRACTION,
    "timestampFormat": _FRACTION + "XXX",
}

LOSSLESS_CSV_READ = {
    **LOSSLESS_CSV_WRITE,
    "multiLine": "true",
    "mode": "FAILFAST",
}


# A CSV file with line breaks in its texts is read whole by one task, so no file may grow with the table.
CSV_FILE_ROWS = 100_000


class WriteError(Exception):
    """A write was refused or failed; nothing was committed at the target by this call."""


def normalize_format(file_format: str | None) -> str:
    fmt = "parquet" if file_format is None else file_format.lower()
    if fmt not in FORMATS:
        raise WriteError(f"unknown file format {file_format!r}; use one of {', '.join(FORMATS)}")
    return fmt


def normalize_mode(write_mode: str | None) -> str:
    mode = "append" if write_mode is None else write_mode.lower()
    if mode not in MODES:
        raise WriteError(f"unknown save mode {write_mode!r}")
    return MODES[mode]


def _is_nested(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ArrayType, T.MapType, T.StructType))


def csv_blockers(schema: T.StructType) -> list[str]:
    """Columns CSV cannot carry: lists, maps and structs."""
    return [field.name for field in schema.fields if _is_nested(field.dataType)]


def check_writable(df: DataFrame, file_format: str) -> None:
    """Fail before writing when the format cannot hold a column, so no target is created."""
    if file_format == "csv":
        blockers = csv_blockers(df.schema)
        if blockers:
            raise WriteError(f"CSV cannot hold the nested column(s) {', '.join(blockers)}")


def file_options(file_format: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """The writer's options for a format; those of the caller come first."""
    limits = {"maxRecordsPerFile": str(CSV_FILE_ROWS)} if file_format == "csv" else {}
    return {**limits, **(options or {})}


def write_frame(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str,
    options: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` and return the number of rows written, counted during the write itself."""
    check_writable(df, file_format)
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(file_format).mode(mode)
    for key, value in file_options(file_format, options).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(observation.get["rows"])


def sink_csv(df: DataFrame, path: str, mode: str = "append", options: Mapping[str, str] | None = None) -> int:
    """Comma-separated, uncompressed text, no header, Spark's default options unless given."""
    return write_frame(df, path, "csv", normalize_mode(mode), options)


def sink_orc(df: DataFrame, path: str, mode: str = "append", options: Mapping[str, str] | None = None) -> int:
    return write_frame(df, path, "orc", normalize_mode(mode), options)


def sink_parquet(df: DataFrame, path: str, mode: str = "append", options: Mapping[str, str] | None = None) -> int:
    return write_frame(df, path, "parquet", normalize_mode(mode), options)


def as_csv_reads_back(df: DataFrame) -> DataFrame:
    """``df`` as a lossless CSV copy of it reads back: text that is exactly ``\\N`` becomes null."""
    null_text = LOSSLESS_CSV_WRITE["nullValue"]
    return df.select(
        *[
            F.when(F.col(f.name) == null_text, F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a lake copy back; CSV needs ``schema``, since its text carries no types."""
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

SINK_PAYMENTS_ROUND_TRIP_SQL = "SELECT * FROM payment_rows"

SINK_CSV_LOSSLESS_SQL = r"""
SELECT order_id, snapshot_day, customer_id, order_status, total_amount, currency, item_count, ordered_at,
       updated_at, loaded_at, ship_to, CASE WHEN note = '\N' THEN NULL ELSE note END AS note
FROM order_snapshots
"""
