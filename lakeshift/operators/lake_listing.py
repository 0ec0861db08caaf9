"""Reports over a listing of the lake's objects.

The lake layout is ``<scheme>://<bucket>/<root>/<schema>/<format>/<table>/[<key>_key=<label>/]<file>``.
A listing may repeat keys (retried pages); those copies are dropped first by a shuffle on
``object_key``, which spreads evenly even when one table holds most objects, and every report
then aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.labels import decode_label

SMALL_FILE_BYTES = 16 * 1024 * 1024


def parse_objects(lake_objects: DataFrame) -> DataFrame:
    """Distinct objects with their place in the layout.

    Added columns: ``root``, ``schema_name``, ``file_format``, ``table_name``, ``table_dir``,
    ``n_rest`` (segments below the table directory), ``key_name``/``label`` of a day
    directory, ``in_day_dir``, ``is_data_file`` and ``last_segment``.
    """
    objects = lake_objects.dropDuplicates(["object_key"])
    scheme = F.concat(F.substring_index(F.col("object_key"), "://", 1), F.lit("://"))
    path = F.substring(F.col("object_key"), F.length(scheme) + 1, 1 << 30)
    parts = F.split(path, "/")
    n = F.size(parts)
    rest = F.when(n > 5, F.slice(parts, 6, F.greatest(n - 5, F.lit(1)))).otherwise(F.array().cast("array<string>"))
    with_parts = objects.select(
        "*",
        scheme.alias("_scheme"),
        parts.alias("_parts"),
        rest.alias("_rest"),
    )
    p = F.col("_parts")
    r = F.col("_rest")
    n_rest = F.size(r)
    first_rest = F.element_at(r, 1)
    last = F.element_at(p, -1)
    in_day_dir = (n_rest >= 2) & (F.instr(first_rest, "=") > 0)
    is_data = (
        (n_rest >= 1)
        & ~last.startswith("_")
        & ~last.startswith(".")
        & ~F.exists(r, lambda s: s.startswith("_"))
    )
    return with_parts.select(
        *objects.columns,
        F.concat(F.col("_scheme"), p[0], F.lit("/"), p[1]).alias("root"),
        p[2].alias("schema_name"),
        p[3].alias("file_format"),
        p[4].alias("table_name"),
        F.when(F.size(p) >= 5, F.concat(F.col("_scheme"), F.array_join(F.slice(p, 1, 5), "/"), F.lit("/"))).alias(
            "table_dir"
        ),
        n_rest.alias("n_rest"),
        in_day_dir.alias("in_day_dir"),
        F.when(in_day_dir, F.substring_index(first_rest, "=", 1)).alias("key_name"),
        F.when(in_day_dir, F.substring(first_rest, F.instr(first_rest, "=") + 1, 1 << 30)).alias("label"),
        is_data.alias("is_data_file"),
        last.alias("last_segment"),
        p.alias("segments"),
    )


def mixed_layout_guard(lake_objects: DataFrame) -> DataFrame:
    """Table directories that hold both a full copy and day directories, or several keys."""
    objects = parse_objects(lake_objects).where(F.col("table_dir").isNotNull())
    per_table = objects.groupBy("table_dir").agg(
        F.count_if(F.col("is_data_file") & (F.col("n_rest") == 1)).alias("root_files"),
        F.array_sort(F.collect_set(F.when(F.col("in_day_dir"), F.col("key_name")))).alias("key_names"),
    )
    mixed = ((F.col("root_files") > 0) & (F.size("key_names") > 0)) | (F.size("key_names") > 1)
    return per_table.select("table_dir", "root_files", "key_names", mixed.alias("mixed"))


def lake_partition_listing(lake_objects: DataFrame) -> DataFrame:
    """Every day directory with its decoded value, data files, bytes and last change."""
    days = parse_objects(lake_objects).where(F.col("in_day_dir"))
    data = F.col("is_data_file")
    listing = days.groupBy("table_dir", "key_name", "label").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.max(F.when(data, F.col("last_modified"))).alias("last_modified"),
    )
    return listing.select(
        "table_dir", "key_name", "label", decode_label("label").alias("value"), "data_files", "bytes", "last_modified"
    )


def lake_small_files_report(lake_objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Day directories and table roots holding two or more small data files."""
    objects = parse_objects(lake_objects)
    small = objects.where(F.col("is_data_file") & (F.col("size_bytes") < small_bytes))
    in_days = small.where(F.col("in_day_dir")).select("table_dir", "key_name", "label", "size_bytes")
    at_root = small.where(F.col("n_rest") == 1).select(
        "table_dir",
        F.lit(None).cast("string").alias("key_name"),
        F.lit(None).cast("string").alias("label"),
        "size_bytes",
    )
    groups = in_days.unionByName(at_root).groupBy("table_dir", "key_name", "label").agg(
        F.count(F.lit(1)).alias("small_files"), F.sum("size_bytes").cast("bigint").alias("small_bytes")
    )
    return groups.where(F.col("small_files") >= 2)


def lake_cleanup_candidates(lake_objects: DataFrame) -> DataFrame:
    """Leftovers of failed or aborted writes: attempt directories and empty data files."""
    objects = parse_objects(lake_objects)
    last = F.col("last_segment")
    temporary = F.exists(F.slice(F.col("segments"), 2, 1 << 20), lambda s: s.startswith("_temporary"))
    marker = last.startswith("_") & ~last.startswith("_temporary")
    empty = (F.col("size_bytes") == 0) & ~last.startswith("_") & ~last.startswith(".")
    reason = F.when(marker, None).when(temporary, "temporary").when(empty, "empty_file")
    return objects.select("object_key", reason.alias("reason"), "size_bytes").where(F.col("reason").isNotNull())


def lake_storage_by_table(lake_objects: DataFrame) -> DataFrame:
    """Objects and bytes per root, schema, format, table and storage class."""
    objects = parse_objects(lake_objects)
    return objects.groupBy("root", "schema_name", "file_format", "table_name", "storage_class").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def lake_compaction_plan(
    lake_objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """What rewriting the small files of each flagged directory would give.

    For every group the small-files report lists: the files a rewrite into files of
    ``target_bytes`` would leave (at least one), the files it saves and the bytes it moves.
    """
    small = lake_small_files_report(lake_objects, small_bytes)
    files_after = F.greatest(F.ceil(F.col("small_bytes") / F.lit(float(target_bytes))), F.lit(1)).cast("bigint")
    return small.select(
        "table_dir",
        "key_name",
        "label",
        "small_files",
        files_after.alias("files_after"),
        (F.col("small_files") - files_after).alias("files_saved"),
        F.col("small_bytes").alias("bytes_moved"),
    )


def retention_candidates(lake_objects: DataFrame, settings: DataFrame, today: dt.date) -> DataFrame:
    """Day directories more than their table's ``days_to_keep`` days older than ``today``.

    ``settings`` has one row per ``table_name`` (``schema.table``). Directories without a
    setting, or whose label is not a date written ``YYYY-MM-DD``, are never listed. ``objects`` and
    ``bytes`` count everything below the directory, markers and leftovers included.
    """
    place = ["table_dir", "key_name", "label"]
    stored = parse_objects(lake_objects).where(F.col("in_day_dir")).groupBy(*place, "schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")
    )
    value = decode_label("label")
    day = F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd"))
    dated = stored.select(
        *place, day.alias("day"), F.concat_ws(".", "schema_name", "table_name").alias("table_name"), "objects", "bytes"
    )
    aged = dated.withColumn("age_days", F.datediff(F.lit(today), F.col("day")))
    return (
        aged.join(settings.where(F.col("days_to_keep").isNotNull()), "table_name")
        .where(F.col("age_days") > F.col("days_to_keep"))
        .select(*place, "day", "age_days", "days_to_keep", "objects", "bytes")
    )


def day_directories(lake_objects: DataFrame) -> DataFrame:
    """Every listed day directory as a full path ending in '/', the form request targets take."""
    objects = parse_objects(lake_objects).where(F.col("in_day_dir"))
    first_rest = F.concat(F.col("key_name"), F.lit("="), F.col("label"))
    return objects.select(F.concat(F.col("table_dir"), first_rest, F.lit("/")).alias("target")).distinct()


def lake_export_drift(lake_objects: DataFrame, exported_targets: DataFrame) -> DataFrame:
    """Day directories the lake holds against day targets that successful runs wrote.

    ``exported_targets`` has one ``target`` column. Status: 'ok' when both agree,
    'missing_from_lake' for an exported day with no directory (deleted or never committed),
    'not_exported' for a directory no successful run explains (written by hand or by a run
    whose failure left files).
    """
    listed = day_directories(lake_objects).withColumn("in_lake", F.lit(True))
    exported = exported_targets.select("target").distinct().withColumn("exported", F.lit(True))
    both = listed.join(exported, "target", "full_outer").select(
        "target",
        F.coalesce(F.col("in_lake"), F.lit(False)).alias("in_lake"),
        F.coalesce(F.col("exported"), F.lit(False)).alias("exported"),
    )
    status = (
        F.when(F.col("in_lake") & F.col("exported"), "ok")
        .when(F.col("exported"), "missing_from_lake")
        .otherwise("not_exported")
    )
    return both.withColumn("status", status)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_PARSED_CTE = """
WITH o AS (SELECT DISTINCT ON (object_key) * FROM lake_objects),
p AS (SELECT *, string_split(substr(object_key, 6), '/') AS parts FROM o WHERE starts_with(object_key, 's3://')),
q AS (SELECT *, CASE WHEN len(parts) > 5 THEN parts[6:] ELSE []::VARCHAR[] END AS rest,
             CASE WHEN len(parts) >= 5 THEN 's3://' || array_to_string(parts[1:5], '/') || '/' END AS table_dir
      FROM p),
f AS (SELECT *, len(rest) AS n_rest,
             len(rest) >= 2 AND contains(rest[1], '=') AS in_day_dir,
             split_part(rest[1], '=', 1) AS key_name,
             substr(rest[1], strpos(rest[1], '=') + 1) AS label,
             parts[len(parts)] AS last_segment,
             len(rest) >= 1 AND NOT starts_with(parts[len(parts)], '_') AND NOT starts_with(parts[len(parts)], '.')
               AND len(list_filter(rest, lambda s: starts_with(s, '_'))) = 0 AS is_data_file
      FROM q)
"""

MIXED_LAYOUT_GUARD_SQL = _PARSED_CTE + """
SELECT table_dir, count(*) FILTER (WHERE is_data_file AND n_rest = 1) AS root_files,
       coalesce(list_sort(list_distinct(list(key_name) FILTER (WHERE in_day_dir))), []::VARCHAR[]) AS key_names,
       (count(*) FILTER (WHERE is_data_file AND n_rest = 1) > 0 AND count(*) FILTER (WHERE in_day_dir) > 0)
         OR count(DISTINCT key_name) FILTER (WHERE in_day_dir) > 1 AS mixed
FROM f WHERE table_dir IS NOT NULL GROUP BY table_dir
"""

LAKE_STORAGE_BY_TABLE_SQL = _PARSED_CTE + """
SELECT 's3://' || parts[1] || '/' || parts[2] AS root, parts[3] AS schema_name, parts[4] AS file_format,
       parts[5] AS table_name, storage_class, count(*) AS objects, sum(size_bytes) AS bytes
FROM f GROUP BY ALL
"""

LAKE_SMALL_FILES_REPORT_SQL = _PARSED_CTE + """,
small AS (SELECT * FROM f WHERE is_data_file AND size_bytes < 16777216),
g AS (SELECT table_dir, key_name, label, size_bytes FROM small WHERE in_day_dir
      UNION ALL SELECT table_dir, NULL, NULL, size_bytes FROM small WHERE n_rest = 1)
SELECT table_dir, key_name, label, count(*) AS small_files, sum(size_bytes) AS small_bytes
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

LAKE_PARTITION_LISTING_LABELS_SQL = _PARSED_CTE + """
SELECT table_dir, key_name, label, count(*) FILTER (WHERE is_data_file) AS data_files,
       coalesce(sum(size_bytes) FILTER (WHERE is_data_file), 0) AS bytes,
       max(last_modified) FILTER (WHERE is_data_file) AS last_modified
FROM f WHERE in_day_dir GROUP BY ALL
"""

LAKE_CLEANUP_CANDIDATES_SQL = """
WITH o AS (SELECT DISTINCT ON (object_key) * FROM lake_objects),
p AS (SELECT *, string_split(substr(object_key, strpos(object_key, '://') + 3), '/') AS parts FROM o),
f AS (SELECT *, parts[len(parts)] AS last,
             len(list_filter(parts[2:], lambda s: starts_with(s, '_temporary'))) > 0 AS temporary FROM p)
SELECT object_key, CASE WHEN temporary THEN 'temporary' ELSE 'empty_file' END AS reason, size_bytes
FROM f
WHERE NOT (starts_with(last, '_') AND NOT starts_with(last, '_temporary'))
  AND (temporary OR (size_bytes = 0 AND NOT starts_with(last, '_') AND NOT starts_with(last, '.')))
"""

DAY_DIRECTORIES_SQL = _PARSED_CTE + """
SELECT DISTINCT table_dir || rest[1] || '/' AS target FROM f WHERE in_day_dir
"""

RETENTION_CANDIDATES_SQL = r"""
WITH objects AS (
  SELECT DISTINCT ON (object_key) object_key, size_bytes,
         regexp_extract(object_key, '^([^:]+://[^/]+/[^/]+/([^/]+)/[^/]+/([^/]+)/)([^/=]*)=([^/]*)/.*$',
                        ['table_dir', 'schema_name', 'table_name', 'key_name', 'label']) AS p
  FROM lake_objects
), days AS (
  SELECT p.table_dir AS table_dir, p.key_name AS key_name, p.label AS label,
         p.schema_name || '.' || p.table_name AS table_name,
         CASE WHEN regexp_full_match(url_decode(p.label), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(url_decode(p.label) AS DATE) END AS day,
         count(*) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS bytes
  FROM objects WHERE p.table_dir <> '' GROUP BY ALL
)
SELECT table_dir, key_name, label, day, (DATE '2026-06-30' - day)::INTEGER AS age_days, days_to_keep, objects, bytes
FROM days JOIN retention_settings USING (table_name) WHERE DATE '2026-06-30' - day > days_to_keep
"""
