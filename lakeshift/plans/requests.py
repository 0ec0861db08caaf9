"""Unload requests: from raw request events to complete, checked requests with their targets.

A request event carries ten fields as strings, exactly as sent. The steps here are all column
expressions over the request table, so thousands of requests are checked in one pass:

* :func:`dedup_requests` keeps one event per ``request_id`` (repeated deliveries are copies);
* :func:`handle_requests` decides which events launch an export job, and its job name;
* :func:`validate_requests` finds the first reason a request would be rejected;
* :func:`request_defaults` fills every unset field and normalizes case;
* :func:`resolve_targets` computes the lake directory each request writes to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshift.functions.labels import escape_label
from lakeshift.functions.names import IDENTIFIER_PATTERN, TABLE_NAME_PATTERN
from lakeshift.functions.timeparts import utc_date_text
from lakeshift.sinks.writers import FORMATS, MODES

REQUEST_FIELDS = [
    "prefixed_table_name",
    "snapshot_yn",
    "file_format",
    "write_mode",
    "s3_file_path",
    "jdbc_url",
    "rs_connection",
    "role_arn",
    "day_partition_key",
    "day_partition_value",
]
REQUIRED_FIELDS = ["prefixed_table_name", "s3_file_path", "jdbc_url", "role_arn"]
# The nine arguments the handler passes to the export job: every field but the connection name.
JOB_ARGUMENTS = [f for f in REQUEST_FIELDS if f != "rs_connection"]
JOB_SUFFIX = "_ExtractToDataLake"
JOB_QUOTA = 25
DEFAULT_PARTITION_KEY = "snapshot_day"


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries of a request are exact copies."""
    return requests.dropDuplicates(["request_id"])


# ---------------------------------------------------------------- handler


def launched_col() -> Column:
    """True when every field the job cannot start without is present."""
    present = F.lit(True)
    for field in REQUIRED_FIELDS:
        present = present & F.col(field).isNotNull()
    return present


def job_name_col() -> Column:
    """The export job a request creates: the table name exactly as sent plus the job suffix."""
    return F.concat(F.col("prefixed_table_name"), F.lit(JOB_SUFFIX))


def handle_requests(requests: DataFrame) -> DataFrame:
    """Launch decision per request: a job launch needs the table name, lake path, URL and role.

    The handler does not judge other values; the job validates them. ``arguments_passed`` is
    the number of non-null job arguments handed over unchanged.
    """
    passed = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in JOB_ARGUMENTS)
    return dedup_requests(requests).select(
        "request_id",
        job_name_col().alias("job_name"),
        launched_col().alias("launched"),
        passed.cast("int").alias("arguments_passed"),
    )


def job_launches(requests: DataFrame) -> DataFrame:
    """What each launched export job is given: its name and the nine arguments exactly as sent.

    The URL among them may hold a password, so the rows are for the job only, not for logs or reports.
    """
    launched = dedup_requests(requests).where(launched_col())
    return launched.select("request_id", "received_at", job_name_col().alias("job_name"), *JOB_ARGUMENTS)


def handler_counters(requests: DataFrame) -> DataFrame:
    """Counter points the handler emits: one invocation per request, one error per rejection."""
    decided = dedup_requests(requests).select("received_at", launched_col().alias("launched"))
    points = decided.select(
        F.col("received_at").alias("metric_ts"),
        F.explode(
            F.when(
                F.col("launched"), F.array(F.lit("Invocation count"))
            ).otherwise(F.array(F.lit("Invocation count"), F.lit("Error")))
        ).alias("metric_name"),
    )
    return points.select(
        F.lit("Lambda-ETL").alias("namespace"),
        "metric_name",
        F.lit(None).cast("string").alias("table_name"),
        "metric_ts",
        F.lit(1.0).alias("metric_value"),
        F.lit("Count").alias("unit"),
    )


def job_name_registry(requests: DataFrame, quota: int = JOB_QUOTA) -> DataFrame:
    """Job names that launched requests create, in order of first appearance, with the quota flag.

    The ranking window runs over one row per job name, a set as small as the warehouse's
    table list, after the requests have been aggregated in parallel.
    """
    launched = dedup_requests(requests).where(launched_col())
    jobs = launched.groupBy(job_name_col().alias("job_name")).agg(
        F.min("received_at").alias("first_request_at"),
        F.count(F.lit(1)).alias("requests"),
    )
    order = Window.orderBy(F.col("first_request_at"), F.col("job_name"))
    ranked = jobs.withColumn("job_rank", F.row_number().over(order).cast("int"))
    return ranked.select(
        "job_name",
        "first_request_at",
        "requests",
        "job_rank",
        (F.col("job_rank") > quota).alias("over_quota"),
    )


# ---------------------------------------------------------------- validation


def _flag_is_day() -> Column:
    """A day unload: the flag is y in either case; a null flag means a full unload."""
    return F.coalesce(F.col("snapshot_yn").isin("y", "Y"), F.lit(False))


def rejection_reason() -> Column:
    """The first failing check, in the job's order, or null for a valid request."""
    flag = F.col("snapshot_yn")
    fmt = F.col("file_format")
    mode = F.col("write_mode")
    key = F.col("day_partition_key")
    value = F.col("day_partition_value")
    missing = F.lit(False)
    for field in REQUIRED_FIELDS:
        missing = missing | F.col(field).isNull()
    bad_value = (
        (value == "")
        | (value == ".")
        | (value == "..")
        | (F.instr(value, "/") > 0)
        | (F.instr(value, "\\") > 0)
    )
    return (
        F.when(missing, "missing_field")
        .when(~F.col("prefixed_table_name").rlike(TABLE_NAME_PATTERN), "bad_table_name")
        .when(flag.isNotNull() & ~flag.isin("y", "n", "Y", "N"), "bad_snapshot_flag")
        .when(fmt.isNotNull() & ~F.lower(fmt).isin(*FORMATS), "bad_format")
        .when(mode.isNotNull() & ~F.lower(mode).isin(*MODES), "bad_mode")
        .when(_flag_is_day() & key.isNotNull() & ~key.rlike(IDENTIFIER_PATTERN), "bad_partition_key")
        .when(_flag_is_day() & value.isNotNull() & bad_value, "bad_partition_value")
        .otherwise(F.lit(None).cast("string"))
    )


def request_issues(requests: DataFrame) -> DataFrame:
    """Every check each distinct request fails, not only the first: one row per request and issue.

    The same checks as :func:`rejection_reason`, each judged on its own (the day-key and day-value
    checks still only for day requests), so a sender can fix a request in one go. ``position``
    is the check's place in the job's order.
    """
    flag = F.col("snapshot_yn")
    fmt = F.col("file_format")
    mode = F.col("write_mode")
    key = F.col("day_partition_key")
    value = F.col("day_partition_value")
    name = F.col("prefixed_table_name")
    bad_value = (
        (value == "") | (value == ".") | (value == "..") | (F.instr(value, "/") > 0) | (F.instr(value, "\\") > 0)
    )
    missing = F.lit(False)
    for field in REQUIRED_FIELDS:
        missing = missing | F.col(field).isNull()
    checks = [
        ("missing_field", missing),
        ("bad_table_name", name.isNotNull() & ~name.rlike(TABLE_NAME_PATTERN)),
        ("bad_snapshot_flag", flag.isNotNull() & ~flag.isin("y", "n", "Y", "N")),
        ("bad_format", fmt.isNotNull() & ~F.lower(fmt).isin(*FORMATS)),
        ("bad_mode", mode.isNotNull() & ~F.lower(mode).isin(*MODES)),
        ("bad_partition_key", _flag_is_day() & key.isNotNull() & ~key.rlike(IDENTIFIER_PATTERN)),
        ("bad_partition_value", _flag_is_day() & value.isNotNull() & bad_value),
    ]
    found = F.array(
        *[F.when(failed, F.struct(F.lit(i + 1).alias("position"), F.lit(issue).alias("issue"))) for i, (issue, failed) in enumerate(checks)]
    )
    return (
        dedup_requests(requests)
        .select("request_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("i"))
        .select("request_id", F.col("i.position").cast("int").alias("position"), F.col("i.issue").alias("issue"))
    )


def checked_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with every column kept, plus ``valid`` and ``reason``."""
    return (
        dedup_requests(requests)
        .withColumn("reason", rejection_reason())
        .withColumn("valid", F.col("reason").isNull())
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, valid, reason`` for every distinct request."""
    return checked_requests(requests).select("request_id", "valid", "reason")


def quarantine_rejected(requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Append rejected requests with their reason to a quarantine table; return the valid ones.

    The JDBC URL and role never reach the quarantine table, since both may hold secrets.
    """
    checked = checked_requests(requests).drop("jdbc_url", "role_arn")
    checked.where(~F.col("valid")).drop("valid").write.mode("append").parquet(quarantine_path)
    return checked.where(F.col("valid")).drop("valid", "reason")


# ---------------------------------------------------------------- defaults and targets


def normalized_columns() -> list[Column]:
    """Every field of a valid request, with defaults filled in and case normalized."""
    day = _flag_is_day()
    mode = F.lower(F.col("write_mode"))
    return [
        F.col("request_id"),
        F.col("received_at"),
        F.substring_index(F.col("prefixed_table_name"), ".", 1).alias("schema_name"),
        F.substring_index(F.col("prefixed_table_name"), ".", -1).alias("table_name"),
        day.alias("snapshot"),
        F.coalesce(F.lower(F.col("file_format")), F.lit("parquet")).alias("file_format"),
        F.when(mode.isNull(), "append")
        .when(mode.isin("errorifexists", "default"), "error")
        .otherwise(mode)
        .alias("write_mode"),
        F.when(day, F.coalesce(F.col("day_partition_key"), F.lit(DEFAULT_PARTITION_KEY))).alias(
            "partition_key"
        ),
        F.when(day, F.coalesce(F.col("day_partition_value"), utc_date_text("received_at"))).alias(
            "partition_value"
        ),
        F.regexp_replace(F.col("s3_file_path"), "/+$", "").alias("lake_root"),
    ]


def request_defaults(requests: DataFrame) -> DataFrame:
    """Complete, normalized valid requests; the JDBC URL and role are left out."""
    return checked_requests(requests).where(F.col("valid")).select(*normalized_columns())


def target_col() -> Column:
    """``<root>/<schema>/<format>/<table>/`` plus ``<key>_key=<escaped value>/`` for a day unload."""
    table_dir = F.concat_ws(
        "/", F.col("lake_root"), F.col("schema_name"), F.col("file_format"), F.col("table_name")
    )
    day_dir = F.concat(F.col("partition_key"), F.lit("_key="), escape_label(F.col("partition_value")), F.lit("/"))
    return F.when(F.col("snapshot"), F.concat(table_dir, F.lit("/"), day_dir)).otherwise(
        F.concat(table_dir, F.lit("/"))
    )


def resolve_targets(defaults: DataFrame) -> DataFrame:
    """Add ``target`` and ``is_day`` to complete requests."""
    return defaults.withColumn("target", target_col()).withColumn("is_day", F.col("snapshot"))


def target_path_resolution(requests: DataFrame) -> DataFrame:
    return resolve_targets(request_defaults(requests)).select("request_id", "target", "is_day")


# ---------------------------------------------------------------- plans over the lake listing


def _directory_prefixes(lake_objects: DataFrame, depths: list[int]) -> DataFrame:
    """The directory prefixes (ending in '/') of the listed objects, at the given depths, once.

    A prefix at depth ``d`` is the key's first ``d`` '/'-separated parts plus '/'. Only the
    depths that targets have are generated, so each object yields one or two rows, not one
    per level of its path.
    """
    parts = F.split(F.col("object_key"), "/")
    prefixes = F.array(
        *[F.when(F.size(parts) > d, F.concat(F.array_join(F.slice(parts, 1, d), "/"), F.lit("/"))) for d in depths]
    )
    keys = lake_objects.select("object_key")
    return keys.select(F.explode(F.filter(prefixes, lambda p: p.isNotNull())).alias("prefix")).distinct()


def backfill_plan(requests: DataFrame, lake_objects: DataFrame) -> DataFrame:
    """What each valid day request would do against the listed lake.

    A target exists when some object key starts with it. Since targets end in '/', that is an
    equality with the key's directory prefix of the target's depth, so the check is an
    equi-join; the few distinct target depths are read first.
    """
    day_requests = resolve_targets(request_defaults(requests)).where(F.col("is_day"))
    depth = F.size(F.split(F.col("target"), "/")) - 1
    depths = sorted(r["d"] for r in day_requests.select(depth.alias("d")).distinct().toLocalIterator())
    if not depths:
        return day_requests.select(
            "request_id", "target", F.lit(False).alias("target_exists"), F.lit("write").alias("action")
        )
    prefixes = _directory_prefixes(lake_objects, depths)
    flagged = day_requests.join(
        prefixes.withColumn("target_exists", F.lit(True)),
        day_requests["target"] == prefixes["prefix"],
        "left",
    ).withColumn("target_exists", F.coalesce(F.col("target_exists"), F.lit(False)))
    action = (
        F.when(~F.col("target_exists"), "write")
        .when(F.col("write_mode") == "append", "append")
        .when(F.col("write_mode") == "overwrite", "replace")
        .when(F.col("write_mode") == "ignore", "skip")
        .otherwise("fail")
    )
    return flagged.select("request_id", "target", "target_exists", action.alias("action"))


def duplicate_append_risk(requests: DataFrame) -> DataFrame:
    """Targets that two or more distinct append requests write to."""
    appends = resolve_targets(request_defaults(requests)).where(F.col("write_mode") == "append")
    return (
        appends.groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("requests") >= 2)
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_CHECKED_CTE = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests),
checked AS (
  SELECT *, CASE
    WHEN prefixed_table_name IS NULL OR s3_file_path IS NULL OR jdbc_url IS NULL OR role_arn IS NULL THEN 'missing_field'
    WHEN NOT regexp_full_match(prefixed_table_name, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_table_name'
    WHEN snapshot_yn IS NOT NULL AND snapshot_yn NOT IN ('y', 'n', 'Y', 'N') THEN 'bad_snapshot_flag'
    WHEN file_format IS NOT NULL AND lower(file_format) NOT IN ('csv', 'orc', 'parquet') THEN 'bad_format'
    WHEN write_mode IS NOT NULL AND lower(write_mode) NOT IN
         ('append', 'overwrite', 'ignore', 'error', 'errorifexists', 'default') THEN 'bad_mode'
    WHEN snapshot_yn IN ('y', 'Y') AND day_partition_key IS NOT NULL
         AND NOT regexp_full_match(day_partition_key, '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_partition_key'
    WHEN snapshot_yn IN ('y', 'Y') AND day_partition_value IS NOT NULL
         AND (day_partition_value IN ('', '.', '..') OR contains(day_partition_value, '/')
              OR contains(day_partition_value, '\')) THEN 'bad_partition_value'
  END AS reason
  FROM req),
defaults AS (
  SELECT request_id, received_at,
         split_part(prefixed_table_name, '.', 1) AS schema_name,
         split_part(prefixed_table_name, '.', 2) AS table_name,
         coalesce(snapshot_yn IN ('y', 'Y'), false) AS snapshot,
         coalesce(lower(file_format), 'parquet') AS file_format,
         CASE WHEN write_mode IS NULL THEN 'append'
              WHEN lower(write_mode) IN ('errorifexists', 'default') THEN 'error'
              ELSE lower(write_mode) END AS write_mode,
         CASE WHEN snapshot_yn IN ('y', 'Y') THEN coalesce(day_partition_key, 'snapshot_day') END AS partition_key,
         CASE WHEN snapshot_yn IN ('y', 'Y')
              THEN coalesce(day_partition_value, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d')) END AS partition_value,
         regexp_replace(s3_file_path, '/+$', '') AS lake_root
  FROM checked WHERE reason IS NULL)
"""

REQUEST_DEDUP_SQL = "SELECT DISTINCT ON (request_id) * FROM unload_requests"

REQUEST_VALIDATION_SQL = _CHECKED_CTE + "SELECT request_id, reason IS NULL AS valid, reason FROM checked"

REQUEST_DEFAULTS_SQL = _CHECKED_CTE + "SELECT * FROM defaults"

UNLOAD_REQUEST_HANDLER_SQL = """
SELECT request_id, prefixed_table_name || '_ExtractToDataLake' AS job_name,
       prefixed_table_name IS NOT NULL AND s3_file_path IS NOT NULL AND jdbc_url IS NOT NULL
         AND role_arn IS NOT NULL AS launched,
       CAST((prefixed_table_name IS NOT NULL)::INT + (snapshot_yn IS NOT NULL)::INT + (file_format IS NOT NULL)::INT
         + (write_mode IS NOT NULL)::INT + (s3_file_path IS NOT NULL)::INT + (jdbc_url IS NOT NULL)::INT
         + (role_arn IS NOT NULL)::INT + (day_partition_key IS NOT NULL)::INT
         + (day_partition_value IS NOT NULL)::INT AS INTEGER) AS arguments_passed
FROM (SELECT DISTINCT ON (request_id) * FROM unload_requests)
"""

JOB_NAME_REGISTRY_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests
             WHERE prefixed_table_name IS NOT NULL AND s3_file_path IS NOT NULL AND jdbc_url IS NOT NULL
               AND role_arn IS NOT NULL),
jobs AS (SELECT prefixed_table_name || '_ExtractToDataLake' AS job_name, min(received_at) AS first_request_at,
                count(*) AS requests FROM req GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY first_request_at, job_name) AS INTEGER) AS job_rank FROM jobs)
SELECT job_name, first_request_at, requests, job_rank, job_rank > 25 AS over_quota FROM ranked
"""

# The escaped characters in order: '%' first, then the punctuation, then the control codes.
_ESCAPE_SQL = "partition_value"
for _char in ["%"] + [c for c in "\"#%'*/:=?\\{[]^" if c != "%"] + [chr(i) for i in range(1, 32)] + [chr(127)]:
    _literal = "chr(%d)" % ord(_char)
    _ESCAPE_SQL = f"replace({_ESCAPE_SQL}, {_literal}, '%{ord(_char):02X}')"

TARGET_PATH_RESOLUTION_SQL = _CHECKED_CTE + f"""
SELECT request_id,
       lake_root || '/' || schema_name || '/' || file_format || '/' || table_name || '/' ||
       CASE WHEN snapshot THEN partition_key || '_key=' || {_ESCAPE_SQL} || '/' ELSE '' END AS target,
       snapshot AS is_day
FROM defaults
"""

DUPLICATE_APPEND_RISK_SQL = _CHECKED_CTE + f""",
targets AS (
  SELECT request_id, received_at, write_mode,
         lake_root || '/' || schema_name || '/' || file_format || '/' || table_name || '/' ||
         CASE WHEN snapshot THEN partition_key || '_key=' || {_ESCAPE_SQL} || '/' ELSE '' END AS target
  FROM defaults)
SELECT target, count(*) AS requests, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM targets WHERE write_mode = 'append' GROUP BY target HAVING count(*) >= 2
"""

BACKFILL_PLAN_SQL = _CHECKED_CTE + f""",
targets AS (
  SELECT request_id, write_mode,
         lake_root || '/' || schema_name || '/' || file_format || '/' || table_name || '/' ||
         partition_key || '_key=' || {_ESCAPE_SQL} || '/' AS target
  FROM defaults WHERE snapshot),
flagged AS (
  SELECT t.*, EXISTS (SELECT 1 FROM lake_objects o WHERE starts_with(o.object_key, t.target)) AS target_exists
  FROM targets t)
SELECT request_id, target, target_exists,
       CASE WHEN NOT target_exists THEN 'write' WHEN write_mode = 'append' THEN 'append'
            WHEN write_mode = 'overwrite' THEN 'replace' WHEN write_mode = 'ignore' THEN 'skip' ELSE 'fail' END AS action
FROM flagged
"""

REQUEST_ISSUES_SQL = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests),
day AS (SELECT *, coalesce(snapshot_yn IN ('y', 'Y'), false) AS is_day FROM req)
SELECT request_id, 1 AS position, 'missing_field' AS issue FROM day
WHERE prefixed_table_name IS NULL OR s3_file_path IS NULL OR jdbc_url IS NULL OR role_arn IS NULL
UNION ALL SELECT request_id, 2, 'bad_table_name' FROM day
WHERE prefixed_table_name IS NOT NULL
  AND NOT regexp_full_match(prefixed_table_name, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*')
UNION ALL SELECT request_id, 3, 'bad_snapshot_flag' FROM day
WHERE snapshot_yn IS NOT NULL AND snapshot_yn NOT IN ('y', 'n', 'Y', 'N')
UNION ALL SELECT request_id, 4, 'bad_format' FROM day
WHERE file_format IS NOT NULL AND lower(file_format) NOT IN ('csv', 'orc', 'parquet')
UNION ALL SELECT request_id, 5, 'bad_mode' FROM day
WHERE write_mode IS NOT NULL
  AND lower(write_mode) NOT IN ('append', 'overwrite', 'ignore', 'error', 'errorifexists', 'default')
UNION ALL SELECT request_id, 6, 'bad_partition_key' FROM day
WHERE is_day AND day_partition_key IS NOT NULL AND NOT regexp_full_match(day_partition_key, '[A-Za-z_][A-Za-z0-9_]*')
UNION ALL SELECT request_id, 7, 'bad_partition_value' FROM day
WHERE is_day AND day_partition_value IS NOT NULL AND (day_partition_value IN ('', '.', '..')
      OR contains(day_partition_value, '/') OR contains(day_partition_value, '\'))
"""

HANDLER_COUNTER_POINTS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests)
SELECT 'Lambda-ETL' AS namespace, 'Invocation count' AS metric_name, CAST(NULL AS VARCHAR) AS table_name,
       received_at AS metric_ts, CAST(1.0 AS DOUBLE) AS metric_value, 'Count' AS unit FROM req
UNION ALL
SELECT 'Lambda-ETL', 'Error', NULL, received_at, CAST(1.0 AS DOUBLE), 'Count' FROM req
WHERE prefixed_table_name IS NULL OR s3_file_path IS NULL OR jdbc_url IS NULL OR role_arn IS NULL
"""
