"""Export job runs, from the job service's stream of state-change events.

Events are identified by ``(run_id, attempt, job_run_state)``; a repeated delivery is an exact
copy. Every run-level fact here is an idempotent aggregate (``min``, ``max``, ``max_by``), so
duplicates change nothing and no separate de-duplication shuffle is needed: one
``groupBy(run_id)`` with map-side partial aggregation summarizes all runs, and a job with a
third of all runs still spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.functions.secrets import redact_passwords
from lakeshift.functions.timeparts import seconds_between, utc_date, utc_hour

FINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")
FAILED_STATES = ("FAILED", "TIMEOUT")
# Order of the non-final states within one attempt, used to break event-time ties.
PROGRESS_ORDER = ("STARTING", "RUNNING", "STOPPING")


def _is_final(state: Column) -> Column:
    return state.isin(*FINAL_STATES)


def _progress_rank(state: Column) -> Column:
    rank = F.lit(0)
    for position, name in enumerate(PROGRESS_ORDER, start=1):
        rank = F.when(state == name, position).otherwise(rank)
    return rank


def run_summary(events: DataFrame) -> DataFrame:
    """One row per ``run_id`` with its outcome and the facts the run reports need.

    ``outcome`` is the final state of the highest attempt, or ``UNFINISHED``. ``state`` is that
    attempt's final state if any, else its latest state (ties broken by state progress).
    """
    state = F.col("job_run_state")
    final = _is_final(state)
    latest_key = F.struct(
        F.col("attempt"), final.cast("int"), F.col("event_time"), _progress_rank(state)
    )
    top = F.max_by(F.struct(state.alias("state"), F.col("event_time").alias("time"), final.alias("final")), latest_key)
    summary = events.groupBy("run_id").agg(
        F.max("request_id").alias("request_id"),
        F.max("job_name").alias("job_name"),
        # A run has one attempt per retry, so the set of attempt numbers stays tiny.
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        top.alias("top"),
        F.min("event_time").alias("active_from"),
        F.max("event_time").alias("active_to"),
        F.min(F.when(state == "STARTING", F.col("event_time"))).alias("first_started_at"),
        F.max(F.when(state == "SUCCEEDED", F.col("event_time"))).alias("succeeded_at"),
        F.max((F.col("attempt") == 0) & state.isin(*FAILED_STATES)).alias("first_attempt_failed"),
        F.max(F.col("attempt") == 1).alias("retried"),
        F.max((F.col("attempt") == 1) & (state == "SUCCEEDED")).alias("retry_succeeded"),
    )
    return summary.select(
        "run_id",
        "request_id",
        "job_name",
        "attempts",
        F.col("top.state").alias("state"),
        F.col("top.time").alias("state_time"),
        F.when(F.col("top.final"), F.col("top.state")).otherwise(F.lit("UNFINISHED")).alias("outcome"),
        F.when(F.col("top.final"), F.col("top.time")).alias("outcome_time"),
        "active_from",
        "active_to",
        "first_started_at",
        "succeeded_at",
        "first_attempt_failed",
        "retried",
        "retry_succeeded",
    )


def latest_run_state(events: DataFrame) -> DataFrame:
    """Current state of every run."""
    return run_summary(events).select("run_id", "request_id", "job_name", "attempts", "state", "state_time")


def run_durations(events: DataFrame) -> DataFrame:
    """Start-to-final duration of every attempt that has both a STARTING and a final event."""
    state = F.col("job_run_state")
    final = _is_final(state)
    per_attempt = events.groupBy("run_id", "attempt").agg(
        F.max("job_name").alias("job_name"),
        F.min(F.when(state == "STARTING", F.col("event_time"))).alias("started_at"),
        F.max_by(
            F.struct(state.alias("state"), F.col("event_time").alias("time")),
            F.when(final, F.struct(F.col("event_time"), state)),
        ).alias("last_final"),
        F.max(final).alias("has_final"),
    )
    done = per_attempt.where(F.col("started_at").isNotNull() & F.col("has_final"))
    return done.select(
        "run_id",
        F.col("attempt").cast("int").alias("attempt"),
        "job_name",
        F.col("last_final.state").alias("final_state"),
        "started_at",
        F.col("last_final.time").alias("finished_at"),
        seconds_between("started_at", F.col("last_final.time")).alias("duration_seconds"),
    )


def export_throughput(events: DataFrame, outputs: DataFrame) -> DataFrame:
    """Rows and bytes per second of each job's successful attempts.

    ``outputs`` holds what attempts report to have written; repeated reports count once. Attempts
    without a report are counted as ``unreported`` and take no part in totals or rates.
    """
    done = run_durations(events).where(F.col("final_state") == "SUCCEEDED")
    reports = outputs.dropDuplicates(["run_id", "attempt"]).select(
        "run_id", "attempt", "rows_written", "bytes_written", F.lit(True).alias("reported")
    )
    reported = F.col("reported").isNotNull()
    # Durations are summed as decimals, so the order of the rows does not change the result.
    seconds = F.col("duration_seconds").cast("decimal(20,6)")

    def total(column: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(reported, column)), F.lit(0)).cast(kind)

    totals = done.join(reports, ["run_id", "attempt"], "left").groupBy("job_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~reported).alias("unreported"),
        total(F.col("rows_written"), "bigint").alias("rows_written"),
        total(F.col("bytes_written"), "bigint").alias("bytes_written"),
        total(seconds, "double").alias("busy_seconds"),
    )
    busy = F.when(F.col("busy_seconds") != 0, F.col("busy_seconds"))
    return totals.select(
        "*",
        (F.col("rows_written") / busy).alias("rows_per_second"),
        (F.col("bytes_written") / busy).alias("bytes_per_second"),
    )


def run_failure_breakdown(events: DataFrame) -> DataFrame:
    """Runs per job by outcome; ``runs = succeeded + failed + stopped + unfinished``."""
    outcome = F.col("outcome")
    return run_summary(events).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(outcome == "SUCCEEDED").alias("succeeded"),
        F.count_if(outcome.isin(*FAILED_STATES)).alias("failed"),
        F.count_if(outcome == "STOPPED").alias("stopped"),
        F.count_if(outcome == "UNFINISHED").alias("unfinished"),
    )


def retry_outcomes(events: DataFrame) -> DataFrame:
    """Per job: first attempts that failed, how many were retried, how many the retry saved."""
    failed_first = run_summary(events).where(F.col("first_attempt_failed"))
    return failed_first.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("first_attempt_failures"),
        F.count_if(F.col("retried")).alias("retried"),
        F.count_if(F.col("retry_succeeded")).alias("recovered"),
    )


def top_failing_tables(events: DataFrame, top_n: int = 10) -> DataFrame:
    """The jobs with the most failed or timed-out runs, ranked without ties."""
    failed = (
        run_summary(events)
        .where(F.col("outcome").isin(*FAILED_STATES))
        .groupBy("job_name")
        .agg(F.count(F.lit(1)).alias("failed_runs"))
    )
    top = failed.orderBy(F.col("failed_runs").desc(), F.col("job_name")).limit(top_n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("failed_runs").desc(), F.col("job_name"))).cast("int")
    )
    return ranked.select("rank", "job_name", "failed_runs")


def approx_run_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile attempt duration per job, rank error at most 1/accuracy."""
    durations = run_durations(events)
    quantiles = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = durations.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("attempts"), quantiles.alias("q")
    )
    return agg.select(
        "job_name",
        "attempts",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def concurrent_run_conflicts(events: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Pairs of runs of one job whose active spans overlap (touching spans do not count).

    A range join by time buckets: each run is listed once per bucket its span touches, runs
    meet only within a shared ``(job_name, bucket)``, and a pair is kept only in the bucket
    where its overlap begins, so it appears once. Work grows with the runs per job and hour,
    never with all pairs of a job.
    """
    width = bucket_seconds * 1_000_000
    runs = run_summary(events).select(
        "job_name", "run_id", F.col("active_from").alias("start"), F.col("active_to").alias("end")
    )
    bucketed = runs.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.unix_micros("start") / width), F.floor(F.unix_micros("end") / width)
            )
        ),
    )
    a = bucketed.alias("a")
    b = bucketed.alias("b")
    overlap_start = F.greatest(F.col("a.start"), F.col("b.start"))
    pairs = a.join(
        b,
        (F.col("a.job_name") == F.col("b.job_name"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.run_id") < F.col("b.run_id"))
        & (F.col("a.start") < F.col("b.end"))
        & (F.col("b.start") < F.col("a.end"))
        & (F.col("a.bucket") == F.floor(F.unix_micros(overlap_start) / width)),
        "inner",
    )
    return pairs.select(
        F.col("a.job_name").alias("job_name"),
        F.col("a.run_id").alias("run_a"),
        F.col("b.run_id").alias("run_b"),
        seconds_between(overlap_start, F.least(F.col("a.end"), F.col("b.end"))).alias("overlap_seconds"),
    )


def request_run_reconciliation(launched: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per job name: launched requests, those that started a run, and runs no request explains.

    ``launched`` has one row per launched request with ``request_id`` and ``job_name``.
    """
    runs = events.groupBy("run_id").agg(F.max("request_id").alias("request_id"), F.max("job_name").alias("job_name"))
    known = requests.select("request_id").where(F.col("request_id").isNotNull()).distinct()
    seen = events.select("request_id").where(F.col("request_id").isNotNull()).distinct()
    with_run = launched.join(seen.withColumn("has_run", F.lit(True)), "request_id", "left")
    per_launch = with_run.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("launched"),
        F.count_if(F.col("has_run").isNotNull()).alias("with_run"),
    )
    orphans = runs.join(known, "request_id", "left_anti").groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs_without_request")
    )
    run_jobs = runs.select("job_name").distinct()
    jobs = launched.select("job_name").union(run_jobs).distinct()
    out = jobs.join(per_launch, "job_name", "left").join(orphans, "job_name", "left")
    return out.select(
        "job_name",
        F.coalesce("launched", F.lit(0)).cast("bigint").alias("launched"),
        F.coalesce("with_run", F.lit(0)).cast("bigint").alias("with_run"),
        F.coalesce("runs_without_request", F.lit(0)).cast("bigint").alias("runs_without_request"),
    )


# ---------------------------------------------------------------- day exports


def exported_days(defaults: DataFrame, events: DataFrame, table: str) -> DataFrame:
    """Days of ``table`` exported by a request whose run ended in SUCCEEDED.

    ``defaults`` are complete requests. One row per ``(snapshot_day, run_id)`` with the run's
    SUCCEEDED time; tables are compared lower-cased, the key must be ``snapshot_day`` in any
    case and the value a real ``YYYY-MM-DD`` date.
    """
    name = F.lower(F.concat_ws(".", F.col("schema_name"), F.col("table_name")))
    day = F.try_to_date(F.col("partition_value"), "yyyy-MM-dd")
    requests = (
        defaults.where(
            F.col("snapshot")
            & (name == table.lower())
            & (F.lower(F.col("partition_key")) == "snapshot_day")
        )
        .withColumn("snapshot_day", day)
        .where(F.col("snapshot_day").isNotNull() & (F.date_format("snapshot_day", "yyyy-MM-dd") == F.col("partition_value")))
        .select("request_id", "snapshot_day")
    )
    succeeded = run_summary(events).where(F.col("outcome") == "SUCCEEDED").select(
        "request_id", "run_id", "succeeded_at"
    )
    return requests.join(succeeded, "request_id", "inner").select(
        F.lit(table.lower()).alias("table_name"), "snapshot_day", "run_id", "succeeded_at"
    )



def export_gaps(
    spark: SparkSession,
    defaults: DataFrame,
    events: DataFrame,
    tables: list[str],
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Days in the span that no successful day export covers, per table."""
    table_days = spark.createDataFrame([(t.lower(),) for t in tables], "table_name string").select(
        "table_name", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("day")
    )
    done = None
    for table in tables:
        part = exported_days(defaults, events, table).select("table_name", F.col("snapshot_day").alias("day"))
        done = part if done is None else done.union(part)
    return table_days.join(done.distinct(), ["table_name", "day"], "left_anti")


def export_gap_ranges(gaps: DataFrame) -> DataFrame:
    """Missing export days merged into contiguous ranges per table, ready to become backfills.

    ``gaps`` has ``table_name`` and ``day``. A run of consecutive days shares the value
    ``day - row number``, the classic gaps-and-islands key, so one window over at most one row
    per table and calendar day finds the ranges.
    """
    order = Window.partitionBy("table_name").orderBy("day")
    islands = gaps.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(order)))
    return islands.groupBy("table_name", "island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")
    ).drop("island")


def export_freshness(
    spark: SparkSession, defaults: DataFrame, events: DataFrame, tables: list[str], span_end: dt.date
) -> DataFrame:
    """Latest exported day per table and how many days it lags ``span_end``."""
    done = None
    for table in tables:
        part = exported_days(defaults, events, table)
        done = part if done is None else done.union(part)
    latest = done.groupBy("table_name").agg(
        F.max("snapshot_day").alias("last_exported_day"),
        F.max("succeeded_at").alias("last_success_at"),
    )
    names = spark.createDataFrame([(t.lower(),) for t in tables], "table_name string")
    out = names.join(latest, "table_name", "left")
    return out.select(
        "table_name",
        "last_exported_day",
        "last_success_at",
        F.datediff(F.lit(span_end), F.col("last_exported_day")).cast("int").alias("days_behind"),
    )


def late_rows_needing_reunload(
    snapshots: DataFrame, defaults: DataFrame, events: DataFrame, table: str
) -> DataFrame:
    """Exported days that received warehouse rows after their last successful export.

    The per-day export table has at most one row per calendar day, so it is broadcast after a
    size check; the snapshot table is scanned once and counted with partial aggregation.
    """
    last_export = exported_days(defaults, events, table).groupBy("snapshot_day").agg(
        F.max("succeeded_at").alias("last_export_at")
    )
    late = snapshots.select("snapshot_day", "loaded_at").join(
        broadcast_if_small(last_export), "snapshot_day", "inner"
    ).where(F.col("loaded_at") > F.col("last_export_at"))
    return late.groupBy("snapshot_day", "last_export_at").agg(F.count(F.lit(1)).alias("late_rows")).select(
        "snapshot_day", "last_export_at", "late_rows"
    )


def export_latency(defaults: DataFrame, events: DataFrame, tables: list[str]) -> DataFrame:
    """Per table and exported day: hours from the end of that UTC day to its first successful export.

    A negative value means the day was exported before it was over (an early partial copy).
    """
    done = None
    for table in tables:
        part = exported_days(defaults, events, table)
        done = part if done is None else done.union(part)
    first = done.groupBy("table_name", "snapshot_day").agg(
        F.min("succeeded_at").alias("first_success_at"), F.count(F.lit(1)).alias("successful_runs")
    )
    day_end_micros = (F.unix_date(F.col("snapshot_day")) + 1).cast("bigint") * F.lit(86_400_000_000)
    return first.select(
        "table_name",
        "snapshot_day",
        "first_success_at",
        "successful_runs",
        ((F.unix_micros("first_success_at") - day_end_micros) / F.lit(3_600_000_000.0)).alias("latency_hours"),
    )


# Error classes of failed attempts, tried in this order; the first pattern that matches names it.
ERROR_CLASSES = [
    ("missing_column", r"ERROR: column .* does not exist"),
    ("bad_day_value", r"invalid input syntax for type date"),
    ("source_read", r"^Source read failed"),
    ("unset_default", r"TypeError: cannot concatenate"),
    ("default_day", r"has no attribute 'now'"),
    ("bad_table_name", r"IndexError: list index out of range"),
    ("bad_mode", r"unknown save mode"),
    ("target_exists", r"[Pp]ath already exists"),
    ("out_of_memory", r"OutOfMemoryError"),
    ("timeout", r"^Timeout"),
]


def error_class(message: Column) -> Column:
    out = F.lit("other")
    for name, pattern in reversed(ERROR_CLASSES):
        out = F.when(message.rlike(pattern), name).otherwise(out)
    return out


def run_error_classes(events: DataFrame) -> DataFrame:
    """Failed attempts per job and error class, with when each class was seen and an example.

    An attempt counts once per class even when its error event was delivered twice. The
    example is the smallest redacted message of the class, so it is stable and holds no
    password.
    """
    errors = events.where(F.col("error_message").isNotNull()).select(
        "job_name",
        "run_id",
        "attempt",
        "event_time",
        error_class(F.col("error_message")).alias("error_class"),
        redact_passwords("error_message").alias("message"),
    )
    return errors.groupBy("job_name", "error_class").agg(
        F.count_distinct("run_id", "attempt").alias("failed_attempts"),
        F.count_distinct("run_id").alias("runs"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.min("message").alias("example"),
    )


# ---------------------------------------------------------------- counters


COUNTERS = {
    "handler_invocations": ("Lambda-ETL", "Invocation count"),
    "job_invocations": ("Glue-ETL", "Invocation count"),
    "job_errors": ("Glue-ETL", "Invocation errors"),
}


def invocation_counter_rollup(points: DataFrame) -> DataFrame:
    """Hourly totals per namespace, metric and table; every stored point counts."""
    return points.groupBy("namespace", "metric_name", "table_name", utc_hour("metric_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("metric_value").alias("value_sum")
    )


def counter_reconciliation(requests: DataFrame, points: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day: requests received, counter totals and runs started or failed.

    Each source is reduced to one row per day before the union, so the final grouping sees
    only a few rows per day.
    """
    zero = F.lit(0).cast("bigint")
    zero_d = F.lit(0.0)
    req = (
        requests.dropDuplicates(["request_id"])
        .groupBy(utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("day", "requests", zero_d.alias("h"), zero_d.alias("j"), zero_d.alias("e"), zero.alias("s"), zero.alias("f"))
    )
    sums = []
    for name in ("handler_invocations", "job_invocations", "job_errors"):
        namespace, metric = COUNTERS[name]
        sums.append(
            F.sum(
                F.when((F.col("namespace") == namespace) & (F.col("metric_name") == metric), F.col("metric_value")).otherwise(0.0)
            ).alias(name)
        )
    counted = (
        points.groupBy(utc_date("metric_ts").alias("day"))
        .agg(*sums)
        .select("day", zero.alias("requests"), F.col("handler_invocations").alias("h"),
                F.col("job_invocations").alias("j"), F.col("job_errors").alias("e"), zero.alias("s"), zero.alias("f"))
    )
    summary = run_summary(events)
    started = (
        summary.where(F.col("first_started_at").isNotNull())
        .groupBy(utc_date("first_started_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("s"))
        .select("day", zero.alias("requests"), zero_d.alias("h"), zero_d.alias("j"), zero_d.alias("e"), "s", zero.alias("f"))
    )
    failed = (
        summary.where(F.col("outcome").isin(*FAILED_STATES))
        .groupBy(utc_date("outcome_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("f"))
        .select("day", zero.alias("requests"), zero_d.alias("h"), zero_d.alias("j"), zero_d.alias("e"), zero.alias("s"), "f")
    )
    total = (
        req.unionByName(counted)
        .unionByName(started)
        .unionByName(failed)
        .groupBy("day")
        .agg(
            F.sum("requests").cast("bigint").alias("requests"),
            F.sum("h").alias("handler_invocations"),
            F.sum("j").alias("job_invocations"),
            F.sum("e").alias("job_errors"),
            F.sum("s").cast("bigint").alias("runs_started"),
            F.sum("f").cast("bigint").alias("runs_failed"),
        )
    )
    nonzero = (
        (F.col("requests") != 0)
        | (F.col("handler_invocations") != 0)
        | (F.col("job_invocations") != 0)
        | (F.col("job_errors") != 0)
        | (F.col("runs_started") != 0)
        | (F.col("runs_failed") != 0)
    )
    return total.where(nonzero)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_RUNS_CTE = """
WITH ev AS (SELECT DISTINCT run_id, request_id, job_name, attempt, job_run_state, event_time FROM run_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC,
      CASE WHEN job_run_state IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN 1 ELSE 0 END DESC,
      event_time DESC,
      CASE job_run_state WHEN 'STOPPING' THEN 3 WHEN 'RUNNING' THEN 2 WHEN 'STARTING' THEN 1 ELSE 0 END DESC) AS rn
  FROM ev),
runs AS (
  SELECT r.run_id, max(e.request_id) AS request_id, max(e.job_name) AS job_name,
         count(DISTINCT e.attempt) AS attempts,
         any_value(r.job_run_state) FILTER (WHERE r.rn = 1) AS state,
         any_value(r.event_time) FILTER (WHERE r.rn = 1) AS state_time
  FROM ranked r JOIN ev e USING (run_id) GROUP BY r.run_id),
outcomes AS (
  SELECT *, CASE WHEN state IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN state ELSE 'UNFINISHED' END AS outcome
  FROM runs)
"""

LATEST_RUN_STATE_SQL = """
WITH ev AS (SELECT DISTINCT run_id, request_id, job_name, attempt, job_run_state, event_time FROM run_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC,
      CASE WHEN job_run_state IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN 1 ELSE 0 END DESC,
      event_time DESC,
      CASE job_run_state WHEN 'STOPPING' THEN 3 WHEN 'RUNNING' THEN 2 WHEN 'STARTING' THEN 1 ELSE 0 END DESC) AS rn
  FROM ev)
SELECT run_id, max(request_id) AS request_id, max(job_name) AS job_name,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       max(job_run_state) FILTER (WHERE rn = 1) AS state,
       max(event_time) FILTER (WHERE rn = 1) AS state_time
FROM ranked GROUP BY run_id
"""

RUN_FAILURE_BREAKDOWN_SQL = _RUNS_CTE + """
SELECT job_name, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE outcome IN ('FAILED','TIMEOUT')) AS failed,
       count(*) FILTER (WHERE outcome = 'STOPPED') AS stopped,
       count(*) FILTER (WHERE outcome = 'UNFINISHED') AS unfinished
FROM outcomes GROUP BY job_name
"""

TOP_FAILING_TABLES_SQL = _RUNS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY failed_runs DESC, job_name) AS INTEGER) AS rank, job_name, failed_runs
FROM (SELECT job_name, count(*) AS failed_runs FROM outcomes WHERE outcome IN ('FAILED','TIMEOUT') GROUP BY job_name)
ORDER BY failed_runs DESC, job_name LIMIT 10
"""

RUN_DURATIONS_SQL = """
WITH ev AS (SELECT DISTINCT run_id, job_name, attempt, job_run_state, event_time FROM run_events),
a AS (
  SELECT run_id, attempt, max(job_name) AS job_name,
         min(event_time) FILTER (WHERE job_run_state = 'STARTING') AS started_at,
         arg_max(job_run_state, event_time) FILTER (WHERE job_run_state IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED')) AS final_state,
         max(event_time) FILTER (WHERE job_run_state IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED')) AS finished_at
  FROM ev GROUP BY run_id, attempt)
SELECT run_id, CAST(attempt AS INTEGER) AS attempt, job_name, final_state, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM a WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
"""

RETRY_OUTCOMES_SQL = """
WITH ev AS (SELECT DISTINCT run_id, job_name, attempt, job_run_state FROM run_events),
r AS (
  SELECT run_id, max(job_name) AS job_name,
         bool_or(attempt = 0 AND job_run_state IN ('FAILED','TIMEOUT')) AS first_failed,
         bool_or(attempt = 1) AS retried,
         bool_or(attempt = 1 AND job_run_state = 'SUCCEEDED') AS recovered
  FROM ev GROUP BY run_id)
SELECT job_name, count(*) AS first_attempt_failures, count(*) FILTER (WHERE retried) AS retried,
       count(*) FILTER (WHERE recovered) AS recovered
FROM r WHERE first_failed GROUP BY job_name
"""

CONCURRENT_RUN_CONFLICTS_SQL = """
WITH s AS (SELECT run_id, max(job_name) AS job_name, min(event_time) AS s, max(event_time) AS e
           FROM run_events GROUP BY run_id)
SELECT a.job_name, a.run_id AS run_a, b.run_id AS run_b,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_seconds
FROM s a JOIN s b ON a.job_name = b.job_name AND a.run_id < b.run_id AND a.s < b.e AND b.s < a.e
"""

INVOCATION_COUNTER_ROLLUP_SQL = """
SELECT namespace, metric_name, table_name, date_trunc('hour', metric_ts) AS hour,
       count(*) AS points, sum(metric_value) AS value_sum
FROM metric_points GROUP BY ALL
"""

REQUEST_RUN_RECONCILIATION_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests),
launched AS (
  SELECT request_id, prefixed_table_name || '_ExtractToDataLake' AS job_name FROM req
  WHERE prefixed_table_name IS NOT NULL AND s3_file_path IS NOT NULL AND jdbc_url IS NOT NULL AND role_arn IS NOT NULL),
runs AS (SELECT run_id, max(request_id) AS request_id, max(job_name) AS job_name FROM run_events GROUP BY run_id),
jobs AS (SELECT job_name FROM launched UNION SELECT job_name FROM runs),
l AS (SELECT job_name, count(*) AS launched,
             count(*) FILTER (WHERE request_id IN (SELECT request_id FROM run_events WHERE request_id IS NOT NULL)) AS with_run
      FROM launched GROUP BY job_name),
o AS (SELECT job_name, count(*) AS runs_without_request FROM runs
      WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM unload_requests WHERE request_id IS NOT NULL)
      GROUP BY job_name)
SELECT jobs.job_name, coalesce(l.launched, 0) AS launched, coalesce(l.with_run, 0) AS with_run,
       coalesce(o.runs_without_request, 0) AS runs_without_request
FROM jobs LEFT JOIN l USING (job_name) LEFT JOIN o USING (job_name)
"""

_OUTCOMES_CTE = """
WITH ev AS (SELECT DISTINCT run_id, request_id, job_name, attempt, job_run_state, event_time FROM run_events),
top AS (SELECT run_id, arg_max(job_run_state, (attempt, CASE WHEN job_run_state IN
          ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN 1 ELSE 0 END, event_time)) AS st,
          arg_max(event_time, (attempt, CASE WHEN job_run_state IN
          ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN 1 ELSE 0 END, event_time)) AS st_time,
          max(request_id) AS request_id,
          max(event_time) FILTER (WHERE job_run_state = 'SUCCEEDED') AS succeeded_at,
          min(event_time) FILTER (WHERE job_run_state = 'STARTING') AS first_start
        FROM ev GROUP BY run_id),
outcomes AS (SELECT *, CASE WHEN st IN ('SUCCEEDED','FAILED','TIMEOUT','STOPPED') THEN st ELSE 'UNFINISHED' END AS outcome
             FROM top)
"""

_EXPORTED_CTE = r"""
, req AS (SELECT DISTINCT ON (request_id) * FROM unload_requests),
ok AS (SELECT * FROM req WHERE prefixed_table_name IS NOT NULL AND s3_file_path IS NOT NULL AND jdbc_url IS NOT NULL
         AND role_arn IS NOT NULL AND regexp_full_match(prefixed_table_name, '[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*')
         AND snapshot_yn IN ('y', 'Y')
         AND (file_format IS NULL OR lower(file_format) IN ('csv', 'orc', 'parquet'))
         AND (write_mode IS NULL OR lower(write_mode) IN ('append','overwrite','ignore','error','errorifexists','default'))
         AND (day_partition_key IS NULL OR regexp_full_match(day_partition_key, '[A-Za-z_][A-Za-z0-9_]*'))
         AND NOT (day_partition_value IS NOT NULL AND (day_partition_value IN ('', '.', '..')
              OR contains(day_partition_value, '/') OR contains(day_partition_value, '\')))),
days AS (SELECT request_id, lower(prefixed_table_name) AS table_name,
                coalesce(day_partition_value, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d')) AS v
         FROM ok WHERE lower(coalesce(day_partition_key, 'snapshot_day')) = 'snapshot_day'),
exported AS (SELECT d.table_name, CAST(d.v AS DATE) AS day, o.succeeded_at
             FROM days d JOIN outcomes o USING (request_id)
             WHERE o.outcome = 'SUCCEEDED' AND regexp_full_match(d.v, '\d{4}-\d{2}-\d{2}') AND try_cast(d.v AS DATE) IS NOT NULL)
"""

EXPORT_GAPS_SQL = _OUTCOMES_CTE + _EXPORTED_CTE + """
SELECT t.table_name, CAST(c.day AS DATE) AS day
FROM (VALUES ('demo_master.orders'), ('demo_master.payments')) t(table_name),
     generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY) c(day)
WHERE NOT EXISTS (SELECT 1 FROM exported e WHERE e.table_name = t.table_name AND e.day = CAST(c.day AS DATE))
"""

EXPORT_FRESHNESS_SQL = _OUTCOMES_CTE + _EXPORTED_CTE + """
SELECT t.table_name, max(e.day) AS last_exported_day, max(e.succeeded_at) AS last_success_at,
       CAST(DATE '2026-06-30' - max(e.day) AS INTEGER) AS days_behind
FROM (VALUES ('demo_master.orders'), ('demo_master.payments')) t(table_name)
LEFT JOIN exported e USING (table_name) GROUP BY t.table_name
"""

LATE_ROWS_NEEDING_REUNLOAD_SQL = _OUTCOMES_CTE + _EXPORTED_CTE + """
, last AS (SELECT day, max(succeeded_at) AS last_export_at FROM exported
           WHERE table_name = 'demo_master.orders' GROUP BY day)
SELECT l.day AS snapshot_day, l.last_export_at, count(*) AS late_rows
FROM last l JOIN order_snapshots o ON o.snapshot_day = l.day AND o.loaded_at > l.last_export_at
GROUP BY ALL
"""

COUNTER_RECONCILIATION_SQL = _OUTCOMES_CTE + """
, r AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
        FROM (SELECT DISTINCT ON (request_id) * FROM unload_requests) GROUP BY 1),
m AS (SELECT CAST(metric_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             sum(metric_value) FILTER (WHERE namespace = 'Lambda-ETL' AND metric_name = 'Invocation count') AS h,
             sum(metric_value) FILTER (WHERE namespace = 'Glue-ETL' AND metric_name = 'Invocation count') AS j,
             sum(metric_value) FILTER (WHERE namespace = 'Glue-ETL' AND metric_name = 'Invocation errors') AS e
      FROM metric_points GROUP BY 1),
s AS (SELECT CAST(first_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM outcomes
      WHERE first_start IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(st_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM outcomes
      WHERE outcome IN ('FAILED', 'TIMEOUT') GROUP BY 1),
d AS (SELECT day FROM r UNION SELECT day FROM m UNION SELECT day FROM s UNION SELECT day FROM f)
SELECT * FROM (
  SELECT d.day, coalesce(r.n, 0) AS requests, coalesce(m.h, 0) AS handler_invocations,
         coalesce(m.j, 0) AS job_invocations, coalesce(m.e, 0) AS job_errors,
         coalesce(s.n, 0) AS runs_started, coalesce(f.n, 0) AS runs_failed
  FROM d LEFT JOIN r USING (day) LEFT JOIN m USING (day) LEFT JOIN s USING (day) LEFT JOIN f USING (day))
WHERE requests <> 0 OR handler_invocations <> 0 OR job_invocations <> 0 OR job_errors <> 0
   OR runs_started <> 0 OR runs_failed <> 0
"""

EXPORT_LATENCY_SQL = _OUTCOMES_CTE + _EXPORTED_CTE + """
SELECT table_name, day AS snapshot_day, min(succeeded_at) AS first_success_at, count(*) AS successful_runs,
       (epoch_us(min(succeeded_at)) - epoch_us(day + INTERVAL 1 DAY)) / 3600e6 AS latency_hours
FROM exported WHERE table_name IN ('demo_master.orders', 'demo_master.payments') GROUP BY table_name, day
"""

EXPORT_GAP_RANGES_SQL = (
    "SELECT table_name, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM ("
    "SELECT *, day - CAST(row_number() OVER (PARTITION BY table_name ORDER BY day) AS INTEGER) AS island FROM ("
    + EXPORT_GAPS_SQL
    + ")) GROUP BY table_name, island"
)

EXPORT_THROUGHPUT_SQL = f"""
WITH totals AS (
  SELECT job_name, count(*) AS attempts, count(*) FILTER (reports.run_id IS NULL) AS unreported,
         coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
         coalesce(sum(bytes_written), 0)::BIGINT AS bytes_written,
         coalesce(sum(duration_seconds::DECIMAL(20, 6)) FILTER (reports.run_id IS NOT NULL), 0)::DOUBLE AS busy_seconds
  FROM ({RUN_DURATIONS_SQL}) AS durations
  LEFT JOIN (SELECT DISTINCT ON (run_id, attempt) run_id, attempt, rows_written, bytes_written FROM run_outputs) AS reports
    USING (run_id, attempt)
  WHERE final_state = 'SUCCEEDED' GROUP BY job_name
)
SELECT *, rows_written::DOUBLE / nullif(busy_seconds, 0) AS rows_per_second,
       bytes_written::DOUBLE / nullif(busy_seconds, 0) AS bytes_per_second
FROM totals
"""
