"""Ready-to-run jobs over a folder of tables stored as ``<tables_dir>/<name>.parquet``.

Each job takes ``(spark, tables_dir)`` plus keyword settings, reads the tables it needs and
returns a DataFrame; jobs that write to the lake use a new folder under the session's
``spark.checkpoint.dir`` unless given a ``lake_root``. The warehouse behind the unload jobs
serves ``demo_master.orders`` from ``order_snapshots`` and ``demo_master.payments`` from
``payment_rows``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.secrets import redact_passwords
from lakeshift.operators import batch as batch_ops
from lakeshift.operators import catalog, lake_listing, models, reconcile, runs, snapshots
from lakeshift.operators import unload as unload_ops
from lakeshift.operators.merge import merge_current_orders as merge_days
from lakeshift.plans import requests as req
from lakeshift.session import scratch_dir
from lakeshift.sinks import writers
from lakeshift.sources.warehouse import Warehouse

# Warehouse tables and the stored tables that hold them.
WAREHOUSE_TABLES = {"demo_master.orders": "order_snapshots", "demo_master.payments": "payment_rows"}
ORDERS = "demo_master.orders"
PAYMENTS = "demo_master.payments"
# The span the request and run history covers.
SPAN_FIRST = dt.date(2026, 1, 1)
SPAN_LAST = dt.date(2026, 6, 30)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse tables the unload jobs export, served from the stored tables."""
    return Warehouse.from_files(spark, tables_dir, WAREHOUSE_TABLES)


def _lake(spark: SparkSession, lake_root: str | None, name: str) -> str:
    return lake_root or scratch_dir(spark, name)


# ---------------------------------------------------------------- requests


def request_dedup(spark, tables_dir):
    """One row per request id: repeated deliveries of a request event are dropped."""
    return req.dedup_requests(table(spark, tables_dir, "unload_requests"))


def request_validation(spark, tables_dir, quarantine_path: str | None = None):
    """Check every request; rejected ones go to a quarantine table with their reason."""
    requests = table(spark, tables_dir, "unload_requests")
    req.quarantine_rejected(requests, quarantine_path or scratch_dir(spark, "quarantine"))
    return req.validate_requests(requests)


def request_issues(spark, tables_dir):
    """Every check each request fails, so a sender can fix a request in one go."""
    return req.request_issues(table(spark, tables_dir, "unload_requests"))


def request_defaults(spark, tables_dir):
    """Every valid request completed with its defaults, names split and case normalized."""
    return req.request_defaults(table(spark, tables_dir, "unload_requests"))


def target_path_resolution(spark, tables_dir):
    """The lake directory each valid request writes to, with day labels escaped."""
    return req.target_path_resolution(table(spark, tables_dir, "unload_requests"))


def unload_request_handler(spark, tables_dir, counters_path: str | None = None, start=None):
    """The handler's decision per request: launch a named export job or reject it.

    The counter points of the invocations and rejections are stored at ``counters_path``. ``start`` runs the jobs: it
    is called once with a row for each launch, as :func:`lakeshift.plans.requests.job_launches` gives them.
    """
    requests = table(spark, tables_dir, "unload_requests")
    req.handler_counters(requests).write.mode("append").parquet(counters_path or scratch_dir(spark, "handler-counters"))
    if start is not None:
        start(req.job_launches(requests))
    return req.handle_requests(requests)


def handler_counter_points(spark, tables_dir):
    """The counter points the request handler emits: one invocation per request, one error per rejection."""
    return req.handler_counters(table(spark, tables_dir, "unload_requests"))


def job_name_registry(spark, tables_dir):
    """Export job names in order of first appearance, flagged beyond the 25-job quota."""
    return req.job_name_registry(table(spark, tables_dir, "unload_requests"))


def duplicate_append_risk(spark, tables_dir):
    """Lake targets that two or more append requests write to, storing rows twice."""
    return req.duplicate_append_risk(table(spark, tables_dir, "unload_requests"))


def backfill_plan(spark, tables_dir):
    """What each valid day request would do against the listed lake: write, append, replace, skip or fail."""
    return req.backfill_plan(table(spark, tables_dir, "unload_requests"), table(spark, tables_dir, "lake_objects"))


def secret_redaction(spark, tables_dir):
    """Every stored JDBC URL and run error message, with passwords masked."""
    requests = req.dedup_requests(table(spark, tables_dir, "unload_requests")).where(F.col("jdbc_url").isNotNull())
    events = (
        table(spark, tables_dir, "run_events")
        .where(F.col("error_message").isNotNull())
        .dropDuplicates(["run_id", "attempt", "job_run_state"])
    )
    from_requests = requests.select(
        F.lit("request").alias("kind"),
        F.col("request_id").cast("string").alias("record_id"),
        redact_passwords("jdbc_url").alias("redacted_text"),
    )
    from_events = events.select(
        F.lit("run_event").alias("kind"),
        F.concat_ws(":", "run_id", F.col("attempt").cast("string"), "job_run_state").alias("record_id"),
        redact_passwords("error_message").alias("redacted_text"),
    )
    return from_requests.unionByName(from_events)


# ---------------------------------------------------------------- runs and counters


def latest_run_state(spark, tables_dir):
    """The current state of every export run, from its state-change events."""
    return runs.latest_run_state(table(spark, tables_dir, "run_events"))


def run_durations(spark, tables_dir):
    """Start-to-final duration of every finished attempt of every run."""
    return runs.run_durations(table(spark, tables_dir, "run_events"))


def export_throughput(spark, tables_dir):
    """Rows and bytes per second that each job's successful attempts wrote."""
    return runs.export_throughput(table(spark, tables_dir, "run_events"), table(spark, tables_dir, "run_outputs"))


def run_failure_breakdown(spark, tables_dir):
    """Runs per job by outcome: succeeded, failed, stopped or unfinished."""
    return runs.run_failure_breakdown(table(spark, tables_dir, "run_events"))


def retry_outcomes(spark, tables_dir):
    """Per job: failed first attempts, how many were retried, how many the retry recovered."""
    return runs.retry_outcomes(table(spark, tables_dir, "run_events"))


def run_error_classes(spark, tables_dir):
    """Failed attempts per job and error class, with when each class was seen."""
    return runs.run_error_classes(table(spark, tables_dir, "run_events"))


def top_failing_tables(spark, tables_dir, top_n: int = 10):
    """The jobs with the most failed or timed-out runs, ranked."""
    return runs.top_failing_tables(table(spark, tables_dir, "run_events"), top_n)


def approx_run_duration_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile attempt duration per job."""
    return runs.approx_run_duration_quantiles(table(spark, tables_dir, "run_events"))


def concurrent_run_conflicts(spark, tables_dir):
    """Pairs of runs of one job that were active at the same time."""
    return runs.concurrent_run_conflicts(table(spark, tables_dir, "run_events"))


def run_failure_model(spark, tables_dir):
    """Failure probability of every launched request, from a model trained on earlier runs."""
    return models.run_failure_model(table(spark, tables_dir, "unload_requests"), table(spark, tables_dir, "run_events"))


def run_duration_forecast(spark, tables_dir):
    """Per job: a time-weighted forecast of the next run's duration and a timeout suggestion."""
    return models.run_duration_forecast(table(spark, tables_dir, "run_events"))


def request_run_reconciliation(spark, tables_dir):
    """Launched requests matched to the runs they started, and runs no request explains."""
    requests = table(spark, tables_dir, "unload_requests")
    launched = req.handle_requests(requests).where(F.col("launched")).select("request_id", "job_name")
    return runs.request_run_reconciliation(launched, table(spark, tables_dir, "run_events"), requests)


def export_gaps(spark, tables_dir, tables=(ORDERS, PAYMENTS), first=SPAN_FIRST, last=SPAN_LAST):
    """Days of each table in the span that no successful day export covers."""
    defaults = req.request_defaults(table(spark, tables_dir, "unload_requests"))
    return runs.export_gaps(spark, defaults, table(spark, tables_dir, "run_events"), list(tables), first, last)


def export_gap_ranges(spark, tables_dir, tables=(ORDERS, PAYMENTS), first=SPAN_FIRST, last=SPAN_LAST):
    """Missing export days per table as contiguous ranges, one backfill request each."""
    return runs.export_gap_ranges(export_gaps(spark, tables_dir, tables, first, last))


def export_freshness(spark, tables_dir, tables=(ORDERS, PAYMENTS), span_end=SPAN_LAST):
    """The latest successfully exported day per table, and how far it lags the span's end."""
    defaults = req.request_defaults(table(spark, tables_dir, "unload_requests"))
    return runs.export_freshness(spark, defaults, table(spark, tables_dir, "run_events"), list(tables), span_end)


def export_latency(spark, tables_dir, tables=(ORDERS, PAYMENTS)):
    """Hours from the end of each exported day to its first successful export."""
    defaults = req.request_defaults(table(spark, tables_dir, "unload_requests"))
    return runs.export_latency(defaults, table(spark, tables_dir, "run_events"), list(tables))


def late_rows_needing_reunload(spark, tables_dir, source=ORDERS):
    """Exported days that received warehouse rows after their last successful export."""
    defaults = req.request_defaults(table(spark, tables_dir, "unload_requests"))
    return runs.late_rows_needing_reunload(
        warehouse(spark, tables_dir).read(source), defaults, table(spark, tables_dir, "run_events"), source
    )


def invocation_counter_rollup(spark, tables_dir):
    """Counter points rolled up to hourly totals per namespace, metric and table."""
    return runs.invocation_counter_rollup(table(spark, tables_dir, "metric_points"))


def counter_reconciliation(spark, tables_dir):
    """Per UTC day: requests received, counter totals and runs started or failed."""
    return runs.counter_reconciliation(
        table(spark, tables_dir, "unload_requests"),
        table(spark, tables_dir, "metric_points"),
        table(spark, tables_dir, "run_events"),
    )


# ---------------------------------------------------------------- lake listing


def mixed_layout_guard(spark, tables_dir):
    """Lake tables that mix a full copy with day directories, or several keys."""
    return lake_listing.mixed_layout_guard(table(spark, tables_dir, "lake_objects"))


def lake_partition_listing(spark, tables_dir):
    """Every day directory with its decoded day value, data files, bytes and last change."""
    return lake_listing.lake_partition_listing(table(spark, tables_dir, "lake_objects"))


def lake_small_files_report(spark, tables_dir):
    """Day directories and table roots holding two or more small data files."""
    return lake_listing.lake_small_files_report(table(spark, tables_dir, "lake_objects"))


def lake_compaction_plan(spark, tables_dir):
    """What rewriting each flagged directory's small files into larger ones would give."""
    return lake_listing.lake_compaction_plan(table(spark, tables_dir, "lake_objects"))


def lake_cleanup_candidates(spark, tables_dir):
    """Leftovers of failed or aborted writes that can be deleted from the lake."""
    return lake_listing.lake_cleanup_candidates(table(spark, tables_dir, "lake_objects"))


def retention_candidates(spark, tables_dir, today=SPAN_LAST):
    """Day directories older than their table's retention window, with the bytes they hold."""
    return lake_listing.retention_candidates(
        table(spark, tables_dir, "lake_objects"), table(spark, tables_dir, "retention_settings"), today
    )


def lake_storage_by_table(spark, tables_dir):
    """Objects and bytes per root, schema, format, table and storage class."""
    return lake_listing.lake_storage_by_table(table(spark, tables_dir, "lake_objects"))


def lake_export_drift(spark, tables_dir):
    """Day directories in the lake listing against day targets of requests whose run succeeded."""
    requests = table(spark, tables_dir, "unload_requests")
    targets = req.resolve_targets(req.request_defaults(requests)).where(F.col("is_day"))
    succeeded = runs.run_summary(table(spark, tables_dir, "run_events")).where(F.col("outcome") == "SUCCEEDED")
    exported = targets.join(succeeded.select("request_id").distinct(), "request_id", "left_semi")
    return lake_listing.lake_export_drift(table(spark, tables_dir, "lake_objects"), exported)


# ---------------------------------------------------------------- source checks


def partition_row_counts(spark, tables_dir):
    """Rows and distinct orders a day unload of each snapshot day would copy."""
    return snapshots.partition_row_counts(warehouse(spark, tables_dir).read(ORDERS))


def source_duplicate_rows(spark, tables_dir):
    """Rows stored more than once in the source, which every copy repeats."""
    return snapshots.source_duplicate_rows(warehouse(spark, tables_dir).read(ORDERS))


def hot_key_skew_report(spark, tables_dir, top_n: int = 10):
    """The customers holding the most snapshot rows, with their share."""
    return snapshots.hot_key_skew_report(warehouse(spark, tables_dir).read(ORDERS), "customer_id", top_n)


def approx_distinct_customers_per_day(spark, tables_dir):
    """Estimated distinct customers in each day's snapshot, within one percent."""
    return snapshots.approx_distinct_per_day(warehouse(spark, tables_dir).read(ORDERS))


def orphan_payments(spark, tables_dir):
    """Payments whose order is null or unknown to the orders table."""
    wh = warehouse(spark, tables_dir)
    return snapshots.orphan_payments(wh.read(PAYMENTS), wh.read(ORDERS))


def snapshot_change_capture(spark, tables_dir):
    """Inserts, updates and deletes per order between consecutive daily snapshots."""
    return snapshots.snapshot_change_capture(warehouse(spark, tables_dir).read(ORDERS))


def order_status_history(spark, tables_dir):
    """Validity intervals of each order's status, from its daily snapshots."""
    return snapshots.order_status_history(warehouse(spark, tables_dir).read(ORDERS))


def csv_default_damage_report(spark, tables_dir):
    """Values a default-option CSV copy of the orders table would alter or split."""
    return snapshots.csv_default_damage_report(warehouse(spark, tables_dir).read(ORDERS))


def partition_volume_anomalies(spark, tables_dir):
    """Days whose row count departs from the trailing normal volume."""
    return snapshots.partition_volume_anomalies(warehouse(spark, tables_dir).read(ORDERS))


def csv_type_compatibility(spark, tables_dir):
    """Whether CSV output can carry each catalog column, and why not."""
    return catalog.csv_type_compatibility(table(spark, tables_dir, "source_columns"))


def schema_drift_report(spark, tables_dir):
    """Days on which tables gained columns, with column counts before and after."""
    return catalog.schema_drift_report(table(spark, tables_dir, "source_columns"))


# ---------------------------------------------------------------- scans and slices


def scan_full_table(spark, tables_dir, source=ORDERS):
    """Every row and column of a source table, with its own schema and column order."""
    return warehouse(spark, tables_dir).read(source)


def filter_partition_equals(spark, tables_dir, source=PAYMENTS, key="booked_on", value="2026-03-31"):
    """The rows whose key equals a value read as the key's type."""
    return unload_ops.filter_partition_equals(warehouse(spark, tables_dir).read(source), key, value)


def sort_partition_key(spark, tables_dir, source=ORDERS, key="snapshot_day", first="2026-03-29", last="2026-03-31"):
    """A slice of days ordered by its day key."""
    df = warehouse(spark, tables_dir).read(source)
    day = F.col(key)
    sliced = df.where(day.between(F.lit(dt.date.fromisoformat(first)), F.lit(dt.date.fromisoformat(last))))
    return unload_ops.sort_partition_key(sliced, key)


# ---------------------------------------------------------------- sinks


def _round_trip(spark, df, file_format, options_write=None, options_read=None, name="sink"):
    path = scratch_dir(spark, name)
    writers.write_frame(df, path, file_format, "overwrite", options_write)
    return writers.read_files(spark, path, file_format, df.schema, options_read)


def sink_csv(spark, tables_dir, source=ORDERS):
    """Default-option CSV copy of a table, read back with the source schema."""
    df = warehouse(spark, tables_dir).read(source)
    return _round_trip(spark, df, "csv", None, None, "sink-csv")


def sink_csv_lossless(spark, tables_dir, source=ORDERS):
    """A table written as lossless CSV and read back with the source schema."""
    df = warehouse(spark, tables_dir).read(source)
    return _round_trip(spark, df, "csv", writers.LOSSLESS_CSV_WRITE, writers.LOSSLESS_CSV_READ, "sink-csv-lossless")


def sink_orc(spark, tables_dir, source=PAYMENTS):
    """A table written as ORC and read back."""
    return _round_trip(spark, warehouse(spark, tables_dir).read(source), "orc", name="sink-orc")


def sink_parquet(spark, tables_dir, source=PAYMENTS):
    """A table written as Parquet and read back."""
    return _round_trip(spark, warehouse(spark, tables_dir).read(source), "parquet", name="sink-parquet")


# ---------------------------------------------------------------- unloads


def unload_full(spark, tables_dir, lake_root=None, source=ORDERS, file_format="parquet", write_mode="append"):
    """Copy a whole table into ``<root>/<schema>/<format>/<table>/`` and read it back.

    The run's counter points are added to ``<root>/_counters``, also when it fails.
    """
    root = _lake(spark, lake_root, "unload-full")
    wh = warehouse(spark, tables_dir)
    request = unload_ops.UnloadRequest(source, root, False, file_format, write_mode)
    written_as = writers.LOSSLESS_CSV_WRITE if file_format == "csv" else None
    counters = unload_ops.Counters()
    try:
        unload_ops.unload(spark, wh, request, options=written_as, counters=counters)
    finally:
        counters.frame(spark).coalesce(1).write.mode("append").parquet(f"{root}/_counters")
    schema_name, _, table_name = source.partition(".")
    options = writers.LOSSLESS_CSV_READ if file_format == "csv" else None
    return writers.read_files(
        spark, f"{root}/{schema_name}/{file_format}/{table_name}", file_format, wh.read(source).schema, options
    )


def unload_partition(
    spark, tables_dir, lake_root=None, source=ORDERS, key="snapshot_day", value="2026-03-31", file_format="parquet",
    write_mode="append",
):
    """Copy one day to ``<table dir>/<key>_key=<value>/`` and read the table directory back."""
    root = _lake(spark, lake_root, "unload-partition")
    wh = warehouse(spark, tables_dir)
    unload_ops.unload(spark, wh, unload_ops.UnloadRequest(source, root, True, file_format, write_mode, key, value))
    return unload_ops.read_lake_table(
        spark, root, source, file_format=file_format, partition_key=key, schema=wh.read(source).schema
    )


def export_all_formats(spark, tables_dir, lake_root=None, source=ORDERS, parallelism: int = 3):
    """One full copy per format, each read back and compared with the source as a multiset.

    The copies go to separate directories, so they run as concurrent Spark jobs.
    """
    root = _lake(spark, lake_root, "all-formats")
    wh = warehouse(spark, tables_dir)
    df = wh.read(source)
    schema_name, _, table_name = source.partition(".")

    def copy(file_format: str) -> tuple:
        write_options = writers.LOSSLESS_CSV_WRITE if file_format == "csv" else None
        read_options = writers.LOSSLESS_CSV_READ if file_format == "csv" else None
        unload_ops.unload(
            spark, wh, unload_ops.UnloadRequest(source, root, False, file_format, "overwrite"), options=write_options
        )
        rel = f"{schema_name}/{file_format}/{table_name}"
        back = writers.read_files(spark, f"{root}/{rel}", file_format, df.schema, read_options)
        expected = writers.as_csv_reads_back(df) if file_format == "csv" else df
        count, same = reconcile.compare(expected, back)
        return (file_format, rel, count, same)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(copy, writers.FORMATS))
    return spark.createDataFrame(rows, "file_format string, dir string, row_count bigint, same_rows boolean")


def export_reconciliation(spark, tables_dir, lake_root=None, source=ORDERS, key="snapshot_day"):
    """Backfill every day, then compare each day directory with the source day, row for row.

    Both sides are counted per distinct row in one grouped pass, then summed per day; a day
    matches when no row's count differs.
    """
    root = _lake(spark, lake_root, "reconcile")
    wh = warehouse(spark, tables_dir)
    df = wh.read(source)
    days = [
        r[0].isoformat()
        for r in df.where(F.col(key).isNotNull()).select(key).distinct().toLocalIterator()
    ]
    unload_ops.unload_backfill(spark, wh, source, root, sorted(days), partition_key=key, file_format="parquet")
    lake = unload_ops.read_lake_table(spark, root, source, partition_key=key, schema=df.schema)
    return reconcile_days(df.where(F.col(key).isNotNull()), lake, key)


def reconcile_days(source: DataFrame, lake: DataFrame, key: str) -> DataFrame:
    """Per day directory: rows in the source and in the lake, and whether they match as multisets.

    A lake row counts for the day of its directory, whatever day stands in the file.
    """
    expected = source.withColumn("_day", F.col(key).cast("string"))
    actual = lake.withColumn("_day", F.col(f"{key}_key").cast("string")).select(*expected.columns)
    return reconcile.compare_by(expected, actual, "_day").select(
        F.col("_day").cast(source.schema[key].dataType).alias("snapshot_day"),
        F.col("expected_rows").alias("source_rows"),
        F.col("actual_rows").alias("lake_rows"),
        "matched",
    )


def unload_batch(spark, tables_dir, lake_base=None, ledger_dir=None):
    """Run every request of ``unload_requests`` against an empty lake; return the ledger."""
    base = _lake(spark, lake_base, "batch-lake")
    ledger = ledger_dir or scratch_dir(spark, "batch-ledger")
    ledger_df = batch_ops.unload_batch(
        spark,
        warehouse(spark, tables_dir),
        table(spark, tables_dir, "unload_requests"),
        ledger,
        location=unload_ops.rebase_location(base),
    )
    return ledger_df


def unload_batch_ledger(spark, tables_dir):
    """The ledger columns that do not vary between runs."""
    return unload_batch(spark, tables_dir).select(
        "request_id", "table_name", "status", "failed_stage", "rows_written", "target"
    )


def unload_metrics(spark, tables_dir):
    """Invocations, failures, skips and rows written per table from a batch's ledger."""
    return batch_ops.unload_metrics(unload_batch(spark, tables_dir))


def merge_current_orders(spark, tables_dir, state_dir=None, source=ORDERS):
    """Upsert the orders table day by day into a current-state table; return that table."""
    return merge_days(spark, warehouse(spark, tables_dir).read(source), state_dir or scratch_dir(spark, "merge"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

SECRET_REDACTION_SQL = r"""
SELECT 'request' AS kind, CAST(request_id AS VARCHAR) AS record_id,
       regexp_replace(jdbc_url, '(?i)(password=)[^&;\s"'']*', '\1****', 'g') AS redacted_text
FROM (SELECT DISTINCT ON (request_id) * FROM unload_requests) WHERE jdbc_url IS NOT NULL
UNION ALL
SELECT 'run_event', run_id || ':' || CAST(attempt AS VARCHAR) || ':' || job_run_state,
       regexp_replace(error_message, '(?i)(password=)[^&;\s"'']*', '\1****', 'g')
FROM (SELECT DISTINCT ON (run_id, attempt, job_run_state) * FROM run_events) WHERE error_message IS NOT NULL
"""
