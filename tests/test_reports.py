"""Reports checked against SQL written for the test, brute force in Python, or stated tolerances."""

import collections
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lakeshift import jobs
from lakeshift.operators import lake_listing, models, runs
from tests.helpers import assert_same_rows, data_dir, duck

SQL_CASES = {
    "export_gaps": (jobs.export_gaps, runs.EXPORT_GAPS_SQL),
    "export_freshness": (jobs.export_freshness, runs.EXPORT_FRESHNESS_SQL),
    "late_rows_needing_reunload": (jobs.late_rows_needing_reunload, runs.LATE_ROWS_NEEDING_REUNLOAD_SQL),
    "counter_reconciliation": (jobs.counter_reconciliation, runs.COUNTER_RECONCILIATION_SQL),
    "export_latency": (jobs.export_latency, runs.EXPORT_LATENCY_SQL),
    "export_gap_ranges": (jobs.export_gap_ranges, runs.EXPORT_GAP_RANGES_SQL),
    "secret_redaction": (jobs.secret_redaction, jobs.SECRET_REDACTION_SQL),
    "lake_cleanup_candidates": (jobs.lake_cleanup_candidates, lake_listing.LAKE_CLEANUP_CANDIDATES_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_run_reports_match_test_sql(spark, name, tables):
    job, sql = SQL_CASES[name]
    folder = data_dir(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _percent_decode(label):
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), label)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_partition_listing_decodes_labels(spark, tables):
    rows = jobs.lake_partition_listing(spark, data_dir(tables)).collect()
    assert rows
    for r in rows:
        assert r["value"] == _percent_decode(r["label"])
    con = duck(data_dir(tables))
    from lakeshift.operators.lake_listing import LAKE_PARTITION_LISTING_LABELS_SQL

    got = collections.Counter((r["table_dir"], r["key_name"], r["label"], r["data_files"], r["bytes"]) for r in rows)
    want = collections.Counter(
        (a, b, c, d, e) for a, b, c, d, e, _ in con.sql(LAKE_PARTITION_LISTING_LABELS_SQL).fetchall()
    )
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cleanup_candidates_brute_force(spark, tables):
    con = duck(data_dir(tables))
    want = {}
    for key, size in con.sql("SELECT DISTINCT object_key, size_bytes FROM lake_objects").fetchall():
        segments = key.split("://", 1)[1].split("/")
        last = segments[-1]
        if last.startswith("_") and not last.startswith("_temporary"):
            continue
        if any(s.startswith("_temporary") for s in segments[1:]):
            want[key] = ("temporary", size)
        elif size == 0 and not last.startswith((".", "_")):
            want[key] = ("empty_file", size)
    got = {r["object_key"]: (r["reason"], r["size_bytes"]) for r in jobs.lake_cleanup_candidates(spark, data_dir(tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_secret_redaction_removes_every_password(spark, tables):
    con = duck(data_dir(tables))
    secrets = set()
    texts = [t for (t,) in con.sql("SELECT jdbc_url FROM unload_requests WHERE jdbc_url IS NOT NULL").fetchall()]
    texts += [t for (t,) in con.sql("SELECT error_message FROM run_events WHERE error_message IS NOT NULL").fetchall()]
    for text in texts:
        secrets.update(m for m in re.findall(r"(?i)password=([^&;\s\"']+)", text))
    rows = jobs.secret_redaction(spark, data_dir(tables)).collect()
    (requests,) = con.sql("SELECT count(DISTINCT request_id) FROM unload_requests WHERE jdbc_url IS NOT NULL").fetchall()[0]
    (events,) = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT run_id, attempt, job_run_state FROM run_events WHERE error_message IS NOT NULL)"
    ).fetchall()[0]
    assert len(rows) == requests + events
    assert secrets
    for r in rows:
        assert not any(f"={s}" in r["redacted_text"] for s in secrets)


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    durations = collections.defaultdict(list)
    for r in jobs.run_durations(spark, folder).collect():
        durations[r["job_name"]].append(r["duration_seconds"])
    for r in jobs.approx_run_duration_quantiles(spark, folder).collect():
        values = durations[r["job_name"]]
        n = len(values)
        assert r["attempts"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_approx_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = dict(
        duck(folder).sql(
            "SELECT snapshot_day, count(DISTINCT customer_id) FROM order_snapshots WHERE snapshot_day IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["snapshot_day"]: r["customers"] for r in jobs.approx_distinct_customers_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_failure_model_beats_the_majority_baseline_on_held_out_requests(spark):
    scored = jobs.run_failure_model(spark, data_dir("sf0.01"))
    quality = models.failure_model_quality(scored).first()
    assert quality["test_requests"] > 50
    assert quality["accuracy"] > quality["baseline_accuracy"]


def test_duration_forecast_brute_force(spark):
    folder = data_dir("sf0.001")
    by_job = collections.defaultdict(list)
    for r in jobs.run_durations(spark, folder).where(F.col("final_state") == "SUCCEEDED").collect():
        by_job[r["job_name"]].append((r["finished_at"], r["duration_seconds"]))
    got = {r["job_name"]: r for r in jobs.run_duration_forecast(spark, folder).collect()}
    assert got.keys() == by_job.keys()
    for job, items in by_job.items():
        latest = max(t for t, _ in items)
        weights = [0.5 ** ((latest - t).total_seconds() / 86400 / 7.0) for t, _ in items]
        forecast = sum(w * d for w, (_, d) in zip(weights, items)) / sum(weights)
        assert got[job]["forecast_seconds"] == pytest.approx(forecast)
        assert got[job]["attempts"] == len(items)


def test_volume_anomalies_brute_force(spark):
    folder = data_dir("sf0.01")
    counts = sorted(
        duck(folder).sql("SELECT snapshot_day, count(*) FROM order_snapshots WHERE snapshot_day IS NOT NULL GROUP BY 1").fetchall()
    )
    got = {r["snapshot_day"]: r for r in jobs.partition_volume_anomalies(spark, folder).collect()}
    for i, (day, n) in enumerate(counts):
        history = [c for _, c in counts[max(0, i - 28) : i]]
        if len(history) >= 2:
            mean = sum(history) / len(history)
            sd = (sum((h - mean) ** 2 for h in history) / (len(history) - 1)) ** 0.5
            assert got[day]["expected_rows"] == pytest.approx(mean)
            flagged = len(history) >= 7 and sd > 0 and abs(n - mean) / sd > 3.0
            assert got[day]["is_anomaly"] == flagged


def test_lake_export_drift_brute_force(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    listed = {t for (t,) in con.sql(lake_listing.DAY_DIRECTORIES_SQL).fetchall()}
    from lakeshift.plans import requests as req_sql

    targets = {r[0]: (r[1], r[2]) for r in con.sql(req_sql.TARGET_PATH_RESOLUTION_SQL).fetchall()}
    succeeded = {
        r[0] for r in con.sql(runs._OUTCOMES_CTE + "SELECT request_id FROM outcomes WHERE outcome = 'SUCCEEDED'").fetchall()
    }
    exported = {t for rid, (t, is_day) in targets.items() if is_day and rid in succeeded}
    got = {r["target"]: r["status"] for r in jobs.lake_export_drift(spark, folder).collect()}
    want = {t: "ok" if t in listed and t in exported else ("missing_from_lake" if t in exported else "not_exported")
            for t in listed | exported}
    assert got == want
    assert set(got.values()) >= {"ok"}


def test_run_error_classes_brute_force(spark):
    folder = data_dir("odd")
    con = duck(folder)
    events = con.sql(
        "SELECT job_name, run_id, attempt, event_time, error_message FROM run_events WHERE error_message IS NOT NULL"
    ).fetchall()
    want = collections.defaultdict(lambda: [set(), set()])
    for job, run, attempt, _, message in events:
        name = next((n for n, p in runs.ERROR_CLASSES if re.search(p, message)), "other")
        want[(job, name)][0].add((run, attempt))
        want[(job, name)][1].add(run)
    got = {(r["job_name"], r["error_class"]): (r["failed_attempts"], r["runs"], r["example"])
           for r in jobs.run_error_classes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (attempts, run_ids) in want.items():
        assert got[key][0] == len(attempts) and got[key][1] == len(run_ids)
        assert "password=****" in got[key][2] or "password=" not in got[key][2]


def test_lake_compaction_plan_follows_the_small_files_report(spark):
    folder = data_dir("sf0.01")
    small = {
        (r["table_dir"], r["key_name"], r["label"]): (r["small_files"], r["small_bytes"])
        for r in jobs.lake_small_files_report(spark, folder).collect()
    }
    plan = jobs.lake_compaction_plan(spark, folder).collect()
    assert len(plan) == len(small)
    for r in plan:
        files, size = small[(r["table_dir"], r["key_name"], r["label"])]
        after = max(1, -(-size // (128 * 1024 * 1024)))
        assert (r["small_files"], r["files_after"], r["files_saved"], r["bytes_moved"]) == (files, after, files - after, size)


def _issues_brute_force(row):
    ident = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
    issues = []
    if any(row[f] is None for f in ("prefixed_table_name", "s3_file_path", "jdbc_url", "role_arn")):
        issues.append((1, "missing_field"))
    name = row["prefixed_table_name"]
    parts = name.split(".") if name is not None else []
    if name is not None and not (len(parts) == 2 and all(ident.fullmatch(p) for p in parts)):
        issues.append((2, "bad_table_name"))
    flag = row["snapshot_yn"]
    if flag is not None and flag not in ("y", "n", "Y", "N"):
        issues.append((3, "bad_snapshot_flag"))
    if row["file_format"] is not None and row["file_format"].lower() not in ("csv", "orc", "parquet"):
        issues.append((4, "bad_format"))
    modes = ("append", "overwrite", "ignore", "error", "errorifexists", "default")
    if row["write_mode"] is not None and row["write_mode"].lower() not in modes:
        issues.append((5, "bad_mode"))
    day = flag in ("y", "Y")
    key, value = row["day_partition_key"], row["day_partition_value"]
    if day and key is not None and not ident.fullmatch(key):
        issues.append((6, "bad_partition_key"))
    if day and value is not None and (value in ("", ".", "..") or "/" in value or "\\" in value):
        issues.append((7, "bad_partition_value"))
    return issues


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_request_issues_brute_force(spark, tables):
    folder = data_dir(tables)
    con = duck(folder)
    rel = con.sql("SELECT DISTINCT ON (request_id) * FROM unload_requests")
    cols = rel.columns
    want = collections.Counter()
    first = {}
    for values in rel.fetchall():
        row = dict(zip(cols, values))
        found = _issues_brute_force(row)
        for position, issue in found:
            want[(row["request_id"], position, issue)] += 1
        first[row["request_id"]] = found[0][1] if found else None
    got = collections.Counter(
        (r["request_id"], r["position"], r["issue"]) for r in jobs.request_issues(spark, folder).collect()
    )
    assert got == want
    reasons = {r["request_id"]: r["reason"] for r in jobs.request_validation(spark, folder).collect()}
    assert reasons == first


def test_export_gap_ranges_cover_the_gaps_exactly(spark):
    folder = data_dir("sf0.01")
    gaps = {(r["table_name"], r["day"]) for r in jobs.export_gaps(spark, folder).collect()}
    ranges = jobs.export_gap_ranges(spark, folder).collect()
    covered = set()
    for r in ranges:
        days = [r["first_day"] + dt.timedelta(days=i) for i in range(r["days"])]
        assert days[-1] == r["last_day"]
        covered.update((r["table_name"], d) for d in days)
    assert covered == gaps
    assert sum(r["days"] for r in ranges) == len(gaps)
    by_table = collections.defaultdict(list)
    for r in ranges:
        by_table[r["table_name"]].append((r["first_day"], r["last_day"]))
    for spans in by_table.values():
        spans.sort()
        assert all(b[0] > a[1] + dt.timedelta(days=1) for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_format_copy_and_every_day_match_the_source(spark, tables):
    folder = data_dir(tables)
    (total,) = duck(folder).sql("SELECT count(*) FROM order_snapshots").fetchall()[0]
    copies = jobs.export_all_formats(spark, folder).collect()
    assert sorted(r["file_format"] for r in copies) == ["csv", "orc", "parquet"]
    assert all(r["same_rows"] and r["row_count"] == total for r in copies)
    days = jobs.export_reconciliation(spark, folder).collect()
    want = dict(
        duck(folder).sql(
            "SELECT snapshot_day, count(*) FROM order_snapshots WHERE snapshot_day IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {r["snapshot_day"]: r["source_rows"] for r in days} == want
    assert all(r["matched"] and r["lake_rows"] == r["source_rows"] for r in days)
