"""A ledger that carries over from run to run. All requests are made up for the test."""

import datetime as dt
from lakeshift.operators.unload import rebase_location
from lakeshift.plans.requests import JOB_ARGUMENTS, handle_requests, job_launches

REQUESTS = (
    "request_id bigint, received_at timestamp, prefixed_table_name string, snapshot_yn string, file_format string, "
    "write_mode string, s3_file_path string, jdbc_url string, rs_connection string, role_arn string, "
    "day_partition_key string, day_partition_value string"
)


def _request(request_id, month, table, mode="append"):
    return (request_id, dt.datetime(2026, month, 5), table, "n", "parquet", mode, "s3://lake/exports",
            "jdbc:redshift://wh.invalid:5439/db?user=u&password=secret", None, "arn:aws:iam::123456789012:role/r", None, None)


def test_launched_jobs_get_their_fields_as_sent(spark):
    odd = list(_request(1, 1, " Demo.A ", "APPEND"))
    odd[4] = " Csv"
    rejected = list(_request(2, 1, "demo.a"))
    rejected[7] = None
    requests = spark.createDataFrame([tuple(odd), tuple(odd), tuple(rejected)], REQUESTS)
    launches = job_launches(requests).collect()
    assert [r["job_name"] for r in launches] == [" Demo.A _ExtractToDataLake"]
    sent = dict(zip(requests.columns, odd))
    assert {name: launches[0][name] for name in JOB_ARGUMENTS} == {name: sent[name] for name in JOB_ARGUMENTS}
    assert "secret" not in str(handle_requests(requests).collect())
