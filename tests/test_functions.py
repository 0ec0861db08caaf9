"""Column helpers: label escaping and decoding, password redaction, UTC buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshift.functions import decode_label, escape_label, escape_label_py, redact_passwords, redact_passwords_py
from lakeshift.functions.timeparts import utc_date, utc_hour

LABELS = [
    "2026-03-31",
    "2026-03-01 10:00:00",
    "a/b",
    "..",
    "007",
    "x' OR '1'='1",
    "100%",
    "tab\there",
    "line\nbreak",
    "del\x7f",
    "naïve café",
    "{[^]}*?=#\"\\",
    "",
]


def test_escape_label_matches_driver_escaping(spark):
    df = spark.createDataFrame([(v,) for v in LABELS], "v string")
    got = {r["v"]: r["e"] for r in df.select("v", escape_label("v").alias("e")).collect()}
    assert got == {v: escape_label_py(v) for v in LABELS}
    assert escape_label_py("2026-03-01 10:00:00") == "2026-03-01 10%3A00%3A00"
    assert escape_label_py("a/b") == "a%2Fb"
    assert escape_label_py("100%") == "100%25"
    assert escape_label_py("naïve café") == "naïve café"


def test_decode_label_inverts_escaping_and_keeps_other_text(spark):
    cases = [(escape_label_py(v), v) for v in LABELS] + [
        ("a%2fb", "a/b"),
        ("50%", "50%"),
        ("%zz", "%zz"),
        ("%4", "%4"),
        ("%%41", "%A"),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "v string")
    got = [r["d"] for r in df.select(decode_label("v").alias("d")).collect()]
    assert got == [b for _, b in cases]


def test_redaction_masks_every_password(spark):
    # Made up for the test: connection strings and error texts with placeholder passwords.
    texts = [
        "jdbc:redshift://h:5439/db?user=u&password=s3cr3t",
        "jdbc:redshift://h:5439/db?PassWord=abc&user=u",
        "Source read failed for jdbc:x://h/db?password=p1;other=1\nERROR: column",
        "two password=one and PASSWORD=two\there",
        "no secret here",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["r"] for r in df.select(redact_passwords("t").alias("r")).collect()]
    assert got == [redact_passwords_py(t) for t in texts]
    assert got[0].endswith("password=****")
    assert got[1] == "jdbc:redshift://h:5439/db?PassWord=****&user=u"
    assert got[2] == "Source read failed for jdbc:x://h/db?password=****;other=1\nERROR: column"
    assert got[3] == "two password=**** and PASSWORD=****\there"
    assert got[4] == texts[4]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_buckets_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime(2026, 3, 31, 23, 45, 12, 345678, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")
        ).first()
        assert row["d"] == dt.date(2026, 3, 31)
        assert row["h"] == int(dt.datetime(2026, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
