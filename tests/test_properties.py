"""Properties over generated text: label escaping round-trips, redaction never leaks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshift.functions import decode_label, escape_label, escape_label_py, redact_passwords

SPECIAL = "\"#%'*/:=?\\{[]^ \t\n\x01\x7féü"
TEXT = st.text(alphabet=st.sampled_from(list("abc019-_.") + list(SPECIAL)), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_escaping_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", escape_label("v").alias("e")).select("v", "e", decode_label("e").alias("d")).collect()
    for r in rows:
        assert r["e"] == escape_label_py(r["v"])
        assert r["d"] == r["v"]
        assert "/" not in r["e"] and r["e"] not in ("..", ".") or r["v"] in ("..", ".")


SECRET = st.text(alphabet=st.sampled_from(list("abcXYZ0189!@#$%")), min_size=1, max_size=12)
AROUND = st.text(alphabet=st.sampled_from(list("abc ;&\n\"'=:/?")), max_size=10)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(AROUND, st.sampled_from(["password=", "PASSWORD=", "Password="]), SECRET, AROUND),
                min_size=1, max_size=30))
def test_redaction_never_leaks_a_password(spark, parts):
    # Made up for the test: generated texts holding generated passwords.
    texts = [(f"{a}{key}{secret}{b[:1] if b[:1] in ('&', ';', ' ', chr(10), chr(34), chr(39)) else '&'}{b}", secret)
             for a, key, secret, b in parts]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    redacted = [r["r"] for r in df.select(redact_passwords("t").alias("r")).collect()]
    for (text, secret), out in zip(texts, redacted):
        assert f"={secret}" not in out.replace("=****", "")
        assert out.count("****") >= 1


def test_a_name_with_a_trailing_line_break_is_no_identifier(spark):
    from lakeshift.functions.names import TABLE_NAME_PATTERN, is_identifier

    assert is_identifier("orders") and not is_identifier("orders\n")
    names = spark.createDataFrame([("demo.t",), ("demo.t\n",)], "name string")
    assert [r[0] for r in names.where(names["name"].rlike(TABLE_NAME_PATTERN)).collect()] == ["demo.t"]
