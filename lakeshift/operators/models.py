"""Learning from run history: which requests will fail, and how long the next runs will take.

Both are Spark jobs over the request and run tables. The failure model is a Spark ML pipeline
(one-hot request fields into a logistic regression), trained on requests before a cut-off time
and scored on the ones after it, so its quality is measured on held-out requests. The duration
forecast is declarative: a time-decayed mean of each job's finished attempts, with recent
quantiles and a suggested timeout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.names import TABLE_NAME_PATTERN
from lakeshift.functions.timeparts import MICROS_PER_HOUR
from lakeshift.operators.runs import FAILED_STATES, run_durations, run_summary
from lakeshift.plans.requests import dedup_requests, job_name_col, launched_col

MISSING = "<null>"

CATEGORICAL = ["f_table", "f_flag", "f_format", "f_mode", "f_key"]
NUMERIC = ["f_name_ok", "f_value_is_day", "f_value_missing", "f_path_slash", "f_hour"]


def request_features(requests: DataFrame) -> DataFrame:
    """The fields a launcher sees before a run starts, as model inputs."""
    value = F.col("day_partition_value")
    day = F.try_to_date(value, "yyyy-MM-dd")

    def text(c):
        return F.coalesce(F.lower(F.trim(F.col(c))), F.lit(MISSING))

    return requests.select(
        "request_id",
        "received_at",
        job_name_col().alias("job_name"),
        text("prefixed_table_name").alias("f_table"),
        F.coalesce(F.col("snapshot_yn"), F.lit(MISSING)).alias("f_flag"),
        text("file_format").alias("f_format"),
        text("write_mode").alias("f_mode"),
        text("day_partition_key").alias("f_key"),
        F.col("prefixed_table_name").rlike(TABLE_NAME_PATTERN).cast("double").alias("f_name_ok"),
        (day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == value)).cast("double").alias("f_value_is_day"),
        value.isNull().cast("double").alias("f_value_missing"),
        F.col("s3_file_path").endswith("/").cast("double").alias("f_path_slash"),
        F.pmod(F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("double").alias("f_hour"),
    ).na.fill(0.0, subset=NUMERIC)


def labelled_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Launched requests with the outcome of the run they started; 1.0 for FAILED or TIMEOUT."""
    launched = dedup_requests(requests).where(launched_col())
    outcomes = (
        run_summary(events)
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.max_by("outcome", "state_time").alias("outcome"))
    )
    features = request_features(launched)
    return features.join(outcomes, "request_id", "left").withColumn(
        "label",
        F.when(F.col("outcome").isin(*FAILED_STATES), 1.0).when(F.col("outcome") == "SUCCEEDED", 0.0),
    )


def failure_model_stages() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def run_failure_model(requests: DataFrame, events: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Train on the earliest requests with a known outcome, score every launched request.

    The cut-off is the ``train_fraction`` quantile of ``received_at`` (computed approximately,
    in parallel). Output: one row per launched request with its failure probability, the
    prediction at 0.5, the known outcome if any, and whether it was in the training part.
    """
    data = labelled_requests(requests, events)
    cutoff = data.select(
        F.percentile_approx(F.unix_micros("received_at"), train_fraction, 10_000).alias("c")
    ).first()["c"]
    is_train = F.unix_micros("received_at") <= F.lit(cutoff)
    train = data.where(is_train & F.col("label").isNotNull())
    fitted = failure_model_stages().fit(train)
    featured = PipelineModel(fitted.stages[:-1]).transform(data)
    probability = logistic_probability(fitted.stages[-1], vector_to_array("features"))
    return featured.select(
        "request_id",
        "received_at",
        "job_name",
        probability.alias("failure_probability"),
        (probability > 0.5).alias("predicted_failure"),
        "outcome",
        F.when(is_train, "train").otherwise("test").alias("split"),
    )


def logistic_probability(model, features):
    """A fitted binary logistic regression applied as a built-in expression.

    Scoring with the coefficients as literals keeps the fitted model object (and its training
    summary, which refers to the session) out of the tasks.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    dot = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(dot + F.lit(float(model.intercept)))))


def failure_model_quality(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and the accuracy of always predicting the commoner training outcome."""
    known = scored.where(F.col("outcome").isin("SUCCEEDED", *FAILED_STATES))
    failed = F.col("outcome").isin(*FAILED_STATES)
    train_rate = known.where(F.col("split") == "train").agg(F.avg(failed.cast("double"))).first()[0] or 0.0
    baseline_fail = train_rate > 0.5
    test = known.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_requests"),
        F.avg((F.col("predicted_failure") == failed).cast("double")).alias("accuracy"),
        F.avg((F.lit(baseline_fail) == failed).cast("double")).alias("baseline_accuracy"),
    )


def run_duration_forecast(
    events: DataFrame, half_life_days: float = 7.0, recent_days: int = 30, headroom: float = 1.5
) -> DataFrame:
    """Per job: a time-weighted forecast of the next successful attempt's duration.

    An attempt that finished ``d`` days before the job's latest one has weight
    ``0.5 ** (d / half_life_days)``. Weights come from one small per-job maximum joined back,
    and every figure is a partial aggregation, so a job with a third of all runs still spreads
    over many tasks. Also reported: median and 90th percentile over the last ``recent_days``
    days of attempts, and a timeout suggestion of ``headroom`` times their maximum.
    """
    done = run_durations(events).where(F.col("final_state") == "SUCCEEDED")
    latest = done.groupBy("job_name").agg(F.max("finished_at").alias("latest_at"))
    aged = done.join(latest, "job_name").withColumn(
        "age_days", (F.unix_micros("latest_at") - F.unix_micros("finished_at")) / F.lit(86_400_000_000.0)
    )
    weight = F.pow(F.lit(0.5), F.col("age_days") / F.lit(half_life_days))
    recent = F.when(F.col("age_days") <= recent_days, F.col("duration_seconds"))
    return aged.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("duration_seconds", F.struct(F.col("finished_at"), F.col("run_id"))).alias("last_duration"),
        (F.sum(weight * F.col("duration_seconds")) / F.sum(weight)).alias("forecast_seconds"),
        F.percentile_approx(recent, 0.5, 10_000).alias("recent_p50"),
        F.percentile_approx(recent, 0.9, 10_000).alias("recent_p90"),
        (F.max(recent) * headroom).alias("suggested_timeout_seconds"),
    )
