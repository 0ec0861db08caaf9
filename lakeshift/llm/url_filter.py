"""Judging page addresses: fixed rules first, gradient-boosted trees for the rest.

The trees see lexical features only. They learn from the addresses that the rules decide: one half
of them tells how often each suffix and section is blocked, the other half trains the trees. So no
example's own label is among its features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.samples import sample_by_hash
from lakeshift.session import checkpoint_root

# Labelled addresses that the trees are trained on, about.
TRAINING_ROWS = 20_000
# Examples at the overall rate that each suffix and section starts with.
PRIOR_ROWS = 10
FEATURES = [
    "url_length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_share",
    "hyphens",
    "parameters",
    "entropy",
    "suffix_blocked",
    "section_blocked",
]


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and begins the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        same = (host == domain) | host.endswith("." + domain)
        fits = F.when(same & path.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def _lexical(pages: DataFrame) -> DataFrame:
    """Lexical features of ``url``, ``suffix`` (the host's last two labels) and ``section`` (the path's first part)."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(F.col("host"), ""), lambda c: c != "")
    share = lambda c: (F.length("host") - F.length(F.replace(F.col("host"), c))) / F.length("host")
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return pages.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_depth": F.regexp_count("host", F.lit(r"\.")).cast("double"),
            "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
            "suffix": F.substring_index("host", ".", -2),
            "section": F.regexp_extract("path", "^/([^/]*)/", 1),
        }
    )


def _with_rates(features: DataFrame, examples: DataFrame, names: list[str]) -> DataFrame:
    """Adds the share of ``examples`` blocked under each row's value of ``names``; the overall share if new."""
    overall = examples.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
    for name in names:
        rate = (F.sum("label") + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)
        rates = examples.groupBy(name).agg(rate.alias(f"{name}_blocked"))
        features = features.join(rates, name, "left").fillna(overall, [f"{name}_blocked"])
    return features


def judge_urls(pages: DataFrame, rules: dict[str, str], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The verdict on each row of ``pages`` (``page_id``, ``url``).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, or null), ``verdict`` and ``score`` (the trees' probability of
    ``block``; null where a rule decides). About ``training_rows`` addresses at most, those with the lowest hash,
    train the trees. If the rules give fewer than two kinds of example, the rest is allowed. A null url or one
    without ``://`` has an empty host and path and is judged by the trees.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col("url")
    named = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    named = named.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    blocked = reduce(lambda a, b: a | b, [F.col("rule") == r for r, v in rules.items() if v == "block"], F.lit(False))
    features = _lexical(named).withColumn("label", F.when(F.col("rule").isNotNull(), blocked.cast("double")))
    counted = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    features = _with_rates(features, features.where(F.col("label").isNotNull() & counted), ["suffix", "section"])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    examples = sample_by_hash(assembled.where(F.col("label").isNotNull() & ~counted), training_rows, "page_id", "url")
    examples = examples.select("features", "label").checkpoint()
    verdict = F.when(blocked, "block").otherwise("allow")
    if examples.select("label").distinct().count() < 2:
        return named.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.lit(None).cast("double").alias("score"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(examples)
    judged = model.transform(assembled)
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    score = F.when(F.col("rule").isNull(), vector_to_array("probability")[1])
    return judged.select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull(), verdict).otherwise(by_trees).alias("verdict"), score.alias("score")
    )
