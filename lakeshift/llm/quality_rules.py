"""Quality rules: text statistics, fixed base limits, and a decision list learned from labels.

The decision list is grown by sequential covering. Each rule is a conjunction of thresholds on
the statistics. It grows by the condition with the best information gain on two thirds of the labelled
documents and is cut back on the rest; the documents it covers are set aside before the next
rule. Spark counts every step over all labelled documents, and only those counts come to the
driver. The result is an ordered conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8  # a power of two, as windows are hashed by doubling
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# What conditions may test, each as a share or mean, so that the length of a text hardly matters.
FEATURES = {
    "n_words": lambda: F.col("n_words"),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "repeated_line_share": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "repeated_word_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "distinct_word_share": lambda: F.col("n_distinct_words") / F.greatest("n_words", F.lit(1)),
    "mean_word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "words_per_line": lambda: F.col("n_words") / F.greatest("n_lines", F.lit(1)),
}
QUANTILES = [k / 20 for k in range(1, 20)] + [0.01, 0.02, 0.98, 0.99]
# Labelled documents that the rules are learned from at most.
LABELLED_ROWS = 5000
MAX_RULES, MAX_CONDITIONS, MIN_PRECISION, MIN_COVERED = 6, 3, 0.9, 5


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in eight-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            twice = lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(ordered, lambda x, k: F.coalesce(twice(x, k), F.lit(False))), lambda x: x["i"]))

        start = F.struct(F.lit(-REPEAT_WORDS).alias("last"), F.lit(0).alias("n"))
        add = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WORDS), i - a["last"])).alias("n"))
        count = F.aggregate(_named(places, repeated), start, add, lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(count)

    def doubled(hashes: Column, step: int) -> Column:
        """From hashes of ``step`` words from each word on, those of twice as many."""
        return _named(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    def windows(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        for step in (1, 2, 4):
            hashes = doubled(hashes, step)
        return F.slice(hashes, 1, F.size(words) - REPEAT_WORDS + 1)

    # Bound by name, so that an optimizer that copies this expression cannot split the text again for each window.
    return F.when(F.size(words) <= REPEAT_WORDS, 0).otherwise(_named(_named(words, windows), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text; a null text has no words and no lines.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier line), ``n_distinct_words`` and
    ``n_repeat_words`` (words in eight-word windows found twice or more). Columns of these names
    are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    counted = docs.withColumn("_words", F.array_remove(F.split(text, WHITE_SPACE), "")).withColumn("_lines", lines)
    return counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        }
    ).drop("_words", "_lines")


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


class DecisionList:
    """Ordered rules; a text that meets one is rejected, and the first one met names the reason."""

    def __init__(self, rules: list[list[tuple[str, str, float]]]):
        self.rules = rules

    def reason(self) -> Column:
        """The number of the first rule met (from 1), or null."""
        found = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            found = F.when(_all(rule), number).otherwise(found)
        return found

    def __str__(self) -> str:
        return "\n".join(" and ".join(f"{f} {sign} {value:g}" for f, sign, value in rule) for rule in self.rules)


def _all(rule: list[tuple[str, str, float]]) -> Column:
    tests = [FEATURES[f]() > value if sign == ">" else FEATURES[f]() <= value for f, sign, value in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about the bad documents that stay covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """A decision list from text statistics and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Base failures need no rule and are left out. A rule counts only if, on documents it was not grown on, at
    least 90 % of what it rejects is labelled bad. Without bad labels the list is empty.
    """
    checkpoint_root(statistics.sparkSession)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics.join(known, "doc_id").select(
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
        *["n_words", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "word_chars"],
    ).checkpoint().where(~base_failed())
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(FEATURES[f](), QUANTILES, 1000).alias(f) for f in FEATURES]).collect()
    edges = {f: sorted({float(v) for row in quantiles for v in row[f] or []}) for f in FEATURES}

    def bin_of(f: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda edge: FEATURES[f]() > edge))

    rules: list[list[tuple[str, str, float]]] = []
    while quantiles and len(rules) < MAX_RULES:
        left = rows.where(~reduce(lambda a, b: a | b, [_all(r) for r in rules], F.lit(False)))
        rule: list[tuple[str, str, float]] = []
        while len(rule) < MAX_CONDITIONS:
            bins = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), bin_of(f).alias("bin")) for f in FEATURES]))
            covered = left.where(_all(rule) & ~F.col("held_back")).select("bad", bins.alias("at"))
            counts = {(r["f"], r["bin"], r["bad"]): r["count"] for r in covered.groupBy("at.f", "at.bin", "bad").count().collect()}
            of = lambda f, among, bad: sum(counts.get((f, b, bad), 0) for b in among)
            every = {f: range(len(edges[f]) + 1) for f in FEATURES}
            bad, good = of("n_words", every["n_words"], True), of("n_words", every["n_words"], False)
            if bad < MIN_COVERED or not good:
                break
            options = []
            for f in FEATURES:
                for k, edge in enumerate(edges[f]):
                    for sign, among in (("<=", range(k + 1)), (">", range(k + 1, len(edges[f]) + 1))):
                        inside = of(f, among, True)
                        if inside >= MIN_COVERED:
                            options.append((_gain(inside, of(f, among, False), bad, good), (f, sign, edge)))
            best = max(options, default=(0.0, None))
            if best[0] <= 0:
                break
            rule.append(best[1])
        if not rule:
            break
        # Cut the rule back to the part that does best on documents it was not grown on.
        parts = [_all(rule[: k + 1]) for k in range(len(rule))]
        sums = [F.count_if(part & (F.col("bad") == bad)) for part in parts for bad in (True, False)]
        held = list(left.where("held_back").agg(*[s.alias(f"c{k}") for k, s in enumerate(sums)]).first())
        worth = [(bad - good) / max(1, bad + good) for bad, good in zip(held[::2], held[1::2])]
        size = max(range(len(rule)), key=lambda k: (worth[k], -k))
        bad, good = held[2 * size], held[2 * size + 1]
        if bad < MIN_PRECISION * (bad + good) or not bad:
            break
        rules.append(rule[: size + 1])
    return DecisionList(rules)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics and verdict of each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than 20 words or with more than 30 % repeated words.
    The rules are learned from at most ``LABELLED_ROWS`` labelled documents, those with the lowest hash
    of their id. ``rule`` is the first rule that a text meets. ``kept`` is true if neither applies. Null and
    empty texts fail the base limits. Each repeated row gets its own, equal result.
    """
    docs = docs.select("doc_id", "text")
    chosen = labels.where("quality is not null").select("doc_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    labelled = docs.join(F.broadcast(chosen), "doc_id", "leftsemi")
    rules = learn_rules(text_statistics(labelled), labels)
    judged = text_statistics(docs).withColumns({"base_failed": base_failed(), "rule": rules.reason()})
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        "rule",
    )
