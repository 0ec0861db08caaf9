"""Benchmark passages in a corpus, by a positional inverted index.

1. One pass over the corpus stores where each term of the benchmark occurs (document and position).
2. Each stretch of 13 words of an item is looked up by its two rarest terms. Their position lists, shifted
   by the terms' places in the item, must meet: that gives a document and an alignment.
3. The lists of all the item's terms are compared along each alignment. Unbroken runs of a whole
   stretch are exact matches; stretches with few other words are near ones.

Texts are read once. All later steps work on the index, which is removed at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.lakefs import LakeFS
from lakeshift.llm.row_keys import KEY, join_results, with_key
from lakeshift.session import checkpoint_root, scratch_dir

WINDOW_WORDS = 13
NEAR_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands behind the last word of each document, so the index also knows its length.
END = ""


def words_of(text: Column) -> Column:
    """The words of a text: A-Z in lower case, split at ASCII characters other than letters and digits."""
    text = F.coalesce(text, F.lit(""))
    # Without other characters, the fast function does the same.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _term(word: Column | str) -> Column:
    return F.xxhash64(word)


def store_index(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Write the positions of ``terms`` (``term``) in ``docs``, and read them back."""
    words = F.array_append(words_of(F.col("text")), F.lit(END))
    postings = docs.select("doc_id", KEY, F.posexplode(words).alias("pos", "word"))
    postings = postings.select("doc_id", KEY, "pos", _term("word").alias("term"))
    postings.join(broadcast_if_small(terms, limit=1_000_000), "term").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _probes(items: DataFrame, frequency: DataFrame) -> DataFrame:
    """``term``, ``item``, ``place``: for each stretch of an item, its two rarest terms."""
    terms = items.select("item", F.posexplode("terms").alias("place", "term")).join(frequency, "term", "left")
    weighed = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "term")
    by_place = F.sort_array(F.collect_list(F.struct("place", weighed.alias("weighed"))))["weighed"]
    found = terms.groupBy("item").agg(by_place.alias("terms"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - WINDOW_WORDS + 1, F.lit(1)))
    rarest = F.transform(starts, lambda s: F.slice(F.sort_array(F.slice("terms", s, WINDOW_WORDS)), 1, 2))
    return found.select("item", F.explode(F.array_distinct(F.flatten(rarest))).alias("t")).select("item", "t.place", "t.term")


def find_passages(index: DataFrame, items: DataFrame) -> DataFrame:
    """Document words that lie in a stretch of an item: document, ``pos``, ``item``, ``exact``.

    ``items`` holds ``item`` and ``terms``. If ``exact`` is false, the word belongs to a stretch of which at
    least ten words in 13 agree.
    """
    frequency = index.groupBy("term").count()
    probes = _probes(items, frequency).join(items.select("item", F.size("terms").alias("n")), "item").checkpoint()
    document, alignment = ["doc_id", KEY], ["doc_id", KEY, "item", "shift"]
    met = index.join(broadcast_if_small(probes), "term").withColumn("shift", F.col("pos") - F.col("place"))
    places = met.groupBy(*alignment, "n", "place").agg(F.lit(1).alias("one"))
    aligned = places.groupBy(*alignment, "n").agg(F.count("*").alias("met")).where(F.col("met") >= F.least(F.lit(2), "n"))
    aligned = aligned.select(alignment).checkpoint()

    wanted = aligned.join(items, "item").select(*alignment, F.posexplode("terms").alias("place", "term"))
    wanted = wanted.withColumn("pos", F.col("shift") + F.col("place"))
    near_documents = aligned.select(KEY).distinct()
    postings = index.join(broadcast_if_small(near_documents), KEY, "leftsemi").distinct()
    postings = postings.withColumnsRenamed({"doc_id": "_id", KEY: "_key", "pos": "_pos", "term": "_term"})
    same = wanted["doc_id"].eqNullSafe(postings["_id"]) & (wanted[KEY] == postings["_key"])
    same = same & (wanted["pos"] == postings["_pos"]) & (wanted["term"] == postings["_term"])
    agreeing = wanted.join(postings, same, "leftsemi").join(items.select("item", F.size("terms").alias("n")), "item")

    along = Window.partitionBy(alignment).orderBy("place")
    run = agreeing.withColumn("run", F.col("place") - F.row_number().over(along))
    run_length = F.count("*").over(Window.partitionBy(*alignment, "run"))
    stretch = F.least("n", F.lit(WINDOW_WORDS))
    ahead = F.count("*").over(along.rangeBetween(0, WINDOW_WORDS - 1))
    marked = run.withColumns({"exact": run_length >= stretch, "near": (F.col("n") >= WINDOW_WORDS) & (ahead >= NEAR_WORDS)})
    near = F.max("near").over(along.rangeBetween(1 - WINDOW_WORDS, 0))
    return marked.withColumn("near", near).where("exact or near").select(*document, "pos", "item", "exact")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``) is benchmark text.

    A word is hit if it lies in any occurrence of 13 consecutive words of an item of ``benchmark``
    (``item_id``, ``text``), or of a whole item that is shorter. Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items`` (items that occur), ``items_sha256`` (of their ids, sorted and joined by commas),
    ``contaminated`` (at least 5 % of the words are hit), ``item_ids``, ``n_near`` (words in near matches only) and
    ``text_key`` (a hash of the text, which tells the texts of a repeated id apart). Null texts have no words, and items without words match nothing. Each repeated row gets its own, equal
    result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    terms = F.transform(words_of(F.col("text")), lambda word: _term(word))
    items = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string"), terms.alias("terms"))
    items = items.where(F.size("terms") > 0).distinct().checkpoint()
    vocabulary = items.select(F.explode("terms").alias("term")).union(spark.range(1).select(_term(F.lit(END)).alias("term")))
    path = scratch_dir(spark, "positions")
    index = store_index(with_key(docs.select("doc_id", "text")), vocabulary.distinct(), path)
    ends = F.col("term") == _term(F.lit(END))
    found = find_passages(index.where(~ends), items.select("item", "terms"))

    document = ["doc_id", KEY]
    words = found.groupBy(*document, "pos").agg(F.max("exact").alias("exact"))
    words = words.groupBy(document).agg(F.count_if("exact").alias("n_hit"), F.count_if(~F.col("exact")).alias("n_near"))
    named = found.where("exact").select(*document, "item").distinct().join(items.select("item", "item_id"), "item")
    named = named.groupBy(document).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    lengths = index.where(ends).select(*document, F.col("pos").cast("long").alias("n_words"))
    hit, items_found = F.coalesce("n_hit", F.lit(0)), F.coalesce("item_ids", F.array().cast("array<string>"))
    result = join_results(join_results(lengths, words), named).select(
        "doc_id",
        "n_words",
        hit.cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
        items_found.alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col(KEY).alias("text_key"),
    )
    result = result.checkpoint()
    LakeFS(spark).delete_own(path)
    return result
