"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents``, ``labels``, ``pages`` and
``benchmark``, and returns the result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.contamination import contamination
from lakeshift.llm.hard_negatives import hard_negatives
from lakeshift.llm.line_dedup import remove_repeated_lines
from lakeshift.llm.main_text import extract_main_text
from lakeshift.llm.near_dedup import near_duplicates
from lakeshift.llm.packing import pack_documents
from lakeshift.llm.passage_dedup import repeated_passages
from lakeshift.llm.quality_rules import judge
from lakeshift.llm.sharding import assign_shards
from lakeshift.llm.token_files import read_token_files, write_token_files
from lakeshift.llm.toxicity import ToxicityModel, score, train
from lakeshift.llm.url_filter import judge_urls
from lakeshift.llm.whitening import whiten
from lakeshift.session import scratch_dir

SEQUENCE_TOKENS = 2048
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model from the labelled documents that are not held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    return train(table(spark, tables_dir, "documents"), labels)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line sequences that occurred earlier in the corpus."""
    return remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    return judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that occurred earlier in the corpus, with its place and sources."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out from training."""
    scored = score(table(spark, tables_dir, "documents").select("doc_id", "text"), toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot. Shards differ by one row at most."""
    return assign_shards(table(spark, tables_dir, "documents"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(table(spark, tables_dir, "documents"), default_tokenizer_file(), SEQUENCE_TOKENS)


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which one stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of the table, one row for each component."""
    whole = whiten(table(spark, tables_dir, "embeddings"), components=8)
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return whole.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error"
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five hard negatives for each of five positives of every hundredth embedding.

    Every seventh row gets the next label, which makes wrong labels among near neighbours.
    """
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").withColumn("label", relabelled)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in the written binary files, with a checksum read back from them."""
    path = scratch_dir(spark, "tokens")
    write_token_files(table(spark, tables_dir, "documents"), default_tokenizer_file(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
