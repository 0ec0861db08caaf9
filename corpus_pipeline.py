"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents the stage before kept, and the folder of tables. Its result is
written as Parquet and read again by the next one, so a lost executor never repeats earlier
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.hints import broadcast_if_small
from lakeshift.llm.contamination import contamination
from lakeshift.llm.line_dedup import remove_repeated_lines
from lakeshift.llm.near_dedup import near_duplicates
from lakeshift.llm.packing import pack_documents
from lakeshift.llm.queries import SEQUENCE_TOKENS, default_tokenizer_file, table, toxicity_model
from lakeshift.llm.row_keys import KEY, text_key, with_key
from lakeshift.llm.toxicity import score
from lakeshift.session import scratch_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those in ``rejected`` (``doc_id``, ``text_key``); of a repeated id, only the text meant goes."""
    gone = rejected.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_gone_id")) & (text_key() == F.col("_gone_key"))
    return docs.join(broadcast_if_small(gone), same, "leftanti")


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that none can clash with an operator's own."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("_row"))


def _together(docs: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names`` again, in their order."""
    return docs.select(*[name if name in ("doc_id", "text") else F.col(f"_row.`{name}`") for name in names])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return _together(score(_apart(docs), toxicity_model(spark, sf_dir)).where("toxicity < 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without line sequences that occurred earlier."""
    cleaned = _together(remove_repeated_lines(_apart(docs)), docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and each repeated row once."""
    groups = near_duplicates(docs).where("not kept").checkpoint()
    return with_key(_without(docs, groups)).dropDuplicates(["doc_id", KEY]).drop(KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than 5 % is benchmark text."""
    return _without(docs, contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, default_tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed sequences' plan."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
