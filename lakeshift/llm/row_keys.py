"""Identity of document rows.

A document is known by its id and its text together. Rows that repeat both are the same document
and always get the same result, and two texts under one id stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "_text_key"


def text_key() -> Column:
    """A 64-bit key of the text, also for a null text."""
    return F.xxhash64("text")


def with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, text_key())


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """``docs`` (with their keys) and the result row of each, or nulls.

    ``results`` holds ``doc_id``, the key and further columns, one row for each document. Null
    ids match each other.
    """
    renamed = results.withColumnsRenamed({"doc_id": "_result_id", KEY: "_result_key"})
    match = docs["doc_id"].eqNullSafe(renamed["_result_id"]) & (docs[KEY] == renamed["_result_key"])
    return docs.join(renamed, match, "left").drop("_result_id", "_result_key")
