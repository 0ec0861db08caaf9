"""Removal of line sequences that already occurred earlier in the corpus.

Every three consecutive lines that hold a word form a window. Windows are compared over the whole
corpus by a 128-bit digest of their words, so spacing does not matter. The first occurrence, by
document id and position, stays. The lines of all later ones are removed; overlapping windows
merge, so a long repeated passage disappears as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeshift.llm.row_keys import KEY, join_results, with_key
from lakeshift.llm.words import Texts, full_windows, sized, span_hashes, window_hashes

WINDOW_LINES = 3
# A name that no column of the documents has.
RANGES = "_line_ranges"


def line_windows(docs: DataFrame) -> DataFrame:
    """One row for each window: document, first and last line (from 0), and digest."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            texts = Texts(batch.column("text"))
            words = texts.words()
            breaks = np.flatnonzero(texts.data == 10)
            line_of_word = np.searchsorted(breaks, words.starts)
            begins = np.flatnonzero(np.diff(line_of_word, prepend=-1))
            lines = line_of_word[begins]
            hashes = span_hashes(words.hashes, begins, np.append(begins[1:], len(words.hashes))[: len(begins)])
            first_break = np.searchsorted(breaks, texts.offsets)
            first = np.searchsorted(lines, first_break)
            at = np.flatnonzero(full_windows(first, WINDOW_LINES))
            text_of = np.searchsorted(first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text_of)),
                    batch.column(KEY).take(pa.array(text_of)),
                    pa.array((lines[at] - first_break[text_of]).astype(np.int32)),
                    pa.array((lines[at + WINDOW_LINES - 1] - first_break[text_of]).astype(np.int32)),
                    pa.array(window_hashes(hashes, WINDOW_LINES)[at].view(np.int64)),
                    pa.array(window_hashes(hashes, WINDOW_LINES, 1)[at].view(np.int64)),
                ],
                ["doc_id", KEY, "line", "last_line", "digest_a", "digest_b"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", KEY, "text").mapInArrow(
        windows, f"doc_id {kind}, {KEY} long, line int, last_line int, digest_a long, digest_b long"
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document with later occurrences: the line ranges to remove, as ``ranges``.

    Where a window overlaps its own first occurrence (one line repeated many times), the lines of
    the first occurrence stay.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", KEY, "line", "last_line")
    digest = ["digest_a", "digest_b"]
    first = windows.groupBy(digest).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col(KEY) == F.col(f"first.{KEY}"))
    begin = F.when(same_text, F.greatest("line", F.col("first.last_line") + 1)).otherwise(F.col("line"))
    later = windows.join(first, digest).where(~(same_text & (F.col("line") == F.col("first.line"))))
    return (
        later.select("doc_id", KEY, F.struct(begin.alias("begin"), F.col("last_line").alias("end")).alias("range"))
        .groupBy("doc_id", KEY)
        .agg(F.collect_set("range").alias("ranges"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without later occurrences of line sequences, and ``n_lines`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, but for those two. All rows stay: a document
    that repeats an earlier one as a whole keeps an empty text. A text of fewer than three lines
    with a word is never changed, a null text stays null (no lines), and an empty one has one
    line. Rows that repeat id and text are one document and get the same result.
    """
    docs = docs.drop("n_lines", "n_removed")
    keyed = with_key(docs)
    marked = join_results(keyed, repeated_lines(keyed).withColumnRenamed("ranges", RANGES)).drop(KEY)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            texts, total, removed = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column(RANGES).to_pylist()):
                total.append(0 if text is None else text.count("\n") + 1)
                gone = 0
                if ranges:
                    lines = text.split("\n")
                    kept, at = [], 0
                    for r in sorted(ranges, key=lambda r: (r["begin"], r["end"])):
                        kept += lines[at : max(at, r["begin"])]
                        at = max(at, r["end"] + 1)
                    kept += lines[at:]
                    gone, text = len(lines) - len(kept), "\n".join(kept)
                texts.append(text)
                removed.append(gone)
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(texts, batch.column("text").type)
            columns |= {"n_lines": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    counts = [StructField("n_lines", LongType()), StructField("n_removed", LongType())]
    return marked.mapInArrow(cut, StructType([*docs.schema.fields, *counts]))
