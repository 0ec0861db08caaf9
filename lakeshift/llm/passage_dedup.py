"""Passages that occur in several places of the corpus, by content-defined chunks.

A gear hash rolls over the words of a text: each step shifts the old value and adds the next
word's value, so it depends on the last two words only. A chunk ends where this hash is smallest
among its four neighbours on either side. Chunks therefore have at least five words, about nine on
average, and an insertion changes only the chunks around it. Chunks are matched by a 128-bit digest.
Repeated chunks next to each other join into runs. A repeat seldom begins and ends where chunks do, so
each run is then extended word by word, as long as the text around its first occurrence is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeshift.llm.row_keys import KEY, with_key
from lakeshift.llm.words import Texts, Words, mixed, sized, span_hashes

REACH = 4
# A repeat shorter than this many words may be chance; it is not reported.
MIN_WORDS = 12


def chunk_starts(words: Words) -> np.ndarray:
    """The first word of each chunk; a text always begins one."""
    n = len(words.hashes)
    gear = words.hashes.copy()
    gear[1:] += words.hashes[:-1] << np.uint64(32)
    gear = mixed(gear)
    padded = np.concatenate([np.zeros(REACH, np.uint64), gear, np.zeros(REACH, np.uint64)])
    lowest = np.ones(n, bool)
    for k in range(1, REACH + 1):
        lowest &= gear < padded[REACH - k : REACH - k + n]
        lowest &= gear <= padded[REACH + k : REACH + k + n]
    starts = np.flatnonzero(lowest)
    return np.union1d(starts, words.first[:-1][np.diff(words.first) > 0])


def chunks(docs: DataFrame) -> DataFrame:
    """One row for each chunk: document, place in words, digest, and how far equal text may go on around it.

    ``before`` and ``after`` are in words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            texts = Texts(batch.column("text"))
            words = texts.words()
            begin = chunk_starts(words)
            end = np.append(begin[1:], len(words.hashes))[: len(begin)]
            text_of = np.searchsorted(words.first, begin, "right") - 1
            # Equal text that went on past the next chunk and the words its end depends on would make that chunk match too.
            reach = (end - begin + REACH + 2).astype(np.int32)
            other = mixed(words.hashes ^ np.uint64(0x5851F42D4C957F2D))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text_of)),
                    batch.column(KEY).take(pa.array(text_of)),
                    pa.array((begin - words.first[text_of]).astype(np.int32)),
                    pa.array((end - begin).astype(np.int32)),
                    pa.array(np.append(reach[:1], reach[:-1])),
                    pa.array(np.append(reach[1:], reach[-1:])),
                    pa.array(span_hashes(words.hashes, begin, end).view(np.int64)),
                    pa.array(span_hashes(other, begin, end).view(np.int64)),
                ],
                ["doc_id", KEY, "word", "n_words", "before", "after", "digest_a", "digest_b"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", KEY, "text").mapInArrow(
        cut, f"doc_id {kind}, {KEY} long, word int, n_words int, before int, after int, digest_a long, digest_b long"
    )


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before (``side`` 0) or from (1) each of the ``places`` in a text on."""
    for batch in sized(batches):
        texts = Texts(batch.column("text"))
        words, data = texts.words(), texts.data.tobytes()
        rows = []
        for k, places in enumerate(batch.column("places").to_pylist()):
            low, high = int(words.first[k]), int(words.first[k + 1])
            for place in places:
                at = low + place["word"]
                begin, end = (at, min(high, at + place["reach"])) if place["side"] else (max(low, at - place["reach"]), at)
                around = data[words.starts[begin] : words.ends[end - 1]].decode() if begin < end else ""
                rows.append((k, place["word"], place["side"], around))
        of, word, side, around = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(of, pa.int64())),
                batch.column(KEY).take(pa.array(of, pa.int64())),
                pa.array(word, pa.int32()),
                pa.array(side, pa.int32()),
                pa.array(around, pa.string()),
            ],
            ["doc_id", KEY, "word", "side", "around"],
        )


def equal_words(own: Iterator[bytes], other: Iterator[bytes]) -> int:
    """How many words two sequences have in common at their beginning."""
    n = 0
    for a, b in zip(own, other):
        if a != b:
            break
        n += 1
    return n


def extended(min_words: int, ids: pa.DataType):
    """A function that extends the runs of each text, joins those that meet and returns the passages."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            texts = Texts(batch.column("text"))
            words, data = texts.words(), texts.data.tobytes()
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            rows = []
            for k, edges in enumerate(batch.column("edges").to_pylist()):
                low, high = int(words.first[k]), int(words.first[k + 1])
                runs = []
                for edge in edges:
                    at, around = low + edge["word"], edge["around"].encode().split()
                    if edge["side"]:
                        own = (data[words.starts[i] : words.ends[i]] for i in range(at, high))
                        runs.append((None, at + equal_words(own, iter(around)), edge))
                    else:
                        own = (data[words.starts[i] : words.ends[i]] for i in range(at - 1, low - 1, -1))
                        runs.append((at - equal_words(own, reversed(around)), None, edge))
                runs.sort(key=lambda run: (run[2]["run"], run[2]["side"]))
                passages = []
                for (begin, _, edge), (_, end, _) in zip(runs[::2], runs[1::2]):
                    sources = set(edge["first_doc_ids"])
                    while passages and begin <= passages[-1][1]:
                        earlier = passages.pop()
                        begin, end, sources = min(begin, earlier[0]), max(end, earlier[1]), sources | earlier[2]
                    passages.append((begin, end, sources))
                rows += [(k, *passage) for passage in passages if passage[1] - passage[0] >= min_words]
            of, begin, end, sources = zip(*rows) if rows else ((), (), (), ())
            of, begin, end = (np.array(x, np.int64) for x in (of, begin, end))
            origin = characters[texts.offsets[of]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(of)),
                    batch.column(KEY).take(pa.array(of)),
                    pa.array((characters[words.starts[begin]] - origin).astype(np.int32)),
                    pa.array((characters[words.ends[end - 1]] - origin).astype(np.int32)),
                    pa.array(end - begin),
                    pa.array([data[words.starts[b] : words.ends[e - 1]].decode() for b, e in zip(begin, end)], pa.string()),
                    pa.array([sorted(x) for x in sources], pa.list_(ids)),
                ],
                ["doc_id", KEY, "start", "end", "n_words", "passage", "first_doc_ids"],
            )

    return extend


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of ``docs`` (``doc_id``, ``text``) that occurred earlier in the corpus.

    One row for each: ``doc_id``, ``start`` and ``end`` (characters from 0, end excluded),
    ``n_words``, ``passage`` (its text) and ``first_doc_ids`` (the documents, in order, that hold the first
    occurrence of its chunks). "Earlier" is by document id, then by place. A passage is found
    whole if it holds a whole chunk. Of random passages, 99.9 % of those of 40 words do, 98 % at 30 words,
    75 % at 20 and 21 % at 12.
    Rows that repeat id and text are one document. Null and empty texts have no passages.
    """
    # Half the key is enough to tell the texts of one id apart, and every chunk carries it.
    docs = with_key(docs.select("doc_id", "text")).withColumn(KEY, F.col(KEY).bitwiseAND(F.lit(0xFFFFFFFF)))
    pieces = chunks(docs)
    digest = ["digest_a", "digest_b"]
    place = F.struct("doc_id", KEY, "word")
    first = pieces.groupBy(digest).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").drop("n")
    later = pieces.join(first, digest).where(place != F.col("first")).drop(*digest)
    # Dealt out by document once, for all steps up to the runs.
    later = later.repartition("doc_id", KEY).dropDuplicates(["doc_id", KEY, "word"])
    in_text = Window.partitionBy("doc_id", KEY).orderBy("word")
    begins = F.col("word") != F.lag(F.col("word") + F.col("n_words")).over(in_text)
    runs = later.withColumn("run", F.sum(F.coalesce(begins, F.lit(True)).cast("int")).over(in_text))

    def edge(side: int, word: Column, reach: str, shift: Column) -> Column:
        source = F.struct("first.doc_id", f"first.{KEY}", (F.col("first.word") + shift).alias("word"))
        return F.struct(F.lit(side).alias("side"), word.alias("word"), F.col(reach).alias("reach"), source.alias("source"))

    n_words = F.col("n_words")
    edges = (
        runs.groupBy("doc_id", KEY, "run")
        .agg(
            F.min_by(edge(0, F.col("word"), "before", F.lit(0)), "word").alias("begin"),
            F.max_by(edge(1, F.col("word") + n_words, "after", n_words), "word").alias("end"),
            F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids"),
        )
        .select("doc_id", KEY, "run", "first_doc_ids", F.inline(F.array("begin", "end")))
    )
    places = edges.groupBy("source", "side").agg(F.max("reach").alias("reach"))
    places = places.groupBy(F.struct("source.doc_id", f"source.{KEY}").alias("_doc")).agg(
        F.collect_list(F.struct("source.word", "side", "reach")).alias("places")
    )
    kind = docs.schema["doc_id"].dataType
    around = with_texts(docs, places).mapInArrow(
        surroundings, f"doc_id {kind.simpleString()}, {KEY} long, word int, side int, around string"
    )
    around = around.select(place.alias("source"), "side", "around").dropDuplicates(["source", "side"])
    # Dealt out as single rows, which are far smaller on disk than the lists made of them.
    found = (
        edges.join(around, ["source", "side"])
        .select(F.struct("doc_id", KEY).alias("_doc"), "run", "side", "word", "around", "first_doc_ids")
        .repartition("_doc")
        .groupBy("_doc")
        .agg(F.collect_list(F.struct("run", "side", "word", "around", "first_doc_ids")).alias("edges"))
    )
    passages = with_texts(docs, found).mapInArrow(
        extended(min_words, to_arrow_type(kind)),
        f"doc_id {kind.simpleString()}, {KEY} long, start int, end int, n_words long, passage string, first_doc_ids array<{kind.simpleString()}>",
    )
    return passages.dropDuplicates(["doc_id", KEY, "start"]).drop(KEY)


def with_texts(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Each row that has one in ``results`` (``_doc``: id and key), with its text and the other columns.

    Repeated rows stay: dropping them here would move whole texts once more.
    """
    texts = docs.select(F.struct("doc_id", KEY).alias("_doc"), "text")
    return texts.join(results, "_doc").select("_doc.*", "text", *results.drop("_doc").columns)
