"""Token ids of a corpus in flat binary files that a training loop maps into memory.

A dataset is a folder of parts in document order. Each part has three files:

* ``<part>.tokens``: the ids as little-endian unsigned integers, 16 bits wide if the vocabulary fits, else 32;
* ``<part>.offsets``: 64-bit integers, where each document begins within the part, then the part's length;
* ``<part>.documents``: the documents' ids, as an Arrow file.

The table ``parts`` in the same folder lists them with each part's first document and first token in the
whole dataset, which are sums over the parts before it. Every attempt of a task writes files of its own
and ``parts`` names those of the attempts that counted, so a lost executor leaves no half-written part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.row_keys import text_key
from lakeshift.llm.tokens import encoder
from lakeshift.llm.words import sized

# Bytes of ids that are read and handed on at a time; a longer document comes alone.
READ_BYTES = 8 << 20


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (a plain path or a URI), and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


class Part:
    """One part's files. They are mapped into memory where the file system allows it."""

    def __init__(self, folder: str, name: str, width: int):
        self.system, self.folder = _located(folder)
        self.name, self.kind = name, np.dtype(f"<u{width}")
        self.tokens_file = self._open("tokens")
        offsets = self._open("offsets")
        self.offsets = np.frombuffer(offsets.read_buffer(offsets.size()), "<i8")

    def _open(self, content: str) -> pa.NativeFile:
        path = f"{self.folder}/{self.name}.{content}"
        return pa.memory_map(path) if isinstance(self.system, fs.LocalFileSystem) else self.system.open_input_file(path)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        self.tokens_file.seek(start * self.kind.itemsize)
        return np.frombuffer(self.tokens_file.read_buffer((stop - start) * self.kind.itemsize), self.kind)

    def document_ids(self) -> pa.ChunkedArray:
        return pa.ipc.open_file(self._open("documents")).read_all().column("doc_id")


class TokenFiles:
    """A written dataset as one long run of ids, for reading without Spark.

    ``len()`` is the number of documents and ``[k]`` the ids of the k-th one; ``tokens`` reads any
    window of the whole run.
    """

    def __init__(self, path: str):
        system, folder = _located(path)
        parts = pq.read_table(f"{folder}/parts", filesystem=system).sort_by("part")
        self.parts = [Part(path, row["name"], row["width"]) for row in parts.select(["name", "width"]).to_pylist()]
        self.first_document = np.append(parts["first_document"], sum(parts["documents"].to_pylist())).astype(np.int64)
        self.first_token = np.append(parts["first_token"], sum(parts["tokens"].to_pylist())).astype(np.int64)

    def __len__(self) -> int:
        return int(self.first_document[-1])

    def __getitem__(self, k: int) -> np.ndarray:
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.first_document, k, "right")) - 1
        begin = k - self.first_document[at]
        return self.parts[at].tokens(*self.parts[at].offsets[begin : begin + 2].tolist())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (at most the end) of the whole dataset."""
        found = [np.zeros(0, np.uint32)]
        for part, first, last in zip(self.parts, self.first_token[:-1].tolist(), self.first_token[1:].tolist()):
            if first < stop and start < last:
                found.append(part.tokens(max(start, first) - first, min(stop, last) - first))
        return np.concatenate(found)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, to the new folder ``path``.

    Documents are in ascending order of ``doc_id`` (null ids first), repeated ids in a fixed order of their
    texts. A null or empty text is ``end_id`` alone. Other columns are ignored. ``path`` must be on storage
    that all executors share.
    """
    system, folder = _located(path)
    system.create_dir(folder)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        width = 2 if max(words.whole.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        system, folder = _located(path)
        files, lengths, first, last = {}, [np.zeros(1, np.int64)], None, None
        for batch in sized(batches):
            if not files:
                files = {content: system.open_output_stream(f"{folder}/{name}.{content}") for content in ("tokens", "offsets", "documents")}
                ids_file = pa.ipc.new_file(files["documents"], pa.schema([batch.schema.field("doc_id")]))
                first = batch.column("doc_id").slice(0, 1)
            ids, bounds = words.encode(batch.column("text"))
            files["tokens"].write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
            ids_file.write_batch(batch.select(["doc_id"]))
            lengths.append(np.diff(bounds) + 1)
            last = batch.column("doc_id").slice(batch.num_rows - 1)
        if files:
            offsets = np.cumsum(np.concatenate(lengths))
            files["offsets"].write(offsets.astype("<i8").tobytes())
            ids_file.close()
            for file in files.values():
                file.close()
            row = [pa.array([x]) for x in (number, name, width, len(offsets) - 1, int(offsets[-1]))]
            yield pa.RecordBatch.from_arrays([*row, first, last], names)

    names = ["part", "name", "width", "documents", "tokens", "first_id", "last_id"]
    schema = f"part long, name string, width long, documents long, tokens long, first_id {kind}, last_id {kind}"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", text_key()).sortWithinPartitions("doc_id", text_key())
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/written")
    # One row for each part: as many as the tasks that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"first_{c[:-1]}") for c in ("documents", "tokens")]
    docs.sparkSession.read.parquet(f"{path}/written").select("*", *bases).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written dataset: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    parts = spark.read.parquet(f"{path}/parts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = Part(path, row["name"], row["width"])
            documents, offsets, at = part.document_ids(), part.offsets, 0
            while at < len(documents):
                upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_BYTES // 4, "right")) - 1)
                inner = offsets[at : upto + 1]
                ids = part.tokens(int(inner[0]), int(inner[-1])).astype("<u4")
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), upto - at, [None, pa.py_buffer((inner - inner[0]) * 4), pa.py_buffer(ids)]
                )
                columns = [documents.slice(at, upto - at).combine_chunks(), pa.array(inner[:-1] + row["first_token"]), pa.array(np.diff(inner)), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                at = upto

    kind = parts.schema["first_id"].dataType.simpleString()
    spread = parts.select("name", "width", "first_token").coalesce(1).repartition(max(1, parts.count()))
    return spread.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")
