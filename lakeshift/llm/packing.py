"""Packing of token pieces into as few fixed-size sequences as possible, by minimum bin slack.

Pieces of equal length are interchangeable, so the plan needs only the number of pieces of each
length: at most ``size`` numbers, however large the corpus. For each sequence, a bitset of
reachable sums finds the fullest combination of the lengths that are left, beginning with the
longest one. That combination is used as often as the counts allow and then removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.tokens import token_pieces
from lakeshift.session import checkpoint_root

# Pieces of one length that are numbered in one task.
ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 64


def fullest_combination(counts: dict[int, int], size: int) -> dict[int, int]:
    """How many pieces of each length fill one sequence best, the longest piece included."""
    longest = max(counts)
    room, reach, steps = size - longest, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = {longest: 1}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows of ``length, first rank, copies in a sequence, first sequence, offset``: the pieces of this
    length from that rank on fill consecutive sequences with so many copies each.
    """
    counts = dict(counts)
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        chosen = fullest_combination(counts, size)
        times = min(counts[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], copies, sequence, offset))
            offset += length * copies
            used[length] += copies * times
            counts[length] -= copies * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` holds ``doc_id``, ``piece`` and ``length`` (1 to ``size``); other columns pass
    through. It is read several times, so pass a stored or checkpointed table.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, size)
    buckets = max(MIN_BUCKETS, sum(histogram.values()) // ROWS_PER_BUCKET)
    names = pieces.columns
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    cell = ["length", "_bucket"]
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(cell).agg(F.count("*").alias("_n"))
    sizes = sizes.select(*cell, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_cell = Window.partitionBy(cell).orderBy(*[c for c in names if c != "length"])
    ranked = dealt.withColumn("_rank", F.row_number().over(in_cell) - 1).join(sizes, cell)
    ranked = ranked.select(*names, (F.col("_rank") + F.col("_before")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            row = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            turn, copy = np.divmod(rank - row[:, 1], row[:, 2])
            columns = {name: batch.column(name) for name in names}
            columns |= {"sequence_id": pa.array(row[:, 3] + turn), "offset": pa.array(row[:, 4] + copy * length)}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """The packing plan of all ``docs``: one row for each piece, with its place and a checksum of its ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null and empty texts are one end token. Repeated rows are packed once each.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, size)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return pack(pieces, size)


def packed_sequences(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids`` (at most ``size`` numbers, as bytes)."""
    checkpoint_root(docs.sparkSession)
    placed = pack(token_pieces(docs, tokenizer_file, size).checkpoint(), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts["ids"], F.lit(b""), lambda whole, part: F.concat(whole, part))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
