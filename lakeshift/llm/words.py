"""Words and word sequences of many texts at once, as numpy arrays of 64-bit hashes.

A whole Arrow batch is one byte buffer here. Every text is followed by a line feed, so no word
runs from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
# Bytes hashed at a time: keeps the 8-byte work arrays small however long a text is.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_POSITION_FACTORS = _RANDOM.integers(1, 2**63, (2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``; spans are in order and do not overlap.

    ``values`` are 64-bit values, or bytes that are mapped to such values slice by slice.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low, high = int(starts[at]), int(ends[upto - 1])
        power, inverse = _powers_up_to(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * power[: high - low], out=sums[1:])
        first, last = starts[at:upto] - low, ends[at:upto] - low
        out[at:upto] = (sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)
        at = upto
    return mixed(out)


def sized(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes; a larger row comes alone."""
    for batch in batches:
        parts = max(1, -(-batch.nbytes // limit))
        while parts > 1 and batch.num_rows > 1:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            rows = max(1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(0, rows)
            batch = batch.slice(rows)
            parts = 1 + (batch.num_rows > 0 and int(ends[-1] - ends[rows - 1]) > limit)
        if batch.num_rows:
            yield batch


class Texts:
    """The texts of one Arrow column as one buffer; a null is an empty text.

    ``data`` are the bytes and ``offsets`` where each text begins; each ends in a line feed.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        kind = pa.large_binary()
        joined = pc.binary_join_element_wise(
            pc.fill_null(column.cast(kind), pa.scalar(b"", kind)), pa.scalar(b"\n", kind), pa.scalar(b"", kind)
        )
        _, offsets, data = joined.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
        self.data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = self.data[: self.offsets[-1]]

    def words(self, fold_case: bool = False) -> "Words":
        """Runs of bytes other than ASCII white space; ``fold_case`` reads A-Z as a-z."""
        space = IS_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edges = np.concatenate([[0], edges])
        starts, ends = edges[0::2], edges[1::2]
        table = _FOLDED_VALUES if fold_case else BYTE_VALUES
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
            low, high = int(starts[at]), int(ends[upto - 1])
            hashes[at:upto] = span_hashes(table[self.data[low:high]], starts[at:upto] - low, ends[at:upto] - low)
            at = upto
        return Words(starts, ends, hashes, np.searchsorted(starts, self.offsets))


class Words:
    """``starts`` and ``ends`` in the buffer, ``hashes``, and ``first``: the first word of each text."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, first: np.ndarray):
        self.starts, self.ends, self.hashes, self.first = starts, ends, hashes, first


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """The hash of ``width`` items from each item on; past the end, of those that are left."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(width, len(hashes))):
        out[: len(hashes) - k] += hashes[k:] * _POSITION_FACTORS[seed, k]
    return mixed(out)


def full_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Which items begin a window of ``width`` items that ends within their own text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(first[0], first[-1]) + width <= ends
