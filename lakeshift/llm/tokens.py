"""Token ids of whole texts with a byte-level BPE vocabulary.

The same words occur very often, so each distinct word of a batch (with the white space before it)
is encoded once and its ids are copied to every place. The vocabulary's split pattern never joins
text across the start of a white-space run, so this gives the ids of the whole text. Where that does
not hold (white space beyond ASCII, or the name of a special token in the text), the text is
encoded as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakeshift.llm.words import BYTE_VALUES, IS_SPACE, Texts, sized, span_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII, as the bytes of its characters.
_OTHER_SPACE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class WordEncoder:
    """Encodes batches of texts with the vocabulary of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self.whole = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"].encode() for token in content["added_tokens"]]
        # The file writes a byte as a character: itself if printable, else one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items()
            if token.encode() not in self.special
        }
        self.words = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _needs_whole(self, texts: Texts) -> np.ndarray:
        """The numbers of the texts that cannot be encoded word by word."""
        data, found = texts.data, []
        lead = np.flatnonzero(np.isin(data[:-1], np.array(sorted({s[0] for s in _OTHER_SPACE}), np.uint8)))
        for space in _OTHER_SPACE:
            at = lead[lead + len(space) <= len(data)]
            for k, byte in enumerate(space):
                at = at[data[at + k] == byte]
            found.append(at)
        raw = data.tobytes()
        for name in self.special:
            at = raw.find(name)
            while at >= 0:
                found.append(np.array([at]))
                at = raw.find(name, at + 1)
        return np.unique(np.searchsorted(texts.offsets, np.concatenate(found), "right") - 1)

    def _encode_distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given parts of the buffer, one after the other, and how many each has."""
        regular = IS_SPACE[data[starts]] & ~IS_SPACE[data[ends - 1]]
        lengths = (ends - starts)[regular]
        upto = np.cumsum(lengths)
        places = np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts[regular] - (upto - lengths), lengths)
        ids = np.array(self.words.encode_to_numpy(data[places].tobytes().decode()), np.uint32)
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), upto) + 1
        counts = np.zeros(len(starts), np.int64)
        counts[regular] = np.diff(last, prepend=0)
        first = np.zeros(len(starts), np.int64)
        first[regular] = last - counts[regular]
        parts, total = [ids], len(ids)
        for k in np.flatnonzero(~regular).tolist():
            own = np.array(self.words.encode_ordinary(data[starts[k] : ends[k]].tobytes().decode()), np.uint32)
            first[k], counts[k] = total, len(own)
            parts.append(own)
            total += len(own)
        return np.concatenate(parts), np.stack([first, counts])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        texts = Texts(column)
        words = texts.words()
        text_ends = texts.offsets[1:] - 1
        starts = np.concatenate([[0], words.ends[:-1]])[: len(words.ends)]
        begins = words.first[:-1][np.diff(words.first) > 0]
        starts[begins] = texts.offsets[:-1][np.diff(words.first) > 0]
        # What follows the last word of a text is white space and a part of its own.
        tail = np.where(np.diff(words.first) > 0, words.ends[words.first[1:] - 1] if len(words.ends) else 0, texts.offsets[:-1])
        tails = np.flatnonzero(tail < text_ends)
        starts = np.concatenate([starts, tail[tails]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.concatenate([words.ends, text_ends[tails]])[order]
        hashes = span_hashes(BYTE_VALUES[texts.data], starts, ends)
        _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        distinct, (first, counts) = self._encode_distinct(texts.data, starts[index], ends[index])
        lengths = counts[inverse]
        upto = np.cumsum(lengths)
        ids = distinct[np.arange(upto[-1] if len(upto) else 0) + np.repeat(first[inverse] - (upto - lengths), lengths)]
        bounds = np.concatenate([[0], upto])[np.searchsorted(starts, texts.offsets)]
        whole = self._needs_whole(texts)
        if len(whole):
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for k in whole.tolist():
                text = texts.data[texts.offsets[k] : text_ends[k]].tobytes().decode()
                parts[k] = np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
            ids, bounds = np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts])
        return ids, bounds


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0) -> DataFrame:
    """The token ids of each row of ``docs`` in pieces of at most ``size`` tokens.

    A document is its ids followed by ``end_id``; a null text is empty. Only longer ones are cut;
    all pieces but the first are then full. Returns ``doc_id``, ``piece`` (from 0), ``start``
    (ids before it), ``length`` and ``ids`` (little-endian 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            ids, bounds = encoder(tokenizer_file).encode(batch.column("text"))
            counts = np.diff(bounds) + 1
            raw = np.insert(ids, bounds[1:], end_id).astype("<u4")
            pieces = -(-counts // size)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = counts - (pieces - 1) * size
            length = np.where(piece == 0, head[row], size)
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * size)
            offsets = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start.astype(np.int64)),
                    pa.array(length.astype(np.int64)),
                    data.cast(pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
