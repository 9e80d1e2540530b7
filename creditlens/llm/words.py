"""Words of whole Arrow text columns as numpy arrays, without a Python object for each word.

A word is a maximal run of bytes other than ASCII white space (``[\\x20\\x09-\\x0D]``). The functions work on the UTF-8
bytes that Arrow holds, so their cost is a few nanoseconds for each byte. Words and word sequences are identified by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are taken apart at a time; only a longer single document exceeds it.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = _LOWER.copy()
_LETTERS[[*range(97), *range(123, 128)]] = 0x20
_LETTERS[65:91] = np.arange(97, 123)

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, value in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, value, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of several documents in reading order."""

    data: np.ndarray  #: bytes of all documents
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each document's first word, and the number of words at the end
    hash: np.ndarray  #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """Index of the document that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Words of a text column.

    ``lower`` turns A-Z into a-z first and leaves all other letters as they are. ``letters`` does so too, and splits at
    every ASCII character that is no letter.
    """
    data, offsets = column_bytes(texts)
    if lower or letters:
        data = (_LETTERS if letters else _LOWER)[data]
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    at = edges[(edges > 0) & (edges < len(data))]
    opens[at] = inside[at]
    closes[at - 1] = inside[at - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _BYTE_POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every window of ``size`` consecutive words of one document."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=total[1:])
    hashes = mix((total[size:] - total[:-size]) * down[: n + 1 - size])
    last = np.repeat(words.first[1:], words.counts)[: n + 1 - size]
    at = np.flatnonzero(np.arange(n + 1 - size) + size <= last)
    return at, hashes[at]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, or one longer document."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        at = 0
        while at < len(lengths):
            to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def with_arrays(batch: pa.RecordBatch, arrays: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns replaced, or added at the end."""
    held = {name: batch.column(name) for name in batch.schema.names} | arrays
    return pa.RecordBatch.from_arrays(list(held.values()), names=list(held))


def hash_bytes(data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each ``start``."""
    value = np.full(len(start), size, np.uint64)
    for i in range(size):
        value = value << np.uint64(8) | data[start + i].astype(np.uint64) if size <= 4 else mix(value + data[start + i])
    return mix(value * np.uint64(_BASE))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Lists of ``counts`` values each, taken from ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
