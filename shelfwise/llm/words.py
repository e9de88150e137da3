"""Whole-batch word scanning and hashing on Arrow string columns.

Texts of an Arrow batch lie back to back in one byte buffer. The functions
here find and hash every word of that buffer with a few numpy passes, so no
Python loop runs per word. Batches are cut into slices of bounded size
first; a single long text is one slice of its own and is never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
ODD = 0x9E3779B97F4A7C15


def byte_set(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[np.frombuffer(members, dtype=np.uint8)] = True
    return out


# Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set(b" \t\n\x0b\x0c\r")
# Terms end at anything but ASCII letters, digits and the bytes of other letters.
NOT_TERM = ~byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + bytes(range(128, 256)))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))


_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd number modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        both = [np.full(max(n, SLICE_BYTES + 2), x, dtype=np.uint64) for x in (ODD, pow(ODD, -1, 1 << 64))]
        for x in both:
            x[0] = 1
        _powers = np.cumprod(both[0]), np.cumprod(both[1])
    return _powers


@dataclass
class Words:
    """Words of a slice: ``doc`` is the row of each word, ``first`` the index of each row's first word."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        _, down = powers(len(self.sums))
        return mix((self.sums[end] - self.sums[self.start]) * down[self.start] + (end - self.start).astype(np.uint64))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and each row's offsets in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows whose texts hold at most ``most`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    at = buffers(batch.column(column))[1]
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield batch.slice(row, last - row)
        row = last


def scan(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find all words of a slice; A-Z count as lower case."""
    raw, at = buffers(texts)
    raw = LOWER_ASCII[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = ~separators[raw]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    firsts = at[:-1][at[:-1] < at[1:]]
    begins[firsts] = inside[firsts]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    lasts = at[1:][at[:-1] < at[1:]] - 1
    ends[lasts] = inside[lasts]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, at)
    up, _ = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], out=sums[1:])
    return Words(raw, start, end, np.repeat(np.arange(len(at) - 1), np.diff(first)), first, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct runs of ``size`` words, sorted, and the offsets of the rows.

    A row with fewer words has one run of them all; a row without words none.
    """
    h = words.hashes()
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(words.rows), runs)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[:-1][doc]
    length = np.minimum(size, counts)[doc]
    value = length.astype(np.uint64)
    padded = np.concatenate([h, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        value = mix(value * np.uint64(ODD) + np.where(k < length, padded[begin + k], np.uint64(k)))
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[new], doc[new]
    return value, np.searchsorted(doc, np.arange(words.rows + 1))
