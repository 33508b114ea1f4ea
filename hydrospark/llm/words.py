"""Flat word tables over batches of texts, so that text statistics run in NumPy.

A text column arrives in a task as one Arrow array. `pieces` cuts it into
stretches of half a megabyte, and `Words` finds and hashes every word of a
stretch at once. Memory is bounded by the stretch size or the longest text.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
#: Bytes hashed together; longer only for a longer span.
HASH_BYTES = 1 << 17
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15

#: The bytes that separate words: space, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@functools.cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for HASH_BYTES positions."""
    return _powers(_BASE, HASH_BYTES), _powers(pow(_BASE, -1, 1 << 64), HASH_BYTES)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, U64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def pieces(texts: pa.Array, most: int = 60_000, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text offsets of stretches of a binary array, of at most so many texts and bytes; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes anywhere.

    Spans must be in order and not overlap. They are hashed in runs of
    HASH_BYTES, so that a long text needs little more memory than its own.
    """
    powers, inverse = _power_tables()
    code = np.empty(len(start), U64)
    first = 0
    while first < len(start):
        begin = start[first]
        last = int(np.searchsorted(end, begin + HASH_BYTES - 1, "right"))
        if last > first:
            part = data[begin : end[last - 1]]
            sums = np.zeros(len(part) + 1, U64)
            np.cumsum((part.astype(U64) + U64(1)) * powers[: len(part)], out=sums[1:])
            code[first:last] = (sums[end[first:last] - begin] - sums[start[first:last] - begin]) * inverse[start[first:last] - begin]
        else:  # one span longer than the tables
            last = first + 1
            total, power = 0, 1
            for at in range(int(begin), int(end[first]), HASH_BYTES):
                part = data[at : min(at + HASH_BYTES, int(end[first]))]
                total += int(((part.astype(U64) + U64(1)) * powers[: len(part)]).sum(dtype=U64)) * power
                power = power * pow(_BASE, HASH_BYTES, 1 << 64) % (1 << 64)
            code[first] = total % (1 << 64)
        first = last
    return mix(code + (end - start).astype(U64) * U64(0xD6E8FEB86659FD93))


class Words:
    """Every word of a stretch of texts, in order.

    start, end: byte positions; text: number of the text; hash: 64 bits of the
    word; first: number of the first word of each text, with one more at the end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~spaces[data]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        ends = inside[:-1] & ~inside[1:]
        filled = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[filled] = inside[filled]  # a word ends with its text
        lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        ends[lasts] = inside[lasts]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hash = span_hashes(data, self.start, self.end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of `size` words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        code = np.zeros(n, U64)
        for k in range(size):
            code = code * U64(_BASE) + self.hash[k : k + n]
        whole = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return whole, mix(code[whole])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each distinct run of `size` words, ordered by text.

        A text of fewer words has its whole sequence as its only shingle.
        """
        at, code = self.windows(size)
        text = self.text[at]
        counts = np.diff(self.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            own = np.zeros(len(short), U64)
            for k in range(size - 1):
                more = counts[short] > k
                own[more] = own[more] * U64(_BASE) + self.hash[self.first[short[more]] + k]
            text = np.concatenate([text, short])
            code = np.concatenate([code, mix(own + counts[short].astype(U64))])
        keys = np.sort((text.astype(U64) << U64(48)) | (code >> U64(16)))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        return (keys >> U64(48)).astype(np.int64), mix(keys & U64((1 << 48) - 1))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; first: as in `Words`, 0 where a text has none."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype != U64 else U64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def by_piece(texts: pa.Array, measure: Callable[[np.ndarray, np.ndarray], list[np.ndarray | pa.Array]], names: list[str], types: list[pa.DataType], most: int = 60_000) -> pa.Array:
    """A struct array of what `measure` returns for each stretch of the texts."""
    parts = [[pa.array(v, t) if not isinstance(v, pa.Array) else v for v, t in zip(measure(*piece), types, strict=True)] for piece in pieces(texts, most)]
    columns = [pa.concat_arrays([p[k] for p in parts]) if parts else pa.array([], t) for k, t in enumerate(types)]
    return pa.StructArray.from_arrays(columns, names=names)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array with so many of the values in each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
