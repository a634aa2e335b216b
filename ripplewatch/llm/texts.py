"""Whole texts as byte arrays: words, lines and 64-bit fingerprints in NumPy.

An Arrow string column is one run of UTF-8 bytes plus offsets, so a slice of
documents is tokenised and hashed with a few array operations and no Python
loop over documents or words. All separators used here are ASCII, which never
occurs inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # bytes worked on at once; a longer document is a slice of its own

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def salted(x: np.ndarray, salt: int) -> np.ndarray:
    """An independent fingerprint of each value for every ``salt``."""
    return mix(x ^ mix(np.array([salt], np.uint64) + _ODD))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        for name, base in (("up", _ODD), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Spans:
    """Fingerprints of any span of a sequence, from one pass of prefix sums."""

    prefix: np.ndarray
    down: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Spans:
        up, down = _powers(len(codes))
        prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=prefix[1:])
        return cls(prefix, down)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans get equal fingerprints wherever they stand."""
        value = (self.prefix[ends] - self.prefix[starts]) * self.down[starts]
        return mix(value + (ends - starts).astype(np.uint64) * _LENGTH)

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of every ``width`` consecutive items."""
        n = len(self.prefix) - 1 - width + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        value = (self.prefix[width : width + n] - self.prefix[:n]) * self.down[:n]
        return mix(value + np.uint64(width * int(_LENGTH) & 0xFFFFFFFFFFFFFFFF))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~SPACE
LETTERS_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Texts:
    """A run of whole documents: their bytes and where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """A-Z in lower case; other characters unchanged."""
        return Texts(LOWER[self.data], self.offsets)

    def words(self, letters: np.ndarray = NOT_SPACE) -> Words:
        """Maximal runs of bytes in ``letters`` that never cross documents."""
        inside = letters[self.data]
        before = np.empty(len(inside) + 1, bool)
        before[0] = before[-1] = False
        before[1:] = inside
        before[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.empty(len(inside) + 1, bool)
        after[:-1] = inside
        after[-1] = False
        after[self.offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def lines(self) -> Words:
        """The pieces of each document between newlines, empty ones included."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.offsets[1:]])
        owner = np.concatenate(
            [np.arange(len(self)), np.searchsorted(self.offsets, breaks, side="right") - 1]
        )
        order = np.lexsort((starts, owner))
        # A document's k-th line starts after its k-th break and ends at the next.
        ends = ends[np.lexsort((ends, np.concatenate([owner[len(self):], np.arange(len(self))])))]
        first = np.searchsorted(owner[order], np.arange(len(self) + 1))
        return Words(starts[order], ends, first)

    def spans(self) -> Spans:
        return Spans.of(_BYTE_CODES[self.data])


@dataclass
class Words:
    """Pieces of texts: byte bounds, and the number of the first piece of each document."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The document of each piece."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def fits(self, width: int) -> np.ndarray:
        """For every ``width`` consecutive pieces, whether one document holds them all."""
        n = max(0, len(self) - width + 1)
        last = np.repeat(self.first[1:], self.counts())[:n]
        return np.arange(n) + width <= last


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``width`` beginning at one of ``starts``."""
    opened = np.bincount(starts, minlength=n + 1)[: n + 1]
    change = opened.copy()
    change[width:] -= opened[: max(0, n + 1 - width)]
    return np.cumsum(change[:-1]) > 0


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Runs of whole documents of at most ``limit`` bytes, or one longer document."""
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        low, high = texts.offsets[at], texts.offsets[to]
        yield at, to, Texts(texts.data[low:high], texts.offsets[at : to + 1] - low)
        at = to


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over bytes that are already UTF-8."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2])
