"""Words of whole Arrow text columns as numpy arrays.

A text column arrives from Spark as one UTF-8 buffer with offsets. The functions
here find and hash every word of many documents at once, without making a
Python string per document, so that the operators work on arrays of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

# The white space that separates words: space, tab, \n, \v, \f, \r.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NEW_LINE = np.zeros(256, bool)
NEW_LINE[10] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``data[start:end]``; equal bytes hash alike."""
    up, down = _power_tables(len(data))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[np.minimum(starts, len(data) - 1)])


@dataclass
class Spans:
    """Maximal runs of bytes between separators, for a block of documents."""

    doc: np.ndarray  # row of the span's document within the block
    start: np.ndarray  # byte offsets within the block
    end: np.ndarray
    hash: np.ndarray


@dataclass
class Block:
    """Consecutive documents of a column: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def spans(self, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = LOWER) -> Spans:
        pieces, at = [], 0
        while at < len(self.data):
            cut = min(at + BLOCK_BYTES, len(self.data))
            if cut < len(self.data):  # end the piece where a span ends, however long that is
                gap = np.flatnonzero(separators[self.data[at:cut]])
                while not len(gap) and cut < len(self.data):
                    more = separators[self.data[cut : cut + BLOCK_BYTES]]
                    gap = np.flatnonzero(more) + cut - at
                    cut = min(cut + BLOCK_BYTES, len(self.data))
                    gap = gap[:1]
                cut = at + int(gap[-1]) + 1 if len(gap) else len(self.data)
            pieces.append(self._piece(at, cut, separators, letters))
            at = cut
        if not pieces:
            none = np.zeros(0, np.int64)
            return Spans(none, none, none, none.astype(np.uint64))
        start, end, hashes = (np.concatenate(x) for x in zip(*pieces, strict=True))
        return Spans(np.searchsorted(self.offsets, start, "right") - 1, start, end, hashes)

    def _piece(self, at: int, cut: int, separators: np.ndarray, letters: np.ndarray):
        data = self.data[at:cut]
        inside = ~separators[data]
        edges = self.offsets[(self.offsets > at) & (self.offsets < cut)] - at
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return start + at, end + at, span_hashes(letters[data], start, end)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per document, the number of its bytes that are set in ``mask``."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents of about ``size`` bytes;
    NULL reads as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = offsets[first], offsets[last]
        yield Block(first, last, data[lo:hi], offsets[first : last + 1] - lo)
        first = last


def shingles(words: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within one document, and the
    position of its first word among ``words``."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words.hash[k : k + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[length - 1 :])
    return mix(h[at] + np.uint64(length)), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out
