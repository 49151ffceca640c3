"""Words of many texts at once, as numpy arrays.

A word is a run of digits, letters a to z (A to Z count as their lower case) and
characters outside ASCII. Words and runs of words are compared by 64-bit hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0") : ord("9") + 1] = True
_IN_WORD[ord("a") : ord("z") + 1] = True
_IN_WORD[128:] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """The words of a run of texts: text i has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray  # lower-cased UTF-8 bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray
    bounds: np.ndarray
    ranges: RangeHashes  # hashes of parts of the data, such as a word's beginning

    def joined(self, first: int, last: int) -> str:
        """Words ``first`` up to ``last`` with single blanks between them."""
        pieces = zip(self.starts[first:last].tolist(), self.ends[first:last].tolist())
        return b" ".join(self.data[s:e].tobytes() for s, e in pieces).decode("utf-8", "replace")

    def text_of_word(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of each text in them; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_BASE), of(_BASE_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


class RangeHashes:
    """64-bit hashes of any byte ranges of some data; equal contents have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverses = _powers(1 << max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def words_of(column: pa.Array) -> Words:
    """The words of every text of a string column."""
    data, limits = text_bytes(column)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[limits[:-1][limits[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[limits[1:][limits[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    ranges = RangeHashes(data)
    return Words(data, starts, ends, ranges(starts, ends), np.searchsorted(starts, limits), ranges)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words that lies within one text."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.full(n, np.uint64(length) * np.uint64(0xA24BAED4963EE407), dtype=np.uint64)
    for j in range(length):
        total += words.hashes[j : j + n] * _PLACE[j]
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    first = np.flatnonzero(np.arange(length, n + length) <= room)
    return first, mixed(total[first])
