"""Words of Arrow text columns and their hashes, computed on whole buffers.

Word classes are given per byte of UTF-8. Every class used here decides on ASCII
bytes alone, so bytes and code points agree. Hashes are 64-bit polynomials passed
through a mixer: equal words always agree, and two of n different words collide
with probability about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Words as runs without white space (space, tab to carriage return).
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words as runs of ASCII digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = True

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), SLICE_BYTES + 2)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.empty(len(values) + 1, np.uint64)
    out[0] = 0
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each position on; fewer than n words give none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    sums = _sums(words)
    return mix((sums[n:] - sums[:-n]) * powers(len(words) - n + 1)[1] + np.uint64(n))


class Words(NamedTuple):
    """Row i holds the words first[i] to first[i + 1]; starts and ends index data."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def row(self) -> np.ndarray:
        """Each word's row."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, n: int, sums: np.ndarray) -> np.ndarray:
        """The hash of each word's first n bytes, or of the whole shorter word."""
        end = np.minimum(self.end, self.start + n)
        return mix((sums[end] - sums[self.start]) * powers(len(self.data) + 1)[1][self.start])

    def byte_sums(self) -> np.ndarray:
        return _sums(_BYTE_VALUES[self.data])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets into them; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool) -> Words:
    """All words of a text column; with lower, A to Z count as a to z."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _FOLD[data]
    n = len(data)
    inside = word_bytes[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < n]] = False
    after[offsets[offsets > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = _sums(_BYTE_VALUES[data])
    hashes = mix((sums[end] - sums[start]) * powers(n + 1)[1][start])
    return Words(np.searchsorted(start, offsets), start, end, hashes, data)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts hold about a megabyte together, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
