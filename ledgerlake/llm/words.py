"""Words and their hashes for many texts at once, as NumPy arrays over an Arrow column.

A word is a maximal run of bytes other than ASCII white space; words never
span two texts. Hashes are 64-bit and depend on nothing but the words, so
equal word sequences meet in any task of any run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes, so memory follows
#: the longest single text, not the number of rows Spark puts in a batch.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 16

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240101).integers(1 << 62, 1 << 63, 256, np.uint64)


class Words(NamedTuple):
    """Words of a slice of texts: text i has words first[i] .. first[i + 1] - 1
    and the bytes data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: int, cache: list[np.ndarray], n: int) -> np.ndarray:
    if not cache or len(cache[0]) < n:
        size = max(n, _BLOCK + 4096)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        cache[:] = [np.multiply.accumulate(steps)]
    return cache[0][:n]


_UP: list[np.ndarray] = []
_DOWN: list[np.ndarray] = []


def up(n: int) -> np.ndarray:
    return _powers(_BASE, _UP, n)


def down(n: int) -> np.ndarray:
    return _powers(pow(_BASE, -1, 1 << 64), _DOWN, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text (by default ``SLICE_BYTES``), or one row."""
    size = size or SLICE_BYTES
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        row = 0
        while row < batch.num_rows:
            before = total[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(row, end - row)
            row = end


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of each text; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets), offsets)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    data, starts, ends = words[:3]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        low, high = starts[i], ends[j - 1]
        terms = _BYTE_VALUES[data[low:high]] * up(high - low)
        spans = np.empty(2 * (j - i), np.int64)
        spans[::2], spans[1::2] = starts[i:j] - low, ends[i:j] - low
        sums = np.add.reduceat(np.append(terms, np.uint64(0)), spans)[::2]
        out[i:j] = sums * down(high - low)[starts[i:j] - low]
        i = j
    return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; [i] starts at word i."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up(len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down(n))


def whole_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash of each text's whole word sequence; 0 for a text without words."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up(len(hashes)), out=sums[1:])
    total = sums[first[1:]] - sums[first[:-1]]
    total *= down(len(hashes) + 1)[first[:-1]]
    return np.where(np.diff(first) > 0, mix(total + np.diff(first).astype(np.uint64)), np.uint64(0))


def binary_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """values[first[i]:first[i + 1]] as the bytes of row i."""
    values = np.ascontiguousarray(values)
    offsets = pa.py_buffer((np.asarray(first, np.int64) * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(values)])
