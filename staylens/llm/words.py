"""Words of text blocks as flat numpy arrays, straight from Arrow's buffers.

A word is a run of bytes other than space and the ASCII controls 9 to 13. All
functions here run inside Arrow batches on the executors; a block is a bounded
number of bytes (or one longer text), so memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, U), np.ones(1, U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            grown = []
            for b in (self.base, pow(self.base, -1, 1 << 64)):
                a = np.full(n, b, U)
                a[0] = 1
                grown.append(np.multiply.accumulate(a))
            self.up, self.down = grown
        return self.up, self.down


_BYTES = _Powers(0x9E3779B97F4A7C15)
_SPANS = (_Powers(0xFF51AFD7ED558CCD), _Powers(0xC4CEB9FE1A85EC53))


class Spans:
    """Hashes of any spans ``[i, j)`` of a sequence of 64-bit values, from
    prefix sums of a polynomial; equal spans hash alike wherever they stand."""

    def __init__(self, values: np.ndarray, which: int = 0, powers: _Powers | None = None):
        up, self.down = (powers or _SPANS[which]).upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, U)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


class Words:
    """``start``/``end``: byte range of each word in ``data``; ``first[d]``:
    index of the first word of text ``d``; ``doc``: the text of each word."""

    def __init__(self, texts: pa.Array, fold: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None else np.zeros(0, np.uint8)
        self.at = at - at[0]
        self.data = _FOLD[data] if fold else data
        word = ~_SPACE[data]
        start, end = word.copy(), word.copy()
        start[1:] &= ~word[:-1]
        end[:-1] &= ~word[1:]
        left, right = self.at[:-1][self.at[:-1] < len(data)], self.at[1:][self.at[1:] > 0] - 1
        start[left] = word[left]
        end[right] = word[right]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(n), self.count)

    def hashes(self) -> np.ndarray:
        return Spans(self.data.astype(U) + U(1), powers=_BYTES)(self.start, self.end)

    def text(self, d: int) -> bytes:
        return self.data[self.at[d] : self.at[d + 1]].tobytes()

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum of the words' values for each text."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.first[1:]] - total[self.first[:-1]]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # workers outlive their tasks


def folded(texts: pa.Array) -> pa.Array:
    """Texts, none of them null, with A to Z as small letters."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return texts
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]] if at[-1] > at[0] else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(data))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)


def unsigned(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x, dtype=np.int64).view(U)


def spaced(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept words with one space after each: the bytes, where each kept word
    starts in them, and how many words each text keeps."""
    keep = np.ones(len(words.start), bool) if keep is None else keep
    size = (words.end - words.start)[keep] + 1
    start = np.cumsum(size) - size
    data = words.data[np.minimum(np.arange(size.sum()) + np.repeat(words.start[keep] - start, size), len(words.data) - 1)]
    data[start + size - 1] = 32
    return data, start, words.per_doc(keep.astype(np.int64))


def joined(words: Words, keep: np.ndarray | None = None) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, start, count = spaced(words, keep)
    first = np.concatenate(([0], np.cumsum(count)))
    at = np.append(start, len(data))[first]
    inner = np.ones(len(data), bool)
    inner[at[1:][count > 0] - 1] = False  # no space after a text's last word
    offsets = at - np.concatenate(([0], np.cumsum(count > 0)))
    return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inner]))
