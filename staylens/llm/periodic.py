"""Periodic runs of words: stretches that repeat with a fixed period, such as a
phrase that a generator or a scraper wrote over and over.

A run of period ``q`` is a stretch of at least two periods (and ``SHORTEST``
words) in which words ``q`` apart are equal; it is as long as it can be and has no
smaller period. At each scale the texts are cut into blocks of a power of two of
words. The squared differences between a block and every place in the window
that follows it come from one exact convolution, and where they vanish the block
occurs again. A scale looks for distances of about two to four block lengths:
any run with such a period holds a whole block and its next occurrence. The
distance found is a candidate period; comparing hashes of growing spans
extends the repetition to both sides.

The work grows with the number of words times the square of its logarithm, and
a batch of texts is handled at once. Texts are whole; beyond the largest block
the window moves on instead. Null and empty texts have no runs. Rows are judged
one by one, so repeated ids keep their rows. Columns besides ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.convolution import LONGEST, PRIME, sliding_products
from staylens.llm.words import Spans, Words, blocks, joined

SHORTEST = 12
CODES = 1 << 10  # word codes in the convolution; equal codes are confirmed on word hashes
LARGEST = LONGEST // 4  # words in a block
CELLS = 1 << 18  # places transformed at once
RUNS = "array<struct<start: long, length: long, period: long>>"


def recurrences(codes: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, near: int, far: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words, and distances from ``near`` to ``far`` at which
    their codes occur again in the same text. ``first`` and ``last`` bound the
    text of each word."""
    start = np.arange(0, len(codes) - size - near + 1, size)
    start = start[start + size + near <= last[start]]
    width = far - near + size
    padded = np.concatenate((codes, np.zeros(near + width + size)))
    squares = np.concatenate(([0], np.cumsum(padded * padded)))
    window = np.lib.stride_tricks.sliding_window_view
    at_once = max(1, CELLS // (1 << (width - 1).bit_length()))
    for k in range(0, len(start), at_once):
        s = start[k : k + at_once]
        after = s[:, None] + np.arange(near, far + 1)
        products = sliding_products(window(padded, size)[s], window(padded, width)[s + near])
        own = squares[s + size] - squares[s]
        difference = own[:, None] + squares[after + size] - squares[after] - 2 * products
        difference -= np.rint(difference / PRIME) * PRIME
        row, shift = np.nonzero((difference == 0) & (after + size <= last[s][:, None]))
        yield s[row], shift + near


def reach(spans: Spans, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, up to ``room``,
    read forwards (``step`` 1) or backwards (-1)."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) >> 1
        if step > 0:
            same = spans(a, a + middle) == spans(b, b + middle)
        else:
            same = spans(a - middle, a) == spans(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def runs(words: Words, shortest: int = SHORTEST, largest: int = LARGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, as positions among the block's words,
    by start and then period."""
    hashes = words.hashes()
    spans = Spans(hashes)
    codes = (hashes % np.uint64(CODES)).astype(float)
    first, last = (np.repeat(x, words.count) for x in (words.first[:-1], words.first[1:]))
    found = [np.zeros((3, 0), np.int64)]
    size, near = 2, 1
    while near <= words.count.max(initial=0) // 2:
        far = near + 2 * size - 1 if near > 1 else 4 * size - 2
        for start, period in recurrences(codes, first, last, size, near, far):
            same = spans(start, start + size) == spans(start + period, start + period + size)
            start, period = start[same], period[same]
            # Of neighbouring blocks that recur at one distance the first will do.
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            lead = np.ones(len(start), bool)
            lead[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size) | (first[start[1:]] != first[start[:-1]])
            start, period = start[lead], period[lead]
            begin = start - reach(spans, start, start + period, start - first[start], -1)
            end = start + period
            end = end + reach(spans, start, end, last[start] - end, 1)
            long = end - begin >= np.maximum(shortest, 2 * period)
            found.append(np.unique(np.stack((begin, end, period))[:, long], axis=1))
        near = far + 1
        size = min(size * 2, largest)
    begin, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, begin))  # of one stretch's periods only the smallest counts
    begin, end, period = begin[order], end[order], period[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[new], end[new], period[new]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` (start word, length and period, by start and then
    period) and ``collapsed``: the text's words without those that lie beyond the
    first period of a run, joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            begin, end, period = runs(words, shortest)
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, begin + period, 1)
            np.add.at(change, end, -1)
            text = words.doc[begin]
            at = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            fields = [pa.array(x) for x in (begin - words.first[text], end - begin, period)]
            lists = pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = joined(words, np.cumsum(change)[:-1] == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: the number of runs, the longest
    (nulls without runs; of equally long ones the first, then that of the smallest
    period), and SHA-256 digests of all runs and of the collapsed text."""
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.withColumn("longest", F.array_max(F.transform("runs", order))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
