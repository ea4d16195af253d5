"""Quality classifier: a generalised additive model with pairwise interactions.

Cyclic boosting visits one text statistic after another and adds a shallow tree
on that statistic alone; the trees of a statistic add up to one lookup table
over its bins. Then the pairs of statistics that explain most of what is left
get small two-way tables in the same manner. A text's score is the sum of its
bins' entries, for whole batches at once.

Statistics come from the text alone. Null and empty texts have all statistics
zero and are scored like any other. Labels that are null, or belong to no
document, are left out; without any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import texts
from staylens.llm.words import Spans, Words, blocks, mixed

TRAINING_ROWS = 50_000  # labelled documents that the model is fitted on, at most
BINS = 32
PAIR_BINS = 8
PAIRS = 10
CYCLES = 120
RATE = 0.15
STEADY = 5.0  # added to each leaf's weight
U = np.uint64
CLASSES = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "symbols": map(ord, "#*$%&|<>"),
    "marks": map(ord, ".,;:!?'\"-()"),
}
_CLASS = np.zeros((len(CLASSES), 256), np.int64)
for _i, _bytes in enumerate(CLASSES.values()):
    _CLASS[_i, list(_bytes)] = 1


def repeats(words: Words, values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text how many of its values occurred before in it, and how
    often its most frequent value occurs."""
    _, at, n = np.unique(values ^ mixed(doc.astype(U) + U(1)), return_index=True, return_counts=True)
    again, most = np.zeros(len(words.count)), np.zeros(len(words.count))
    np.add.at(again, doc[at], n - 1)
    np.maximum.at(most, doc[at], n)
    return again, most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    words = Words(texts)
    n, hashes = words.count, words.hashes()
    size = words.end - words.start
    letters = words.per_doc(size)
    per_byte = np.maximum(letters, 1)
    per_word = np.maximum(n, 1)
    total = np.concatenate((np.zeros((len(_CLASS), 1), np.int64), np.cumsum(_CLASS[:, words.data], axis=1)), axis=1)
    classes = total[:, words.at[1:]] - total[:, words.at[:-1]]
    lines = np.concatenate(([0], np.cumsum(words.data == 10)))
    again, most = repeats(words, hashes, words.doc)
    twin = np.zeros(len(hashes))
    twin[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    start = np.flatnonzero(words.doc[:-7] == words.doc[7:]) if len(hashes) > 7 else np.zeros(0, np.int64)
    runs, _ = repeats(words, Spans(hashes)(start, start + 8), words.doc[start])
    spread = words.per_doc(size * size) / per_word - (letters / per_word) ** 2
    return np.column_stack(
        (
            np.log1p(n),
            letters / per_word,
            np.sqrt(np.maximum(spread, 0)),
            *(classes / per_byte),
            (lines[words.at[1:]] - lines[words.at[:-1]]) / per_word,
            again / per_word,
            most / per_word,
            words.per_doc(twin) / per_word,
            runs / per_word,
        )
    )


class Additive(NamedTuple):
    """``edges``: bin limits of each statistic; ``tables``: its entries;
    ``pairs``: (first, second, entries) with coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)]) if self.edges else np.zeros((0, len(x)), int)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for i, j, table in self.pairs:
            total += table[coarse(bins[i]), coarse(bins[j])]
        return 1 / (1 + np.exp(-total))


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + STEADY)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over the bins of a tree on summed gradients and weights."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        cut = np.argmax(gain(left_g, left_h) + gain(g.sum() - left_g, h.sum() - left_h)) + 1
        return np.concatenate((shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)))
    return np.full(len(g), g.sum() / (h.sum() + STEADY))


def four_leaves(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a two-way table into four by one cut on either side."""
    sums = [np.pad(np.cumsum(np.cumsum(x, 0), 1), ((1, 0), (1, 0))) for x in (g, h)]
    parts = []
    for s in sums:
        a, b, c = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1]
        parts.append((a, b - a, c - a, s[-1, -1] - b - c + a))
    total = sum(gain(p, q) for p, q in zip(*parts))
    i, j = np.unravel_index(np.argmax(total), total.shape)
    leaf = [p[i, j] / (q[i, j] + STEADY) for p, q in zip(*parts)]
    out = np.empty(g.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaf
    return float(total[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> Additive:
    if not len(x):
        return Additive(0.0, [], np.zeros((0, BINS)), [])
    p = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(p / (1 - p)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model = Additive(base, edges, np.zeros((x.shape[1], BINS)), [])
    bins = model.bins(x)
    total = np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(CYCLES):
        for j, b in enumerate(bins):
            g, h = slopes()
            step = RATE * shallow_tree(np.bincount(b, g, BINS), np.bincount(b, h, BINS))
            model.tables[j] += step
            total += step[b]
    cells = {(i, j): coarse(bins[i]) * PAIR_BINS + coarse(bins[j]) for i, j in combinations(range(len(bins)), 2)}
    square = lambda c, v: np.bincount(c, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    g, h = slopes()
    best = sorted(cells, key=lambda k: -four_leaves(square(cells[k], g), square(cells[k], h))[0])[:PAIRS]
    tables = {k: np.zeros((PAIR_BINS, PAIR_BINS)) for k in best}
    for _ in range(CYCLES // 2):
        for k in best:
            g, h = slopes()
            step = RATE * four_leaves(square(cells[k], g), square(cells[k], h))[1]
            tables[k] += step
            total += step.ravel()[cells[k]]
    return model._replace(pairs=[(i, j, t) for (i, j), t in tables.items()])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Additive:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.
    ``labels`` has ``doc_id`` and ``quality``."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = np.column_stack((batch.column("quality").to_numpy(), statistics(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([pa.array(list(x))], ["row"])

    # The labels are bounded by ``rows``, so they may go to every task.
    found = texts(docs).join(F.broadcast(chosen), "doc_id").mapInArrow(run, "row array<double>").toPandas()
    data = np.stack(found["row"].to_numpy()) if len(found) else np.zeros((0, 2))
    data = data[np.lexsort(data.T)]  # the same model however the rows arrive
    return fit(data[:, 1:], data[:, 0])


def score(docs: DataFrame, model: Additive) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5)."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            s = held.value.score(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(s), pa.array((s >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, predicted int")


def accepted(docs: DataFrame, model: Additive) -> DataFrame:
    """The rows, with all their columns, whose text scores at least 0.5."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(held.value.score(statistics(batch.column("text"))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
