"""Remove long word spans that repeat from earlier documents.

A window of ``span`` words is removed from a document if a document with a
smaller id holds the same words. Comparing every window would move the corpus
many times over, so the corpus becomes a De Bruijn graph of sampled k-mers:

* Each window's smallest k-mer hash is its node; equal windows choose equal
  nodes, and about one k-mer in sixteen is chosen at all.
* The edges are the words from one node of a document to its next. One
  aggregate per node finds its smallest document and whether all its
  occurrences continue, and begin, with one and the same edge.
* Nonbranching paths are compacted: where a window lies within one, every
  occurrence of its node has the same surroundings, so the node's smallest
  document is the window's.
* Only windows that reach over a branch are compared themselves, by a 128-bit
  hash of all their words; document and position lead back to the text.

Texts shorter than ``span`` keep all their words. Null texts have none.
``doc_id`` must identify the rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import stored, texts
from staylens.llm.words import Spans, Words, blocks, signed

SPAN = 50
U = np.uint64


class Nodes:
    """Sampled k-mers of a block of texts. ``at``: word index of each node,
    ``doc``: its text; ``window``: word index where each window starts and
    ``node``: which node it chose."""

    def __init__(self, words: Words, span: int):
        self.words, self.span = words, span
        reach = 1 << (max(span * 2 // 3, 1).bit_length() - 1)  # k-mers in a window: a power of two
        self.k = span - reach + 1
        hashes = words.hashes()
        self.spans = Spans(hashes)
        self.hashes = hashes
        n = np.maximum(words.count - span + 1, 0)
        total = np.concatenate(([0], np.cumsum(n)))
        self.window = np.arange(total[-1]) + np.repeat(words.first[:-1] - total[:-1], n)
        start = np.arange(max(len(hashes) - self.k + 1, 0))
        low = self.spans(start, start + self.k)
        at = start
        width = 1
        while width < reach:  # smallest of twice as many, the leftmost of equals
            left, right = low[:-width], low[width:]
            later = right < left
            low, at = np.where(later, right, left), np.where(later, at[width:], at[:-width])
            width *= 2
        chosen = at[self.window] if len(self.window) else np.zeros(0, np.int64)
        self.at, self.node = np.unique(chosen, return_inverse=True)
        self.doc = words.doc[self.at] if len(self.at) else np.zeros(0, np.int64)
        lead = np.concatenate(([True], self.doc[1:] != self.doc[:-1])) if len(self.at) else np.zeros(0, bool)
        self.lead, self.last = lead, np.append(lead[1:], True)[: len(lead)]
        first = np.flatnonzero(lead)
        self.place = np.arange(len(lead)) - np.repeat(first, np.diff(np.append(first, len(lead))))

    def key(self) -> np.ndarray:
        return self.spans(self.at, self.at + self.k)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the words from each node to the next, or to the text's end,
        and from the previous one, or from the text's beginning."""
        if not len(self.at):
            return np.zeros(0, U), np.zeros(0, U)
        end = np.where(self.last, self.words.first[self.doc + 1], np.append(self.at[1:], 0) + self.k)
        begin = np.where(self.lead, self.words.first[self.doc], np.append(0, self.at[:-1]))
        onward = self.spans(self.at, end) ^ self.last.astype(U)
        back = self.spans(begin, self.at + self.k) ^ self.lead.astype(U)
        return onward, back

    def compacted(self, onward: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of each node all its occurrences agree, given
        which nodes have a single edge onward and back."""
        index = np.arange(len(self.at))
        stop = np.where(onward & ~self.last, len(index), index)
        stop = np.minimum.accumulate(stop[::-1])[::-1]
        right = np.where(onward[stop], self.words.first[self.doc + 1], self.at[stop] + self.k)
        stop = np.maximum.accumulate(np.where(back & ~self.lead, -1, index))
        left = np.where(back[stop], self.words.first[self.doc], self.at[stop])
        return left, right


def node_rows(docs: DataFrame, span: int, edges: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            nodes = Nodes(Words(batch.column("text")), span)
            ids = batch.column("doc_id").take(pa.array(nodes.doc))
            more = map(signed, nodes.edges()) if edges else [nodes.place]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, [signed(nodes.key()), *more])], names)

    names = ["doc_id", "key", "onward", "back"] if edges else ["doc_id", "key", "place"]
    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def covered(starts: np.ndarray, span: int, first: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` words lie in a window that starts at ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts - first, 1)
    np.add.at(step, starts - first + span, -1)
    return np.cumsum(step[:-1]) > 0


def runs(flags: np.ndarray) -> list[int]:
    """Alternating starts and ends of the runs of true flags."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))).tolist()


def repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``removed``: alternating starts and
    ends (word indexes) of the spans that repeat from earlier documents."""
    docs = texts(docs)
    graph = (
        node_rows(docs, span, edges=True)
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("source"),
            F.max("doc_id").alias("latest"),
            (F.min("onward") == F.max("onward")).alias("onward"),
            (F.min("back") == F.max("back")).alias("back"),
        )
        .where("source < latest")
        .drop("latest")
    )
    known = (
        node_rows(docs, span, edges=False)
        .join(graph, "key")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "source", "onward", "back")).alias("nodes"))
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            graph = Nodes(words, span)
            n = len(graph.at)
            source, flags = np.full(n, np.iinfo(np.int64).max), np.zeros((2, n), bool)
            begin = np.searchsorted(graph.doc, np.arange(len(batch)))
            column = batch.column("nodes")
            owner = pc.list_parent_indices(column).to_numpy()
            found = pc.list_flatten(column)
            at = begin[owner] + found.field("place").to_numpy(zero_copy_only=False).astype(np.int64)
            source[at] = found.field("source").to_numpy(zero_copy_only=False)
            for i, c in enumerate(("onward", "back")):
                flags[i, at] = found.field(c).to_numpy(zero_copy_only=False)
            left, right = graph.compacted(*flags) if n else (np.zeros(0, int),) * 2
            w, node = graph.window, graph.node
            shared = source[node] < np.iinfo(np.int64).max
            w, node = w[shared], node[shared]
            certain = (left[node] <= w) & (right[node] >= w + span)
            ids = batch.column("doc_id").to_numpy()
            doc = words.doc[w] if len(w) else w
            gone = w[certain & (source[node] < ids[doc])]
            open_ = w[~certain]
            second = Spans(graph.hashes, 1)
            x, y = signed(graph.spans(open_, open_ + span)), signed(second(open_, open_ + span))
            gone_at, open_at = (np.searchsorted(v, words.first) for v in (gone, open_))
            removed, windows = [], []
            for d in range(len(batch)):
                a, b = int(words.first[d]), open_at[d : d + 2]
                mine = gone[gone_at[d] : gone_at[d + 1]]
                removed.append(runs(covered(mine, span, a, int(words.count[d]))) if len(mine) else [])
                s = slice(*b)
                windows.append([{"at": p, "x": i, "y": j} for p, i, j in zip((open_[s] - a).tolist(), x[s].tolist(), y[s].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(words.count), pa.array(removed, pa.list_(pa.int64())), pa.array(windows, window_type)],
                ["doc_id", "text", "n_words", "removed", "windows"],
            )

    window_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("at", "x", "y")]))
    judged = stored(
        docs.join(known, "doc_id", "left").mapInArrow(
            judge, "doc_id long, text string, n_words long, removed array<long>, windows array<struct<at:long,x:long,y:long>>"
        )
    )
    windows = judged.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*")
    earliest = windows.groupBy("x", "y").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")).where("source < latest")
    late = (
        windows.join(earliest.select("x", "y", "source"), ["x", "y"])
        .where("source < doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("at")).alias("late"))
    )
    open_docs = judged.where(F.size("windows") > 0).drop("windows").join(late, "doc_id", "left")
    done = judged.where(F.size("windows") == 0).drop("windows").withColumn("late", F.lit(None).cast("array<long>"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for n, spans, more in zip(*(batch.column(c).to_pylist() for c in ("n_words", "removed", "late"))):
                if more:
                    flags = covered(np.array(more), span, 0, n)
                    for a, b in zip(spans[::2], spans[1::2]):
                        flags[a:b] = True
                    spans = runs(flags)
                out.append(spans)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text", "n_words")), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "text", "n_words", "removed"]
            )

    merged = open_docs.mapInArrow(merge, "doc_id long, text string, n_words long, removed array<long>")
    return merged.unionByName(done.drop("late"))


def kept_words(text: bytes, removed: list[int]) -> bytes:
    """The words outside the removed spans, joined by one space."""
    words = text.split()
    if removed:
        keep = np.ones(len(words), bool)
        for a, b in zip(removed[::2], removed[1::2]):
            keep[a:b] = False
        words = compress(words, keep.tolist())
    return b" ".join(words)


def without_repeated_spans(docs: DataFrame, span: int = SPAN, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``, or
    with ``digest`` its SHA-256 as ``kept_sha256``."""
    name = "kept_sha256" if digest else "text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            removed = batch.column("removed").to_pylist()
            kept = [kept_words(t, r) for t, r in zip(batch.column("text").cast(pa.binary()).to_pylist(), removed)]
            kept = [hashlib.sha256(k).hexdigest() for k in kept] if digest else [k.decode("utf-8", "replace") for k in kept]
            gone = [sum(r[1::2]) - sum(r[::2]) for r in removed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", name],
            )

    return repeated_spans(docs, span).mapInArrow(run, f"doc_id long, n_words long, n_removed long, {name} string")
