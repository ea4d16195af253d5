"""Near-duplicate documents by SimHash, found with BK-trees.

A text's fingerprint holds, bit by bit, what most hashes of its three-word
shingles say; texts whose fingerprints differ in few bits are linked, and links
are followed to whole components.

Equal fingerprints are one from the start, however many documents have them. To
find those within the radius, the 64 bits are cut into parts, two more than the
radius: any two linked fingerprints agree on at least two whole parts, so each is
filed once under every pair of its parts. What is filed together goes into
BK-trees, in which a child hangs from its parent by their number of differing
bits; a search follows only the edges that the radius allows. Large groups are
dealt over several trees of bounded size, each visited by the members of every
other one, and of the links found a task reports only enough to keep their
members connected.

Letters A-Z are lower-cased first. Texts of fewer than three words have one
shingle, all their words. Null texts and texts without words have fingerprint
zero, which is linked like any other. Rows of a repeated ``doc_id`` are judged by
their own texts. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.graph import components
from staylens.llm.store import stored
from staylens.llm.words import Words, blocks, signed, spaced, unsigned

SHINGLE = 3
SEED = 42
RADIUS = 3
BITS = 64
TREE = 1024  # fingerprints in a tree, about
MEMBERS = 1 << 16  # fingerprints planted at once
FREQUENT = 1000  # a fingerprint with more than this part of all rows is looked up by broadcast


def simhash(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text."""
    words = Words(texts, fold=True)
    data, start, count = spaced(words)
    n = np.where(count == 0, 0, np.maximum(count - shingle + 1, 1))
    first = np.cumsum(n) - n
    head = np.arange(n.sum()) + np.repeat(words.first[:-1] - first, n)
    tail = np.minimum(head + shingle, np.repeat(words.first[1:], n))
    raw, ends = data.tobytes(), np.append(start, len(data)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(start[head].tolist(), ends[tail].tolist())), np.uint64, len(head))
    out = np.zeros(len(count), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_in = np.add.reduceat(bits, first[n > 0], axis=0, dtype=np.int64)
        out[n > 0] = np.packbits(2 * set_in > n[n > 0, None], axis=1).view(">u8").ravel()
    return out


def plant(values: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees of distinct values, one for each number in ``tree``: the root for
    each value's tree, and for each value its child at every distance (or -1)."""
    _, roots, which = np.unique(tree, return_index=True, return_inverse=True)
    root = roots[which]
    child = np.full((len(values), BITS + 1), -1, np.int32)
    waiting = np.flatnonzero(root != np.arange(len(values)))
    at = root[waiting]
    while len(waiting):
        distance = np.bitwise_count(values[waiting] ^ values[at])
        _, lead = np.unique(at * (BITS + 1) + distance, return_index=True)
        child[at[lead], distance[lead]] = waiting[lead]  # the first to come hangs here, the others go on below it
        at = child[at, distance]
        below = at != waiting
        waiting, at = waiting[below], at[below]
    return root, child


def within(values: np.ndarray, child: np.ndarray, query: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions: values ``query`` and those within the radius in the
    trees at ``root``."""
    node = root
    while len(node):
        distance = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
        near = distance <= radius
        yield query[near], node[near]
        label = distance[:, None] + np.arange(-radius, radius + 1)
        below = np.where((label >= 0) & (label <= BITS), child[node[:, None], np.clip(label, 0, BITS)], -1)
        row, edge = np.nonzero(below >= 0)
        query, node = query[row], below[row, edge]


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of each ``a`` and ``b``; a label is the
    smallest position of its class."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, label[side], low)
        while (label != label[label]).any():
            label = label[label]
    return label


def links(fingerprints: DataFrame, radius: int = RADIUS, tree: int = TREE) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct values of the column
    ``fingerprint`` within the radius, directly or over others."""
    part = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [sum((1 << int(part[i + 1])) - (1 << int(part[i])) for i in pair) for pair in combinations(range(radius + 2), 2)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    filed = fingerprints.select(
        "fingerprint", F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("key")
    )
    sizes = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    dealt = filed.join(sizes.select("key", F.ceil(F.col("n") / tree).cast("int").alias("trees")), "key")
    dealt = dealt.withColumn("own", F.expr("cast(pmod(xxhash64(fingerprint), trees) as int)")).withColumn("other", F.expr("explode(sequence(0, trees - 1))"))
    # Every two trees of a group meet once: one is planted, the other's members search it.
    groups = dealt.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("values"), F.collect_list(F.col("own") == F.least("own", "other")).alias("planted")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column("values").offsets.to_numpy())
            part = np.cumsum(size) // MEMBERS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(size)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                some = batch.slice(low, high - low)
                values = unsigned(some.column("values").flatten().to_numpy())
                group = np.repeat(np.arange(high - low), size[low:high])
                standing = np.flatnonzero(some.column("planted").flatten().to_numpy(zero_copy_only=False))
                order = np.append(standing, np.setdiff1d(np.arange(len(values)), standing))
                values, group = values[order], group[order]
                root, child = plant(values[: len(standing)], group[: len(standing)])
                start = np.full(high - low, -1)
                start[group[: len(standing)]] = root
                visited = np.zeros(high - low, bool)  # by another tree's members; else its own search it
                visited[group[len(standing) :]] = True
                asking = np.flatnonzero((start[group] >= 0) & ((np.arange(len(values)) >= len(standing)) | ~visited[group]))
                label = np.arange(len(values))
                for k in range(0, len(asking), TREE):
                    query = asking[k : k + TREE]
                    for a, b in within(values, child, query, start[group[query]], radius):
                        label = merged(label, a, b)
                tied = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_arrays([pa.array(signed(values[label[tied]])), pa.array(signed(values[tied]))], ["a", "b"])

    return groups.select("values", "planted").mapInArrow(search, "a long, b long").distinct()


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that links reach from the document, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(simhash(batch.column("text"))))], ["doc_id", "fingerprint"])

    marked = stored(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long"))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    tied = components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    tied = stored(distinct.join(tied, "fingerprint").select("fingerprint", "component", "least"))
    least = tied.groupBy("component").agg(F.min("least").alias("reached"))
    reached = tied.join(least, "component").select("fingerprint", "reached")
    known = stored(distinct.join(reached, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("reached", "least").alias("component_id")))
    # Few fingerprints can have a large share of the rows each; theirs need no shuffle.
    often = F.col("copies") * FREQUENT > distinct.agg(F.sum("copies")).first()[0]
    frequent = known.where(often).drop("copies")
    here = marked.join(F.broadcast(frequent), "fingerprint")
    there = marked.join(F.broadcast(frequent), "fingerprint", "left_anti").join(known.where(~often).drop("copies"), "fingerprint")
    return here.unionByName(there).select("doc_id", "fingerprint", "component_id")
