"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before. A sketch keeps several labelled shingles with the
smallest hashes *in text order*, so texts that agree on it share content in the
same order. Texts that share a sketch are candidates; their shingle sequences are
aligned within a band, and a link needs aligned shingles of at least
``similarity`` of all shingles of both texts together.

Equal word sequences are one text from the start, however many copies there
are. Within a sketch's group every text is compared with one leader first, then
with another; only texts that these links leave apart are then compared with each
other, so a large group costs about one comparison a member and no link between
classes is lost. Small groups compare pair by pair; large ones are cut into blocks
whose shingle overlaps come from matrix products, so that no list of all pairs
ever exists.

Null texts and texts without words are equal to each other. Texts of fewer than
five words have one shingle, all their words. Repeated ``doc_id`` values belong
to the class of their smallest text. Columns besides ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.graph import components
from staylens.llm.store import stored, texts
from staylens.llm.words import Spans, Words, blocks, mixed, signed

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
ORDERED = 3  # labelled shingles in a sketch
ALIKE = 4  # equal first shingles among the sketches; at a similarity of 0.8 one pair in a million has fewer
LEADER_STEPS = 2
PAIRWISE = 32  # members up to which a group lists its pairs
BLOCK = 512  # members of a larger group that one task holds against as many others
U = np.uint64


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of a block's texts, text after text, and where
    each text begins."""
    n = np.where(words.count == 0, 0, np.maximum(words.count - size + 1, 1))
    first = np.concatenate(([0], np.cumsum(n)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    end = np.minimum(start + size, np.repeat(words.first[1:], n))
    values = Spans(words.hashes())(start, end)
    # Occurrence labels: equal shingles of one text numbered in text order.
    doc = np.repeat(np.arange(len(n)), n)
    own = values ^ mixed(doc.astype(U) + U(1))
    order = np.argsort(own, kind="stable")
    fresh = np.concatenate(([True], own[order[1:]] != own[order[:-1]])) if len(own) else np.zeros(0, bool)
    if fresh.all():
        return values, first
    at = np.arange(len(own))
    label = np.empty(len(own), U)
    label[order] = (at - np.maximum.accumulate(np.where(fresh, at, 0))).astype(U)
    return np.where(label > 0, mixed(values + label * U(0x9E3779B97F4A7C15)), values), first


def sketch(values: np.ndarray, first: np.ndarray, sketches: int = SKETCHES, ordered: int = ORDERED) -> tuple[np.ndarray, np.ndarray]:
    """For each text with shingles: the keys of its sketches, and the smallest
    hash of each sketch in 32 bits."""
    size = np.diff(first)
    begin, size = first[:-1][size > 0], size[size > 0]
    keys = np.zeros((len(begin), sketches), U)
    least = np.zeros((len(begin), sketches), np.int32)
    if not len(begin):
        return keys, least
    position = np.arange(len(values))
    for s in range(sketches):
        odd = U(int(mixed(np.array([2 * s + 1], U))[0]) | 1)
        ranked = (values ^ (values >> U(29))) * odd
        ranked ^= ranked >> U(32)
        chosen = np.zeros((len(begin), ordered), np.int64)
        for k in range(ordered):
            low = np.minimum.reduceat(ranked, begin)
            hit = np.flatnonzero(ranked == np.repeat(low, size))
            owner = np.searchsorted(begin, hit, "right") - 1
            lead = np.concatenate(([True], owner[1:] != owner[:-1]))
            chosen[:, k] = position[hit[lead]]
            if k == 0:
                least[:, s] = (low >> U(32)).astype(np.uint32).view(np.int32)
            ranked[hit[lead]] = ~U(0)
        chosen.sort(axis=1)
        key = np.full(len(begin), U(s))
        for k in range(ordered):  # texts with fewer shingles repeat one, which is as good a key
            key = mixed(key * U(0x9E3779B97F4A7C15) + values[chosen[:, k]])
        keys[:, s] = key
    return keys, least


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the sequences of distinct values align well enough. Offsets that
    the similarity rules out lie outside the band."""
    union = (len(a) + len(b)) / (1 + similarity)
    need = int(np.ceil(similarity * union - 1e-9))  # aligned values for that share of the union
    if min(len(a), len(b)) < need:
        return False
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * need
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < need:
        return False
    j = j[np.argsort(i)]
    if (j[1:] > j[:-1]).all():
        return True
    tails: list[int] = []  # longest rising run of partners
    for x in j.tolist():
        k = bisect_left(tails, x)
        tails[k : k + 1] = [x]
    return len(tails) >= need


def sketched(docs: DataFrame, sketches: int, ordered: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            exact = [signed(Spans(hashes, i)(words.first[:-1], words.first[1:])) for i in (0, 1)]
            values, first = shingles(words)
            filled = np.diff(first) > 0
            keys, least = np.zeros((len(batch), sketches), U), np.zeros((len(batch), sketches), np.int32)
            keys[filled], least[filled] = sketch(values, first, sketches, ordered)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * sketches), pa.array(x.ravel()))
                for x in (signed(keys), least)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, exact), pa.array(np.diff(first)), *lists],
                ["doc_id", "x", "y", "shingles", "keys", "least"],
            )

    return docs.mapInArrow(run, "doc_id long, x long, y long, shingles long, keys array<long>, least array<int>")


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts in ``docs`` align."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(blocks(batches, "text_a"), "text_b"):
            (va, fa), (vb, fb) = (shingles(Words(batch.column(c))) for c in ("text_a", "text_b"))
            ok = [aligned(va[fa[i] : fa[i + 1]], vb[fb[i] : fb[i + 1]], similarity) for i in range(len(batch))]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    side = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def overlaps(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles each two texts share."""
    n = len(first) - 1
    distinct, column, times = np.unique(values, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), np.diff(first))
    common = times[column] > 1
    place = np.cumsum(times > 1) - 1
    row, column = row[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (a, a + 4096)))
        held = np.zeros((n, 4096), np.float32)
        held[row[part], column[part] - a] = 1
        shared += held @ held.T
    return shared


def links_in_blocks(members: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links between classes within groups of any size: every two blocks of a
    group meet once, and one link for each two classes comes back."""

    def compare(group: pa.Table) -> pa.Table:
        rep, component, block = (group.column(c).to_numpy() for c in ("rep", "component", "block"))
        values, first = shingles(Words(group.column("text").combine_chunks()))
        size = np.diff(first)
        shared = overlaps(values, first)
        close = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
        close &= component[:, None] < component[None, :]
        if block.min() < block.max():
            close &= block[:, None] != block[None, :]
        done, found = set(), []
        for i, j in zip(*np.nonzero(close)):
            classes = component[i], component[j]
            if classes not in done and aligned(values[first[i] : first[i + 1]], values[first[j] : first[j + 1]], similarity):
                done.add(classes)
                found.append((min(rep[i], rep[j]), max(rep[i], rep[j])))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.select("key", "rep", "component").join(sizes, "key").withColumn("block", F.expr("cast(pmod(xxhash64(rep), blocks) as int)"))
    met = placed.withColumn("other", F.expr("explode(sequence(0, blocks - 1))")).select(
        "key", "rep", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    held = met.join(docs.select(F.col("doc_id").alias("rep"), "text"), "rep")
    return held.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_labels(links: DataFrame) -> DataFrame:
    """For each linked text a label from at most two links away, the smallest of
    the smallest neighbour. Equal labels mean one class; the reverse need not hold."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return low.join(low.select(F.col("a").alias("m"), F.col("m").alias("component")), "m").select(F.col("a").alias("rep"), "component")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES, ordered: int = ORDERED
) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class) and
    ``copy_of`` (the smallest with the same words) for every document."""
    docs = texts(docs)
    sketches_of = stored(sketched(docs, sketches, ordered))
    distinct = stored(
        sketches_of.groupBy("x", "y").agg(
            F.min("doc_id").alias("rep"), F.min("shingles").alias("shingles"), F.min("keys").alias("keys"), F.min("least").alias("least")
        )
    )
    groups = distinct.where("shingles > 0").select("rep", "shingles", "least", F.explode(F.array_distinct("keys")).alias("key"))
    shared = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    groups = stored(groups.join(shared, "key"))  # only texts with a possible partner remain
    wanted = groups.select(F.col("rep").alias("doc_id")).distinct()
    held = stored(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    def candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of one key that may be similar by length and by sketches."""
        same = F.size(F.filter(F.arrays_zip(F.col("l.least").alias("p"), F.col("r.least").alias("q")), lambda z: z["p"] == z["q"]))
        short, long = F.least("l.shingles", "r.shingles"), F.greatest("l.shingles", "r.shingles")
        return (
            left.alias("l")
            .join(right.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.component") != F.col("r.component")))
            .where((short >= similarity * long) & (same >= ALIKE * sketches // SKETCHES))
            .select(F.least("l.rep", "r.rep").alias("a"), F.greatest("l.rep", "r.rep").alias("b"))
            .distinct()
        )

    links = None
    members = groups.withColumn("component", F.col("rep"))
    for step in range(LEADER_STEPS + 1):
        order = F.col("rep") if step == 0 else F.xxhash64("rep", F.lit(step))  # the smallest leads first, then others by hash
        row = F.struct("rep", "component", "shingles", "least")
        keys = (
            members.groupBy("key")
            .agg(F.min("component").alias("p"), F.max("component").alias("q"), F.count("*").alias("members"), F.min_by(row, order).alias("leader"))
            .where("p < q")
        )
        if step < LEADER_STEPS:
            found = stored(verified(candidates(members, keys.select("key", "leader.*")), held, similarity))
        else:
            members = stored(members.join(keys.select("key", "members"), "key"))
            few = members.where(F.col("members") <= PAIRWISE)
            many = links_in_blocks(members.where(F.col("members") > PAIRWISE), held, similarity)
            found = stored(verified(candidates(few, few), held, similarity).unionByName(many))
        links = found if links is None else links.unionByName(found)
        if step < LEADER_STEPS:
            members = groups.join(near_labels(links), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    classes = components(links).withColumnRenamed("node", "rep")
    reps = distinct.select("x", "y", "rep").join(classes, "rep", "left").select("x", "y", "rep", F.coalesce("component", "rep").alias("component"))
    return sketches_of.select("doc_id", "x", "y").join(reps, ["x", "y"]).select("doc_id", F.col("component").alias("class_id"), F.col("rep").alias("copy_of"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each class, that with the smallest ``doc_id``."""
    classes = near_duplicate_classes(docs, **options)
    return docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
