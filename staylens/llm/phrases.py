"""Phrases whose words stand together far more often than chance has it, for
every language: collocations, names and boilerplate.

Every word begins a suffix, the words from it to the end of its piece of text, of
which the first few count. Suffixes go to tasks by their leading two words, so
that equal phrases meet, and a multikey quicksort splits them by one word at a
time into smaller, equal and greater ones: the sizes of the equal parts are the
phrases' counts. A part that weighs less than the least count holds no frequent
phrase and is left unsorted. All parts of a batch are split at once.

Equal suffixes of a block of texts travel as one with a weight. Suffixes of two
very common words are also dealt by their third word, and the counts of such pairs
are then summed; a task sorts a bounded number of suffixes at a time.

Letters A-Z are lower-cased. Phrases do not reach over punctuation or line ends.
A null language is ``und``; null and empty texts hold no words; repeated rows count
each time. Columns besides ``lang`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.store import stored
from staylens.llm.words import Words, blocks, mixed, signed, unsigned

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
BEST = 2000  # phrases reported for a language
CONTAINED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
ENDS = b".,;:!?\n\v\f\r"
LEADING = 2  # words by which suffixes are dealt
COMMON = 1000  # a word with more than this part of all words is common
SORTED = 1 << 20  # suffixes sorted at once
TEXT_BYTES = 1 << 22
PARTS = 256  # in which a language's phrases are ranked first
U = np.uint64
_ENDS = np.zeros(256, bool)
_ENDS[list(ENDS)] = True


def pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of the texts, and the number of the piece each stands in."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    if texts.offset or not texts.nbytes:
        texts = texts.take(pa.array(np.arange(len(texts))))
    _, offsets, data = texts.buffers()
    data = np.frombuffer(data or b"", np.uint8)
    end = _ENDS[data]
    words = Words(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(np.where(end, np.uint8(32), data))), fold=True)
    return words, np.cumsum(end)[words.start] + words.doc


def word_keys(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """One 64-bit key for each word and language; zero is left free."""
    return np.maximum(mixed(words.hashes() ^ unsigned(batch.column("lang_key").to_numpy())[words.doc]), U(1))


def counted_words(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and its occurrences ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=TEXT_BYTES):
            words, _ = pieces(batch.column("text"))
            keys, at, n = np.unique(word_keys(batch, words), return_index=True, return_counts=True)
            raw = words.data.tobytes()
            word = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            lang = batch.column("lang").take(pa.array(words.doc[at]))
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), lang, pa.array(word, pa.binary()).cast(pa.string()), pa.array(n)], ["key", "lang", "word", "n"])

    found = docs.mapInArrow(run, "key long, lang string, word string, n long")
    return found.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def suffixes(docs: DataFrame, longest: int) -> DataFrame:
    """The keys ``k0``, ``k1``... of a suffix's words, zero beyond its end, and its
    weight ``n``. Suffixes too short for a phrase are left out."""
    names = [f"k{i}" for i in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=TEXT_BYTES):
            words, piece = pieces(batch.column("text"))
            keys = [word_keys(batch, words)]
            for i in range(1, longest):
                following = np.zeros(len(piece), U)
                following[:-i] = np.where(piece[i:] == piece[:-i], keys[0][i:], U(0))
                keys.append(following)
            inner = keys[LEADING - 1] > 0
            keys = [k[inner] for k in keys]
            whole = np.zeros(len(keys[0]), U)
            for k in keys:
                whole = mixed(whole * U(0x9E3779B97F4A7C15) + k)
            _, at, n = np.unique(whole, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(signed(k[at])) for k in keys), pa.array(n)], [*names, "n"])

    return docs.mapInArrow(run, f"{', '.join(f'{n} long' for n in names)}, n long")


def frequent_parts(keys: np.ndarray, weight: np.ndarray, start: np.ndarray, partial: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Multikey quicksort of the rows of ``keys``, all parts at a time. ``start``
    tells where the first parts begin and ``partial`` which of them hold only some
    of their leading words' suffixes. Yields, by length, an example row and the
    count of each phrase that weighs at least ``least``; partial counts always."""
    order, depth = np.arange(len(keys)), np.zeros(len(start), np.int64)
    new = np.zeros(len(start), bool)
    while len(order):
        size = np.diff(np.append(start, len(order)))
        count = np.add.reduceat(weight[order], start)
        alive = (count >= least) | (partial & (depth <= LEADING))
        done = new & alive & (depth >= LEADING)
        for length in np.unique(depth[done]):
            some = done & (depth == length)
            yield order[start[some]], int(length), count[some]
        alive &= (depth < keys.shape[1]) & ((count >= least) | (depth < LEADING))
        order = order[np.repeat(alive, size)]
        depth, partial, size = depth[alive], partial[alive], size[alive]
        if not len(order):
            return
        start = np.cumsum(size) - size
        part = np.repeat(np.arange(len(size)), size)
        value = keys[order, depth[part]]
        pivot = value[start + size // 2]
        side = 3 * part + (value >= pivot[part]) + (value > pivot[part])
        order = order[np.argsort(side, kind="stable")]
        size = np.bincount(side, minlength=3 * len(pivot))
        equal = np.arange(len(size)) % 3 == 1
        ended = equal & np.repeat(pivot == 0, 3)  # the suffixes have no further word
        depth, partial = np.repeat(depth, 3) + equal, np.repeat(partial, 3)
        order = order[np.repeat(~ended, size)]
        kept = (size > 0) & ~ended
        size, depth, partial, new = size[kept], depth[kept], partial[kept], equal[kept]
        start = np.cumsum(size) - size


def counted_phrases(rows: DataFrame, common: np.ndarray, longest: int, least: int, at_once: int) -> DataFrame:
    """``words`` (keys) and occurrences ``n`` of the phrases that occur often."""
    names = [f"k{i}" for i in range(longest)]

    def count(table: pa.Table, cut: tuple[bool, bool]) -> Iterator[pa.RecordBatch]:
        keys = np.stack([unsigned(table.column(c).to_numpy()) for c in names], axis=1)
        lead = table.column("route").to_numpy() >> 32
        start = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
        frequent = np.logical_and.reduce([np.isin(keys[:, i], common) for i in range(LEADING)])
        partial = np.logical_or.reduceat(frequent, start)
        partial[0] |= cut[0]
        partial[-1] |= cut[1]
        for row, length, n in frequent_parts(keys, table.column("n").to_numpy(), start, partial, least):
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * length), pa.array(signed(keys[row, :length].ravel())))
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows_held, open_part = [], 0, False
        for batch in batches:
            held.append(batch)
            rows_held += len(batch)
            if rows_held < at_once:
                continue
            table = pa.Table.from_batches(held)
            route = table.column("route").to_numpy()
            change = np.flatnonzero(route[1:] >> 32 != route[:-1] >> 32)
            within = not len(change)  # one part fills all: cut it between two third words
            if within:
                change = np.flatnonzero(route[1:] != route[:-1])
            if len(change):
                at = int(change[-1]) + 1
                yield from count(table.slice(0, at), (open_part, within))
                held, rows_held, open_part = table.slice(at).to_batches(), len(table) - at, within
        if rows_held:
            yield from count(pa.Table.from_batches(held), (open_part, False))

    # The upper half of the route stands for the words that suffixes are dealt by,
    # the lower half for the next word. It is worked out on both sides of the shuffle.
    known = signed(common).tolist()
    frequent = F.lit(True)
    for c in names[:LEADING]:
        frequent &= F.col(c).isin(known)
    lead = F.shiftright(F.when(frequent, F.xxhash64(*names[: LEADING + 1])).otherwise(F.xxhash64(*names[:LEADING])), 32)
    route = F.shiftleft(lead, 32).bitwiseOR(F.xxhash64(names[min(LEADING, longest - 1)]).bitwiseAND(F.lit(0xFFFFFFFF)))
    dealt = rows.repartition(lead).withColumn("route", route).sortWithinPartitions("route")
    found = dealt.mapInArrow(run, "words array<long>, n long")
    return found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST, at_once: int = SORTED) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, its
    occurrences ``a``, those of its two parts ``l`` and ``r``, the language's words
    ``n`` and the ``score``, a million times ``a * a / (l * r)``. Of the ways to cut a
    phrase in two the one with the lowest score counts."""
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    vocabulary = stored(counted_words(docs))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("n")).first()[0] or 0
    often = vocabulary.where(F.col("n") * COMMON > everything).select("key").collect()  # fewer than COMMON words
    common = np.array([r["key"] for r in often], np.int64).view(U)
    single = vocabulary.where(F.col("n") >= least).select(F.array("key").alias("words"), "n", "lang")
    phrases = counted_phrases(suffixes(docs, longest), common, longest, least, at_once)
    frequent = stored(single.unionByName(phrases.withColumn("lang", F.lit(None).cast("string"))))

    candidates = frequent.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.withColumn("first", F.slice("words", 1, F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words")))
    part = lambda name, n: frequent.select(F.col("words").alias(name), F.col("n").alias(n), F.col("lang").alias(f"lang_{n}"))
    cut = cut.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    big = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("square", big("a") * big("a") * F.lit(1000000).cast("decimal(7,0)")).withColumn("product", big("l") * big("r"))
    lowest = F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r"))
    scored = cut.groupBy("words", "a").agg(lowest.alias("cut"), F.max("lang_l").alias("lang")).select("words", "a", "lang", "cut.*")

    inside = F.flatten(F.transform(F.sequence(F.lit(LEADING), F.size("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: F.slice("words", i, m))))
    longer = candidates.where(F.size("words") > LEADING).select(F.explode(inside).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    left = scored.join(longer, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED * F.col("a")))

    # Rank within parts of each language first; ties stay until the phrases can be compared.
    for group in (["lang", F.pmod(F.xxhash64("words"), F.lit(PARTS))], ["lang"]):
        place = F.rank().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a")))
        left = left.withColumn("place", place).where(F.col("place") <= best)
    left = stored(left.drop("place"))
    spelled = left.select("words", F.posexplode("words").alias("at", "key")).join(vocabulary.select("key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = left.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
