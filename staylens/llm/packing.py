"""Pack tokenised documents into fixed windows by non-negative least squares.

A document longer than the window is cut into full windows and one remainder.
The remainders' length histogram (a fixed number of bins) is then covered by
shallow length combinations that fill a window: a non-negative least squares
fit says how often each combination repeats, the counts are rounded down, and
what is left of the histogram is packed greedily. Only the histogram reaches
the driver; documents take their places through joins with the small table of
places, so one frequent length is as well spread as many rare ones.

A null text counts as empty and still gets its end token; repeated ``doc_id``
values are packed once each. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.store import stored, texts
from staylens.llm.words import blocks, folded

WINDOW = 2048
BIN = 8  # lengths are matched in steps of so many tokens
SHORT = 128  # up to this, lengths are matched exactly, since many pieces share a window
DEPTH = 3  # most lengths in a fitted combination
KNOWN_WORDS = 300_000  # words whose ids a Python worker remembers
ENCODED = 5_000  # words that go to the tokenizer at once
ENCODED_BYTES = 8 << 20  # of text whose words are looked up at once
RANK_ROWS = 100_000  # rows that one task numbers


class WordIds:
    """Token ids of texts as little-endian bytes, word by word: the tokenizer's
    pre-tokens never cross white space and its normaliser folds case."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        # Byte-level models write each byte as one printable character: those
        # that are printable as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        small = [c for c in map(chr, range(0x180)) if c.isalpha() and c.islower()]
        self.shown = {c: c.encode().decode("latin-1").translate(moved) for c in small}
        self.plain = re.compile(f"[{''.join(small)}]+").fullmatch
        probe = ["letters", "été"]
        self.direct = [self.letters(w) for w in probe] == [e.ids for e in self.tokenizer.encode_batch(probe, add_special_tokens=False)]

    def letters(self, word: str) -> list[int]:
        """Ids of a word of small letters alone, which is one pre-token that
        normalisation leaves as it is: the merges give them at once."""
        if not word.isascii():
            word = "".join([self.shown[c] for c in word])
        return [t.id for t in self.model.tokenize(word)]

    def learn(self, words: list[str], found: Iterable[list[int]]) -> None:
        ids, ends = [], [0]
        for own in found:
            ids += own
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, ends, ends[1:]))

    def encode(self, words: list[str]) -> None:
        if self.direct:
            plain = list(filter(self.plain, words))
            self.learn(plain, map(self.letters, plain))
            words = list(set(words) - set(plain))
        for part in (words[i : i + ENCODED] for i in range(0, len(words), ENCODED)):
            self.learn(part, (e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))

    def of_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of the different ``words``."""
        found = list(map(self.known.get, words))
        new = {w for w, ids in zip(words, found) if ids is None}
        if len(self.known) + len(new) > KNOWN_WORDS:  # words met again stay, others are encoded again
            self.known = {w: ids for w, ids in zip(words, found) if ids is not None}
        # Punctuation after a word's last letter is a pre-token of its own, unless
        # it belongs to a special string such as <|endoftext|>, which is one token.
        stems = ((w, w.rstrip(punctuation)) for w in new if "<|" not in w)
        ends = {w: (stem, w[len(stem) :]) for w, stem in stems if stem != w and "a" <= stem[-1:] <= "z"}
        self.encode(list(((new - ends.keys()) | {part for w in ends.values() for part in w}) - self.known.keys()))
        self.known.update((w, self.known[stem] + self.known[tail]) for w, (stem, tail) in ends.items())
        return [self.known[w] if ids is None else ids for w, ids in zip(words, found)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and each text's count.
        Only the different words of the texts are looked up in Python."""
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts.cast(pa.large_string()), folded(texts))
        split = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self.of_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        last = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        flat = np.frombuffer(ids.buffers()[2], "<u4", at[-1]) if at[-1] else np.zeros(0, "<u4")
        return flat, np.diff(at[last], prepend=0)


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One for each Python worker, whose tasks follow each other."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into windows and a rest:
    ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit)."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(SparkFiles.get(name))
        for batch in blocks(batches, size=ENCODED_BYTES):
            ids, counts = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            tokens = counts + 1
            pieces = -(-tokens // window)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * window
            length = np.minimum(window, tokens[doc] - start)
            at = np.concatenate(([0], 4 * np.cumsum(length))).astype(np.int32)
            cut = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)).cast(pa.int64()), pa.array(start), pa.array(length), pa.array(tokens[doc]), cut],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return texts(docs).mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def combinations(bins: np.ndarray, total: int, depth: int = DEPTH) -> np.ndarray:
    """Rows of up to ``depth`` of the given bins, in rising order, which add up
    to ``total``; unused places are 0."""
    present = np.zeros(total + 1, bool)
    present[bins] = True
    found = [np.array([[total]])] if present[total] else []
    heads = np.zeros((1, 0), np.int64)
    for _ in range(depth - 1):
        heads = np.array([[*h, b] for h in heads for b in bins if (not len(h) or b >= h[-1]) and sum(h) + 2 * b <= total], np.int64)
        if not len(heads):
            break
        last = total - heads.sum(1)
        ok = present[last] & (last >= heads[:, -1])
        found.append(np.column_stack((heads[ok], last[ok])))
    rows = [np.pad(f, ((0, 0), (depth - f.shape[1], 0))) for f in found if len(f)]
    return np.concatenate(rows) if rows else np.zeros((0, depth), np.int64)


def fit(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 of the combinations with the least squared distance
    between the lengths they use and the histogram (projected accelerated
    gradient)."""
    m = len(combos)
    x = y = np.zeros(m)
    if not m:
        return x
    columns = np.repeat(np.arange(m), combos.shape[1]), combos.ravel()
    used = columns[1] > 0
    column, row = columns[0][used], columns[1][used]
    forward = lambda v: np.bincount(row, v[column], len(histogram))
    back = lambda r: np.bincount(column, r[row], m)
    v = np.ones(m)
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(forward(v))
        size = np.linalg.norm(v)
        v /= size
    t, scale = 1.0, max(1.0, histogram.max())
    for _ in range(steps):
        z = np.maximum(0, y - back(forward(y) - histogram / scale) / (1.02 * size))
        s = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = z, z + (t - 1) / s * (z - x), s
    return x * scale


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to fill a window with which bins, so that the bins' counts are
    used up. A bin is named by its length in tokens; the last one fills a window
    alone. The fit is for bins at whole steps; others fill what room is left."""
    total, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    steps = left[::BIN]
    combos = combinations(np.flatnonzero(steps), len(steps) - 1)
    patterns = []
    fitted = fit(combos, steps.astype(float))
    combos = combos * BIN
    for i in np.argsort(-fitted, kind="stable"):
        if fitted[i] < 1:
            break
        bins, each = np.unique(combos[i][combos[i] > 0], return_counts=True)
        n = int(min(np.floor(fitted[i]), (left[bins] // each).min()))
        if n:
            left[bins] -= n * each
            patterns.append((tuple(np.repeat(bins, each).tolist()), n))
    while left.any():  # largest first; the same filling repeats while its lengths last
        room, chosen, open_ = total, [], left.copy()
        while len(fitting := np.flatnonzero(open_[: room + 1])):
            b = int(fitting[-1])
            k = int(min(open_[b], room // b))
            chosen += [b] * k
            open_[b] -= k
            room -= k * b
        bins, each = np.unique(chosen, return_counts=True)
        n = int((left[bins] // each).min())
        left[bins] -= n * each
        patterns.append((tuple(chosen), n))
    return patterns


def places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each bin of each pattern: the ranks among the bin's pieces that it
    takes, how many go to one sequence, and its first sequence."""
    rows, taken, sequence = [], {}, 0
    for bins, n in patterns:
        for b, each in zip(*np.unique(bins, return_counts=True)):
            first = taken.get(b, 0)
            taken[b] = first + n * int(each)
            rows.append((int(b), first, taken[b], int(each), sequence))
        sequence += n
    return pd.DataFrame(rows, columns=["bin", "first_rank", "end_rank", "each", "first_sequence"])


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window``
    tokens. Within a sequence the pieces stand without gaps; further columns,
    such as the ids, travel along."""
    spark = pieces.sparkSession
    columns = pieces.columns
    kept = stored(pieces.withColumn("_row", F.monotonically_increasing_id()))
    step = F.least(F.ceil(F.col("length") / BIN) * BIN, F.lit(window))
    rows = kept.select("_row", F.when(F.col("length") <= SHORT, F.col("length")).otherwise(step).alias("bin"))
    counts = rows.groupBy("bin").count().toPandas()  # SHORT + window / BIN rows at most
    if counts.empty:
        return pieces.selectExpr(*columns, "0L AS sequence_id", "0L AS offset").limit(0)
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts["bin"]] = counts["count"]
    slots = spark.createDataFrame(places(plan(histogram)))
    # Rank within the bin, numbered in salted parts so that a frequent length is no hot key.
    parts = int(histogram.sum()) // RANK_ROWS + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    sizes = rows.groupBy("bin", "part").count()
    before = sizes.select("bin", "part", (F.sum("count").over(Window.partitionBy("bin").orderBy("part")) - F.col("count")).alias("before"))
    ranked = (
        rows.withColumn("place", F.row_number().over(Window.partitionBy("bin", "part").orderBy("_row")))
        .join(before, ["bin", "part"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
    )
    # A few places for each bin at most: the table's size depends on the window alone.
    hit = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    placed = (
        ranked.join(F.broadcast(slots), "bin")
        .where(hit)
        .select("_row", (F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each"))).alias("sequence_id"))
    )
    order = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (
        kept.select("_row", "length")
        .join(placed, "_row")
        .select("_row", "sequence_id", (F.sum("length").over(order) - F.col("length")).alias("offset"))
    )
    return kept.join(offsets, "_row").select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Every piece of every document with its ids and its place."""
    return place_pieces(token_pieces(docs, tokenizer_file, end_id, window), window)
