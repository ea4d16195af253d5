"""Katz backoff language model over words, learned and evaluated at corpus scale.

Tokens are words in ASCII lower case and one end token for each text. Every
word has its own Good-Turing discounted unigram probability and its own counts
in word pairs, as context and as successor. The most frequent words
(``VOCABULARY`` at most) have short ids, which every task knows; the others are
rare and go by their 64-bit hashes through joins. This decides how a pair is
stored, not what is counted: scores are the same for any size of the vocabulary.

* ``word_counts`` is one row for each word of the corpus.
* ``pair_counts`` is a table of buckets of word pairs with their counts; a
  frequent context is spread over several buckets. ``rare_pair_counts`` has a
  row for each pair with a rare word.
* Counts up to ``DISCOUNTED`` are discounted by Good-Turing. What a context
  loses thereby goes to the words not seen after it, in proportion to their
  unigram probability, with a weight that makes each context add up to 1.
* Texts are read once to be scored. Pairs that are frequent in training are scored
  there; others, and rare words, are sent to their buckets, and what comes back is
  added up for each text. A pair with a rare word first counts as unseen; where
  training has it, the difference is added.

Null texts are empty: their one token is the end. An empty training set gives
every token the probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import stored, texts
from staylens.llm.words import Words, blocks, mixed, signed, unsigned

VOCABULARY = 1 << 18  # words with short ids
DISCOUNTED = 5
BUCKET_TOKENS = 4_000_000  # pairs that one task holds at a time
GATHERED = 3_000_000  # tokens that a task counts before it hands them on
ID_BITS = 20
END, START, RARE = 0, 1, 2  # ids of the symbols that are no words; RARE: no id
FREQUENT = 1 << 19  # pairs that are one in so many tokens are known to every task
PAIR, WORD, RARE_PAIR = 0, 1, 2  # what a bucket holds: pairs of ids, rare words, pairs with a rare word
BUCKET_SCHEMA = "bucket long, pairs binary, counts binary"
U = np.uint64


def discounts(of_count: dict[int, int], most: int = DISCOUNTED) -> np.ndarray:
    """Good-Turing factor for each count up to ``most`` (index 0 unused); counts
    of counts too irregular for it give (r - 1/2) / r instead."""
    n = [of_count.get(r, 0) for r in range(most + 2)]
    out = np.ones(most + 1)
    share = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    for r in range(1, most + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        d = (good - share) / (1 - share) if share < 1 else 0.0
        out[r] = d if 0 < d < 1 else (r - 0.5) / r
    return out


class Unigrams(NamedTuple):
    """Vocabulary words as sorted hashes with their ids; by id: how often each
    symbol occurs and its log10 probability. ``factor``: discounts by count;
    ``unseen``: probability left for words that training lacks."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    log_p: np.ndarray
    factor: np.ndarray
    tokens: int
    types: int
    unseen: float

    def lookup(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(words), RARE)
        at = np.searchsorted(self.hashes, words)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == words, self.ids[at], RARE)

    def smoothed(self, counts: np.ndarray | int) -> np.ndarray:
        """log10 probability of words by count, with half an occurrence added to each."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n`` for every word of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(signed(word)), pa.array(n)], ["word", "n"])

        for batch in blocks(batches):
            held.append(Words(batch.column("text"), fold=True).hashes())
            size += len(held[-1])
            if size > GATHERED:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unigrams(counts: DataFrame, documents: int) -> Unigrams:
    """The unigram model without the rare words' own counts."""
    of_count = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()  # distinct counts only
    n, words = of_count["n"].to_numpy(np.int64), of_count["count"].to_numpy(np.int64)
    fits = np.cumsum(words) <= VOCABULARY
    least = int(n[fits][-1]) if fits.any() else np.iinfo(np.int64).max
    head = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    tokens, types = int((n * words).sum()) + documents, int(words.sum()) + (documents > 0)
    held = dict(zip(n.tolist(), words.tolist()))
    held[documents] = held.get(documents, 0) + 1
    factor = discounts(held)
    size = len(head) + 3
    count = np.zeros(size, np.int64)
    count[END], count[3:] = documents, head["n"]
    p = count * factor_of(count, factor) / max(tokens, 1)
    unseen = max(1 - p[END] - (n * words * factor_of(n, factor)).sum() / max(tokens, 1), 1e-300)
    if not documents:
        p[END] = unseen
    hashes = unsigned(head["word"].to_numpy())
    order = np.argsort(hashes)
    with np.errstate(divide="ignore"):
        return Unigrams(hashes[order], order + 3, count, np.log10(p), factor, tokens, types, unseen)


def factor_of(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return np.where(counts < len(factor), factor[np.minimum(counts, len(factor) - 1)], 1.0)


def coded(words: Words, known: Unigrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and symbol of every token of a block, each as its id or, for rare
    words, its hash, and the token's text."""
    docs, hashes = len(words.count), words.hashes()
    ids = known.lookup(hashes)
    symbol = np.full(len(hashes) + docs, END, U)
    symbol[np.arange(len(hashes)) + words.doc] = np.where(ids == RARE, hashes, ids.astype(U))
    context = np.concatenate((np.array([START], U), symbol[:-1]))
    context[context == END] = START
    return context, symbol, np.repeat(np.arange(docs), words.count + 1)


def is_rare(codes: np.ndarray) -> np.ndarray:
    return codes >= U(1 << ID_BITS)


def rare_column(code: str) -> Column:
    return ~F.col(code).between(0, (1 << ID_BITS) - 1)


def pairs_of(words: Words, known: Unigrams) -> np.ndarray:
    """The (context, symbol) pairs of a block without rare words."""
    context, symbol, _ = coded(words, known)
    short = ~(is_rare(context) | is_rare(symbol))
    return (context[short] << U(ID_BITS)) | symbol[short]


def pair_key(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return mixed(mixed(context + U(1)) * U(0x9E3779B97F4A7C15) + symbol)


class Buckets:
    """Spreads pairs by context; a context with many tokens has several buckets."""

    def __init__(self, known: Unigrams):
        counts = known.counts.copy()
        counts[START] = known.counts[END]
        self.parts = (counts // (BUCKET_TOKENS // 4) + 1).astype(U)
        self.n = U(known.tokens // BUCKET_TOKENS + 1)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        context, symbol = pairs >> U(ID_BITS), pairs & U((1 << ID_BITS) - 1)
        part = mixed(symbol + U(1)) % self.parts[context]
        return (mixed(context * U(0x9E3779B97F4A7C15) + part + U(1)) % self.n).astype(np.int64)

    def kind(self, bucket: int) -> int:
        return PAIR if bucket < self.n else WORD + (bucket - int(self.n)) % 2

    def split_hashes(self, hashes: np.ndarray, kind: int) -> Iterator[tuple[int, np.ndarray]]:
        """As ``split``, for hashes of rare words or of pairs with one; their
        buckets are ranges of hashes."""
        order = np.argsort(hashes)
        bucket = ((hashes[order] >> U(32)) * self.n) >> U(32)
        first = np.flatnonzero(np.diff(bucket, prepend=~U(0)))
        for b, part in zip(bucket[first], np.split(order, first[1:])):
            yield int(self.n) + 2 * int(b) + kind - WORD, part

    def split(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each bucket with the indexes of its pairs, in rising order of pairs."""
        order = np.argsort(pairs)
        bucket = self(pairs[order])
        order = order[np.argsort(bucket.astype(np.uint16) if self.n < 65536 else bucket, kind="stable")]
        size = np.bincount(bucket)
        for b, part in zip(np.flatnonzero(size), np.split(order, np.cumsum(size[size > 0])[:-1])):
            yield int(b), part


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers as planes of bytes, which compress well when most
    values are small."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def rising(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=U(0)))


def risen(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=U)


def pair_counts(docs: DataFrame, known, buckets) -> DataFrame:
    """Table of ``bucket``, ``pairs`` (rising) and ``counts``; ``known`` and
    ``buckets`` are broadcasts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            rows = [(b, rising(pairs[i]), packed(n[i])) for b, i in buckets.value.split(pairs)]
            return bucket_batch(rows)

        for batch in blocks(batches):
            held.append(pairs_of(Words(batch.column("text"), fold=True), known.value))
            size += len(held[-1])
            if size > GATHERED:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def merge(group: pa.Table) -> pa.Table:
        pairs, n = merged(group)
        return pa.Table.from_batches([bucket_batch([(group.column("bucket")[0].as_py(), rising(pairs), packed(n))])])

    return docs.mapInArrow(count, BUCKET_SCHEMA).groupBy("bucket").applyInArrow(merge, BUCKET_SCHEMA)


def rare_pair_counts(docs: DataFrame, counts: DataFrame, known) -> DataFrame:
    """``context``, ``symbol`` and ``n`` for every pair with a rare word;
    ``times`` is how often its rare word (the symbol, if both are) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            context, symbol, _ = coded(Words(batch.column("text"), fold=True), known.value)
            rare = is_rare(context) | is_rare(symbol)
            yield pa.RecordBatch.from_arrays([pa.array(signed(context[rare])), pa.array(signed(symbol[rare]))], ["context", "symbol"])

    pairs = docs.mapInArrow(run, "context long, symbol long").groupBy("context", "symbol").agg(F.count("*").alias("n"))
    # The key is a rare word, so that no key has many rows.
    word = F.when(rare_column("symbol"), F.col("symbol")).otherwise(F.col("context"))
    return pairs.withColumn("word", word).join(counts.select("word", F.col("n").alias("times")), "word").drop("word")


def symbol_p(symbol: np.ndarray, times: np.ndarray, known: Unigrams) -> np.ndarray:
    """Unigram probabilities of the symbols of ``rare_pair_counts``."""
    rare = is_rare(symbol)
    own = times * factor_of(times, known.factor) / max(known.tokens, 1)
    return np.where(rare, own, 10.0 ** known.log_p[np.where(rare, U(END), symbol).astype(np.int64)])


def bucket_batch(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    bucket, pairs, counts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), pa.array(pairs, pa.binary()), pa.array(counts, pa.binary())], ["bucket", "pairs", "counts"])


def merged(group: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    if not group.num_rows:
        return np.zeros(0, U), np.zeros(0, np.int64)
    pairs = np.concatenate([risen(x.as_py()) for x in group.column("pairs")])
    n = np.concatenate([unpacked(x.as_py()) for x in group.column("counts")]).astype(np.int64)
    order = np.argsort(pairs, kind="stable")
    pairs, n = pairs[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    return pairs[first], np.add.reduceat(n, first)


class Contexts(NamedTuple):
    """By context id: log10 of its number of tokens and of its backoff weight."""

    log_total: np.ndarray
    log_weight: np.ndarray
    factor: np.ndarray


def weights(total: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the contexts' divisors and backoff weights, from their tokens,
    these after discounting, and the unigram probability of what follows them."""
    full = (total > 0) & (total - kept < 1e-9 * total)  # only counts beyond the discounts: one more token is set aside
    total = total + full
    left, rest = np.where(total > 0, 1 - kept / np.maximum(total, 1), 1.0), np.maximum(1 - seen, 1e-300)
    everything = rest < 1e-12  # no symbol is left to back off to
    with np.errstate(divide="ignore"):
        return np.log10(np.where(everything & (total > 0), np.maximum(kept, 1e-300), np.maximum(total, 1))), np.log10(left / rest)


def contexts(table: DataFrame, rare_pairs: DataFrame, known) -> tuple[Contexts, DataFrame]:
    """Backoff weights that make each context's probabilities add up to 1: by id,
    and for rare words as a table of ``word``, ``log_total`` and ``log_weight``."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.bincount(np.minimum(merged(batch)[1], DISCOUNTED + 2))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["r", "n"])

    rare_sizes = rare_pairs.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("r")).agg(F.count("*").alias("n"))
    of_count = table.mapInArrow(sizes, "r long, n long").unionByName(rare_sizes).groupBy("r").agg(F.sum("n").alias("n")).toPandas()
    factor = discounts(dict(zip(of_count["r"].tolist(), of_count["n"].tolist())))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = 10.0 ** known.value.log_p
        for batch in batches:
            pairs, n = merged(batch)
            if not len(pairs):
                continue
            context, symbol = (pairs >> U(ID_BITS)).astype(np.int64), (pairs & U((1 << ID_BITS) - 1)).astype(np.int64)
            yield summed(context, n, p[symbol])

    def rare_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            context, symbol, n, times = (batch.column(c).to_numpy() for c in ("context", "symbol", "n", "times"))
            order = np.argsort(context, kind="stable")
            yield summed(context[order], n[order], symbol_p(unsigned(symbol), times, known.value)[order])

    def summed(context: np.ndarray, n: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
        parts = [np.add.reduceat(x, first) for x in (n, n * factor_of(n, factor), p)]
        return pa.RecordBatch.from_arrays([pa.array(context[first]), *map(pa.array, parts)], ["word", "total", "kept", "seen"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = weights(*(batch.column(c).to_numpy().astype(float) for c in ("total", "kept", "seen")))
            yield pa.RecordBatch.from_arrays([batch.column("word"), *map(pa.array, found)], ["word", "log_total", "log_weight"])

    schema = "word long, total long, kept double, seen double"
    rows = table.mapInArrow(sums, schema).unionByName(rare_pairs.mapInArrow(rare_sums, schema))
    rows = rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("total", "kept", "seen")))
    rows = stored(rows.mapInArrow(weigh, "word long, log_total double, log_weight double"))
    log_total, log_weight = np.zeros((2, len(known.value.counts)))
    head = rows.where(~rare_column("word")).toPandas()  # at most a row for each id
    at = head["word"].to_numpy()
    log_total[at], log_weight[at] = head["log_total"], head["log_weight"]
    return Contexts(log_total, log_weight, factor), rows.where(rare_column("word"))


def frequent_pairs(table: DataFrame, known, held) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that are at least one in ``FREQUENT`` of the training tokens, rising,
    with their log10 probabilities; by this definition there are no more than that."""
    least = max(1, -(-known.value.tokens // FREQUENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = merged(batch)
            yield pa.RecordBatch.from_arrays([pa.array(signed(pairs[n >= least])), pa.array(n[n >= least])], ["pair", "n"])

    found = table.mapInArrow(run, "pair long, n long").toPandas().sort_values("pair")
    pairs, n = unsigned(found["pair"].to_numpy()), found["n"].to_numpy(np.int64)
    return pairs, np.log10(n * factor_of(n, held.value.factor)) - held.value.log_total[(pairs >> U(ID_BITS)).astype(np.int64)]


def filed(found: Iterator[tuple[np.ndarray, np.ndarray]], kind: int, buckets) -> Iterator[pa.RecordBatch]:
    """Rows of the table of buckets for hashes and their values."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        hashes, values = (np.concatenate(x) for x in zip(*held))
        return bucket_batch([(b, rising(hashes[i]), values[i].tobytes()) for b, i in buckets.value.split_hashes(hashes, kind)])

    for part in found:
        held.append(part)
        size += len(part[0])
        if size > GATHERED:
            yield flush()
            held, size = [], 0
    if size:
        yield flush()


def rare_table(counts: DataFrame, rare_pairs: DataFrame, rare_contexts: DataFrame, known, held, buckets) -> DataFrame:
    """What was learned about rare words, in buckets like those of pairs. A word
    has the score of its occurrence with the weight for its unseen successor, and
    the smoothed baseline; a pair has the difference to the score of an unseen one."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        k = known.value
        for batch in batches:
            word, n, log_weight = (batch.column(c).to_numpy() for c in ("word", "n", "log_weight"))
            score = np.log10(n * factor_of(n, k.factor) / max(k.tokens, 1)) + log_weight
            yield unsigned(word), np.column_stack((score, k.smoothed(n)))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        k, c = known.value, held.value
        for batch in batches:
            context, symbol, n, times, log_total, log_weight = (batch.column(x).to_numpy() for x in ("context", "symbol", "n", "times", "log_total", "log_weight"))
            context, symbol = unsigned(context), unsigned(symbol)
            rare = is_rare(context)
            at = np.where(rare, U(START), context).astype(np.int64)
            unseen = np.where(rare, log_weight, c.log_weight[at]) + np.log10(symbol_p(symbol, times, k))
            yield pair_key(context, symbol), np.log10(n * factor_of(n, c.factor)) - np.where(rare, log_total, c.log_total[at]) - unseen

    # Every rare word of the training texts is a context too; no key has many rows.
    word = F.when(rare_column("context"), F.col("context")).otherwise(F.col("symbol"))
    pairs = rare_pairs.withColumn("word", word).join(rare_contexts, "word")
    return (
        rare_contexts.join(counts, "word")
        .mapInArrow(lambda batches: filed(words(batches), WORD, buckets), BUCKET_SCHEMA)
        .unionByName(pairs.mapInArrow(lambda batches: filed(gains(batches), RARE_PAIR, buckets), BUCKET_SCHEMA))
    )


def score_tokens(docs: DataFrame, table: DataFrame, known, buckets, held, frequent) -> DataFrame:
    """For each text its tokens, known tokens, smoothed unigram baseline and score.

    Each text is read once. What the broadcast models know is added up there; other
    pairs and rare words go to their buckets, and sums for each text come back."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, log_weight, (common, common_p) = known.value, held.value.log_weight, frequent.value
        base = k.smoothed(k.counts)
        for batch in blocks(batches, size=1 << 22):
            ids, sums, asked = batch.column("doc_id").to_numpy(), np.zeros((4, len(batch))), ([], [], [])
            for first, part in offsets(blocks([batch])):
                context, symbol, doc = coded(Words(part.column("text"), fold=True), k)
                doc += first
                rare, after_rare = is_rare(symbol), is_rare(context)
                short = ~(rare | after_rare)
                pairs, own = (context[short] << U(ID_BITS)) | symbol[short], doc[short]
                at = np.minimum(np.searchsorted(common, pairs), max(len(common) - 1, 0))
                there = common[at] == pairs if len(common) else np.zeros(len(pairs), bool)
                asked[0].append((pairs[~there], own[~there]))
                asked[1].append((symbol[rare], doc[rare]))
                asked[2].append((pair_key(context[~short], symbol[~short]), doc[~short]))
                plain, after = symbol[~rare].astype(np.int64), after_rare[~rare]
                add = lambda row, texts, values: np.add(sums[row], np.bincount(texts, values, len(ids)), out=sums[row])
                add(0, own[there], common_p[at[there]])
                add(0, doc[~rare][after], k.log_p[plain[after]])
                add(0, doc[rare & ~after_rare], log_weight[context[rare & ~after_rare].astype(np.int64)])
                add(1, doc[~rare], base[plain])
                add(2, doc[~rare], np.full(len(plain), float(k.tokens > 0)))
                add(3, doc, None)
            rows, texts = [(int(mixed(ids[:1].view(U))[0] % buckets.value.n), None, sums.tobytes())], [packed(ids.view(U))]
            for kind, parts in enumerate(asked):
                keys, doc = (np.concatenate(x) for x in zip(*parts))
                for b, i in buckets.value.split_hashes(keys, kind) if kind else buckets.value.split(keys):
                    own, at = np.unique(doc[i], return_inverse=True)
                    rows.append((b, rising(keys[i]), packed(at)))
                    texts.append(packed(ids[own].view(U)))
            yield pa.RecordBatch.from_arrays(
                [*bucket_batch(rows).columns, pa.array(texts, pa.binary()), pa.array(np.full(len(rows), ids[0]))],
                ["bucket", "pairs", "docs", "ids", "block"],
            )

    def answer(events: pa.Table, group: pa.Table) -> pa.Table:
        k, c = known.value, held.value
        kind = buckets.value.kind(events.column("bucket")[0].as_py()) if events.num_rows else PAIR
        if kind == PAIR:
            keys, values = merged(group)
        else:
            keys = np.concatenate([np.zeros(0, U), *(risen(x.as_py()) for x in group.column("pairs"))])
            values = np.concatenate([np.zeros(0), *(np.frombuffer(x.as_py()) for x in group.column("counts"))])
            order = np.argsort(keys)
            keys, values = keys[order], values.reshape(len(keys), 2 if kind == WORD else 1)[order]
        sums = []
        for row in events.to_batches(max_chunksize=1):
            if not row.num_rows:
                continue
            asked, doc = (row.column(x)[0].as_py() for x in ("pairs", "docs"))
            if asked is None:  # sums that were complete where the text was read
                sums.append(doc)
                continue
            asked, doc = risen(asked), unpacked(doc).astype(np.int64)
            at = np.minimum(np.searchsorted(keys, asked), max(len(keys) - 1, 0))
            seen = keys[at] == asked if len(keys) else np.zeros(len(asked), bool)
            if kind == PAIR:
                context, symbol = (asked >> U(ID_BITS)).astype(np.int64), (asked & U((1 << ID_BITS) - 1)).astype(np.int64)
                found = c.log_weight[context] + k.log_p[symbol]
                n = values[at[seen]]
                found[seen] = np.log10(n * factor_of(n, c.factor)) - c.log_total[context[seen]]
                columns = [found]
            elif kind == WORD:
                found = np.tile([np.log10(k.unseen), k.smoothed(0)], (len(asked), 1))
                found[seen] = values[at[seen]]
                columns = [*found.T, seen]
            else:
                found = np.zeros(len(asked))
                found[seen] = values[at[seen], 0]
                columns = [found]
            sums.append(b"".join(np.bincount(doc, x).tobytes() for x in columns))
        return pa.table([events.column("block"), events.column("ids"), pa.array(sums, pa.binary())], ["block", "ids", "sums"])

    def total(group: pa.Table) -> pa.Table:
        ids = [unpacked(x.as_py()).view(np.int64) for x in group.column("ids")]
        sums = np.zeros((4, sum(map(len, ids))))
        at = 0
        for own, x in zip(ids, group.column("sums")):
            part = np.frombuffer(x.as_py()).reshape(-1, len(own))
            sums[: len(part), at : at + len(own)] = part
            at += len(own)
        own, at = np.unique(np.concatenate(ids), return_inverse=True)
        score, base, n_known, n_tokens = (np.bincount(at, x) for x in sums)
        return pa.table({"doc_id": own, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "base": base, "score": score})

    events = docs.mapInArrow(send, "bucket long, pairs binary, docs binary, ids binary, block long")
    answers = events.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(answer, "block long, ids binary, sums binary")
    # A block's sums come back together, so a text has one row however many buckets it asked.
    return answers.groupBy("block").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base double, score double")


def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    at = 0
    for batch in batches:
        yield at, batch
        at += len(batch)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the documents for which ``training`` holds and score all:
    ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``, the latter two as log10 probabilities of the whole text."""
    sc = docs.sparkSession.sparkContext
    train = texts(docs.where(training))
    counts = stored(word_counts(train))
    known = sc.broadcast(unigrams(counts, train.count()))
    buckets = sc.broadcast(Buckets(known.value))
    table = stored(pair_counts(train, known, buckets))
    rare_pairs = stored(rare_pair_counts(train, counts, known))
    by_id, rare_contexts = contexts(table, rare_pairs, known)
    held = sc.broadcast(by_id)
    frequent = sc.broadcast(frequent_pairs(table, known, held))
    learned = table.unionByName(rare_table(counts, rare_pairs, rare_contexts, known, held, buckets))
    return (
        score_tokens(texts(docs), learned, known, buckets, held, frequent)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(known.value.tokens).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"),
            F.sum("score").alias("score"),
        )
    )
