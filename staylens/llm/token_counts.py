"""Token counts of a byte-fallback BPE model by rank-synchronous array merging.

Texts are cut into pre-tokens that no piece of the vocabulary can cross. The
distinct pre-tokens of a batch that are not known yet are held as one ragged
numpy array, and every step applies the lowest-rank pair of each pre-token at
once; what survives is counted. Counts equal the model library's own.

Null and empty texts have no tokens. Columns besides ``doc_id`` and ``text``
are ignored; repeated rows are counted each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import texts
from staylens.llm.words import blocks

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
KNOWN_PRETOKENS = 400_000


class Merges:
    """Pair table of a sentencepiece BPE model and the merging of pre-tokens."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(m.get_piece_size())
        if any(map(m.is_unused, ids)) or sum(map(m.is_byte, ids)) != 256:
            raise ValueError("a BPE model with byte fallback and without unused pieces is needed")
        normal = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
        score = {m.id_to_piece(i): m.get_score(i) for i in normal}
        if any(SPACE in p.lstrip(SPACE) for p in score):
            raise ValueError("pieces with a word start inside are not supported")
        single = {c for p in score for c in p}
        symbol = {p: i for i, p in enumerate([*score, *(single - score.keys())])}
        self.size = len(symbol) + 1
        self.symbol = np.full(0x110000, self.size - 1, np.int64)  # the last symbol merges with nothing
        self.known = np.zeros(0x110000, bool)
        for c in single:
            self.symbol[ord(c)] = symbol[c]
            self.known[ord(c)] = c in score
        order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = {}
        for p, s in score.items():
            for k in range(1, len(p)):
                if p[:k] in symbol and p[k:] in symbol:
                    pairs[symbol[p[:k]] * self.size + symbol[p[k:]]] = (order[s], symbol[p])
        self.pair = np.array(sorted(pairs), np.int64)
        self.rank, self.merged = np.array([pairs[k] for k in self.pair.tolist()], np.int64).reshape(-1, 2).T.copy()
        newline = any("\n" in p for p in score)
        self.split = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if newline else f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+").findall

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index into the pair table, which is -1 where a pair has no piece."""
        key = left * self.size + right
        at = np.searchsorted(self.pair, key)
        at[at == len(self.pair)] = 0
        return np.where(self.pair[at] == key, at, -1) if len(self.pair) else np.full(len(key), -1)

    def together(self, hit, leads, sym, seq, pair, rank) -> np.ndarray:
        """Which places of a sequence's best pair can be merged in one step:
        all, unless that makes a neighbouring pair of the same or a better
        rank, which would have its turn first; then only the leftmost."""
        new, early = self.merged[pair[hit]], np.zeros(len(hit), bool)
        for step in (-1, 2):
            near = np.clip(hit + step, 0, len(seq) - 1)
            other = sym[near]
            if step < 0:
                merged_before = np.flatnonzero(hit[1:] == hit[:-1] + 2) + 1
                other[merged_before] = new[merged_before - 1]
            at = self.ranks(other, new) if step < 0 else self.ranks(new, other)
            early |= (seq[near] == seq[hit]) & (near != hit) & (at >= 0) & (self.rank[at] <= rank[hit])
        group = np.cumsum(leads) - 1
        blocked = np.bincount(group, early) > 0
        return hit[leads | ~blocked[group]]

    def counts(self, pretokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token: in every step all sequences together merge
        their own best pair, the leftmost where it stands more than once."""
        out = np.zeros(len(pretokens), np.int64)
        if not pretokens:
            return out
        points = np.frombuffer("".join(pretokens).encode("utf-32-le", "surrogatepass"), np.uint32)
        seq = np.repeat(np.arange(len(pretokens)), [len(p) for p in pretokens])
        extra = np.where(self.known[points], 0, (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF))
        np.add.at(out, seq, extra)  # a character without a piece is as many tokens as bytes
        sym = self.symbol[points]
        pair = np.full(len(sym), -1)
        same = seq[1:] == seq[:-1]
        pair[:-1][same] = self.ranks(sym[:-1][same], sym[1:][same])
        while len(sym):
            rank = np.where(pair >= 0, self.rank[pair], NO_RANK)
            first = np.flatnonzero(np.concatenate(([True], seq[1:] != seq[:-1])))
            size = np.diff(np.append(first, len(seq)))
            best = np.minimum.reduceat(rank, first)
            live = np.repeat(best < NO_RANK, size)
            if not live.all():  # finished sequences leave
                np.add.at(out, seq[first[best == NO_RANK]], size[best == NO_RANK])
                sym, seq, pair, rank, best, size = sym[live], seq[live], pair[live], rank[live], best[best < NO_RANK], size[best < NO_RANK]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            leads = np.concatenate(([True], seq[hit[1:]] != seq[hit[:-1]]))
            run = np.concatenate(([True], hit[1:] != hit[:-1] + 1)) | leads
            step = np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            apart = leads | (step % 2 == 0)  # of overlapping places every other one
            hit = hit[leads] if apart.sum() == leads.sum() else self.together(hit[apart], leads[apart], sym, seq, pair, rank)
            sym[hit] = self.merged[pair[hit]]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            sym, seq, pair = sym[keep], seq[keep], pair[keep]
            for k in (at, at[at > 0] - 1):
                inner = (k + 1 < len(seq)) & (seq[k] == seq[np.minimum(k + 1, len(seq) - 1)])
                pair[k] = -1
                k = k[inner]
                pair[k] = self.ranks(sym[k], sym[k + 1])
        return out


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text.

    ``model_file`` is a path on the submitting machine; Spark hands the file
    to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = Merges(SparkFiles.get(name)), {}
        for batch in blocks(batches):
            cut = [merges.split(merges.model.normalize(t)) if t else [] for t in batch.column("text").to_pylist()]
            new = list({p for pieces in cut for p in pieces} - known.keys())
            if len(known) + len(new) > KNOWN_PRETOKENS:  # what is forgotten is merged again
                known = {}
                new = list({p for pieces in cut for p in pieces})
            known.update(zip(new, merges.counts(new).tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(batch.column("text")).cast(pa.int64()),
                    pa.array([sum(map(known.__getitem__, pieces)) for pieces in cut], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return texts(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def with_limit(counts: DataFrame, limit: int) -> DataFrame:
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
