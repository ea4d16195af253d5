"""Periodic runs, SimHash components and collocations against brute force. All
texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from staylens.llm import convolution, periodic, phrases, simhash
from staylens.llm.words import Words

SPACE = "[\x20\x09-\x0D]+"
ODD = [None, "", " \n ", "word", "a " * 3000, "É a\nB c d", "x" * 5000]


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size,width", [(2, 7), (4, 11), (64, 191), (1000, 3000), (5, 70000)])
def test_sliding_products_are_exact(size, width):
    r = np.random.default_rng(size)
    a, b = (r.integers(0, 1 << 22, (2, n)) for n in (size, width))
    got = convolution.sliding_products(a.astype(float), b.astype(float))
    for i in range(2):
        for d in (0, 1, width - size):
            want = sum(int(x) * int(y) for x, y in zip(a[i], b[i, d : d + size]))
            assert int(got[i, d]) % convolution.PRIME == want % convolution.PRIME


def all_runs(w, shortest):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


@pytest.fixture(scope="module")
def repetitive():
    r, out = random.Random(3), []
    for k in range(150):
        n = r.choice((0, 1, 11, 12, 13, 24, 60, 200, 500))
        w = [r.choice("abcdefgh"[: r.choice((1, 2, 3, 8))]) for _ in range(n)]
        if n > 20 and k % 2:
            p, a = r.randint(1, n // 3), r.randrange(n // 3)
            w = w[:a] + [w[a + (i - a) % p] for i in range(a, n)]
            if k % 4 == 1:
                w[r.randrange(n)] = "Z"
        out.append(r.choice((" ", "\n ")).join(w))
    return [*out, *ODD]


@pytest.mark.parametrize("largest", [periodic.LARGEST, 4])
def test_runs_equal_brute_force(repetitive, largest):
    words = Words(pa.array(repetitive))
    begin, end, period = periodic.runs(words, largest=largest)
    found = defaultdict(list)
    for d, b, e, q in zip(words.doc[begin], begin, end, period):
        found[d].append((b - words.first[d], e - b, q))
    assert [found[i] for i in range(len(repetitive))] == [all_runs(split(t), periodic.SHORTEST) for t in repetitive]


def test_periodic_runs_collapse_texts(spark, repetitive):
    rows = [(i, t, 1) for i, t in enumerate([*repetitive, repetitive[-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in periodic.run_digest(periodic.periodic_runs(docs)).collect()}
    for i, text, _ in rows:
        words = split(text)
        runs = all_runs(words, periodic.SHORTEST)
        gone = {j for s, length, q in runs for j in range(s + q, s + length)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        d = digests[i]
        assert (d["n_runs"], d["start"], d["length"], d["period"]) == (len(runs), *best)
        assert d["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def fingerprint(text):
    w = split(lowered(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_bk_trees_find_all_within_the_radius():
    r = np.random.default_rng(0)
    near = r.integers(0, 2**63, 200, dtype=np.uint64)
    flip = lambda: np.uint64(1) << r.integers(0, 64, 200, dtype=np.uint64)
    values = np.unique(np.concatenate([near, near ^ flip(), near ^ flip() ^ flip() ^ flip()]))
    r.shuffle(values)
    root, child = simhash.plant(values, np.zeros(len(values), int))
    found = {(a, b) for some in simhash.within(values, child, np.arange(len(values)), root, 3) for a, b in zip(*some)}
    assert found == set(zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)))


@pytest.mark.parametrize("tree", [simhash.TREE, 8])
def test_simhash_components_equal_brute_force(spark, monkeypatch, tree):
    r, texts = random.Random(4), list(ODD)
    for i in range(150):
        w = [r.choice(("Aa", "b", "cé", "日本", "dd", "e", "f")) + str(r.randrange(9)) for _ in range(r.choice((1, 2, 3, 40, 300)))]
        texts.append(" ".join(w))
        for _ in range(i % 4):
            w[r.randrange(len(w))] = "edit"
            texts.append("\n".join(w))
    texts += texts[-30:]
    want = [fingerprint(t) for t in texts]
    value = np.array(want, np.uint64)
    close = np.bitwise_count(value[:, None] ^ value[None, :]) <= 3
    component = np.arange(len(value))
    while (component != (new := np.where(close, component, len(value)).min(1))).any():
        component = new
    assert len(set(component)) < len(set(want))  # some different texts are linked
    monkeypatch.setattr(simhash.links, "__defaults__", (simhash.RADIUS, tree))
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = simhash.simhash_components(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == list(zip(range(len(texts)), want, component))
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def all_collocations(rows, longest, least, best):
    count, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            count[lang].update(tuple(w[i : i + m]) for m in range(1, longest + 1) for i in range(len(w) - m + 1))
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 50 * f[p[i : i + m]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    r = random.Random(2)
    vocabulary = ["the", "The", "of", "a", "é", "new", "york", *map(str, range(6))]
    text = lambda: "".join(r.choice(vocabulary) + r.choice((" ", " ", " \t", " ", ". ", "\n")) for _ in range(r.choice((0, 1, 40, 200))))
    return [(r.choice(("en", "en", "fr", None, "und")), text()) for _ in range(200)] + [("en", None), ("de", ""), ("en", "the one " * 500)]


@pytest.mark.parametrize("longest,best,at_once", [(3, 2000, 1 << 20), (3, 20, 50), (2, 2000, 50), (4, 2000, 1000)])
def test_collocations_equal_brute_force(spark, prose, longest, best, at_once):
    docs = spark.createDataFrame([(*row, 1) for row in prose], "lang string, text string, n int").repartition(5)
    got = sorted(map(tuple, phrases.collocations(docs, longest=longest, best=best, at_once=at_once).collect()))
    assert len(got) > 30
    assert got == all_collocations(prose, longest, phrases.LEAST, best)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
