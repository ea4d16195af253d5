"""The corpus operators against brute force, libraries and odd rows. All texts
and credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import backoff, mixing, near_duplicates, neighbours, outliers, packing, quality_model, repeated_spans, secrets, token_counts
from staylens.llm.graph import components
from staylens.llm.words import Words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, key string"
WORD = "[^\x20\x09-\x0D]+"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, edits, shared passages, and odd rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 9))) for _ in range(400)]
    prose = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, out = prose(70), []
    for i in range(120):
        w = prose(r.choice((3, 30, 120, 400)))
        if i % 4 == 1 and len(out[-1]) > 30:
            w = list(out[-1])
            for _ in range(i % 3):
                w[r.randrange(len(w))] = "Edit"
        if i % 7 == 2:
            w[5:5] = passage
        out.append(w)
    out = [r.choice((" ", "\n", " \t ")).join(w) for w in out]
    return [*out, None, "", " \n ", "word", "word", "a " * 3000, "x" * 5000, "password = 'hunter2hunter2' ok", "é\x00日本 <s>", "one <|endoftext|> two<|startoftext|>, <|endoftext|>. End<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 3}", len(t or ""), 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(WORD, text or "")


def test_word_hashes_depend_on_the_word_alone():
    import pyarrow as pa

    w = Words(pa.array(["aa bb", None, "", "bb\naa", "  bb"]))
    h = w.hashes()
    assert w.count.tolist() == [2, 0, 0, 2, 1]
    assert h[0] == h[3] and h[1] == h[2] == h[4] and h[0] != h[1]


def test_token_counts_equal_the_library(docs, texts, empty):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (own["length"].cumsum() - own["length"] == own["start"]).all()
    assert pieces["doc_id"].nunique() == len(texts)
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (placed.cumsum() - pieces["length"] == pieces["offset"]).all() and placed.sum().max() <= packing.WINDOW
    assert packing.pack_documents(empty, file).count() == 0


def test_repeated_words_are_encoded_once(monkeypatch):
    """Also when the remembered words overflow, and within one block of texts."""
    words = packing.WordIds(tokenizer("word_bpe_49k.json"))
    encoded, encode = [], words.encode
    monkeypatch.setattr(words, "encode", lambda new: encoded.extend(new) or encode(new))
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    texts = ["One two, ONE", "", "été one\nTwo <|endoftext|>."]
    for block in (texts, ["one four five"]):
        ids, counts = words(pa.array(block))
        expected = [e.ids for e in words.tokenizer.encode_batch(block, add_special_tokens=False)]
        assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert encoded.count("one") == 1 and encoded.count("four") == 1


@pytest.mark.parametrize("lengths", [[1], [9], [33], [129], [500], [1, 2, 9, 33, 70, 129, 500, 700]])
def test_packing_leaves_little_padding(spark, lengths):
    length = F.element_at(F.array(*map(F.lit, lengths)), (F.col("id") % len(lengths) + 1).cast("int")).cast("long")
    rows = packing.place_pieces(spark.range(20_000).select("id", length.alias("length"))).toPandas()
    assert sorted(rows["id"]) == list(range(20_000))
    filled = rows.groupby("sequence_id")["length"].sum()
    most = max(packing.WINDOW // n * n for n in lengths)  # whole pieces of one length may leave room
    assert filled.max() <= packing.WINDOW and filled.mean() >= 0.95 * most
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()


def test_repeated_spans_equal_brute_force(docs, texts, empty):
    for span in (50, 8):
        first, want = {}, {}
        for i, t in enumerate(texts):
            w = words(t)
            gone = [False] * len(w)
            for a in range(len(w) - span + 1):
                if first.setdefault(tuple(w[a : a + span]), i) < i:
                    gone[a : a + span] = [True] * span
            want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_spans.without_repeated_spans(docs, span).collect()}
        assert got == want
    assert repeated_spans.without_repeated_spans(empty).count() == 0


@pytest.mark.parametrize("leaders, pairwise", [(3, 32), (0, 1)])
def test_near_duplicates_equal_brute_force(docs, texts, empty, monkeypatch, leaders, pairwise):
    monkeypatch.setattr(near_duplicates, "LEADER_STEPS", leaders)
    monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
    sets = []
    for t in texts:
        w, seen, own = words(t), defaultdict(int), set()
        for a in range(max(len(w) - 4, min(len(w), 1))):
            own.add((s := tuple(w[a : a + 5]), seen[s]))
            seen[s] += 1
        sets.append(own)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    if leaders:
        assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize(("vocabulary", "frequent"), [(0, 1 << 19), (150, 100), (1 << 18, 100), (1 << 18, 1 << 19)])
def test_backoff_equals_brute_force(docs, texts, empty, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(backoff, "VOCABULARY", vocabulary)
    monkeypatch.setattr(backoff, "FREQUENT", frequent)
    monkeypatch.setattr(backoff, "BUCKET_TOKENS", 5_000)
    fold = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(t)] + [""]
    train = [fold(t) for i, t in enumerate(texts) if i % 5 != 1]
    single = Counter(w for t in train for w in t)
    follows = defaultdict(Counter)
    for t in train:
        for a, b in zip([None, *t], t):
            follows[a][b] += 1
    factor = backoff.discounts(Counter(single.values()))
    pair_factor = backoff.discounts(Counter(n for own in follows.values() for n in own.values()))
    kept = lambda n, f: n * (f[n] if n < len(f) else 1.0)
    tokens = sum(single.values())
    p = {w: kept(n, factor) / tokens for w, n in single.items()}
    unseen = 1 - sum(p.values())
    model, weight = {}, {}
    for a, own in follows.items():
        total = sum(own.values())
        total += sum(kept(n, pair_factor) for n in own.values()) > total - 1e-9 * total
        model[a] = {b: kept(n, pair_factor) / total for b, n in own.items()}
        weight[a] = (1 - sum(model[a].values())) / (1 - sum(p[b] for b in own))
        assert sum(model[a].values()) + weight[a] * (unseen + sum(q for b, q in p.items() if b not in own)) == pytest.approx(1)
    scored = {r.doc_id: r for r in backoff.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert len(scored) == len(texts)
    for i, t in enumerate(texts):
        t = fold(t)
        want = sum(np.log10(model.get(a, {}).get(b) or weight.get(a, 1) * p.get(b, unseen)) for a, b in zip([None, *t], t))
        base = sum(np.log10((single[b] + 0.5) / (tokens + 0.5 * (len(single) + 1))) for b in t)
        assert (scored[i].n_tokens, scored[i].n_known) == (len(t), sum(b in single for b in t))
        assert (scored[i].score, scored[i].base_score) == pytest.approx((want, base))
    assert backoff.score_texts(empty, F.lit(True)).count() == 0


def test_secrets_by_pattern_and_owner(spark, empty):
    shared, own = "Ab1" * 10, "Zx9" * 10
    rows = [(i, f"see {shared} here", "en", f"s{i}", 1, 7, "k") for i in range(3)]
    rows += [(3, f"é {own} token: abcdef", None, "s1", 1, 7, "k"), (4, None, "en", None, 0, 7, "k")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in secrets.secret_digest(secrets.scan_secrets(docs)).collect()}
    assert [got[i].spans for i in range(5)] == ["", "", "", "mixed:2:32,assign:33:46", ""]
    assert (got[3].n_assign, got[3].n_access, got[3].n_hex) == (1, 0, 0)
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[3].text == "é [secret] [secret]" and clean[3].n_chars == 19 and clean[4].text is None
    assert clean[0].text == rows[0][1] and secrets.scan_secrets(empty).count() == 0


def test_poisson_counts_follow_the_distribution(spark, empty):
    rate = 1.7
    draws = spark.range(40000).select(mixing.poisson(F.lit(rate), mixing.uniform("id")).alias("k"))
    share = {r.k: r["count"] / 40000 for r in draws.groupBy("k").count().collect()}
    for k in range(6):
        assert share[k] == pytest.approx(np.exp(-rate) * rate**k / np.prod(range(1, k + 1)), abs=0.01)
    assert mixing.mix_sources(empty).count() == 0


def test_mixing_reaches_target_weights(spark):
    rows = [(i, "x" * 100, "en", "big" if i % 10 else "small", 100, 7, "k") for i in range(5000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("none", 3.0)], "source string, weight double")
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in out} == pytest.approx({"big": 2500, "small": 2500}, rel=0.1)


def test_quality_model_generalises(spark, empty):
    r = random.Random(3)
    good = lambda: " ".join("".join(r.choices("abcdefg", k=r.randint(2, 8))) for _ in range(r.randint(20, 90)))
    bad = lambda: " ".join("".join(r.choices("abcd#$%", k=r.randint(2, 8))) for _ in range(r.randint(20, 90)))
    rows = [(i, (good, bad)[i % 2](), None, None, 0, 7, "k") for i in range(400)] + [(400, None, None, None, 0, 7, "k")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(999, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_model.score(docs, quality_model.train(docs, labels)).collect()}
    assert sum(scored[i].predicted == 1 - i % 2 for i in range(200, 400)) > 190 and 0 <= scored[400].score <= 1
    none = quality_model.train(docs, labels.limit(0))
    assert {r.score for r in quality_model.score(docs, none).collect()} == {0.5}
    assert quality_model.accepted(docs, none).count() == 401 and quality_model.score(empty, none).count() == 0


def test_text_rules_equal_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in outliers.quality_rules(docs).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        w, found, repeated = words(t), defaultdict(list), set()
        for a in range(len(w) - 7):
            found[tuple(w[a : a + 8])].append(a)
        for places in found.values():
            if len(places) > 1:
                repeated.update(a + k for a in places for k in range(8))
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        want = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and not (r.base_failed and r.kept)
    assert outliers.quality_rules(empty).count() == 0


def test_outliers_by_lines_and_in_small_groups(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(3, 7)))
    text = lambda: "\n".join(" ".join(word() for _ in range(6)) for _ in range(15))
    few = [word() for _ in range(12)]
    same_lines = "\n".join(r.choice(few) for _ in range(90))
    symbols = " ".join(word() + "#$%" for _ in range(90))
    rows = [(i, text(), "en", "large") for i in range(400)]
    rows += [(400, same_lines, "en", "large"), (401, symbols, "en", "one text"), (402, text(), "en", "another"), (403, symbols, "xx", "large"), (404, text(), "yy", None)]
    got = {x.doc_id: x for x in outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(got[i].base_failed for i in got)
    assert [got[i].kept for i in range(400, 405)] == [False, False, True, False, True]
    assert sum(got[i].kept for i in range(400)) >= 390


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    x = np.random.default_rng(2).normal(size=(1500, 24))
    x[10:30] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, own in got.groupby("query_id"):
        s = unit @ unit[q]
        s[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -s.round(12)))[:5]) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 150
    same = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 20).orderBy("rank").collect()
    assert [r.vec_id for r in same] == [5, 10, 11, 12, 13]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_columns_of_any_name_stay(spark):
    """A made-up credential in documents whose columns bear the names used inside."""
    names = ["spans", "_spans", "_id", "_text", "_rate", "_source", "_repeats", "_order", "copy", "Copy_"]
    rows = [(i, f"text {i} password = hunter2hunter{i}", "en", f"s{i % 2}", *names) for i in range(40)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'{n} string' for n in names)}")
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert {tuple(r[4:]) for r in clean.collect()} == {tuple(names)}
    assert all("hunter" not in r.text and "[secret]" in r.text for r in clean.collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy__"]
    drawn = mixed.collect()
    assert drawn and {tuple(r[4:-1]) for r in drawn} == {tuple(names)} and {r["copy__"] for r in drawn} >= {1}


@pytest.mark.parametrize("n", [1, 2, 4, 20])
def test_small_tables_have_all_neighbours(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 24))
    vectors = spark.createDataFrame([(i, v.tolist(), "k") for i, v in enumerate(x)], "vec_id long, embedding array<double>, part string")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()
    cosine = x @ x.T / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    want = [(q, int(v)) for q in range(0, n, 2) for v in [v for v in np.argsort(-cosine[q]) if v != q][:5]]
    if n <= 5:
        assert [(r.query_id, r.vec_id) for r in got] == want
    assert [r["rank"] for r in got] == [i % min(5, n - 1) + 1 for i in range(len(want))]


def test_crc_fold_matches_zlib(spark):
    from staylens.llm.queries import fold

    rows = spark.range(50).select("id", fold("id", 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
