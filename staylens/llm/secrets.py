"""Secret scanning with corpus-wide ownership frequency.

Patterns find credentials by shape; beside them, long mixed tokens are held as
candidates. Each candidate's hash is counted by the distinct repositories and
owners it occurs with over the whole corpus: a value that many owners share is
a copied example, one that stays with its owner looks live. Candidates that look
live are added to the spans; pattern matches stay in any case.

Null texts count as empty. Null repositories and owners count as one value
each. Repeated ``doc_id`` values have their spans reported together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import free_name, stored
from staylens.llm.words import Words, blocks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Candidates by shape: at least 24 characters with a digit, a small and a capital letter.
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "mixed")
SPAN = "array<struct<kind:int,start:long,end:long,value:string>>"
MOST_OWNERS = 1


NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
SHORTEST = 20  # bytes of the shortest match of the patterns that hold no white space


def find_spans(texts: pa.Array) -> list[list[tuple[int, int, int, str]]]:
    """For each text its (kind, start, end, hash of the value) by start, then
    kind; offsets count code points."""
    words = Words(texts)
    points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))  # code points before each byte
    found: list[list] = [[] for _ in range(len(texts))]
    for w in np.flatnonzero(words.end - words.start >= SHORTEST):
        d, a = int(words.doc[w]), int(words.start[w])
        at = int(points[a] - points[words.at[d]])
        word = words.data[a : words.end[w]].tobytes().decode("utf-8", "replace")
        for kind, pattern in enumerate((ACCESS, HEX, MIXED), 1):
            found[d] += [(kind, at + m.start(), at + m.end(), m[0]) for m in pattern.finditer(word)]
    for d, spans in enumerate(found):
        lower = (raw := words.text(d)).lower()
        if any(name in lower for name in NAMES):
            spans += [(0, *m.span(), m[2]) for m in ASSIGN.finditer(raw.decode("utf-8", "replace")) if len(m[2]) >= 6]
        spans.sort(key=lambda s: (s[1], s[0]))
    return [[(k, a, b, hashlib.sha256(v.encode()).hexdigest()) for k, a, b, v in spans] for spans in found]


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of spans in their order, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", text)


def scan_secrets(docs: DataFrame, repository: Column | None = None, owner: Column | None = None, most_owners: int = MOST_OWNERS) -> DataFrame:
    """``doc_id`` and ``spans``: kind (index in ``KINDS``), start, end, value (a
    SHA-256), repositories, owners and ``live``, for each kept span.

    ``repository`` defaults to source and language together, ``owner`` to the
    source.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.concat_ws("/", "source", "lang") if repository is None else repository

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in blocks(batches):
            rows = [[dict(zip(("kind", "start", "end", "value"), s)) for s in spans] for spans in find_spans(batch.column("text"))]
            keep = [batch.column(c) for c in ("doc_id", "repository", "owner")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(rows, kind)], ["doc_id", "repository", "owner", "found"])

    text = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
    )
    scanned = stored(text.mapInArrow(run, f"doc_id long, repository string, owner string, found {SPAN}"))
    spans = scanned.select("doc_id", "repository", "owner", F.explode("found").alias("s")).select("doc_id", "repository", "owner", "s.*")
    # Counted through distinct pairs, so that a value copied everywhere is summed before it is shuffled.
    pairs = spans.select("value", "repository", "owner").distinct()
    spread = pairs.groupBy("value").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )
    judged = spans.join(spread, "value").withColumn("live", F.col("owners") <= most_owners)
    kept = judged.where((F.col("kind") < 3) | F.col("live"))
    fields = ("start", "kind", "end", "value", "repositories", "owners", "live")
    by_doc = kept.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans"))
    ids = scanned.select("doc_id").distinct()
    return ids.join(by_doc, "doc_id", "left").withColumn("spans", F.coalesce("spans", F.expr("cast(array() as " + by_doc.schema["spans"].dataType.simpleString() + ")")))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and the list of all."""
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """The documents with every kept span replaced by ``[secret]``; copied
    examples that many owners share are replaced too where a pattern names
    them. All rows and columns stay."""
    own, held, clean = (free_name(docs, n) for n in ("_id", "_spans", "_text"))
    spans = scan_secrets(docs, **options).where(F.size("spans") > 0).select(F.col("doc_id").alias(own), F.col("spans").alias(held))
    # Overlapping spans: a span's text starts where the furthest earlier one ended.
    parts = F.aggregate(
        held,
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(
            F.struct(
                F.concat(s["done"], F.when(x["start"] >= s["at"], F.concat(F.substring("text", (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit("[secret]"))).otherwise("")).alias("done"),
                x["end"].alias("at"),
            )
        ),
        lambda s: F.concat(s["done"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))),
    )
    joined = docs.join(spans, F.col("doc_id") == F.col(own), "left")
    text = F.when(F.col(held).isNotNull(), parts).otherwise(F.col("text"))
    out = joined.withColumn(clean, text)
    return out.select(*[(F.col(clean).alias("text") if c == "text" else F.length(clean).cast(t).alias(c) if c == "n_chars" else F.col(c)) for c, t in docs.dtypes])
