"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and files a vector under the signed axis
nearest to it. A query probes the axes nearest to it in every table; what lies
there is compared with it exactly, and the best of all tables remain.

Large buckets are split into chunks of bounded size that each answer with their
own nearest, so equal vectors in any number meet in no single task.

Vectors that are null, zero, or hold a null or non-finite component take no
part, neither do vectors of a length other than the most common. Equal scores
go to the smaller ``vec_id``. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.store import stored

TABLES = 10
PROBES = 10
CHUNK = 20_000


def rotated(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """A pseudo-random rotation of the rows, padded to a power of two."""
    n = 1 << max(x.shape[1] - 1, 0).bit_length()
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng((seed, table)).choice([-1.0, 1.0], (3, n))
    for s in signs:
        x = x * s
        width = 1
        while width < n:
            a = x.reshape(len(x), -1, 2, width)
            x = np.stack((a[:, :, 0] + a[:, :, 1], a[:, :, 0] - a[:, :, 1]), axis=2).reshape(len(x), n)
            width *= 2
        x = x / np.sqrt(n)
    return x


def axes(x: np.ndarray, table: int, seed: int, n: int) -> np.ndarray:
    """The ``n`` signed axes nearest to each row, nearest first."""
    y = rotated(x, table, seed)
    y = np.hstack((y, -y))
    n = min(n, y.shape[1])
    near = np.argpartition(-y, n - 1, axis=1)[:, :n]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(y, near, 1), axis=1, kind="stable"), 1)


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that take part."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.where(whole & F.exists("embedding", lambda x: x != 0))
    sizes = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def filed(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """One row for each table and probed axis of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                x = matrix(rows.column("embedding"))
                x /= np.abs(x).max(axis=1, keepdims=True)
                for t in range(tables):
                    near = axes(x, t, seed, probes)
                    at = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("vec_id").take(at), rows.column("embedding").take(at), pa.array(np.full(near.size, t)), pa.array(near.ravel())],
                        ["vec_id", "embedding", "hash_table", "axis"],
                    )

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, hash_table long, axis long")


def nearest(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest rows of a bucket by cosine, exactly."""
    out: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and bucket.num_rows:
        ids, x = bucket.column("vec_id").to_numpy(), matrix(bucket.column("embedding"))
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        asked, q = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
        norm = np.linalg.norm(x, axis=1)
        for i in range(len(q)):
            # Equal vectors give equal scores: each row is summed by itself.
            score = np.einsum("ij,j->i", x, q[i]) / (norm * np.linalg.norm(q[i]))
            score[ids == asked[i]] = -np.inf
            top = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
            top = top[np.argsort(-score[top], kind="stable")][:k]
            top = top[score[top] > -np.inf]
            out.append((np.full(len(top), asked[i]), ids[top], score[top]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES, seed: int = 11
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine) of the
    ``k`` nearest found among all other rows, for every row that is a query."""
    vectors = usable(vectors)
    index = stored(filed(vectors, tables, 1, seed))
    buckets = index.groupBy("hash_table", "axis").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("rows"))
    # One row for each table and axis: bounded by the parameters.
    buckets = stored(buckets)
    spread = index.join(F.broadcast(buckets), ["hash_table", "axis"]).withColumn("chunk", F.expr("cast(pmod(xxhash64(vec_id), chunks) as int)")).drop("chunks", "rows")
    probed = (
        filed(vectors.where(is_query), tables, probes, seed)
        .join(F.broadcast(buckets.withColumnRenamed("chunks", "parts")), ["hash_table", "axis"])
        .withColumn("chunk", F.expr("explode(sequence(0, parts - 1))"))
        .drop("parts", "rows")
    )
    key = ("hash_table", "axis", "chunk")
    found = (
        probed.groupBy(*key)
        .cogroup(spread.groupBy(*key))
        .applyInArrow(lambda q, b: nearest(q, b, k), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda rows: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    found = stored(best(found))
    # Queries whose axes held too few vectors meet all of them, in blocks.
    total = buckets.where("hash_table = 0").agg(F.sum("rows")).first()[0] or 0
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = stored(vectors.where(is_query).join(full, "vec_id", "left_anti"))
    n = short.count()
    if not n or total < 2:
        return found
    part = lambda size: F.pmod(F.xxhash64("vec_id"), F.lit(-(-size // CHUNK)))
    every = lambda size: F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, -(-size // CHUNK) - 1))))
    asked = short.withColumn("part", part(n)).withColumn("chunk", every(total))
    held = vectors.withColumn("chunk", part(total)).withColumn("part", every(n))
    rest = asked.groupBy("part", "chunk").cogroup(held.groupBy("part", "chunk")).applyInArrow(lambda q, b: nearest(q, b, k), "query_id long, vec_id long, score double")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(best(rest.distinct()))
