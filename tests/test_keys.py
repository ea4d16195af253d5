"""Dense keys and prefix sums against plain Python, for any partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staylens.operators.keys import dense_keys, prefix_sums


def test_dense_keys_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 5), rng.randint(0, 1000)) for _ in range(2000)]
    rows += [(3, 7)] * 50  # a hot key with repeated rows
    df = spark.createDataFrame(rows, "a int, b int").repartition(13)
    for parts in (1, 4, 9):
        out = dense_keys(df, [F.col("a"), F.col("b")], "k", partitions=parts).collect()
        keys = sorted(r["k"] for r in out)
        assert keys == list(range(1, len(rows) + 1))
        by_key = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["k"])]
        assert by_key == sorted(rows)


def test_prefix_sums(spark):
    vals = [(float(x), x % 4 + 1) for x in range(500)]
    df = spark.createDataFrame(vals, "x double, t long")
    out = {r["x"]: r["before"] for r in prefix_sums(df, [F.col("x")], "t", "before", partitions=6).collect()}
    total = 0
    for x, t in sorted(vals):
        assert out[x] == total
        total += t


def test_keys_are_dense_without_exchange_reuse(spark):
    """Range boundaries are sampled for every run of a plan, so numbering must
    not depend on two runs agreeing."""
    conf = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("v"), F.rand(1).alias("extra"))
        row = dense_keys(df, [F.col("v")], "k").agg(F.min("k"), F.max("k"), F.countDistinct("k"), F.sum("extra")).first()
        assert tuple(row)[:3] == (1, 200_000, 200_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
