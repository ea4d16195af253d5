"""Mix sources to target weights by Poisson replication.

A source's target share of all characters gives the mean number of times that
each of its documents appears. Every document's own count is drawn by inverting
that Poisson distribution at a uniform number hashed from seed and document, so
a run can be repeated on any cluster; the copies are then shuffled globally.

Sources without a weight, null among them, form no part of the mixture unless
``weights`` is omitted: then a source's share is its characters to the power
``temperature``. Null and empty texts count no characters and are drawn at
their source's rate; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import free_name, stored

MEAN_STEP = 256.0  # larger means are sums of draws with at most this mean
BROADCAST_SOURCES = 100_000


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, u: Column) -> Column:
    """The smallest k whose cumulative probability exceeds ``u``, for means up
    to ``MEAN_STEP``; the steps end far beyond any double's tail."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.lit(0).alias("k"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda s, i: F.when(s["total"] > u, s).otherwise(
            F.struct((s["p"] * mean / i).alias("p"), (s["total"] + s["p"] * mean / i).alias("total"), i.alias("k"))
        ),
        lambda s: s["k"],
    )


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5) -> DataFrame:
    """``source`` and ``rate``, the mean repetitions that bring the sources to
    their target shares at the present total of characters."""
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        weights = weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        sizes = sizes.join(weights, "source")
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))  # one row
    share = F.col("weight") / F.col("weights") * F.col("all") / F.col("size")
    return sizes.join(F.broadcast(total)).select("source", F.when(F.col("size") > 0, share).otherwise(1.0).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, seed: int = 7, key: str = "doc_id"
) -> DataFrame:
    """The documents with all their columns, each as often as drawn, in random order.
    ``copy`` numbers a document's copies from 1; it is ``copy_`` if the documents have
    such a column. Rows of a repeated id are drawn alike, each by itself."""
    rates = stored(source_rates(docs, weights, temperature))
    small = rates.count() <= BROADCAST_SOURCES  # else the planner joins by source and splits large ones
    own, rate, repeated, order, copy = (free_name(docs, n) for n in ("_source", "_rate", "_repeats", "_order", "copy"))
    rates = rates.withColumnRenamed("source", own).withColumnRenamed("rate", rate)
    joined = docs.join(F.broadcast(rates) if small else rates, F.col("source").eqNullSafe(F.col(own)))
    draws = F.greatest(F.lit(1), F.ceil(F.col(rate) / MEAN_STEP)).cast("int")
    repeats = F.aggregate(
        F.sequence(F.lit(1), draws),
        F.lit(0),
        lambda n, i: n + poisson(F.col(rate) / draws, uniform(F.lit(seed), F.col(key), i)),
    )
    copies = (
        joined.withColumn(repeated, repeats)
        .where(F.col(repeated) > 0)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(repeated))).alias(copy))
        .withColumn(order, F.xxhash64(F.lit(seed + 1), key, copy))
    )
    return copies.repartition(order).sortWithinPartitions(order).drop(order)
