"""Bootstrap intervals of group means, resampled from value counts.

A resample of n rows with replacement is a multinomial draw over the distinct
values, weighted by how often each occurs. So rows are counted by value first, and
the work grows with the distinct values instead of the rows. A group with very many
of them is dealt over several tasks: its n draws are split binomially between halves
of its parts, again and again, down to each part. Every task repeats the few splits
that lead to its own part from the same seeds, so the parts agree on every resample
without exchanging anything.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.shipping import ship_by_value

ship_by_value(__name__)

PART = 4096  # distinct values of a part, about
CELLS = 1 << 22  # draws held at once


def draws_of_part(sizes: Sequence[int], part: int, replicates: int, seed: Sequence[int]) -> np.ndarray:
    """How many of each resample's draws fall on a part, given all parts' rows."""
    rows = np.concatenate(([0], np.cumsum(sizes)))
    low, high, node = 0, len(sizes), 1
    draws = np.full(replicates, rows[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (rows[middle] - rows[low]) / (rows[high] - rows[low])
        first = np.random.default_rng([*seed, node]).binomial(draws, share)
        if part < middle:
            draws, high, node = first, middle, 2 * node
        else:
            draws, low, node = draws - first, middle, 2 * node + 1
    return draws


def resampled_sums(values: np.ndarray, counts: np.ndarray, draws: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """For each resample the sum of its draws among these values."""
    order = np.argsort(values)
    values, share = values[order], counts[order] / counts.sum()
    random, out = np.random.default_rng([*seed, 0]), []
    at_once = max(1, CELLS // len(values))
    for k in range(0, len(draws), at_once):
        out.append(random.multinomial(draws[k : k + at_once], share) @ values)
    return np.concatenate(out)


def bootstrap_mean_ci(values: DataFrame, replicates: int = 10_000, level: float = 0.95, seed: int = 42, part: int = PART) -> DataFrame:
    """Percentile bootstrap interval of the mean of ``x`` per group ``g`` (null is a
    group), from resamples of exactly the group's size."""
    counted = values.groupBy("g", "x").agg(F.count("*").alias("rows")).withColumn("key", F.struct("g"))
    parts = counted.groupBy("key").agg(F.ceil(F.count("*") / part).alias("parts"))
    placed = counted.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("x"), F.col("parts")))
    sizes = placed.groupBy("key", "part").agg(F.sum("rows").alias("size"))
    sizes = sizes.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("sizes"))
    own = F.xxhash64("g").bitwiseAND(F.lit((1 << 63) - 1)).alias("own")
    placed = placed.join(sizes, "key").select("g", "part", "x", "rows", own, F.col("sizes.part").alias("ids"), F.col("sizes.size").alias("sizes"))

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        place = list(rows["ids"][0]).index(key[1])
        seeds = [seed, int(rows["own"][0])]
        draws = draws_of_part(rows["sizes"][0], place, replicates, seeds)
        sums = resampled_sums(rows["x"].to_numpy(), rows["rows"].to_numpy(), draws, [*seeds, place])
        return pd.DataFrame({"g": [key[0]] * replicates, "resample": range(replicates), "total": sums})

    kind = values.schema["g"].dataType.simpleString()
    drawn = placed.groupBy("g", "part").applyInPandas(resample, f"g {kind}, resample int, total double")
    base = values.groupBy("g").agg(F.count("*").alias("n"), F.avg("x").alias("mean_price")).withColumn("key", F.struct("g"))
    low, high = (1 - level) / 2, 1 - (1 - level) / 2
    totals = drawn.groupBy("g", "resample").agg(F.sum("total").alias("total"))
    bounds = totals.groupBy(F.struct("g").alias("key")).agg(F.percentile("total", [low, high]).alias("bounds"))
    lower, upper = (F.col("bounds")[i] / F.col("n") for i in (0, 1))
    return base.join(bounds, "key").select("g", "n", "mean_price", lower.alias("ci_lower"), upper.alias("ci_upper"), (upper - lower).alias("ci_width"))
