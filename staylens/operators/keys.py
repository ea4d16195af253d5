"""Dense, ordered surrogate keys and prefix sums without a single-task window.

An unpartitioned ``row_number()`` window sends every row to one task. Here the
rows are range-partitioned on the full ordering instead (Spark samples the key
space, so even a very hot leading key is split across ranges), each partition
is sorted locally, and the global position of a row is its position inside
its partition plus the number of rows in all earlier partitions. Only the
per-partition totals (one row per partition) are combined with a window, and
that tiny table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.tables import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row index


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    # Stored once: both the offsets and the rows must see the same ranges, and
    # range boundaries are sampled anew each time a plan runs.
    return cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    )


def dense_keys(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in the given total order.

    Rows that tie on every ordering column get consecutive numbers in an
    arbitrary order, so the ordering should cover all columns that matter.
    """
    ranged = _ranged(df, order, partitions)
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a proven bound, so broadcasting it is safe.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast("bigint")
    )
    return out.select(name, *df.columns)


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows strictly before each row
    in the given order (rows must be distinct in that order)."""
    ranged = _ranged(df, order, partitions)
    w_local = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_cum", F.sum(weight).over(w_local))
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_tot"))
    offsets = totals.select(
        "_part",
        (F.sum("_tot").over(Window.orderBy("_part")) - F.col("_tot")).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_cum") - F.col(weight)
    )
    return out.select(*df.columns, name)
