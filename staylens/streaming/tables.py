"""What streams write: plain Parquet with a partition for each micro-batch.

A batch costs only its own rows. One that is replayed after a stop replaces its own
partition, so nothing is stored twice. Several batches may hold a row of one key;
``current_rows`` picks the one that counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    numbered = rows.withColumn("batch", F.lit(batch).cast("bigint"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def current_rows(spark: SparkSession, path: str, key: Sequence[str], order: Sequence[Column] = ()) -> DataFrame | None:
    """The first row of each key in ``order``, that of the latest batch among equals;
    ``None`` before the first rows are written."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")
    if not pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern):
        return None
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(*order, F.desc("batch")))
    return spark.read.parquet(path).withColumn("_nth", nth).where("_nth = 1").drop("_nth", "batch")
