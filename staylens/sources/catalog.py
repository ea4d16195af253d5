"""Table inventory and sample rows: what each raw table holds, for people
checking a new delivery by eye."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def catalog_inventory(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, Spark type name and
    the table's row count. Schemas are metadata; the counts are one union of
    count aggregates, so all tables are counted in a single job."""
    cols = [
        (name, pos, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for pos, f in enumerate(df.schema.fields, start=1)
    ]
    schema_rows = spark.createDataFrame(
        cols, "table_name string, position int, column_name string, data_type string"
    )
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return schema_rows.join(F.broadcast(counts), "table_name").orderBy("table_name", "position")


def sample_row(df: DataFrame, table_name: str) -> DataFrame:
    """The least row in column order (nulls first) as column/value pairs."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    first = df.orderBy(*order).limit(1)
    pairs = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
            )
            for pos, c in enumerate(df.columns, start=1)
        ]
    )
    return first.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def table_sample(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        s = sample_row(df, name)
        out = s if out is None else out.unionByName(s)
    return out
