"""Structured Streaming jobs over raw rows arriving in files.

Each job reads a file stream, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into Parquet partitioned by batch, where a
replayed batch replaces itself, so a restart resumes without loss or duplicates. Late rows
are never dropped: no watermark is set, and the streaming state (per-listing
counts, distinct (review, month) pairs) is bounded by the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.operators.enrich import calendar_stats
from staylens.functions.columns import parse_iso_date, round_even, safe_divide
from staylens.streaming.tables import current_rows, write_batch


def file_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files anywhere under ``folder`` (optionally only names
    matching ``file_glob``) as a stream, oldest files first. A batch takes all
    new files unless ``files_per_batch`` says how many."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise exc
    return q


def _write_to(table_path: str, prepare=lambda batch: batch):
    return lambda batch, number: write_batch(prepare(batch), table_path, number)


# --- reviews: each review once, earliest version ---------------------------


def ingest_reviews_stream(stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Append each micro-batch's reviews (date parsed as in the cleaning
    stage) to the clean review table, whose reads keep each id once with its
    earliest row; late rows are kept whatever their review date."""
    return _run(stream.writeStream.foreachBatch(_write_to(table_path, cleaning.clean_reviews)), checkpoint, once)


def read_ingested_reviews(spark: SparkSession, table_path: str) -> DataFrame | None:
    return current_rows(spark, table_path, ["id"], [F.asc("ingested_at")])


# --- listings: latest version per id ---------------------------------------


def _clean_listings(rows: DataFrame) -> DataFrame:
    return cleaning.clean_listings_detailed(rows, drop_empty_columns=False)


def upsert_listings(rows: DataFrame, table_path: str, batch: int) -> None:
    """Merge raw listing rows (cleaned as in the cleaning stage) into the
    current-listings table. A batch that is merged again replaces itself, and the
    order of merges does not matter."""
    write_batch(_clean_listings(rows), table_path, batch)


def upsert_listings_stream(stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    return _run(stream.writeStream.foreachBatch(_write_to(table_path, _clean_listings)), checkpoint, once)


def read_current_listings(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Per id the version with the greatest ``ingested_at``."""
    return current_rows(spark, table_path, ["id"], [F.desc("ingested_at")])


# --- calendar occupancy ----------------------------------------------------


def occupancy_stream(stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Running per-listing tracked and booked days: a stateful streaming
    aggregation (update mode) whose changed rows replace the stored ones."""
    counts = calendar_stats(cleaning.clean_calendar(stream)).drop("occupancy_rate_calc")
    return _run(counts.writeStream.outputMode("update").foreachBatch(_write_to(table_path)), checkpoint, once)


def read_occupancy(spark: SparkSession, table_path: str) -> DataFrame | None:
    snap = current_rows(spark, table_path, ["listing_id"])
    if snap is None:
        return None
    return snap.select(
        "listing_id",
        "days_tracked",
        "days_booked",
        round_even(safe_divide("days_booked", "days_tracked"), 4).alias("occupancy_rate_calc"),
    )


# --- monthly distinct review counts ----------------------------------------


def monthly_review_counts_stream(
    stream: DataFrame, table_path: str, checkpoint: str, once: bool = True
):
    """Distinct review ids per review month. Repeated rows of an id are
    dropped by streaming deduplication; the month counts are a stateful
    aggregation whose updated rows replace the stored ones."""
    d = parse_iso_date(F.col("date"))
    dated = stream.select("id", F.year(d).alias("year"), F.month(d).alias("month")).where(
        F.col("year").isNotNull()
    )
    counts = (
        dated.dropDuplicates(["id", "year", "month"])
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return _run(counts.writeStream.outputMode("update").foreachBatch(_write_to(table_path)), checkpoint, once)


def read_monthly_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    snap = current_rows(spark, table_path, ["year", "month"])
    return None if snap is None else snap.select("year", "month", "review_count")
