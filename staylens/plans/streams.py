"""Streaming and merge jobs over a raw-data folder.

Each job streams one raw table's file(s) from ``raw_root`` to completion (an
available-now trigger) and returns the result table. Table and checkpoint lie in a
warehouse folder named after the input files: started again after a stop, a job goes
on from its checkpoint, and one that was complete reads nothing again. Pointing the
same functions in ``staylens.streaming.jobs`` at a folder that keeps receiving files
gives a long-running job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import text
from staylens.plans.sql_views import (
    CALENDAR_CLEAN_VIEW,
    ENRICH_VIEWS,
    LISTINGS_CLEAN_COLUMNS,
    LISTINGS_CLEAN_VIEW,
    REVIEWS_CLEAN_VIEW,
)
from staylens.sources.tables import RawTables, warehouse_root
from staylens.streaming import jobs


def _files(spark: SparkSession, raw_root: str, table: str) -> tuple[str, bool, str]:
    """Path of a raw table, whether it is a folder, and a digest of its files'
    names, sizes and times."""
    path = RawTables(spark, raw_root).path(table)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))
    return path, fs.getFileStatus(p).isDirectory(), hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def _streamed(spark: SparkSession, raw_root: str, table: str, job, name: str) -> str:
    """Run a streaming job over the raw table and return the path of its result."""
    path, folder, digest = _files(spark, raw_root, table)
    schema = RawTables(spark, raw_root).table(table).schema
    # A single file is picked out of the raw folder by its name.
    stream = jobs.file_stream(spark, path, schema) if folder else jobs.file_stream(spark, raw_root, schema, file_glob=f"{table}.parquet")
    root = warehouse_root(spark, f"streams/{name}-{digest}")
    job(stream, f"{root}/table", f"{root}/checkpoint")
    return f"{root}/table"


def stream_reviews_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.read_ingested_reviews(spark, _streamed(spark, raw_root, "reviews", jobs.ingest_reviews_stream, "reviews"))


def review_language_mix(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reviews per month and language once the review stream is read."""
    reviews = stream_reviews_ingest(spark, raw_root).where(F.col("date").isNotNull())
    words = RawTables(spark, raw_root).table("language_words")
    return text.language_mix(text.review_languages(reviews, words))


def listings_current_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge the listings into their current-listings table, as its only batch; once
    they are merged there is nothing left to do."""
    path = warehouse_root(spark, f"streams/listings-current-{_files(spark, raw_root, 'listings')[2]}")
    if jobs.read_current_listings(spark, path) is None:
        jobs.upsert_listings(RawTables(spark, raw_root).listings, path, 0)
    return jobs.read_current_listings(spark, path)


def stream_listing_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.read_current_listings(spark, _streamed(spark, raw_root, "listings", jobs.upsert_listings_stream, "listings"))


def stream_calendar_occupancy(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.read_occupancy(spark, _streamed(spark, raw_root, "calendar_days", jobs.occupancy_stream, "occupancy"))


def stream_monthly_review_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.read_monthly_counts(spark, _streamed(spark, raw_root, "reviews", jobs.monthly_review_counts_stream, "monthly-reviews"))


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

STREAM_REVIEWS_INGEST_SQL = (
    "WITH "
    + REVIEWS_CLEAN_VIEW
    + """
SELECT * FROM reviews_clean QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1
"""
)

LISTINGS_CURRENT_UPSERT_SQL = (
    "WITH "
    + LISTINGS_CLEAN_VIEW
    + """
SELECT {cols} FROM listings_clean QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
""".format(cols=LISTINGS_CLEAN_COLUMNS)
)
STREAM_LISTING_UPSERT_SQL = LISTINGS_CURRENT_UPSERT_SQL

STREAM_CALENDAR_OCCUPANCY_SQL = (
    "WITH " + CALENDAR_CLEAN_VIEW + "," + ENRICH_VIEWS.split("neighbourhood_context AS")[0].rstrip().rstrip(",")
    + "\nSELECT * FROM calendar_stats"
)

STREAM_MONTHLY_REVIEW_COUNTS_SQL = (
    "WITH "
    + REVIEWS_CLEAN_VIEW
    + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT id) AS review_count
FROM reviews_clean WHERE date IS NOT NULL GROUP BY 1, 2
"""
)
