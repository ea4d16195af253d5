"""Build jobs of the cleaning, enrichment and star-schema stages.

Each job takes ``(spark, raw_root)``, writes its table to the managed store
(replacing the earlier version) and returns the stored table, so downstream
readers continue from written data rather than from the raw lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning, enrich, star
from staylens.plans.context import RentalJobs
from staylens.plans.sql_views import (
    CALENDAR_CLEAN_VIEW,
    LISTINGS_CLEAN_COLUMNS,
    LISTINGS_CLEAN_VIEW,
    MASTER_VIEWS,
    NEIGHBOURHOODS_CLEAN_VIEW,
    REVIEWS_CLEAN_VIEW,
    STAR_VIEWS,
    SUMMARY_CLEAN_COLUMNS,
    SUMMARY_CLEAN_VIEW,
)
from staylens.sources import landing
from staylens.sources.tables import TableStore

log = logging.getLogger("staylens")



def _jobs(spark: SparkSession, raw_root: str, store: TableStore | None = None) -> RentalJobs:
    return RentalJobs(spark, raw_root, store)


def _writing_jobs(spark: SparkSession, raw_root: str) -> RentalJobs:
    """Jobs whose written tables keep every listing column with a value."""
    return RentalJobs(spark, raw_root, drop_empty_columns=True)


# --- cleaning stage ---------------------------------------------------------


def clean_listings_detailed(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _writing_jobs(spark, raw_root)
    out, m = j.store.write_observed(
        j.listings_clean,
        "listings_detailed_clean",
        {"null_prices": F.count_if(F.col("price_clean").isNull())},
    )
    log.info("listings_detailed_clean: %d null price_clean", m["null_prices"])
    return out


def clean_listings_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _writing_jobs(spark, raw_root)
    return j.store.write(j.listings_summary_clean, "listings_summary_clean")


def clean_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return j.store.write(j.calendar_clean, "calendar_clean")


def clean_reviews(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return j.store.write(j.reviews_clean, "reviews_detailed_clean")


def clean_reviews_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean the summary review files (listing and date only) as they landed."""
    j = _jobs(spark, raw_root)
    rows = landing.csv_ingest(
        j.raw.landed_files, "reviews.csv", "reviews_summary", ["listing_id", "date"]
    )
    return j.store.write(cleaning.clean_reviews(rows), "reviews_summary_clean")


def clean_neighbourhoods(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    j.store.write(j.raw.neighbourhood_geojson, "neighbourhoods_geo_clean")
    return j.store.write(j.neighbourhoods_clean, "neighbourhoods_clean")


def run_cleaning_stage(jobs: RentalJobs) -> DataFrame:
    """Write the six clean tables and report, per table, the rows written and
    (for the two listing tables) the null cleaned prices."""
    spark = jobs.spark
    tables = {
        "listings_detailed_clean": jobs.listings_clean,
        "listings_summary_clean": jobs.listings_summary_clean,
        "calendar_clean": jobs.calendar_clean,
        "reviews_detailed_clean": jobs.reviews_clean,
        "neighbourhoods_clean": jobs.neighbourhoods_clean,
        "neighbourhoods_geo_clean": jobs.raw.neighbourhood_geojson,
    }
    rows = []
    for name, df in tables.items():
        metrics = {"rows": F.count(F.lit(1))}
        if "price_clean" in df.columns:
            metrics["null_prices"] = F.count_if(F.col("price_clean").isNull())
        _, m = jobs.store.write_observed(df, name, metrics)
        log.info("%s: %d rows written", name, m["rows"])
        rows.append((name, m["rows"], m.get("null_prices")))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, null_price_count bigint"
    )


def transform_raw_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_cleaning_stage(_writing_jobs(spark, raw_root))


# --- enrichment stage -------------------------------------------------------


def review_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.review_stats(_jobs(spark, raw_root).reviews_clean)


def calendar_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.calendar_stats(_jobs(spark, raw_root).calendar_clean)


def neighbourhood_context(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.neighbourhood_context(_jobs(spark, raw_root).listings_clean)


def listings_master(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _writing_jobs(spark, raw_root)
    out, cov = j.store.write_observed(
        j.master,
        "listings_master",
        {
            "total_rows": F.count(F.lit(1)),
            "missing_occupancy": F.count_if(F.col("occupancy_rate_calc").isNull()),
            "missing_reviews": F.count_if(F.col("review_count_scraped").isNull()),
        },
    )
    log.info(
        "listings_master: %d rows, %d without occupancy, %d without reviews",
        cov["total_rows"],
        cov["missing_occupancy"],
        cov["missing_reviews"],
    )
    return out


def master_coverage(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.master_coverage(_jobs(spark, raw_root).master)


# --- star schema ------------------------------------------------------------


def dim_date(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return j.store.write(j.dim_date, "dim_date")


def dim_neighbourhood(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    out, m = j.store.write_observed(
        j.dim_neighbourhood,
        "dim_neighbourhood",
        {"missing": F.count_if(F.col("neighbourhood_group").isNull())},
    )
    missing = m["missing"]
    if missing:
        log.warning("dim_neighbourhood: %d neighbourhoods without a district", missing)
    return out


def dim_listing(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    out, m = j.store.write_observed(
        j.dim_listing, "dim_listing", {"missing": F.count_if(F.col("neighbourhood_id").isNull())}
    )
    missing = m["missing"]
    if missing:
        log.warning("dim_listing: %d listings without a neighbourhood", missing)
    return out


def _warn_orphans(j: RentalJobs, fact: DataFrame, name: str) -> None:
    """Log fact rows whose listing or date key has no dimension row (both
    counts in one job); rows are kept."""
    counts = (
        star.orphan_count(fact, "listing_key", j.dim_listing, "listing_key")
        .select(F.lit("listing_key").alias("key"), "orphan_rows")
        .unionByName(
            star.orphan_count(fact, "date_id", j.dim_date, "date_id").select(
                F.lit("date_id").alias("key"), "orphan_rows"
            )
        )
        .collect()
    )
    for key, n in ((r["key"], r["orphan_rows"]) for r in counts):
        if n:
            log.warning("%s: %d rows with an unknown %s", name, n, key)


def fact_calendar(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    out = j.store.write(j.fact_calendar, "fact_calendar")
    _warn_orphans(j, out, "fact_calendar")
    return out


def fact_reviews(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    out = j.store.write(j.fact_reviews, "fact_reviews")
    _warn_orphans(j, out, "fact_reviews")
    return out


def reviews_text(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return j.store.write(j.reviews_text, "reviews_text")


def fk_integrity(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return star.fk_integrity(j.calendar_facts_unkeyed, j.fact_reviews, j.dim_listing, j.dim_date)


def unmatched_dimensions(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return star.unmatched_dimensions(j.dim_listing, j.dim_neighbourhood, j.neighbourhoods_clean)


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

CLEAN_LISTINGS_DETAILED_SQL = (
    "WITH " + LISTINGS_CLEAN_VIEW + f"\nSELECT {LISTINGS_CLEAN_COLUMNS} FROM listings_clean"
)
CLEAN_LISTINGS_SUMMARY_SQL = (
    "WITH " + SUMMARY_CLEAN_VIEW + f"\nSELECT {SUMMARY_CLEAN_COLUMNS} FROM summary_clean"
)
CLEAN_CALENDAR_SQL = "WITH " + CALENDAR_CLEAN_VIEW + "\nSELECT * FROM calendar_clean"
CLEAN_REVIEWS_SQL = "WITH " + REVIEWS_CLEAN_VIEW + "\nSELECT * FROM reviews_clean"
CLEAN_NEIGHBOURHOODS_SQL = "WITH " + NEIGHBOURHOODS_CLEAN_VIEW + "\nSELECT * FROM neighbourhoods_clean"

TRANSFORM_RAW_TABLES_SQL = (
    "WITH "
    + ",".join([LISTINGS_CLEAN_VIEW, SUMMARY_CLEAN_VIEW])
    + """
SELECT 'listings_detailed_clean' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE price_clean IS NULL) AS null_price_count FROM listings_clean
UNION ALL SELECT 'listings_summary_clean', count(*), count(*) FILTER (WHERE price_clean IS NULL) FROM summary_clean
UNION ALL SELECT 'calendar_clean', count(*), NULL FROM calendar_days
UNION ALL SELECT 'reviews_detailed_clean', count(*), NULL FROM reviews
UNION ALL SELECT 'neighbourhoods_clean', count(*), NULL FROM neighbourhoods
UNION ALL SELECT 'neighbourhoods_geo_clean', count(*), NULL FROM neighbourhood_geojson
"""
)

REVIEW_STATS_SQL = MASTER_VIEWS + "\nSELECT * FROM review_stats"
CALENDAR_STATS_SQL = MASTER_VIEWS + "\nSELECT * FROM calendar_stats"
NEIGHBOURHOOD_CONTEXT_SQL = MASTER_VIEWS + "\nSELECT * FROM neighbourhood_context"
MASTER_COVERAGE_SQL = (
    MASTER_VIEWS
    + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE occupancy_rate_calc IS NULL) AS missing_occupancy,
       count(*) FILTER (WHERE review_count_scraped IS NULL) AS missing_reviews
FROM master
"""
)
# Every column of the master except the build time.
LISTINGS_MASTER_SQL = MASTER_VIEWS + "\nSELECT * FROM master"

DIM_DATE_SQL = STAR_VIEWS + "\nSELECT * FROM dim_date"
DIM_NEIGHBOURHOOD_SQL = STAR_VIEWS + "\nSELECT * FROM dim_neighbourhood"
DIM_LISTING_SQL = STAR_VIEWS + "\nSELECT * FROM dim_listing"
FACT_CALENDAR_SQL = (
    STAR_VIEWS
    + """
SELECT row_number() OVER (ORDER BY listing_key NULLS FIRST, date_id NULLS FIRST, is_available NULLS FIRST,
                                   minimum_nights NULLS FIRST, maximum_nights NULLS FIRST) AS calendar_key, *
FROM fact_calendar_rows
"""
)
FACT_REVIEWS_SQL = STAR_VIEWS + "\nSELECT * FROM fact_reviews"
REVIEWS_TEXT_SQL = STAR_VIEWS + "\nSELECT * FROM reviews_text"
FK_INTEGRITY_SQL = (
    STAR_VIEWS
    + """
SELECT 'fact_calendar' AS fact_table, 'listing_key' AS key_column,
       count(*) FILTER (WHERE listing_key IS NULL OR listing_key NOT IN (SELECT listing_key FROM dim_listing)) AS orphan_rows
FROM fact_calendar_rows
UNION ALL SELECT 'fact_calendar', 'date_id',
       count(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)) FROM fact_calendar_rows
UNION ALL SELECT 'fact_reviews', 'listing_key',
       count(*) FILTER (WHERE listing_key IS NULL OR listing_key NOT IN (SELECT listing_key FROM dim_listing)) FROM fact_reviews
UNION ALL SELECT 'fact_reviews', 'date_id',
       count(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)) FROM fact_reviews
"""
)
UNMATCHED_DIMENSIONS_SQL = (
    STAR_VIEWS
    + """
SELECT 'listing_without_neighbourhood' AS "check", count(*) FILTER (WHERE neighbourhood_id IS NULL) AS row_count
FROM dim_listing
UNION ALL SELECT 'neighbourhood_without_group', count(*) FILTER (WHERE neighbourhood_group IS NULL) FROM dim_neighbourhood
UNION ALL SELECT 'name_in_several_groups', count(*) FROM (
  SELECT neighbourhood FROM neighbourhoods_clean GROUP BY neighbourhood
  HAVING count(DISTINCT neighbourhood_group) >= 2)
"""
)
