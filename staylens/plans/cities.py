"""Rebuild the raw data of all cities from their landed files and compare their markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.operators.cities import city_markets
from staylens.plans import ingest
from staylens.plans.context import RentalJobs
from staylens.sources.tables import RawTables, TableStore


def rebuild_city_markets(spark: SparkSession, raw_root: str, store: TableStore) -> DataFrame:
    """Load what is not loaded yet, write the clean tables, the enriched listings and
    the facts with the loaded rows included, and compare the cities.

    It can be stopped anywhere and started again with the same store: files in the
    ledger are not loaded again, rows of a file whose load was cut short are
    replaced, and every table is written as a new version from the files that the
    ledger counts as loaded.
    """
    ingest.load_landed_files(RawTables(spark, raw_root).landed_files, store)
    jobs = RentalJobs(spark, raw_root, store, raw=ingest.LoadedTables(spark, raw_root, store))
    columns = jobs.listings_clean.dtypes
    listings = store.write(cleaning.clean_listings_detailed(jobs.raw.listings), "listings_detailed_clean")
    # The clean table has no columns without any value; the steps that follow expect them.
    jobs.listings_clean = listings.select(*(F.col(c) if c in listings.columns else F.lit(None).cast(t).alias(c) for c, t in columns))
    jobs.reviews_clean = store.write(jobs.reviews_clean, "reviews_detailed_clean")
    jobs.calendar_clean = store.write(jobs.calendar_clean, "calendar_clean")
    for name, df in (("listings_master", jobs.master), ("fact_calendar", jobs.fact_calendar), ("fact_reviews", jobs.fact_reviews)):
        store.write(df, name)
    return city_markets(jobs.listings_clean, jobs.reviews_clean, jobs.calendar_clean)


def city_market_rebuild(spark: SparkSession, raw_root: str) -> DataFrame:
    """The market of every city, after a rebuild that goes on where it was stopped."""
    return rebuild_city_markets(spark, raw_root, ingest.store_of(RawTables(spark, raw_root).landed_files, "city-markets"))
