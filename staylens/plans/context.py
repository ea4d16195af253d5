"""Lazily composed tables of one run over a raw-data folder.

``RentalJobs`` builds each layer from the raw tables on first use: the clean
tables, the listings master, the star schema and the text tables. Nothing is
computed until a job asks for a result, and Catalyst prunes every scan to the
columns that job needs.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, enrich, market, star
from staylens.sources.tables import RawTables, TableStore

log = logging.getLogger("staylens")


class RentalJobs:
    def __init__(
        self,
        spark: SparkSession,
        raw_root: str,
        store: TableStore | None = None,
        drop_empty_columns: bool = False,
        raw: RawTables | None = None,
    ):
        """``raw`` replaces the tables of the raw folder, for example by those of
        ``ingest.LoadedTables``. ``drop_empty_columns`` applies the clean tables' rule of dropping
        listing columns without any value; it costs one scan and only
        matters for jobs that keep every column (the written tables)."""
        self.spark = spark
        self.raw = raw or RawTables(spark, raw_root)
        self.store = store or TableStore(spark)
        self.drop_empty_columns = drop_empty_columns

    # --- clean layer ---
    @cached_property
    def listings_clean(self) -> DataFrame:
        return cleaning.clean_listings_detailed(self.raw.listings, self.drop_empty_columns)

    @cached_property
    def listings_summary_clean(self) -> DataFrame:
        return cleaning.clean_listings_summary(self.raw.listings_summary, self.drop_empty_columns)

    @cached_property
    def calendar_clean(self) -> DataFrame:
        return cleaning.clean_calendar(self.raw.calendar_days)

    @cached_property
    def reviews_clean(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw.reviews)

    @cached_property
    def neighbourhoods_clean(self) -> DataFrame:
        return cleaning.clean_neighbourhoods(self.raw.neighbourhoods)

    # --- enriched layer ---
    @cached_property
    def master(self) -> DataFrame:
        return enrich.listings_master(self.listings_clean, self.reviews_clean, self.calendar_clean)

    @cached_property
    def valid(self) -> DataFrame:
        return market.valid_listings(self.master)

    # --- star schema ---
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.calendar_clean, self.reviews_clean)

    @cached_property
    def dim_neighbourhood(self) -> DataFrame:
        return star.dim_neighbourhood(self.listings_clean, self.neighbourhoods_clean)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return star.dim_listing(self.listings_clean, self.dim_neighbourhood)

    @cached_property
    def fact_calendar(self) -> DataFrame:
        return star.fact_calendar(self.calendar_clean)

    @cached_property
    def calendar_facts_unkeyed(self) -> DataFrame:
        """Calendar fact columns without the surrogate key, for analytics
        that only aggregate them."""
        return star.fact_calendar_rows(self.calendar_clean)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return star.fact_reviews(self.reviews_clean)

    @cached_property
    def reviews_text(self) -> DataFrame:
        return star.reviews_text(self.reviews_clean)
