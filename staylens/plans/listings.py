"""Jobs about single listings: where they lie and what a night there may cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import boundaries, cleaning, prices
from staylens.operators.history import latest_rows
from staylens.sources.tables import RawTables


def neighbourhood_boundary_check(spark: SparkSession, raw_root: str) -> DataFrame:
    """Whether each listing lies in the neighbourhood that it states."""
    raw = RawTables(spark, raw_root)
    return boundaries.locate_listings(raw.listings, raw.neighbourhood_geojson)


def listing_price_estimates(spark: SparkSession, raw_root: str) -> DataFrame:
    """An estimated nightly price for every current listing."""
    current = latest_rows(RawTables(spark, raw_root).listings)
    return prices.price_estimates(cleaning.clean_listings_detailed(current, drop_empty_columns=False))
