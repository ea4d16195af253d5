"""Price estimates: better than the median of the room type, and blind to a
listing's own price."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.operators.history import latest_rows
from staylens.operators.prices import price_estimates
from staylens.sources.tables import RawTables
from tests.conftest import data_root


def current(spark, root):
    return cleaning.clean_listings_detailed(latest_rows(RawTables(spark, root).listings), drop_empty_columns=False)


def errors(listings):
    """Mean error of the estimates and of the room type's median, as logarithms."""
    rows = price_estimates(listings).join(listings.select("id", "room_type"), "id").toPandas()
    assert len(rows) == listings.count() and (rows["estimated_price"] > 0).all()
    priced = rows[rows["price_clean"] > 0]
    middle = priced.groupby("room_type", dropna=False)["price_clean"].transform("median")
    assert len(priced) >= 200
    return tuple(np.abs(np.log(guess / priced["price_clean"])).mean() for guess in (priced["estimated_price"], middle))


def test_estimates_are_as_good_as_the_median_of_the_room_type(spark, sample_root):
    estimate, median = errors(current(spark, sample_root))
    assert estimate <= 1.1 * median


def test_estimates_use_the_other_attributes(spark):
    """Made-up prices that follow capacity, host and neighbourhood."""
    listings = current(spark, os.path.join(data_root(), "sf0.1"))
    area = F.pmod(F.xxhash64("neighbourhood_cleansed"), F.lit(5)) / 5
    price = 40 * F.sqrt(F.greatest(F.col("accommodates"), F.lit(1))) * F.exp(area + F.when(F.col("host_is_superhost") == "t", 0.3).otherwise(0.0))
    estimate, median = errors(listings.withColumn("price_clean", F.when(F.col("id") % 3 > 0, price)))
    assert estimate < 0.8 * median


@pytest.mark.parametrize("price", [None, 1.0, 1e9])
def test_own_price_has_no_say(spark, sf001, price):
    listings = current(spark, sf001).cache()
    chosen = listings.where("price_clean > 0").agg(F.min("id")).first()[0]
    changed = listings.withColumn("price_clean", F.when(F.col("id") == chosen, F.lit(price).cast("double")).otherwise(F.col("price_clean")))
    before, after = (price_estimates(x).where(F.col("id") == chosen).first()["estimated_price"] for x in (listings, changed))
    assert after == pytest.approx(before, rel=1e-12)


def test_few_prices(spark, sf001):
    """With one price, every listing but that one has it as its estimate; with
    two, each of them has the other's."""
    listings = current(spark, sf001).limit(40).cache()
    ids = [r["id"] for r in listings.select("id").collect()]
    for known in ({ids[0]: 80.0}, {ids[0]: 80.0, ids[1]: 120.0}, {ids[0]: -5.0, ids[1]: 0.0}):
        price = F.coalesce(*(F.when(F.col("id") == i, F.lit(p)) for i, p in known.items()))
        found = {r["id"]: r["estimated_price"] for r in price_estimates(listings.withColumn("price_clean", price)).collect()}
        assert len(found) == len(ids)
        for i, estimate in found.items():
            others = [p for j, p in known.items() if j != i and p > 0]
            assert (estimate is None) == (not others)
            if len(others) == 1:
                assert estimate == pytest.approx(others[0])
