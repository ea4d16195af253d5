"""The markets of several cities side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import safe_divide


def city_markets(listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row for each city with rows in any of the three cleaned tables, null being
    a city too. Rows are counted as they are, repeated ones included."""
    sums = {
        "listings": (listings, {"listings": F.count("*"), "price": F.sum("price_clean"), "priced": F.count("price_clean")}),
        "reviews": (reviews, {"reviews": F.count("*"), "last_review_date": F.max("date")}),
        "calendar": (calendar, {"days_tracked": F.count("available"), "days_booked": F.count_if(~F.col("available"))}),
    }
    parts = [df.groupBy("city").agg(*(c.alias(n) for n, c in named.items())) for df, named in sums.values()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    cities = together.groupBy("city").agg(
        total("listings"), total("reviews"), (F.sum("price") / F.nullif(F.sum("priced"), F.lit(0))).alias("mean_price"), F.max("last_review_date").alias("last_review_date"), total("days_tracked"), total("days_booked")
    )
    return cities.withColumn("occupancy_rate", safe_divide("days_booked", "days_tracked"))
