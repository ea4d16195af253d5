"""Listing enrichment: per-listing review and calendar statistics,
neighbourhood context and the derived measures of the listings master.

Every statistic is aggregated per listing before it is joined, so the large
calendar and review tables are reduced map-side (partial aggregation) and a
listing that owns a large share of the rows does not create a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import round_even, rounded_mean, rounded_median, safe_divide

# Average days per month used to turn a review span into months.
DAYS_PER_MONTH = 30.44


def review_stats(reviews_clean: DataFrame) -> DataFrame:
    """Per listing: dated review rows and the first and last review date."""
    return reviews_clean.groupBy("listing_id").agg(
        F.count("date").alias("review_count_scraped"),
        F.min("date").alias("first_review_scraped"),
        F.max("date").alias("last_review_scraped"),
    )


def calendar_stats(calendar_clean: DataFrame) -> DataFrame:
    """Per listing: tracked days (known availability), booked days (any
    unavailable day) and the occupancy rate at 4 decimals."""
    tracked = F.count("available")
    booked = F.count_if(F.col("available") == F.lit(False))
    return (
        calendar_clean.groupBy("listing_id")
        .agg(tracked.alias("days_tracked"), booked.alias("days_booked"))
        .withColumn(
            "occupancy_rate_calc",
            round_even(safe_divide("days_booked", "days_tracked"), 4),
        )
    )


def neighbourhood_context(listings_clean: DataFrame) -> DataFrame:
    """Per neighbourhood name (null names excluded, invalid rows included):
    exact median price, listing count and mean rating, 2 decimals."""
    return (
        listings_clean.where(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(
            rounded_median("price_clean", 2).alias("neighbourhood_median_price"),
            F.count(F.lit(1)).alias("neighbourhood_listing_count"),
            rounded_mean("review_scores_rating", 2).alias("neighbourhood_avg_rating"),
        )
    )


def host_tenure(years: Column, months: Column) -> Column:
    """Years plus months / 12 with missing parts as 0, 2 decimals."""
    y = F.coalesce(years.try_cast("double"), F.lit(0.0))
    m = F.coalesce(months.try_cast("double"), F.lit(0.0))
    return round_even(y + m / 12.0, 2)


def review_frequency(n_reviews: Column, first: Column, last: Column) -> Column:
    """Reviews per month between the first and last review, 3 decimals;
    null for a zero or unknown span."""
    months = F.datediff(last, first).cast("double") / DAYS_PER_MONTH
    return round_even(F.try_divide(n_reviews.cast("double"), months), 3)


def add_derived_measures(df: DataFrame) -> DataFrame:
    def col(name):
        return F.col(name) if name in df.columns else F.lit(None)

    return df.withColumns(
        {
            "revenue_estimate_calc": round_even(col("days_booked") * col("price_clean"), 2),
            "host_tenure_years": host_tenure(
                col("hosts_time_as_host_years"), col("hosts_time_as_host_months")
            ),
            "review_frequency": review_frequency(
                col("number_of_reviews"), col("first_review"), col("last_review")
            ),
            "price_per_bedroom": round_even(safe_divide(col("price_clean"), col("bedrooms")), 2),
        }
    )


def listings_master(
    listings_clean: DataFrame,
    reviews_clean: DataFrame,
    calendar_clean: DataFrame,
    built_at: Column | None = None,
) -> DataFrame:
    """One row per cleaned listing row with its statistics and measures.

    Missing statistics stay null. The neighbourhood context is keyed by name
    (bounded by the number of neighbourhoods), so adaptive execution turns
    that join into a broadcast once its size is known.
    """
    rs = review_stats(reviews_clean).withColumnRenamed("listing_id", "_rid")
    cs = calendar_stats(calendar_clean).withColumnRenamed("listing_id", "_cid")
    ctx = neighbourhood_context(listings_clean).withColumnRenamed("neighbourhood_cleansed", "_nb")
    m = (
        listings_clean.join(rs, F.col("id") == F.col("_rid"), "left")
        .join(cs, F.col("id") == F.col("_cid"), "left")
        .join(ctx, F.col("neighbourhood_cleansed") == F.col("_nb"), "left")
        .drop("_rid", "_cid", "_nb")
    )
    m = add_derived_measures(m)
    stats = [
        "review_count_scraped",
        "first_review_scraped",
        "last_review_scraped",
        "days_tracked",
        "days_booked",
        "occupancy_rate_calc",
        "revenue_estimate_calc",
        "neighbourhood_median_price",
        "neighbourhood_listing_count",
        "neighbourhood_avg_rating",
        "host_tenure_years",
        "review_frequency",
        "price_per_bedroom",
    ]
    base = [c for c in listings_clean.columns if c not in stats]
    stamp = built_at if built_at is not None else F.current_timestamp()
    return m.select(*base, *stats, stamp.cast("timestamp").alias("built_at"))


def master_coverage(master: DataFrame) -> DataFrame:
    """Rows of the master that lack calendar or review statistics."""
    return master.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("occupancy_rate_calc").isNull()).alias("missing_occupancy"),
        F.count_if(F.col("review_count_scraped").isNull()).alias("missing_reviews"),
    )
