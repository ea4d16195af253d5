"""Star schema: date, neighbourhood and listing dimensions, the daily
availability and review facts, and their integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import code_point_length, date_key
from staylens.operators.keys import dense_keys

def date_range(calendar_clean: DataFrame, reviews_clean: DataFrame) -> DataFrame:
    """One row: least and greatest non-null date over calendar and reviews."""
    both = calendar_clean.select("date").unionByName(reviews_clean.select("date"))
    return both.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` (both included)."""
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def add_date_attributes(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return days.select(
        d,
        date_key(d).alias("date_id"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_date(calendar_clean: DataFrame, reviews_clean: DataFrame) -> DataFrame:
    """Every day between the earliest and latest calendar or review date."""
    return add_date_attributes(date_spine(date_range(calendar_clean, reviews_clean)))


def neighbourhood_aggregates(listings_clean: DataFrame) -> DataFrame:
    """Per neighbourhood name (null kept as a group): listing rows, exact
    interpolated median price and mean rating, unrounded."""
    return listings_clean.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood_name")).agg(
        F.count(F.lit(1)).alias("listing_density"),
        F.median("price_clean").alias("median_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
    )


def neighbourhood_hierarchy(neighbourhoods_clean: DataFrame) -> DataFrame:
    """Distinct (name, district) pairs of the neighbourhood list."""
    return neighbourhoods_clean.select(
        F.col("neighbourhood").alias("_name"), "neighbourhood_group"
    ).distinct()


def dim_neighbourhood(listings_clean: DataFrame, neighbourhoods_clean: DataFrame) -> DataFrame:
    """Neighbourhood aggregates with their district and dense ids.

    The district lookup matches null to null; a name listed under two
    districts yields two rows. Ids follow name, then district, nulls last.
    """
    agg = neighbourhood_aggregates(listings_clean)
    hier = neighbourhood_hierarchy(neighbourhoods_clean)
    joined = agg.join(
        hier, agg["neighbourhood_name"].eqNullSafe(hier["_name"]), "left"
    ).drop("_name")
    # One row per neighbourhood name and district: a bounded table, so a
    # single ordered window numbers it.
    order = Window.orderBy(
        F.col("neighbourhood_name").asc_nulls_last(), F.col("neighbourhood_group").asc_nulls_last()
    )
    keyed = joined.withColumn("neighbourhood_id", F.row_number().over(order).cast("bigint"))
    return keyed.select(
        "neighbourhood_id",
        "neighbourhood_name",
        "neighbourhood_group",
        "median_price",
        "listing_density",
        "avg_rating",
    )


def dim_listing(listings_clean: DataFrame, dim_nb: DataFrame) -> DataFrame:
    """Listing attributes renamed for the star schema, the neighbourhood id
    by name (null never matches) and a has-price flag. Attributes that cleaning
    dropped because no listing has them are null."""
    kinds = {
        **dict.fromkeys(("host_id", "accommodates"), "bigint"),
        **dict.fromkeys(("host_name", "host_is_superhost", "property_type", "room_type", "neighbourhood_cleansed"), "string"),
        **dict.fromkeys(("hosts_time_as_host_years", "bedrooms", "beds", "price_clean", "review_scores_rating"), "double"),
    }
    absent = {c: F.lit(None).cast(t) for c, t in kinds.items() if c not in listings_clean.columns}
    base = listings_clean.withColumns(absent).select(
        F.col("id").alias("listing_key"),
        "host_id",
        "host_name",
        "host_is_superhost",
        F.col("hosts_time_as_host_years").alias("host_tenure_years"),
        "property_type",
        "room_type",
        "accommodates",
        "bedrooms",
        "beds",
        F.col("price_clean").alias("price_base"),
        F.col("review_scores_rating").alias("rating_overall"),
        F.col("neighbourhood_cleansed").alias("_nb"),
    )
    lookup = dim_nb.select(F.col("neighbourhood_name").alias("_name"), "neighbourhood_id")
    # Adaptive execution broadcasts the lookup once its size is known.
    out = base.join(lookup, F.col("_nb") == F.col("_name"), "left")
    return out.drop("_nb", "_name").withColumn("has_price", F.col("price_base").isNotNull())


def fact_calendar_rows(calendar_clean: DataFrame) -> DataFrame:
    """Calendar fact columns, one row per clean calendar row."""
    return calendar_clean.select(
        F.col("listing_id").alias("listing_key"),
        date_key("date").alias("date_id"),
        F.col("available").alias("is_available"),
        "minimum_nights",
        "maximum_nights",
    )


def fact_calendar(calendar_clean: DataFrame) -> DataFrame:
    """Daily availability fact with a dense ``calendar_key`` in key order."""
    facts = fact_calendar_rows(calendar_clean)
    order = [
        F.col(c).asc_nulls_first()
        for c in ["listing_key", "date_id", "is_available", "minimum_nights", "maximum_nights"]
    ]
    return dense_keys(facts, order, "calendar_key")


def fact_reviews(reviews_clean: DataFrame) -> DataFrame:
    """Review fact: review, listing, date and reviewer keys and the comment
    length in code points."""
    return reviews_clean.select(
        F.col("id").alias("review_key"),
        F.col("listing_id").alias("listing_key"),
        date_key("date").alias("date_id"),
        "reviewer_id",
        code_point_length("comments").alias("comment_length"),
    )


def reviews_text(reviews_clean: DataFrame) -> DataFrame:
    """Review texts with their keys; rows without a comment are left out."""
    return reviews_clean.where(F.col("comments").isNotNull()).select(
        F.col("id").alias("review_key"),
        F.col("listing_id").alias("listing_key"),
        date_key("date").alias("date_id"),
        "comments",
    )


def orphan_count(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose key is null or has no dimension row (one count row).
    Facts are first counted per key (partial aggregation), so only distinct
    keys take part in the anti join."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_key).alias("_k")).distinct()
    orphans = per_key.join(keys, F.col(key) == F.col("_k"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def fk_integrity(
    fact_cal: DataFrame, fact_rev: DataFrame, dim_lst: DataFrame, dim_dt: DataFrame
) -> DataFrame:
    """Orphan counts of both facts against the listing and date dimensions."""
    checks = [
        ("fact_calendar", "listing_key", fact_cal, dim_lst, "listing_key"),
        ("fact_calendar", "date_id", fact_cal, dim_dt, "date_id"),
        ("fact_reviews", "listing_key", fact_rev, dim_lst, "listing_key"),
        ("fact_reviews", "date_id", fact_rev, dim_dt, "date_id"),
    ]
    parts = [
        orphan_count(f, k, d, dk).select(
            F.lit(t).alias("fact_table"), F.lit(k).alias("key_column"), "orphan_rows"
        )
        for t, k, f, d, dk in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_dimensions(
    dim_lst: DataFrame, dim_nb: DataFrame, neighbourhoods_clean: DataFrame
) -> DataFrame:
    """Listings without a neighbourhood, neighbourhoods without a district,
    and names listed under two or more districts."""
    a = dim_lst.agg(F.count_if(F.col("neighbourhood_id").isNull()).alias("row_count")).select(
        F.lit("listing_without_neighbourhood").alias("check"), "row_count"
    )
    b = dim_nb.agg(F.count_if(F.col("neighbourhood_group").isNull()).alias("row_count")).select(
        F.lit("neighbourhood_without_group").alias("check"), "row_count"
    )
    multi = (
        neighbourhoods_clean.groupBy("neighbourhood")
        .agg(F.count_distinct("neighbourhood_group").alias("_g"))
        .where(F.col("_g") >= 2)
    )
    c = multi.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("name_in_several_groups").alias("check"), "row_count"
    )
    return a.unionByName(b).unionByName(c)
