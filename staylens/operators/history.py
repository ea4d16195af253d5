"""What changes over time: stays in the calendars and versions of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A listing row starts a new version when one of these differs from the row before.
VERSIONED = [
    "name",
    "host_id",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "accommodates",
    "price_clean",
    "review_scores_rating",
]


def booked_stays(calendar: DataFrame) -> DataFrame:
    """Unbroken runs of booked days per listing, from the cleaned calendar.

    A day is booked when some row says so and none says it is free; a listing
    with several units is therefore booked only when no unit is free. Days are
    reduced to one row each before the window, so a listing with very many
    calendar rows brings no more rows there than any other.
    """
    days = (
        calendar.where(F.col("date").isNotNull())
        .groupBy("listing_id", "date")
        .agg(F.max("available").alias("free"))  # false only if no row is true
        .where(~F.col("free"))
    )
    nth = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    return (
        days.withColumn("run", F.date_sub("date", nth))
        .groupBy("listing_id", "run")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            F.count(F.lit(1)).cast("int").alias("nights"),
        )
        .drop("run")
    )


def listing_history(listings: DataFrame) -> DataFrame:
    """Versions of each listing with their validity, from the cleaned listings.

    Rows equal in ``id`` and ``ingested_at`` are copies. A row that repeats the
    attributes of the row before it changes nothing; a value that returns later
    starts a version of its own.
    """
    rows = listings.select("id", "ingested_at", *VERSIONED).dropDuplicates(["id", "ingested_at"])
    by_time = Window.partitionBy("id").orderBy("ingested_at")
    now = F.struct(*VERSIONED)
    starts = (
        rows.withColumn("same", now.eqNullSafe(F.lag(now).over(by_time)))
        .where(~F.col("same"))
        .withColumn("version", F.row_number().over(by_time))
        .withColumn("valid_to", F.lead("ingested_at").over(by_time))
    )
    return starts.select(
        "id",
        "version",
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *VERSIONED,
    )


def latest_rows(df: DataFrame, key: str = "id", stamp: str = "ingested_at") -> DataFrame:
    """The newest row of each key; rows that tie are copies of one another."""
    newest = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(stamp)))
    return df.withColumn("_nth", newest).where("_nth = 1").drop("_nth")
