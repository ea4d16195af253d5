"""Hypothesis tests and bootstrap intervals over the listing dimension.

Each job takes ``(spark, raw_root)`` and returns a small result table; the
inputs are long-form (group, value) DataFrames built from the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators import stats
from staylens.operators.bootstrap import bootstrap_mean_ci
from staylens.plans.context import RentalJobs
from staylens.plans.sql_views import STAR_VIEWS

# Resamples of the two bootstrap reports.
ROOM_TYPE_REPLICATES = 10_000
NEIGHBOURHOOD_REPLICATES = 2_000
MIN_GROUP_ROWS = 5


def _jobs(spark, raw_root) -> RentalJobs:
    return RentalJobs(spark, raw_root)


def room_type_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    return stats.category_counts(_jobs(spark, raw_root).dim_listing)


def h1_room_type_price(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return stats.two_group_test(stats.room_type_price_groups(j.dim_listing), "greater")


def h2_superhost_rating(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    return stats.two_group_test(stats.superhost_rating_groups(j.dim_listing), "greater")


def h3_review_count_price(spark: SparkSession, raw_root: str) -> DataFrame:
    j = _jobs(spark, raw_root)
    groups = stats.review_count_price_groups(j.dim_listing, j.fact_reviews)
    return stats.two_group_test(groups, "two-sided")


def _neighbourhood_values(j: RentalJobs) -> DataFrame:
    return stats.neighbourhood_prices(j.dim_listing, j.dim_neighbourhood)


def group_size_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return stats.group_size_summary(_neighbourhood_values(_jobs(spark, raw_root)))


def min_group_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    return stats.min_group_report(_neighbourhood_values(_jobs(spark, raw_root)), MIN_GROUP_ROWS)


def h4_neighbourhood_price(spark: SparkSession, raw_root: str) -> DataFrame:
    values = stats.min_group_filter(_neighbourhood_values(_jobs(spark, raw_root)), MIN_GROUP_ROWS)
    return stats.k_group_test(values)


def h5_weekend_price(spark: SparkSession, raw_root: str) -> DataFrame:
    """Do nightly prices differ between weekends and other days?"""
    values = stats.weekend_price_groups(_jobs(spark, raw_root).calendar_clean)
    return stats.two_group_test(values, "two-sided")


def effect_sizes(h1: DataFrame, h2: DataFrame, h3: DataFrame, h4: DataFrame) -> DataFrame:
    rows = []
    for name, df in (("H1", h1), ("H2", h2), ("H3", h3)):
        rows.append(
            df.select(
                F.lit(name).alias("hypothesis"),
                F.lit("Mann-Whitney U").alias("test"),
                "p_value",
                F.abs("rank_biserial").alias("effect_size"),
            )
        )
    rows.append(
        h4.select(
            F.lit("H4").alias("hypothesis"),
            F.lit("Kruskal-Wallis").alias("test"),
            "p_value",
            F.col("epsilon_squared").alias("effect_size"),
        )
    )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def effect_size_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return effect_sizes(
        h1_room_type_price(spark, raw_root),
        h2_superhost_rating(spark, raw_root),
        h3_review_count_price(spark, raw_root),
        h4_neighbourhood_price(spark, raw_root),
    )


def bootstrap_by_room_type(
    spark: SparkSession, raw_root: str, replicates: int = ROOM_TYPE_REPLICATES
) -> DataFrame:
    dl = stats.priced(_jobs(spark, raw_root).dim_listing)
    values = dl.select(F.col("room_type").alias("g"), F.col("price_base").alias("x"))
    ci = bootstrap_mean_ci(values, replicates)
    return ci.select(F.col("g").alias("room_type"), "n", "mean_price", "ci_lower", "ci_upper", "ci_width").orderBy(
        F.desc("mean_price")
    )


def bootstrap_by_neighbourhood(
    spark: SparkSession, raw_root: str, replicates: int = NEIGHBOURHOOD_REPLICATES, top: int = 10
) -> DataFrame:
    values = stats.min_group_filter(_neighbourhood_values(_jobs(spark, raw_root)), MIN_GROUP_ROWS)
    ci = bootstrap_mean_ci(values, replicates).withColumnRenamed("g", "neighbourhood")
    # One row per neighbourhood: the ranking windows run over that small table.
    hi = Window.orderBy(F.desc("mean_price"), F.asc("neighbourhood"))
    lo = Window.orderBy(F.asc("mean_price"), F.asc("neighbourhood"))
    ranked = ci.withColumn("_hi", F.row_number().over(hi)).withColumn("_lo", F.row_number().over(lo))
    cols = ["neighbourhood", "n", "mean_price", "ci_lower", "ci_upper", "ci_width"]
    top_rows = ranked.where(F.col("_hi") <= top).select(
        F.lit("top").alias("side"), F.col("_hi").cast("int").alias("rank"), *cols
    )
    bottom_rows = ranked.where(F.col("_lo") <= top).select(
        F.lit("bottom").alias("side"), F.col("_lo").cast("int").alias("rank"), *cols
    )
    return top_rows.unionByName(bottom_rows).orderBy("side", "rank")


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

ROOM_TYPE_COUNTS_SQL = STAR_VIEWS + "\nSELECT room_type, count(*) AS n FROM dim_listing GROUP BY room_type"

_SIZES = (
    STAR_VIEWS
    + """,
sizes AS (
  SELECT d.neighbourhood_name AS g, count(*) AS n
  FROM dim_listing l JOIN dim_neighbourhood d ON l.neighbourhood_id = d.neighbourhood_id
  WHERE l.has_price GROUP BY d.neighbourhood_name
)"""
)

GROUP_SIZE_SUMMARY_SQL = (
    _SIZES
    + """
SELECT count(*) AS groups, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q75,
       max(n) AS max, count(*) FILTER (WHERE n < 5) AS groups_under_5
FROM sizes
"""
)

MIN_GROUP_FILTER_SQL = (
    _SIZES
    + """
SELECT sum(n) AS rows_before, count(*) AS groups_before,
       coalesce(sum(n) FILTER (WHERE n >= 5), 0) AS rows_after, count(*) FILTER (WHERE n >= 5) AS groups_after
FROM sizes
"""
)
