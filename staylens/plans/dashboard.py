"""Dashboard jobs: each takes ``(spark, raw_root)`` and answers one market
question over the valid enriched listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import market
from staylens.plans.context import RentalJobs
from staylens.plans.sql_views import MASTER_VIEWS, STAR_VIEWS, round_sql, rounded_mean_sql

log = logging.getLogger("staylens")


def _valid(spark: SparkSession, raw_root: str) -> DataFrame:
    return RentalJobs(spark, raw_root).valid


def filter_options(spark, raw_root):
    return market.filter_options(_valid(spark, raw_root))


def filter_bounds(spark, raw_root):
    return market.filter_bounds(_valid(spark, raw_root))


def cascading_options(spark, raw_root):
    return market.cascading_options(_valid(spark, raw_root))


def listing_filter(spark, raw_root):
    sel = market.listing_filter(_valid(spark, raw_root), market.ListingSelection())
    return sel.select(
        "id",
        "room_type",
        "host_is_superhost",
        "price_clean",
        "review_scores_rating",
        "accommodates",
    )


def market_kpis(spark, raw_root):
    return market.market_kpis(_valid(spark, raw_root))


def room_type_mix(spark, raw_root):
    return market.room_type_mix(_valid(spark, raw_root))


def map_points(spark, raw_root):
    return market.map_points(_valid(spark, raw_root))


def top_neighbourhoods(spark, raw_root):
    return market.top_neighbourhoods(_valid(spark, raw_root))


def price_histogram(spark, raw_root):
    return market.price_histogram(_valid(spark, raw_root))


def region_summary(spark, raw_root):
    return market.region_summary(_valid(spark, raw_root))


def neighbourhood_detail(spark, raw_root):
    return market.neighbourhood_detail(_valid(spark, raw_root))


def price_box_by_room_type(spark, raw_root):
    return market.price_box_by_room_type(_valid(spark, raw_root))


def price_by_capacity(spark, raw_root):
    return market.price_by_capacity(_valid(spark, raw_root))


def price_rating_points(spark, raw_root):
    return market.price_rating_points(_valid(spark, raw_root))


def availability_trend(spark, raw_root):
    j = RentalJobs(spark, raw_root)
    return market.availability_trend(j.calendar_facts_unkeyed, j.valid)


def calendar_price_trend(spark, raw_root):
    j = RentalJobs(spark, raw_root)
    return market.calendar_price_trend(j.calendar_clean, j.valid)


def availability_histogram(spark, raw_root):
    return market.availability_histogram(_valid(spark, raw_root))


def occupancy_histogram(spark, raw_root):
    return market.occupancy_histogram(_valid(spark, raw_root))


def review_trend(spark, raw_root):
    j = RentalJobs(spark, raw_root)
    return market.review_trend(j.fact_reviews, j.valid)


def review_subscores(spark, raw_root):
    return market.review_subscores(_valid(spark, raw_root))


def recent_reviews(spark, raw_root):
    j = RentalJobs(spark, raw_root)
    return market.recent_reviews(j.reviews_text, j.valid)


def host_type_comparison(spark, raw_root):
    return market.host_type_comparison(_valid(spark, raw_root))


def top_hosts(spark, raw_root):
    return market.top_hosts(_valid(spark, raw_root))


def host_concentration(spark, raw_root):
    return market.host_concentration(_valid(spark, raw_root))


def dashboard_tables(
    jobs: RentalJobs, sel: market.ListingSelection | None = None
) -> dict[str, DataFrame]:
    """Every dashboard table for one selection, all computed from one
    persisted pass of the filtered listings."""
    valid = jobs.valid
    m = market.listing_filter(valid, sel or market.ListingSelection()).persist()
    return {
        "market_kpis": market.market_kpis(m),
        "room_type_mix": market.room_type_mix(m),
        "map_points": market.map_points(m),
        "top_neighbourhoods": market.top_neighbourhoods(m),
        "price_histogram": market.price_histogram(m),
        "region_summary": market.region_summary(m),
        "neighbourhood_detail": market.neighbourhood_detail(m),
        "price_box_by_room_type": market.price_box_by_room_type(m),
        "price_by_capacity": market.price_by_capacity(m),
        "price_rating_points": market.price_rating_points(m),
        "availability_trend": market.availability_trend(jobs.calendar_facts_unkeyed, m),
        "availability_histogram": market.availability_histogram(m),
        "occupancy_histogram": market.occupancy_histogram(m),
        "review_trend": market.review_trend(jobs.fact_reviews, m),
        "review_subscores": market.review_subscores(m),
        "recent_reviews": market.recent_reviews(jobs.reviews_text, m),
        "host_type_comparison": market.host_type_comparison(m),
        "top_hosts": market.top_hosts(m),
        "host_concentration": market.host_concentration(m),
    }


def dashboard_report_bundle(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write every dashboard table for the default selection and return one
    row per table with its row count."""
    jobs = RentalJobs(spark, raw_root)
    rows = []
    for name, df in dashboard_tables(jobs).items():
        written = jobs.store.write(df, f"dashboard/{name}")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

FILTER_OPTIONS_SQL = (
    MASTER_VIEWS
    + """
SELECT DISTINCT 'region' AS facet, neighbourhood_group_cleansed AS value FROM m WHERE neighbourhood_group_cleansed IS NOT NULL
UNION ALL SELECT DISTINCT 'neighbourhood', neighbourhood_cleansed FROM m WHERE neighbourhood_cleansed IS NOT NULL
UNION ALL SELECT DISTINCT 'room_type', room_type FROM m WHERE room_type IS NOT NULL
UNION ALL SELECT DISTINCT 'property_type', property_type FROM m WHERE property_type IS NOT NULL
"""
)

FILTER_BOUNDS_SQL = (
    MASTER_VIEWS
    + """
SELECT min(price_clean) AS price_min, max(price_clean) AS price_max,
       min(review_scores_rating) AS rating_min, max(review_scores_rating) AS rating_max,
       min(accommodates) AS accommodates_min, max(accommodates) AS accommodates_max
FROM m
"""
)

CASCADING_OPTIONS_SQL = (
    MASTER_VIEWS
    + """,
chosen AS (
  SELECT DISTINCT neighbourhood_group_cleansed AS g FROM m
  WHERE neighbourhood_group_cleansed IS NOT NULL ORDER BY g LIMIT 2
)
SELECT DISTINCT neighbourhood_cleansed AS neighbourhood FROM m
WHERE neighbourhood_cleansed IS NOT NULL AND neighbourhood_group_cleansed IN (SELECT g FROM chosen)
"""
)

MARKET_KPIS_SQL = (
    MASTER_VIEWS
    + """
SELECT count(*) AS total_listings, avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating,
       count(*) FILTER (WHERE host_is_superhost = 't') / count(*) AS superhost_share,
       sum(revenue_estimate_calc) AS total_revenue, avg(occupancy_rate_calc) AS avg_occupancy
FROM m
"""
)

ROOM_TYPE_MIX_SQL = (
    MASTER_VIEWS
    + """
SELECT room_type, count(*) AS n, count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY room_type
"""
)

MAP_POINTS_SQL = (
    MASTER_VIEWS
    + """
SELECT id, latitude, longitude, price_clean, review_scores_rating, name, room_type, neighbourhood_cleansed
FROM m WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, price_clean NULLS FIRST,
         review_scores_rating NULLS FIRST, name NULLS FIRST, room_type NULLS FIRST,
         neighbourhood_cleansed NULLS FIRST
LIMIT 5000
"""
)

TOP_NEIGHBOURHOODS_SQL = (
    MASTER_VIEWS
    + """
SELECT neighbourhood_cleansed AS neighbourhood, count(*) AS listings,
       avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating
FROM m GROUP BY neighbourhood_cleansed
ORDER BY listings DESC, neighbourhood ASC NULLS LAST LIMIT 15
"""
)


def _histogram_sql(value: str, where: str, bins: int) -> str:
    return (
        MASTER_VIEWS
        + f""",
v AS (SELECT CAST({value} AS DOUBLE) AS x FROM m WHERE {value} IS NOT NULL AND {where}),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((x - b.lo) / (b.hi - b.lo) * {bins}) AS INTEGER) + 1, {bins}) END AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT CAST(s.i AS INTEGER) AS bin, b.lo + (s.i - 1) * (b.hi - b.lo) / {bins} AS bin_start,
       b.lo + s.i * (b.hi - b.lo) / {bins} AS bin_end, coalesce(c.n, 0) AS n
FROM range(1, {bins + 1}) s(i) CROSS JOIN b LEFT JOIN c ON c.bin = s.i
"""
    )


PRICE_HISTOGRAM_SQL = _histogram_sql("price_clean", "price_clean < 2000", 50)
AVAILABILITY_HISTOGRAM_SQL = _histogram_sql("availability_365", "true", 40)
OCCUPANCY_HISTOGRAM_SQL = _histogram_sql("occupancy_rate_calc", "true", 40)

REGION_SUMMARY_SQL = (
    MASTER_VIEWS
    + """
SELECT neighbourhood_group_cleansed AS region, count(*) AS listings,
       avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating
FROM m GROUP BY neighbourhood_group_cleansed
"""
)

NEIGHBOURHOOD_DETAIL_SQL = (
    MASTER_VIEWS
    + f"""
SELECT neighbourhood_cleansed AS neighbourhood, neighbourhood_group_cleansed AS region,
       count(*) AS listings, {rounded_mean_sql('price_clean', 0)} AS avg_price,
       {rounded_mean_sql('review_scores_rating', 2)} AS avg_rating,
       {round_sql("count(*) FILTER (WHERE host_is_superhost = 't') * 100.0 / count(*)", 0)} AS superhost_pct
FROM m GROUP BY neighbourhood_cleansed, neighbourhood_group_cleansed
"""
)

PRICE_BOX_BY_ROOM_TYPE_SQL = (
    MASTER_VIEWS
    + """,
v AS (SELECT room_type, price_clean AS x FROM m WHERE price_clean IS NOT NULL AND price_clean < 2000),
q AS (
  SELECT room_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY room_type
)
SELECT q.room_type, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM v JOIN q ON v.room_type IS NOT DISTINCT FROM q.room_type
GROUP BY q.room_type, q.n, q.q1, q.median, q.q3
"""
)

PRICE_BY_CAPACITY_SQL = (
    MASTER_VIEWS
    + """
SELECT accommodates, avg(price_clean) AS avg_price, count(*) AS n
FROM m WHERE price_clean IS NOT NULL GROUP BY accommodates
"""
)

PRICE_RATING_POINTS_SQL = (
    MASTER_VIEWS
    + """
SELECT id, review_scores_rating, price_clean, room_type FROM m
WHERE review_scores_rating IS NOT NULL AND price_clean IS NOT NULL AND price_clean < 2000
ORDER BY id NULLS FIRST, price_clean NULLS FIRST, review_scores_rating NULLS FIRST, room_type NULLS FIRST
LIMIT 3000
"""
)

AVAILABILITY_TREND_SQL = (
    STAR_VIEWS
    + """
SELECT d.year, d.month, d.month_name,
       count(*) FILTER (WHERE f.is_available = true) / count(*) AS availability_rate,
       count(*) AS n, substring(d.month_name, 1, 3) || ' ' || CAST(d.year AS VARCHAR) AS period
FROM fact_calendar_rows f JOIN dim_date d ON f.date_id = d.date_id JOIN m ON f.listing_key = m.id
GROUP BY d.year, d.month, d.month_name
"""
)

REVIEW_TREND_SQL = (
    STAR_VIEWS
    + """
SELECT d.year, d.month, count(*) AS review_count, make_date(d.year, d.month, 1) AS period
FROM fact_reviews f JOIN dim_date d ON f.date_id = d.date_id JOIN m ON f.listing_key = m.id
GROUP BY d.year, d.month
"""
)

REVIEW_SUBSCORES_SQL = (
    MASTER_VIEWS
    + """
SELECT 'Accuracy' AS category, avg(review_scores_accuracy) AS score FROM m
UNION ALL SELECT 'Cleanliness', avg(review_scores_cleanliness) FROM m
UNION ALL SELECT 'Checkin', avg(review_scores_checkin) FROM m
UNION ALL SELECT 'Communication', avg(review_scores_communication) FROM m
UNION ALL SELECT 'Location', avg(review_scores_location) FROM m
UNION ALL SELECT 'Value', avg(review_scores_value) FROM m
"""
)

HOST_TYPE_COMPARISON_SQL = (
    MASTER_VIEWS
    + f"""
SELECT CASE WHEN host_is_superhost = 't' THEN 'Superhost' ELSE 'Regular host' END AS host_type,
       count(*) AS listings, {rounded_mean_sql('price_clean', 2)} AS avg_price,
       {rounded_mean_sql('review_scores_rating', 2)} AS avg_rating,
       {rounded_mean_sql('number_of_reviews', 2)} AS avg_reviews,
       {rounded_mean_sql('host_tenure_years', 2)} AS avg_tenure
FROM m WHERE host_is_superhost IN ('t', 'f') GROUP BY 1
"""
)

TOP_HOSTS_SQL = (
    MASTER_VIEWS
    + """
SELECT host_name, count(*) AS listings, avg(price_clean) AS avg_price
FROM m WHERE host_name IS NOT NULL GROUP BY host_name
ORDER BY listings DESC, host_name ASC LIMIT 15
"""
)

LISTING_FILTER_SQL = (
    MASTER_VIEWS
    + """
SELECT id, room_type, host_is_superhost, price_clean, review_scores_rating, accommodates FROM m
WHERE (CASE WHEN (SELECT count(DISTINCT room_type) FROM m WHERE room_type IN ('entire home/apt', 'private room')) = 2
                 AND (SELECT count(DISTINCT room_type) FROM m WHERE room_type IS NOT NULL) > 2
            THEN room_type IN ('entire home/apt', 'private room') ELSE true END)
  AND host_is_superhost = 't'
  AND (price_clean IS NULL OR price_clean BETWEEN 50 AND 300)
  AND (review_scores_rating IS NULL OR review_scores_rating BETWEEN 4.5 AND 5)
  AND (accommodates IS NULL OR accommodates BETWEEN 2 AND 4)
"""
)

RECENT_REVIEWS_SQL = (
    STAR_VIEWS
    + """,
t AS (
  SELECT review_key, listing_key, date_id,
         regexp_replace(comments, '<br[\\s\\x{0B}\\x{85}\\p{Z}]*/?>', '\n\n', 'g') AS s
  FROM reviews_text
)
SELECT t.review_key, t.date_id, m.name AS listing_name, m.neighbourhood_cleansed AS neighbourhood,
       CASE WHEN length(t.s) > 280 THEN substring(t.s, 1, 280) || '…' ELSE t.s END AS snippet
FROM t JOIN m ON t.listing_key = m.id
ORDER BY t.date_id DESC NULLS FIRST, t.review_key ASC
LIMIT 10
"""
)

HOST_CONCENTRATION_SQL = (
    MASTER_VIEWS
    + """,
per_host AS (
  SELECT neighbourhood_group_cleansed AS region, host_id, count(*) AS n FROM m GROUP BY 1, 2
)
SELECT region, sum(n) AS listings, count(*) AS hosts, max(n) / sum(n) AS top_host_share,
       sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM per_host GROUP BY region
"""
)

CALENDAR_PRICE_TREND_SQL = (
    MASTER_VIEWS
    + """
SELECT CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
       sum(c.price) / count(c.price) AS avg_price,
       sum(c.adjusted_price) / count(c.adjusted_price) AS avg_adjusted_price,
       count(c.price) AS priced_days
FROM calendar_clean c JOIN m ON c.listing_id = m.id
WHERE c.date IS NOT NULL
GROUP BY 1, 2
"""
)
