"""DuckDB SQL that restates the cleaning and enrichment rules, used by the
tests as an independent statement of what the jobs compute.

The raw tables are expected as views named after them. ``clean_view(...)``
and ``MASTER_VIEWS`` are ``WITH`` prefixes that the per-query expected-result SQL
constants build on.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it, in RE2 syntax.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(x: str) -> str:
    t = trim_sql(x)
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"range(1, length({t}) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches("
        f"substring({t}, i - 1, 1), '^\\p{{L}}$') THEN upper(substring({t}, i, 1)) "
        f"ELSE lower(substring({t}, i, 1)) END), '') END)"
    )


def lower_trim_sql(x: str) -> str:
    return f"lower({trim_sql(x)})"


def price_sql(x: str) -> str:
    t = trim_sql(f"replace(replace(CAST({x} AS VARCHAR), '$', ''), ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def round_sql(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}.0, 0) / {scale}.0)"


def rounded_mean_sql(x: str, places: int) -> str:
    """Exact half-to-even rounded mean in integer arithmetic on values taken
    at 6 decimals (DuckDB divides decimals into doubles)."""
    scale = 10**places
    num = f"(sum(CAST(round({x} * 1000000) AS HUGEINT)) * {scale})"
    den = f"(count({x}) * 1000000)"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    up = f"CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CAST({q} + {up} AS DOUBLE) / {scale}.0)"


def rounded_median_sql(x: str, places: int) -> str:
    """Exact half-to-even rounded median from the two middle values."""
    d = f"CAST({x} AS DECIMAL(28,6))"
    scale = 10**places
    both = f"(quantile_disc({d}, 0.5) - quantile_disc(-{d}, 0.5))"
    num = f"(CAST(round({both} * 1000000) AS HUGEINT) * {scale})"
    den = "2000000"
    q = f"({num} // {den})"
    r = f"({num} - {q} * {den})"
    up = f"CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CAST({q} + {up} AS DOUBLE) / {scale}.0)"


def nan_null_sql(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def flag_sql(price: str, lat: str, lon: str) -> str:
    return (
        f"coalesce({price} < 0 OR {lat} < 46 OR {lat} > 47 OR {lon} < 6 OR {lon} > 7.5, false)"
    )


def date_key_sql(x: str) -> str:
    return f"CAST(strftime({x}, '%Y%m%d') AS INTEGER)"


# Column order of the cleaned listing tables: the raw columns with the parsed
# price right after the price text, and the invalid-row flag last.
LISTINGS_CLEAN_COLUMNS = ", ".join(
    [
        "id", "listing_url", "name", "host_id", "host_name", "host_since", "host_is_superhost",
        "hosts_time_as_host_years", "hosts_time_as_host_months", "neighbourhood_cleansed",
        "neighbourhood_group_cleansed", "latitude", "longitude", "property_type", "room_type",
        "accommodates", "bathrooms_text", "bedrooms", "beds", "price", "price_clean",
        "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
        "first_review", "last_review", "calendar_last_scraped", "review_scores_rating",
        "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
        "review_scores_communication", "review_scores_location", "review_scores_value",
        "source_file", "ingested_at", "flag_invalid",
    ]
)
SUMMARY_CLEAN_COLUMNS = ", ".join(
    [
        "id", "name", "host_id", "host_name", "neighbourhood", "latitude", "longitude",
        "room_type", "price", "price_clean", "minimum_nights", "number_of_reviews",
        "last_review", "reviews_per_month", "calculated_host_listings_count",
        "availability_365", "number_of_reviews_ltm", "license", "source_file", "ingested_at",
        "flag_invalid",
    ]
)

LISTINGS_CLEAN_VIEW = f"""
listings_clean0 AS (
  SELECT * REPLACE (
      {date_sql('host_since')} AS host_since,
      {date_sql('first_review')} AS first_review,
      {date_sql('last_review')} AS last_review,
      {date_sql('calendar_last_scraped')} AS calendar_last_scraped,
      {title_sql('neighbourhood_cleansed')} AS neighbourhood_cleansed,
      {lower_trim_sql('room_type')} AS room_type,
      {lower_trim_sql('property_type')} AS property_type,
      {lower_trim_sql('bathrooms_text')} AS bathrooms_text,
      coalesce(bedrooms, 0) AS bedrooms,
      coalesce(beds, 0) AS beds,
      {round_sql(nan_null_sql('latitude'), 5)} AS latitude,
      {round_sql(nan_null_sql('longitude'), 5)} AS longitude),
    {price_sql('price')} AS price_clean
  FROM listings
),
listings_clean AS (
  SELECT *, {flag_sql('price_clean', 'latitude', 'longitude')} AS flag_invalid FROM listings_clean0
)"""

SUMMARY_CLEAN_VIEW = f"""
summary_clean0 AS (
  SELECT * EXCLUDE (neighbourhood_group) REPLACE (
      {date_sql('last_review')} AS last_review,
      {title_sql('neighbourhood')} AS neighbourhood,
      {lower_trim_sql('room_type')} AS room_type,
      {round_sql(nan_null_sql('latitude'), 5)} AS latitude,
      {round_sql(nan_null_sql('longitude'), 5)} AS longitude),
    {nan_null_sql('price')} AS price_clean
  FROM listings_summary
),
summary_clean AS (
  SELECT *, {flag_sql('price_clean', 'latitude', 'longitude')} AS flag_invalid FROM summary_clean0
)"""

CALENDAR_CLEAN_VIEW = f"""
calendar_clean AS (
  SELECT * REPLACE (
      {date_sql('date')} AS date,
      CASE WHEN available = 't' THEN true WHEN available = 'f' THEN false END AS available,
      {price_sql('price')} AS price,
      {price_sql('adjusted_price')} AS adjusted_price)
  FROM calendar_days
)"""

REVIEWS_CLEAN_VIEW = f"""
reviews_clean AS (
  SELECT * REPLACE ({date_sql('date')} AS date) FROM reviews
)"""

NEIGHBOURHOODS_CLEAN_VIEW = f"""
neighbourhoods_clean AS (
  SELECT * REPLACE (
      {title_sql('neighbourhood_group')} AS neighbourhood_group,
      {title_sql('neighbourhood')} AS neighbourhood)
  FROM neighbourhoods
)"""

ENRICH_VIEWS = f"""
review_stats AS (
  SELECT listing_id, count(date) AS review_count_scraped,
         min(date) AS first_review_scraped, max(date) AS last_review_scraped
  FROM reviews_clean GROUP BY listing_id
),
calendar_stats AS (
  SELECT listing_id, count(available) AS days_tracked,
         count(*) FILTER (WHERE available = false) AS days_booked,
         CASE WHEN count(available) = 0 THEN NULL ELSE
           {round_sql('(count(*) FILTER (WHERE available = false)) / count(available)', 4)} END
           AS occupancy_rate_calc
  FROM calendar_clean GROUP BY listing_id
),
neighbourhood_context AS (
  SELECT neighbourhood_cleansed,
         {rounded_median_sql('price_clean', 2)} AS neighbourhood_median_price,
         count(*) AS neighbourhood_listing_count,
         {rounded_mean_sql('review_scores_rating', 2)} AS neighbourhood_avg_rating
  FROM listings_clean WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
),
master AS (
  SELECT l.*, rs.review_count_scraped, rs.first_review_scraped, rs.last_review_scraped,
         cs.days_tracked, cs.days_booked, cs.occupancy_rate_calc,
         {round_sql('cs.days_booked * l.price_clean', 2)} AS revenue_estimate_calc,
         nc.neighbourhood_median_price, nc.neighbourhood_listing_count, nc.neighbourhood_avg_rating,
         {round_sql('coalesce(l.hosts_time_as_host_years, 0) + coalesce(l.hosts_time_as_host_months, 0) / 12.0', 2)}
           AS host_tenure_years,
         CASE WHEN date_diff('day', l.first_review, l.last_review) = 0 THEN NULL ELSE
           {round_sql("l.number_of_reviews / (date_diff('day', l.first_review, l.last_review) / 30.44)", 3)}
         END AS review_frequency,
         CASE WHEN l.bedrooms = 0 THEN NULL ELSE {round_sql('l.price_clean / l.bedrooms', 2)} END
           AS price_per_bedroom
  FROM listings_clean l
  LEFT JOIN review_stats rs ON l.id = rs.listing_id
  LEFT JOIN calendar_stats cs ON l.id = cs.listing_id
  LEFT JOIN neighbourhood_context nc ON l.neighbourhood_cleansed = nc.neighbourhood_cleansed
),
m AS (SELECT * FROM master WHERE flag_invalid IS NOT TRUE)"""

CLEAN_VIEWS = ",".join(
    [LISTINGS_CLEAN_VIEW, CALENDAR_CLEAN_VIEW, REVIEWS_CLEAN_VIEW, NEIGHBOURHOODS_CLEAN_VIEW]
)
MASTER_VIEWS = "WITH " + CLEAN_VIEWS + "," + ENRICH_VIEWS

STAR_VIEWS = (
    MASTER_VIEWS
    + f""",
bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT date AS d FROM calendar_clean UNION ALL SELECT date AS d FROM reviews_clean)
),
dim_date AS (
  SELECT CAST(g.generate_series AS DATE) AS full_date,
         {date_key_sql('CAST(g.generate_series AS DATE)')} AS date_id,
         CAST(day(g.generate_series) AS INTEGER) AS day,
         CAST(month(g.generate_series) AS INTEGER) AS month,
         strftime(g.generate_series, '%B') AS month_name,
         CAST(quarter(g.generate_series) AS INTEGER) AS quarter,
         CAST(year(g.generate_series) AS INTEGER) AS year,
         strftime(g.generate_series, '%A') AS day_of_week,
         dayofweek(g.generate_series) IN (0, 6) AS is_weekend
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g
),
nb_agg AS (
  SELECT neighbourhood_cleansed AS neighbourhood_name, count(*) AS listing_density,
         median(price_clean) AS median_price, avg(review_scores_rating) AS avg_rating
  FROM listings_clean GROUP BY neighbourhood_cleansed
),
nb_pairs AS (SELECT DISTINCT neighbourhood AS name, neighbourhood_group FROM neighbourhoods_clean),
dim_neighbourhood AS (
  SELECT row_number() OVER (ORDER BY a.neighbourhood_name ASC NULLS LAST,
                                     p.neighbourhood_group ASC NULLS LAST) AS neighbourhood_id,
         a.neighbourhood_name, p.neighbourhood_group, a.median_price, a.listing_density, a.avg_rating
  FROM nb_agg a LEFT JOIN nb_pairs p ON a.neighbourhood_name IS NOT DISTINCT FROM p.name
),
dim_listing AS (
  SELECT l.id AS listing_key, l.host_id, l.host_name, l.host_is_superhost,
         l.hosts_time_as_host_years AS host_tenure_years, l.property_type, l.room_type,
         l.accommodates, l.bedrooms, l.beds, l.price_clean AS price_base,
         l.review_scores_rating AS rating_overall, d.neighbourhood_id,
         l.price_clean IS NOT NULL AS has_price
  FROM listings_clean l LEFT JOIN dim_neighbourhood d ON l.neighbourhood_cleansed = d.neighbourhood_name
),
fact_calendar_rows AS (
  SELECT listing_id AS listing_key, {date_key_sql('date')} AS date_id, available AS is_available,
         minimum_nights, maximum_nights
  FROM calendar_clean
),
fact_reviews AS (
  SELECT id AS review_key, listing_id AS listing_key, {date_key_sql('date')} AS date_id,
         reviewer_id, CAST(length(comments) AS INTEGER) AS comment_length
  FROM reviews_clean
),
reviews_text AS (
  SELECT id AS review_key, listing_id AS listing_key, {date_key_sql('date')} AS date_id, comments
  FROM reviews_clean WHERE comments IS NOT NULL
)"""
)
