"""Jobs on stays and on the versions of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import history
from staylens.plans.context import RentalJobs
from staylens.plans.sql_views import CALENDAR_CLEAN_VIEW, LISTINGS_CLEAN_VIEW


def booked_stays(spark: SparkSession, raw_root: str) -> DataFrame:
    """First night, last night and length of every stay."""
    return history.booked_stays(RentalJobs(spark, raw_root).calendar_clean)


def listing_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the ``listing_history`` table anew from all loads so far, so that
    loads may come late or twice."""
    j = RentalJobs(spark, raw_root)
    return j.store.write(history.listing_history(j.listings_clean), "listing_history")


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

BOOKED_STAYS_SQL = (
    "WITH "
    + CALENDAR_CLEAN_VIEW
    + """,
days AS (
  SELECT listing_id, date FROM calendar_clean WHERE date IS NOT NULL GROUP BY ALL
  HAVING count(*) FILTER (WHERE available = false) > 0 AND count(*) FILTER (WHERE available) = 0
),
marked AS (
  SELECT *, coalesce(date - lag(date) OVER w, 0) <> 1 AS opens FROM days
  WINDOW w AS (PARTITION BY listing_id ORDER BY date)
),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY listing_id ORDER BY date) AS run FROM marked)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS nights
FROM runs GROUP BY listing_id, run
"""
)

_ATTRIBUTES = ", ".join(history.VERSIONED)
LISTING_HISTORY_SQL = (
    "WITH "
    + LISTINGS_CLEAN_VIEW
    + f""",
loads AS (
  SELECT id, ingested_at, {_ATTRIBUTES}, row({_ATTRIBUTES})::VARCHAR AS now FROM listings_clean
  QUALIFY row_number() OVER (PARTITION BY id, ingested_at) = 1
),
starts AS (
  SELECT * FROM loads
  QUALIFY now IS DISTINCT FROM lag(now) OVER (PARTITION BY id ORDER BY ingested_at)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(ingested_at) OVER w IS NULL AS is_current, {_ATTRIBUTES}
FROM starts WINDOW w AS (PARTITION BY id ORDER BY ingested_at)
"""
)
