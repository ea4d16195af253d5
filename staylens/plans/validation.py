"""Validation jobs: profiles, inventories and quality reports of the raw
tables. Each takes ``(spark, raw_root)``."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from staylens.operators import cleaning, dedup, quality
from staylens.plans.sql_views import round_sql
from staylens.sources import catalog
from staylens.sources.tables import RAW_TABLES, RawTables, TableStore

log = logging.getLogger("staylens")

PROFILED_TABLES = (
    "listings",
    "listings_summary",
    "calendar_days",
    "reviews",
    "neighbourhoods",
    "neighbourhood_geojson",
)
SAMPLED_TABLES = ("listings", "calendar_days", "reviews", "neighbourhoods")


def readable_tables(raw: RawTables, names) -> dict[str, DataFrame]:
    """The tables that can be read; an unreadable one is logged and skipped."""
    out = {}
    for name in names:
        try:
            df = raw.table(name)
            df.schema  # resolves the files
            out[name] = df
        except (AnalysisException, Py4JJavaError) as e:  # missing, or damaged
            log.warning("skipping unreadable table %s: %s", name, e)
    return out


def profile_raw_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    prof = quality.profile_tables(readable_tables(RawTables(spark, raw_root), PROFILED_TABLES))
    store = TableStore(spark)
    store.write_report(prof, "profile")
    return prof


def completeness_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    prof = quality.profile_tables(readable_tables(RawTables(spark, raw_root), PROFILED_TABLES))
    return quality.completeness_summary(prof)


def most_incomplete_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    prof = quality.profile_tables(readable_tables(RawTables(spark, raw_root), PROFILED_TABLES))
    return quality.most_incomplete_columns(prof)


def approx_column_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    tables = readable_tables(RawTables(spark, raw_root), PROFILED_TABLES)
    parts = [quality.approx_profile_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_ranges(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.column_ranges(RawTables(spark, raw_root).listings)


def catalog_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    return catalog.catalog_inventory(spark, readable_tables(RawTables(spark, raw_root), RAW_TABLES))


def table_sample(spark: SparkSession, raw_root: str) -> DataFrame:
    return catalog.table_sample(readable_tables(RawTables(spark, raw_root), SAMPLED_TABLES))


def _reported(df: DataFrame, name: str) -> DataFrame:
    """Store the findings, write them as a CSV report and return them."""
    store = TableStore(df.sparkSession)
    findings = store.write(df, f"findings/{name}")
    log.info("quality report %s: %d rows", name, store.write_report(findings, name))
    return findings


def exact_duplicates(spark: SparkSession, raw_root: str) -> DataFrame:
    return _reported(quality.exact_duplicates(RawTables(spark, raw_root).listings), "exact_duplicates")


def iqr_outliers(spark: SparkSession, raw_root: str) -> DataFrame:
    return _reported(quality.iqr_outliers(RawTables(spark, raw_root).listings_summary), "outliers")


def approx_price_quartiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.approx_quartiles(RawTables(spark, raw_root).listings_summary)


def domain_violations(spark: SparkSession, raw_root: str) -> DataFrame:
    return _reported(quality.domain_violations(RawTables(spark, raw_root).listings_summary), "domain_violations")


def approx_neighbourhood_median_price(spark: SparkSession, raw_root: str) -> DataFrame:
    clean = cleaning.clean_listings_detailed(
        RawTables(spark, raw_root).listings, drop_empty_columns=False
    )
    return quality.approx_median_by_group(clean, "neighbourhood_cleansed", "price_clean")


def fuzzy_duplicate_pairs(spark: SparkSession, raw_root: str) -> DataFrame:
    return dedup.fuzzy_duplicate_pairs(RawTables(spark, raw_root).listings)


def fuzzy_duplicates(spark: SparkSession, raw_root: str) -> DataFrame:
    return _reported(dedup.fuzzy_duplicates(RawTables(spark, raw_root).listings), "fuzzy_duplicates")


def run_quality_stage(raw: RawTables, store: TableStore) -> DataFrame:
    """Write the four quality reports as CSV and return their row counts.
    Findings are reported only; no row is removed."""
    spark = raw.spark
    reports = {
        "exact_duplicates": quality.exact_duplicates(raw.listings),
        "fuzzy_duplicates": dedup.fuzzy_duplicates(raw.listings),
        "outliers": quality.iqr_outliers(raw.listings_summary),
        "domain_violations": quality.domain_violations(raw.listings_summary),
    }
    rows = []
    for name, df in reports.items():
        n = store.write_report(df, name)
        log.info("quality report %s: %d rows", name, n)
        rows.append((name, n))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def data_quality_reports(spark: SparkSession, raw_root: str) -> DataFrame:
    return run_quality_stage(RawTables(spark, raw_root), TableStore(spark))


# --- expected-result SQL (DuckDB) stating what the jobs above return ---------------

EXACT_DUPLICATES_SQL = """
SELECT id, name, latitude, longitude, 'exact' AS duplicate_type FROM listings
WHERE id IN (SELECT id FROM listings GROUP BY id HAVING count(*) > 1)
"""

DOMAIN_VIOLATIONS_SQL = """
WITH s AS (
  SELECT CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, minimum_nights
  FROM listings_summary
)
SELECT 'price >= 0' AS rule, count(*) FILTER (WHERE price < 0) AS violations FROM s
UNION ALL SELECT 'latitude in [46.0, 47.0]', count(*) FILTER (WHERE latitude < 46 OR latitude > 47) FROM s
UNION ALL SELECT 'longitude in [6.0, 7.5]', count(*) FILTER (WHERE longitude < 6 OR longitude > 7.5) FROM s
UNION ALL SELECT 'minimum_nights > 0', count(*) FILTER (WHERE minimum_nights <= 0) FROM s
"""


def _iqr_sql(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return f"""
SELECT '{col}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound,
       q3 + 1.5 * (q3 - q1) AS upper_bound,
       (SELECT count(*) FROM v_{col} WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * (SELECT count(*) FROM v_{col} WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))
         / (SELECT count(*) FROM v_{col}) AS outlier_rate_pct
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v_{col})
""", f"v_{col} AS (SELECT {v} AS x FROM listings_summary WHERE {col} IS NOT NULL AND NOT isnan({v}))"


_IQR_PARTS = [_iqr_sql(c) for c in quality.OUTLIER_COLUMNS]
IQR_OUTLIERS_SQL = (
    "WITH "
    + ", ".join(p[1] for p in _IQR_PARTS)
    + ", raw AS ("
    + " UNION ALL ".join(p[0] for p in _IQR_PARTS)
    + ")\nSELECT column_name, "
    + ", ".join(
        f"{round_sql(c, 2)} AS {c}" for c in ("q1", "q3", "iqr", "lower_bound", "upper_bound")
    )
    + f", outlier_count, {round_sql('outlier_rate_pct', 2)} AS outlier_rate_pct FROM raw"
)
