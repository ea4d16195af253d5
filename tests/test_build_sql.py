"""Cleaning, enrichment and star-schema jobs against their DuckDB
expected-result SQL on the sf0.01 sample and its odd-rows copy."""

from __future__ import annotations

import pytest

from staylens.plans import build as b
from tests.oracle import assert_same_rows

CASES = [
    (b.clean_listings_detailed, b.CLEAN_LISTINGS_DETAILED_SQL),
    (b.clean_listings_summary, b.CLEAN_LISTINGS_SUMMARY_SQL),
    (b.clean_calendar, b.CLEAN_CALENDAR_SQL),
    (b.clean_reviews, b.CLEAN_REVIEWS_SQL),
    (b.clean_neighbourhoods, b.CLEAN_NEIGHBOURHOODS_SQL),
    (b.transform_raw_tables, b.TRANSFORM_RAW_TABLES_SQL),
    (b.review_stats, b.REVIEW_STATS_SQL),
    (b.calendar_stats, b.CALENDAR_STATS_SQL),
    (b.neighbourhood_context, b.NEIGHBOURHOOD_CONTEXT_SQL),
    (b.master_coverage, b.MASTER_COVERAGE_SQL),
    (b.dim_date, b.DIM_DATE_SQL),
    (b.dim_neighbourhood, b.DIM_NEIGHBOURHOOD_SQL),
    (b.dim_listing, b.DIM_LISTING_SQL),
    (b.fact_calendar, b.FACT_CALENDAR_SQL),
    (b.fact_reviews, b.FACT_REVIEWS_SQL),
    (b.reviews_text, b.REVIEWS_TEXT_SQL),
    (b.fk_integrity, b.FK_INTEGRITY_SQL),
    (b.unmatched_dimensions, b.UNMATCHED_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sample_root, job, sql):
    assert_same_rows(job(spark, sample_root), sample_root, sql)


def test_listings_master_matches_expected_sql(spark, sample_root):
    out = b.listings_master(spark, sample_root).drop("built_at")
    assert_same_rows(out, sample_root, b.LISTINGS_MASTER_SQL)
