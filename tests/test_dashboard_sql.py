"""Dashboard jobs against their DuckDB expected-result SQL on the sf0.01 sample and its odd-rows copy."""

from __future__ import annotations

import pytest

from staylens.plans import dashboard as d
from tests.oracle import assert_same_rows

CASES = [
    (d.filter_options, d.FILTER_OPTIONS_SQL),
    (d.filter_bounds, d.FILTER_BOUNDS_SQL),
    (d.cascading_options, d.CASCADING_OPTIONS_SQL),
    (d.listing_filter, d.LISTING_FILTER_SQL),
    (d.market_kpis, d.MARKET_KPIS_SQL),
    (d.room_type_mix, d.ROOM_TYPE_MIX_SQL),
    (d.map_points, d.MAP_POINTS_SQL),
    (d.top_neighbourhoods, d.TOP_NEIGHBOURHOODS_SQL),
    (d.price_histogram, d.PRICE_HISTOGRAM_SQL),
    (d.availability_histogram, d.AVAILABILITY_HISTOGRAM_SQL),
    (d.occupancy_histogram, d.OCCUPANCY_HISTOGRAM_SQL),
    (d.region_summary, d.REGION_SUMMARY_SQL),
    (d.neighbourhood_detail, d.NEIGHBOURHOOD_DETAIL_SQL),
    (d.price_box_by_room_type, d.PRICE_BOX_BY_ROOM_TYPE_SQL),
    (d.price_by_capacity, d.PRICE_BY_CAPACITY_SQL),
    (d.price_rating_points, d.PRICE_RATING_POINTS_SQL),
    (d.availability_trend, d.AVAILABILITY_TREND_SQL),
    (d.review_trend, d.REVIEW_TREND_SQL),
    (d.review_subscores, d.REVIEW_SUBSCORES_SQL),
    (d.host_type_comparison, d.HOST_TYPE_COMPARISON_SQL),
    (d.top_hosts, d.TOP_HOSTS_SQL),
    (d.recent_reviews, d.RECENT_REVIEWS_SQL),
    (d.host_concentration, d.HOST_CONCENTRATION_SQL),
    (d.calendar_price_trend, d.CALENDAR_PRICE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sample_root, job, sql):
    assert_same_rows(job(spark, sample_root), sample_root, sql)
