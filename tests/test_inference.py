"""Hypothesis tests on the sf0.01 sample against an independent pandas
computation over the DuckDB-built listing dimension."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from staylens.plans import inference
from staylens.plans.sql_views import STAR_VIEWS
from tests.oracle import duckdb_rows


def _frame(root, sql):
    cols, rows = duckdb_rows(root, sql)
    return pd.DataFrame(rows, columns=cols)


def _mann_whitney(x, y, two_sided):
    allv = pd.Series(np.concatenate([x, y]))
    ranks = allv.rank(method="average").to_numpy()
    n1, n2 = len(x), len(y)
    big = n1 + n2
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    t = allv.value_counts().to_numpy()
    s = float((t**3 - t).sum())
    sd = math.sqrt(n1 * n2 / 12 * (big + 1 - s / (big * (big - 1))))
    stat = max(u, n1 * n2 - u) if two_sided else u
    z = (stat - n1 * n2 / 2 - 0.5) / sd
    p = math.erfc(z / math.sqrt(2)) / 2
    return u, (min(1.0, 2 * p) if two_sided else p), 1 - 2 * u / (n1 * n2)


def _levene(groups):
    z = [np.abs(g - np.median(g)) for g in groups]
    n = sum(len(v) for v in z)
    k = len(z)
    grand = np.concatenate(z).mean()
    between = sum(len(v) * (v.mean() - grand) ** 2 for v in z)
    within = sum(((v - v.mean()) ** 2).sum() for v in z)
    return (n - k) / (k - 1) * between / within


def _check_two(out, x, y, two_sided):
    u, p, rb = _mann_whitney(x, y, two_sided)
    assert out["n1"] == len(x) and out["n2"] == len(y)
    assert out["u_statistic"] == pytest.approx(u)
    assert out["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-300)
    assert out["rank_biserial"] == pytest.approx(rb)
    assert out["mean_1"] == pytest.approx(x.mean()) and out["median_2"] == pytest.approx(np.median(y))
    assert out["levene_w"] == pytest.approx(_levene([x, y]), rel=1e-9)


def test_h1_room_type_price(spark, sf001):
    dl = _frame(sf001, STAR_VIEWS + "\nSELECT * FROM dim_listing WHERE has_price")
    x = dl.loc[dl.room_type == "entire home/apt", "price_base"].to_numpy(float)
    y = dl.loc[dl.room_type == "private room", "price_base"].to_numpy(float)
    _check_two(inference.h1_room_type_price(spark, sf001).first(), x, y, False)


def test_h2_superhost_rating(spark, sf001):
    dl = _frame(sf001, STAR_VIEWS + "\nSELECT * FROM dim_listing WHERE rating_overall IS NOT NULL")
    x = dl.loc[dl.host_is_superhost == "t", "rating_overall"].to_numpy(float)
    y = dl.loc[dl.host_is_superhost == "f", "rating_overall"].to_numpy(float)
    _check_two(inference.h2_superhost_rating(spark, sf001).first(), x, y, False)


def test_h3_review_count_price(spark, sf001):
    sql = STAR_VIEWS + """
SELECT l.price_base, coalesce(r.n, 0) AS review_count FROM dim_listing l
LEFT JOIN (SELECT listing_key, count(*) AS n FROM fact_reviews GROUP BY listing_key) r ON l.listing_key = r.listing_key
WHERE l.has_price"""
    d = _frame(sf001, sql)
    x = d.loc[d.review_count > 10, "price_base"].to_numpy(float)
    y = d.loc[d.review_count <= 10, "price_base"].to_numpy(float)
    _check_two(inference.h3_review_count_price(spark, sf001).first(), x, y, True)


def test_h4_neighbourhood_price(spark, sf001):
    sql = STAR_VIEWS + """
SELECT d.neighbourhood_name AS g, l.price_base AS x FROM dim_listing l
JOIN dim_neighbourhood d ON l.neighbourhood_id = d.neighbourhood_id WHERE l.has_price"""
    d = _frame(sf001, sql)
    sizes = d.groupby("g").size()
    d = d[d.g.isin(sizes[sizes >= 5].index)]
    ranks = d.x.rank(method="average")
    n = len(d)
    k = d.g.nunique()
    rsum = ranks.groupby(d.g).sum()
    cnt = d.groupby("g").size()
    t = d.x.value_counts().to_numpy()
    h = (12 / (n * (n + 1)) * (rsum**2 / cnt).sum() - 3 * (n + 1)) / (1 - (t**3 - t).sum() / (n**3 - n))
    out = inference.h4_neighbourhood_price(spark, sf001).first()
    assert out["n"] == n and out["k"] == k
    assert out["h_statistic"] == pytest.approx(h)
    assert out["epsilon_squared"] == pytest.approx((h - k + 1) / (n - k))
    assert out["levene_w"] == pytest.approx(_levene([g.x.to_numpy(float) for _, g in d.groupby("g")]), rel=1e-9)
    assert 0 <= out["p_value"] <= 1 and 0 <= out["levene_p"] <= 1
