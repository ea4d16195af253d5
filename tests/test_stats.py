"""Rank tests, effect sizes, normality and bootstrap against closed forms
and plain-Python computations on small inputs built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from staylens.operators import stats
from staylens.operators.bootstrap import bootstrap_mean_ci, draws_of_part, resampled_sums


def _values(spark, groups: dict):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "g int, x double")


def _midranks(xs):
    order = sorted(xs)
    ranks = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j] == order[i]:
            j += 1
        ranks[order[i]] = (i + 1 + j) / 2.0
        i = j
    return ranks


def test_mann_whitney_small_case(spark):
    out = stats.two_group_test(_values(spark, {1: [3, 4, 5], 2: [1, 2, 3]}), "greater").first()
    assert out["u_statistic"] == pytest.approx(8.5)
    assert out["rank_biserial"] == pytest.approx(1 - 2 * 8.5 / 9)
    # normal approximation with tie and continuity correction
    n1 = n2 = 3
    big = 6
    ties = 2**3 - 2
    s = math.sqrt(n1 * n2 / 12 * (big + 1 - ties / (big * (big - 1))))
    z = (8.5 - n1 * n2 / 2 - 0.5) / s
    assert out["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)) / 2)


def test_mann_whitney_matches_brute_force(spark):
    rng = random.Random(7)
    a = [rng.randint(0, 30) for _ in range(40)]
    b = [rng.randint(5, 40) for _ in range(55)]
    ranks = _midranks(a + b)
    r1 = sum(ranks[x] for x in a)
    u = r1 - len(a) * (len(a) + 1) / 2
    two = stats.two_group_test(_values(spark, {1: a, 2: b}), "two-sided").first()
    assert two["u_statistic"] == pytest.approx(u)
    assert two["u_statistic"] + (len(a) * len(b) - u) == pytest.approx(len(a) * len(b))
    assert two["mean_1"] == pytest.approx(sum(a) / len(a))
    assert 0 <= two["p_value"] <= 1


def test_kruskal_wallis_small_case(spark):
    out = stats.k_group_test(_values(spark, {1: [1, 2], 2: [3, 4], 3: [5, 6]})).first()
    assert out["h_statistic"] == pytest.approx(4.5714, abs=1e-4)
    assert out["p_value"] == pytest.approx(math.exp(-4.5714285714 / 2), abs=1e-4)
    assert out["epsilon_squared"] == pytest.approx((4.5714285714 - 3 + 1) / (6 - 3))
    assert out["k"] == 3 and out["n"] == 6


def test_levene_matches_plain_python(spark):
    groups = {1: [1, 2, 4, 8, 9], 2: [3, 3, 5, 7, 20, 21], 3: [2, 2, 2, 3]}
    out = stats.k_group_test(_values(spark, groups)).first()

    def median(xs):
        s = sorted(xs)
        n = len(s)
        return (s[(n - 1) // 2] + s[n // 2]) / 2

    z = {g: [abs(x - median(xs)) for x in xs] for g, xs in groups.items()}
    n = sum(len(v) for v in z.values())
    k = len(z)
    grand = sum(sum(v) for v in z.values()) / n
    between = sum(len(v) * (sum(v) / len(v) - grand) ** 2 for v in z.values())
    within = sum(sum((x - sum(v) / len(v)) ** 2 for x in v) for v in z.values())
    assert out["levene_w"] == pytest.approx((n - k) / (k - 1) * between / within)


def test_normality_p_value_formula(spark):
    rng = random.Random(3)
    xs = [rng.gauss(0, 1) for _ in range(200)]
    skewed = [rng.expovariate(1.0) ** 3 for _ in range(200)]
    out = stats.k_group_test(_values(spark, {1: xs, 2: [x + 0.1 for x in xs]})).first()
    assert out["norm_p"] > 0.01
    out2 = stats.k_group_test(_values(spark, {1: skewed, 2: skewed})).first()
    assert out2["norm_p"] < 1e-6


def test_small_groups_have_no_normality_p(spark):
    out = stats.two_group_test(_values(spark, {1: [1, 2, 3], 2: [4, 5, 6, 7]})).first()
    assert out["norm_p_1"] is None and out["norm_p_2"] is None


def test_published_effect_sizes():
    # Formula checks with published inputs: U and group sizes, H, k and n.
    assert 1 - 2 * 1853750 / (2574 * 929) == pytest.approx(-0.5504, abs=1e-4)
    assert (662.88 - 97 + 1) / (3288 - 97) == pytest.approx(0.1776, abs=1e-4)


def test_bootstrap_interval_bounds(spark):
    rng = random.Random(11)
    big = [rng.lognormvariate(4, 0.5) for _ in range(400)]
    small = [5.0, 7.0, 9.0]
    single = [42.0]
    values = _values(spark, {1: big, 2: small, 3: single})
    out = {r["g"]: r for r in bootstrap_mean_ci(values, replicates=2000).collect()}
    mean = sum(big) / len(big)
    sigma = math.sqrt(sum((x - mean) ** 2 for x in big) / len(big))
    half = 1.96 * sigma / math.sqrt(len(big))
    assert out[1]["ci_lower"] == pytest.approx(mean - half, rel=0.02)
    assert out[1]["ci_upper"] == pytest.approx(mean + half, rel=0.02)
    for g, xs in ((1, big), (2, small), (3, single)):
        r = out[g]
        assert min(xs) <= r["ci_lower"] <= r["mean_price"] <= r["ci_upper"] <= max(xs)
        assert r["n"] == len(xs)


def test_bootstrap_does_not_depend_on_partitioning(spark):
    values = _values(spark, {1: [float(i % 17) for i in range(300)], 2: [1.0, 2.0, 2.0, 9.0]})
    a = sorted(bootstrap_mean_ci(values.repartition(3), 500, part=64).collect())
    b = sorted(bootstrap_mean_ci(values.repartition(7), 500, part=64).collect())
    assert a == b


def test_every_resample_has_as_many_draws_as_rows():
    sizes, seed = [5, 1, 40, 7, 300], [42, 9]
    draws = np.stack([draws_of_part(sizes, p, 2000, seed) for p in range(len(sizes))])
    assert (draws.sum(axis=0) == sum(sizes)).all()
    assert draws.mean(axis=1) == pytest.approx(sizes, rel=0.1)
    ones = resampled_sums(np.ones(30), np.arange(1, 31), draws[4], seed)
    assert (ones == draws[4]).all()


def test_bootstrap_over_many_parts(spark):
    """Parts of about ten values give the interval that one part gives."""
    rng = random.Random(5)
    xs = [round(rng.lognormvariate(4, 0.5), 1) for _ in range(3000)]
    values = spark.createDataFrame([(g, x) for g in ("a", None) for x in xs], "g string, x double")
    for part in (10, 4096):
        rows = {r["g"]: r for r in bootstrap_mean_ci(values, 3000, part=part).collect()}
        assert set(rows) == {"a", None}
        half = 1.96 * np.std(xs) / math.sqrt(len(xs))
        for r in rows.values():
            assert r["n"] == len(xs)
            assert r["ci_lower"] == pytest.approx(np.mean(xs) - half, rel=0.005)
            assert r["ci_upper"] == pytest.approx(np.mean(xs) + half, rel=0.005)


def test_min_group_filter_keeps_groups_of_five(spark):
    values = _values(spark, {1: [1, 2, 3, 4], 2: [1, 2, 3, 4, 5]})
    kept = stats.min_group_filter(values, 5)
    assert sorted({r["g"] for r in kept.collect()}) == [2]
    rep = stats.min_group_report(values, 5).first()
    assert (rep["rows_before"], rep["groups_before"], rep["rows_after"], rep["groups_after"]) == (9, 2, 5, 1)
