"""Distributed hypothesis tests and bootstrap intervals.

Every test works on a long-form DataFrame with a group column ``g`` and a
value column ``x``; no group is ever collected into one task or the driver.

* Ranks: values are counted per distinct value (partial aggregation), the
  distinct values are range-partitioned and prefix-summed, and midrank =
  values before + (ties + 1) / 2. Rank sums per group come from joining the
  (group, value) counts to those midranks.
* Moments, medians and Levene's deviations are per-group aggregates.
* Only the k per-group summary rows reach the driver, which combines them
  into the statistic; tail probabilities are evaluated by Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import special
from staylens.operators.keys import prefix_sums

# --- building blocks --------------------------------------------------------


def midranks(values: DataFrame) -> DataFrame:
    """Per distinct ``x``: tie count ``t`` and midrank over all rows."""
    ties = values.groupBy("x").agg(F.count(F.lit(1)).alias("t"))
    ranked = prefix_sums(ties, [F.col("x").asc()], "t", "_before")
    return ranked.select("x", "t", (F.col("_before") + (F.col("t") + 1) / 2.0).alias("midrank"))


def tie_correction(ranks: DataFrame) -> Column:
    """Aggregate S = sum(t^3 - t) over tie groups."""
    t = F.col("t").cast("double")
    return F.sum(t * t * t - t)


def k2_normality_p(n: Column, skew: Column, kurt: Column) -> Column:
    """D'Agostino-Pearson omnibus p-value exp(-K^2/2) from the sample size,
    the population skewness and the excess kurtosis; null when n < 8."""
    n = n.cast("double")
    y = skew * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    b = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (b - 1)) - 1
    zs = F.asinh(y / F.sqrt(2.0 / (w2 - 1))) / F.sqrt(F.log(w2) / 2.0)
    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (kurt + 3.0 - mean_b2) / F.sqrt(var_b2)
    c = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(
        6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))
    )
    a = 6.0 + (8.0 / c) * (2.0 / c + F.sqrt(1 + 4.0 / (c * c)))
    zk = (1 - 2.0 / (9 * a) - F.cbrt((1 - 2.0 / a) / (1 + xk * F.sqrt(2.0 / (a - 4))))) / F.sqrt(
        2.0 / (9 * a)
    )
    return F.when((n >= 8) & skew.isNotNull() & kurt.isNotNull(), F.exp(-(zs * zs + zk * zk) / 2.0))


def group_summary(values: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Per group: n, mean, exact median, population skewness and excess
    kurtosis, the normality p-value, the rank sum over all groups and the
    pieces of Levene's statistic (median-centred absolute deviations)."""
    stats = values.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.median("x").alias("median"),
        F.var_pop("x").alias("_var"),
        F.skewness("x").alias("_skew"),
        F.kurtosis("x").alias("_kurt"),
    )
    ok = F.col("_var") > 0
    stats = stats.withColumn(
        "norm_p",
        k2_normality_p(
            F.col("n"), F.when(ok, F.col("_skew")), F.when(ok, F.col("_kurt"))
        ),
    )
    # Everything below needs only how often each value occurs in its group.
    per_value = values.groupBy("g", "x").agg(F.count(F.lit(1)).alias("_c"))
    medians = stats.select(F.col("g").alias("_g"), F.col("median").alias("_med"))
    dev = per_value.join(medians, per_value["g"].eqNullSafe(medians["_g"])).select(
        "g", "_c", F.abs(F.col("x") - F.col("_med")).alias("z")
    )
    centres = dev.groupBy(F.col("g").alias("_g")).agg(
        (F.sum(F.col("_c") * F.col("z")) / F.sum("_c")).alias("z_mean")
    )
    off = F.col("z") - F.col("z_mean")
    lev = (
        dev.join(centres, dev["g"].eqNullSafe(centres["_g"]))
        .groupBy("_g")
        .agg(F.first("z_mean").alias("z_mean"), F.sum(F.col("_c") * off * off).alias("z_ss"))
    )
    ranks = ranks if ranks is not None else midranks(values)
    rsum = (
        per_value.join(ranks.select("x", "midrank"), "x")
        .groupBy(F.col("g").alias("_g"))
        .agg(F.sum(F.col("_c") * F.col("midrank")).alias("rank_sum"))
    )
    out = stats.join(lev, stats["g"].eqNullSafe(lev["_g"])).drop("_g")
    out = out.join(rsum, out["g"].eqNullSafe(rsum["_g"])).drop("_g")
    return out.select("g", "n", "mean", "median", "norm_p", "z_mean", "z_ss", "rank_sum")


def _summaries(values: DataFrame) -> tuple[list, float, float | None]:
    """Collect the k per-group rows (bounded by the number of groups), the
    tie correction and the pooled normality p-value."""
    values = values.persist()
    ranks = midranks(values).persist()
    summary = group_summary(values, ranks).collect()
    s = ranks.agg(tie_correction(ranks)).first()[0] or 0.0
    pooled = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.var_pop("x") > 0, F.skewness("x")).alias("s"),
        F.when(F.var_pop("x") > 0, F.kurtosis("x")).alias("k"),
    )
    norm = pooled.select(k2_normality_p(F.col("n"), F.col("s"), F.col("k"))).first()[0]
    ranks.unpersist()
    values.unpersist()
    return summary, float(s), norm


def _levene(groups: list) -> tuple[float | None, int, int]:
    k = len(groups)
    n = sum(r["n"] for r in groups)
    if k < 2 or n <= k:
        return None, k - 1, n - k
    grand = sum(r["n"] * r["z_mean"] for r in groups) / n
    between = sum(r["n"] * (r["z_mean"] - grand) ** 2 for r in groups)
    within = sum(r["z_ss"] for r in groups)
    if within == 0:
        return None, k - 1, n - k
    return (n - k) / (k - 1) * between / within, k - 1, n - k


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    names = [p.strip().split(" ")[0] for p in schema.split(",")]
    return spark.createDataFrame([tuple(values[c] for c in names)], schema)


TWO_GROUP_COLUMNS = (
    "n1 bigint, n2 bigint, mean_1 double, mean_2 double, median_1 double, median_2 double, "
    "norm_p_1 double, norm_p_2 double, levene_w double, _lev_d1 double, _lev_d2 double, "
    "u_statistic double, _z double, _two_sided boolean, rank_biserial double"
)


def two_group_test(values: DataFrame, alternative: str = "greater") -> DataFrame:
    """Mann-Whitney U of group 1 against group 2 (asymptotic, tie- and
    continuity-corrected) with rank-biserial effect size, Levene's test and
    per-group normality. ``alternative`` is 'greater' or 'two-sided'."""
    spark = values.sparkSession
    summary, s, _ = _summaries(values)
    by = {r["g"]: r for r in summary}
    g1, g2 = by.get(1), by.get(2)
    n1 = g1["n"] if g1 else 0
    n2 = g2["n"] if g2 else 0
    w, d1, d2 = _levene([r for r in (g1, g2) if r])
    u = z = rb = None
    if n1 and n2:
        big_n = n1 + n2
        u = g1["rank_sum"] - n1 * (n1 + 1) / 2.0
        var = n1 * n2 / 12.0 * (big_n + 1 - s / (big_n * (big_n - 1)))
        stat = u if alternative == "greater" else max(u, n1 * n2 - u)
        z = (stat - n1 * n2 / 2.0 - 0.5) / math.sqrt(var) if var > 0 else None
        rb = 1 - 2 * u / (n1 * n2)
    row = {
        "n1": n1,
        "n2": n2,
        "mean_1": g1["mean"] if g1 else None,
        "mean_2": g2["mean"] if g2 else None,
        "median_1": g1["median"] if g1 else None,
        "median_2": g2["median"] if g2 else None,
        "norm_p_1": g1["norm_p"] if g1 else None,
        "norm_p_2": g2["norm_p"] if g2 else None,
        "levene_w": w,
        "_lev_d1": float(d1),
        "_lev_d2": float(d2),
        "u_statistic": u,
        "_z": z,
        "_two_sided": alternative != "greater",
        "rank_biserial": rb,
    }
    df = _one_row(spark, row, TWO_GROUP_COLUMNS)
    tail = special.normal_sf(F.col("_z"))
    p = F.when(F.col("_two_sided"), F.least(F.lit(1.0), 2.0 * tail)).otherwise(tail)
    return df.select(
        "n1",
        "n2",
        "mean_1",
        "mean_2",
        "median_1",
        "median_2",
        "norm_p_1",
        "norm_p_2",
        "levene_w",
        special.f_sf(F.col("levene_w"), F.col("_lev_d1"), F.col("_lev_d2")).alias("levene_p"),
        "u_statistic",
        p.alias("p_value"),
        "rank_biserial",
    )


K_GROUP_COLUMNS = (
    "n bigint, k bigint, h_statistic double, _dof double, epsilon_squared double, "
    "levene_w double, _lev_d1 double, _lev_d2 double, norm_p double"
)


def k_group_test(values: DataFrame) -> DataFrame:
    """Kruskal-Wallis H with tie correction and the epsilon-squared effect
    size (H - k + 1)/(N - k), Levene's test and pooled normality."""
    spark = values.sparkSession
    summary, s, norm = _summaries(values)
    k = len(summary)
    n = sum(r["n"] for r in summary)
    h = eps = None
    if k >= 2 and n > 1:
        raw = 12.0 / (n * (n + 1)) * sum(r["rank_sum"] ** 2 / r["n"] for r in summary) - 3 * (n + 1)
        corr = 1 - s / (n**3 - n)
        h = raw / corr if corr > 0 else None
        eps = (h - k + 1) / (n - k) if h is not None and n > k else None
    w, d1, d2 = _levene(summary)
    row = {
        "n": n,
        "k": k,
        "h_statistic": h,
        "_dof": float(k - 1),
        "epsilon_squared": eps,
        "levene_w": w,
        "_lev_d1": float(d1),
        "_lev_d2": float(d2),
        "norm_p": norm,
    }
    df = _one_row(spark, row, K_GROUP_COLUMNS)
    return df.select(
        "n",
        "k",
        "h_statistic",
        special.chi2_sf(F.col("h_statistic"), F.col("_dof")).alias("p_value"),
        "epsilon_squared",
        "levene_w",
        special.f_sf(F.col("levene_w"), F.col("_lev_d1"), F.col("_lev_d2")).alias("levene_p"),
        "norm_p",
    )


# --- cohorts ----------------------------------------------------------------


def weekend_price_groups(calendar: DataFrame) -> DataFrame:
    """Nightly prices of the cleaned calendar: Saturdays and Sundays (group 1)
    against the other days (group 2)."""
    weekend = F.dayofweek("date").isin(1, 7)
    return calendar.where("price IS NOT NULL AND date IS NOT NULL").select(
        F.when(weekend, 1).otherwise(2).alias("g"), F.col("price").alias("x")
    )


def priced(dim_listing: DataFrame) -> DataFrame:
    return dim_listing.where(F.col("has_price"))


def neighbourhood_prices(dim_listing: DataFrame, dim_nb: DataFrame) -> DataFrame:
    """(neighbourhood name, price) of priced listings with a neighbourhood."""
    nb = dim_nb.select("neighbourhood_id", "neighbourhood_name")
    return priced(dim_listing).join(nb, "neighbourhood_id").select(
        F.col("neighbourhood_name").alias("g"), F.col("price_base").alias("x")
    )


def min_group_filter(values: DataFrame, min_rows: int = 5) -> DataFrame:
    """Keep the rows of groups that have at least ``min_rows`` rows."""
    sizes = values.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    keep = sizes.where(F.col("_n") >= min_rows).select("g")
    return values.join(keep, "g", "left_semi")


def min_group_report(values: DataFrame, min_rows: int = 5) -> DataFrame:
    sizes = values.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    big = F.col("_n") >= min_rows
    return sizes.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("groups_before"),
        F.coalesce(F.sum(F.when(big, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count_if(big).alias("groups_after"),
    )


def group_size_summary(values: DataFrame, small: int = 5) -> DataFrame:
    """Distribution of group sizes and the number of groups under ``small``."""
    sizes = values.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile("_n", [0.25, 0.5, 0.75])
    return sizes.agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("_n").alias("mean"),
        F.stddev_samp("_n").alias("std"),
        F.min("_n").alias("min"),
        q.alias("_q"),
        F.max("_n").alias("max"),
        F.count_if(F.col("_n") < small).alias("groups_under_5"),
    ).select(
        "groups",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        "max",
        "groups_under_5",
    )


def room_type_price_groups(dim_listing: DataFrame) -> DataFrame:
    rt = F.col("room_type")
    g = F.when(rt == "entire home/apt", 1).when(rt == "private room", 2)
    return priced(dim_listing).select(g.alias("g"), F.col("price_base").alias("x")).where(
        F.col("g").isNotNull()
    )


def superhost_rating_groups(dim_listing: DataFrame) -> DataFrame:
    s = F.col("host_is_superhost")
    g = F.when(s == "t", 1).when(s == "f", 2)
    return dim_listing.where(F.col("rating_overall").isNotNull()).select(
        g.alias("g"), F.col("rating_overall").alias("x")
    ).where(F.col("g").isNotNull())


def review_count_price_groups(
    dim_listing: DataFrame, fact_reviews: DataFrame, threshold: int = 10
) -> DataFrame:
    """Priced listings split by more than ``threshold`` review rows; review
    rows are counted per listing before the join."""
    counts = fact_reviews.groupBy(F.col("listing_key").alias("_lk")).agg(
        F.count(F.lit(1)).alias("_rc")
    )
    joined = priced(dim_listing).join(counts, F.col("listing_key") == F.col("_lk"), "left")
    rc = F.coalesce(F.col("_rc"), F.lit(0))
    return joined.select(
        F.when(rc > threshold, 1).otherwise(2).alias("g"), F.col("price_base").alias("x")
    )


def category_counts(df: DataFrame, col: str = "room_type") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), col)
