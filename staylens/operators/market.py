"""Market analytics over the enriched listings: the filter, the facet lists
and every table behind the dashboard's charts.

Each function takes the valid (optionally filtered) listings as a DataFrame
and returns a small result DataFrame; histograms and box plots aggregate on
the executors instead of shipping individual prices to a client.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import round_even, rounded_mean

# Dashboard constants: price ceiling of the price charts, number of points on
# the map and the scatter, and the size of the top lists.
PRICE_CEILING = 2000
MAP_POINTS = 5000
SCATTER_POINTS = 3000
TOP_N = 15
SNIPPET_CHARS = 280

FACETS = {
    "region": "neighbourhood_group_cleansed",
    "neighbourhood": "neighbourhood_cleansed",
    "room_type": "room_type",
    "property_type": "property_type",
}


def valid_listings(master: DataFrame) -> DataFrame:
    """Rows whose invalid flag is not true (null flags pass)."""
    return master.where(~F.col("flag_invalid").eqNullSafe(F.lit(True)))


# --- filter -----------------------------------------------------------------


@dataclass
class ListingSelection:
    """One set of dashboard filter choices.

    A list narrows its facet only when it is a non-empty proper subset of the
    offered values; an empty or complete list adds nothing, so listings with a
    null value stay. Ranges are inclusive and let nulls through; ``None``
    means no range clause. ``host_type`` is 't', 'f' or 'all'.
    """

    regions: Sequence[str] = field(default_factory=list)
    neighbourhoods: Sequence[str] = field(default_factory=list)
    room_types: Sequence[str] = field(default_factory=lambda: ["entire home/apt", "private room"])
    property_types: Sequence[str] = field(default_factory=list)
    host_type: str = "t"
    price: tuple[float, float] | None = (50, 300)
    rating: tuple[float, float] | None = (4.5, 5)
    accommodates: tuple[float, float] | None = (2, 4)


def _chosen(sel: ListingSelection) -> dict[str, list[str]]:
    lists = {
        "region": sel.regions,
        "neighbourhood": sel.neighbourhoods,
        "room_type": sel.room_types,
        "property_type": sel.property_types,
    }
    return {facet: sorted(set(values)) for facet, values in lists.items() if values}


def narrowing_facets(valid: DataFrame, sel: ListingSelection) -> set[str]:
    """The facets whose chosen values are all offered, but not all that are. One scan
    tells, and no more than the chosen values is held of any facet."""
    chosen = _chosen(sel)
    if not chosen:
        return set()
    tests = []
    for facet, values in chosen.items():
        c = F.col(FACETS[facet])
        offered = F.size(F.collect_set(F.when(c.isin(values), c))) == len(values)
        tests.append((offered & F.coalesce(F.bool_or(~c.isin(values)), F.lit(False))).alias(facet))
    found = valid.agg(*tests).first()
    return {facet for facet in chosen if found[facet]}


def selection_predicate(sel: ListingSelection, narrowing: set[str]) -> Column:
    clauses = [F.col(FACETS[facet]).isin(values) for facet, values in _chosen(sel).items() if facet in narrowing]
    if sel.host_type in ("t", "f"):
        clauses.append(F.col("host_is_superhost") == F.lit(sel.host_type))
    for col, rng in (
        ("price_clean", sel.price),
        ("review_scores_rating", sel.rating),
        ("accommodates", sel.accommodates),
    ):
        if rng is not None:
            c = F.col(col)
            clauses.append(c.isNull() | c.between(F.lit(rng[0]), F.lit(rng[1])))
    pred = F.lit(True)
    for c in clauses:
        pred = pred & c
    return pred


def listing_filter(valid: DataFrame, sel: ListingSelection | None = None) -> DataFrame:
    """Valid listings passing every clause of the selection."""
    sel = sel or ListingSelection()
    return valid.where(selection_predicate(sel, narrowing_facets(valid, sel)))


# --- facets and bounds ------------------------------------------------------


def filter_options(valid: DataFrame) -> DataFrame:
    """Distinct non-null values of the four facets."""
    values = F.array(*(F.struct(F.lit(facet).alias("facet"), F.col(c).alias("value")) for facet, c in FACETS.items()))
    return valid.select(F.inline(values)).where(F.col("value").isNotNull()).distinct()


def filter_bounds(valid: DataFrame) -> DataFrame:
    return valid.agg(
        F.min("price_clean").alias("price_min"),
        F.max("price_clean").alias("price_max"),
        F.min("review_scores_rating").alias("rating_min"),
        F.max("review_scores_rating").alias("rating_max"),
        F.min("accommodates").alias("accommodates_min"),
        F.max("accommodates").alias("accommodates_max"),
    )


def cascading_options(valid: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Neighbourhoods offered once districts are chosen. ``None`` picks the two
    least districts; an empty list means every district."""
    nb, grp = FACETS["neighbourhood"], FACETS["region"]
    rows = valid.where(F.col(nb).isNotNull())
    if regions is None:
        chosen = (
            valid.select(grp).where(F.col(grp).isNotNull()).distinct().orderBy(grp).limit(2)
        )
        rows = rows.join(chosen, grp, "left_semi")
    elif regions:
        rows = rows.where(F.col(grp).isin(list(regions)))
    return rows.select(F.col(nb).alias("neighbourhood")).distinct()


# --- headline figures and breakdowns ---------------------------------------


def market_kpis(m: DataFrame) -> DataFrame:
    return m.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price_clean").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.try_divide(
            F.count_if(F.col("host_is_superhost") == "t").cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias("superhost_share"),
        F.sum("revenue_estimate_calc").alias("total_revenue"),
        F.avg("occupancy_rate_calc").alias("avg_occupancy"),
    )


def room_type_mix(m: DataFrame) -> DataFrame:
    counts = m.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the grouped result only (one row per room type).
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total).orderBy(F.desc("n"), "room_type")


def map_points(m: DataFrame, limit: int = MAP_POINTS) -> DataFrame:
    cols = [
        "id",
        "latitude",
        "longitude",
        "price_clean",
        "review_scores_rating",
        "name",
        "room_type",
        "neighbourhood_cleansed",
    ]
    located = m.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(limit)


def _group_means(m: DataFrame, key: str, alias: str) -> DataFrame:
    return m.groupBy(F.col(key).alias(alias)).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_clean").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
    )


def top_neighbourhoods(m: DataFrame, n: int = TOP_N) -> DataFrame:
    return (
        _group_means(m, "neighbourhood_cleansed", "neighbourhood")
        .orderBy(F.desc("listings"), F.col("neighbourhood").asc_nulls_last())
        .limit(n)
    )


def region_summary(m: DataFrame) -> DataFrame:
    return _group_means(m, "neighbourhood_group_cleansed", "region").orderBy(
        F.desc("listings"), F.col("region").asc_nulls_last()
    )


def neighbourhood_detail(m: DataFrame) -> DataFrame:
    return m.groupBy(
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("neighbourhood_group_cleansed").alias("region"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        rounded_mean("price_clean", 0).alias("avg_price"),
        rounded_mean("review_scores_rating", 2).alias("avg_rating"),
        round_even(
            F.count_if(F.col("host_is_superhost") == "t") * 100.0 / F.count(F.lit(1)), 0
        ).alias("superhost_pct"),
    )


def price_by_capacity(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("price_clean").isNotNull())
        .groupBy("accommodates")
        .agg(F.avg("price_clean").alias("avg_price"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("accommodates").asc_nulls_first())
    )


def price_rating_points(m: DataFrame, limit: int = SCATTER_POINTS) -> DataFrame:
    rows = m.where(
        F.col("review_scores_rating").isNotNull()
        & F.col("price_clean").isNotNull()
        & (F.col("price_clean") < PRICE_CEILING)
    )
    cols = ["id", "price_clean", "review_scores_rating", "room_type"]
    return (
        rows.select("id", "review_scores_rating", "price_clean", "room_type")
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        .limit(limit)
    )


def review_subscores(m: DataFrame) -> DataFrame:
    cats = ["Accuracy", "Cleanliness", "Checkin", "Communication", "Location", "Value"]
    means = m.agg(*[F.avg(f"review_scores_{c.lower()}").alias(c) for c in cats])
    return means.unpivot([], cats, "category", "score")


def host_type_comparison(m: DataFrame) -> DataFrame:
    rows = m.where(F.col("host_is_superhost").isin("t", "f"))
    label = F.when(F.col("host_is_superhost") == "t", "Superhost").otherwise("Regular host")
    return rows.groupBy(label.alias("host_type")).agg(
        F.count(F.lit(1)).alias("listings"),
        rounded_mean("price_clean", 2).alias("avg_price"),
        rounded_mean("review_scores_rating", 2).alias("avg_rating"),
        rounded_mean("number_of_reviews", 2).alias("avg_reviews"),
        rounded_mean("host_tenure_years", 2).alias("avg_tenure"),
    )


def top_hosts(m: DataFrame, n: int = TOP_N, key: str = "host_name") -> DataFrame:
    """Top hosts by listing count; by default hosts sharing a name merge."""
    return (
        m.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price_clean").alias("avg_price"))
        .orderBy(F.desc("listings"), F.col(key).asc())
        .limit(n)
    )


def host_concentration(m: DataFrame) -> DataFrame:
    """Per district (null as a group): listings, distinct hosts, the largest
    host's share of listings and the Herfindahl index of host shares.
    Listings are counted per (district, host) first, then per district."""
    per_host = m.groupBy(
        F.col("neighbourhood_group_cleansed").alias("region"), "host_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n")
    return per_host.groupBy("region").agg(
        total.alias("listings"),
        F.count(F.lit(1)).alias("hosts"),
        (F.max("_n") / total).alias("top_host_share"),
        (F.sum(F.col("_n") * F.col("_n")) / (total * total)).alias("hhi"),
    )


# --- distributions ----------------------------------------------------------


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Exactly ``bins`` equal-width bins from the least to the greatest value.

    The maximum goes to the last bin and, if every value is equal, all fall
    in bin 1. Empty bins appear with n = 0. Only the two bounds reach the
    driver; counting happens on the executors.
    """
    spark = values.sparkSession
    x = F.col(col).cast("double")
    vals = values.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    lo, hi = vals.agg(F.min("_x"), F.max("_x")).first()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select(
            "bin",
            F.lit(None).cast("double").alias("bin_start"),
            F.lit(None).cast("double").alias("bin_end"),
            F.lit(0).cast("bigint").alias("n"),
        )
    width = (hi - lo) / bins
    if hi > lo:
        raw = F.floor((F.col("_x") - F.lit(lo)) / F.lit(hi - lo) * bins) + 1
        b = F.least(raw, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def price_histogram(m: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(m.where(F.col("price_clean") < PRICE_CEILING), "price_clean", bins)


def availability_histogram(m: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(m, "availability_365", bins)


def occupancy_histogram(m: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(m, "occupancy_rate_calc", bins)


def price_box_by_room_type(m: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values
    within 1.5 IQR and the outliers beyond them, per room type."""
    vals = m.where(F.col("price_clean").isNotNull() & (F.col("price_clean") < PRICE_CEILING))
    vals = vals.select("room_type", F.col("price_clean").alias("x"))
    q = vals.groupBy("room_type").agg(
        F.percentile("x", [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    q = q.select(
        F.col("room_type").alias("_rt"),
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # One stats row per room type: a small, bounded side to broadcast.
    joined = vals.join(F.broadcast(q), vals["room_type"].eqNullSafe(q["_rt"]))
    return joined.groupBy("room_type", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo_fence) | (F.col("x") > hi_fence)).alias("outlier_count"),
    )


# --- trends over the facts --------------------------------------------------


def _listing_multiplicity(m: DataFrame) -> DataFrame:
    """How many times each listing id occurs among the chosen rows."""
    return m.groupBy(F.col("id").alias("_lid")).agg(F.count(F.lit(1)).alias("_mult"))


def _month() -> list[Column]:
    """Year and month from the date key, which is the date's own digits."""
    return [F.expr("date_id div 10000").cast("int").alias("year"), F.expr("date_id div 100 % 100").cast("int").alias("month")]


def availability_trend(fact_cal: DataFrame, m: DataFrame) -> DataFrame:
    """Monthly share of available days for the chosen listings.

    Calendar rows are first reduced to (listing, month) counts map-side, then
    joined to the chosen listings with their multiplicity, so neither the raw
    facts nor a hot listing go through the join.
    """
    per_listing = (
        fact_cal.where(F.col("date_id").isNotNull())
        .groupBy("listing_key", *_month())
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("is_available") == F.lit(True)).alias("_avail"),
        )
    )
    joined = per_listing.join(_listing_multiplicity(m), F.col("listing_key") == F.col("_lid"))
    out = joined.groupBy("year", "month").agg(
        F.sum(F.col("_n") * F.col("_mult")).alias("n"),
        F.sum(F.col("_avail") * F.col("_mult")).alias("_a"),
    )
    out = out.withColumn("month_name", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"))
    return out.select(
        "year",
        "month",
        "month_name",
        (F.col("_a") / F.col("n")).alias("availability_rate"),
        "n",
        F.concat_ws(" ", F.substring("month_name", 1, 3), F.col("year").cast("string")).alias(
            "period"
        ),
    ).orderBy("year", "month")


def calendar_price_trend(calendar_clean: DataFrame, m: DataFrame) -> DataFrame:
    """Per calendar month of the chosen listings: mean nightly price and
    adjusted price over the calendar days that carry one, and the number of
    such days. Calendar rows are reduced to (listing, month) sums map-side
    and joined to the listings' multiplicities, like the availability trend."""
    d = F.col("date")
    per_listing = (
        calendar_clean.where(d.isNotNull())
        .groupBy("listing_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.sum("price").alias("_p"),
            F.count("price").alias("_pn"),
            F.sum("adjusted_price").alias("_a"),
            F.count("adjusted_price").alias("_an"),
        )
    )
    joined = per_listing.join(_listing_multiplicity(m), F.col("listing_id") == F.col("_lid"))
    out = joined.groupBy("year", "month").agg(
        F.sum(F.col("_p") * F.col("_mult")).alias("_p"),
        F.sum(F.col("_pn") * F.col("_mult")).alias("priced_days"),
        F.sum(F.col("_a") * F.col("_mult")).alias("_a"),
        F.sum(F.col("_an") * F.col("_mult")).alias("_an"),
    )
    return out.select(
        "year",
        "month",
        F.try_divide(F.col("_p"), F.col("priced_days").cast("double")).alias("avg_price"),
        F.try_divide(F.col("_a"), F.col("_an").cast("double")).alias("avg_adjusted_price"),
        "priced_days",
    ).orderBy("year", "month")


def review_trend(fact_rev: DataFrame, m: DataFrame) -> DataFrame:
    """Reviews per month for the chosen listings; empty months are absent."""
    per_listing = (
        fact_rev.where(F.col("date_id").isNotNull())
        .groupBy("listing_key", *_month())
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_listing.join(_listing_multiplicity(m), F.col("listing_key") == F.col("_lid"))
    out = joined.groupBy("year", "month").agg(
        F.sum(F.col("_n") * F.col("_mult")).alias("review_count")
    )
    return out.select(
        "year", "month", "review_count", F.make_date("year", "month", F.lit(1)).alias("period")
    ).orderBy("year", "month")


def review_snippet(c: Column, limit: int = SNIPPET_CHARS) -> Column:
    """Line breaks written as ``<br>`` variants become two newlines; text
    longer than ``limit`` code points is cut and ends with an ellipsis."""
    t = F.regexp_replace(c, r"(?U)<br\s*/?>", "\n\n")
    return F.when(F.length(t) > limit, F.concat(F.substring(t, 1, limit), F.lit("…"))).otherwise(t)


def recent_reviews(rev_text: DataFrame, m: DataFrame, n: int = 10) -> DataFrame:
    """The latest review snippets of the chosen listings (unknown dates first,
    as a database sorting descending would put them).

    The top keys are found first on key columns only (a distributed top-k),
    so comment texts are read back for at most ``n`` review keys instead of
    being shuffled for every review."""
    order = [F.col("date_id").desc_nulls_first(), F.col("review_key").asc()]
    ids = m.select(F.col("id").alias("listing_key")).distinct()
    keys = rev_text.select("review_key", "listing_key", "date_id").join(ids, "listing_key", "left_semi")
    top_keys = keys.orderBy(*order).limit(n).select("review_key", "listing_key").distinct()
    # At most n keys: a bounded broadcast.
    candidates = rev_text.join(F.broadcast(top_keys), ["review_key", "listing_key"])
    lst = m.select(
        F.col("id").alias("_lid"),
        F.col("name").alias("listing_name"),
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
    )
    joined = candidates.join(lst, F.col("listing_key") == F.col("_lid"))
    top = joined.orderBy(*order).limit(n)
    return top.select(
        "review_key",
        "date_id",
        "listing_name",
        "neighbourhood",
        review_snippet(F.col("comments")).alias("snippet"),
    )
