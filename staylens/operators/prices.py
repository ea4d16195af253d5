"""Nightly prices estimated from a listing's other attributes.

Listings are dealt into folds by their id, and each fold's estimates come from
models that saw only the other folds: a price never enters its own estimate. Prices
are modelled as logarithms around the median of the listing's room type, where
extreme ones are pulled in, by a linear regression on capacity, host, reviews and
the usual deviation of the neighbourhood.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import nan_to_null
from staylens.sources.tables import cut_lineage

FOLDS = 5
REACH = 1.5  # how far an estimate may lie from its room type's median, as a logarithm
RIDGE = 100  # listings at which an attribute's weight is halved
STEADY = 25  # listings at which a neighbourhood's own deviation weighs half
AMOUNTS = ["accommodates", "bedrooms", "beds", "minimum_nights", "number_of_reviews", "availability_365", "review_scores_rating"]
FLAGS = {"superhost": ("host_is_superhost", "t"), "shared_bath": ("bathrooms_text", "%shared%"), "entire": ("property_type", "%entire%")}


def _within_reach(c: Column) -> Column:
    return F.greatest(F.lit(-REACH), F.least(F.lit(REACH), c))


def _prepared(listings: DataFrame) -> DataFrame:
    """Features and, for every fold, the median of the room type (``centre``) and
    the deviation of the neighbourhood (``place``) without that fold's prices."""
    price = F.col("price_clean")
    known = (price > 0) & (price < float("inf"))
    amount = lambda c: F.log1p(F.greatest(F.coalesce(nan_to_null(F.col(c).try_cast("double")), F.lit(0.0)), F.lit(0.0)))
    rows = listings.select(
        "id",
        "price_clean",
        F.when(known, F.ln(price)).alias("log_price"),
        F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.coalesce("room_type", F.lit("")).alias("room"),
        F.coalesce("neighbourhood_cleansed", F.lit("")).alias("area"),
        *(amount(c).alias(c) for c in AMOUNTS),
        *(F.coalesce(F.lower(c).like(p), F.lit(False)).cast("double").alias(n) for n, (c, p) in FLAGS.items()),
    )
    rows = cut_lineage(rows)
    others = lambda f, c: F.when(F.col("fold") != f, c)
    median = lambda f: F.percentile_approx(others(f, F.col("log_price")), 0.5, 10000)
    rooms = rows.groupBy("room").agg(*(median(f).alias(f"room_{f}") for f in range(FOLDS)))
    overall = rows.agg(*(median(f) for f in range(FOLDS))).first()
    centred = rows.join(rooms, "room")
    centred = centred.select(*rows.columns, *(F.coalesce(f"room_{f}", F.lit(overall[f]).cast("double")).alias(f"centre_{f}") for f in range(FOLDS)))
    off = lambda f: others(f, _within_reach(F.col("log_price") - F.col(f"centre_{f}")))
    areas = centred.groupBy("area").agg(*((F.coalesce(F.sum(off(f)), F.lit(0.0)) / (F.count(off(f)) + STEADY)).alias(f"place_{f}") for f in range(FOLDS)))
    return cut_lineage(centred.join(areas, "area"))


def price_estimates(listings: DataFrame) -> DataFrame:
    """``id``, ``price_clean`` and ``estimated_price`` of cleaned listings, one row
    an id. Listings with a positive price are the examples. The estimate is null
    only if no other listing has one."""
    rows = _prepared(listings)
    prices = rows.where(F.col("log_price").isNotNull())
    exact = F.col("log_price").cast("decimal(20,12)")  # sums without rounding, so that one's own price can be taken out again
    total, count = prices.agg(F.sum(exact), F.count("*")).first()
    own = F.coalesce(exact, F.lit(0).cast("decimal(20,12)"))
    rest = F.lit(count) - F.col("log_price").isNotNull().cast("long")
    plain = F.when(rest > 0, (F.lit(total) - own).cast("double") / rest)

    parts = []
    for f in range(FOLDS):
        seen = prices.where(F.col("fold") != f)
        judged = rows.where(F.col("fold") == f)
        if seen.isEmpty():  # every price lies in this fold: the mean of all others must do
            parts.append(judged.select("id", "price_clean", F.exp(plain).alias("estimated_price")))
            continue
        features = VectorAssembler(inputCols=[f"place_{f}", *AMOUNTS, *FLAGS], outputCol="features")
        target = _within_reach(F.col("log_price") - F.col(f"centre_{f}"))
        learner = LinearRegression(labelCol="target", solver="normal", regParam=RIDGE / max(seen.count(), 1))
        model = learner.fit(features.transform(seen.withColumn("target", target)).select("features", "target"))
        off = sum((F.lit(float(w)) * vector_to_array("features")[i] for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
        estimate = F.exp(F.col(f"centre_{f}") + _within_reach(off))
        parts.append(features.transform(judged).select("id", "price_clean", estimate.alias("estimated_price")))
    return reduce(DataFrame.unionByName, parts)
