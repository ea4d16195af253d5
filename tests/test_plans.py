"""Physical-plan properties that matter at scale, and results that must not
depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.plans import build, dashboard, inference


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_keys_are_numbered_range_by_range(spark, sf0001):
    from staylens.plans.context import RentalJobs

    # Several tasks share the numbering, each with one unbroken range of keys.
    facts = RentalJobs(spark, sf0001).fact_calendar.withColumn("part", F.spark_partition_id())
    parts = facts.groupBy("part").agg(
        F.count("*").alias("n"), F.min("calendar_key").alias("lo"), F.max("calendar_key").alias("hi")
    ).collect()
    assert len(parts) > 1
    assert all(r["hi"] - r["lo"] + 1 == r["n"] for r in parts)


def test_scans_are_pruned(spark, sf0001):
    df = dashboard.top_neighbourhoods(spark, sf0001)
    df.collect()
    plan = _plan(df)
    # only the columns the query needs are read, and the unused review and
    # calendar statistics joins are removed from the plan
    wanted = "struct<neighbourhood_cleansed:string,latitude:double,longitude:double,price:string,review_scores_rating:double>"
    assert wanted in plan
    assert "calendar_days" not in plan and "reviews.parquet" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = (
                sorted(build.fact_calendar(spark, sf0001).collect()),
                sorted(inference.h4_neighbourhood_price(spark, sf0001).collect()),
            )
        assert out["3"] == out["11"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
