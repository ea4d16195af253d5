"""Review text cleaning, snippets and sentiment arithmetic on rows built
here (the review texts are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators import market


def _dated(spark, comments):
    rows = [(i, 1, dt.date(2024, 1, 1), c) for i, c in enumerate(comments)]
    return spark.createDataFrame(rows, "review_id long, listing_key long, review_date date, comments string")


def test_snippet(spark):
    long = "word " * 100
    df = spark.createDataFrame([("a<br>b<br />c<br/>d",), (long,), (None,)], "c string")
    got = [r[0] for r in df.select(market.review_snippet(F.col("c"))).collect()]
    assert got[0] == "a\n\nb\n\nc\n\nd"
    assert got[1] == long[:280] + "…"
    assert got[2] is None
