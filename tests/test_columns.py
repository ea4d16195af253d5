"""Column rules against hand-computed expectations, with odd inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from staylens.functions import columns as c


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_price(spark):
    values = ["$1,250.00", "-$5", "CHF 120", "12d", "nan", None, "", " $3.5 ", "n/a", ".5"]
    assert _one(spark, values, c.clean_price) == [
        1250.0, -5.0, None, None, None, None, None, 3.5, None, 0.5,
    ]


def test_parse_iso_date(spark):
    values = ["2024-02-29", "2024-02-30", "2024-2-3", " 2024-02-03", None, "2026-12-20"]
    assert _one(spark, values, c.parse_iso_date) == [
        dt.date(2024, 2, 29), None, None, None, None, dt.date(2026, 12, 20),
    ]


def test_title_case_matches_python(spark):
    values = ["château-d'oex", "roche (vaud)", "1er étage", "  le  brassus\t", "ÉCLÉPENS", None, ""]
    expected = [v.strip().title() if v is not None else None for v in values]
    assert _one(spark, values, c.title_case) == expected


def test_normalize_text_strips_unicode_space(spark):
    values = [" Entire home/apt \t", "PRIVATE ROOM ", None]
    assert _one(spark, values, c.normalize_text) == ["entire home/apt", "private room", None]


def test_round_even_matches_numpy(spark):
    values = [0.125, 1.005, 2.675, 8.345, -0.125, 2.5, 3.5, None]
    got = _one(spark, values, lambda x: c.round_even(x, 2), "double")
    want = [None if v is None else float(np.round(v, 2)) for v in values]
    assert got == want
    assert _one(spark, [2.5, 3.5, -2.5], lambda x: c.round_even(x, 0), "double") == [2.0, 4.0, -2.0]


def test_tf_flag(spark):
    assert _one(spark, ["t", "f", "true", "", None, "T"], c.tf_flag) == [
        True, False, None, None, None, None,
    ]


def test_null_tokens_and_numbers(spark):
    values = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "", "x", "12"]
    kept = _one(spark, values, c.null_tokens)
    assert kept == [None] * 11 + ["x", "12"]
    assert _one(spark, ["12", "-3", "1.5", "9" * 30, None], c.parse_long) == [12, -3, None, None, None]


def test_date_key(spark):
    assert _one(spark, [dt.date(2024, 1, 5), None], c.date_key, "date") == [20240105, None]
