"""Profiles, inventories and quality checks against pandas computations
on the smallest sample and on rows built here."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from staylens.sources import catalog


def _pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_catalog_and_sample(spark, sf0001):
    tables = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in ["neighbourhoods", "reviews"]}
    inv = catalog.catalog_inventory(spark, tables).collect()
    pdf = _pdf(sf0001, "neighbourhoods")
    nb = [r for r in inv if r["table_name"] == "neighbourhoods"]
    assert [r["column_name"] for r in nb] == list(pdf.columns)
    assert all(r["row_count"] == len(pdf) for r in nb)
    sample = [r for r in catalog.table_sample(tables).collect() if r["table_name"] == "neighbourhoods"]
    least = pdf.sort_values(list(pdf.columns), na_position="first").iloc[0]
    assert sample[1]["value"] == least["neighbourhood"]
    assert (sample[0]["value"] is None) == (least["neighbourhood_group"] is None or (isinstance(least["neighbourhood_group"], float) and math.isnan(least["neighbourhood_group"])))
