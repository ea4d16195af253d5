"""The rebuild of all cities: against pandas, and stopped after every step."""

from __future__ import annotations

import csv
import gzip
import io
import re
import uuid
from collections import defaultdict

import pandas as pd
import pytest

from staylens.plans import cities
from staylens.sources.tables import TableStore, warehouse_root

FILES = {"listings.csv.gz": "listings", "reviews.csv.gz": "reviews", "calendar.csv.gz": "calendar_days"}
MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def new_store(spark):
    return TableStore(spark, warehouse_root(spark, f"test-cities-{uuid.uuid4().hex}"))


def price(text):
    text = re.sub("[$,]", "", text or "").strip()
    return float(text) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None


def day(text):
    stamp = pd.to_datetime(text, format="%Y-%m-%d", errors="coerce") if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else pd.NaT
    return None if pd.isna(stamp) else stamp.date()


def expected(root):
    """City by city, from the files and tables themselves."""
    rows = {t: [(None, r) for r in pd.read_parquet(f"{root}/{t}.parquet").astype(object).where(lambda d: d.notna(), None).to_dict("records")] for t in FILES.values()}
    seen = set()
    for f in pd.read_parquet(f"{root}/landed_files.parquet").sort_values("path").itertuples():
        if f.file_name not in FILES or (f.city, f.file_name, f.content) in seen:
            continue
        try:
            text = gzip.decompress(f.content).decode("utf-8-sig")
            records = list(csv.DictReader(io.StringIO(text, newline=""), strict=True))
        except (OSError, EOFError, csv.Error):
            continue
        seen.add((f.city, f.file_name, f.content))
        rows[FILES[f.file_name]] += [(f.city, {k: None if v in MISSING else v for k, v in r.items()}) for r in records]
    out = defaultdict(lambda: {"listings": 0, "reviews": 0, "prices": [], "dates": [], "free": []})
    for city, r in rows["listings"]:
        out[city]["listings"] += 1
        out[city]["prices"].append(price(r.get("price")))
    for city, r in rows["reviews"]:
        out[city]["reviews"] += 1
        out[city]["dates"].append(day(r.get("date")))
    for city, r in rows["calendar_days"]:
        out[city]["free"].append(r.get("available"))
    result = {}
    for city, c in out.items():
        prices, dates = ([x for x in c[k] if x is not None] for k in ("prices", "dates"))
        tracked, booked = sum(a in ("t", "f") for a in c["free"]), c["free"].count("f")
        mean = pytest.approx(sum(prices) / len(prices)) if prices else None
        result[city] = (c["listings"], c["reviews"], mean, max(dates, default=None), tracked, booked, pytest.approx(booked / tracked) if tracked else None)
    return result


COLUMNS = ["listings", "reviews", "mean_price", "last_review_date", "days_tracked", "days_booked", "occupancy_rate"]


def test_cities_equal_their_files(spark, sample_root):
    found = {r["city"]: tuple(r[c] for c in COLUMNS) for r in cities.city_market_rebuild(spark, sample_root).collect()}
    assert len(found) > 1
    assert found == expected(sample_root)


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    """Made-up tables: two cities, one broken file, one that landed twice."""
    root = str(tmp_path_factory.mktemp("few"))
    listing = b"id,name,price,host_id\n1,a,$10.00,5\n2,b,$30.00,5\n"
    calendar = b"listing_id,date,available\n1,2026-01-01,t\n1,2026-01-02,f\n"
    review = b"listing_id,id,date,comments\n1,7,2026-01-03,fine\n"
    files = [
        ("007", "1/listings.csv.gz", gzip.compress(listing, mtime=0)),
        ("007", "2/listings.csv.gz", gzip.compress(listing, mtime=0)),
        ("007", "1/calendar.csv.gz", gzip.compress(calendar, mtime=0)),
        ("b c", "1/reviews.csv.gz", gzip.compress(review, mtime=0)),
        ("b c", "1/calendar.csv.gz", gzip.compress(calendar, mtime=0)[:30]),
    ]
    rows = [(i, c, f"raw/{c}/{p}", p[2:], data) for i, (c, p, data) in enumerate(files)]
    spark.createDataFrame(rows, "file_id long, city string, path string, file_name string, content binary").write.parquet(f"{root}/landed_files.parquet")
    return root


WANTED = {"007": (2, 0, 20.0, None, 2, 1, 0.5), "b c": (0, 1, None, "2026-01-03", 0, 0, None)}
