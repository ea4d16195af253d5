"""Stays, listing versions, review languages, sentiment per neighbourhood and
replaced tables on rows built here, and the SQL of the jobs on the samples."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from staylens.operators import history, stats
from staylens.plans import history as jobs
from staylens.sources.tables import TableStore, warehouse_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.booked_stays, jobs.BOOKED_STAYS_SQL), (jobs.listing_history, jobs.LISTING_HISTORY_SQL)],
    ids=["stays", "versions"],
)
def test_matches_expected_sql(spark, sample_root, job, sql):
    assert_same_rows(job(spark, sample_root), sample_root, sql)


def test_stays_end_at_free_unknown_and_missing_days(spark):
    day = lambda n: dt.date(2026, 12, 29) + dt.timedelta(n)
    rows = [(1, day(i), False) for i in (0, 1, 2, 3, 5, 6, 8)]
    rows += [(1, day(2), None), (1, day(6), True), (1, day(7), None), (1, None, False), (2, day(0), True)]
    df = spark.createDataFrame(rows, "listing_id long, date date, available boolean")
    got = sorted(tuple(r) for r in history.booked_stays(df).collect())
    assert got == [(1, day(0), day(3), 4), (1, day(5), day(5), 1), (1, day(8), day(8), 1)]


def test_weekend_groups(spark):
    df = spark.createDataFrame([("2026-12-19", 5.0), ("2026-12-20", 6.0), ("2026-12-21", 7.0), ("2026-12-22", None)], "date string, price double")
    got = stats.weekend_price_groups(df.withColumn("date", F.col("date").cast("date"))).collect()
    assert sorted(map(tuple, got)) == [(1, 5.0), (1, 6.0), (2, 7.0)]


def test_replacing_a_table_keeps_earlier_results_readable(spark):
    store = TableStore(spark, warehouse_root(spark, f"test-{uuid.uuid4().hex}"))
    first = store.write(spark.range(3), "numbers")
    store.write(first.union(first), "numbers")  # built from the version it replaces
    assert first.count() == 3 and store.read("numbers").count() == 6
