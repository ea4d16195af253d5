"""Streaming jobs fed in several files, with a restart between them; the
final tables must equal the batch rules. Rows are built here."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from staylens.plans import streams
from staylens.sources.tables import RawTables, warehouse_root
from staylens.streaming import jobs

REVIEW_SCHEMA = (
    "id long, listing_id long, date string, reviewer_id long, reviewer_name string, "
    "comments string, source_file string, ingested_at timestamp_ntz"
)
T0 = dt.datetime(2024, 1, 1)


def _review(i, date, day, comment="ok"):
    return (i, 1, date, 5, "Ann", comment, "reviews.csv.gz", T0 + dt.timedelta(days=day))


def _land(spark, folder, rows, name):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_review_ingest_restarts_without_loss_or_duplicates(spark):
    root = warehouse_root(spark, f"test-stream-{uuid.uuid4().hex}")
    src, table, cp = f"{root}/in", f"{root}/table", f"{root}/cp"
    schema = spark.createDataFrame([], REVIEW_SCHEMA).schema
    _land(spark, src, [_review(1, "2024-01-01", 0), _review(2, "2024-02-30", 0)], "part1")
    jobs.ingest_reviews_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    # a repeat a week later, a late old review and a new one
    _land(spark, src, [_review(1, "2024-01-01", 7, "again"), _review(3, "2019-05-05", 8), _review(4, "2024-03-01", 8)], "part2")
    jobs.ingest_reviews_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    got = {r["id"]: r for r in jobs.read_ingested_reviews(spark, table).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["comments"] == "ok" and got[2]["date"] is None
    assert got[3]["date"] == dt.date(2019, 5, 5)


def test_monthly_counts_count_each_review_once(spark):
    root = warehouse_root(spark, f"test-stream-{uuid.uuid4().hex}")
    src, table, cp = f"{root}/in", f"{root}/table", f"{root}/cp"
    schema = spark.createDataFrame([], REVIEW_SCHEMA).schema
    _land(spark, src, [_review(1, "2024-01-01", 0), _review(2, "2024-01-09", 0)], "part1")
    jobs.monthly_review_counts_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    _land(spark, src, [_review(1, "2024-01-01", 7), _review(3, "2023-12-31", 9), _review(4, None, 9)], "part2")
    jobs.monthly_review_counts_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    got = {(r["year"], r["month"]): r["review_count"] for r in jobs.read_monthly_counts(spark, table).collect()}
    assert got == {(2024, 1): 2, (2023, 12): 1}


def test_occupancy_stream_equals_batch(spark):
    root = warehouse_root(spark, f"test-stream-{uuid.uuid4().hex}")
    src, table, cp = f"{root}/in", f"{root}/table", f"{root}/cp"
    schema_ddl = "listing_id long, date string, available string"
    part1 = [(1, "2024-01-01", "t"), (1, "2024-01-02", "f"), (2, "2024-01-01", "")]
    part2 = [(1, "2024-01-03", "f"), (2, "2024-01-02", "f"), (1, "2023-12-31", None)]
    spark.createDataFrame(part1, schema_ddl).write.parquet(f"{src}/p1")
    schema = spark.createDataFrame([], schema_ddl).schema
    jobs.occupancy_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    spark.createDataFrame(part2, schema_ddl).write.parquet(f"{src}/p2")
    jobs.occupancy_stream(jobs.file_stream(spark, src, schema, "*.parquet"), table, cp)
    got = {r["listing_id"]: (r["days_tracked"], r["days_booked"], r["occupancy_rate_calc"]) for r in jobs.read_occupancy(spark, table).collect()}
    assert got == {1: (3, 2, 0.6667), 2: (1, 1, 1.0)}


def test_listing_upsert_is_idempotent_and_order_free(spark):
    ddl = "id long, name string, price string, latitude double, longitude double, ingested_at timestamp_ntz"
    old = [(1, "a", "$10", 46.5, 6.5, T0), (2, "b", "$20", 46.5, 6.5, T0)]
    new = [(1, "a2", "$11", 46.5, 6.5, T0 + dt.timedelta(days=1))]
    results = []
    for order in ((old, new), (new, old), (old, new, new, old)):
        table = warehouse_root(spark, f"test-upsert-{uuid.uuid4().hex}")
        for batch, rows in enumerate(order):
            for _ in range(1 + batch % 2):  # every other batch is merged twice
                jobs.upsert_listings(spark.createDataFrame(rows, ddl), table, batch)
        assert spark.read.parquet(table).count() == sum(map(len, order))
        results.append(sorted((r["id"], r["name"], r["price_clean"]) for r in jobs.read_current_listings(spark, table).collect()))
    assert results[0] == results[1] == results[2] == [(1, "a2", 11.0), (2, "b", 20.0)]


def test_a_job_started_again_goes_on_from_its_checkpoint(spark, sf0001, monkeypatch):
    """Stopped in its first batch, then run to the end, then run once more."""
    batches, write = [], jobs.write_batch

    def stopping(rows, path, number):
        write(rows, path, number)
        batches.append(number)
        if len(batches) == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_batch", stopping)
    monkeypatch.setattr(streams, "warehouse_root", lambda spark, sub, run=uuid.uuid4().hex: warehouse_root(spark, f"{run}/{sub}"))
    with pytest.raises(Exception, match="stopped"):
        streams.stream_monthly_review_counts(spark, sf0001)
    whole = sorted(streams.stream_monthly_review_counts(spark, sf0001).collect())
    assert batches == [0, 0]
    assert sorted(streams.stream_monthly_review_counts(spark, sf0001).collect()) == whole
    assert batches == [0, 0]
    ids = {(r["id"], r["date"][:7]) for r in RawTables(spark, sf0001).reviews.where("to_date(date) is not null").collect()}
    assert sum(r["review_count"] for r in whole) == len(ids)
