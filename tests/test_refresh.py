"""A whole refresh: landed rows reach the tables, and published copies are counted."""

from __future__ import annotations

import uuid
from staylens.sources.tables import TableStore, warehouse_root


def new_store(spark):
    return TableStore(spark, warehouse_root(spark, f"test-refresh-{uuid.uuid4().hex}"))


def test_reports_are_written_with_headers(spark):
    store = new_store(spark)
    assert store.write_report(spark.sql("select 1 as a, 'x,\"y' as b"), "made") == 1
    read = spark.read.option("header", True).csv(store.location("reports/made"))
    assert [r.asDict() for r in read.collect()] == [{"a": "1", "b": 'x,"y'}]
