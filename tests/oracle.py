"""Compare a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

RAW = [
    "listings",
    "listings_summary",
    "calendar_days",
    "reviews",
    "neighbourhoods",
    "neighbourhood_geojson",
    "landed_files",
    "ingest_ledger",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9):
    cols_s = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols_s) for r in spark_df.collect()]
    cols_d, rows = duckdb_rows(root, sql)
    idx = {c: i for i, c in enumerate(cols_d)}
    missing = [c for c in cols_s if c not in idx]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    want = [tuple(_norm(r[idx[c]]) for c in cols_s) for r in rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        for c, a, b in zip(cols_s, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{c}: {a} != {b}\n{g}\n{w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r}\n{g}\n{w}"
