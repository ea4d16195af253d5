"""Cleaning stage: raw tables to ``*_clean`` tables.

Each cleaner is a ``DataFrame -> DataFrame`` function that keeps every input
row (repeats included), applies its rules only to the columns that are present
and passes unknown columns through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from staylens.functions.columns import (
    clean_price,
    nan_to_null,
    normalize_text,
    parse_iso_date,
    round_even,
    tf_flag,
    title_case,
)

# Bounding box of the valid region (degrees), used by the invalid-row flag.
LAT_RANGE = (46.0, 47.0)
LON_RANGE = (6.0, 7.5)


def all_null_columns(df: DataFrame) -> list[str]:
    """Columns without a single value (NaN counts as missing), found with one
    global aggregate; only one small row reaches the driver."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        exprs.append(F.count(c).alias(f.name))
    counts = df.agg(*exprs).first()
    return [name for name in df.columns if counts[name] == 0]


def drop_all_null_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop the columns that hold no value, except those listed in ``keep``."""
    keep = set(keep)
    return df.drop(*[c for c in all_null_columns(df) if c not in keep])


def _apply(df: DataFrame, cols: Iterable[str], fn) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: fn(F.col(c)) for c in present}) if present else df


def _with_after(df: DataFrame, name: str, expr: Column, after: str | None) -> DataFrame:
    """Add ``name`` right after column ``after`` (or at the end)."""
    cols = [c for c in df.columns if c != name]
    out = []
    for c in cols:
        out.append(F.col(c))
        if c == after:
            out.append(expr.alias(name))
    if after not in cols:
        out.append(expr.alias(name))
    return df.select(*out)


def standardize_coordinates(df: DataFrame) -> DataFrame:
    """Latitude and longitude as doubles rounded half to even to 5 places."""
    return _apply(
        df, ["latitude", "longitude"], lambda c: round_even(nan_to_null(c.try_cast("double")), 5)
    )


def invalid_flag(
    price: Column, lat: Column, lon: Column, lat_range=LAT_RANGE, lon_range=LON_RANGE
) -> Column:
    """True iff the price is negative or a coordinate lies outside the region;
    null operands never trigger it, and the flag itself is never null."""
    rule = (
        (price < 0)
        | (lat < lat_range[0])
        | (lat > lat_range[1])
        | (lon < lon_range[0])
        | (lon > lon_range[1])
    )
    return F.coalesce(rule, F.lit(False))


def flag_invalid(df: DataFrame) -> DataFrame:
    def get(c):
        return F.col(c) if c in df.columns else F.lit(None).cast("double")

    return df.withColumn(
        "flag_invalid", invalid_flag(get("price_clean"), get("latitude"), get("longitude"))
    )


def _listing_common(
    df: DataFrame, price_expr, dates, geo, text, zero_fill, drop_empty_columns=True
) -> DataFrame:
    """One projection computing every cleaned column, then the flag; the
    all-null scan runs only when empty columns are to be dropped."""
    empty = set(all_null_columns(df)) if drop_empty_columns else set()
    rules = {}
    for c in dates:
        rules[c] = parse_iso_date
    for c in geo:
        rules[c] = title_case
    for c in text:
        rules[c] = normalize_text
    for c in zero_fill:
        rules[c] = lambda col: F.coalesce(col, F.lit(0))
    for c in ("latitude", "longitude"):
        rules[c] = lambda col: round_even(nan_to_null(col.try_cast("double")), 5)
    out = []
    for c in df.columns:
        col = F.col(c)
        out.append(rules[c](col).alias(c) if c in rules else col)
        if c == "price":
            out.append(price_expr(col).alias("price_clean"))
    if "price" not in df.columns:
        out.append(F.lit(None).cast("double").alias("price_clean"))
    cleaned = flag_invalid(df.select(*out))
    keep = {"id", "price_clean", "flag_invalid"}
    drop = [c for c in empty if c not in keep]
    return cleaned.drop(*drop) if drop else cleaned


def clean_listings_detailed(df: DataFrame, drop_empty_columns: bool = True) -> DataFrame:
    """Detailed listings: price text parsed into ``price_clean``, four date
    columns parsed, the neighbourhood title-cased, room/property/bathroom text
    normalised, bed counts zero-filled, coordinates rounded, rows flagged.
    Columns without any value are dropped unless ``drop_empty_columns`` is
    false (incremental merges keep a fixed column set)."""
    return _listing_common(
        df,
        clean_price,
        dates=["host_since", "first_review", "last_review", "calendar_last_scraped"],
        geo=["neighbourhood_cleansed"],
        text=["room_type", "property_type", "bathrooms_text"],
        zero_fill=["bedrooms", "beds"],
        drop_empty_columns=drop_empty_columns,
    )


def clean_listings_summary(df: DataFrame, drop_empty_columns: bool = True) -> DataFrame:
    """Summary listings: numeric price checked (NaN becomes null), dates
    parsed, place names title-cased, room type normalised, rows flagged."""

    if dict(df.dtypes).get("price") == "string":
        price_expr = clean_price  # text prices follow the detailed-file rule
    else:

        def price_expr(c):
            return nan_to_null(c.try_cast("double"))

    return _listing_common(
        df,
        price_expr,
        dates=["last_review", "host_since"],
        geo=["neighbourhood", "neighbourhood_group"],
        text=["room_type"],
        zero_fill=["beds"],
        drop_empty_columns=drop_empty_columns,
    )


def clean_calendar(df: DataFrame) -> DataFrame:
    """Calendar rows: the day parsed, the availability flag made boolean and
    the optional price texts turned into doubles."""
    df = _apply(df, ["date"], parse_iso_date)
    df = _apply(df, ["available"], tf_flag)
    return _apply(df, ["price", "adjusted_price"], clean_price)


def clean_reviews(df: DataFrame) -> DataFrame:
    """Review rows: only the review date is parsed; the text is untouched."""
    return _apply(df, ["date"], parse_iso_date)


def clean_neighbourhoods(df: DataFrame) -> DataFrame:
    """Neighbourhood list: names and districts title-cased."""
    return _apply(df, ["neighbourhood", "neighbourhood_group"], title_case)


def null_price_count(df: DataFrame) -> int:
    """Rows whose cleaned price is null (missing and unparseable alike)."""
    return df.agg(F.count_if(F.col("price_clean").isNull())).first()[0]
