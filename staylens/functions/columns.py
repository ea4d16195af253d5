"""Column -> Column building blocks used by every cleaning and reporting job.

All of them are built from Spark SQL expressions so they stay inside whole-stage
code generation, work with ANSI mode on, and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java's plain \s misses the no-break space).
_WS = r"(?U)\s"

# Cell texts that the CSV loaders treat as "no value", besides the empty cell.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (tabs, newlines, NBSP...)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c: Column | str) -> Column:
    """Strip Unicode white space and lower-case; null stays null."""
    return F.lower(strip_unicode(c))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case every letter that starts the text or follows a
    non-letter and lower-case the other letters (``château-d'oex`` becomes
    ``Château-D'Oex``). ``initcap`` only capitalises after spaces, so the text
    is split in front of each letter that follows a non-letter instead."""
    pieces = F.split(strip_unicode(c), r"(?<=\P{L})(?=\p{L})")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capped, "")


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null so it never poisons comparisons or means."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_price(c: Column | str) -> Column:
    """Price text to double: drop every ``$`` and ``,``, trim; a plain decimal
    number with an optional minus sign parses, anything else is null
    (``CHF 120``, ``12d``, ``nan``, empty)."""
    t = strip_unicode(F.regexp_replace(_col(c).cast("string"), r"[$,]", ""))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """Only a real ``yyyy-mm-dd`` calendar date parses; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def parse_long(c: Column | str) -> Column:
    """Integer text (optional sign) to bigint, null otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Decimal text to double, null for anything that is not a plain number."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double")
    )


def null_tokens(c: Column | str) -> Column:
    """Empty cells and the usual missing-value spellings become null."""
    c = _col(c)
    return F.when(~((c == "") | c.isin(NULL_TOKENS)), c)


def tf_flag(c: Column | str) -> Column:
    """``t`` is true, ``f`` is false, anything else (null, '', 'true') is null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def round_even(c: Column | str, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals the way pandas does: scale,
    round to the nearest even integer, unscale. Spark's ``round`` rounds half
    up and ``bround`` works on the decimal value, and both differ from it."""
    c = _col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def rounded_mean(c: Column | str, places: int) -> Column:
    """Aggregate: the mean rounded half to even at ``places`` decimals,
    computed on decimals so that a mean lying exactly on a half (7.075) is
    rounded by its exact value rather than by binary summation noise.
    Inputs are taken at 6 decimal places; if one is too large for that, the
    mean is that of the doubles."""
    exact = F.bround(F.avg(_col(c).try_cast("decimal(28,6)")), places).cast("double")
    return F.when(_too_large(c), round_even(F.avg(c), places)).otherwise(exact)


def _too_large(c: Column | str) -> Column:
    """Aggregate: whether a value has no place in a decimal(28,6)."""
    return F.coalesce(F.max((F.abs(_col(c)) >= 1e22) & ~F.isnan(_col(c))), F.lit(False))


def rounded_median(name: str, places: int) -> Column:
    """Aggregate: the median (mean of the two middle values for an even
    count) rounded half to even, computed exactly on decimals from the lower
    and upper middle values."""
    d = f"TRY_CAST(`{name}` AS DECIMAL(28,6))"
    lower = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {d})")
    upper = F.expr(f"-percentile_disc(0.5) WITHIN GROUP (ORDER BY -{d})")
    exact = F.bround((lower + upper) / 2, places).cast("double")
    return F.when(_too_large(name), round_even(F.percentile(name, 0.5), places)).otherwise(exact)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives null instead of failing on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date; null for a null date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(c)).cast("int")
