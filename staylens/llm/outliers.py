"""Quality rules: fixed text rules and robust multivariate outliers.

Every text gets a vector of transformed statistics. For each language and source
the minimum covariance determinant estimate gives centre and spread of the
ordinary texts: starting from medians, the closest three quarters of a group
give the next mean and covariance until the steps are done, each of which can
only lower the determinant. Texts too far from their group's centre by
Mahalanobis distance are rejected.

Groups with few texts use their language's estimate, languages with few texts
that of the whole corpus; these rest on all texts of the language or corpus that
pass the fixed rules. Everything is columns and aggregates: a group's
quantiles and moments are combined from partial sums, whatever its size.

Null texts have no words and fail the fixed rules. Null languages and sources
form groups of their own. Repeated rows are judged each; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.store import stored

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
REPEAT_WINDOW = 8
GAP = "[ \\t-\\x0D]+"
SYMBOLS = "#*$%&|<>"

CENTRAL = 0.75  # share of a group that its estimate rests on
STEPS = 6
GROUP_ROWS = 200  # texts that a group needs for an estimate of its own
#: Transformed statistics, each with the spread below which differences do not count.
#: Those of lines and repeats come in whole steps: an eighth of a short text, whose
#: root has a rounding spread of sqrt(1/8) / sqrt(12).
FEATURES = {"word_length": 0.05, "symbols": 0.02, "other_letters": 0.03, "same_lines": 0.1, "repeats": 0.1}
MEDIAN = 4.351  # of the chi-squared distribution with as many degrees of freedom as features
CUTOFF = 20.515  # squared distance: the same distribution's 99.9 % quantile


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows that stand in the text more than once."""

    def covered(found: Column) -> Column:
        twice = lambda j: F.coalesce(
            (F.get(found, j)["hash"] == F.get(found, j - 1)["hash"]) | (F.get(found, j)["hash"] == F.get(found, j + 1)["hash"]),
            F.get(found, j)["hash"] == F.get(found, j + 1)["hash"],
            F.get(found, j)["hash"] == F.get(found, j - 1)["hash"],
            F.lit(False),
        )
        places = F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), F.size(found) - 1), twice), lambda j: F.get(found, j)["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + window - F.greatest(i, s["end"])).alias("n"), (i + window).alias("end")),
            lambda s: s["n"],
        )

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, covered))

    def windows(each: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(each) - (window - 1)), lambda i: F.xxhash64(F.slice(each, i, window)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(let(let(hashed, windows), count)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\x0D]"))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, GAP), "").alias("words"))
    return split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[\\p{Ll} \\t-\\x0D]+", "")).cast("long").alias("n_other"),
        F.greatest(F.lit(1), F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("n_lines"),
    )


def features(stats: DataFrame) -> DataFrame:
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.lit(1), F.col(whole)))
    return stats.withColumns(
        {
            "word_length": F.log(F.greatest(F.lit(1), F.col("word_chars")) / F.greatest(F.lit(1), F.col("n_words"))),
            "symbols": share("n_symbols", "word_chars"),
            "other_letters": share("n_other", "word_chars"),
            "same_lines": share("n_dup_lines", "n_lines"),
            "repeats": share("n_repeat_words", "n_words"),
        }
    )


def group_name(*columns: str) -> Column:
    return F.to_json(F.struct(F.lit(len(columns)).alias("level"), *columns))


def grouped(rows: DataFrame, least: int) -> DataFrame:
    """Add ``group``: language and source, or less where too few of their rows
    pass the fixed rules."""
    pair = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("count"))
    lang = pair.groupBy(F.col("lang").alias("_lang")).agg(F.sum("count").alias("lang_count"))
    names = pair.join(lang, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        group_name("lang", "source").alias("_name"),
        F.when(F.col("count") >= least, group_name("lang", "source"))
        .when(F.col("lang_count") >= least, group_name("lang"))
        .otherwise(group_name())
        .alias("group"),
    )
    return rows.join(names, group_name("lang", "source") == F.col("_name")).drop("_name")


def members(rows: DataFrame) -> DataFrame:
    """The rows that each group's estimate rests on: all of its language and
    source, its language, or the corpus that pass the fixed rules."""
    every = F.explode(F.array(group_name("lang", "source"), group_name("lang"), group_name()))
    ordinary = rows.where("NOT base_failed").select(every.alias("group"), *FEATURES)
    return ordinary.join(rows.select("group").distinct(), "group")


def spread(rows: DataFrame, names: list[str]) -> DataFrame:
    """For each group the means, and the inverse of the covariance's Cholesky
    factor as ``m_i_j``."""
    p = range(len(names))
    floor = list(FEATURES.values())
    out = rows.groupBy("group").agg(
        *(F.avg(names[i]).alias(f"c_{i}") for i in p),
        *((F.covar_pop(names[i], names[j]) + (floor[i] ** 2 if i == j else 0.0)).alias(f"v_{i}_{j}") for i in p for j in p if j <= i),
    )
    col = F.col
    total = lambda terms: sum(terms, F.lit(0.0))
    for j in p:
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(col(f"v_{j}_{j}") - total(col(f"l_{j}_{k}") * col(f"l_{j}_{k}") for k in range(j))))
        for i in range(j + 1, len(names)):
            out = out.withColumn(f"l_{i}_{j}", (col(f"v_{i}_{j}") - total(col(f"l_{i}_{k}") * col(f"l_{j}_{k}") for k in range(j))) / col(f"l_{j}_{j}"))
    for i in p:
        for j in range(i + 1):
            one = 1.0 if i == j else 0.0
            out = out.withColumn(f"m_{i}_{j}", (F.lit(one) - total(col(f"l_{i}_{k}") * col(f"m_{k}_{j}") for k in range(j, i))) / col(f"l_{i}_{i}"))
    return out.select("group", *(f"c_{i}" for i in p), *(f"m_{i}_{j}" for i in p for j in range(i + 1)))


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance to the centre of the row's group."""
    rows = [sum(((F.col(names[j]) - F.col(f"c_{j}")) * F.col(f"m_{i}_{j}") for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    return sum((r * r for r in rows), F.lit(0.0))


def minimum_covariance(rows: DataFrame, steps: int = STEPS, central: float = CENTRAL) -> DataFrame:
    """Centre and spread of each group's most concentrated part, with ``scale``
    that makes the group's median distance that of a normal distribution."""
    names = list(FEATURES)
    middle = rows.groupBy("group").agg(*(F.percentile_approx(n, 0.5).alias(f"c_{i}") for i, n in enumerate(names)))
    off = rows.join(middle, "group").groupBy("group").agg(
        *(F.first(f"c_{i}").alias(f"c_{i}") for i in range(len(names))),
        *((1 / (1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"c_{i}")), 0.5) + f)).alias(f"m_{i}_{i}") for i, (n, f) in enumerate(FEATURES.items())),
    )
    zero = {f"m_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    estimate = stored(off.withColumns(zero))
    for _ in range(steps):
        far = rows.join(estimate, "group").select("group", *names, distance(names).alias("distance"))
        bound = far.groupBy("group").agg(F.percentile_approx("distance", central, 10000).alias("bound"))
        estimate = stored(spread(far.join(bound, "group").where("distance <= bound"), names))
    median = rows.join(estimate, "group").groupBy("group").agg(F.percentile_approx(distance(names), 0.5, 10000).alias("median"))
    return estimate.join(median, "group").withColumn("scale", F.greatest(F.lit(1.0), F.col("median") / MEDIAN)).drop("median")


def quality_rules(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The counts of every text, ``base_failed`` by the fixed rules, ``kept``
    and the ``distance`` that decided it."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = stored(text_statistics(docs).withColumn("base_failed", failed))
    rows = stored(grouped(features(stats), GROUP_ROWS))
    estimate = stored(minimum_covariance(stored(members(rows))))
    judged = rows.join(estimate, "group", "left").withColumn("distance", distance(list(FEATURES)) / F.col("scale"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"),
        "distance",
    )
