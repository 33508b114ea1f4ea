"""Statistics expressions: exact rounding, Pearson correlation and its t test."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Significance level used for the star in correlation labels.
SIGNIFICANCE = 0.05


def _round2(value: float | None) -> float | None:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return round(value, 2)


@F.pandas_udf(T.DoubleType())
def round_half_even_2(values: pd.Series) -> pd.Series:
    """Round to 2 decimals, ties to even, judged on the exact binary value.

    Python's ``round`` is correctly rounded, so 88.125 gives 88.12 and the
    double nearest 2.675 (just below it) gives 2.67. Used on aggregated
    report rows only.
    """
    return values.map(_round2).astype("float64")


def exact_mean(column: str) -> Column:
    """Average of a column; exactly the reading itself where all are equal.

    A sum divided by its count may differ from it in the last digit, which would
    make a stuck instrument's monthly means vary with the number of readings.
    """
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(F.avg(column))


def pearson_aggs(x: str, y: str) -> list[Column]:
    """Aggregates over complete (x, y) pairs: count and centred sums of squares and products."""
    return [
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
    ]


def pearson_r(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r, NULL for fewer than 3 pairs or a constant side, clamped to [-1, 1]."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((n >= 3) & (sxx > 0) & (syy > 0), r)
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def t_test_p(r: Column, n: Column) -> Column:
    """Two-sided p of Student's t test of zero correlation on n - 2 degrees of freedom.

    Uses the finite series for whole degrees of freedom (Abramowitz and
    Stegun 26.7.3-4) with cos^2 = 1 - r^2 and sin = |r|, so p is exactly 0
    when |r| = 1 and no t distribution library is needed.
    """
    nu = (n - 2).cast("int")
    odd = nu % 2
    a = F.abs(r)
    c = F.lit(1.0) - r * r
    terms = (nu / 2).cast("int")
    series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms, F.lit(1))),
        F.struct(F.lit(1.0).alias("t"), F.lit(0.0).alias("s")),
        lambda acc, k: F.struct(
            (acc["t"] * c * (2 * k - 1 + odd) / (2 * k + odd)).alias("t"),
            (acc["s"] + acc["t"]).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    s = F.when(terms >= 1, series).otherwise(F.lit(0.0))
    even_p = F.lit(1.0) - a * s
    odd_p = F.lit(1.0) - (F.lit(2.0 / math.pi)) * (F.asin(a) + a * F.sqrt(c) * s)
    p = F.when(odd == 0, even_p).otherwise(odd_p)
    return F.when(r.isNotNull() & (nu >= 1), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)))


def decimal_text(value: Column) -> Column:
    """A number of at most 2 decimals as text without trailing zeros: 0.8, -1, 0.35."""
    text = value.cast("decimal(20,2)").cast("string")
    text = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def correlation_label(rounded_r: Column, p: Column, level: float = SIGNIFICANCE) -> Column:
    """Rounded r as text, with ``*`` when p is strictly below the level."""
    star = F.when(p < F.lit(level), F.lit("*")).otherwise(F.lit(""))
    return F.when(rounded_r.isNotNull(), F.concat(decimal_text(rounded_r), star))


def with_pearson(df, level: float = SIGNIFICANCE):
    """Replace the aggregates of :func:`pearson_aggs` by ``n``, ``r``, ``p`` and ``label``."""
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    out = df.withColumn("n", n).withColumn("r", pearson_r(n, F.col("_sxx"), F.col("_syy"), F.col("_sxy")))
    out = out.withColumn("p", t_test_p(F.col("r"), F.col("n")))
    out = out.withColumn("_r2", round_half_even_2(F.col("r")))
    out = out.withColumn("label", correlation_label(F.col("_r2"), F.col("p"), level))
    return out.drop("_sxx", "_syy", "_sxy", "_r2")
