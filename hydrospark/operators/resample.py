"""Monthly forcing series per site: totals, means and dense month spines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.dates import month_start
from hydrospark.functions.stats import exact_mean

SERIES_NAMES = ("rainfall", "pumping", "upstream", "downstream")


def month_spine(monthly: DataFrame, key: list[str], month_col: str = "month") -> DataFrame:
    """Every month from each key's first to its last month, inclusive."""
    ext = monthly.groupBy(*key).agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    return ext.select(*key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month_col))


def fill_months(monthly: DataFrame, key: list[str], values: dict[str, F.Column], month_col: str = "month") -> DataFrame:
    """Dense monthly rows from each key's first to its last month: present months keep their values.

    ``values`` maps each output column to the value of a month without a
    row. Each present month is expanded to itself plus the empty months
    before the next present month (found with ``lead`` over the key's
    months), so the spine needs neither a second pass over ``monthly`` nor
    a join back to it. The window holds one key's months, a few hundred rows.
    """
    w = Window.partitionBy(*key).orderBy(month_col)
    nxt = F.lead(month_col).over(w)
    last = F.coalesce(F.add_months(nxt, -1), F.col(month_col))
    spread = monthly.withColumn("_last", last).select(
        *key, *values, F.posexplode(F.sequence(F.col(month_col), F.col("_last"), F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_month")
    )
    return spread.select(
        *key,
        F.col("_month").alias(month_col),
        *[F.when(F.col("_gap") == 0, F.col(c)).otherwise(fill).alias(c) for c, fill in values.items()],
    )


def monthly_total(daily: DataFrame, value: str) -> DataFrame:
    """``(site, month, total)``: sum of the daily values per month, gaps and all-NULL months as 0."""
    by_month = daily.groupBy("site", month_start(F.col("date")).alias("month")).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total")
    )
    return fill_months(by_month, ["site"], {"total": F.lit(0.0)}).select("site", "month", "total")


def reservoir_monthly(readings: DataFrame) -> DataFrame:
    """Monthly mean upstream and downstream stage, anchored on the upstream gauge; gaps stay NULL."""
    stage = readings.filter(F.col("kind") == "stage")
    up = stage.filter(F.col("role") == "upstream").select("site", "date", F.col("value").alias("upstream"))
    down = stage.filter(F.col("role") == "downstream").select("site", "date", F.col("value").alias("downstream"))
    daily = up.join(down, ["site", "date"], "left")
    by_month = daily.groupBy("site", month_start(F.col("date")).alias("month")).agg(
        exact_mean("upstream").alias("upstream"), exact_mean("downstream").alias("downstream")
    )
    empty = F.lit(None).cast("double")
    return fill_months(by_month, ["site"], {"upstream": empty, "downstream": empty}).select("site", "month", "upstream", "downstream")


def forcing_series(pumping: DataFrame, rainfall: DataFrame, reservoir: DataFrame) -> DataFrame:
    """Long table ``(site, series, month, value)`` of the four monthly series."""
    parts = [
        pumping.select("site", F.lit("pumping").alias("series"), "month", F.col("total").alias("value")),
        rainfall.select("site", F.lit("rainfall").alias("series"), "month", F.col("total").alias("value")),
        reservoir.select("site", F.lit("upstream").alias("series"), "month", F.col("upstream").alias("value")),
        reservoir.select("site", F.lit("downstream").alias("series"), "month", F.col("downstream").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forward_fill(reservoir: DataFrame) -> DataFrame:
    """Carry each gauge's last known monthly stage across later gaps; leading gaps stay NULL.

    The window holds one site's monthly series (a few hundred rows at most).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("site").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return reservoir.select(
        "site", "month",
        F.last("upstream", ignorenulls=True).over(w).alias("upstream_filled"),
        F.last("downstream", ignorenulls=True).over(w).alias("downstream_filled"),
    )
