"""Season markers and wet-season runs over ordered series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.dates import season_of_month


def season_edges(monthly: DataFrame, key: list[str], order: str = "month") -> DataFrame:
    """Begin and end markers of each season run, keeping the forced first and last markers.

    ``end_`` wins over ``begin_``; then the first row becomes ``begin_`` plus
    its season and the last row ``end_wet`` whatever its season.
    """
    w = Window.partitionBy(*key).orderBy(order)
    season = season_of_month(F.month(order))
    df = monthly.select(*key, order).withColumn("season", season)
    nxt, prv = F.lead("season").over(w), F.lag("season").over(w)
    marker = (
        F.when(nxt.isNotNull() & (F.col("season") != nxt), F.concat(F.lit("end_"), F.col("season")))
        .when(prv.isNotNull() & (F.col("season") != prv), F.concat(F.lit("begin_"), F.col("season")))
    )
    is_first = F.row_number().over(w) == 1
    is_last = F.lead(F.lit(1)).over(w).isNull()
    marker = F.when(is_last, F.lit("end_wet")).when(is_first, F.concat(F.lit("begin_"), F.col("season"))).otherwise(marker)
    return df.withColumn("marker", marker)


def wet_runs(df: DataFrame, key: list[str], order: str, season_col: str = "season") -> DataFrame:
    """Maximal runs of consecutive wet rows: ``key..., start_date, end_date``.

    A run number is the running count of season changes; runs are then the
    wet groups' first and last ``order`` values.
    """
    w = Window.partitionBy(*key).orderBy(order)
    changed = F.when(F.lag(season_col).over(w).isNull() | (F.lag(season_col).over(w) != F.col(season_col)), 1).otherwise(0)
    runs = df.select(*key, order, season_col).withColumn("_change", changed)
    runs = runs.withColumn("_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.filter(F.col(season_col) == "wet")
        .groupBy(*key, "_run")
        .agg(F.min(order).alias("start_date"), F.max(order).alias("end_date"))
        .drop("_run")
    )


def monthly_wet_runs(monthly: DataFrame, key: list[str] | None = None, order: str = "month") -> DataFrame:
    """Wet runs of a monthly series, seasons from the month number."""
    key = key or ["site"]
    labelled = monthly.select(*key, order).withColumn("season", season_of_month(F.month(order)))
    return wet_runs(labelled, key, order)
