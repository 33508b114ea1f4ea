"""Readings that are readable but stand far off their neighbours in time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dates on either side of a value that it is compared with.
NEIGHBOUR_DATES = 5
# Allowed distance in standard deviations, each 1.4826 median deviations of normal data.
MAX_DEVIATIONS = 3
DEVIATION_SCALE = 1.4826


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def array_median(values: Column) -> Column:
    """Median of an array of numbers; the mean of the middle two for an even count."""

    def middle(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2

    return _with(F.sort_array(values), middle)


def median_spread(values: Column) -> Column:
    """Median absolute difference of an array's numbers from their median."""
    return _with(array_median(values), lambda median: array_median(F.transform(values, lambda v: F.abs(v - median))))


def level_outliers(stations: DataFrame, wells: DataFrame, neighbours: int = NEIGHBOUR_DATES) -> DataFrame:
    """Dates whose value differs from the moving median by more than three scaled median deviations.

    Covers well levels and reservoir stages. An instrument's value on a date is
    the median of its readings that date, so a logger has one value a day like
    any other instrument. Medians keep an outlier from hiding itself or
    shifting its neighbours' limits, which means would not.
    """
    stage = stations.filter(F.col("role").isin("upstream", "downstream")).select("site", "kind", "instrument", "date", "value")
    levels = wells.select("site", F.lit("wells").alias("kind"), F.col("well").alias("instrument"), "date", F.col("level_m").alias("value"))
    key = ["site", "kind", "instrument"]
    daily = stage.unionByName(levels).dropna(subset=["date", "value"]).groupBy(*key, "date").agg(F.median("value").alias("value"))
    near = Window.partitionBy(*key).orderBy("date").rowsBetween(-neighbours, neighbours)
    windowed = daily.withColumn("_near", F.collect_list("value").over(near)).withColumn("median", array_median(F.col("_near")))
    limited = windowed.withColumn("limit", median_spread(F.col("_near")) * F.lit(MAX_DEVIATIONS * DEVIATION_SCALE))
    return limited.filter(F.abs(F.col("value") - F.col("median")) > F.col("limit")).drop("_near")
