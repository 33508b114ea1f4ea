"""Periods in which the reservoir stands above a well's groundwater."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.charts import GAUGE_DATUM
from hydrospark.operators.merge import WELL_KEY

# Head, in metres, up to which reservoir and groundwater count as level.
HEAD_TOLERANCE = 0.001


def compared_heads(stations: DataFrame, wells: DataFrame, datum: float = GAUGE_DATUM) -> DataFrame:
    """Reservoir elevation minus well level on every date with both: ``site, bank, well, date, head``.

    The elevation of a date without a reading is that of the latest earlier
    one. A site's reservoir and well dates are merged in one ordered pass; each
    well has one row per date, however often it is logged.
    """
    upstream = stations.filter((F.col("role") == "upstream") & F.col("date").isNotNull() & F.col("value").isNotNull())
    stage = upstream.groupBy("site", "date").agg((F.avg("value") + F.lit(datum)).alias("elevation"))
    levels = wells.filter(F.col("date").isNotNull() & F.col("level_m").isNotNull()).groupBy(*WELL_KEY, "date").agg(F.avg("level_m").alias("level"))
    both = stage.unionByName(levels, allowMissingColumns=True)
    # On one date the reservoir's row, without a level, comes first.
    so_far = Window.partitionBy("site").orderBy("date", F.col("level").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("elevation", F.last("elevation", ignorenulls=True).over(so_far))
    return latest.filter(F.col("level").isNotNull() & F.col("elevation").isNotNull()).select(*WELL_KEY, "date", (F.col("elevation") - F.col("level")).alias("head"))


def backwater_periods(heads: DataFrame, tolerance: float = HEAD_TOLERANCE) -> DataFrame:
    """Longest runs of compared dates with the reservoir above the well, whatever time lies between them."""
    dates = Window.partitionBy(*WELL_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    below = F.when(F.col("head") > F.lit(tolerance), 0).otherwise(1)
    runs = heads.withColumn("_run", F.sum(below).over(dates)).filter(F.col("head") > F.lit(tolerance))
    periods = runs.groupBy(*WELL_KEY, "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("dates"),
        F.max("head").alias("max_head"), F.avg("head").alias("mean_head"),
    )
    return periods.drop("_run")
