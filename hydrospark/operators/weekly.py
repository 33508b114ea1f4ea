"""Weekly well series: week numbers, week repair, weekly calendars and strict weekly means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.dates import ordinal_week, season_of_month, week_key
from hydrospark.operators.merge import WELL_KEY
from hydrospark.operators.ordered import with_neighbours


def week_repair(wells: DataFrame) -> DataFrame:
    """Ordinal week per reading, moving a doubled reading into a skipped neighbouring week.

    In sheet order (``exported_at, export_id, row_pos``) per well: week - 1
    when the next row has the same week and the previous one is two weeks
    back; else week + 1 when the previous row has the same week and the next
    one is two weeks ahead. One pass over the original weeks; years ignored.
    """
    rows = wells.withColumn("week", ordinal_week(F.col("date")))
    rows = with_neighbours(rows, WELL_KEY, ["exported_at", "export_id"], "row_pos", "week")
    wk, prv, nxt = F.col("week"), F.col("prev_week"), F.col("next_week")
    repaired = F.when((nxt == wk) & (wk - prv == 2), wk - 1).when((prv == wk) & (nxt - wk == 2), wk + 1).otherwise(wk)
    rows = rows.withColumn("repaired_week", F.coalesce(repaired, wk).cast("int"))
    rows = rows.withColumn("week_key", week_key(F.col("repaired_week"), F.col("date")))
    return rows.select(*WELL_KEY, "export_id", "row_pos", "date", "week", "repaired_week", "week_key", "level_m")


def week_spine(wells: DataFrame) -> DataFrame:
    """Dates every 7 days from each well's first dated reading to its last, with calendar columns."""
    ext = wells.filter(F.col("date").isNotNull()).groupBy(*WELL_KEY).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    spine = ext.select(*WELL_KEY, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("date"))
    return spine.select(
        *WELL_KEY, "date",
        ordinal_week(F.col("date")).alias("week"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        season_of_month(F.month("date")).alias("season"),
        week_key(ordinal_week(F.col("date")), F.col("date")).alias("week_key"),
    )


def weekly_strict_mean(repaired: DataFrame) -> DataFrame:
    """Mean level per well and repaired week; NULL when any reading of the week lacks a level."""
    return (
        repaired.filter(F.col("week_key").isNotNull())
        .groupBy(*WELL_KEY, "week_key")
        .agg(
            F.when(F.count("level_m") == F.count(F.lit(1)), F.avg("level_m")).alias("level"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def well_weekly_series(spine: DataFrame, weekly: DataFrame) -> DataFrame:
    """The weekly calendar with each week's strict mean level; weeks off the calendar are left out."""
    return spine.join(weekly.select(*WELL_KEY, "week_key", "level"), [*WELL_KEY, "week_key"], "left").select(
        *WELL_KEY, "date", "week", "year", "month", "season", "week_key", "level"
    )


def hydrograph_gaps(series: DataFrame) -> DataFrame:
    """Runs of consecutive weekly rows without a level, per well.

    One row per maximal run: ``site, bank, well, gap_start, gap_end, weeks``
    (the run's first and last spine dates and its number of weeks). The run
    number is a running count of changes between rows with and without a
    level over one well's weekly calendar, which holds one row per week
    however often the well is read.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*WELL_KEY).orderBy("date")
    missing = F.col("level").isNull()
    flagged = series.select(*WELL_KEY, "date", missing.alias("_missing"))
    changed = F.when(F.lag("_missing").over(w).isNull() | (F.lag("_missing").over(w) != F.col("_missing")), 1).otherwise(0)
    runs = flagged.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.filter(F.col("_missing"))
        .groupBy(*WELL_KEY, "_run")
        .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count(F.lit(1)).alias("weeks"))
        .select(*WELL_KEY, "gap_start", "gap_end", "weeks")
    )
