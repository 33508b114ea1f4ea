"""Descriptive statistics of well levels and instrument readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.stats import exact_mean, round_half_even_2
from hydrospark.operators.merge import WELL_KEY

STAT_NAMES = ("mean", "max", "min", "median", "sd")
SEASONS = ("wet", "dry")

# Fixed 90 m line of the hydrograph, metres, and headroom above ground.
REFERENCE_LEVEL = 90.0
GROUND_HEADROOM = 0.5

# Relative rank accuracy of the approximate median sketch.
MEDIAN_ACCURACY = 10_000


def seasonal_stats(wells: DataFrame) -> DataFrame:
    """Mean, max, min, exact median and sample SD of level per well and season, rounded half-even to 2 decimals.

    The exact median is a partial aggregate over the distinct level values
    of a group, so its buffer stays small even for a logger well.
    """
    stats = wells.groupBy(*WELL_KEY, "season").agg(
        F.avg("level_m").alias("mean"),
        F.max("level_m").alias("max"),
        F.min("level_m").alias("min"),
        F.median("level_m").alias("median"),
        F.stddev_samp("level_m").alias("sd"),
    )
    return stats.select(*WELL_KEY, "season", *[round_half_even_2(F.col(s)).alias(s) for s in STAT_NAMES])


def well_season_report(wells: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per well: ``wet_mean`` .. ``wet_sd``, then ``dry_mean`` .. ``dry_sd``."""
    wide = stats.groupBy(*WELL_KEY).agg(
        *[
            F.max(F.when(F.col("season") == season, F.col(s))).alias(f"{season}_{s}")
            for season in SEASONS
            for s in STAT_NAMES
        ]
    )
    all_wells = wells.select(*WELL_KEY).distinct()
    cols = [f"{season}_{s}" for season in SEASONS for s in STAT_NAMES]
    return all_wells.join(wide, WELL_KEY, "left").select(*WELL_KEY, *cols)


def seasonal_median_approx(wells: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median level per well and season from a mergeable quantile sketch, with the exact count."""
    return (
        wells.filter(F.col("level_m").isNotNull())
        .groupBy(*WELL_KEY, "season")
        .agg(F.count("level_m").alias("n"), F.percentile_approx("level_m", 0.5, accuracy).alias("median_approx"))
    )


def monthly_well_mean(wells: DataFrame) -> DataFrame:
    """Unrounded mean level per well and calendar month with a dated reading, and the level count."""
    return (
        wells.filter(F.col("date").isNotNull())
        .groupBy(*WELL_KEY, F.col("month_start").alias("month"))
        .agg(exact_mean("level_m").alias("mean_level"), F.count("level_m").alias("n_levels"))
    )


def first_collar(wells: DataFrame) -> DataFrame:
    """Ground level per well: the wellhead elevation on its first row in sheet order, NULL kept."""
    order = F.struct("exported_at", "export_id", "row_pos")
    return wells.groupBy(*WELL_KEY).agg(F.min_by(F.struct(F.col("collar_m").alias("v")), order)["v"].alias("ground_m"))


def band_limits(weekly: DataFrame, collar: DataFrame, reference: float = REFERENCE_LEVEL, headroom: float = GROUND_HEADROOM) -> DataFrame:
    """Vertical extent of a well's wet bands: lesser of the 90 m line and the lowest weekly level, up to ground plus headroom."""
    low = weekly.groupBy(*WELL_KEY).agg(F.least(F.min("level"), F.lit(reference)).alias("y_low"))
    return low.join(collar, WELL_KEY, "left").select(*WELL_KEY, "y_low", (F.col("ground_m") + F.lit(headroom)).alias("y_high"))


def instrument_readings(stations: DataFrame, wells: DataFrame) -> DataFrame:
    """Merged readings of every instrument kind: ``site, kind, instrument, date, value``."""
    s = stations.select("site", "kind", "instrument", "date", "value")
    w = wells.select("site", F.lit("wells").alias("kind"), F.col("well").alias("instrument"), "date", F.col("level_m").alias("value"))
    return s.unionByName(w)


def date_extent(readings: DataFrame) -> DataFrame:
    """First and last reading date per instrument, with its number of dated rows."""
    return (
        readings.filter(F.col("date").isNotNull())
        .groupBy("site", "kind", "instrument")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
    )


def instrument_coverage(readings: DataFrame) -> DataFrame:
    """Per instrument and month: dated rows, rows lacking a value and distinct reading days."""
    return (
        readings.filter(F.col("date").isNotNull())
        .groupBy("site", "kind", "instrument", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
            F.countDistinct("date").cast("int").alias("days"),
        )
    )
