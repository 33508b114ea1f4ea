"""Chart data: one long table of layers per chart, ready for any plotting tool.

Every chart shares ``(chart_id, layer, x, x_end, y, y_low, y_high)``; ``x``
and ``x_end`` are days since 1970-01-01 as doubles and unused fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.dates import epoch_days
from hydrospark.operators.describe import REFERENCE_LEVEL

CHART_COLUMNS = ["chart_id", "layer", "x", "x_end", "y", "y_low", "y_high"]

# Vertical extent of the wet-season bands on the monthly charts.
PUMPING_BAND = (0.0, 700_000.0)
RAINFALL_BAND = (0.0, 500.0)
RESERVOIR_BAND = (88.5, 92.0)

# Offset, metres, from gauge readings to the chart datum.
GAUGE_DATUM = 89.0


def _null() -> Column:
    return F.lit(None).cast("double")


def layer(df: DataFrame, chart_id: Column, name: str, x=None, x_end=None, y=None, y_low=None, y_high=None) -> DataFrame:
    """Rows of one layer in the shared chart schema."""
    def val(c):
        if c is None:
            return _null()
        return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")

    return df.select(
        chart_id.alias("chart_id"), F.lit(name).alias("layer"),
        val(x).alias("x"), val(x_end).alias("x_end"), val(y).alias("y"), val(y_low).alias("y_low"), val(y_high).alias("y_high"),
    )


def band_layer(runs: DataFrame, chart_id: Column, y_low, y_high) -> DataFrame:
    return layer(runs, chart_id, "wet_band", x=epoch_days(F.col("start_date")), x_end=epoch_days(F.col("end_date")), y_low=y_low, y_high=y_high)


def monthly_chart(monthly: DataFrame, runs: DataFrame, band: tuple[float, float]) -> DataFrame:
    """Monthly totals as the ``series`` layer plus wet bands of a fixed extent."""
    series = layer(monthly, F.col("site"), "series", x=epoch_days(F.col("month")), y=F.col("total"))
    return series.unionByName(band_layer(runs, F.col("site"), band[0], band[1]))


def gauge_unpivot(filled: DataFrame, datum: float = GAUGE_DATUM) -> DataFrame:
    """Two rows per site and month, ``upstream`` and ``downstream``, shifted to the chart datum; NULLs kept."""
    long = filled.select(
        "site", "month",
        F.col("upstream_filled").alias("upstream"), F.col("downstream_filled").alias("downstream"),
    ).unpivot(["site", "month"], ["upstream", "downstream"], "location", "level")
    return long.select("site", "month", "location", (F.col("level") + F.lit(datum)).alias("level"))


def reservoir_chart(unpivoted: DataFrame, runs: DataFrame, band: tuple[float, float] = RESERVOIR_BAND) -> DataFrame:
    """Upstream and downstream stage lines on the chart datum plus wet bands of a fixed extent."""
    up = layer(unpivoted.filter(F.col("location") == "upstream"), F.col("site"), "upstream", x=epoch_days(F.col("month")), y=F.col("level"))
    down = layer(unpivoted.filter(F.col("location") == "downstream"), F.col("site"), "downstream", x=epoch_days(F.col("month")), y=F.col("level"))
    return up.unionByName(down).unionByName(band_layer(runs, F.col("site"), band[0], band[1]))


def hydrograph_chart(weekly: DataFrame, runs: DataFrame, limits: DataFrame, collar: DataFrame, band: DataFrame) -> DataFrame:
    """Layers per well: weekly level, wet bands, 90 m line, ground line and trend with its band."""
    cid = F.concat(F.col("site"), F.lit("/"), F.col("well"))
    wells = weekly.select("site", "bank", "well").distinct()

    lv = layer(weekly, cid, "level", x=epoch_days(F.col("date")), y=F.col("level"))
    bands = runs.join(limits, ["site", "bank", "well"], "left")
    wet = layer(bands, cid, "wet_band", x=epoch_days(F.col("start_date")), x_end=epoch_days(F.col("end_date")), y_low=F.col("y_low"), y_high=F.col("y_high"))
    ref = layer(wells, cid, "ref_90", y=REFERENCE_LEVEL)
    ground = layer(wells.join(collar, ["site", "bank", "well"], "left"), cid, "ground", y=F.col("ground_m"))
    trend = layer(band, cid, "trend", x=F.col("x"), y=F.col("fit"), y_low=F.col("lower"), y_high=F.col("upper"))
    return lv.unionByName(wet).unionByName(ref).unionByName(ground).unionByName(trend)
