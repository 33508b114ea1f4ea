"""Pumped volumes from the pumps' meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.dates import month_start
from hydrospark.functions.text import strip_ws
from hydrospark.operators.sheets import SHEET_KEY

METER_HEADER = "Totalizador (m³)"


def meter_layout(layout: DataFrame, headers: DataFrame) -> DataFrame:
    """Pump sheets of a layout with the meter column in place of the flow column.

    Typed rows of this layout are those of the pump sheets, each with its meter
    total as the value, so that they merge exactly like the flow readings.
    Sheets without a meter column keep their rows, without values.
    """
    meters = headers.filter(strip_ws(F.col("header")) == METER_HEADER).groupBy(*SHEET_KEY).agg(F.min("col_pos").alias("_meter"))
    pumps = layout.filter(F.col("role") == "pump").join(meters, SHEET_KEY, "left")
    return pumps.withColumn("value_col", F.col("_meter")).drop("_meter")


def pumped_volume(meters: DataFrame) -> DataFrame:
    """Monthly volume per site in cubic metres, and the pairs of pump and day that it covers.

    ``meters`` has ``site, instrument, date, value``. A meter's increase
    between two dates is spread evenly over the days after the first one, the
    second included, and cut at the ends of months. Where a meter went back, it
    was reset or replaced: that span has no volume and its days do not count.
    """
    daily = meters.dropna(subset=["date", "value"]).groupBy("site", "instrument", "date").agg(F.min("value").alias("total"))
    before = Window.partitionBy("site", "instrument").orderBy("date")
    spans = daily.select(
        "site", (F.col("total") - F.lag("total").over(before)).alias("volume"),
        F.date_add(F.lag("date").over(before), 1).alias("first"), F.col("date").alias("last"),
    ).filter(F.col("volume") >= 0)
    months = F.explode(F.sequence(month_start(F.col("first")), month_start(F.col("last")), F.expr("INTERVAL 1 MONTH")))
    parts = spans.withColumn("month", months)
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    share = F.col("volume") * days / (F.datediff("last", "first") + 1)
    return parts.groupBy("site", "month").agg(F.sum(share).alias("volume_m3"), F.sum(days).alias("pump_days"))
