"""Merging overlapping exports into current readings, and export audits.

Exports overlap by a few weeks, and a later export may correct or complete
an earlier one. For each instrument and date the latest export (by
``exported_at``, then ``export_id``) wins and all of its rows for that date
are kept. The winner is a maximum, so the result does not depend on the
order exports are merged in, and merging an export again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION_KEY = ["site", "kind", "instrument"]
WELL_KEY = ["site", "bank", "well"]

STATION_COLUMNS = ["site", "kind", "instrument", "role", "date", "value", "export_id", "exported_at", "row_pos"]
WELL_COLUMNS = [
    "site", "bank", "well", "export_id", "exported_at", "row_pos", "date",
    "collar_m", "reading_m", "depth_m", "level_m", "year", "month", "month_start", "season",
]


def _version() -> F.Column:
    return F.struct(F.col("exported_at"), F.col("export_id"))


def _latest_per_date(rows: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key, "date")
    return rows.withColumn("_win", F.max(_version()).over(w)).filter(_version() == F.col("_win")).drop("_win")


def station_readings_merge(stations: DataFrame) -> DataFrame:
    """Current pump, rain and stage readings: dated rows of the winning export per instrument and date."""
    dated = stations.filter(F.col("date").isNotNull())
    return _latest_per_date(dated, STATION_KEY).select(*STATION_COLUMNS)


def well_readings_merge(wells: DataFrame) -> DataFrame:
    """Current well readings.

    Dated rows come from the winning export per well and date; undated rows
    only from the well's latest export. The latest export per well is an
    aggregate over the well's exports, so a well with very many rows is
    combined map-side.
    """
    rows = wells.select(*WELL_COLUMNS)
    dated = _latest_per_date(rows.filter(F.col("date").isNotNull()), WELL_KEY)
    exports = rows.select(*WELL_KEY, "exported_at", "export_id").distinct()
    latest = exports.groupBy(*WELL_KEY).agg(F.max(_version()).alias("_latest"))
    undated = (
        rows.filter(F.col("date").isNull())
        .join(latest, WELL_KEY, "inner")
        .filter(_version() == F.col("_latest"))
        .drop("_latest")
    )
    return dated.unionByName(undated).select(*WELL_COLUMNS)


# Copies of one delivered file in SQL over ``exports``.
EXPORT_DEDUPE_SQL = """
SELECT export_id, file_name,
  CASE WHEN export_id <> kept THEN kept END AS duplicate_of,
  CAST(copies AS INTEGER) AS copies
FROM (
  SELECT export_id, file_name,
    first_value(export_id) OVER (PARTITION BY file_name, site, kind, exported_at ORDER BY received_at, export_id) AS kept,
    count(*) OVER (PARTITION BY file_name, site, kind, exported_at) AS copies
  FROM exports
)
"""


def export_dedupe(exports: DataFrame) -> DataFrame:
    """Deliveries of the same file: the earliest received copy stays, the others point to it."""
    group = ["file_name", "site", "kind", "exported_at"]
    w = Window.partitionBy(*group).orderBy("received_at", "export_id")
    kept = F.first("export_id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = exports.withColumn("_kept", kept).withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*group)).cast("int"))
    return out.select(
        "export_id", "file_name",
        F.when(F.col("export_id") != F.col("_kept"), F.col("_kept")).alias("duplicate_of"),
        "copies",
    )


# Days after export beyond which a delivery counts as late.
LATE_DAYS = 14


# Deliveries more than 14 days late in SQL over ``exports``.
LATE_EXPORTS_SQL = """
SELECT export_id, site, kind, exported_at, received_at,
  (epoch_us(received_at) - epoch_us(exported_at)) / 86400000000.0 AS delay_days
FROM exports
WHERE (epoch_us(received_at) - epoch_us(exported_at)) / 86400000000.0 > 14
"""


def late_exports(exports: DataFrame, days: float = LATE_DAYS) -> DataFrame:
    """Deliveries received strictly more than ``days`` after export, with the exact delay in days."""
    delay = (F.unix_micros("received_at") - F.unix_micros("exported_at")) / F.lit(86_400_000_000.0)
    return (
        exports.withColumn("delay_days", delay)
        .filter(F.col("delay_days") > F.lit(float(days)))
        .select("export_id", "site", "kind", "exported_at", "received_at", "delay_days")
    )


def counted_exports(exports: DataFrame) -> DataFrame:
    """One export per delivered file: the smallest ``export_id`` among its copies."""
    return exports.groupBy("file_name", "site", "kind", "exported_at").agg(F.min("export_id").alias("export_id")).select("export_id")


def export_revisions(readings: DataFrame, exports: DataFrame) -> DataFrame:
    """Consecutive exports of an instrument whose values on one date differ.

    ``readings``: ``site, kind, instrument, date, value, export_id, exported_at``
    rows of the cleaned sheets before merging. Values are compared as
    multisets, NULL included.
    """
    dated = readings.filter(F.col("date").isNotNull()).join(counted_exports(exports), "export_id", "left_semi")
    per_export = dated.groupBy(*STATION_KEY, "date", "export_id", "exported_at").agg(
        F.array_sort(F.collect_list(F.coalesce(F.col("value").cast("string"), F.lit("NULL")))).alias("_vals"),
        F.min("value").alias("_min"),
    )
    w = Window.partitionBy(*STATION_KEY, "date").orderBy("exported_at", "export_id")
    nxt = (
        per_export.withColumn("new_export_id", F.lead("export_id").over(w))
        .withColumn("_new_vals", F.lead("_vals").over(w))
        .withColumn("new_value", F.lead("_min").over(w))
    )
    return nxt.filter(F.col("new_export_id").isNotNull() & ~F.col("_vals").eqNullSafe(F.col("_new_vals"))).select(
        *STATION_KEY, "date", F.col("export_id").alias("old_export_id"), "new_export_id",
        F.col("_min").alias("old_value"), "new_value",
    )
