"""Typed readings per instrument kind, and data-quality reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.dates import month_start, season_of_month
from hydrospark.operators.sheets import BLOCK_KEY, BLOCK_ROWS, SHEET_KEY, data_cells, filled_cells

_STATION_COLS = ["site", "export_id", "exported_at", "instrument", "sheet_pos", "row_pos", "date"]


def clean_pumping(rows: DataFrame) -> DataFrame:
    """Pump readings ``(date, flow)``, one per data row; bad values stay as NULL."""
    return rows.filter(F.col("role") == "pump").select(*_STATION_COLS, F.col("value").alias("flow"))


def clean_rainfall(rows: DataFrame) -> DataFrame:
    """Rain gauge readings ``(date, rain_mm)``, one per data row."""
    return rows.filter(F.col("role") == "rain").select(*_STATION_COLS, F.col("value").alias("rain_mm"))


def clean_gauge(rows: DataFrame) -> DataFrame:
    """Stage gauge readings ``(date, stage_m)``; ``location`` is upstream or downstream."""
    return rows.filter(F.col("role").isin("upstream", "downstream")).select(
        "site", "export_id", "exported_at", "instrument", F.col("role").alias("location"),
        "sheet_pos", "row_pos", "date", F.col("value").alias("stage_m"),
    )


def clean_wells(rows: DataFrame) -> DataFrame:
    """Well readings of the four measures with year, month, month start and season."""
    return rows.filter(F.col("role") == "well").select(
        "site", "export_id", "exported_at", "bank", F.col("instrument").alias("well"), "sheet_pos", "row_pos", "date",
        "collar_m", "reading_m", "depth_m", F.col("value").alias("level_m"),
        F.year("date").alias("year"), F.month("date").alias("month"), month_start(F.col("date")).alias("month_start"),
        season_of_month(F.month("date")).alias("season"),
    )


def station_rows(rows: DataFrame) -> DataFrame:
    """Pump, rain and stage readings in one shape: ``site, kind, instrument, role, date, value, export_id, exported_at, row_pos``."""
    return rows.filter(F.col("kind") != "wells").select(
        "site", "kind", "instrument", "role", "date", "value", "export_id", "exported_at", "row_pos"
    )


def bad_value_quarantine(rows: DataFrame, layout: DataFrame, cells: DataFrame) -> DataFrame:
    """Data rows whose date or main value is present but unreadable, with the stored texts and the reason.

    The flagged rows are found from the typed rows; only their date and
    value cells are read again for the texts, through a semi-join on the
    flagged row keys.
    """
    bad_date = F.col("has_date") & F.col("date").isNull()
    bad_value = F.col("has_value") & F.col("value").isNull()
    reason = F.when(bad_date & bad_value, "both").when(bad_date, "date").otherwise("value")
    bad = rows.filter(bad_date | bad_value).select(*SHEET_KEY, "row_pos", "kind", "instrument", reason.alias("reason"))
    key = [*SHEET_KEY, "row_pos"]
    flagged = bad.select(*key, F.floor(F.col("row_pos") / BLOCK_ROWS).alias("block"))
    is_date = F.col("col_pos") == F.col("date_col")
    is_value = F.col("col_pos") == F.col("value_col")
    texts = (
        data_cells(layout, cells)
        .filter(is_date | is_value)
        .join(flagged, [*BLOCK_KEY, "row_pos"], "left_semi")
        .groupBy(*BLOCK_KEY, "row_pos")
        .agg(F.max(F.when(is_date, F.col("text"))).alias("date_text"), F.max(F.when(is_value, F.col("text"))).alias("value_text"))
    )
    return bad.join(texts, key, "left").select(*key, "kind", "instrument", "date_text", "value_text", "reason")


# Tolerance, in metres, between the level and wellhead minus depth to water.
LEVEL_TOLERANCE = 0.015


def well_reading_consistency(wells: DataFrame, tolerance: float = LEVEL_TOLERANCE) -> DataFrame:
    """Well readings whose level disagrees with wellhead minus depth, or lies above the wellhead or below the bottom."""
    lv, co, rd, dp = (F.col(c) for c in ("level_m", "collar_m", "reading_m", "depth_m"))
    mismatch = lv.isNotNull() & co.isNotNull() & rd.isNotNull() & (F.abs(co - rd - lv) > F.lit(tolerance))
    above = lv.isNotNull() & co.isNotNull() & (lv > co)
    below = lv.isNotNull() & co.isNotNull() & dp.isNotNull() & (lv < co - dp)
    issue = F.when(mismatch, "mismatch").when(above, "above_wellhead").when(below, "below_bottom")
    return (
        wells.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("export_id", "sheet_pos", "row_pos", "site", "well", "date", "level_m", "issue")
    )


def suspected_rows(cells: DataFrame) -> DataFrame:
    """Rows whose cells have the same hash as those of another row of their sheet: ``export_id, sheet_pos, row_pos``."""
    hashed = filled_cells(cells).groupBy(*SHEET_KEY, "row_pos").agg(F.bit_xor(F.xxhash64("col_pos", "text")).alias("_hash"))
    alike = F.count(F.lit(1)).over(Window.partitionBy(*SHEET_KEY, "_hash"))
    return hashed.withColumn("_alike", alike).filter(F.col("_alike") >= 2).select(*SHEET_KEY, "row_pos")


def repeated_rows(layout: DataFrame, cells: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """Groups of data rows of one sheet holding the same set of ``(col_pos, text)`` pairs.

    Only suspected rows are compared by their exact cell content; ``suspects``
    is the output of :func:`suspected_rows` when the caller has stored it. Rows
    are grouped by that content, so a very large sheet is spread over many
    groups rather than held by one task.
    """
    if suspects is None:
        suspects = suspected_rows(cells)
    dc = data_cells(layout, cells.join(suspects, [*SHEET_KEY, "row_pos"], "left_semi"), ("instrument",))
    signatures = dc.groupBy(*BLOCK_KEY, "row_pos", "instrument").agg(
        F.array_sort(F.collect_list(F.struct("col_pos", "text"))).alias("_cells")
    )
    groups = signatures.groupBy(*SHEET_KEY, "instrument", "_cells").agg(
        F.min("row_pos").alias("first_row"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select(*SHEET_KEY, "instrument", "first_row", "copies")
