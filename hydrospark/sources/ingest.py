"""The canonical cell table: every stored cell labelled with its site, kind and sheet.

Date cells are rendered as day-first text; every other text is kept as
stored. Cells whose export or sheet is unknown are set aside in a
quarantine table rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.dates import render_serial_day_first
from hydrospark.sources import store
from hydrospark.sources.tables import Tables

CELL_TABLE_COLUMNS = [
    "site", "kind", "export_id", "exported_at", "sheet_pos", "sheet_name", "row_pos", "col_pos", "cell_type", "text",
]


# The canonical cell table in SQL over the three delivered tables.
WORKBOOK_INGEST_SQL = """
SELECT e.site, e.kind, c.export_id, e.exported_at, c.sheet_pos, s.sheet_name, c.row_pos, c.col_pos, c.cell_type,
  CASE WHEN c.cell_type = 'd' THEN coalesce(
      strftime(DATE '1899-12-30' + CAST(floor(TRY_CAST(trim(c.text) AS DOUBLE)) AS INTEGER), '%d/%m/%Y'), c.text)
    ELSE c.text END AS text
FROM sheet_cells c
JOIN export_sheets s ON c.export_id = s.export_id AND c.sheet_pos = s.sheet_pos
JOIN exports e ON c.export_id = e.export_id
WHERE c.text IS NOT NULL
"""


def exports_of_kind(tables: Tables, kind: str) -> Tables:
    """The exports of one kind with their cells.

    Cells of other exports are dropped where they are read, before anything is
    shuffled. Only when the export ids are too many to broadcast do they stay
    until the cells meet their sheets.
    """
    exports = tables.exports.filter(F.col("kind") == kind)
    ids, cells = exports.select("export_id"), tables.cells
    if ids.count() <= store.BROADCAST_ROWS:
        cells = cells.join(F.broadcast(ids), "export_id", "left_semi")
    return Tables(exports, tables.sheets, cells)


def known_sheets(tables: Tables) -> DataFrame:
    """Sheets of known exports with the export's labels."""
    return tables.sheets.select("export_id", "sheet_pos", "sheet_name").join(
        tables.exports.select("export_id", "site", "kind", "exported_at"), "export_id", "inner"
    )


def label_cells(cells: DataFrame, sheets: DataFrame, keep: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Non-blank cells joined to their labelled sheet, date cells rendered ``dd/MM/yyyy``; ``keep`` names more columns to pass on.

    With ``how="left"``, cells of unknown sheets stay, without labels.
    """
    present = cells.filter(F.col("text").isNotNull())
    joined = present.join(sheets, ["export_id", "sheet_pos"], how)
    text = F.when(F.col("cell_type") == "d", render_serial_day_first(F.col("text"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*CELL_TABLE_COLUMNS, *keep)


def workbook_ingest(tables: Tables) -> DataFrame:
    """The canonical cell table over all known exports and sheets."""
    return label_cells(tables.cells, known_sheets(tables))


def unknown_cells(tables: Tables) -> DataFrame:
    """Non-blank cells whose export or sheet is not in the catalog, with the reason."""
    present = tables.cells.filter(F.col("text").isNotNull())
    sheets = tables.sheets.select("export_id", "sheet_pos").join(tables.exports.select("export_id"), "export_id", "left_semi")
    orphans = present.join(sheets, ["export_id", "sheet_pos"], "left_anti")
    known_export = tables.exports.select("export_id", F.lit(True).alias("_known"))
    return orphans.join(known_export, "export_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown_export").otherwise("unknown_sheet")
    ).drop("_known")
