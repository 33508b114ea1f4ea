"""Builders of small delivered tables for tests: exports, sheets and cells from Python grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hydrospark.sources.tables import CELLS_SCHEMA, EXPORTS_SCHEMA, SHEETS_SCHEMA, Tables


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def _cell(value):
    """Cell type and stored text of a grid value: None is absent, '' is a blank cell, ('d', n) a date serial."""
    if value is None:
        return None
    if value == "":
        return ("blank", None)
    if isinstance(value, tuple):
        return value
    if isinstance(value, (int, float)):
        return ("n", repr(value) if isinstance(value, float) else str(value))
    return ("s", value)


class Workbooks:
    """Collects exports, their sheets and cells, then builds the three tables."""

    def __init__(self):
        self.exports: list[tuple] = []
        self.sheets: list[tuple] = []
        self.cells: list[tuple] = []

    def export(self, export_id: int, site: str, kind: str, exported: str, received: str | None = None) -> int:
        stamp = exported.replace("-", "").replace(" ", "-").replace(":", "")[:13]
        self.exports.append((export_id, site, kind, f"{site}_{stamp}_{kind.upper()}.xlsx", ts(exported), ts(received or exported)))
        return export_id

    def sheet(self, export_id: int, pos: int, name: str, grid: list[list], first_row: int = 1, hidden: bool = False) -> None:
        self.sheets.append((export_id, pos, name, hidden))
        for i, row in enumerate(grid):
            for j, value in enumerate(row):
                cell = _cell(value)
                if cell is not None:
                    self.cells.append((export_id, pos, first_row + i, j + 1, cell[0], cell[1]))

    def tables(self, spark: SparkSession) -> Tables:
        return Tables(
            exports=spark.createDataFrame(self.exports, EXPORTS_SCHEMA),
            sheets=spark.createDataFrame(self.sheets, SHEETS_SCHEMA),
            cells=spark.createDataFrame(self.cells, CELLS_SCHEMA),
        )


BANNER = [["MONITORAMENTO"], ["Estação"]]
WELL_HEADER = ["Data", "Cota da Boca (m)", "Leitura (m)", "Profundidade do Furo (m)", "Nível d'Água (m)", "Observações"]


def station_sheet(value_header: str, rows: list[list]) -> list[list]:
    return BANNER + [["Data", value_header]] + rows


def well_sheet(rows: list[list], header: list[str] = WELL_HEADER) -> list[list]:
    return BANNER + [header] + rows
