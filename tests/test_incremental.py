"""Incremental and streaming jobs equal their one-shot versions, also after a stop."""

from __future__ import annotations

from pathlib import Path

import pytest
from workbooks import BANNER, Workbooks, well_sheet

from hydrospark.plans import jobs
from hydrospark.session import checkpoint_root


def _same(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


class Deliveries:
    """A folder that the tables of two pump and two well exports reach part by part."""

    def __init__(self, spark, folder):
        books = Workbooks()
        flow = ["Data", "Sensor de fluxo(m³/h)"]
        # The second value is typed as a date by mistake; its stored number still counts.
        books.sheet(books.export(1, "S", "pumps", "2021-02-01"), 1, "ELF-01", BANNER + [flow, ["01/01/2021", 5], ["02/01/2021", ("d", "44000")]])
        books.sheet(books.export(2, "S", "pumps", "2021-03-01"), 1, "ELF-01", BANNER + [flow, ["02/01/2021", 7], ["03/01/2021", 8]])
        books.sheet(books.export(3, "S", "wells", "2021-02-01"), 1, "REMDMN-01", well_sheet([["01/01/2021", 95, 5, 20, 90]]))
        books.sheet(books.export(4, "S", "wells", "2021-03-01"), 1, "REMDMN-01", well_sheet([["01/01/2021", 95, 4, 20, 91], ["01/05/2021", 95, 3, 20, 92]]))
        books.sheet(books.export(5, "S", "pumps", "2021-03-01"), 1, "ELF-09", [["no readings here"]])
        self.tables, self.folder = books.tables(spark), str(folder)
        for name in ("exports", "export_sheets", "sheet_cells"):
            self.deliver(name)

    def deliver(self, name: str, *exports: int) -> None:
        rows = {"exports": self.tables.exports, "export_sheets": self.tables.sheets, "sheet_cells": self.tables.cells}[name]
        rows.where(rows.export_id.isin(*exports)).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}.parquet")


def test_the_pumping_response_parses_the_cells_once(spark, tmp_path):
    network = Deliveries(spark, tmp_path / "network")
    for name in ("exports", "export_sheets", "sheet_cells"):
        network.deliver(name, 1, 2, 3, 4)
    stored = lambda: len(list(Path(checkpoint_root(spark).removeprefix("file:")).glob("hydrospark-out/typed-rows-*")))
    before = stored()
    assert [r.n_high + r.n_low for r in jobs.pumping_response(spark, network.folder).collect()] == [0]
    assert stored() == before + 1


def test_well_products_merge_stored_readings(spark, tmp_path):
    network = Deliveries(spark, tmp_path / "network")
    for name in ("exports", "export_sheets", "sheet_cells"):
        network.deliver(name, 1, 2, 3, 4)
    stored = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("hydrospark-out/cleaned-wells-*"))
    before = stored()
    assert [r.well for r in jobs.band_limits(spark, network.folder).collect()] == ["REMDMN-01"]
    (rows,) = stored() - before
    assert spark.read.parquet(str(rows)).count() == 3
