"""Every stored product of one small network, written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from workbooks import BANNER, Workbooks, well_sheet

from hydrospark.operators import correlate
from hydrospark.plans import jobs

D = dt.date
MARCH, APRIL, MAY, JUNE = (D(2021, m, 1) for m in (3, 4, 5, 6))


def _days(date: D) -> float:
    return float((date - D(1970, 1, 1)).days)


def _network(with_wells: bool) -> Workbooks:
    books = Workbooks()
    pumps = books.export(1, "S", "pumps", "2021-07-01")
    flow = ["Data", "Sensor de fluxo(m³/h)"]
    books.sheet(pumps, 1, "ELF-01", BANNER + [flow, ["30/03/2021", 10], ["05/04/2021", 20], ["01/06/2021", 30]])
    books.sheet(pumps, 2, "elf-02 ", BANNER + [flow, ["30/03/2021", 20], ["05/04/2021", 99]])
    books.sheet(pumps, 3, " ELF-03", BANNER + [flow, ["30/03/2021", 20], ["05/04/2021", "-"]])
    rain = books.export(2, "S", "rain", "2021-07-01")
    books.sheet(rain, 1, "TA-01", BANNER + [["Data", "Precipitação (mm)"], [("d", "44285"), 5], ["31/03/2021", 7.5], ["05/04/2021", "1,5"], [None, 4]])
    books.sheet(rain, 2, "ESTATÍSTICAS", [["Total"], ["12"]])
    stage = books.export(3, "S", "stage", "2021-07-01")
    read = ["Data", "Leitura Medida(m)"]
    books.sheet(stage, 1, "REGUA JUSANTE", BANNER + [read, ["31/03/2021", 2], ["02/04/2021", 9]])
    books.sheet(stage, 2, "REGUA MONTANTE", BANNER + [read, ["30/03/2021", 1], ["31/03/2021", 3], ["01/05/2021", 4]])
    if with_wells:
        wells = books.export(4, "S", "wells", "2021-07-01")
        rows = [["30/03/2021", 95, 5, 20, 90.0], ["31/03/2021", 95, 4, 20, 91.0], ["05/04/2021", 95, 3, 20, 92.0], ["07/04/2021", 95, 2, 20, 93.0], ["09/04/2021", 95, 0, 20, 95.0]]
        books.sheet(wells, 1, "REMDMN-01", well_sheet(rows))
        books.sheet(wells, 2, "REMEMN-02", well_sheet([["30/03/2021", 90, 1.75, 20, 88.25]]))
    return books


def _folder(spark, folder, with_wells: bool) -> str:
    tables = _network(with_wells).tables(spark)
    for name, rows in (("exports", tables.exports), ("export_sheets", tables.sheets), ("sheet_cells", tables.cells)):
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    return _folder(spark, tmp_path_factory.mktemp("network"), True)


def _rows(df, *columns) -> set[tuple]:
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_cells_are_labelled_and_dates_rendered(spark, network):
    cells = jobs.workbook_ingest(spark, network)
    rain = cells.where("sheet_name = 'TA-01'")
    assert _rows(rain, "site", "kind", "export_id", "sheet_pos", "row_pos", "col_pos", "cell_type", "text") == {
        ("S", "rain", 2, 1, r, c, k, t)
        for r, c, k, t in (
            (1, 1, "s", "MONITORAMENTO"), (2, 1, "s", "Estação"), (3, 1, "s", "Data"), (3, 2, "s", "Precipitação (mm)"), (4, 1, "d", "30/03/2021"), (4, 2, "n", "5"),
            (5, 1, "s", "31/03/2021"), (5, 2, "n", "7.5"), (6, 1, "s", "05/04/2021"), (6, 2, "s", "1,5"), (7, 2, "n", "4"),
        )
    }
    assert any("kind=rain" in f for f in cells.inputFiles())


def test_sheets_are_chosen_by_pattern(spark, network):
    assert _rows(jobs.sheet_filter(spark, network), "export_id", "sheet_pos") == {(1, 1), (1, 3)}  # case counts, blanks do not
    assert _rows(jobs.sheet_filter(spark, network, "rain", "TA"), "export_id", "sheet_pos") == {(2, 1), (2, 2)}  # a name may hold the pattern by accident
    assert _rows(jobs.sheet_filter_any(spark, network), "export_id", "sheet_pos") == {(3, 1), (3, 2)}


def test_rain_and_gauge_readings(spark, network):
    assert _rows(jobs.clean_rainfall(spark, network), "instrument", "row_pos", "date", "rain_mm") == {
        ("TA-01", 4, D(2021, 3, 30), 5.0), ("TA-01", 5, D(2021, 3, 31), 7.5), ("TA-01", 6, D(2021, 4, 5), None), ("TA-01", 7, None, 4.0)
    }
    assert _rows(jobs.clean_gauge(spark, network), "location", "row_pos", "date", "stage_m") == {
        ("downstream", 4, D(2021, 3, 31), 2.0), ("downstream", 5, D(2021, 4, 2), 9.0),
        ("upstream", 4, D(2021, 3, 30), 1.0), ("upstream", 5, D(2021, 3, 31), 3.0), ("upstream", 6, D(2021, 5, 1), 4.0),
    }


def test_forcing_series_are_stored_and_read_back(spark, network):
    series = jobs.forcing_series_build(spark, network)
    expected = {("S", "rainfall", m, v) for m, v in ((MARCH, 12.5), (APRIL, 0.0))}
    expected |= {("S", "upstream", m, v) for m, v in ((MARCH, 2.0), (APRIL, None), (MAY, 4.0))}
    expected |= {("S", "downstream", m, v) for m, v in ((MARCH, 2.0), (APRIL, None), (MAY, None))}
    assert _rows(series.where("series <> 'pumping'")) == expected
    assert {s for f in series.inputFiles() for s in f.split("/") if s.startswith("series=")} == {f"series={s}" for s in ("pumping", "rainfall", "upstream", "downstream")}


def test_season_report_is_written_by_bank(spark, network):
    report = jobs.well_season_report(spark, network)
    assert report.columns == ["site", "bank", "well", *[f"{s}_{v}" for s in ("wet", "dry") for v in ("mean", "max", "min", "median", "sd")]]
    assert _rows(report) == {
        ("S", "right", "REMDMN-01", 90.5, 91.0, 90.0, 90.5, 0.71, 93.33, 95.0, 92.0, 93.0, 1.53),
        ("S", "left", "REMEMN-02", 88.25, 88.25, 88.25, 88.25, None, None, None, None, None, None),
    }
    assert {s for f in report.inputFiles() for s in f.split("/") if s.startswith("bank=")} == {"bank=left", "bank=right"}


def test_date_extent(spark, network):
    assert _rows(jobs.date_extent(spark, network).where("kind <> 'pumps'")) == {
        ("S", "rain", "TA-01", D(2021, 3, 30), D(2021, 4, 5), 3),
        ("S", "stage", "REGUA JUSANTE", D(2021, 3, 31), D(2021, 4, 2), 2),
        ("S", "stage", "REGUA MONTANTE", D(2021, 3, 30), D(2021, 5, 1), 3),
        ("S", "wells", "REMDMN-01", D(2021, 3, 30), D(2021, 4, 9), 5),
        ("S", "wells", "REMEMN-02", D(2021, 3, 30), D(2021, 3, 30), 1),
    }


def test_monthly_charts(spark, network):
    band = lambda low, high: ("S", "wet_band", _days(MARCH), _days(MARCH), None, low, high)
    line = lambda layer, *points: {("S", layer, _days(m), None, v, None, None) for m, v in points}
    assert _rows(jobs.rainfall_chart_data(spark, network)) == line("series", (MARCH, 12.5), (APRIL, 0.0)) | {band(0.0, 500.0)}
    totals = _rows(jobs.pumping_monthly(spark, network), "month", "total")
    assert {m for m, _ in totals} == {MARCH, APRIL, MAY, JUNE} and (MAY, 0.0) in totals and (JUNE, 30.0) in totals
    assert _rows(jobs.pumping_chart_data(spark, network)) == line("series", *totals) | {band(0.0, 700_000.0)}
    upstream = line("upstream", (MARCH, 91.0), (APRIL, 91.0), (MAY, 93.0))
    downstream = line("downstream", (MARCH, 91.0), (APRIL, 91.0), (MAY, 91.0))
    assert _rows(jobs.reservoir_chart_data(spark, network)) == upstream | downstream | {band(88.5, 92.0)}


def test_hydrographs_are_one_folder_per_well(spark, network):
    chart = jobs.well_hydrograph_data(spark, network)
    start = _days(D(2021, 3, 30))
    right = chart.where("chart_id = 'S/REMDMN-01' AND layer <> 'trend'").drop("chart_id")
    assert _rows(right) == {
        ("level", start, None, 90.5, None, None), ("level", start + 7, None, 92.5, None, None),
        ("wet_band", start, start, None, 90.0, 95.5), ("ref_90", None, None, 90.0, None, None), ("ground", None, None, 95.0, None, None),
    }
    left = chart.where("chart_id = 'S/REMEMN-02' AND layer = 'wet_band'")
    assert _rows(left, "y_low", "y_high") == {(88.25, 90.5)}
    assert len({f.rsplit("/", 2)[1] for f in chart.inputFiles()}) == 2
    assert _rows(jobs.band_limits(spark, network)) == {("S", "right", "REMDMN-01", 90.0, 95.5), ("S", "left", "REMEMN-02", 88.25, 90.5)}


def test_a_network_without_wells_has_no_hydrographs(spark, tmp_path):
    folder = _folder(spark, tmp_path / "dry", False)
    assert jobs.well_hydrograph_data(spark, folder).collect() == []
    assert jobs.well_readings_merge(spark, folder).collect() == []
    assert jobs.well_season_report(spark, folder).collect() == []


def test_pair_matrix_by_hand(spark):
    values = {"rainfall": [1, 2, 3, 4], "pumping": [2, 4, 6, 8], "upstream": [4, 3, 2, 1], "downstream": [1, None, None, 2]}
    rows = [("S", s, m, None if v is None else float(v)) for s, line in values.items() for m, v in zip((MARCH, APRIL, MAY, JUNE), line)]
    series = spark.createDataFrame(rows, "site string, series string, month date, value double")
    found = {(r.series_a, r.series_b): (r.n, r.label) for r in correlate.pair_matrix(series).collect()}
    assert len(found) == 12
    assert found["rainfall", "pumping"] == found["pumping", "rainfall"] == (4, "1*")
    assert found["rainfall", "upstream"] == (4, "-1*") and found["downstream", "pumping"] == (2, None)
