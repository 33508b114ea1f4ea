"""Sheet structure: header rows, header names, layouts, validation and typed rows."""

from __future__ import annotations

import datetime as dt


from hydrospark.operators import cleaning, sheets
from hydrospark.plans.network import Network
from workbooks import Workbooks, station_sheet, well_sheet


def _book():
    wb = Workbooks()
    e = wb.export(1, "MS-000001", "pumps", "2021-05-18 19:21:00")
    wb.sheet(e, 1, "Resumo", [["x"], ["y"], ["Data", "Sensor de fluxo(m³/h)"], ["01/01/2021", 5]])
    # Pump sheet with one empty leading row, an unparseable date, a decimal comma and a missing date.
    wb.sheet(
        e, 2, "ELF-01 ",
        station_sheet(" Sensor de fluxo(m³/h) ", [[("d", "44197"), 10.5], ["31/02/2021", 11], ["03/01/2021", "1,5"], ["", 7], [None, None, "note"]]),
        first_row=2,
    )
    # Pump sheet lacking the value header: quarantined.
    wb.sheet(e, 3, "ELF-02", station_sheet("Vazão", [["01/01/2021", 3]]))
    w = wb.export(2, "MS-000001", "wells", "2021-05-18 19:21:00")
    wb.sheet(
        w, 1, "REMDMN-01",
        well_sheet(
            [["05/01/2021", 95.0, 3.0, 20.0, 92.0, ""], ["12/01/2021", 95.0, "-", 20.0, "NaN", "SECO"]],
            header=["Data", "COTA DA BOCA (m)", "Leitura(m)", "Profundidade do Furo (m)", "NÍVEL D’ÁGUA (m)", "Nível d'Água (m)"],
        ),
    )
    return wb


def test_promote_header_and_names(spark):
    t = _book().tables(spark)
    headers = sheets.promote_header(t.cells)
    got = {(r.export_id, r.sheet_pos): r.header_row for r in headers.select("export_id", "sheet_pos", "header_row").distinct().collect()}
    assert got[(1, 2)] == 4 and got[(1, 1)] == 3 and got[(2, 1)] == 3
    names = {r.col_pos: r.name for r in sheets.normalize_headers(headers, t.exports).collect()}
    assert names == {1: "data", 2: "cota_da_boca_m", 3: "leitura_m", 4: "profundidade_do_furo_m", 5: "nivel_d_agua_m", 6: "nivel_d_agua_m_2"}


def test_validation_counts(spark):
    net = Network(_book().tables(spark))
    v = {(r.export_id, r.sheet_pos): r for r in net.validation.collect()}
    assert set(v) == {(1, 2), (1, 3), (2, 1)}
    pump = v[(1, 2)]
    assert (pump.valid, pump.rows, pump.bad_dates, pump.null_dates, pump.bad_values) == (True, 5, 1, 2, 1)
    assert pump.instrument == "ELF-01"
    bad = v[(1, 3)]
    assert (bad.valid, bad.rows, bad.bad_dates) == (False, None, None)
    well = v[(2, 1)]
    assert (well.valid, well.rows, well.bad_values) == (True, 2, 1)


def test_typed_rows(spark):
    net = Network(_book().tables(spark))
    pumps = sorted((r.row_pos, r.date, r.flow) for r in net.clean_pumping.collect())
    assert pumps == [
        (5, dt.date(2021, 1, 1), 10.5),
        (6, None, 11.0),
        (7, dt.date(2021, 1, 3), None),
        (8, None, 7.0),
        (9, None, None),
    ]
    wells = sorted((r.date, r.collar_m, r.reading_m, r.level_m, r.season, r.month) for r in net.clean_wells.collect())
    assert wells == [(dt.date(2021, 1, 5), 95.0, 3.0, 92.0, "wet", 1), (dt.date(2021, 1, 12), 95.0, None, None, "wet", 1)]


def test_bad_value_quarantine(spark):
    net = Network(_book().tables(spark))
    got = sorted((r.sheet_pos, r.row_pos, r.reason, r.date_text, r.value_text) for r in cleaning.bad_value_quarantine(net.rows, net.layout, net.tables.cells).collect())
    assert got == [(1, 5, "value", "12/01/2021", "NaN"), (2, 6, "date", "31/02/2021", "11"), (2, 7, "value", "03/01/2021", "1,5")]


def test_repeated_rows(spark):
    wb = Workbooks()
    e = wb.export(1, "MS-000001", "rain", "2021-05-18 10:00:00")
    wb.sheet(e, 1, "TA-01", station_sheet("Precipitação (mm)", [["01/01/2021", 2], ["01/01/2021", 2], ["02/01/2021", 2], ["01/01/2021", 2], ["01/01/2021 ", 2]]))
    net = Network(wb.tables(spark))
    got = [(r.first_row, r.copies, r.instrument) for r in cleaning.repeated_rows(net.layout, net.tables.cells).collect()]
    assert got == [(4, 3, "TA-01")]
    # Only rows that look alike are compared cell by cell.
    assert sorted(r.row_pos for r in cleaning.suspected_rows(net.tables.cells).collect()) == [4, 5, 7]


def test_sheet_catalog_roles(spark):
    from hydrospark.sources.catalog import sheet_catalog

    wb = Workbooks()
    wb.export(1, "MS-000001", "rain", "2021-05-18 10:00:00")
    wb.export(2, "MS-000001", "stage", "2021-05-18 10:00:00")
    wb.export(3, "MS-000001", "pumps", "2021-05-18 10:00:00")
    for pos, name in enumerate(["ESTATÍSTICAS", "TA-02", "TA-01"], 1):
        wb.sheet(1, pos, name, [["a"]])
    for pos, name in enumerate(["Régua JUSANTE", "Régua MONTANTE"], 1):
        wb.sheet(2, pos, name, [["a"]])
    wb.sheet(3, 1, "elf-03", [["a"]])
    t = wb.tables(spark)
    got = {(r.export_id, r.sheet_name): (r.role, r.rank) for r in sheet_catalog(t.exports, t.sheets).collect()}
    # The statistics sheet holds the rain pattern by accident; matching is by substring, as for the original workbooks.
    assert got[(1, "ESTATÍSTICAS")] == ("rain", 1)
    assert got[(1, "TA-01")] == ("rain", 3)
    assert got[(2, "Régua JUSANTE")] == ("downstream", 1)
    assert got[(2, "Régua MONTANTE")] == ("upstream", 1)
    assert got[(3, "elf-03")] == (None, None)
