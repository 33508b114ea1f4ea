"""Queries compared with their SQL statements, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from hydrospark.operators import merge, sheets
from hydrospark.operators.merge import export_dedupe, late_exports
from hydrospark.sources import catalog, ingest
from hydrospark.sources.tables import load_tables

TABLES = ("exports", "export_sheets", "sheet_cells")


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if v is None or (pd.api.types.is_scalar(v) and pd.isna(v)):
                vals.append(None)
            elif isinstance(v, float):
                vals.append(round(v, 9))
            elif hasattr(v, "to_pydatetime"):
                vals.append(pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat())
            else:
                vals.append(v.item() if hasattr(v, "item") else v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


CASES = {
    "sheet_catalog": (catalog.SHEET_CATALOG_SQL, lambda t: catalog.sheet_catalog(t.exports, t.sheets).drop("exported_at")),
    "sheet_filter": (catalog.SHEET_FILTER_SQL, lambda t: catalog.sheet_filter(t.exports, t.sheets)),
    "sheet_filter_any": (catalog.SHEET_FILTER_ANY_SQL, lambda t: catalog.sheet_filter_any(t.exports, t.sheets)),
    "promote_header": (sheets.PROMOTE_HEADER_SQL, lambda t: sheets.promote_header(t.cells)),
    "export_dedupe": (merge.EXPORT_DEDUPE_SQL, lambda t: export_dedupe(t.exports)),
    "late_exports": (merge.LATE_EXPORTS_SQL, lambda t: late_exports(t.exports)),
    "workbook_ingest": (ingest.WORKBOOK_INGEST_SQL, lambda t: ingest.workbook_ingest(t)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    sql, build = CASES[name]
    path = f"{data_root}/{folder}"
    got = build(load_tables(spark, path)).toPandas()
    want = _duck(path, sql)
    cols = list(got.columns)
    assert sorted(want.columns) == sorted(cols)
    assert _norm(got, cols) == _norm(want, cols)
