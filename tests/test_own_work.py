"""Every job computes its answer from its input: hand-computed values and rewritten inputs."""

from __future__ import annotations

import os
import shutil
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hydrospark.operators import align, correlate, describe, sheets, trend
from hydrospark.plans import jobs
from hydrospark.plans.network import Network
from hydrospark.sources import ingest, store
from hydrospark.sources.tables import TABLE_FILES, load_tables


def _same(a, b):
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _copy(source: str, target) -> str:
    target.mkdir()
    for name in TABLE_FILES:
        shutil.copy(f"{source}/{name}", target / name)
        os.chmod(target / name, 0o644)
    return str(target)


def test_a_rewritten_input_gives_the_new_answer(spark, small_dir, tmp_path):
    data = _copy(small_dir, tmp_path / "net")
    path = next(f"{data}/{n}" for n in TABLE_FILES if n.startswith("exports"))
    before = {r.site for r in jobs.date_extent(spark, data).select("site").distinct().collect()}
    stamp = os.stat(path)
    exports = pd.read_parquet(path)
    exports["site"] = exports["site"].str.replace("MS-", "MT-")
    exports.to_parquet(path, index=False)
    os.utime(path, ns=(stamp.st_atime_ns, stamp.st_mtime_ns))
    spark.catalog.clearCache()
    after = {r.site for r in jobs.date_extent(spark, data).select("site").distinct().collect()}
    assert before and after == {s.replace("MS-", "MT-") for s in before}


def test_a_stuck_well_has_no_correlation(spark):
    # 91.3 read 3, 7, 6, 10 and 11 times: sums over counts would differ in the last digit.
    rows = [("S", "right", "W", date(2021, m, 1), date(2021, m, d + 1), 91.3) for m, n in enumerate((3, 7, 6, 10, 11), 1) for d in range(n)]
    wells = spark.createDataFrame(rows, "site string, bank string, well string, month_start date, date date, level_m double")
    series = spark.createDataFrame([("S", "rainfall", date(2021, m, 1), float(m * m)) for m in range(1, 6)], "site string, series string, month date, value double")
    row = correlate.pearson_test(describe.monthly_well_mean(wells), series).first()
    assert (row.n, row.r, row.p, row.label) == (5, None, None, None)


def test_a_perfect_line_correlates_fully_and_short_overlaps_are_guarded(spark):
    months = [date(2021, m, 1) for m in range(1, 6)]
    monthly = spark.createDataFrame([("S", "right", w, m, 90.0 - k) for w, n in (("A", 5), ("B", 4)) for k, m in enumerate(months[:n])], "site string, bank string, well string, month date, mean_level double")
    series = spark.createDataFrame([("S", "rainfall", m, 2.0 * k) for k, m in enumerate(months)], "site string, series string, month date, value double")
    tests, guard = correlate.pearson_test(monthly, series), correlate.overlap_guard(monthly, series)
    assert {r.well: (r.months_with_rain, r.guarded) for r in guard.collect()} == {"A": (5, False), "B": (4, True)}
    assert {r.well: r.rainfall for r in correlate.well_correlation_report(tests, guard).collect()} == {"A": "-1*", "B": None}


def test_no_band_without_residual_freedom():
    points = lambda n: pd.DataFrame({"site": "S", "bank": "right", "well": "W", "x": np.arange(n) * 7.0, "y": 90 + np.sin(np.arange(n))})
    six, twelve = (trend.band_for_well(points(n)) for n in (6, 12))
    assert len(six) and six.fit.notna().all() and six[["se", "lower", "upper"]].isna().all().all()
    assert (twelve.upper > twelve.lower).all()


def test_a_reading_pasted_twice_does_not_change_the_day(spark):
    day = date(2021, 3, 1)
    rows = [("S", "ELF-01", v) for v in (10.0, 10.0, 20.0)] + [("S", "ELF-02", 45.0), ("T", "ELF-01", None)]
    readings = spark.createDataFrame([(s, i, "pump", day, v) for s, i, v in rows], "site string, instrument string, role string, date date, value double")
    assert {r.site: r.pumping for r in align.pump_daily_distinct(readings).collect()} == {"S": 30.0, "T": None}


def test_large_sheets_are_joined_by_block_of_rows(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layout = spark.createDataFrame([(1, 1, 3, 20_000, 1, 2, True)], "export_id long, sheet_pos int, header_row long, last_row long, date_col int, value_col int, valid boolean")
        layout = layout.selectExpr("*", "1 AS collar_col", "1 AS reading_col", "1 AS depth_col", *[f"'x' AS {c}" for c in sheets.ROW_ATTRS])
        plan = sheets.sheet_rows(layout, load_tables(spark, small_dir).cells)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("block" in line for line in exchanges)


def test_well_products_read_only_the_cells_of_wells(spark, small_dir, monkeypatch):
    full = load_tables(spark, small_dir)
    own = ingest.exports_of_kind(full, "wells")
    ids = [r.export_id for r in full.exports.where("kind = 'wells'").collect()]
    assert ids and own.cells.count() == full.cells.where(F.col("export_id").isin(ids)).count() < full.cells.count()
    means = Network(own).monthly_well_mean.select("site", "bank", "well", "month", "n_levels")
    assert _same(Network(full).monthly_well_mean.select(*means.columns), means)
    # With too many exports to broadcast, the cells of other exports only leave later.
    monkeypatch.setattr(store, "BROADCAST_ROWS", 0)
    assert _same(means, Network(ingest.exports_of_kind(full, "wells")).monthly_well_mean)
