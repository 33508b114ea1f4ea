"""Daily alignment, monthly forcing series, season markers and forcing correlations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrospark.operators import align, correlate, seasons
from hydrospark.plans.network import Network
from readings import stations

D = dt.date


def _net(spark, rows):
    empty = None
    return Network(tables=empty, stations=stations(spark, rows), wells=None)


def test_pump_alignment_and_daily_mean(spark):
    rows = [
        ("S", "pumps", "ELF-01", "pump", D(2021, 1, 1), 10.0),
        ("S", "pumps", "ELF-01", "pump", D(2021, 1, 2), 20.0),
        ("S", "pumps", "ELF-02", "pump", D(2021, 1, 1), 30.0),
        ("S", "pumps", "ELF-02", "pump", D(2021, 1, 1), 50.0),
        ("S", "pumps", "ELF-02", "pump", D(2021, 1, 3), 99.0),
        ("S", "pumps", "ELF-03", "pump", D(2021, 1, 2), None),
        ("S", "pumps", "ELF-05", "pump", D(2021, 1, 2), 1000.0),
        ("S", "pumps", "ELF-04", "pump", D(2021, 1, 2), 40.0),
    ]
    net = _net(spark, rows)
    aligned = sorted((r.date, tuple(r["values"])) for r in net.aligned_pumps.collect())
    assert aligned == [
        (D(2021, 1, 1), (10.0, 30.0, None, None, None)),
        (D(2021, 1, 1), (10.0, 50.0, None, None, None)),
        (D(2021, 1, 2), (20.0, None, None, 40.0, 1000.0)),
    ]
    daily = sorted((r.date, r.pumping) for r in net.pump_daily.collect())
    assert daily == [(D(2021, 1, 1), 20.0), (D(2021, 1, 1), 30.0), (D(2021, 1, 2), 30.0)]


def test_monthly_totals_fill_gaps_with_zero(spark):
    rows = [
        ("S", "pumps", "ELF-01", "pump", D(2021, 1, 5), 10.0),
        ("S", "pumps", "ELF-01", "pump", D(2021, 1, 6), 5.0),
        ("S", "pumps", "ELF-01", "pump", D(2021, 3, 1), None),
        ("S", "pumps", "ELF-01", "pump", D(2021, 4, 1), 2.5),
        ("S", "rain", "TA-01", "rain", D(2021, 2, 1), 4.0),
        ("S", "rain", "TA-02", "rain", D(2021, 2, 1), 8.0),
        ("S", "rain", "TA-02", "rain", D(2021, 2, 2), 8.0),
    ]
    net = _net(spark, rows)
    pumping = sorted((r.month, r.total) for r in net.pumping_monthly.collect())
    assert pumping == [(D(2021, 1, 1), 15.0), (D(2021, 2, 1), 0.0), (D(2021, 3, 1), 0.0), (D(2021, 4, 1), 2.5)]
    rain = sorted((r.month, r.total) for r in net.rainfall_monthly.collect())
    assert rain == [(D(2021, 2, 1), 6.0)]


def test_reservoir_monthly_and_forward_fill(spark):
    rows = [
        ("S", "stage", "R MONTANTE", "upstream", D(2021, 1, 1), 2.0),
        ("S", "stage", "R MONTANTE", "upstream", D(2021, 1, 2), 4.0),
        ("S", "stage", "R JUSANTE", "downstream", D(2021, 1, 2), 1.0),
        ("S", "stage", "R JUSANTE", "downstream", D(2021, 2, 9), 7.0),
        ("S", "stage", "R MONTANTE", "upstream", D(2021, 4, 3), 5.0),
    ]
    net = _net(spark, rows)
    monthly = sorted((r.month, r.upstream, r.downstream) for r in net.reservoir_monthly.collect())
    assert monthly == [(D(2021, 1, 1), 3.0, 1.0), (D(2021, 2, 1), None, None), (D(2021, 3, 1), None, None), (D(2021, 4, 1), 5.0, None)]
    filled = sorted((r.month, r.upstream_filled, r.downstream_filled) for r in net.reservoir_filled.collect())
    assert filled == [(D(2021, 1, 1), 3.0, 1.0), (D(2021, 2, 1), 3.0, 1.0), (D(2021, 3, 1), 3.0, 1.0), (D(2021, 4, 1), 5.0, 1.0)]
    long = sorted((r.month, r.location, r.level) for r in net.gauge_long.collect() if r.month == D(2021, 1, 1))
    assert [g for _, g, _ in long] == ["downstream", "upstream"]
    assert [v for _, _, v in long] == [90.0, 92.0]


def _months(spark, start: dt.date, count: int):
    months = []
    y, m = start.year, start.month
    for _ in range(count):
        months.append(("S", D(y, m, 1), 1.0))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return spark.createDataFrame(months, "site string, month date, total double")


def test_season_edges_forced_markers(spark):
    df = _months(spark, D(2021, 2, 1), 10)
    got = [(r.month.month, r.season, r.marker) for r in seasons.season_edges(df, ["site"], "month").orderBy("month").collect()]
    assert got[0] == (2, "wet", "begin_wet")
    assert got[1] == (3, "wet", "end_wet")
    assert got[2] == (4, "dry", "begin_dry")
    assert got[7] == (9, "dry", "end_dry")
    assert got[8] == (10, "wet", "begin_wet")
    assert got[9] == (11, "wet", "end_wet")


def test_wet_intervals_of_a_calendar_year(spark):
    df = _months(spark, D(2021, 1, 1), 12)
    got = sorted((r.start_date, r.end_date) for r in seasons.monthly_wet_runs(df).collect())
    assert got == [(D(2021, 1, 1), D(2021, 3, 1)), (D(2021, 10, 1), D(2021, 12, 1))]


def test_pumping_rainfall_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=14)
    y = 0.6 * x + rng.normal(size=14)
    months = [D(2020 + k // 12, k % 12 + 1, 1) for k in range(14)]
    pumping = spark.createDataFrame([("S", m, float(v)) for m, v in zip(months, x)] + [("T", months[0], 1.0)], "site string, month date, total double")
    rain = spark.createDataFrame([("S", m, float(v)) for m, v in zip(months, y)] + [("T", months[0], 2.0)], "site string, month date, total double")
    got = {r.site: r for r in correlate.pumping_rainfall_correlation(pumping, rain).collect()}
    assert got["S"].n == 14
    assert got["S"].r == pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-12)
    assert got["T"].n == 1 and got["T"].r is None and got["T"].label is None


@pytest.mark.parametrize("leading", [None, 1, 4])
def test_daily_mean_total_equals_sum_over_aligned_rows(spark, leading):
    # Random readings made up for the test: up to seven pumps per site, repeated
    # dates and NULL values, so the aligned rows multiply.
    rng = np.random.default_rng(11)
    rows = []
    for site in ["A", "B", "C"]:
        for p in range(int(rng.integers(1, 8))):
            for _ in range(int(rng.integers(3, 30))):
                value = None if rng.random() < 0.25 else float(rng.integers(0, 400)) / 4
                rows.append((site, "pumps", f"P{p}", "pump", D(2021, 1, int(rng.integers(1, 7))), value))
    st = stations(spark, rows)
    values = F.col("values") if leading is None else F.slice("values", 1, leading)
    brute = (
        align.align_stations(st, "pump")
        .select("site", "date", align.array_mean(values).alias("m"))
        .groupBy("site", "date")
        .agg(F.coalesce(F.sum("m"), F.lit(0.0)).alias("m"))
    )
    want = {(r.site, r.date): r.m for r in brute.collect()}
    got = {(r.site, r.date): r.pumping for r in align.daily_mean_total(st, "pump", "pumping", leading).collect()}
    assert got.keys() == want.keys()
    for key, m in want.items():
        assert got[key] == pytest.approx(m, rel=1e-12, abs=1e-9)


def test_daily_mean_total_single_rows_and_trailing_repeats(spark):
    rows = [
        ("S", "pumps", "P1", "pump", D(2021, 1, 1), 10.0),
        ("S", "pumps", "P2", "pump", D(2021, 1, 1), 30.0),
        ("S", "pumps", "P4", "pump", D(2021, 1, 1), None),
        ("S", "pumps", "P5", "pump", D(2021, 1, 1), 1000.0),  # fifth pump: outside the mean, one row
        ("S", "pumps", "P1", "pump", D(2021, 1, 2), 10.0),
        ("S", "pumps", "P2", "pump", D(2021, 1, 2), 20.0),
        ("S", "pumps", "P5", "pump", D(2021, 1, 2), 1.0),
        ("S", "pumps", "P5", "pump", D(2021, 1, 2), 2.0),  # two rows: the date's row counts twice
        ("S", "pumps", "P1", "pump", D(2021, 1, 3), None),  # anchor without a value: sums to 0
        ("S", "pumps", "P2", "pump", D(2021, 1, 4), 7.0),  # no anchor row: no aligned row
        ("S", "pumps", "P3", "pump", D(2021, 1, 9), 1.0),
    ]
    got = {r.date: r.pumping for r in align.daily_mean_total(stations(spark, rows), "pump", "pumping", 4).collect()}
    assert got == {D(2021, 1, 1): 20.0, D(2021, 1, 2): 30.0, D(2021, 1, 3): 0.0}
