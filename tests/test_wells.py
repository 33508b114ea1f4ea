"""Well statistics, weekly series and the smoothed trend."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from hydrospark.operators import describe, trend, weekly
from hydrospark.plans.network import Network
from readings import wells

D = dt.date


def test_seasonal_stats_example(spark):
    rows = [("S", "right", "W1", 1, i, D(2021, 1, 1 + i), 95.0, v) for i, v in enumerate([90.0, 91.0, 93.0, 94.0, None])]
    rows.append(("S", "right", "W1", 1, 9, None, 95.0, 80.0))
    got = {r.season: r for r in describe.seasonal_stats(wells(spark, rows)).collect()}
    wet = got["wet"]
    assert (wet["mean"], wet["max"], wet["min"], wet["median"], wet["sd"]) == (92.0, 94.0, 90.0, 92.0, 1.83)
    dry = got["dry"]
    assert (dry["mean"], dry["sd"]) == (80.0, None)


def test_first_collar_keeps_a_missing_first_value(spark):
    rows = [
        ("S", "left", "W2", 1, 5, D(2021, 1, 1), None, 90.0),
        ("S", "left", "W2", 1, 6, D(2021, 1, 8), 96.0, 90.0),
        ("S", "left", "W3", 2, 9, D(2021, 1, 1), 97.0, 90.0),
        ("S", "left", "W3", 1, 9, D(2021, 1, 1), 95.5, 90.0),
    ]
    got = {r.well: r.ground_m for r in describe.first_collar(wells(spark, rows)).collect()}
    assert got == {"W2": None, "W3": 95.5}


def test_week_repair_moves_a_doubled_week(spark):
    dates = [D(2021, 1, 1), D(2021, 1, 15), D(2021, 1, 16), D(2021, 1, 22)]
    rows = [("S", "right", "W1", 1, i + 1, d, 95.0, 90.0 + i) for i, d in enumerate(dates)]
    got = sorted((r.row_pos, r.week, r.repaired_week, r.week_key) for r in weekly.week_repair(wells(spark, rows)).collect())
    assert [w for _, w, _, _ in got] == [1, 3, 3, 4]
    assert [w for _, _, w, _ in got] == [1, 2, 3, 4]
    assert got[1][3] == "22021"


def test_weekly_series_strict_mean_and_spine(spark):
    rows = [
        ("S", "right", "W1", 1, 1, D(2021, 1, 1), 95.0, 90.0),
        ("S", "right", "W1", 1, 2, D(2021, 1, 2), 95.0, 92.0),
        ("S", "right", "W1", 1, 3, D(2021, 1, 15), 95.0, None),
        ("S", "right", "W1", 1, 4, D(2021, 1, 16), 95.0, 91.0),
        ("S", "right", "W1", 1, 5, D(2021, 1, 30), 95.0, 93.0),
    ]
    net = Network(None, stations=None, wells=wells(spark, rows))
    series = sorted((r.date, r.week_key, r.level) for r in net.weekly_series.collect())
    assert [d for d, _, _ in series] == [D(2021, 1, 1), D(2021, 1, 8), D(2021, 1, 15), D(2021, 1, 22), D(2021, 1, 29)]
    # Weeks 1, 1, 3, 3, 5 are repaired to 1, 2, 2, 4, 5: week 2 then holds a missing level, so its mean is missing.
    assert [v for _, _, v in series] == [90.0, None, None, 91.0, 93.0]


def _brute_fit(x, y, x0, span=0.75):
    n = len(x)
    q = int(math.floor(span * n))
    h = np.sort(np.abs(x - x0))[q - 1]
    d = np.abs(x - x0)
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if (w > 0).sum() < 3:
        return None
    basis = np.vstack([np.ones(n), x - x0, (x - x0) ** 2]).T
    coef = np.linalg.solve(basis.T @ (w[:, None] * basis), basis.T @ (w * y))
    return float(coef[0])


def _weekly_frame(spark, x_days, levels):
    base = D(1970, 1, 1)
    rows = [("S", "right", "W1", base + dt.timedelta(days=int(xd)), float(v)) for xd, v in zip(x_days, levels)]
    return spark.createDataFrame(rows, "site string, bank string, well string, date date, level double")


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.sort(rng.choice(np.arange(18000, 19500), size=40, replace=False)).astype(float)
    y = 90 + np.sin(x / 200.0) + rng.normal(scale=0.2, size=40)
    got = {r.grid_index: r for r in trend.loess_trend(_weekly_frame(spark, x, y)).collect()}
    assert len(got) == 80
    for i, r in got.items():
        x0 = x.min() + i * (x.max() - x.min()) / 79
        assert r.x == pytest.approx(x0)
        assert r.fit == pytest.approx(_brute_fit(x, y, x0), rel=1e-9, abs=1e-7)
    band = {r.grid_index: r for r in trend.loess_band(_weekly_frame(spark, x, y)).collect()}
    for i, r in band.items():
        assert r.fit == pytest.approx(got[i].fit, abs=1e-7)
        assert r.lower < r.fit < r.upper


def test_loess_reproduces_a_quadratic(spark):
    x = np.arange(0, 7 * 30, 7, dtype=float) + 18000
    y = 0.001 * (x - 18100) ** 2 - 0.3 * (x - 18100) + 91
    for r in trend.loess_trend(_weekly_frame(spark, x, y)).collect():
        assert r.fit == pytest.approx(0.001 * (r.x - 18100) ** 2 - 0.3 * (r.x - 18100) + 91, abs=1e-6)


def test_band_degrees_of_freedom_of_twelve_weekly_points():
    x = np.arange(0, 78, 7, dtype=float)
    q = int(math.floor(0.75 * len(x)))
    big_l = np.vstack([trend._smoother_row(x, xi, q) for xi in x])
    m = np.eye(len(x)) - big_l
    m = m.T @ m
    assert float(np.trace(m) ** 2 / np.sum(m * m)) == pytest.approx(6.889631, abs=1e-6)


def _t_cdf_brute(t: float, nu: float) -> float:
    """CDF of Student's t by Simpson integration of its density from 0 to t."""
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    steps = 20000
    h = t / steps
    f = [c * (1 + (k * h) ** 2 / nu) ** (-(nu + 1) / 2) for k in range(steps + 1)]
    area = h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))
    return 0.5 + area


@pytest.mark.parametrize("nu", [1.0, 2.5, 6.889631, 10.0, 57.3])
def test_student_t_quantile(nu):
    t = trend.student_t_quantile(0.975, nu)
    assert _t_cdf_brute(t, nu) == pytest.approx(0.975, abs=1e-9)
    assert trend.student_t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
