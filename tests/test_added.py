"""Weekly gap runs and lagged rainfall correlation, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from hydrospark.operators import correlate, weekly

D = dt.date


def test_hydrograph_gaps(spark):
    levels = [90.0, None, None, 91.0, None, 92.0, None]
    rows = [("S", "right", "W1", D(2021, 1, 1) + dt.timedelta(days=7 * i), v) for i, v in enumerate(levels)]
    rows.append(("S", "left", "W9", D(2021, 1, 1), 90.0))
    series = spark.createDataFrame(rows, "site string, bank string, well string, date date, level double")
    got = sorted((r.well, r.gap_start, r.gap_end, r.weeks) for r in weekly.hydrograph_gaps(series).collect())
    assert got == [
        ("W1", D(2021, 1, 8), D(2021, 1, 15), 2),
        ("W1", D(2021, 1, 29), D(2021, 1, 29), 1),
        ("W1", D(2021, 2, 12), D(2021, 2, 12), 1),
    ]


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.month - 1 + k
    return D(d.year + m // 12, m % 12 + 1, 1)


def test_forcing_lag_correlation_matches_numpy(spark):
    rng = np.random.default_rng(11)
    months = [_add_months(D(2020, 1, 1), k) for k in range(30)]
    rain = rng.gamma(2.0, 50.0, size=30)
    level = 90 + 0.01 * np.roll(rain, 2) + rng.normal(scale=0.3, size=30)
    monthly = spark.createDataFrame(
        [("S", "right", "W1", m, float(v), 1) for m, v in zip(months, level)],
        "site string, bank string, well string, month date, mean_level double, n_levels int",
    )
    series = spark.createDataFrame(
        [("S", "rainfall", m, float(v)) for m, v in zip(months, rain)] + [("S", "pumping", months[0], 5.0)],
        "site string, series string, month date, value double",
    )
    got = {r.lag_months: r for r in correlate.forcing_lag_correlation(monthly, series).collect()}
    assert sorted(got) == list(range(7))
    by_month = dict(zip(months, rain))
    for lag, r in got.items():
        pairs = [(lv, by_month[_add_months(m, -lag)]) for m, lv in zip(months, level) if _add_months(m, -lag) in by_month]
        x, y = np.array(pairs).T
        assert r.n == len(pairs)
        assert r.r == pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-12)


def _t_two_sided_p(t: float, nu: int) -> float:
    """Two-sided p of Student's t by Simpson integration of its density from 0 to |t|."""
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    steps = 20000
    h = abs(t) / steps
    f = [c * (1 + (k * h) ** 2 / nu) ** (-(nu + 1) / 2) for k in range(steps + 1)]
    area = h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))
    return 1.0 - 2.0 * area


def test_pumping_response_matches_a_pooled_t_test(spark):
    rng = np.random.default_rng(5)
    months = [_add_months(D(2020, 1, 1), k) for k in range(25)]
    pumping = rng.gamma(3.0, 40.0, size=25)
    pumping[7] = np.median(pumping)  # an odd month exactly at the median: in neither regime
    level = 90 - 0.02 * pumping + rng.normal(scale=0.4, size=25)
    rows = [("S", "right", "W1", m, float(v), 1) for m, v in zip(months, level)]
    rows[3] = ("S", "right", "W1", months[3], None, 0)  # a month without a level
    rows += [("S", "left", "W2", months[0], 91.0, 1), ("T", "left", "W3", months[0], 92.0, 1)]
    monthly = spark.createDataFrame(rows, "site string, bank string, well string, month date, mean_level double, n_levels int")
    totals = spark.createDataFrame([("S", m, float(v)) for m, v in zip(months, pumping)], "site string, month date, total double")
    got = {r.well: r for r in correlate.pumping_response(monthly, totals).collect()}
    assert sorted(got) == ["W1", "W2", "W3"]

    med = float(np.median(pumping))
    high = [lv for k, lv in enumerate(level) if k != 3 and pumping[k] > med]
    low = [lv for k, lv in enumerate(level) if k != 3 and pumping[k] < med]
    n1, n2 = len(high), len(low)
    pooled = ((n1 - 1) * np.var(high, ddof=1) + (n2 - 1) * np.var(low, ddof=1)) / (n1 + n2 - 2)
    t = (np.mean(high) - np.mean(low)) / math.sqrt(pooled * (1 / n1 + 1 / n2))
    r = got["W1"]
    assert (r.n_high, r.n_low) == (n1, n2)
    assert r.difference == pytest.approx(np.mean(high) - np.mean(low), abs=1e-12)
    assert r.t == pytest.approx(t, rel=1e-9)
    assert r.p == pytest.approx(_t_two_sided_p(t, n1 + n2 - 2), abs=1e-9)
    assert got["W2"].t is None and got["W2"].p is None and got["W2"].n_high + got["W2"].n_low <= 1
    assert (got["W3"].n_high, got["W3"].n_low, got["W3"].t) == (0, 0, None)


def test_level_trend_matches_least_squares(spark):
    rng = np.random.default_rng(9)
    months = [_add_months(D(2019, 6, 1), k) for k in range(30)]
    level = 85 + 0.05 * np.arange(30) + rng.normal(scale=0.3, size=30)
    rows = [("S", "right", "W1", m, float(v), 1) for m, v in zip(months, level)]
    rows[4] = ("S", "right", "W1", months[4], None, 0)  # a month without a level
    rows += [
        ("S", "left", "W2", months[0], 91.0, 1),  # one month only
        ("S", "left", "W3", months[0], 90.0, 1),
        ("S", "left", "W3", months[12], 88.0, 2),  # two months: a slope, no error
        ("T", "left", "W4", months[0], 70.0, 1),
        ("T", "left", "W4", months[1], 70.0, 1),
        ("T", "left", "W4", months[2], 70.0, 1),  # flat: zero slope, r undefined
        ("T", "left", "W5", months[0], None, 0),  # no month with a level
    ]
    monthly = spark.createDataFrame(rows, "site string, bank string, well string, month date, mean_level double, n_levels int")
    got = {r.well: r for r in correlate.level_trend(monthly).collect()}
    assert sorted(got) == ["W1", "W2", "W3", "W4", "W5"]

    keep = [k for k in range(30) if k != 4]
    x = np.array([((months[k].year - 1970) * 12 + months[k].month - 1) / 12 for k in keep])
    y = level[keep]
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    n = len(x)
    se = math.sqrt(resid @ resid / (n - 2) / np.sum((x - x.mean()) ** 2))
    r = got["W1"]
    assert (r.months, r.first_month, r.last_month) == (n, months[0], months[29])
    assert r.slope == pytest.approx(slope, rel=1e-9)
    assert r.stderr == pytest.approx(se, rel=1e-9)
    assert r.r == pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-12)
    assert r.p == pytest.approx(_t_two_sided_p(slope / se, n - 2), abs=1e-9)

    assert (got["W2"].months, got["W2"].slope, got["W2"].stderr, got["W2"].p) == (1, None, None, None)
    assert got["W3"].months == 2 and got["W3"].slope == pytest.approx(-2.0) and got["W3"].stderr is None
    assert got["W4"].slope == 0.0 and got["W4"].stderr == 0.0 and got["W4"].r is None and got["W4"].p is None
    assert (got["W5"].months, got["W5"].first_month, got["W5"].slope, got["W5"].p) == (0, None, None, None)
