"""Studies of wells, reservoir and pumps against hand-computed values and plain Python."""

from __future__ import annotations

import datetime as dt
import re
import itertools
import math

import numpy as np
import pytest

from readings import stations, wells
from workbooks import BANNER, Workbooks, ts

from hydrospark.operators import backwater, banks, history, neighbours, outliers, regression, shifts, volumes
from hydrospark.plans.network import Network

D = dt.date
MONTHLY = "site string, bank string, well string, month date, mean_level double, n_levels bigint"
SERIES = "site string, series string, month date, value double"
WEEKLY = "site string, bank string, well string, date date, week int, year int, week_key string, level double"


def _months(first: D, count: int) -> list[D]:
    return [D(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(count)]


def _monthly(spark, levels: dict[tuple[str, str], list[float | None]], first=D(2020, 1, 1), site="S"):
    rows = [(site, bank, well, m, None if v is None else float(v), 1) for (bank, well), values in levels.items() for m, v in zip(_months(first, len(values)), values)]
    return spark.createDataFrame(rows, MONTHLY)


def test_forcing_regression_equals_least_squares(spark):
    r = np.random.default_rng(5)
    months = _months(D(2020, 1, 1), 30)
    x = np.column_stack([r.gamma(2, 50, 30), 1e5 + 1e4 * r.normal(size=30), 91 + r.normal(size=30), r.normal(size=30)])
    level = 80 + x @ [0.01, -1e-5, 0.4, 0.0] + 0.05 * r.normal(size=30)
    levels = {("right", "W1"): [None if k == 3 else v for k, v in enumerate(level)], ("right", "flat"): [5.0] * 30, ("left", "short"): list(level[:5])}
    names = ["rainfall", "pumping", "upstream", "downstream"]
    forcing = [("S", s, m, None if (k, j) == (7, 1) else float(x[k, j])) for k, m in enumerate(months) for j, s in enumerate(names)]
    # In site T the downstream gauge repeats the upstream one with an offset, and site U has no rain series.
    forcing += [("T", s, m, float(x[k, min(j, 2)]) + (j == 3)) for k, m in enumerate(months) for j, s in enumerate(names)]
    forcing += [("U", s, m, float(x[k, j])) for k, m in enumerate(months) for j, s in enumerate(names) if j]
    monthly = _monthly(spark, levels)
    for site in "TU":
        monthly = monthly.unionByName(_monthly(spark, {("right", "W"): list(level)}, site=site))
    found = {(f.site, f.well, f.series): f for f in regression.forcing_regression(monthly, spark.createDataFrame(forcing, SERIES)).collect()}
    assert len(found) == 20

    used = [k for k in range(30) if k not in (3, 7)]
    design = np.column_stack([np.ones(28), x[used]])
    beta, rss, *_ = np.linalg.lstsq(design, level[used], rcond=None)
    error = np.sqrt(rss[0] / 23 * np.diag(np.linalg.inv(design.T @ design)))
    for j, s in enumerate(names, 1):
        f = found["S", "W1", s]
        assert f.n == 28
        assert (f.coefficient, f.std_error, f.t_value) == pytest.approx((beta[j], error[j], beta[j] / error[j]), rel=1e-6)
        assert f.r2 == pytest.approx(1 - rss[0] / ((level[used] - level[used].mean()) ** 2).sum(), rel=1e-9)
        assert f.significant == (abs(beta[j] / error[j]) > 2.0686576)  # two-sided 5 % point of t with 23 degrees of freedom
    for site, well, n in (("S", "flat", 29), ("S", "short", 5), ("T", "W", 30), ("U", "W", 0)):
        f = found[site, well, "upstream"]
        assert (f.n, f.coefficient, f.std_error, f.t_value, f.significant, f.r2) == (n, None, None, None, None, None)


def test_readings_history_follows_both_times(spark):
    schema = "site string, kind string, instrument string, date date, export_id long, exported_at timestamp, sheet_pos int, row_pos long, value double"
    day, stamp = D(2021, 1, 1), {k: ts(f"2021-0{k}-01") for k in range(1, 8)}
    # export: written, received. 2 arrives after 3, which outranks it; 5 and 6 arrive together.
    times = {1: (1, 1), 2: (2, 4), 3: (3, 3), 5: (5, 6), 6: (6, 6)}
    rows = [("S", "pumps", "P", day, e, stamp[times[e][0]], 1, 4, float(e)) for e in times]
    rows += [("S", "pumps", "P", day, 1, stamp[1], 1, 9, None), ("S", "pumps", "P", None, 1, stamp[1], 1, 5, 1.0), ("S", "rain", "P", day, 2, stamp[2], 1, 4, 7.0)]
    exports = spark.createDataFrame([(e, stamp[r]) for e, (_, r) in times.items()], "export_id long, received_at timestamp")
    found = history.readings_history(spark.createDataFrame(rows, schema), exports).collect()
    assert {(f.kind, f.export_id, f.row_pos, f.value, f.valid_from, f.valid_to) for f in found} == {
        ("pumps", 1, 4, 1.0, stamp[1], stamp[3]),
        ("pumps", 1, 9, None, stamp[1], stamp[3]),
        ("pumps", 3, 4, 3.0, stamp[3], stamp[6]),
        ("pumps", 6, 4, 6.0, stamp[6], None),
        ("rain", 2, 4, 7.0, stamp[4], None),
    }


def test_backwater_periods_use_the_latest_elevation(spark):
    stage = stations(spark, [("S", "stage", "M", "upstream", D(2021, 1, k), v) for k, v in ((2, 1.0), (2, 3.0), (5, None), (9, 0.5))] + [("S", "stage", "J", "downstream", D(2021, 1, 1), 9.0)])
    levels = {1: 80.0, 2: 90.0, 3: 90.9995, 4: 91.5, 6: 90.5, 9: 89.0, 30: 89.4995}
    rows = [("S", "right", "W", 1, k, D(2021, 1, k), None, v) for k, v in levels.items()] + [("S", "right", "W", 1, 50, D(2021, 1, 4), None, None)]
    found = backwater.backwater_periods(backwater.compared_heads(stage, wells(spark, rows))).orderBy("start_date").collect()
    assert [(f.start_date.day, f.end_date.day, f.dates) for f in found] == [(2, 2, 1), (6, 9, 2)]
    assert [(f.max_head, f.mean_head) for f in found] == [pytest.approx((1.0, 1.0)), pytest.approx((0.5, 0.5))]


def test_level_outliers_by_hand(spark):
    values = [10.0, 10.1, 10.0, 10.2, 15.0, 10.1, 10.0]
    rows = [("S", "left", "W", 1, k, D(2021, 1, 1 + k), None, v) for k, v in enumerate(values)]
    rows += [("S", "left", "W", 1, 20, D(2021, 1, 5), None, 15.2), ("S", "left", "W", 1, 21, None, None, 99.0), ("S", "left", "W", 1, 22, D(2021, 2, 1), None, None)]
    stage = stations(spark, [("S", "stage", "M", "upstream", D(2021, 1, k), 2.0) for k in range(1, 9)] + [("S", "pumps", "P", "pump", D(2021, 1, k), k**3.0) for k in range(1, 9)])
    (found,) = outliers.level_outliers(stage, wells(spark, rows)).collect()
    # Values 10, 10.1, 10, 10.2, 15.1, 10.1, 10: median 10.1, deviations 0.1, 0, 0.1, 0.1, 5, 0, 0.1.
    assert (found.kind, found.instrument, found.date, found.value, found.median) == ("wells", "W", D(2021, 1, 5), pytest.approx(15.1), 10.1)
    assert found.limit == pytest.approx(0.44478)


def test_level_outliers_sort_each_window_a_few_times(spark):
    found = outliers.level_outliers(stations(spark, []), wells(spark, [("S", "left", "W", 1, 1, D(2021, 1, 1), None, 1.0)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?:sort_array|array_sort)\(", plan)) <= 6


def test_pumped_volume_is_spread_over_days_and_cut_at_resets(spark):
    days = [(D(2021, 1, 30), 100.0), (D(2021, 1, 30), 90.0), (D(2021, 2, 3), 130.0), (D(2021, 2, 5), 20.0), (D(2021, 2, 6), 20.0), (D(2021, 2, 7), None), (None, 5.0)]
    meters = spark.createDataFrame([("S", "P1", d, v) for d, v in days] + [("S", "P2", D(2021, 1, 1), 7.0)], "site string, instrument string, date date, value double")
    found = {f.month: (f.volume_m3, f.pump_days) for f in volumes.pumped_volume(meters).collect()}
    # 40 m3 over 31 January to 3 February; the reset on 5 February has no volume; an unchanged day counts.
    assert found == {D(2021, 1, 1): (pytest.approx(10.0), 1), D(2021, 2, 1): (pytest.approx(30.0), 4)}


def test_pump_meters_are_merged_like_their_flows(spark):
    books = Workbooks()
    header = ["Data", "Sensor de fluxo(m³/h)", " Totalizador (m³) ", "Totalizador (m³)"]
    books.sheet(books.export(1, "S", "pumps", "2021-02-01"), 1, "ELF-01", BANNER + [header, ["01/01/2021", 5, 100, 1], ["02/01/2021", 5, "1,5", 1]])
    books.sheet(books.export(2, "S", "pumps", "2021-03-01"), 1, "ELF-01", BANNER + [header, ["02/01/2021", None, 160, 1]])
    books.sheet(books.export(3, "S", "pumps", "2021-03-01"), 1, "ELF-02", BANNER + [header[:2], ["02/01/2021", 5]])
    found = Network(books.tables(spark)).pump_meters.collect()
    assert {(f.instrument, f.date.day, f.value, f.export_id) for f in found} == {("ELF-01", 1, 100.0, 1), ("ELF-01", 2, 160.0, 2), ("ELF-02", 2, None, 3)}


def _every_division(n: int, shortest: int):
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), count):
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts, n])):
                yield list(cuts)


def test_best_segments_equal_trying_every_division():
    r = np.random.default_rng(8)
    for case in range(150):
        n, shortest = int(r.integers(2, 15)), int(r.integers(1, 4))
        values = np.repeat(r.normal(size=n), r.integers(1, 5, n))[:n] + (case % 3) * 0.3 * r.normal(size=n)
        penalty = float(r.uniform(0.01, 1.5))
        cost = lambda cuts: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise([0, *cuts, n])) + penalty * len(cuts)
        if n >= shortest:
            assert shifts.best_segments(values, shortest, penalty) == min(_every_division(n, shortest), key=lambda c: (round(cost(c), 7), len(c), c))


def test_level_shifts_ignore_seasons(spark):
    season = [math.sin(k * math.pi / 6) for k in range(48)]
    moved = [90 + s + 0.5 * (k >= 24) for k, s in enumerate(season)]
    levels = {("right", "moved"): moved, ("right", "steady"): [90 + s for s in season], ("left", "short"): moved[13:36], ("left", "empty"): [None] * 30}
    (found,) = shifts.level_shifts(_monthly(spark, levels)).collect()
    assert (found.well, found.month, found.months, found.shift_m) == ("moved", D(2022, 1, 1), 24, pytest.approx(0.5))


def test_rank_test_by_hand():
    assert banks.rank_test([1.0]) == (0, None)
    assert banks.rank_test([1.0, 2.0, 3.0]) == (3, 2 / 6)
    assert banks.rank_test([1.0, 2.0, 3.0, 0.0]) == (0, 1.0)
    assert banks.rank_test([4.0, 3.0, 2.0, 1.5]) == (-6, 2 / 24)
    assert sum(banks.orderings_by_inversions(7)) == math.factorial(7)


def test_bank_trend_compares_wells_with_themselves(spark):
    a = [10.0] * 12 + [11.0] * 12 + [None] * 24
    b = [None] * 12 + [50.0] * 12 + [None] * 12 + [50.5, 51.5] + [None] * 10
    late = [None] * 24 + [1.0] * 12 + [None] * 12  # 2022 shares no well with another year
    found = {f.bank: f for f in banks.bank_level_trend(_monthly(spark, {("right", "a"): a, ("right", "b"): b, ("right", "c"): late, ("left", "a"): a[:12]})).collect()}
    right = found["right"]
    # Indices: 2020 0, 2021 1, 2023 2; changes per year 1, 2/3 and 1/2.
    assert (right.years, right.slope, right.s, right.p) == (3, pytest.approx(2 / 3), 3, pytest.approx(1 / 3))
    assert (found["left"].years, found["left"].slope, found["left"].s, found["left"].p) == (1, None, 0, None)


def _weekly(spark, levels: dict[str, list[float | None]]):
    rows = []
    for well, values in levels.items():
        for k, v in enumerate(values):
            year, week = 2020 + k // 52, k % 52 + 1
            rows.append(("S", "right", well, D(year, 1, 1) + dt.timedelta(days=7 * week - 7), week, year, f"{week}{year}", None if v is None else float(v)))
    return spark.createDataFrame(rows, WEEKLY)


def test_gaps_are_read_off_the_best_donor(spark):
    r = np.random.default_rng(2)
    good, poor = r.normal(size=70), r.normal(size=70)
    own = 3 + 2 * good + 0.01 * r.normal(size=70)
    blank = lambda values, *weeks: [None if k in weeks else v for k, v in enumerate(values)]
    series = {"own": blank(own, 4, 5, 6), "good": blank(good, 5, 6), "poor": blank(poor, 6), "stuck": [1.0] * 70, "new": blank(own, *range(30))}
    found = {(f.well, (f.date - D(2020, 1, 1)).days // 7): f for f in neighbours.fill_gaps(_weekly(spark, series)).collect()}
    for week, name, donor in ((4, "good", good), (5, "poor", poor)):
        used = [k for k in range(70) if series["own"][k] is not None and series[name][k] is not None]
        slope, intercept = np.polyfit(donor[used], own[used], 1)
        error = math.sqrt(((own[used] - intercept - slope * donor[used]) ** 2).sum() / (len(used) - 2))
        f = found["own", week]
        assert (f.donor, f.level, f.error_m) == (name, pytest.approx(intercept + slope * donor[week]), pytest.approx(error))
    assert (found["own", 6].level, found["own", 6].donor) == (None, None)
    assert found["own", 7].level == own[7] and found["own", 7].donor is None
    assert found["new", 3].level is None  # 40 weeks in common are too few


def test_similar_wells_equal_the_full_alignment(spark):
    r = np.random.default_rng(6)
    walk = np.cumsum(r.normal(size=80)) * 0.2
    series = {"a": walk[:70], "b": walk[3:73] + 10, "c": walk[9:79], "d": r.normal(size=70), "e": [None] * 30 + list(walk[:40])}
    found = {(f.well_a, f.well_b): f for f in neighbours.similar_wells(_weekly(spark, series)).collect()}

    def full(a, b):
        a, b = np.asarray(a) - np.mean(a), np.asarray(b) - np.mean(b)
        best = np.full((len(a) + 1, len(a) + 1), np.inf)
        best[0, 0] = 0
        for i in range(len(a)):
            for j in range(max(0, i - 4), min(len(a), i + 5)):
                best[i + 1, j + 1] = abs(a[i] - b[j]) + min(best[i, j], best[i, j + 1], best[i + 1, j])
        return best[-1, -1] / len(a)

    expected = {(x, y): full(series[x], series[y]) for x, y in itertools.combinations("abcd", 2)}
    assert set(found) == {pair for pair, distance in expected.items() if distance <= 0.1} >= {("a", "b")}
    assert found["a", "b"].distance_m == pytest.approx(expected["a", "b"]) and found["a", "b"].weeks == 70
    assert found["a", "b"].offset_m == pytest.approx(np.mean(series["a"]) - np.mean(series["b"]))


def test_gap_estimates_leave_one_row_for_each_missing_week(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=60)
    series = {name: list(base * (k + 1)) for k, name in enumerate("abcd")} | {"own": [None, None, *base[2:]]}
    found = neighbours.donor_estimates(_weekly(spark, series)).collect()
    assert sorted((f.well, f.gap, f.best.donor) for f in found) == [("own", 202001, "a"), ("own", 202002, "a")]
