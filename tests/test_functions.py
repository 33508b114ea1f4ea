"""Column expressions: parsing, header names, rounding and the correlation test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hydrospark.functions.dates import day_first_text_to_date, parse_day_first, render_serial_day_first, serial_to_date
from hydrospark.functions.numbers import parse_number
from hydrospark.functions.stats import correlation_label, decimal_text, t_test_p
from hydrospark.functions.text import snake_name, strip_ws


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


DAY_FIRST_CASES = [
    (" 5/3/21 ", "s", dt.date(2021, 3, 5)),
    ("05.03.2021", "s", dt.date(2021, 3, 5)),
    ("05-03-2021", "s", dt.date(2021, 3, 5)),
    ("05/03/69", "s", dt.date(1969, 3, 5)),
    ("05/03/68", "s", dt.date(2068, 3, 5)),
    ("31/02/2021", "s", None),
    ("2021-03-05", "s", None),
    ("05 mar 2021", "s", None),
    ("05032021", "s", None),
    ("5/3/2021/1", "s", None),
    ("44256", "d", dt.date(2021, 3, 1)),
    ("44256.75", "d", dt.date(2021, 3, 1)),
    ("#N/A", "e", None),
    ("05/03/2021", "e", None),
]


def test_parse_day_first(spark):
    got = _one(spark, parse_day_first(F.col("t"), F.col("c")), [(t, c) for t, c, _ in DAY_FIRST_CASES], "t string, c string")
    assert got == [want for _, _, want in DAY_FIRST_CASES]


def test_render_serial(spark):
    got = _one(spark, render_serial_day_first(F.col("t")), [("44256",), ("43831.5",), ("garbage",)], "t string")
    assert got == ["01/03/2021", "01/01/2020", "garbage"]


NUMBER_CASES = [
    ("91.2", 91.2),
    (" 16 ", 16.0),
    ("-0.5", -0.5),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("2.5E-1", 0.25),
    ("1,5", None),
    ("NaN", None),
    ("Inf", None),
    ("-", None),
    ("", None),
    ("1.000,5", None),
    ("1d", None),
    ("#N/A", None),
    (None, None),
]


def test_parse_number(spark):
    got = _one(spark, parse_number(F.col("t")), [(t,) for t, _ in NUMBER_CASES], "t string")
    assert got == [want for _, want in NUMBER_CASES]


def test_strip_ws_unicode(spark):
    got = _one(spark, strip_ws(F.col("t")), [("  ELF-01 \t",), ("REMDMN-02　",)], "t string")
    assert got == ["ELF-01", "REMDMN-02"]


@pytest.mark.parametrize(
    "header, name",
    [
        ("NÍVEL D'ÁGUA (m)", "nivel_d_agua_m"),
        ("Nivel d’Agua (m)", "nivel_d_agua_m"),
        ("Nível d'Água (m)", "nivel_d_agua_m"),
        ("Leitura(m)", "leitura_m"),
        ("Data ", "data"),
        ("Cota da Boca (m)", "cota_da_boca_m"),
        ("Profundidade do Furo (m)", "profundidade_do_furo_m"),
        ("cotaDaBoca", "cota_da_boca"),
        ("***", "x"),
    ],
)
def test_snake_name(header, name):
    assert snake_name(header) == name


def test_decimal_text_and_label(spark):
    rows = [(0.8, 0.01), (-1.0, 0.0), (0.35, 0.2), (0.0, 0.9), (None, None)]
    got = _one(spark, correlation_label(F.col("r"), F.col("p")), rows, "r double, p double")
    assert got == ["0.8*", "-1*", "0.35", "0", None]
    assert _one(spark, decimal_text(F.col("r")), [(-0.0,), (12.5,)], "r double") == ["0", "12.5"]


def _t_density(x: float, nu: int) -> float:
    c = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    return c * (1 + x * x / nu) ** (-(nu + 1) / 2)


def _p_brute(r: float, n: int) -> float:
    """Two-sided p by Simpson integration of the t density from 0 to |t|."""
    nu = n - 2
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    steps = 20000
    h = t / steps
    s = _t_density(0, nu) + _t_density(t, nu)
    s += sum((4 if k % 2 else 2) * _t_density(k * h, nu) for k in range(1, steps))
    return 1 - 2 * (s * h / 3)


@pytest.mark.parametrize("r, n", [(0.5, 10), (0.3, 25), (-0.62, 7), (0.9, 4), (0.1, 3), (0.05, 120), (0.999, 5)])
def test_t_test_p_matches_integration(spark, r, n):
    got = _one(spark, t_test_p(F.col("r"), F.col("n")), [(r, n)], "r double, n bigint")[0]
    assert got == pytest.approx(_p_brute(r, n), abs=1e-7)


def test_t_test_p_edges(spark):
    got = _one(spark, t_test_p(F.col("r"), F.col("n")), [(1.0, 5), (-1.0, 6), (None, 9), (0.5, 2)], "r double, n bigint")
    assert got == [0.0, 0.0, None, None]


def test_day_first_dates_are_read_from_few_uses_of_the_text(spark):
    expression = str(day_first_text_to_date(F.col("cell_text"), trimmed=True))
    assert expression.count("cell_text") <= 6
    texts = [" 5/3/21 ", "05.03.2021", "29-02-2023", "29/2/24", "1/1/68", "1/1/69", "2021-03-05", "5/3/021", "0/1/2021", "1/13/2021", " 31/12/1999~", "~", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(day_first_text_to_date(F.col("t")).alias("d")).collect()
    march = dt.date(2021, 3, 5)
    assert [r.d for r in found] == [march, march, None, dt.date(2024, 2, 29), dt.date(2068, 1, 1), dt.date(1969, 1, 1), *[None] * 8]


def test_serials_and_numbers_at_the_ends_of_their_ranges(spark):
    texts = ["0", "44000", "44000.75", "1999999", "2958465", "2958466", "0000044000", "1e3", "9" * 400, "-.5", " 7 ", "1,5", "Infinity"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(serial_to_date(F.col("t")).cast("string").alias("d"), parse_number(F.col("t")).alias("n")).collect()
    june = "2020-06-18"
    assert [r.d for r in found] == ["1899-12-30", june, june, "7375-10-22", "9999-12-31", None, june, None, None, None, "1900-01-06", None, None]
    assert [r.n for r in found] == [0, 44000, 44000.75, 1999999, 2958465, 2958466, 44000, 1000, None, -0.5, 7, None, None]
