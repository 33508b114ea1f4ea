"""LOESS trend of weekly well levels and its pointwise confidence band.

Local quadratic regression with tricube weights (Cleveland 1979; Cleveland
and Devlin 1988), evaluated exactly at evenly spaced grid points. A well's
weekly series has about 52 points a year, so it is gathered per well and
the fit is computed with array functions inside the JVM. The band needs the
full smoother matrix, so it runs per well in pandas with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrospark.functions.dates import epoch_days
from hydrospark.operators.merge import WELL_KEY

SPAN = 0.75
GRID_POINTS = 80
CONFIDENCE = 0.95


def trend_points(weekly: DataFrame) -> DataFrame:
    """Points ``(x, y)`` of each well's weekly series: days since 1970-01-01 and non-NULL level.

    The points are hash-partitioned by well into the session's shuffle
    partition count. The fit is CPU work in Python over a few kilobytes per
    well, so the partitions must not be merged by size the way adaptive
    execution merges small shuffle partitions; the grouping then reuses this
    partitioning without a second shuffle.
    """
    pts = weekly.filter(F.col("level").isNotNull()).select(*WELL_KEY, epoch_days(F.col("date")).alias("x"), F.col("level").alias("y"))
    parts = int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pts.repartition(parts, *WELL_KEY)


TREND_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("well", T.StringType()),
        T.StructField("grid_index", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
    ]
)


def _grid(x: np.ndarray, grid: int) -> np.ndarray:
    """``grid`` evenly spaced points from the smallest to the largest x."""
    lo, hi = x.min(), x.max()
    return lo + (np.arange(grid) * (hi - lo)) / (grid - 1)


def _keyed(pdf: pd.DataFrame, cols: list[str], values: dict[str, np.ndarray]) -> pd.DataFrame:
    """A frame of ``values`` with the well key of ``pdf`` repeated on every row."""
    key = pdf.iloc[0]
    size = len(next(iter(values.values())))
    out = {c: [key[c]] * size for c in WELL_KEY}
    out.update(values)
    return pd.DataFrame(out, columns=cols)


def trend_for_well(pdf: pd.DataFrame, span: float = SPAN, grid: int = GRID_POINTS) -> pd.DataFrame:
    """Fit at ``grid`` evenly spaced points of one well's weekly points; no rows for fewer than 3 points."""
    cols = TREND_SCHEMA.fieldNames()
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    n = len(x)
    if n < 3:
        return pd.DataFrame(columns=cols)
    q = max(int(math.floor(span * n)), 1)
    x0 = _grid(x, grid)
    rows, ok = _smoother_rows(x, x0, q)
    fit = np.where(ok, rows @ y, np.nan)
    if not ok.all():
        fit = np.where(ok, fit.astype(object), None)
    return _keyed(pdf, cols, {"grid_index": np.arange(grid, dtype=np.int32), "x": x0, "fit": fit})


def loess_trend(weekly: DataFrame, span: float = SPAN, grid: int = GRID_POINTS) -> DataFrame:
    """Fit at ``grid`` evenly spaced points per well with at least 3 points.

    At x0 the bandwidth h is the floor(span*n)-th smallest distance; points
    closer than h get tricube weight (1 - (d/h)^3)^3, and the weighted
    least-squares quadratic is solved exactly at x0; the fit is NULL when
    fewer than 3 points have positive weight. Each well's weekly series
    (about 52 points a year, however often the well is read) is one group
    of ``applyInPandas``, so wells are fitted in parallel with NumPy.
    """
    pts = trend_points(weekly)
    return pts.groupBy(*WELL_KEY).applyInPandas(lambda pdf: trend_for_well(pdf, span, grid), schema=TREND_SCHEMA)


def _smoother_rows(x: np.ndarray, x0: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows l(x0) such that l(x0) @ y is the local quadratic fit at each point of ``x0``.

    All points of ``x0`` are done at once: the bandwidth is the q-th smallest
    distance, tricube weights vanish at and beyond it, and with u = (x - x0) / h
    the fit's weights are w * (g0 + g1 u + g2 u^2), where g solves the 3 x 3
    weighted moment system G g = e0 (G[a, b] = sum of w u^(a+b)). ``ok`` is
    False where the bandwidth is zero, fewer than 3 weights are positive or
    the system is singular; those rows are zero.
    """
    u = x[None, :] - x0[:, None]
    r = np.abs(u)
    h = np.partition(r, q - 1, axis=1)[:, q - 1]
    ok = h > 0
    hs = np.where(ok, h, 1.0)[:, None]
    u /= hs
    r /= hs
    # Products and in-place steps, because powers and new arrays take most of the time.
    w = np.maximum(1.0 - r * r * r, 0.0)
    w *= w * w
    ok &= np.count_nonzero(w, axis=1) >= 3
    u2 = u * u
    wu2 = w * u2
    m = [w.sum(axis=1), *(np.einsum("ij,ij->i", a, b) for a, b in ((w, u), (w, u2), (wu2, u), (wu2, u2)))]
    gram = np.stack([np.stack([m[a + b] for b in range(3)], axis=-1) for a in range(3)], axis=-2)
    gram[~ok] = np.eye(3)
    e0 = np.zeros((len(x0), 3, 1))
    e0[:, 0, 0] = 1.0
    try:
        g = np.linalg.solve(gram, e0)[:, :, 0]
    except np.linalg.LinAlgError:
        g = np.zeros((len(x0), 3))
        for i in range(len(x0)):
            try:
                g[i] = np.linalg.solve(gram[i], e0[i, :, 0])
            except np.linalg.LinAlgError:
                ok[i] = False
    ok &= np.isfinite(g).all(axis=1)
    u *= g[:, 1:2]
    u2 *= g[:, 2:3]
    u += u2
    u += g[:, 0:1]
    rows = np.multiply(w, u, out=w)
    rows[~ok] = 0.0
    return rows, ok


def _smoother_row(x: np.ndarray, x0: float, q: int) -> np.ndarray | None:
    """Weights l(x0) such that l(x0) @ y is the local quadratic fit at x0; None where it is undefined."""
    rows, ok = _smoother_rows(x, np.array([x0], dtype=float), q)
    return rows[0] if ok[0] else None


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    """CDF of Student's t on ``df`` (possibly fractional) degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * _betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(prob: float, df: float) -> float:
    """Quantile of Student's t by bisection on the CDF (prob > 0.5)."""
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < prob:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < prob:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


BAND_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("well", T.StringType()),
        T.StructField("grid_index", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)


def band_for_well(pdf: pd.DataFrame, span: float = SPAN, grid: int = GRID_POINTS, confidence: float = CONFIDENCE) -> pd.DataFrame:
    """Fit, standard error and band of one well's weekly points."""
    cols = [f.name for f in BAND_SCHEMA.fields]
    pdf = pdf.sort_values("x")
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    n = len(x)
    if n < 3:
        return pd.DataFrame(columns=cols)
    q = max(int(math.floor(span * n)), 1)
    big_l, all_ok = _smoother_rows(x, x, q)
    se_scale = t_mult = None
    # A local quadratic over three weighted points passes through them and leaves no residual.
    if all_ok.all() and np.count_nonzero(big_l, axis=1).max() > 3:
        resid = y - big_l @ y
        m = np.eye(n) - big_l
        tr_m = float(np.vdot(m, m))
        m = m.T @ m
        tr_m2 = float(np.vdot(m, m))
        if tr_m > 0 and tr_m2 > 0:
            se_scale = math.sqrt(float(resid @ resid) / tr_m)
            t_mult = student_t_quantile(0.5 + confidence / 2.0, tr_m * tr_m / tr_m2)
    x0 = _grid(x, grid)
    rows, ok = _smoother_rows(x, x0, q)
    fit = rows[ok] @ y
    values = {"grid_index": np.arange(grid, dtype=np.int32)[ok], "x": x0[ok], "fit": fit}
    if se_scale is not None:
        se = se_scale * np.sqrt(np.einsum("ij,ij->i", rows[ok], rows[ok]))
        values.update(se=se, lower=fit - t_mult * se, upper=fit + t_mult * se)
    else:
        values.update({c: np.full(len(fit), None, dtype=object) for c in ("se", "lower", "upper")})
    return _keyed(pdf, cols, values)


def loess_band(weekly: DataFrame, span: float = SPAN, grid: int = GRID_POINTS, confidence: float = CONFIDENCE) -> DataFrame:
    """Per well and grid point with a defined fit: ``fit, se, lower, upper``.

    s^2 = rss / tr(M) with M = (I - L)^T (I - L); se = s * |l(x0)|; the t
    multiplier has tr(M)^2 / tr(M^2) degrees of freedom. Runs in parallel over wells.
    """
    pts = trend_points(weekly)
    return pts.groupBy(*WELL_KEY).applyInPandas(lambda pdf: band_for_well(pdf, span, grid, confidence), schema=BAND_SCHEMA)
