"""Joint regression of well levels on the forcing series of their site."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.stats import SIGNIFICANCE, t_test_p
from hydrospark.operators.merge import WELL_KEY
from hydrospark.operators.resample import SERIES_NAMES

# Smallest eigenvalue of the series' correlation matrix at which they still count as independent.
INDEPENDENCE = 1e-11

_FIT = "coefficient array<double>, std_error array<double>, t_value array<double>, strength array<double>, r2 double"


def solve_normal_equations(n: np.ndarray, products: np.ndarray) -> dict[str, np.ndarray]:
    """Least squares from centred sums of products, one matrix per fit with the explained variable last.

    Scaling to correlations makes the rank test independent of units. Fits
    without a residual degree of freedom, with a constant variable or with
    linearly dependent series are NaN. ``strength`` is the correlation whose
    test has the same p as each t value.
    """
    k = products.shape[1] - 1
    spread = np.sqrt(np.einsum("wii->wi", products))
    usable = (n > k + 1) & (spread > 0).all(1)
    scale = np.where(usable[:, None], spread, 1.0)
    scaled = products / (scale[:, :, None] * scale[:, None, :])
    scaled[~usable] = np.eye(k + 1)
    usable &= np.linalg.eigvalsh(scaled[:, :k, :k])[:, 0] > INDEPENDENCE
    scaled[~usable] = np.eye(k + 1)
    inverse = np.linalg.inv(scaled[:, :k, :k])
    slopes = np.einsum("wij,wj->wi", inverse, scaled[:, :k, k])
    r2 = np.clip(np.einsum("wi,wi->w", slopes, scaled[:, :k, k]), 0.0, 1.0)
    freedom = np.where(usable, n - k - 1, 1)
    error = np.sqrt(np.einsum("wii->wi", inverse) * ((1 - r2) / freedom)[:, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        t = slopes / error
        strength = 1 / np.sqrt(1 + freedom[:, None] / t**2)
    units = scale[:, k, None] / scale[:, :k]
    found = {"coefficient": slopes * units, "std_error": error * units, "t_value": t, "strength": strength, "r2": r2}
    for values in found.values():
        values[~usable] = np.nan
    return found


def _fit(n: pd.Series, products: pd.Series) -> pd.DataFrame:
    size = len(SERIES_NAMES) + 1
    full = np.zeros((len(n), size, size))
    i, j = np.triu_indices(size)
    full[:, i, j] = full[:, j, i] = np.stack(products.to_numpy())
    return pd.DataFrame({k: list(v) for k, v in solve_normal_equations(n.to_numpy(), full).items()})


def forcing_regression(monthly: DataFrame, series: DataFrame, level: float = SIGNIFICANCE) -> DataFrame:
    """Least squares of each well's monthly level on a constant and all four series of its site together.

    Pumping, rain and stage share the seasons, so a correlation with one of
    them alone also shows the others; here each coefficient holds the others
    fixed. Only months with a level and all four values count (``n``). One row
    per well and series; ``coefficient`` is in metres per unit of the series.
    The fit is NULL with fewer than six months, a level that never changes or
    linearly dependent series.

    The months never leave their aggregate: each well is reduced to sums of
    centred products, and the small systems are solved in batches.
    """
    wide = series.groupBy("site", "month").agg(*[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in SERIES_NAMES])
    months = monthly.select(*WELL_KEY, "month", "mean_level").join(wide.dropna(), ["site", "month"], "left")
    names = [*SERIES_NAMES, "mean_level"]
    complete = F.col("mean_level").isNotNull() & F.col(SERIES_NAMES[0]).isNotNull()
    months = months.select(*WELL_KEY, *[F.when(complete, F.col(c)).alias(c) for c in names])
    # A constant series has products of exactly 0, whatever rounding leaves in its sum of squares.
    varies = [F.max(c) > F.min(c) for c in names]
    products = [
        F.when(varies[i] & varies[j], F.regr_sxy(names[i], names[j])).otherwise(F.lit(0.0)) for i in range(len(names)) for j in range(i, len(names))
    ]
    sums = months.groupBy(*WELL_KEY).agg(F.count("mean_level").alias("n"), F.array(*products).alias("products"))
    fitted = sums.withColumn("fit", F.pandas_udf(_fit, _FIT)("n", F.transform("products", lambda p: F.coalesce(p, F.lit(0.0)))))
    each = fitted.select(*WELL_KEY, "n", F.col("fit.r2").alias("r2"), F.posexplode(F.arrays_zip("fit.coefficient", "fit.std_error", "fit.t_value", "fit.strength")).alias("at", "one"))
    number = lambda c: F.when(~F.isnan(c), c)
    strength = number(F.col("one.strength"))
    return each.select(
        *WELL_KEY,
        F.get(F.array(*map(F.lit, SERIES_NAMES)), F.col("at")).alias("series"),
        "n",
        number(F.col("one.coefficient")).alias("coefficient"),
        number(F.col("one.std_error")).alias("std_error"),
        number(F.col("one.t_value")).alias("t_value"),
        (t_test_p(strength, F.col("n") - len(SERIES_NAMES) + 1) < level).alias("significant"),
        number(F.col("r2")).alias("r2"),
    )
