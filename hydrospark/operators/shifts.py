"""Lasting shifts of a well's level, apart from its seasons."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.operators.merge import WELL_KEY

# Months that a level must last to count as one.
MIN_MONTHS = 12
# Price of a shift, in variances times the logarithm of the number of months.
SHIFT_PENALTY = 3.0
# Metres within which all anomalies count as none.
ANOMALY_TOLERANCE = 1e-6


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Each month's mean level minus the well's average for that calendar month: ``site, bank, well, month, anomaly``."""
    known = monthly.filter(F.col("mean_level").isNotNull()).withColumn("_season", F.month("month"))
    usual = known.groupBy(*WELL_KEY, "_season").agg(F.avg("mean_level").alias("_usual"))
    return known.join(usual, [*WELL_KEY, "_season"]).select(*WELL_KEY, "month", (F.col("mean_level") - F.col("_usual")).alias("anomaly"))


def best_segments(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Starts of the segments, the first left out, that minimise squared deviations from segment means plus penalties.

    Dynamic programme over the end of the last segment. A start whose cost up to
    some end exceeds the best one by more than the penalty loses to a new segment
    there, so it is dropped once that segment can be long enough. Equal costs go
    to fewer segments, then to earlier starts.
    """
    n, centred = len(values), values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    slack = 1e-9 * (squares[-1] + penalty)
    best: dict[int, tuple[float, list[int]]] = {0: (-penalty, [])}
    starts, dropped_from = [0], {}
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts.append(end - shortest)
        starts = [s for s in starts if dropped_from.get(s, end + 1) > end]
        at = np.array(starts)
        costs = [best[s][0] for s in starts] + squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at)
        cheapest = costs.min()
        equal = [[*best[s][1], *[s] * (s > 0)] for s, c in zip(starts, costs, strict=True) if c <= cheapest + slack]
        best[end] = (cheapest + penalty, min(equal, key=lambda shifts: (len(shifts), shifts)))
        for s in at[costs > best[end][0] + slack].tolist():
            dropped_from.setdefault(s, end + shortest)
    return best[n][1]


def level_shifts(monthly: DataFrame, shortest: int = MIN_MONTHS, weight: float = SHIFT_PENALTY) -> DataFrame:
    """First month of every new level of a well, its length in months and the change from the level before.

    The cheapest division of a well's anomalies into levels of at least
    ``shortest`` months counts, where every shift costs ``weight`` times the
    logarithm of the number of anomalies times their variance. Wells with fewer
    than two such spans, with a level that only follows the seasons or without
    a shift are absent. A well's monthly series is one small group.
    """

    def divide(well: pd.DataFrame) -> pd.DataFrame:
        well = well.sort_values("month")
        values, n = well["anomaly"].to_numpy(), len(well)
        starts = []
        if n >= 2 * shortest and np.abs(values).max() > ANOMALY_TOLERANCE:
            starts = best_segments(values, shortest, weight * math.log(n) * values.var())
        edges = [0, *starts, n]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        made = well.iloc[starts][[*WELL_KEY, "month"]].copy()
        made["months"] = np.diff(edges)[1:].astype("int64")
        made["shift_m"] = np.diff(means)
        return made

    schema = "site string, bank string, well string, month date, months bigint, shift_m double"
    return monthly_anomalies(monthly).groupBy(*WELL_KEY).applyInPandas(divide, schema)
