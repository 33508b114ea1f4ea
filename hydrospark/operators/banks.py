"""Trend of the groundwater under a river bank, from wells that come and go."""

from __future__ import annotations

import functools
from itertools import combinations
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.operators.merge import WELL_KEY

BANK_KEY = ["site", "bank"]
# Metres up to which two years' levels count as equal.
LEVEL_TIE = 1e-6


@functools.cache
def orderings_by_inversions(n: int) -> tuple[int, ...]:
    """How many orderings of n distinct values have 0, 1, 2, ... pairs in falling order."""
    if n < 2:
        return (1,)
    shorter = orderings_by_inversions(n - 1)
    return tuple(sum(shorter[max(0, k - n + 1) : k + 1]) for k in range(len(shorter) + n - 1))


def rank_test(values: list[float], tie: float = 0.0) -> tuple[int, float | None]:
    """Mann-Kendall test: rising minus falling pairs, and the share of orderings at least as far from 0.

    Exact, so that it also holds for the few years of a young network.
    """
    differences = [b - a for a, b in combinations(values, 2)]
    s = sum((d > tie) - (d < -tie) for d in differences)
    if not differences:
        return s, None
    counts = orderings_by_inversions(len(values))
    far = sum(c for k, c in enumerate(counts) if abs(len(differences) - 2 * k) >= abs(s))
    return s, far / sum(counts)


def yearly_changes(monthly: DataFrame) -> DataFrame:
    """Median change between two years of a bank over the same wells and calendar months.

    One row per site, bank and pair of years with something to compare
    (``earlier``, ``year``, ``change``), and one per year with a NULL ``earlier``.
    """
    known = monthly.filter(F.col("mean_level").isNotNull()).select(*WELL_KEY, F.year("month").alias("year"), F.month("month").alias("part"), "mean_level")
    before = known.select(*WELL_KEY, "part", F.col("year").alias("earlier"), F.col("mean_level").alias("_before"))
    pairs = known.join(before, [*WELL_KEY, "part"]).filter(F.col("earlier") < F.col("year"))
    changes = pairs.groupBy(*BANK_KEY, "year", "earlier").agg(F.median(F.col("mean_level") - F.col("_before")).alias("change"))
    return known.select(*BANK_KEY, "year").distinct().unionByName(changes, allowMissingColumns=True)


def _trend(bank: pd.DataFrame) -> pd.DataFrame:
    changes = {(y, e): c for y, e, c in zip(bank["year"], bank["earlier"], bank["change"], strict=True) if pd.notna(e)}
    index: dict[int, float] = {}
    for year in sorted(set(bank["year"])):
        earlier = next((e for e in sorted(index, reverse=True) if (year, e) in changes), None)
        if earlier is not None or not index:
            index[year] = index[earlier] + changes[year, earlier] if index else 0.0
    slopes = [(index[b] - index[a]) / (b - a) for a, b in combinations(index, 2)]
    s, p = rank_test(list(index.values()), LEVEL_TIE)
    row = [*bank.iloc[0][BANK_KEY], len(index), median(slopes) if slopes else None, s, p]
    return pd.DataFrame([row], columns=[*BANK_KEY, "years", "slope", "s", "p"])


def bank_level_trend(monthly: DataFrame) -> DataFrame:
    """Per site and bank, the change of level per year with a rank test for a trend.

    Every year gets an index: that of the latest earlier year with a common well
    and calendar month, plus their median change. Comparing each well only with
    itself keeps wells that start, end or fall dry from looking like a change
    under the bank. ``slope`` is the median change per year over all pairs of
    years, ``s`` the rising minus the falling pairs and ``p`` how often chance
    orders years at least as clearly; slope and p are NULL for a single year.
    """
    schema = "site string, bank string, years bigint, slope double, s bigint, p double"
    return yearly_changes(monthly).groupBy(*BANK_KEY).applyInPandas(_trend, schema)
