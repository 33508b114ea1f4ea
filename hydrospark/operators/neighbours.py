"""What the wells of a site tell about each other: estimates of missing levels, and wells that move alike."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.operators.merge import WELL_KEY

# Weeks that two wells must have in common.
MIN_COMMON_WEEKS = 52
# Metres that a donor's level must vary for a line to have a slope.
MIN_SPAN = 0.001
# Weeks by which two wells may lag each other, and their mean distance, in metres, up to which they move alike.
MAX_LAG = 4
MAX_DISTANCE = 0.1


def _week() -> Column:
    """Number of a row's week; equal weeks have the same ``week_key``."""
    return F.col("year") * 100 + F.col("week")


def _packed(series: DataFrame, *columns: Column) -> DataFrame:
    """One row for each well, with its known levels in ``weeks`` and ``levels``.

    Wells of a site lie together and are compared there, so their series are
    small to move but much work; hence the fixed number of partitions.
    """
    known = F.array_sort(F.collect_list(F.when(F.col("level").isNotNull(), F.struct(_week().alias("week"), "level"))))
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wells = series.groupBy(*WELL_KEY).agg(known.alias("s"), *columns)
    return wells.withColumns({"weeks": F.col("s.week"), "levels": F.col("s.level")}).drop("s").repartition(parts, "site")


def donor_line(y: np.ndarray, x: np.ndarray) -> tuple[float, float, float] | None:
    """Standard error, intercept and slope of the least-squares line of y on x; None where x hardly varies."""
    if np.ptp(x) <= MIN_SPAN:
        return None
    dx, dy = x - x.mean(), y - y.mean()
    slope = (dx @ dy) / (dx @ dx)
    residual = max(dy @ dy - slope * (dx @ dy), 0.0)
    return math.sqrt(residual / (len(x) - 2)), y.mean() - slope * x.mean(), slope


def donor_estimates(series: DataFrame, min_weeks: int = MIN_COMMON_WEEKS) -> DataFrame:
    """What the best donor's line gives for each week in which a well lacks a level: ``best`` by well and ``gap``.

    A well meets the packed series of its site's wells one after another. Only
    the estimates chosen from them are shuffled, not every pair's weeks.
    """
    wells = _packed(series, F.collect_set(F.when(F.col("level").isNull(), _week())).alias("gaps"))
    donors = wells.select("site", F.col("bank").alias("donor_bank"), F.col("well").alias("donor"), F.col("weeks").alias("donor_weeks"), F.col("levels").alias("x"))
    # A left join keeps the donors of a well next to each other, whichever way it runs.
    pairs = wells.filter(F.size("gaps") > 0).join(donors, "site", "left")

    def chosen(well: tuple, gaps: np.ndarray, lines: list[tuple]) -> Iterator[tuple]:
        for order, donor, _, error, intercept, slope, weeks, x in sorted(lines, key=lambda line: line[:3]):
            covered, _, at = np.intersect1d(gaps, weeks, assume_unique=True, return_indices=True)
            yield from ((*well, int(week), order, donor, error, intercept + slope * level) for week, level in zip(covered, x[at]))
            gaps = np.setdiff1d(gaps, covered, assume_unique=True)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [*WELL_KEY, "gap", "order", "donor", "error_m", "estimate"]
        last, gaps, lines = None, None, []
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                well = (r.site, r.bank, r.well)
                if well != last:
                    found += chosen(last, gaps, lines)
                    last, gaps, lines = well, r.gaps, []
                if r.donor is None or (r.donor_bank, r.donor) == well[1:]:
                    continue
                _, i, j = np.intersect1d(r.weeks, r.donor_weeks, assume_unique=True, return_indices=True)
                if len(i) >= min_weeks and (line := donor_line(r.levels[i], r.x[j])):
                    lines.append((round(line[0], 6), r.donor, r.donor_bank or "", *line, r.donor_weeks, r.x))
            yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame(list(chosen(last, gaps, lines)), columns=columns)

    offers = pairs.mapInPandas(compare, "site string, bank string, well string, gap int, order double, donor string, error_m double, estimate double")
    return offers.groupBy(*WELL_KEY, "gap").agg(F.min(F.struct("order", "donor", "error_m", "estimate")).alias("best"))


def fill_gaps(series: DataFrame, min_weeks: int = MIN_COMMON_WEEKS) -> DataFrame:
    """The weekly series with missing levels estimated from the best neighbouring well that has one that week.

    ``donor`` and ``error_m`` say where an estimate comes from and how far its
    line is off on average; both are NULL for measured levels and for weeks that
    no donor covers. Estimates rest on measured levels only. Errors are compared
    at 6 decimals, equal ones go to the first name.
    """
    gap = F.when(F.col("level").isNull(), _week())
    return series.withColumn("gap", gap).join(donor_estimates(series, min_weeks), [*WELL_KEY, "gap"], "left").select(
        *WELL_KEY, "date", F.coalesce("level", "best.estimate").alias("level"), F.col("best.donor").alias("donor"), F.col("best.error_m").alias("error_m")
    )


def _envelope_distance(a: np.ndarray, b: np.ndarray, lag: int) -> float:
    """A sum that no alignment of a and b can fall below: a's distance from the range of b within the lag."""
    padded = np.pad(b, lag, mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * lag + 1)
    return float(np.maximum(0, np.maximum(a - near.max(1), near.min(1) - a)).sum())


def warped_distance(a: np.ndarray, b: np.ndarray, lag: int = MAX_LAG) -> float:
    """Smallest sum of absolute differences over all alignments that never lag by more than so many places."""
    n = len(a)
    padded = np.pad(b, lag, constant_values=np.inf)
    costs = np.abs(a[:, None] - np.lib.stride_tricks.sliding_window_view(padded, 2 * lag + 1)).tolist()
    # best[k]: least sum of an alignment up to (i, i + k - lag)
    infinity = float("inf")
    best = [infinity] * lag + [0.0] + [infinity] * (lag + 1)
    for i in range(n):
        left = infinity
        for k, cost in enumerate(costs[i]):
            # best[k] still holds the row before: one place to the left is k, straight above is k + 1.
            start = min(left, best[k], best[k + 1])
            left = best[k] = start + cost
    return best[lag]


def similar_wells(series: DataFrame, min_weeks: int = MIN_COMMON_WEEKS, lag: int = MAX_LAG, most: float = MAX_DISTANCE) -> DataFrame:
    """Pairs of wells of a site whose levels, each about its own mean, stay close when shifted by up to ``lag`` weeks.

    ``distance_m`` is the time-warping distance per common week, ``offset_m``
    how much higher the first well stands. The alignment is searched only for
    pairs whose lower bound from running ranges lets them pass, so no pair is
    missed. A well travels as one row with its whole weekly series.
    """
    packed = _packed(series).filter(F.size("weeks") >= min_weeks)
    first, second = (packed.select("site", *[F.col(c).alias(f"{c}_{side}") for c in ("well", "weeks", "levels")]) for side in "ab")
    pairs = first.join(second, "site").filter(F.col("well_a") < F.col("well_b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                _, i, j = np.intersect1d(r.weeks_a, r.weeks_b, assume_unique=True, return_indices=True)
                n = len(i)
                if n < min_weeks:
                    continue
                a, b = np.asarray(r.levels_a)[i], np.asarray(r.levels_b)[j]
                offset = a.mean() - b.mean()
                a, b = a - a.mean(), b - b.mean()
                if max(_envelope_distance(a, b, lag), _envelope_distance(b, a, lag)) > most * n + 1e-9:
                    continue
                distance = warped_distance(a, b, lag) / n
                if distance <= most:
                    found.append((r.site, r.well_a, r.well_b, n, distance, offset))
            yield pd.DataFrame(found, columns=["site", "well_a", "well_b", "weeks", "distance_m", "offset_m"])

    return pairs.mapInPandas(compare, "site string, well_a string, well_b string, weeks bigint, distance_m double, offset_m double")
