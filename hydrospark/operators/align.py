"""Aligning a site's stations by date, anchored on its first station.

Daily rows follow a chain of left joins from the first station's readings:
only the anchor's dates survive, and repeated dates multiply rows. Here all
stations of a date are gathered once per ``(site, date)`` and the same
combinations are formed with array functions, whatever the number of
stations, so no join is repeated per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of leading pumps whose flow enters the daily pumping mean.
PUMPS_AVERAGED = 4


def station_order(readings: DataFrame) -> DataFrame:
    """Per site, stations numbered 1.. by instrument name in code-point order."""
    names = readings.select("site", "instrument").distinct()
    w = Window.partitionBy("site").orderBy("instrument")
    numbered = names.withColumn("station_idx", F.row_number().over(w))
    counts = numbered.groupBy("site").agg(F.count(F.lit(1)).cast("int").alias("stations"))
    return numbered.join(counts, "site")


def _station_lists(readings: DataFrame, role: str) -> DataFrame:
    """Per ``(site, date)`` with an anchor row: ``_filled``, one list per station in name order.

    A station's list holds its values that date, or a single NULL when it has
    none, so every list contributes at least one choice to a combination.
    """
    r = readings.filter(F.col("role") == role).select("site", "instrument", "date", "value")
    order = station_order(r)
    per_date = (
        r.join(order, ["site", "instrument"])
        .groupBy("site", "date", "stations")
        .agg(F.collect_list(F.struct("station_idx", "value")).alias("_obs"))
    )
    lists = F.transform(
        F.sequence(F.lit(1), F.col("stations")),
        lambda k: F.transform(F.filter(F.col("_obs"), lambda o: o["station_idx"] == k), lambda o: o["value"]),
    )
    per_date = per_date.withColumn("_lists", lists).filter(F.size(F.element_at(F.col("_lists"), 1)) > 0)
    filled = F.transform(
        F.col("_lists"),
        lambda lst: F.when(F.size(lst) == 0, F.array(F.lit(None).cast("double"))).otherwise(lst),
    )
    return per_date.select("site", "date", "stations", filled.alias("_filled"))


def align_stations(readings: DataFrame, role: str = "pump") -> DataFrame:
    """Daily rows ``(site, date, values)`` of one station role, anchored on the site's first station.

    ``values`` holds one element per station in name order. Each anchor row
    is combined with each same-date row of every other station, or with a
    NULL when that station has none, as a chain of left joins would do.
    """
    per_date = _station_lists(readings, role)
    start = F.transform(F.element_at(F.col("_filled"), 1), lambda v: F.array(v))
    rest = F.slice(F.col("_filled"), 2, F.greatest(F.col("stations") - 1, F.lit(0)))
    combos = F.aggregate(
        rest,
        start,
        lambda acc, lst: F.flatten(F.transform(acc, lambda a: F.transform(lst, lambda v: F.concat(a, F.array(v))))),
    )
    return per_date.select("site", "date", F.explode(combos).alias("values"))


def _times_station(poly, st) -> F.Column:
    """``poly`` (coefficients by count of non-NULL values) times one station's choices ``z + n·x``."""
    return F.transform(
        F.sequence(F.lit(0), F.size(poly)),
        lambda i: F.coalesce(F.get(poly, i) * st["z"], F.lit(0.0)) + F.coalesce(F.get(poly, i - 1) * st["n"], F.lit(0.0)),
    )


def daily_mean_total(readings: DataFrame, role: str, name: str, leading: int | None = None) -> DataFrame:
    """``(site, date, name)``: per anchor date, the sum over its aligned rows of each row's mean.

    Each aligned row's mean is over the non-NULL values among its first
    ``leading`` stations (all when None); rows without any are skipped, so a
    date whose rows are all NULL sums to 0. The sum is what a monthly total
    of ``pump_daily_mean`` / ``rain_daily_mean`` rows needs, computed from
    per-station counts and sums instead of forming the combinations, whose
    number is the product of the stations' repeats that date.

    For a station j, its values' share of the total is ``s_j`` times the sum
    over the other leading stations' choices of ``1 / (non-NULL count + 1)``;
    the counts come from the polynomial ``prod (z_k + n_k x)`` over those
    stations. Stations after the leading ones only multiply every row.
    """
    per_date = _station_lists(readings, role)
    stats = F.transform(
        F.col("_filled"),
        lambda lst: F.struct(
            F.size(F.filter(lst, lambda v: v.isNotNull())).cast("double").alias("n"),
            F.size(F.filter(lst, lambda v: v.isNull())).cast("double").alias("z"),
            F.aggregate(F.filter(lst, lambda v: v.isNotNull()), F.lit(0.0), lambda acc, v: acc + v).alias("s"),
        ),
    )
    per_date = per_date.select("site", "date", stats.alias("_st"))
    if leading is None:
        head, repeats = F.col("_st"), F.lit(1.0)
    else:
        head = F.slice(F.col("_st"), 1, leading)
        tail = F.slice(F.col("_st"), leading + 1, F.greatest(F.size(F.col("_st")) - leading, F.lit(0)))
        repeats = F.aggregate(tail, F.lit(1.0), lambda acc, st: acc * (st["n"] + st["z"]))
    per_date = per_date.select("site", "date", head.alias("_head"), repeats.alias("_repeats"))
    h = F.col("_head")
    idx = F.sequence(F.lit(1), F.size(h))

    def share(j):
        others = F.aggregate(
            idx,
            F.array(F.lit(1.0)),
            lambda poly, k: F.when(k == j, poly).otherwise(_times_station(poly, F.element_at(h, k))),
        )
        weights = F.aggregate(
            F.transform(others, lambda c, i: c / (i + 1)), F.lit(0.0), lambda acc, w: acc + w
        )
        return F.element_at(h, j)["s"] * weights

    total = F.aggregate(idx, F.lit(0.0), lambda acc, j: acc + share(j)) * F.col("_repeats")
    # Most dates have one row per station: a single aligned row, whose mean
    # needs no polynomial. Only dates with repeats take the general branch.
    single = F.forall(h, lambda st: st["n"] + st["z"] == 1) & (F.col("_repeats") == 1)
    present = F.aggregate(h, F.lit(0.0), lambda acc, st: acc + st["n"])
    row_mean = F.when(present > 0, F.aggregate(h, F.lit(0.0), lambda acc, st: acc + st["s"]) / present).otherwise(F.lit(0.0))
    return per_date.select("site", "date", F.when(single, row_mean).otherwise(total).alias(name))


def array_mean(values) -> F.Column:
    """Mean of the non-NULL elements; NULL when there are none."""
    present = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(present) > 0, total / F.size(present))


def pump_daily_mean(aligned: DataFrame, pumps: int = PUMPS_AVERAGED) -> DataFrame:
    """Daily pumping per aligned row: mean flow of the first ``pumps`` pumps."""
    return aligned.select("site", "date", array_mean(F.slice(F.col("values"), 1, pumps)).alias("pumping"))


def pump_daily_distinct(readings: DataFrame, pumps: int = PUMPS_AVERAGED) -> DataFrame:
    """Daily pumping per site, each pump counting by the mean of its distinct values that day.

    The first ``pumps`` pumps by name are averaged over those with a value;
    dates on which the first pump has no row are absent. A reading pasted twice
    changes nothing.
    """
    pump = readings.filter(F.col("role") == "pump").select("site", "instrument", "date", "value")
    names = pump.select("site", "instrument").distinct()
    ranked = names.withColumn("_rank", F.row_number().over(Window.partitionBy("site").orderBy("instrument")))
    daily = pump.groupBy("site", "date", "instrument", "value").agg(F.lit(1)).groupBy("site", "date", "instrument").agg(F.avg("value").alias("_mean"))
    used = daily.join(ranked.filter(F.col("_rank") <= pumps), ["site", "instrument"])
    by_date = used.groupBy("site", "date").agg(F.min("_rank").alias("_first"), F.avg("_mean").alias("pumping"))
    return by_date.filter((F.col("_first") == 1) & F.col("date").isNotNull()).select("site", "date", "pumping")


def rain_daily_mean(aligned: DataFrame) -> DataFrame:
    """Daily rainfall per aligned row: mean over all gauges."""
    return aligned.select("site", "date", array_mean(F.col("values")).alias("rainfall"))
