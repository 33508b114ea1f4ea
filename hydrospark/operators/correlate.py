"""Correlations of well levels with the monthly forcing series, and between the series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.stats import pearson_aggs, pearson_r, t_test_p, with_pearson
from hydrospark.operators.merge import WELL_KEY
from hydrospark.operators.resample import SERIES_NAMES

# Wells with at most this many months in common with rainfall are not correlated.
MIN_RAIN_MONTHS = 4

# Wells listed per site in the response ranking.
TOP_WELLS = 5


def pumping_rainfall_correlation(pumping: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Per site, Pearson r of monthly pumping against rainfall with its p-value and label."""
    joined = pumping.select("site", "month", F.col("total").alias("x")).join(
        rainfall.select("site", "month", F.col("total").alias("y")), ["site", "month"], "inner"
    )
    stats = joined.groupBy("site").agg(*pearson_aggs("x", "y"), F.count(F.lit(1)).alias("_rows"))
    return with_pearson(stats.drop("n").withColumnRenamed("_rows", "n")).select("site", "n", "r", "p", "label")


def pair_matrix(series: DataFrame) -> DataFrame:
    """Per site, labelled correlation of every ordered pair of different forcing series on common months."""
    a = series.filter(F.col("value").isNotNull()).select("site", F.col("series").alias("series_a"), "month", F.col("value").alias("x"))
    b = series.filter(F.col("value").isNotNull()).select("site", F.col("series").alias("series_b"), "month", F.col("value").alias("y"))
    stats = a.join(b, ["site", "month"]).filter(F.col("series_a") != F.col("series_b")).groupBy("site", "series_a", "series_b").agg(*pearson_aggs("x", "y"))
    names = series.select("site", "series").distinct()
    pairs = names.select("site", F.col("series").alias("series_a")).join(
        names.select("site", F.col("series").alias("series_b")), "site"
    ).filter(F.col("series_a") != F.col("series_b"))
    return with_pearson(pairs.join(stats, ["site", "series_a", "series_b"], "left")).select(
        "site", "series_a", "series_b", "n", "r", "p", "label"
    )


def pearson_test(monthly: DataFrame, series: DataFrame) -> DataFrame:
    """Per well and site series: Pearson r of monthly mean level against the series on common complete months."""
    m = monthly.filter(F.col("mean_level").isNotNull()).select(*WELL_KEY, "month", "mean_level")
    s = series.filter(F.col("value").isNotNull()).select("site", "series", "month", "value")
    stats = m.join(s, ["site", "month"]).groupBy(*WELL_KEY, "series").agg(*pearson_aggs("mean_level", "value"))
    wells = monthly.select(*WELL_KEY).distinct()
    base = wells.join(series.select("site", "series").distinct(), "site")
    return with_pearson(base.join(stats, [*WELL_KEY, "series"], "left")).select(*WELL_KEY, "series", "n", "r", "p", "label")


def overlap_guard(monthly: DataFrame, series: DataFrame, min_months: int = MIN_RAIN_MONTHS) -> DataFrame:
    """Months each well shares with its site's rainfall series; ``guarded`` when at most ``min_months``."""
    rain = series.filter(F.col("series") == "rainfall").select("site", "month")
    shared = (
        monthly.filter(F.col("mean_level").isNotNull())
        .join(rain, ["site", "month"], "left_semi")
        .groupBy(*WELL_KEY)
        .agg(F.count(F.lit(1)).alias("months_with_rain"))
    )
    wells = monthly.select(*WELL_KEY).distinct()
    out = wells.join(shared, WELL_KEY, "left").withColumn("months_with_rain", F.coalesce(F.col("months_with_rain"), F.lit(0)).cast("bigint"))
    return out.withColumn("guarded", F.col("months_with_rain") <= F.lit(min_months))


def well_correlation_report(tests: DataFrame, guard: DataFrame) -> DataFrame:
    """One row per well with its four correlation labels, all NULL for guarded wells."""
    labels = tests.groupBy(*WELL_KEY).agg(
        *[F.max(F.when(F.col("series") == s, F.col("label"))).alias(s) for s in SERIES_NAMES]
    )
    out = guard.join(labels, WELL_KEY, "left")
    return out.select(*WELL_KEY, *[F.when(~F.col("guarded"), F.col(s)).alias(s) for s in SERIES_NAMES])


def well_response_ranking(tests: DataFrame, guard: DataFrame, top: int = TOP_WELLS) -> DataFrame:
    """Per site, the wells whose monthly level follows the upstream stage most closely."""
    eligible = tests.filter((F.col("series") == "upstream") & F.col("r").isNotNull()).join(
        guard.filter(~F.col("guarded")).select(*WELL_KEY), WELL_KEY, "left_semi"
    )
    w = Window.partitionBy("site").orderBy(F.col("r").desc(), F.col("well").asc(), F.col("bank").asc())
    ranked = eligible.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("site", "rank", "bank", "well", "r", "n", "label")


# Rainfall lags, in months, tried for each well's response delay.
MAX_LAG_MONTHS = 6


def forcing_lag_correlation(monthly: DataFrame, series: DataFrame, name: str = "rainfall", max_lag: int = MAX_LAG_MONTHS) -> DataFrame:
    """Per well and lag of 0 to ``max_lag`` months: Pearson r of monthly level against the series that many months earlier.

    The series side is repeated once per lag with its month moved forward,
    so one equi-join on ``(site, month)`` and one aggregate per
    ``(well, lag)`` cover every lag; the series is one row per site and
    month, so the repeat is small.
    """
    m = monthly.filter(F.col("mean_level").isNotNull()).select(*WELL_KEY, "month", "mean_level")
    lagged = (
        series.filter((F.col("series") == name) & F.col("value").isNotNull())
        .select("site", "month", "value", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months"))
        .withColumn("month", F.add_months(F.col("month"), F.col("lag_months")))
    )
    stats = m.join(lagged, ["site", "month"]).groupBy(*WELL_KEY, "lag_months").agg(*pearson_aggs("mean_level", "value"))
    lags = m.select(*WELL_KEY).distinct().select(*WELL_KEY, F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months"))
    out = lags.join(stats, [*WELL_KEY, "lag_months"], "left")
    return with_pearson(out).select(*WELL_KEY, F.col("lag_months").cast("int").alias("lag_months"), "n", "r", "p", "label")


def pumping_response(monthly: DataFrame, pumping: DataFrame) -> DataFrame:
    """Per well, mean monthly level in months of high against low pumping, with a two-sample t test.

    A site's month is ``high`` when its pumping total is above the median of
    the site's monthly totals and ``low`` when below; months at the median
    fall in neither. For each well the months with a mean level are split
    by regime: ``n_high``, ``n_low``, their mean levels and ``difference``
    (high minus low). ``t`` is Student's two-sample statistic with pooled
    variance on n_high + n_low - 2 degrees of freedom and ``p`` its exact
    two-sided p-value; both are NULL with fewer than 2 months in a regime or
    no spread within the regimes. A negative difference means the level is
    lower while the site pumps more. Every aggregate is map-side combined;
    the per-site median reads one site's months, a few hundred rows.
    """
    medians = pumping.groupBy("site").agg(F.median("total").alias("_median"))
    regime = (
        pumping.join(medians, "site")
        .select(
            "site", "month",
            F.when(F.col("total") > F.col("_median"), F.lit("high")).when(F.col("total") < F.col("_median"), F.lit("low")).alias("regime"),
        )
        .filter(F.col("regime").isNotNull())
    )
    # A left join keeps every well's months, so wells without a month in
    # either regime stay in the result with no second pass over the wells.
    levels = monthly.select(*WELL_KEY, "month", "mean_level").join(regime, ["site", "month"], "left")

    def side(name: str, agg):
        return agg(F.when(F.col("regime") == name, F.col("mean_level")))

    out = levels.groupBy(*WELL_KEY).agg(
        side("high", F.count).alias("n_high"),
        side("low", F.count).alias("n_low"),
        side("high", F.avg).alias("mean_high"),
        side("low", F.avg).alias("mean_low"),
        side("high", F.var_samp).alias("_var_high"),
        side("low", F.var_samp).alias("_var_low"),
    )
    n1 = F.coalesce(F.col("n_high"), F.lit(0)).cast("bigint")
    n2 = F.coalesce(F.col("n_low"), F.lit(0)).cast("bigint")
    dof = n1 + n2 - 2
    pooled = ((n1 - 1) * F.col("_var_high") + (n2 - 1) * F.col("_var_low")) / dof
    diff = F.col("mean_high") - F.col("mean_low")
    t = F.when((n1 >= 2) & (n2 >= 2) & (pooled > 0), diff / F.sqrt(pooled * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = out.select(*WELL_KEY, n1.alias("n_high"), n2.alias("n_low"), "mean_high", "mean_low", diff.alias("difference"), t.alias("t"))
    # Student's t on dof degrees of freedom has the same two-sided p as a correlation
    # r = t / sqrt(t^2 + dof) tested on dof + 2 pairs.
    dof = F.col("n_high") + F.col("n_low") - 2
    r = F.col("t") / F.sqrt(F.col("t") * F.col("t") + dof)
    return out.withColumn("p", t_test_p(r, dof + 2))


def level_trend(monthly: DataFrame) -> DataFrame:
    """Per well, the straight-line trend of its monthly mean level over time.

    Each month with a mean level is one point, ``x`` its first day in years
    since 1970-01-01 (months between / 12), so a well read every hour counts
    no more than one read once a month. Columns: ``site, bank, well, months``
    (points), ``first_month``, ``last_month``, ``slope`` (least-squares
    change of level per year), ``stderr`` (its standard error from the
    residual variance on months - 2 degrees of freedom), ``r`` (Pearson r of
    level with time) and ``p`` (two-sided p of Student's t test of a zero
    slope, the same test as r = 0). ``slope`` is NULL with fewer than 2
    months; ``stderr``, ``r`` and ``p`` with fewer than 3 or no spread.
    Every aggregate is a map-side combined sum per well.
    """
    x = F.months_between(F.col("month"), F.lit("1970-01-01").cast("date")) / 12.0
    points = monthly.select(*WELL_KEY, "month", x.alias("x"), F.col("mean_level").alias("y"))
    # The regression aggregates skip months without a level, so wells whose
    # months all lack one stay in the result with 0 months, with no join.
    dated = F.when(F.col("y").isNotNull(), F.col("month"))
    stats = points.groupBy(*WELL_KEY).agg(*pearson_aggs("x", "y"), F.min(dated).alias("first_month"), F.max(dated).alias("last_month"))
    n, sxx, syy, sxy = F.col("n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    slope = F.when((n >= 2) & (sxx > 0), sxy / sxx)
    residual = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    stderr = F.when((n >= 3) & (sxx > 0), F.sqrt(residual / (n - 2) / sxx))
    r = pearson_r(n, sxx, syy, sxy)
    out = stats.select(
        *WELL_KEY,
        n.cast("bigint").alias("months"),
        "first_month",
        "last_month",
        slope.alias("slope"),
        stderr.alias("stderr"),
        r.alias("r"),
    )
    return out.withColumn("p", t_test_p(F.col("r"), F.col("months")))
