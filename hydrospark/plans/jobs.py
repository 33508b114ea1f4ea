"""Jobs over a folder of delivered tables, one per product.

Each job takes a session and the folder holding ``exports.parquet``,
``export_sheets.parquet`` and ``sheet_cells.parquet`` and returns a
DataFrame. Jobs that persist a product write it under the session's shared
checkpoint folder (see :func:`hydrospark.session.output_path`) and return
the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrospark.operators import charts as chart_ops
from hydrospark.operators import backwater, banks, cleaning, correlate, describe, history, merge, neighbours, outliers, regression, resample, seasons, sheets, shifts, volumes, weekly
from hydrospark.plans.network import Network
from hydrospark.session import output_path
from hydrospark.sources import catalog, ingest
from hydrospark.sources.store import ReadingsTable, lookup, write_table
from hydrospark.sources.tables import STATION_SCHEMA, WELL_SCHEMA, load_tables

FORCING_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _net(spark: SparkSession, data_dir: str) -> Network:
    return Network.load(spark, data_dir)


def _wells(spark: SparkSession, data_dir: str) -> Network:
    """The network's wells alone, for products that read nothing else."""
    return Network.load(spark, data_dir, "wells")


def _quarantine_sheets(spark: SparkSession, net: Network, roles: list[str], name: str) -> DataFrame:
    """Write the instrument sheets of ``roles`` that lack a required header."""
    bad = net.layout.filter(F.col("role").isin(*roles) & ~F.col("valid")).select(
        "export_id", "sheet_pos", "site", "kind", "instrument", "role"
    )
    return write_table(bad, output_path(spark, f"{name}-quarantine"))


# Catalog and structure


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return catalog.sheet_catalog(t.exports, t.sheets).select(
        "export_id", "site", "kind", "sheet_pos", "sheet_name", "instrument", "role", "bank", "rank", "hidden"
    )


def sheet_filter(spark: SparkSession, data_dir: str, kind: str = "pumps", pattern: str = catalog.PUMP_PATTERN) -> DataFrame:
    t = load_tables(spark, data_dir)
    return catalog.sheet_filter(t.exports, t.sheets, kind, pattern)


def sheet_filter_any(spark: SparkSession, data_dir: str, kind: str = "stage", patterns=(catalog.UPSTREAM_PATTERN, catalog.DOWNSTREAM_PATTERN)) -> DataFrame:
    t = load_tables(spark, data_dir)
    return catalog.sheet_filter_any(t.exports, t.sheets, kind, patterns)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.promote_header(load_tables(spark, data_dir).cells)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return sheets.normalize_headers(sheets.promote_header(t.cells), t.exports)


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report, written with the quarantined sheets beside it."""
    net = _net(spark, data_dir)
    _quarantine_sheets(spark, net, ["pump", "rain", "upstream", "downstream", "well"], "sheets")
    return write_table(net.validation, output_path(spark, "sheet-validation"))


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    return sheets.parsed_date_cells(net.layout, net.tables.cells)


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    return sheets.parsed_value_cells(net.layout, net.tables.cells)


# Typed readings


def clean_pumping(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    _quarantine_sheets(spark, net, ["pump"], "pump-sheets")
    return net.clean_pumping


def clean_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    _quarantine_sheets(spark, net, ["rain"], "rain-sheets")
    return net.clean_rainfall


def clean_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    _quarantine_sheets(spark, net, ["upstream", "downstream"], "gauge-sheets")
    return net.clean_gauge


def clean_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _wells(spark, data_dir)
    _quarantine_sheets(spark, net, ["well"], "well-sheets")
    return net.clean_wells


def bad_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    return write_table(cleaning.bad_value_quarantine(net.rows, net.layout, net.tables.cells), output_path(spark, "bad-values"))


def well_reading_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.well_reading_consistency(_wells(spark, data_dir).clean_wells)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    suspects = write_table(cleaning.suspected_rows(net.tables.cells), output_path(spark, "suspected-rows"))
    return cleaning.repeated_rows(net.layout, net.tables.cells, lookup(suspects, suspects.count()))


# Ingest


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical cell table written partitioned by kind; unknown cells go to quarantine."""
    t = load_tables(spark, data_dir)
    write_table(ingest.unknown_cells(t), output_path(spark, "cells-quarantine"))
    return write_table(ingest.workbook_ingest(t), output_path(spark, "cells"), partition_by=["kind"])


def export_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.export_dedupe(load_tables(spark, data_dir).exports)


def late_exports(spark: SparkSession, data_dir: str, days: float = merge.LATE_DAYS) -> DataFrame:
    return merge.late_exports(load_tables(spark, data_dir).exports, days)


# Merged readings


def station_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pump, rain and stage readings, upserted into a new readings table."""
    net = _net(spark, data_dir)
    table = ReadingsTable(spark, output_path(spark, "station-readings"), STATION_SCHEMA)
    return table.upsert(cleaning.station_rows(net.rows), merge.station_readings_merge)


def well_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current well readings, upserted into a new readings table."""
    net = _wells(spark, data_dir)
    table = ReadingsTable(spark, output_path(spark, "well-readings"), WELL_SCHEMA)
    return table.upsert(net.clean_wells, merge.well_readings_merge)


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir).store_rows()
    stations = cleaning.station_rows(net.rows).select("site", "kind", "instrument", "date", "value", "export_id", "exported_at")
    wells = net.clean_wells.select(
        "site", F.lit("wells").alias("kind"), F.col("well").alias("instrument"), "date", F.col("level_m").alias("value"), "export_id", "exported_at"
    )
    return merge.export_revisions(stations.unionByName(wells), net.tables.exports)


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).store_rows().date_extent


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.instrument_coverage(_net(spark, data_dir).store_rows().readings)


# Forcing series


def align_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).aligned_pumps


def daily_pumping_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return Network.load(spark, data_dir).pump_daily_distinct


def pump_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).pump_daily


def rain_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).rain_daily


def pumping_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).pumping_monthly


def rainfall_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).rainfall_monthly


def reservoir_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).reservoir_monthly


def build_forcing_series(spark: SparkSession, net: Network, path: str) -> DataFrame:
    """Write the four monthly series partitioned by series and read them back with a declared schema."""
    net.forcing.write.mode("errorifexists").partitionBy("series").parquet(path)
    return read_forcing_series(spark, path)


def read_forcing_series(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FORCING_SCHEMA).parquet(path).select("site", "series", "month", "value")


def forcing_series_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_forcing_series(spark, _net(spark, data_dir), output_path(spark, "forcing-series"))


def pumping_rainfall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir)
    return correlate.pumping_rainfall_correlation(net.pumping_monthly, net.rainfall_monthly)


def pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlate.pair_matrix(_net(spark, data_dir).forcing)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).reservoir_filled


def gauge_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).gauge_long


def season_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.season_edges(_net(spark, data_dir).pumping_monthly, ["site"], "month")


def wet_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.monthly_wet_runs(_net(spark, data_dir).pumping_monthly)


def pumping_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).pumping_chart


def rainfall_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).rainfall_chart


def reservoir_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).reservoir_chart


# Well statistics


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).seasonal_stats


def well_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season report written partitioned by bank."""
    report = _wells(spark, data_dir).season_report
    return write_table(report, output_path(spark, "well-season-report"), partition_by=["bank"])


def seasonal_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.seasonal_median_approx(_wells(spark, data_dir).wells)


def monthly_well_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).monthly_well_mean


def first_collar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).first_collar


def overlap_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).store_rows().guard()


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).store_rows().pearson()


def well_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation report from the stored forcing series, written partitioned by bank."""
    net = _net(spark, data_dir).store_rows()
    forcing = build_forcing_series(spark, net, output_path(spark, "forcing-series"))
    report = net.correlation_report(forcing)
    return write_table(report, output_path(spark, "well-correlation-report"), partition_by=["bank"])


def well_response_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    net = _net(spark, data_dir).store_rows()
    return correlate.well_response_ranking(net.pearson(), net.guard())


def well_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net(spark, data_dir).store_rows().well_summary()


# Weekly series and hydrographs


def week_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).week_repair


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).week_spine


def weekly_strict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).weekly_strict_mean


def well_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).weekly_series


def loess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).loess_trend


def loess_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).loess_band


def band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).band_limits


def well_hydrograph_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrograph layers written as one folder per well and read back; no rows for a network without wells."""
    net = _wells(spark, data_dir)
    weekly_series = write_table(net.weekly_series, output_path(spark, "weekly-series"))
    return write_hydrographs(net.hydrograph(weekly_series), output_path(spark, "hydrographs"))


def write_hydrographs(chart: DataFrame, path: str) -> DataFrame:
    """Write chart rows as one folder per well, each by one task, and return the stored rows."""
    parts = int(chart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_table(chart.select(*chart_ops.CHART_COLUMNS).repartition(parts, "chart_id"), path, partition_by=["chart_id"])


def hydrograph_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks without a level on each well's weekly calendar."""
    return weekly.hydrograph_gaps(_wells(spark, data_dir).weekly_series)


def forcing_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each well's monthly level with rainfall 0 to 6 months earlier."""
    net = _net(spark, data_dir).store_rows()
    return correlate.forcing_lag_correlation(net.monthly_well_mean, net.forcing)


def pumping_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level of each well in months of high against low site pumping, with a t test."""
    net = _net(spark, data_dir).store_rows()
    return correlate.pumping_response(net.monthly_well_mean, net.pumping_monthly)


def well_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of each well's monthly mean level, in level units per year, with its test."""
    return correlate.level_trend(_wells(spark, data_dir).monthly_well_mean)


def well_forcing_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint regression of each well's monthly level on its site's four forcing series."""
    net = _net(spark, data_dir).store_rows()
    return regression.forcing_regression(net.monthly_well_mean, net.forcing)


def readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the period in which it was the current one, written partitioned by kind."""
    net = _net(spark, data_dir)
    return write_table(history.readings_history(net.rows, net.tables.exports), output_path(spark, "readings-history"), partition_by=["kind"])


def backwater_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the reservoir stood above each well's groundwater."""
    net = _net(spark, data_dir).store_rows()
    return backwater.backwater_periods(backwater.compared_heads(net.stations, net.wells))


def level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well levels and reservoir stages that stand far off their neighbours in time."""
    net = _net(spark, data_dir).store_rows()
    return outliers.level_outliers(net.stations, net.wells)


def pumped_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pumped volume per site from the pumps' meters."""
    return volumes.pumped_volume(_net(spark, data_dir).pump_meters)


def well_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting shifts of each well's monthly level, apart from the seasons."""
    return shifts.level_shifts(_wells(spark, data_dir).monthly_well_mean)


def bank_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the groundwater level under each river bank per year, with a rank test."""
    return banks.bank_level_trend(_wells(spark, data_dir).monthly_well_mean)


def _stored_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(_wells(spark, data_dir).weekly_series, output_path(spark, "weekly-series"))


def well_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly levels with missing ones estimated from the best neighbouring well."""
    return neighbours.fill_gaps(_stored_weekly_series(spark, data_dir))


def similar_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of wells of a site that move alike, also with some weeks' delay."""
    return neighbours.similar_wells(_stored_weekly_series(spark, data_dir))
