"""One lazily built plan graph over a network's delivered tables.

Each property is a DataFrame defined once from the tables; jobs pick the
products they need and Spark plans only those. Nothing here collects data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators import align, charts, cleaning, correlate, describe, merge, resample, seasons, sheets, trend, volumes, weekly
from hydrospark.session import output_path
from hydrospark.sources.ingest import exports_of_kind
from hydrospark.sources.store import write_table
from hydrospark.sources.tables import Tables, load_tables


class Network:
    """Products of one network, built lazily from ``exports``, ``export_sheets`` and ``sheet_cells``."""

    def __init__(self, tables: Tables, stations: DataFrame | None = None, wells: DataFrame | None = None):
        """``stations`` and ``wells`` replace the merged readings, for example with stored readings tables."""
        self.tables = tables
        self._rows_stored = False
        if stations is not None:
            self.__dict__["stations"] = stations
        if wells is not None:
            self.__dict__["wells"] = wells

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, kind: str | None = None) -> "Network":
        """The network of the tables in ``data_dir``; with ``kind``, of the exports of that kind alone."""
        tables = load_tables(spark, data_dir)
        return cls(tables if kind is None else exports_of_kind(tables, kind))

    def _store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the product ``name`` to a new output folder, for the branches of this job that read it."""
        return write_table(rows, output_path(self.spark, name))

    # Sheets and typed rows

    @property
    def spark(self) -> SparkSession:
        return self.tables.cells.sparkSession

    @cached_property
    def header_rows(self) -> DataFrame:
        """Header row of every sheet, stored: one small row per sheet, found in one pass over the cells."""
        return self._store("header-rows", sheets.header_rows(self.tables.cells))

    @cached_property
    def headers(self) -> DataFrame:
        """Header cells of every sheet, stored."""
        return self._store("header-cells", sheets.promote_header(self.tables.cells, self.header_rows))

    @cached_property
    def layout(self) -> DataFrame:
        """Layout of every instrument sheet, stored once so each job joins the cells with a table of known size."""
        t = self.tables
        return self._store("sheet-layout", sheets.sheet_layout(t.exports, t.sheets, self.header_rows, self.headers))

    @cached_property
    def rows(self) -> DataFrame:
        """Typed data rows."""
        return sheets.sheet_rows(self.layout, self.tables.cells)

    def store_rows(self) -> "Network":
        """Store the typed rows once, for products that read both station and well readings.

        The typed rows are several times smaller than the cells they come
        from, so writing them once beats scanning and parsing the cells
        again for the second set of readings.
        """
        rows = self.rows
        if not self._rows_stored:
            self.__dict__["rows"] = write_table(rows, output_path(self.spark, "typed-rows"))
            self._rows_stored = True
        return self

    @cached_property
    def validation(self) -> DataFrame:
        return sheets.sheet_validation(self.layout, self.rows)

    def _rows_of(self, wanted: Column) -> DataFrame:
        """Typed rows of the sheets that fulfil a condition; cells of other sheets are not parsed for them."""
        if self._rows_stored:
            return self.rows.filter(wanted)
        return sheets.sheet_rows(self.layout.filter(wanted), self.tables.cells)

    @cached_property
    def clean_pumping(self) -> DataFrame:
        return cleaning.clean_pumping(self.rows)

    @cached_property
    def clean_rainfall(self) -> DataFrame:
        return cleaning.clean_rainfall(self.rows)

    @cached_property
    def clean_gauge(self) -> DataFrame:
        return cleaning.clean_gauge(self.rows)

    @cached_property
    def clean_wells(self) -> DataFrame:
        return cleaning.clean_wells(self._rows_of(F.col("role") == "well"))

    # Merged readings

    @cached_property
    def stations(self) -> DataFrame:
        """Current station readings, stored once: every forcing series branches from them."""
        return self._store("station-readings", merge.station_readings_merge(cleaning.station_rows(self._rows_of(F.col("kind") != "wells"))))

    @cached_property
    def wells(self) -> DataFrame:
        """Current well readings, stored once: statistics, weekly series and correlations all read them.

        The merge reads the cleaned readings several times, so these are stored before it.
        """
        cleaned = self.clean_wells if self._rows_stored else self._store("cleaned-wells", self.clean_wells)
        return self._store("well-readings", merge.well_readings_merge(cleaned))

    @cached_property
    def pump_meters(self) -> DataFrame:
        """Meter totals of the current pump readings."""
        rows = sheets.sheet_rows(volumes.meter_layout(self.layout, self.headers), self.tables.cells)
        return merge.station_readings_merge(cleaning.station_rows(rows))

    # Daily and monthly forcing series

    @cached_property
    def aligned_pumps(self) -> DataFrame:
        return align.align_stations(self.stations, "pump")

    @cached_property
    def pump_daily(self) -> DataFrame:
        return align.pump_daily_mean(self.aligned_pumps)

    @cached_property
    def pump_daily_distinct(self) -> DataFrame:
        return align.pump_daily_distinct(self.stations)

    @cached_property
    def rain_daily(self) -> DataFrame:
        return align.rain_daily_mean(align.align_stations(self.stations, "rain"))

    @cached_property
    def pumping_monthly(self) -> DataFrame:
        # Summed per date from station counts: the aligned rows themselves are
        # never formed, so repeated readings do not multiply the work.
        return resample.monthly_total(align.daily_mean_total(self.stations, "pump", "pumping", align.PUMPS_AVERAGED), "pumping")

    @cached_property
    def rainfall_monthly(self) -> DataFrame:
        return resample.monthly_total(align.daily_mean_total(self.stations, "rain", "rainfall"), "rainfall")

    @cached_property
    def reservoir_monthly(self) -> DataFrame:
        return resample.reservoir_monthly(self.stations)

    @cached_property
    def forcing(self) -> DataFrame:
        """The four monthly series of every site, stored once: each well correlation reads them."""
        return self._store("forcing-series", resample.forcing_series(self.pumping_monthly, self.rainfall_monthly, self.reservoir_monthly))

    @cached_property
    def reservoir_filled(self) -> DataFrame:
        return resample.forward_fill(self.reservoir_monthly)

    @cached_property
    def gauge_long(self) -> DataFrame:
        return charts.gauge_unpivot(self.reservoir_filled)

    # Well statistics and correlations

    @cached_property
    def seasonal_stats(self) -> DataFrame:
        return describe.seasonal_stats(self.wells)

    @cached_property
    def season_report(self) -> DataFrame:
        return describe.well_season_report(self.wells, self.seasonal_stats)

    @cached_property
    def monthly_well_mean(self) -> DataFrame:
        return describe.monthly_well_mean(self.wells)

    def pearson(self, forcing: DataFrame | None = None) -> DataFrame:
        return correlate.pearson_test(self.monthly_well_mean, self.forcing if forcing is None else forcing)

    def guard(self, forcing: DataFrame | None = None) -> DataFrame:
        return correlate.overlap_guard(self.monthly_well_mean, self.forcing if forcing is None else forcing)

    def correlation_report(self, forcing: DataFrame | None = None) -> DataFrame:
        return correlate.well_correlation_report(self.pearson(forcing), self.guard(forcing))

    @cached_property
    def first_collar(self) -> DataFrame:
        return describe.first_collar(self.wells)

    @cached_property
    def readings(self) -> DataFrame:
        return describe.instrument_readings(self.stations, self.wells)

    @cached_property
    def date_extent(self) -> DataFrame:
        return describe.date_extent(self.readings)

    # Weekly series and trend

    @cached_property
    def week_repair(self) -> DataFrame:
        return weekly.week_repair(self.wells)

    @cached_property
    def week_spine(self) -> DataFrame:
        return weekly.week_spine(self.wells)

    @cached_property
    def weekly_strict_mean(self) -> DataFrame:
        return weekly.weekly_strict_mean(self.week_repair)

    @cached_property
    def weekly_series(self) -> DataFrame:
        """Weekly level per well."""
        return weekly.well_weekly_series(self.week_spine, self.weekly_strict_mean)

    @cached_property
    def loess_trend(self) -> DataFrame:
        return trend.loess_trend(self.weekly_series)

    @cached_property
    def loess_band(self) -> DataFrame:
        return trend.loess_band(self.weekly_series)

    @cached_property
    def band_limits(self) -> DataFrame:
        return describe.band_limits(self.weekly_series, self.first_collar)

    def hydrograph(self, weekly_series: DataFrame | None = None) -> DataFrame:
        ws = self.weekly_series if weekly_series is None else weekly_series
        runs = seasons.wet_runs(ws, ["site", "bank", "well"], "date")
        limits = describe.band_limits(ws, self.first_collar)
        return charts.hydrograph_chart(ws, runs, limits, self.first_collar, trend.loess_band(ws))

    # Monthly charts

    @cached_property
    def pumping_chart(self) -> DataFrame:
        return charts.monthly_chart(self.pumping_monthly, seasons.monthly_wet_runs(self.pumping_monthly), charts.PUMPING_BAND)

    @cached_property
    def rainfall_chart(self) -> DataFrame:
        return charts.monthly_chart(self.rainfall_monthly, seasons.monthly_wet_runs(self.rainfall_monthly), charts.RAINFALL_BAND)

    @cached_property
    def reservoir_chart(self) -> DataFrame:
        return charts.reservoir_chart(self.gauge_long, seasons.monthly_wet_runs(self.reservoir_monthly), charts.RESERVOIR_BAND)

    def well_summary(self, forcing: DataFrame | None = None) -> DataFrame:
        key = ["site", "bank", "well"]
        wells = self.wells.select(*key).distinct()
        season = self.season_report.select(*key, "wet_mean", "wet_median", "dry_mean", "dry_median")
        corr = self.correlation_report(forcing)
        extent = self.date_extent.filter(F.col("kind") == "wells").select(
            "site", F.col("instrument").alias("well"), "first_date", "last_date"
        )
        out = wells.join(season, key, "left").join(corr, key, "left").join(extent, ["site", "well"], "left").join(self.first_collar, key, "left")
        return out.select(
            *key, "wet_mean", "wet_median", "dry_mean", "dry_median",
            "rainfall", "pumping", "upstream", "downstream", "first_date", "last_date", "ground_m",
        )
