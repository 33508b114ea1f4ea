"""Builders of merged readings for tests of the series, statistics and chart operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hydrospark.functions.dates import WET_MONTHS
from hydrospark.sources.tables import STATION_SCHEMA, WELL_SCHEMA

STAMP = dt.datetime(2024, 4, 1, 15, 23)


def stations(spark: SparkSession, rows: list[tuple]):
    """Rows ``(site, kind, instrument, role, date, value)``; export and row positions are filled in."""
    full = [(s, k, i, r, d, v, 1, STAMP, n) for n, (s, k, i, r, d, v) in enumerate(rows, 1)]
    return spark.createDataFrame(full, STATION_SCHEMA)


def wells(spark: SparkSession, rows: list[tuple]):
    """Rows ``(site, bank, well, export_id, row_pos, date, collar_m, level_m)``."""
    full = []
    for s, b, w, e, r, d, collar, level in rows:
        month = d.month if d else None
        season = "wet" if month in WET_MONTHS else "dry"
        start = d.replace(day=1) if d else None
        full.append((s, b, w, e, STAMP + dt.timedelta(days=e), r, d, collar, None, None, level, d.year if d else None, month, start, season))
    return spark.createDataFrame(full, WELL_SCHEMA)
