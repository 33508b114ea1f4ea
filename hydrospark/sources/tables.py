"""The three delivered tables, read with declared schemas.

``exports`` has one row per delivered workbook file, ``export_sheets`` one
row per sheet of a workbook and ``sheet_cells`` one row per stored cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("hidden", T.BooleanType()),
    ]
)

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


# Current readings of pumps, rain and stage gauges, and of wells.
STATION_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("row_pos", T.LongType()),
    ]
)

WELL_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("well", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("collar_m", T.DoubleType()),
        T.StructField("reading_m", T.DoubleType()),
        T.StructField("depth_m", T.DoubleType()),
        T.StructField("level_m", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("season", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Tables:
    """The delivered tables of one network."""

    exports: DataFrame
    sheets: DataFrame
    cells: DataFrame


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# File names of the delivered tables inside a network folder.
TABLE_FILES = ("exports.parquet", "export_sheets.parquet", "sheet_cells.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read ``exports``, ``export_sheets`` and ``sheet_cells`` from a folder of Parquet tables."""
    base = data_dir.rstrip("/")
    return Tables(
        exports=read_table(spark, f"{base}/exports.parquet", EXPORTS_SCHEMA),
        sheets=read_table(spark, f"{base}/export_sheets.parquet", SHEETS_SCHEMA),
        cells=read_table(spark, f"{base}/sheet_cells.parquet", CELLS_SCHEMA),
    )
