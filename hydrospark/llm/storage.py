"""Intermediate tables in the shared folder, which outlive the executor that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrospark.session import output_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new folder and read them back.

    Cuts the lineage: later steps neither recompute the rows nor depend on the
    machines that made them.
    """
    path = output_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
