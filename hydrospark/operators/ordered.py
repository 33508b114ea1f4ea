"""Previous and next values along a long ordered series, without one task per series.

A window partitioned by the series key alone puts a whole series in one
task, and one automatic level logger can hold a large share of all rows.
Here rows are cut into blocks of consecutive positions: neighbours inside a
block come from a window over the block, and neighbours across a block edge
from a small per-block table of first and last values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block; a block's rows are ordered within one task.
BLOCK_ROWS = 8192


def with_neighbours(
    df: DataFrame,
    key: list[str],
    prefix: list[str],
    position: str,
    value: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``prev_<value>`` and ``next_<value>``: the value on the neighbouring row in order.

    Order is ``prefix`` columns, then the integer ``position``; the first and
    last rows get NULL. A neighbour whose value is NULL also gives NULL.
    """
    blk = [*key, *prefix, "_blk"]
    rows = df.withColumn("_blk", F.floor(F.col(position) / F.lit(block_rows)))
    inner = Window.partitionBy(*blk).orderBy(position)
    cell = F.struct(F.col(value).alias("v"))
    rows = rows.withColumn("_prev_in", F.lag(cell).over(inner)).withColumn("_next_in", F.lead(cell).over(inner))

    blocks = rows.groupBy(*blk).agg(
        F.min_by(cell, F.col(position)).alias("_first"), F.max_by(cell, F.col(position)).alias("_last")
    )
    across = Window.partitionBy(*key).orderBy(*prefix, "_blk")
    blocks = blocks.select(
        *blk, F.lag("_last").over(across).alias("_prev_blk"), F.lead("_first").over(across).alias("_next_blk")
    )
    out = rows.join(blocks, blk, "left")
    return (
        out.withColumn(f"prev_{value}", F.coalesce(F.col("_prev_in"), F.col("_prev_blk"))["v"])
        .withColumn(f"next_{value}", F.coalesce(F.col("_next_in"), F.col("_next_blk"))["v"])
        .drop("_blk", "_prev_in", "_next_in", "_prev_blk", "_next_blk")
    )
