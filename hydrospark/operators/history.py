"""History of readings: from when until when each delivered reading was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def readings_history(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Every dated reading that was ever current, with its period ``valid_from`` to ``valid_to``.

    Two times matter: an export replaces another by when it was written
    (``exported_at``, then ``export_id``), but only once it has been received.
    So a reading is current from its export's arrival until the first arrival
    of an export that ranks above it and holds the same instrument and date;
    ``valid_to`` is NULL while there is none. Readings of an export that was
    outranked on arrival are absent. The readings current at a time t are those
    with ``valid_from <= t`` and no ``valid_to`` up to t.

    Exports of one instrument and date are few, and one shuffle by these two
    brings them together.
    """
    received = exports.select("export_id", "received_at")
    dated = rows.filter(F.col("date").isNotNull()).join(received, "export_id")
    rank = F.struct("exported_at", "export_id")
    others = F.collect_set(F.struct(rank.alias("rank"), "received_at")).over(Window.partitionBy("site", "kind", "instrument", "date"))
    above = F.filter("_others", lambda e: e["rank"] > F.col("_rank"))
    replaced = dated.withColumn("_rank", rank).withColumn("_others", others).withColumn("valid_to", F.array_min(F.transform(above, lambda e: e["received_at"])))
    held = replaced.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at")))
    return held.select(
        "site", "kind", "instrument", "date", "export_id", "sheet_pos", "row_pos", "value", F.col("received_at").alias("valid_from"), "valid_to"
    )
