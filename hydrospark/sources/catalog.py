"""Sheet catalog: which sheet of which export is which instrument."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.text import WHITE_SPACE, strip_ws

# Name fragments that mark instrument sheets, per export kind.
PUMP_PATTERN = "ELF"
RAIN_PATTERN = "TA"
UPSTREAM_PATTERN = "MONTANTE"
DOWNSTREAM_PATTERN = "JUSANTE"
RIGHT_BANK_PATTERN = "REMDMN"
LEFT_BANK_PATTERN = "REMEMN"


# The catalog in SQL over the tables ``exports`` and ``export_sheets``, as an independent statement of it.
SHEET_CATALOG_SQL = """
WITH cat AS (
  SELECT s.export_id, e.site, e.kind, s.sheet_pos, s.sheet_name, s.hidden,
    CASE
      WHEN e.kind = 'pumps' AND contains(s.sheet_name, 'ELF') THEN 'pump'
      WHEN e.kind = 'rain' AND contains(s.sheet_name, 'TA') THEN 'rain'
      WHEN e.kind = 'stage' AND contains(s.sheet_name, 'MONTANTE') THEN 'upstream'
      WHEN e.kind = 'stage' AND contains(s.sheet_name, 'JUSANTE') THEN 'downstream'
      WHEN e.kind = 'wells' AND (contains(s.sheet_name, 'REMDMN') OR contains(s.sheet_name, 'REMEMN')) THEN 'well'
    END AS role,
    CASE
      WHEN e.kind = 'wells' AND contains(s.sheet_name, 'REMDMN') THEN 'right'
      WHEN e.kind = 'wells' AND contains(s.sheet_name, 'REMEMN') THEN 'left'
    END AS bank
  FROM export_sheets s JOIN exports e USING (export_id)
)
SELECT export_id, site, kind, sheet_pos, sheet_name, trim(sheet_name, '{ws}') AS instrument, role, bank,
  CASE WHEN role IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY export_id, role ORDER BY sheet_pos) AS INTEGER) END AS rank,
  hidden
FROM cat
""".format(ws=WHITE_SPACE)

# Pump sheets by the default kind and pattern, in SQL.
SHEET_FILTER_SQL = """
SELECT s.export_id, e.site, s.sheet_pos, s.sheet_name
FROM export_sheets s JOIN exports e USING (export_id)
WHERE e.kind = 'pumps' AND regexp_matches(s.sheet_name, 'ELF')
"""

# Stage sheets matching upstream or downstream, first pattern winning, in SQL.
SHEET_FILTER_ANY_SQL = """
SELECT export_id, site, sheet_pos, sheet_name, matched FROM (
  SELECT s.export_id, e.site, s.sheet_pos, s.sheet_name,
    CASE WHEN regexp_matches(s.sheet_name, 'MONTANTE') THEN 'MONTANTE'
         WHEN regexp_matches(s.sheet_name, 'JUSANTE') THEN 'JUSANTE' END AS matched
  FROM export_sheets s JOIN exports e USING (export_id)
  WHERE e.kind = 'stage'
) WHERE matched IS NOT NULL
"""


def sheet_catalog(exports: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every sheet of every known export with the role and bank its name implies.

    Matching is case-sensitive and anywhere in the name. ``rank`` orders the
    sheets of one role within an export by position.
    """
    name = F.col("sheet_name")
    kind = F.col("kind")
    role = (
        F.when((kind == "pumps") & name.contains(PUMP_PATTERN), "pump")
        .when((kind == "rain") & name.contains(RAIN_PATTERN), "rain")
        .when((kind == "stage") & name.contains(UPSTREAM_PATTERN), "upstream")
        .when((kind == "stage") & name.contains(DOWNSTREAM_PATTERN), "downstream")
        .when((kind == "wells") & (name.contains(RIGHT_BANK_PATTERN) | name.contains(LEFT_BANK_PATTERN)), "well")
    )
    bank = (
        F.when((kind == "wells") & name.contains(RIGHT_BANK_PATTERN), "right")
        .when((kind == "wells") & name.contains(LEFT_BANK_PATTERN), "left")
    )
    cat = sheets.join(exports.select("export_id", "site", "kind", "exported_at"), "export_id", "inner")
    cat = cat.withColumn("role", role).withColumn("bank", bank).withColumn("instrument", strip_ws(name))
    by_role = Window.partitionBy("export_id", "role").orderBy("sheet_pos")
    cat = cat.withColumn("rank", F.when(F.col("role").isNotNull(), F.row_number().over(by_role)).cast("int"))
    return cat.select(
        "export_id", "site", "kind", "exported_at", "sheet_pos", "sheet_name", "instrument", "role", "bank", "rank", "hidden"
    )


def sheet_filter(exports: DataFrame, sheets: DataFrame, kind: str = "pumps", pattern: str = PUMP_PATTERN) -> DataFrame:
    """Sheets of exports of one kind whose name matches a regular expression anywhere."""
    ex = exports.filter(F.col("kind") == kind).select("export_id", "site")
    return (
        sheets.join(ex, "export_id", "inner")
        .filter(F.col("sheet_name").rlike(pattern))
        .select("export_id", "site", "sheet_pos", "sheet_name")
    )


def sheet_filter_any(
    exports: DataFrame,
    sheets: DataFrame,
    kind: str = "stage",
    patterns: Sequence[str] = (UPSTREAM_PATTERN, DOWNSTREAM_PATTERN),
) -> DataFrame:
    """Sheets of one kind matching any pattern; ``matched`` is the first pattern in list order."""
    ex = exports.filter(F.col("kind") == kind).select("export_id", "site")
    matched = F.lit(None).cast("string")
    for p in reversed(list(patterns)):
        matched = F.when(F.col("sheet_name").rlike(p), F.lit(p)).otherwise(matched)
    return (
        sheets.join(ex, "export_id", "inner")
        .withColumn("matched", matched)
        .filter(F.col("matched").isNotNull())
        .select("export_id", "site", "sheet_pos", "sheet_name", "matched")
    )
