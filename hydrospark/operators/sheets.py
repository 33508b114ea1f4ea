"""Sheet structure: header rows, column names, layouts and data rows.

Instrument sheets carry two banner rows, a header row and one reading per
row below it. These operators find the header, locate the required columns
and turn the cells of each data row into one typed row, all as joins and
aggregates keyed by ``(export_id, sheet_pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.dates import parse_day_first
from hydrospark.functions.numbers import parse_number
from hydrospark.functions.text import WHITE_SPACE, is_used, snake_name_udf, strip_ws
from hydrospark.sources.catalog import sheet_catalog
from hydrospark.sources.store import lookup

# Required headers of pump, rain and stage sheets, matched after trimming.
DATE_HEADER = "Data"
VALUE_HEADERS = {
    "pumps": "Sensor de fluxo(m³/h)",
    "rain": "Precipitação (mm)",
    "stage": "Leitura Medida(m)",
}

# Required normalised headers of well sheets and the field each one fills.
WELL_FIELDS = {
    "data": "date",
    "cota_da_boca_m": "collar",
    "leitura_m": "reading",
    "profundidade_do_furo_m": "depth",
    "nivel_d_agua_m": "value",
}

SHEET_KEY = ["export_id", "sheet_pos"]

# Rows of a sheet that are joined and gathered together; a very large sheet is many blocks.
BLOCK_ROWS = 5_000
BLOCK_KEY = [*SHEET_KEY, "block"]


# Header cells in SQL over ``sheet_cells``: two rows below each sheet's first used row.
PROMOTE_HEADER_SQL = """
WITH used AS (
  SELECT * FROM sheet_cells WHERE text IS NOT NULL AND trim(text, '{ws}') <> ''
), hr AS (
  SELECT export_id, sheet_pos, min(row_pos) + 2 AS header_row FROM used GROUP BY export_id, sheet_pos
)
SELECT u.export_id, u.sheet_pos, hr.header_row, u.col_pos, u.text AS header
FROM used u JOIN hr ON u.export_id = hr.export_id AND u.sheet_pos = hr.sheet_pos AND u.row_pos = hr.header_row
""".format(ws=WHITE_SPACE)


def header_rows(cells: DataFrame) -> DataFrame:
    """Header row of each sheet, two rows below its first used row, and its last row."""
    return (
        cells.groupBy(*SHEET_KEY)
        .agg((F.min(F.when(is_used(F.col("text")), F.col("row_pos"))) + 2).alias("header_row"), F.max("row_pos").alias("last_row"))
        .filter(F.col("header_row").isNotNull())
    )


def promote_header(cells: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The used cells of each sheet's header row: ``export_id, sheet_pos, header_row, col_pos, header``.

    ``rows`` is the output of :func:`header_rows` when the caller has
    already stored it; a stored table carries its size, so the planner can
    broadcast it when it is small and fall back to a shuffle join otherwise,
    and the scan skips what lies below the lowest header row.
    """
    hr = header_rows(cells) if rows is None else rows
    if rows is not None:
        cells = cells.filter(F.col("row_pos") <= F.lit(rows.agg(F.max("header_row")).first()[0] or 0))
    c = cells.alias("c")
    joined = c.join(
        hr.alias("h"),
        (F.col("c.export_id") == F.col("h.export_id"))
        & (F.col("c.sheet_pos") == F.col("h.sheet_pos"))
        & (F.col("c.row_pos") == F.col("h.header_row")),
        "inner",
    )
    return joined.filter(is_used(F.col("c.text"))).select(
        F.col("c.export_id").alias("export_id"),
        F.col("c.sheet_pos").alias("sheet_pos"),
        F.col("h.header_row").alias("header_row"),
        F.col("c.col_pos").alias("col_pos"),
        F.col("c.text").alias("header"),
    )


def _named(headers: DataFrame) -> DataFrame:
    """Add ``name``, the unique snake_case name of each header cell within its sheet.

    The Python name function runs once per distinct header spelling, not
    once per cell: the distinct spellings are few however many sheets there
    are, and they are joined back to the cells.
    """
    spellings = headers.select("header").distinct().withColumn("_base", snake_name_udf(F.col("header")))
    named = headers.join(spellings, "header", "left")
    w = Window.partitionBy("export_id", "sheet_pos", "_base").orderBy("col_pos")
    rn = F.row_number().over(w)
    named = named.withColumn("name", F.when(rn == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("_"), rn.cast("string"))))
    return named.drop("_base")


def normalize_headers(headers: DataFrame, exports: DataFrame) -> DataFrame:
    """Unique ASCII snake_case names for the header cells of wells exports.

    Repeated names within a sheet keep the leftmost as is and number later
    ones ``_2``, ``_3`` by column position.
    """
    wells = exports.filter(F.col("kind") == "wells").select("export_id")
    named = _named(headers.join(wells, "export_id", "left_semi"))
    return named.select("export_id", "sheet_pos", "col_pos", "header", "name")


def header_fields(headers: DataFrame, exports: DataFrame) -> DataFrame:
    """Which header cell holds which required field: ``export_id, sheet_pos, header_row, col_pos, field``."""
    headers = headers.join(exports.select("export_id", "kind"), "export_id", "inner")
    stripped = strip_ws(F.col("header"))
    station_field = F.when(stripped == DATE_HEADER, "date")
    for kind, header in VALUE_HEADERS.items():
        station_field = station_field.when((F.col("kind") == kind) & (stripped == header), "value")
    well_field = F.lit(None).cast("string")
    for name, field in WELL_FIELDS.items():
        well_field = F.when(F.col("name") == name, field).otherwise(well_field)
    named = _named(headers)
    field = F.when(F.col("kind") == "wells", well_field).otherwise(station_field)
    return named.withColumn("field", field).filter(F.col("field").isNotNull()).select(*SHEET_KEY, "header_row", "col_pos", "field")


# Position columns of the required fields in a sheet layout.
FIELD_COLS = ["date_col", "value_col", "collar_col", "reading_col", "depth_col"]


def sheet_layout(exports: DataFrame, sheets: DataFrame, rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per instrument sheet: catalog columns, header and last row, required column positions and ``valid``.

    ``rows`` and ``headers`` are the outputs of :func:`header_rows` and :func:`promote_header`.

    The leftmost matching header is used. Pump, rain and stage sheets need the
    date and value columns; well sheets also need collar, reading and depth.
    """
    cat = sheet_catalog(exports, sheets).filter(F.col("role").isNotNull())
    fields = header_fields(headers, exports)
    pos = fields.groupBy(*SHEET_KEY).agg(
        F.first("header_row").alias("header_row"),
        *[F.min(F.when(F.col("field") == f, F.col("col_pos"))).alias(f"{f}_col") for f in ("date", "value", "collar", "reading", "depth")],
    )
    layout = cat.join(pos, SHEET_KEY, "left").join(rows.select(*SHEET_KEY, "last_row"), SHEET_KEY, "left")
    has_station = F.col("date_col").isNotNull() & F.col("value_col").isNotNull()
    has_well = has_station & F.col("collar_col").isNotNull() & F.col("reading_col").isNotNull() & F.col("depth_col").isNotNull()
    valid = F.when(F.col("kind") == "wells", has_well).otherwise(has_station)
    return layout.withColumn("valid", F.coalesce(valid, F.lit(False)))


def sheet_blocks(layout: DataFrame, *attrs: str) -> DataFrame:
    """The valid sheets with the given columns, one row for each block of ``BLOCK_ROWS`` rows, to join cells or rows with."""
    number = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("last_row") / BLOCK_ROWS)))
    blocks = layout.filter(F.col("valid")).select(*SHEET_KEY, *attrs, number.alias("block"))
    return lookup(blocks, layout.count())


def filled_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("text").isNotNull() & (F.col("cell_type") != "blank"))


def data_cells(layout: DataFrame, cells: DataFrame, attrs: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank cells below the header row of valid sheets, with the header row and field positions.

    Only the sheet key, header row and field positions (plus ``attrs``) travel
    with every cell. The join is keyed by sheet and block of rows, so that a
    very large sheet is spread over many tasks when its small side, one row per
    sheet and block, is too big to broadcast. Group by ``BLOCK_KEY`` and more to
    keep that partitioning.
    """
    valid = sheet_blocks(layout, "header_row", *FIELD_COLS, *attrs)
    present = filled_cells(cells)
    joined = present.withColumn("block", F.floor(F.col("row_pos") / BLOCK_ROWS)).join(valid, BLOCK_KEY, "inner")
    return joined.filter(F.col("row_pos") > F.col("header_row"))


ROW_ATTRS = ["site", "kind", "exported_at", "instrument", "role", "bank"]


def sheet_rows(layout: DataFrame, cells: DataFrame) -> DataFrame:
    """One typed row per data row of every valid instrument sheet.

    Columns: key, catalog attributes, ``has_date`` and ``has_value`` (the
    row holds a non-blank date or main value cell), the parsed ``date`` and
    ``value`` (the main measure), and for wells the parsed ``collar_m``,
    ``reading_m`` and ``depth_m``.

    Each required cell is parsed where it is read, and the row is then
    gathered by an aggregate keyed by sheet, block and row whose buffers are all
    fixed-width (dates, doubles, flags), so it runs as a map-side combined
    hash aggregate and even a very large sheet spreads over many tasks.
    """
    # Trim each text once in its own projection; the parsers then share it.
    dc = data_cells(layout, cells).withColumn("_t", strip_ws(F.col("text")))

    def at(field: str, expr):
        return F.max(F.when(F.col("col_pos") == F.col(f"{field}_col"), expr))

    number = parse_number(F.col("_t"), trimmed=True)
    gathered = dc.groupBy(*BLOCK_KEY, "row_pos").agg(
        at("date", F.lit(True)).alias("has_date"),
        at("date", parse_day_first(F.col("_t"), F.col("cell_type"), trimmed=True)).alias("date"),
        at("value", F.lit(True)).alias("has_value"),
        at("value", number).alias("value"),
        at("collar", number).alias("collar_m"),
        at("reading", number).alias("reading_m"),
        at("depth", number).alias("depth_m"),
    )
    return gathered.join(sheet_blocks(layout, *ROW_ATTRS), BLOCK_KEY, "inner").select(
        *SHEET_KEY, "row_pos", *ROW_ATTRS,
        F.coalesce(F.col("has_date"), F.lit(False)).alias("has_date"),
        "date",
        F.coalesce(F.col("has_value"), F.lit(False)).alias("has_value"),
        "value", "collar_m", "reading_m", "depth_m",
    )


def sheet_validation(layout: DataFrame, rows: DataFrame) -> DataFrame:
    """Validation report: one row per instrument sheet with its data-row counts (NULL when invalid)."""
    counts = rows.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("has_date") & F.col("date").isNull(), 1)).alias("bad_dates"),
        F.count(F.when(~F.col("has_date"), 1)).alias("null_dates"),
        F.count(F.when(F.col("has_value") & F.col("value").isNull(), 1)).alias("bad_values"),
    )
    out = layout.join(counts, SHEET_KEY, "left")
    for c in ("rows", "bad_dates", "null_dates", "bad_values"):
        out = out.withColumn(c, F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")))
    return out.select(*SHEET_KEY, "site", "kind", "instrument", "valid", "rows", "bad_dates", "null_dates", "bad_values")


def parsed_date_cells(layout: DataFrame, cells: DataFrame) -> DataFrame:
    """The date cell of each data row with its parsed date."""
    dc = data_cells(layout, cells).filter(F.col("col_pos") == F.col("date_col"))
    return dc.select(*SHEET_KEY, "row_pos", "text", parse_day_first(F.col("text"), F.col("cell_type")).alias("date"))


def parsed_value_cells(layout: DataFrame, cells: DataFrame) -> DataFrame:
    """The required measurement cells of each data row with their parsed values."""
    dc = data_cells(layout, cells, ("kind",))
    in_value = (F.col("col_pos") == F.col("value_col")) | (
        (F.col("kind") == "wells")
        & ((F.col("col_pos") == F.col("collar_col")) | (F.col("col_pos") == F.col("reading_col")) | (F.col("col_pos") == F.col("depth_col")))
    )
    return dc.filter(in_value).select(
        *SHEET_KEY, "row_pos", "col_pos", "text", parse_number(F.col("text")).alias("value")
    )
