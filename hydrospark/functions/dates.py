"""Calendar expressions: day-first parsing, months, weeks and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrospark.functions.text import strip_ws

# Months of the wet season, October to March.
WET_MONTHS = (10, 11, 12, 1, 2, 3)

# Day, separator, month, separator, year of four or of two digits.
DAY_FIRST_PATTERN = r"^(\d{1,2})[/.\-](\d{1,2})[/.\-](\d{4})$"
SHORT_YEAR_PATTERN = r"^(\d{1,2})[/.\-](\d{1,2})[/.\-](\d{2})$"

# Spreadsheet day serials count from this date.
SERIAL_EPOCH = "1899-12-30"

# A day serial: plain decimal digits, optionally with a fraction of a day.
SERIAL_PATTERN = r"^\d+(\.\d+)?$"

# Serials below two million, all of them dates before year 9999.
PLAIN_SERIAL_PATTERN = r"^[01]?\d{1,6}(?:\.\d+)?$"

# Largest serial that is still a date in year 9999.
_MAX_SERIAL = 2958465


def serial_to_date(text: Column, trimmed: bool = False) -> Column:
    """Date of a spreadsheet day serial stored as text; whole days only."""
    t = text if trimmed else strip_ws(text)
    serial = F.when(t.rlike(SERIAL_PATTERN), t.try_cast("double"))
    # Plain serials, nearly all there are, need no test of their range and are read once.
    days = F.when(t.rlike(PLAIN_SERIAL_PATTERN), F.floor(t.try_cast("double")).cast("int")).when(
        (serial >= 0) & (serial <= _MAX_SERIAL), F.floor(serial).cast("int")
    )
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)


def day_first_text_to_date(text: Column, trimmed: bool = False) -> Column:
    """Day-first text such as ``5/3/21`` or ``05.03.2021`` to a date.

    Two-digit years 00-68 are 2000-2068 and 69-99 are 1969-1999. Anything
    that is not a real calendar date in this shape gives NULL. The parts are
    put in year-month-day order, which a cast reads and checks against the
    calendar. Pass ``trimmed=True`` for text already stripped of white space,
    for example a column computed once in an earlier projection.
    """
    t = text if trimmed else strip_ws(text)
    century = F.when(F.substring(t, -2, 2) < "69", "20").otherwise("19")
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.regexp_replace(t, DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date")).when(
        t.rlike(SHORT_YEAR_PATTERN), F.concat(century, F.regexp_replace(t, SHORT_YEAR_PATTERN, "$3-$2-$1")).try_cast("date")
    )


def parse_day_first(text: Column, cell_type: Column, trimmed: bool = False) -> Column:
    """Date of one cell: day serial for date cells, day-first text otherwise, NULL for errors."""
    return (
        F.when(cell_type == "d", serial_to_date(text, trimmed))
        .when(cell_type == "e", F.lit(None).cast("date"))
        .otherwise(day_first_text_to_date(text, trimmed))
    )


def render_serial_day_first(text: Column) -> Column:
    """A date cell's serial rendered as ``dd/MM/yyyy``; unreadable serials keep their text."""
    return F.coalesce(F.date_format(serial_to_date(text), "dd/MM/yyyy"), text)


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def ordinal_week(date: Column) -> Column:
    """Seven-day block of the year counted from 1 January, 1 to 53."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")


def week_key(week: Column, date: Column) -> Column:
    """Unpadded week followed by the date's four-digit year, such as ``12021``."""
    return F.when(date.isNotNull() & week.isNotNull(), F.concat(week.cast("string"), F.lpad(F.year(date).cast("string"), 4, "0")))


def season_of_month(month: Column) -> Column:
    """``wet`` for October to March, ``dry`` otherwise, including a NULL month."""
    return F.when(month.isin(*WET_MONTHS), F.lit("wet")).otherwise(F.lit("dry"))


def epoch_days(date: Column) -> Column:
    """Days since 1970-01-01 as a double, the x axis of chart data."""
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("double")
