"""Strict number parsing for measurement cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrospark.functions.text import strip_ws

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"

# Numbers without exponent and with too few digits to overflow a double.
PLAIN_NUMBER_PATTERN = r"^[+-]?(?:\d{1,300}(?:\.\d+)?|\.\d+)$"


def parse_number(text: Column, trimmed: bool = False) -> Column:
    """Text to double whatever the cell type; decimal commas, NaN, Inf, dashes and error texts give NULL.

    Pass ``trimmed=True`` for text already stripped of white space. Plain
    numbers, nearly all there are, need no test for infinity and are read once.
    """
    t = text if trimmed else strip_ws(text)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double")).when(F.abs(value) < F.lit(float("inf")), value)
