"""Text helpers: white-space trimming and header-name normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python counts as white space: ASCII blanks, no-break and other Unicode spaces.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def _starts_visibly(col: Column) -> Column:
    """True where the first character is one of the visible ASCII characters up to ``}``."""
    return (col >= "!") & (col < "~")


def strip_ws(col: Column) -> Column:
    """The text without leading and trailing white space (Unicode-aware, no regular expression).

    Trimming looks up every character among all white space, so text that
    begins and ends with a visible ASCII character, as nearly all does, is
    passed on as it is.
    """
    clean = _starts_visibly(col) & _starts_visibly(F.substring(col, -1, 1))
    return F.when(clean, col).otherwise(F.btrim(col, F.lit(WHITE_SPACE)))


def is_used(col: Column) -> Column:
    """True for text that is present and not empty after trimming."""
    return col.isNotNull() & (_starts_visibly(col) | (F.btrim(col, F.lit(WHITE_SPACE)) != ""))


_CAMEL = re.compile(r"([a-z])([A-Z])")
_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def snake_name(header: str | None) -> str | None:
    """ASCII snake_case name of one header.

    NFKD-decompose and drop combining marks, split camel case, lower-case,
    collapse every run of other characters to one underscore and trim
    underscores; an empty result becomes ``x``.
    """
    if header is None:
        return None
    decomposed = unicodedata.normalize("NFKD", header)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    name = _NON_ALNUM.sub("_", _CAMEL.sub(r"\1_\2", bare).lower()).strip("_")
    return name or "x"


@F.pandas_udf(T.StringType())
def snake_name_udf(headers: pd.Series) -> pd.Series:
    """Vectorised :func:`snake_name`; applied to header cells only."""
    return headers.map(snake_name)
