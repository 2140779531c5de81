"""Parsing and formatting helpers for values carried as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def text_to_id(c: Column) -> Column:
    """Parse an id held as text; NULL when null, empty, not an integer or too large."""
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def plain_decimal(x: Column, places: int = 7) -> Column:
    """Number as plain decimal text: rounded to ``places``, trailing zeros removed
    but one digit kept after the point, never exponent form (25.1972, -3.7, 0.0)."""
    fixed = F.format_string(f"%.{places}f", x)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def nonempty(c: Column) -> Column:
    """NULL for NULL or the empty string, else the value."""
    return F.nullif(c, F.lit(""))
