"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def is_absent(c: str | Column) -> Column:
    """True when a value is NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def present_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or empty."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
