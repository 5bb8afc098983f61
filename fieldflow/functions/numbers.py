"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def is_finite(c: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def present(c: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN as null, so that means leave it out."""
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    Spark's ``round`` already rounds HALF_UP (away from zero) on the decimal
    expansion of the double's shortest text, so 1.005 -> 1.01 and
    -2.5 -> -3. NaN and infinities become null.
    """
    return F.when(is_finite(c), F.round(c, digits))


def text_to_double(text: Column) -> Column:
    """Trimmed decimal-number text as double; other text is null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
