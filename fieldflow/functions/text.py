"""Text helpers: code-point sums and safe folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_point_sum(text: Column) -> Column:
    """Sum of the Unicode code points of a text (0 for empty text)."""
    return F.aggregate(
        F.transform(F.split(text, ""), lambda ch: F.ascii(ch).cast("long")),
        F.lit(0).cast("long"),
        lambda acc, v: acc + v,
    )


def safe_name(text: Column) -> Column:
    """Every character outside A-Z, a-z, 0-9, '.', '-' and '_' becomes '_'."""
    return F.regexp_replace(text, r"[^A-Za-z0-9._\-]", "_")


def trimmed_or_null(text: Column) -> Column:
    """Trimmed text, with empty text after trimming read as missing."""
    t = F.trim(text)
    return F.when(F.length(t) > 0, t)
