"""Canonical JSON text built from column expressions.

Spark's ``to_json`` writes doubles as ``22.0`` or ``1.0E7`` and drops null
fields. Documents fingerprinted by checksum need a stable text that other
tools reproduce: compact, keys in a fixed order, numbers in their shortest
round-trip form without a trailing ``.0`` (plain notation from 1e-6 up to
1e21, exponent notation such as ``1e+21`` or ``1e-7`` outside), NaN and null
written as ``null`` and instants as ``YYYY-MM-DDTHH:MM:SSZ``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldflow.functions.times import iso_z


def number_text(x: Column) -> Column:
    """Shortest round-trip text of a double; null for null, NaN or infinity.

    Spark's double-to-text cast already yields the shortest digits; only the
    notation differs. Plain values lose a trailing ``.0``; values the cast
    writes in exponent form are rewritten in plain notation through an exact
    decimal cast when they lie in [1e-6, 1e21), and as ``<mantissa>e<+|->exp``
    otherwise.
    """
    d = x.cast("double")
    s = d.cast("string")
    magnitude = F.abs(d)
    as_decimal = F.when(magnitude < 1, d.try_cast("decimal(38,37)").cast("string")).otherwise(
        d.try_cast("decimal(38,17)").cast("string"))
    plain_from_decimal = F.regexp_replace(F.regexp_replace(as_decimal, "0+$", ""), r"\.$", "")
    exp_text = F.substring_index(s, "E", -1)
    exponent_form = F.concat(
        F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", ""),
        F.lit("e"),
        F.when(exp_text.startswith("-"), F.lit("")).otherwise(F.lit("+")),
        exp_text,
    )
    wide = F.when((magnitude >= 1e-6) & (magnitude < 1e21), plain_from_decimal).otherwise(exponent_form)
    return (F.when(d.isNull() | F.isnan(d) | (magnitude == F.lit(float("inf"))), F.lit(None))
            .when(d == 0, F.lit("0"))
            .when(s.contains("E"), wide)
            .otherwise(F.regexp_replace(s, r"\.0$", "")))


def string_text(x: Column) -> Column:
    """JSON string literal of a text value (quoted and escaped), or null.

    Text without quotes, backslashes or control characters is only quoted;
    anything else goes through the JSON writer for its escapes.
    """
    t = x.cast("string")
    arr = F.to_json(F.array(t))  # ["..."]
    escaped = F.regexp_replace(F.regexp_replace(arr, r"^\[", ""), r"\]$", "")
    plain = F.concat(F.lit('"'), t, F.lit('"'))
    return F.when(t.isNull(), F.lit(None)).when(t.rlike(r'^[^"\\\x00-\x1f]*$'), plain).otherwise(escaped)


def instant_text(x: Column, exact: bool = False) -> Column:
    """Quoted ``YYYY-MM-DDTHH:MM:SSZ`` text of an instant, or null; with
    microseconds if ``exact``."""
    return F.when(x.isNotNull(), F.concat(F.lit('"'), iso_z(x, exact), F.lit('"')))


def object_text(fields: Sequence[tuple[str, Column]]) -> Column:
    """``{"k1":v1,"k2":v2}`` from (key, JSON value text) pairs in the given order.

    A null value text is written as ``null``; a struct-valued member is
    passed in as its own ``object_text``.
    """
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(fields):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(F.coalesce(value, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
