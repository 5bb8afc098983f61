"""Projections, filters and type coercion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.functions.numbers import present
from fieldflow.functions.text import trimmed_or_null


def scan_collection(df: DataFrame, include: Sequence[str] | None = None,
                    exclude: Sequence[str] | None = None) -> DataFrame:
    """Full scan with an include or an exclude projection.

    Dotted names in ``exclude`` drop nested struct fields.
    """
    if include:
        df = df.select(*include)
    for name in exclude or ():
        if "." in name:
            top, rest = name.split(".", 1)
            df = df.withColumn(top, F.col(top).dropFields(rest))
        else:
            df = df.drop(name)
    return df


def find_where(df: DataFrame, equals: Mapping[str, Any] | None = None,
               within: Mapping[str, Sequence[Any]] | None = None,
               not_null: Sequence[str] = ()) -> DataFrame:
    """Conjunction of equality and membership tests on top-level or dotted
    paths. An omitted filter matches all rows; a null field never matches."""
    cond = F.lit(True)
    for path, value in (equals or {}).items():
        cond = cond & (F.col(path) == F.lit(value))
    for path, values in (within or {}).items():
        cond = cond & F.col(path).isin(list(values))
    for path in not_null:
        cond = cond & F.col(path).isNotNull()
    return df.filter(F.coalesce(cond, F.lit(False)))


def match_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case; the whole value
    must match and nothing is trimmed or read as a pattern."""
    return df.filter(F.coalesce(F.lower(F.col(column)) == F.lower(F.lit(value)), F.lit(False)))


def filter_time_range(df: DataFrame, ts: str, since: Any = None, until: Any = None,
                      strict: bool = False) -> DataFrame:
    """``ts >= since`` (``>`` when strict) and ``ts <= until``, as instants."""
    cond = F.lit(True)
    if since is not None:
        lo = F.lit(since).cast("timestamp")
        cond = cond & ((F.col(ts) > lo) if strict else (F.col(ts) >= lo))
    if until is not None:
        cond = cond & (F.col(ts) <= F.lit(until).cast("timestamp"))
    return df.filter(cond)


def trailing_period(df: DataFrame, date_col: str, months: int = 12) -> DataFrame:
    """Rows within ``months`` of the latest date in the data, both ends
    inclusive. The maximum is a one-row aggregate joined back as a
    broadcast, so no value goes through the driver."""
    latest = df.agg(F.max(date_col).alias("_latest"))
    return (df.crossJoin(F.broadcast(latest))
              .filter(F.col(date_col).between(F.add_months(F.col("_latest"), -months), F.col("_latest")))
              .drop("_latest"))


def resolve_aliases(df: DataFrame, target: str, sources: Sequence[str],
                    default: Any = None, normalize=None) -> DataFrame:
    """``target`` = first non-missing of ``sources`` (blank text is missing),
    optionally normalised, else ``default``."""
    picked = F.coalesce(*[trimmed_or_null(F.col(c)) for c in sources])
    if normalize is not None:
        picked = normalize(picked)
    if default is not None:
        picked = F.coalesce(picked, F.lit(default))
    return df.withColumn(target, picked)


def drop_incomplete(df: DataFrame, required: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing any ``required`` field, or whose ``measures`` are
    null or NaN. Zero is a value, not a gap."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c in measures:
        cond = cond & present(F.col(c))
    return df.filter(cond)


def flatten_documents(df: DataFrame, mapping: Mapping[str, str | Column],
                      fill: Mapping[str, Any] | None = None) -> DataFrame:
    """Nested documents to flat rows: ``mapping`` names output columns and
    the nested path or expression each comes from; ``fill`` gives opt-in
    defaults for null and NaN values."""
    flat = df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])
    return flat.fillna(dict(fill)) if fill else flat


def coerce_types(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Coerce mixed-typed text columns; bad values become null.

    ``spec`` maps a column to one of: ``instant`` (ISO text with a zone,
    zone-less text read as UTC, a date alone at midnight, or epoch
    milliseconds as digits), ``number`` (decimal text after trimming),
    ``integer`` (digits after trimming, exact up to 64 bits),
    ``list`` (comma-separated text to an array of trimmed items) or
    ``oid`` (extended-JSON ``{"$oid": ...}`` / ``{"$date": ...}`` unwrapped
    to its text).
    """
    from fieldflow.functions.numbers import text_to_double
    from fieldflow.functions.times import parse_instant_lenient

    out = df
    for name, kind in spec.items():
        c = F.col(name).cast("string")
        if kind == "instant":
            value = F.when(c.rlike(r"^-?\d{10,}$"), F.timestamp_millis(c.try_cast("long"))) \
                     .otherwise(parse_instant_lenient(c))
        elif kind == "number":
            value = text_to_double(c)
        elif kind == "integer":
            value = F.trim(c).try_cast("long")
        elif kind == "list":
            value = F.filter(F.transform(F.split(c, ","), lambda x: F.trim(x)), lambda x: F.length(x) > 0)
        elif kind == "oid":
            value = F.coalesce(F.get_json_object(c, "$.$oid"), F.get_json_object(c, "$.$date"), c)
        else:
            raise ValueError(f"unknown coercion {kind!r} for {name}")
        out = out.withColumn(name, value)
    return out
