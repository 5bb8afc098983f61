"""Helpers over JSON documents parsed to VARIANT.

``parse_json`` keeps the difference between a missing key (SQL NULL from
``variant_get``), a JSON null, a number and a numeric string, which a
schema-driven ``from_json`` would blur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def member(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(v, path, "variant")


def kind(m: Column) -> Column:
    """JSON kind of a member: missing, null, string, number, boolean,
    object or array. The type is asked for, so no value is written as text."""
    name = F.schema_of_variant(m)
    return (F.when(m.isNull(), F.lit("missing"))
            .when(name == "VOID", F.lit("null"))
            .when(name == "STRING", F.lit("string"))
            .when(name.startswith("OBJECT"), F.lit("object"))
            .when(name.startswith("ARRAY"), F.lit("array"))
            .when(name == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def as_text(m: Column) -> Column:
    return F.try_variant_get(m, "$", "string")


def as_double(m: Column) -> Column:
    return F.try_variant_get(m, "$", "double")



def with_members(df, doc: Column, paths: dict[str, str]):
    """Add, per name, the member at its path (``m_<name>``), its kind
    (``k_<name>``) and its text (``s_<name>``), each computed once.

    The document is parsed once and every member is extracted in its own
    projection, so later rules reference plain columns instead of repeating
    the extraction inside every rule expression.
    """
    parsed = df.withColumn("_doc", doc)
    members = parsed.select("*", *[member(F.col("_doc"), p).alias(f"m_{n}") for n, p in paths.items()])
    typed = members.select(
        "*",
        *[kind(F.col(f"m_{n}")).alias(f"k_{n}") for n in paths],
        *[as_text(F.col(f"m_{n}")).alias(f"s_{n}") for n in paths],
    )
    return typed
