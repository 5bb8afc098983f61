"""Joins over time: the version in force at an instant, and what lies inside a period.

Both cut time into slices and join on them, so that Spark can use a plain
equi-join, and the rows of a busy key are spread over its slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600, 24
WEEK_SECONDS = 7 * 86_400


def _slice(at: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / (seconds * 1_000_000)).cast("long")


def as_of_join(facts: DataFrame, versions: DataFrame, on: str, at: str, since: str, values: Sequence[str],
               slice_seconds: int = WEEK_SECONDS) -> DataFrame:
    """``facts`` with the ``values`` of the version in force: that of the same
    ``on`` with the latest ``since`` that is not after ``at``. Facts without one
    are dropped.

    A version is listed in every slice of time that it reaches into, from the
    first to the last fact, so a fact meets only the versions of its slice, and
    exactly one of them fits. Choose slices in which a key usually has many
    facts: then the versions stay few beside them. Of versions of one time the
    one with the greatest values counts.
    """
    order = Window.partitionBy(on).orderBy("_since")
    spans = (versions.filter(F.col(since).isNotNull()).groupBy(on, since).agg(F.max(F.struct(*values)).alias("_version"))
                     .withColumnRenamed(since, "_since").withColumn("_until", F.lead("_since").over(order)))
    ends = facts.agg(_slice(F.min(at), slice_seconds).alias("_low"), _slice(F.max(at), slice_seconds).alias("_high"))
    first = F.greatest(_slice(F.col("_since"), slice_seconds), "_low")
    last = F.least(F.coalesce(_slice(F.col("_until"), slice_seconds), "_high"), "_high")
    listed = (spans.crossJoin(F.broadcast(ends)).filter(first <= last)
                   .withColumn("_slice", F.explode(F.sequence(first, last))).drop("_low", "_high"))
    met = facts.withColumn("_slice", _slice(F.col(at), slice_seconds)).join(listed, [on, "_slice"]).filter(
        (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until"))))
    return met.select(*[F.col(name) for name in facts.columns], *[F.col(f"_version.{name}").alias(name) for name in values])


def covering_pieces(start: Column, end: Column) -> Column:
    """The full hours that begin at or after ``start`` and before ``end``, as an
    array of (hours, number): whole UTC days where possible, single hours at
    both ends. So a long period has few pieces."""
    first, stop = (F.ceil(F.unix_micros(at) / (HOUR * 1_000_000)).cast("long") for at in (start, end))
    day, last_day = F.ceil(first / DAY).cast("long"), F.floor(stop / DAY).cast("long")

    def numbers(low: Column, high: Column, hours: int) -> Column:
        listed = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(listed, lambda n: F.struct(F.lit(hours).alias("hours"), n.alias("number")))

    days = day < last_day
    return F.when(days, F.concat(numbers(first, day * DAY, 1), numbers(day, last_day, DAY), numbers(last_day * DAY, stop, 1))) \
            .otherwise(numbers(first, stop, 1))


def summarize_during(periods: DataFrame, start: str, end: str, hourly: DataFrame, hour: str,
                     measures: dict[str, tuple[str, str]]) -> DataFrame:
    """``periods`` with a summary of the ``hourly`` rows that begin in each.

    ``measures`` maps an output name to a column and "sum", "min", "max",
    "count" or "mean". Hours are summed up per day first, and a period takes
    whole days as they are. Nulls are skipped; a period without hours keeps its
    row. ``periods`` must not repeat rows.
    """
    parts = {}
    for name, (column, kind) in measures.items():
        parts[name] = [(kind, column)] if kind != "mean" else [("sum", column), ("count", column)]
    wanted = {f"_{kind}_{column}": (kind, column) for each in parts.values() for kind, column in each}

    def merged(kind: str, name: str) -> Column:
        return {"min": F.min, "max": F.max}.get(kind, F.sum)(name)

    number = F.floor(F.unix_micros(hour) / (HOUR * 1_000_000)).cast("long")
    single = hourly.groupBy(F.lit(1).alias("hours"), number.alias("number")).agg(
        *[getattr(F, kind)(column).alias(name) for name, (kind, column) in wanted.items()])
    whole = single.groupBy(F.lit(DAY).alias("hours"), F.floor(F.col("number") / DAY).cast("long").alias("number")).agg(
        *[merged(kind, name).alias(name) for name, (kind, _) in wanted.items()])
    pieces = periods.withColumn("_piece", F.explode_outer(covering_pieces(F.col(start), F.col(end)))) \
                    .select(*periods.columns, F.col("_piece.hours").alias("hours"), F.col("_piece.number").alias("number"))
    found = pieces.join(single.unionByName(whole), ["hours", "number"], "left").groupBy(*periods.columns).agg(
        *[merged(kind, name).alias(name) for name, (kind, _) in wanted.items()])
    results = []
    for name, each in parts.items():
        columns = [F.col(f"_{kind}_{column}") for kind, column in each]
        value = F.when(columns[1] > 0, columns[0] / columns[1]) if len(columns) == 2 else columns[0]
        results.append((F.coalesce(value, F.lit(0)) if each[0][0] == "count" else value).alias(name))
    return found.select(*periods.columns, *results)
