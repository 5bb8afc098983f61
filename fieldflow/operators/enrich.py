"""Enrichment: document ids, checksums, provenance, global batch numbering
and array-mean alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fieldflow.functions.times import iso_z
from fieldflow.session import scratch_dir


# --- ids and checksums -------------------------------------------------------

def md5_text(text: Column) -> Column:
    return F.md5(F.encode(text, "UTF-8"))


def sha256_text(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)



def assign_ids(df: DataFrame, strategy: str, cols: Sequence[str] = (), prefix: str = "",
               name: str = "doc_id") -> DataFrame:
    """Document ids: ``uuid`` (random; write once before reuse), ``concat``
    (``<a>-<b>``), ``md5`` (MD5 of ``<a>|<b>`` with instants as
    ``YYYY-MM-DDTHH:MM:SSZ``) or ``natural`` (prefix plus the first
    non-null of ``cols``)."""
    def as_text(c: str) -> Column:
        dtype = df.schema[c].dataType.simpleString()
        return iso_z(F.col(c)) if dtype.startswith("timestamp") else F.col(c).cast("string")

    if strategy == "uuid":
        value = F.expr("uuid()")
    elif strategy == "concat":
        value = F.concat_ws("-", *[as_text(c) for c in cols])
    elif strategy == "md5":
        value = md5_text(F.concat_ws("|", *[as_text(c) for c in cols]))
    elif strategy == "natural":
        value = F.concat(F.lit(prefix), F.coalesce(*[as_text(c) for c in cols]))
    else:
        raise ValueError(f"unknown id strategy {strategy!r}")
    return df.withColumn(name, value)


def attach_provenance(df: DataFrame, fields: Mapping[str, Column], name: str = "metadata") -> DataFrame:
    """Add a ``metadata`` struct built from named expressions (run id,
    checksum, source database and tables, batch, lineage, units, flags...)."""
    return df.withColumn(name, F.struct(*[v.alias(k) for k, v in fields.items()]))


# --- batch numbering ---------------------------------------------------------

def number_batches(df: DataFrame, order: Sequence[str], size: int, seq_as: str = "seq",
                   label_as: str = "batch_label", label_prefix: str = "batch-") -> DataFrame:
    """Global 0-based sequence numbers in ``order`` and fixed-size batch labels.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are sorted over ranges of the whole order, as many as the session's
    shuffle partitions, and stored once with their range and place in it. A
    row's number is its place plus the rows of all earlier ranges.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    # The upper bits of the increasing id are the partition, the lower 33 the row in it.
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_range", F.shiftright(place, 33)).withColumn("_place", place.bitwiseAND(F.lit((1 << 33) - 1))))
    path = scratch_dir(spark, "numbered")
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, "_range").withColumn(seq_as, F.col("_offset") + F.col("_place"))
    label = F.format_string(label_prefix + "%06d", F.floor(F.col(seq_as) / F.lit(size)).cast("long"))
    return numbered.withColumn(label_as, label).drop("_range", "_place", "_offset")


# --- array alerts --------------------------------------------------------------

def array_alerts(df: DataFrame, values: str, threshold: float, name: str = "avg_value",
                 scale: int = 2) -> DataFrame:
    """Rows whose array mean is below ``threshold``, with the mean as a
    decimal rounded half away from zero, the element count and an alert
    flag. Null elements are skipped; an empty array has no mean."""
    kept = F.filter(F.col(values), lambda v: v.isNotNull() & ~F.isnan(v))
    total = F.aggregate(kept, F.lit(0).cast("decimal(30,10)"),
                        lambda acc, v: (acc + v.cast("decimal(30,10)")).cast("decimal(30,10)"))
    mean = F.try_divide(total, F.size(kept).cast("decimal(30,10)"))
    out = df.withColumn("_mean", F.when(F.size(kept) > 0, mean)).withColumn("_n", F.size(kept))
    return (out.filter(F.col("_mean") < threshold)
               .withColumn(name, F.round("_mean", scale).cast(f"decimal({scale + 3},{scale})"))
               .withColumn("readings", F.col("_n").cast("int"))
               .withColumn("alert", F.lit(True))
               .drop("_mean", "_n"))
