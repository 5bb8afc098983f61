"""Table changes: upserts, patches, conditional updates and deletes, slice
replacement and change-log application.

Each operator is a function from a table and its changes to the new table
contents; writers persist the result. Everything is expressed as joins and
partial aggregations on the key, so a hot key is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set fields (dotted names reach into structs) on rows where ``cond``
    holds; a null condition leaves the row as it is. Never inserts."""
    hit = F.coalesce(cond, F.lit(False))
    out = df
    for name, value in assignments.items():
        if "." in name:
            top, rest = name.split(".", 1)
            out = out.withColumn(top, F.when(hit, F.col(top).withField(rest, value)).otherwise(F.col(top)))
        else:
            out = out.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
    return out


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; false or null keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def upsert_replace(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Replace whole records by key, or insert them; the latest update per
    key (by ``order``) wins. Updates with a null key are inserted as is."""
    cols = target.columns
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    upd = updates.select(*cols)
    value_cols = [c for c in cols if c not in keys]
    latest = (upd.filter(keyed).groupBy(*keys)
                 .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row"))
                 .select(*keys, "_row.*"))
    kept = target.join(latest.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(latest.select(*cols)).unionByName(upd.filter(~keyed))


def upsert_patch(target: DataFrame, patches: DataFrame, keys: Sequence[str], seq: str,
                 fields: Sequence[str], supplied: Mapping[str, Column],
                 seq_out: str | None = None) -> DataFrame:
    """``$set``-style upsert: per key and field the last supplied value (by
    ``seq``) overwrites, explicit nulls included; fields no patch supplies
    survive; absent keys are inserted with only the supplied fields.

    ``supplied[f]`` tells whether a patch row carries field ``f``; the value
    is wrapped in a struct so "supplied null" differs from "not supplied".
    """
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(supplied[f], F.col(seq))).alias(f"_p_{f}")
            for f in fields]
    aggs.append(F.max(seq).alias("_p_seq"))
    last = patches.groupBy(*keys).agg(*aggs)
    joined = target.join(last, on=list(keys), how="full_outer")
    out = [F.col(k) for k in keys]
    for f in fields:
        out.append(F.when(F.col(f"_p_{f}").isNotNull(), F.col(f"_p_{f}.v")).otherwise(F.col(f)).alias(f))
    if seq_out:
        out.append(F.coalesce(F.col("_p_seq"), F.col(seq_out)).alias(seq_out))
    return joined.select(*out)


def replace_slice(target: DataFrame, batch: DataFrame, ts: str) -> DataFrame:
    """Delete the target rows inside the batch's [min, max] time range and
    insert the batch. The bounds are a one-row aggregate broadcast to the
    filter; no value goes through the driver."""
    bounds = batch.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    outside = (target.crossJoin(F.broadcast(bounds))
               .filter(F.col("_lo").isNull() | (F.col(ts) < F.col("_lo")) | (F.col(ts) > F.col("_hi")))
               .drop("_lo", "_hi"))
    return outside.unionByName(batch.select(*target.columns))


def change_partials(log: DataFrame, key: str, seq: str, op: str, fields: Sequence[str],
                    supplied: Mapping[str, Column], put: str = "put", patch: str = "patch",
                    delete: str = "delete") -> DataFrame:
    """Per key, the mergeable summary of a slice of the change log: the last
    reset (put or delete) with its values, the last patch sequence, the last
    sequence, and per field the latest patch that supplies it.

    Every member is a ``max_by`` on the sequence number, so summaries of
    different slices merge exactly with ``merge_partials`` (a stream can
    keep one small summary per key and micro-batch instead of the log)."""
    is_reset = F.col(op).isin(put, delete)
    is_patch = F.col(op) == patch
    aggs = [
        F.max_by(F.struct(F.col(seq).alias("s"), F.col(op).alias("op"), *[F.col(f) for f in fields]),
                 F.when(is_reset, F.col(seq))).alias("_reset"),
        F.max(F.when(is_patch, F.col(seq))).alias("_last_patch"),
        F.max(seq).alias("_last"),
    ]
    for f in fields:
        aggs.append(F.max_by(F.struct(F.col(seq).alias("s"), F.col(f).alias("v")),
                             F.when(is_patch & supplied[f], F.col(seq))).alias(f"_p_{f}"))
    return log.groupBy(key).agg(*aggs)


def merge_partials(partials: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Combine several summaries per key into one (exact: latest by sequence)."""
    aggs = [F.max_by("_reset", F.col("_reset.s")).alias("_reset"),
            F.max("_last_patch").alias("_last_patch"), F.max("_last").alias("_last")]
    aggs += [F.max_by(f"_p_{f}", F.col(f"_p_{f}.s")).alias(f"_p_{f}") for f in fields]
    return partials.groupBy(key).agg(*aggs)


def finish_changes(partials: DataFrame, key: str, fields: Sequence[str], put: str = "put",
                   seq_as: str = "last_update_id") -> DataFrame:
    """Final rows from per-key summaries: a field's value is the latest patch
    after the last reset which supplies it, else the put's value, else null;
    a key exists when its last reset is a put or a patch follows it."""
    reset_seq = F.col("_reset.s")

    def after_reset(s: Column) -> Column:
        return reset_seq.isNull() | (s > reset_seq)

    exists = (F.col("_reset.op") == put) | (F.col("_last_patch").isNotNull() & after_reset(F.col("_last_patch")))
    cols = [F.col(key)]
    for f in fields:
        from_patch = F.col(f"_p_{f}").isNotNull() & after_reset(F.col(f"_p_{f}.s"))
        from_put = F.when(F.col("_reset.op") == put, F.col(f"_reset.{f}"))
        cols.append(F.when(from_patch, F.col(f"_p_{f}.v")).otherwise(from_put).alias(f))
    cols.append(F.col("_last").alias(seq_as))
    return partials.filter(F.coalesce(exists, F.lit(False))).select(*cols)


def replace_slice_in_table(table_path: str, batch: DataFrame, ts: str, day_col: str = "day") -> DataFrame:
    """Replace the batch's time range inside a table partitioned by UTC day,
    rewriting only the day partitions the range touches (dynamic partition
    overwrite stages the new files before it swaps the partitions in).
    Returns the whole table read back."""
    spark = batch.sparkSession
    table = spark.read.parquet(table_path)
    cols = [c for c in table.columns if c != day_col]
    bounds = batch.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    days = bounds.select(F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias(day_col))
    affected = table.join(F.broadcast(days), day_col, "left_semi").select(*cols)
    new_days = replace_slice(affected, batch.select(*cols), ts).withColumn(day_col, F.to_date(ts))
    (new_days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col).parquet(table_path))
    return spark.read.parquet(table_path).select(*cols)


def apply_changes(log: DataFrame, key: str, seq: str, op: str, fields: Sequence[str],
                  supplied: Mapping[str, Column], put: str = "put", patch: str = "patch",
                  delete: str = "delete", seq_as: str = "last_update_id") -> DataFrame:
    """Final state of a keyed store after an ordered log of put, patch and
    delete changes, in one partial aggregation per key. Replayed identical
    log rows change nothing; a patch on a missing key creates it."""
    partials = change_partials(log, key, seq, op, fields, supplied, put, patch, delete)
    return finish_changes(partials, key, fields, put, seq_as)
