"""Live alarms for silent devices.

The stream keeps one row per device: when it was last heard, and whether an alarm
is open. Each micro-batch compares its posts with these rows. An alarm row is
written as soon as any post shows that a device has been silent for longer than
``threshold``, and a second row with the end of the silence once the device
reports again. Posts that are no newer than the device's last one change nothing,
so replays raise nothing twice.

The devices' rows lie in two folders that take turns, so a micro-batch that is
repeated after a failure finds what it started from and writes the same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldflow.plans.sensor_api import posting_devices
from fieldflow.sources.layout import spread_small_input
from fieldflow.streaming.ingest import POST_SCHEMA

EVENTS = "device string, last_seen_at timestamp, resolved_at timestamp"
# Posts that name no device share a row; they only show how late it is.
DEVICES = "device string, seen timestamp, alarmed boolean"


def _micros(threshold: dt.timedelta) -> int:
    return threshold // dt.timedelta(microseconds=1)


def heard_spans(posts: DataFrame, devices: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """First and last new sign of life per device and slice of time, beside the
    device's row. Slices are as long as ``threshold``, so no silence that counts
    lies inside one. Posts without a device stay, for their time."""
    signs = posting_devices(posts.filter("received_at IS NOT NULL")).select(
        F.when(F.col("device") != "", F.col("device")).alias("device"), "received_at")
    fresh = signs.join(devices, "device", "left").filter("seen IS NULL OR received_at > seen")
    return fresh.groupBy("device", F.floor(F.unix_micros("received_at") / _micros(threshold)).alias("slice")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"),
        F.max("seen").alias("seen"), F.max("alarmed").alias("alarmed"))


def watch_batch(batch: DataFrame, batch_id: int, out_path: str, state_path: str, threshold: dt.timedelta) -> None:
    """Write the alarm events of one micro-batch under ``batch=<id>``, and the devices' new rows."""
    spark = batch.sparkSession
    if batch_id:
        devices = spark.read.schema(DEVICES).parquet(f"{state_path}/{(batch_id - 1) % 2}")
    else:
        devices = spark.createDataFrame([], DEVICES)

    def too_long(since: Column, until: Column) -> Column:
        return F.unix_micros(until) - F.unix_micros(since) > _micros(threshold)

    spans = heard_spans(spread_small_input(batch), devices, threshold).persist()
    before = F.lag("last").over(Window.partitionBy("device").orderBy("slice"))
    resumed = (spans.filter("device IS NOT NULL").withColumn("before", before)
                    .withColumn("open", F.col("before").isNull() & F.coalesce("alarmed", F.lit(False)))
                    .withColumn("before", F.coalesce("before", "seen"))
                    .filter(F.col("open") | too_long(F.col("before"), F.col("first")))
                    .select("device", F.col("before").alias("last_seen_at"), F.col("first").alias("resolved_at")))

    heard = spans.select("device", F.col("last").alias("seen"), F.lit(False).alias("alarmed"))
    latest = devices.unionByName(heard).groupBy("device").agg(
        F.max("seen").alias("seen"), F.max_by("alarmed", "seen").alias("alarmed"))
    newest = latest.agg(F.max("seen").alias("newest"))
    silent = F.col("device").isNotNull() & too_long(F.col("seen"), F.col("newest"))
    following = latest.crossJoin(F.broadcast(newest)).select(
        "device", "seen", (F.col("alarmed") | silent).alias("alarmed"), (~F.col("alarmed") & silent).alias("raised")).persist()
    raised = following.filter("raised").select(
        "device", F.col("seen").alias("last_seen_at"), F.lit(None).cast("timestamp").alias("resolved_at"))
    try:
        (resumed.unionByName(raised).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_path))
        following.drop("raised").write.mode("overwrite").parquet(f"{state_path}/{batch_id % 2}")
    finally:
        following.unpersist()
        spans.unpersist()


def stream_alarms(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                  threshold: dt.timedelta = dt.timedelta(days=7), max_files_per_trigger: int = 1,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the alarm stream over post files arriving in ``source_dir``. With
    no ``processing_time`` it processes what is available and stops."""
    posts = (spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(source_dir))
    writer = (posts.writeStream.foreachBatch(
                  lambda df, bid: watch_batch(df, bid, out_path, f"{checkpoint}/devices", threshold))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def alarms(spark: SparkSession, out_path: str, threshold: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """One row per alarm so far; ``resolved_at`` is null while it is open."""
    events = spark.read.schema(EVENTS).parquet(out_path)
    raised = F.timestamp_micros(F.unix_micros("last_seen_at") + _micros(threshold))
    return events.groupBy("device", "last_seen_at").agg(F.max("resolved_at").alias("resolved_at")).select(
        "device", "last_seen_at", raised.alias("raised_at"), "resolved_at")
