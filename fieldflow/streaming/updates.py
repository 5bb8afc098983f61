"""Write-behind application of the sensor change feed.

The state is one mergeable summary row per key (see
``operators.changes.change_partials``), in buckets of the key. A micro-batch is
reduced to such rows too and merged into the buckets it touches, so its work
follows the size of those buckets and not the length of the feed. An update
that arrives after a higher update_id of its key still takes its place in
update_id order, and merging a batch again changes nothing.

Each bucket has two slots. A merge writes the one that is not the latest, so a
stop in the middle of a write loses nothing; readers merge both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldflow.operators.changes import change_partials, finish_changes, merge_partials
from fieldflow.plans.change_log import FIELDS, STATE_COLUMNS, decode_changes
from fieldflow.sources import keyed
from fieldflow.sources.layout import cluster_for_write

UPDATE_SCHEMA = "update_id long, sensor_key string, op string, payload string, sent_at timestamp"


def merged_summaries(summaries: DataFrame) -> DataFrame:
    return merge_partials(summaries, "sensor_key", FIELDS)


def apply_batch(batch: DataFrame, batch_id: int, root: str, buckets: int | None = None) -> None:
    """Merge one micro-batch into the buckets it touches. ``buckets`` counts
    for a new table only."""
    spark = batch.sparkSession
    table = keyed.stored_table(spark, root)
    count = keyed.bucket_count(table, spark, buckets)
    summaries = change_partials(decode_changes(batch), "sensor_key", "update_id", "op", FIELDS,
                                {f: F.col(f"has_{f}") for f in FIELDS})
    if table is None:
        placed = keyed.with_bucket(summaries, ["sensor_key"], count).withColumn("version", F.lit(0))
    else:
        touched = keyed.with_bucket(summaries, ["sensor_key"], count).select(keyed.BUCKET).distinct()
        current = table.join(F.broadcast(touched), keyed.BUCKET, "left_semi")
        following = current.groupBy(keyed.BUCKET).agg((F.max("version") + 1).alias("version"))
        merged = merged_summaries(current.select(*summaries.columns).unionByName(summaries))
        placed = (keyed.with_bucket(merged, ["sensor_key"], count)
                       .join(F.broadcast(following), keyed.BUCKET, "left").fillna(0, ["version"]))
    place = [keyed.COUNT, keyed.BUCKET, "slot"]
    (cluster_for_write(placed.withColumn("slot", F.col("version") % 2), place)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*place).parquet(root))


def stream_updates(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                   max_files_per_trigger: int = 1, processing_time: str | None = "3 seconds",
                   buckets: int | None = None) -> StreamingQuery:
    """Start the write-behind stream; ``processing_time=None`` runs what is
    available and stops."""
    stream = (spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, root, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The keyed state (keys that exist)."""
    return finish_changes(merged_summaries(spark.read.parquet(root)), "sensor_key", FIELDS).select(*STATE_COLUMNS)
