"""Device sync batches: envelopes of readings uploaded by field devices.

A batch row holds batch metadata and an array of items, each with its own
metadata. Replayed batches are identical rows; they are removed with one
``dropDuplicates`` on the batch id before the items are unpacked.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.times import parse_instant_lenient, parse_zoned_instant
from fieldflow.operators import joins, quality
from fieldflow.session import scratch_dir
from fieldflow.sources import keyed, tables

log = logging.getLogger(__name__)

ITEM_COLUMNS = ["batch_id", "position", "device_id", "received_at", "id", "sensorId", "reading", "timestamp",
                "notes", "author", "last_sync"]
SYNCED_COLUMNS = ["id", "sensor_id", "reading", "ts", "notes", "author", "last_sync_utc", "batch_id",
                  "received_at"]


def sync_batches(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "sync_batches",
                             ["batch_id", "device_id", "received_at", "metadata", "data"])


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per batch id (replays are identical copies)."""
    return batches.dropDuplicates(["batch_id"])


def unpack_envelope(batches: DataFrame, items: str = "data", meta: str = "metadata") -> DataFrame:
    """One row per item with its 0-based position; the batch metadata, when
    present, replaces the item's own author and last_sync."""
    ex = batches.select("batch_id", "device_id", "received_at", F.col(meta).alias("_meta"),
                        F.posexplode(items).alias("position", "_i"))
    i, m = F.col("_i"), F.col("_meta")
    has_meta = m.isNotNull()
    return ex.select(
        "batch_id", F.col("position").cast("int"), "device_id", "received_at",
        i["id"].alias("id"), i["sensorId"].alias("sensorId"), i["reading"].alias("reading"),
        i["timestamp"].alias("timestamp"), i["notes"].alias("notes"),
        F.when(has_meta, m["author"]).otherwise(i["metadata"]["author"]).alias("author"),
        F.when(has_meta, m["last_sync"]).otherwise(i["metadata"]["last_sync"]).alias("last_sync"),
    )


def items_of(spark: SparkSession, base: str) -> DataFrame:
    return unpack_envelope(distinct_batches(sync_batches(spark, base)))


def unpack_sync_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every item of every distinct batch, with batch metadata applied."""
    return items_of(spark, base).select(*ITEM_COLUMNS)


def normalize_items(items: DataFrame) -> DataFrame:
    """UTC instants for item and sync times and canonical sensor ids; items
    without a parseable zoned time are dropped."""
    sensor = F.when(F.col("sensorId").rlike(r"^[0-9]+$"), F.concat(F.lit("SNS-"), F.col("sensorId"))) \
              .otherwise(F.col("sensorId"))
    out = items.select(
        "id", sensor.alias("sensor_id"), "reading", parse_zoned_instant(F.col("timestamp")).alias("ts"),
        "notes", "author", parse_instant_lenient(F.col("last_sync")).alias("last_sync_utc"),
        "batch_id", "received_at")
    return out.filter(F.col("ts").isNotNull())


def upsert_items(items: DataFrame, target_path: str) -> DataFrame:
    """Upsert normalised items into the keyed target by ``id`` (latest
    received_at wins, ties to the larger batch id; items without id are one key); only the key buckets the
    items touch are rewritten. Logs input items, dropped items and target
    rows."""
    counts = Observation("sync_items")
    observed = items.observe(counts, F.count(F.lit(1)).alias("input_items"),
                             F.count_if(parse_zoned_instant(F.col("timestamp")).isNull()).alias("dropped_items"))
    fresh = normalize_items(observed)
    latest = joins.latest_per_key(fresh, ["id"], ["received_at", "batch_id"]).select(*SYNCED_COLUMNS)
    # Stored and new rows compete, so a batch that arrives late cannot replace a newer row.
    result = keyed.merge_into(target_path, latest, ["id"], lambda current, new: joins.latest_per_key(
        current.unionByName(new), ["id"], ["received_at", "batch_id"]).select(*SYNCED_COLUMNS))
    stats = counts.get
    log.info("sync: %s input items, %s dropped, %s target rows", stats.get("input_items"),
             stats.get("dropped_items"), result.count())
    return result


def sync_device_batches(spark: SparkSession, base: str, target_path: str | None = None) -> DataFrame:
    """Sync all batches into the keyed readings collection and return it."""
    path = target_path or scratch_dir(spark, "device-sync")
    return upsert_items(items_of(spark, base), path).select(*SYNCED_COLUMNS)


def gate_sync_batches(spark: SparkSession, base: str) -> DataFrame:
    """Accept or reject each distinct batch on metadata, size and items."""
    batches = distinct_batches(sync_batches(spark, base)).withColumn("items", F.size("data").cast("int"))

    def item_ok(item: Column) -> Column:
        return item["id"].isNotNull() & item["reading"].isNotNull() & parse_zoned_instant(item["timestamp"]).isNotNull()

    reasons: list[Column] = [
        F.when(F.col("metadata").isNull(), F.lit("missing_metadata")),
        F.when(F.col("items") == 0, F.lit("empty")),
        F.when(F.col("metadata").isNotNull() & ~F.col("metadata.expected_count").eqNullSafe(F.col("items")),
               F.lit("wrong_size")),
        F.when(F.col("bad_items") > 0, F.lit("bad_item")),
    ]
    gated = quality.gate_batches(batches, "data", item_ok, reasons)
    return gated.select("batch_id", "items", "accepted", "reasons")


def accepted_sync_items(spark: SparkSession, base: str) -> DataFrame:
    """Only the items of batches that pass the gate (what a loader takes)."""
    ok = gate_sync_batches(spark, base).filter("accepted").select("batch_id")
    return items_of(spark, base).join(ok, "batch_id", "left_semi").select(*ITEM_COLUMNS)


def attach_batch_average(spark: SparkSession, base: str) -> DataFrame:
    """Each item with its batch's mean reading (missing readings count as 0)."""
    average = joins.array_average("data", lambda item: F.coalesce(item["reading"], F.lit(0.0)))
    items = distinct_batches(sync_batches(spark, base)).select("batch_id", average.alias("batch_avg"),
                                                               F.posexplode("data").alias("position", "item"))
    return items.select("batch_id", F.col("position").cast("int"), "item.id", "item.reading", "batch_avg")


# --- the same results stated as DuckDB SQL (tables registered as views) ------

_ITEMS_CTE = """
batches AS (SELECT DISTINCT ON (batch_id) * FROM sync_batches),
items AS (
  SELECT batch_id, (i - 1)::INTEGER AS position, device_id, received_at, data[i].id AS id,
         data[i].sensorId AS sensorId, data[i].reading AS reading, data[i].timestamp AS timestamp,
         data[i].notes AS notes,
         CASE WHEN metadata IS NOT NULL THEN metadata.author ELSE data[i].metadata.author END AS author,
         CASE WHEN metadata IS NOT NULL THEN metadata.last_sync ELSE data[i].metadata.last_sync END AS last_sync
  FROM (SELECT *, unnest(generate_series(1, len(data))) AS i FROM batches)
)"""

UNPACK_SYNC_ENVELOPES_SQL = "WITH" + _ITEMS_CTE + " SELECT * FROM items"

ATTACH_BATCH_AVERAGE_SQL = "WITH" + _ITEMS_CTE + """
SELECT batch_id, position, id, reading,
       sum(coalesce(reading, 0.0)) OVER (PARTITION BY batch_id) / count(*) OVER (PARTITION BY batch_id) AS batch_avg
FROM items
"""

GATE_SYNC_BATCHES_SQL = """
WITH batches AS (SELECT DISTINCT ON (batch_id) * FROM sync_batches)
SELECT batch_id, len(data)::INTEGER AS items,
       len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT batch_id, data,
         list_filter([
           CASE WHEN metadata IS NULL THEN 'missing_metadata' END,
           CASE WHEN len(data) = 0 THEN 'empty' END,
           CASE WHEN metadata IS NOT NULL AND metadata.expected_count IS DISTINCT FROM len(data)
                THEN 'wrong_size' END,
           CASE WHEN len(list_filter(data, lambda it: it.id IS NULL OR it.reading IS NULL
                   OR NOT coalesce(regexp_matches(it.timestamp,
                     '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})$'), false)
                   OR try_cast(it.timestamp AS TIMESTAMPTZ) IS NULL)) > 0 THEN 'bad_item' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM batches
)
"""
