"""Keeping the weather observation, daily, monthly and snapshot tables
current as bundles stream in.

Per micro-batch:
  1. the batch's observation elements are merged with the stored
     observation rows of the days they fall in: per observation id the
     element from the latest fetch wins (the stored rows keep the fields
     that rank them), and only those days are overwritten;
  2. every date the batch touches is re-rolled from the observation table
     and replaces its daily partition, also if no value is left; touched
     months are re-rolled from the daily table;
  3. snapshot keys of the touched months (their days and the month) are
     republished.
Nothing is dropped for lateness: a late element lands in its own day and
corrects its day. Re-merging a replayed batch picks the same winners, so a
replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldflow.operators import serving
from fieldflow.plans.weather import (BUNDLE_COLUMNS, DAILY_COLUMNS, MONTHLY_COLUMNS, OBS_COLUMNS, daily_of,
                                     merge_observations, monthly_of, observation_elements, stored_elements,
                                     weather_snapshot_payloads)
from fieldflow.sources.sinks import read_partitions, replace_partitions


def rollup_batch(batch: DataFrame, batch_id: int, root: str, as_of: str, ttl: int) -> None:
    spark = batch.sparkSession
    elems = stored_elements(observation_elements(batch.select(*BUNDLE_COLUMNS))).persist()
    try:
        # A batch touches few days, however many rows it has.
        touched_days = [r["day"] for r in elems.select("day").distinct().collect()]
        if not touched_days:
            return
        touched_months = sorted({f"{day:%Y-%m}" for day in touched_days})
        obs_path = f"{root}/observations"
        merge_observations(elems, obs_path)

        touched_dates = elems.select(F.col("day").alias("date")).distinct()
        day_rows = spark.read.parquet(obs_path).filter(F.col("day").isin(touched_days)).drop("day")
        replace_partitions(daily_of(day_rows), touched_dates, f"{root}/daily")

        daily = read_partitions(spark, f"{root}/daily").withColumn("_m", F.date_format("date", "yyyy-MM"))
        monthly = monthly_of(daily.filter(F.col("_m").isin(touched_months)).drop("_m"))
        replace_partitions(monthly, touched_dates.select(F.year("date").alias("year"), F.month("date").alias("month")),
                           f"{root}/monthly")

        # Snapshots are partitioned by period month; every touched month is
        # republished whole (its daily keys and its monthly key).
        month_daily = (read_partitions(spark, f"{root}/daily")
                       .filter(F.date_format("date", "yyyy-MM").isin(touched_months)))
        month_rollup = (read_partitions(spark, f"{root}/monthly")
                        .filter(F.format_string("%04d-%02d", "year", "month").isin(touched_months)))
        payloads = weather_snapshot_payloads(month_daily.select(*DAILY_COLUMNS), month_rollup.select(*MONTHLY_COLUMNS))
        snaps = serving.snapshot_rows(payloads, as_of, ttl).withColumn(
            "period_month", F.regexp_extract("key", r"(\d{4}-\d{2})", 1))
        replace_partitions(snaps, touched_dates.select(F.date_format("date", "yyyy-MM").alias("period_month")),
                           f"{root}/snapshots")
    finally:
        elems.unpersist()


def stream_rollups(spark: SparkSession, source_dir: str, schema, root: str, checkpoint: str,
                   as_of: str = "2025-12-01T00:00:00Z", ttl: int = 3600, max_files_per_trigger: int = 1,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start the rollup stream over bundle files arriving in ``source_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: rollup_batch(df, bid, root, as_of, ttl))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def tables_of(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The observation, daily, monthly and snapshot tables kept by the stream."""
    return {
        "observations": spark.read.parquet(f"{root}/observations").select(*OBS_COLUMNS),
        "daily": read_partitions(spark, f"{root}/daily").select(*DAILY_COLUMNS),
        "monthly": read_partitions(spark, f"{root}/monthly").select(*MONTHLY_COLUMNS),
        "snapshots": read_partitions(spark, f"{root}/snapshots").select(*serving.SNAPSHOT_COLUMNS),
    }
