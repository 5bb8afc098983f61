"""Small daily summaries of the readings that answer any longer period.

A day's summary holds its number of readings, a sketch of its sensors and
sketches of its measures' distributions. Sketches merge, so a sensor that is
active on many days counts once in their week, and percentiles of a year need
365 small rows instead of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.numbers import nan_to_null
from fieldflow.functions.times import monday_of
from fieldflow.session import scratch_dir
from fieldflow.sources import tables
from fieldflow.sources.layout import cluster_for_write

MEASURES = ["soil_moisture", "temp_c"]
PERCENTILES = [10, 50, 90]
# Errors of about 0.8 % of the sensors and 0.3 % of a measure's ranks.
SENSOR_BITS, RANK_SIZE = 14, 1000


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One row per UTC day."""
    return readings.groupBy(F.to_date("ts_utc").alias("date")).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("sensor_id", SENSOR_BITS).alias("sensors"),
        *[F.kll_sketch_agg_double(nan_to_null(F.col(name)), RANK_SIZE).alias(name) for name in MEASURES])


def store_summaries(readings: DataFrame, path: str) -> None:
    """Write the summaries of whole months of ``readings``; other months that are
    stored at ``path`` stay as they are."""
    rows = daily_summaries(readings).withColumn("month", F.date_format("date", "yyyy-MM"))
    cluster_for_write(rows, ["month"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("month").parquet(path)


def summarize_periods(days: DataFrame) -> DataFrame:
    """Days, weeks (from Monday), months and the whole time, from daily summaries."""
    date = F.col("date")
    starts = {"day": date, "week": monday_of(date), "month": F.trunc(date, "month"), "all": F.lit(None).cast("date")}
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("start")) for grain, start in starts.items()])
    merged = days.select("*", F.inline(periods)).groupBy("grain", "start").agg(
        F.min("date").alias("first"), F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("devices"),
        *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES])

    def percentile(name: str, p: int):
        # A sketch without values has no percentiles.
        some = F.kll_sketch_get_n_double(name) > 0
        return F.when(some, F.kll_sketch_get_quantile_double(name, F.lit(p / 100))).alias(f"{name}_p{p}")

    return merged.select("grain", F.coalesce("start", "first").alias("start"), "readings", "devices",
                         *[percentile(name, p) for name in MEASURES for p in PERCENTILES])


def summarize_any_period(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Readings, active sensors and percentiles per day, week, month and in all,
    from stored daily summaries."""
    path = out_path or scratch_dir(spark, "daily-summaries")
    store_summaries(tables.readings(spark, base), path)
    return summarize_periods(spark.read.parquet(path).drop("month"))
