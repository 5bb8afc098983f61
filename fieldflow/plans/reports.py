"""Reports that combine or compare whole tables: candidate shard keys, sensor
outages and their weather, device activity, soil beside weather, how forecasts
drift, the forecast nearest to each sensor, and subtotals of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.functions.numbers import nan_to_null, present
from fieldflow.functions.times import parse_zoned_instant
from fieldflow.operators.intervals import summarize_during
from fieldflow.operators.joins import latest_per_key
from fieldflow.operators.sphere import nearest_point
from fieldflow.plans import forecast, sensor_api, weather
from fieldflow.plans.migration import (UNKNOWN_FARM, current_sensors, denormalize_rows, latest_sensor_registry,
                                       migrate_sensor_documents)
from fieldflow.sources import tables

DAY_SECONDS = 86_400
SUBTOTAL_COLUMNS = ["farmId", "crop", "deviceId", "day"]

def compare_shard_keys(spark: SparkSession, base: str) -> DataFrame:
    """For each candidate shard key of the migrated documents: the number of
    shards, and the name, size and share of the largest."""
    # Documents are counted first by all that the names are made of, and names made from these fewer rows.
    docs = migrate_sensor_documents(spark, base).groupBy(
        "farmId", "deviceId", "crop", F.to_date("ts_utc").alias("day")).agg(F.count("*").alias("n"))
    farm = F.coalesce("farmId", F.lit(UNKNOWN_FARM))
    device, crop = (F.coalesce(name, F.lit("UNKNOWN")) for name in ("deviceId", "crop"))
    day = F.date_format("day", "yyyy-MM-dd")
    names = {
        "farm": ("readings_", farm),
        "device": ("readings_", device),
        "day": ("readings_", day),
        "farm_day": ("readings_", farm, "_", day),
        "farm_crop": ("readings_", farm, "_", crop),
        "farm_device_day": ("farm_", farm, "_dev_", device, "_", day),
    }
    named = docs.select(F.inline(F.array(*[F.struct(F.lit(key).alias("shard_key"), F.concat(*[
        F.lit(part) if isinstance(part, str) else part for part in parts]).alias("shard"), "n")
        for key, parts in names.items()])))
    counts = named.groupBy("shard_key", "shard").agg(F.sum("n").alias("n"))
    best = counts.groupBy("shard_key").agg(F.sum("n").alias("documents"), F.count("*").alias("shards"),
                                           F.min(F.struct(-F.col("n"), "shard")).alias("top"), F.max("n").alias("most"))
    return best.select("shard_key", "documents", "shards", F.col("top.shard").alias("largest_shard"),
                       F.col("most").alias("largest_count"), (F.col("most") / F.col("documents")).alias("largest_share"))


def outages(spark: SparkSession, base: str) -> DataFrame:
    """Periods of more than 24 hours in which a registered sensor sent nothing;
    ``until`` is the end or, if there is none yet, the latest time of all readings.

    Two times of one UTC day are never that far apart, so the first and last
    time per day are enough. They are partial aggregates, which spares a sort
    of all readings of a busy sensor.
    """
    readings = tables.readings(spark, base).filter("ts_utc IS NOT NULL")
    sensors = current_sensors(tables.sensors(spark, base)).select(
        "sensor_id", F.col("farm").alias("farmId"), F.col("device_id").alias("deviceId"))
    days = readings.groupBy("sensor_id", F.to_date("ts_utc").alias("day")).agg(
        F.min("ts_utc").alias("first"), F.max("ts_utc").alias("last"))
    newest = days.agg(F.max("last").alias("newest"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("day"))
    gaps = days.join(sensors, "sensor_id").withColumn("resumed_at", following).crossJoin(F.broadcast(newest))
    until = F.coalesce("resumed_at", "newest")
    micros = F.unix_micros(until) - F.unix_micros("last")
    return gaps.filter(micros > DAY_SECONDS * 1_000_000).select(
        "sensor_id", "farmId", "deviceId", F.col("last").alias("silent_from"), "resumed_at",
        F.floor(micros / 1_000_000).cast("long").alias("silent_seconds"), until.alias("until"))


def find_sensor_outages(spark: SparkSession, base: str) -> DataFrame:
    """Every outage with its farm, device and length."""
    return outages(spark, base).drop("until")


def weather_during_outages(spark: SparkSession, base: str) -> DataFrame:
    """The weather between the last reading before each outage and the next one."""
    periods = outages(spark, base).select("sensor_id", "silent_from", "resumed_at", "until")
    hourly = weather.hourly_of(weather.observation_rows(spark, base))
    return summarize_during(periods, "silent_from", "until", hourly, "hour", {
        "weather_hours": ("hour", "count"), "avg_temperature_c": ("avg_temperature_c", "mean"),
        "min_temperature_c": ("min_temperature_c", "min"), "max_temperature_c": ("max_temperature_c", "max"),
        "rainfall_mm": ("max_rainfall_mm", "sum")}).drop("until")


def device_activity(spark: SparkSession, base: str, since: str = "2025-11-01T00:00:00Z", limit: int = 10) -> DataFrame:
    """Per farm and device, accepted API readings ingested since a time:
    count, means, latest times and the most recently ingested ones."""
    rows = sensor_api.accepted_readings(spark, base).filter(F.col("ingested_at") >= parse_zoned_instant(F.lit(since)))
    keys = ["farmId", "deviceId"]
    stats = rows.groupBy(*keys).agg(
        F.count("*").alias("total"), F.avg("tempC").alias("avg_temp_c"), F.avg("moisture").alias("avg_moisture"),
        F.avg("humidity").alias("avg_humidity"), F.max("ingested_at").alias("last_ingested_at"),
        F.max("timestamp").alias("last_timestamp"))
    # The rank limit is applied before the shuffle too, so a busy device sends few rows.
    order = Window.partitionBy(*keys).orderBy(F.desc("ingested_at"), F.desc("post_id"))
    newest = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= limit)
    fields = ["post_id", "ingested_at", "timestamp", "tempC", "moisture", "humidity"]
    recent = newest.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", F.struct(*fields).alias("row")))).alias("r"))
    return stats.join(recent.select(*keys, F.col("r.row").alias("recent")), keys)


def farm_weather_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each farm's daily soil readings beside the day's weather and the rain of
    the seven days that end with it."""
    soil = migrate_sensor_documents(spark, base).filter("farmId IS NOT NULL").groupBy(
        "farmId", F.to_date("ts_utc").alias("date")).agg(
        F.count("*").alias("readings"), F.avg(nan_to_null(F.col("soil_moisture"))).alias("avg_soil_moisture"),
        F.avg(nan_to_null(F.col("temp_c"))).alias("avg_soil_temp_c"))
    daily = weather.daily_of(weather.observation_rows(spark, base)).select("date", "avg_temperature_c", "total_rainfall_mm")
    # A day's rain counts for itself and the six days after it.
    reach = F.explode(F.sequence(F.col("date"), F.date_add("date", 6)))
    week = daily.select(reach.alias("date"), "total_rainfall_mm").groupBy("date").agg(
        F.sum("total_rainfall_mm").alias("rainfall_7d_mm"))
    return soil.join(daily, "date", "left").join(week, "date", "left").select(
        "farmId", "date", "readings", "avg_soil_moisture", "avg_soil_temp_c",
        F.col("avg_temperature_c").alias("avg_air_temp_c"), F.col("total_rainfall_mm").alias("rainfall_mm"), "rainfall_7d_mm")


def forecast_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far earlier forecasts lie from the last one for the same hour, by
    location and age in days."""
    hours = forecast.hourly_rows(forecast.series(spark, base)).filter("local_time IS NOT NULL")
    values = F.struct(nan_to_null(F.col("temperature_2m")).alias("temp"), nan_to_null(F.col("precipitation")).alias("rain"))
    listed = hours.groupBy("location", "local_time", "series_id", "fetched_at").agg(F.min_by(values, "position").alias("v"))
    keys = ["location", "local_time"]
    last = listed.groupBy(*keys).agg(F.max(F.struct("fetched_at", "series_id", "v")).alias("last"))
    pairs = listed.join(last, keys).filter(F.col("series_id") != F.col("last.series_id"))
    age = F.floor((F.unix_micros("last.fetched_at") - F.unix_micros("fetched_at")) / (DAY_SECONDS * 1_000_000))
    temp, rain = (F.abs(F.col(f"v.{name}") - F.col(f"last.v.{name}")) for name in ("temp", "rain"))
    return pairs.select("location", age.cast("int").alias("age_days"), temp.alias("t"), rain.alias("r")).groupBy(
        "location", "age_days").agg(F.count("t").alias("temp_pairs"), F.avg("t").alias("temp_diff_c"),
                                    F.count("r").alias("rain_pairs"), F.avg("r").alias("rain_diff_mm"))


def nearest_forecast_location(spark: SparkSession, base: str) -> DataFrame:
    """The forecast location nearest to each sensor that has a usable position.
    A location lies where its latest forecast says."""
    places = latest_per_key(tables.read_table(spark, base, "forecast_series", [
        "location", "latitude", "longitude", "fetched_at", "series_id"]), ["location"], ["fetched_at", "series_id"])
    located = places.select("location", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    sensors = latest_sensor_registry(spark, base).select("sensor_id", "farm", "lat", "lon")
    return nearest_point(sensors, located, "location").select("sensor_id", "farm", "location", "distance_km")


def irrigation_outlook(spark: SparkSession, base: str, dry_below: float = 12.0) -> DataFrame:
    """How dry the soil is at each placed sensor, and how much rain the nearest
    location's latest forecast expects after the day it was fetched."""
    measured = tables.readings(spark, base).filter(present(F.col("soil_moisture"))).groupBy("sensor_id").agg(
        F.max_by(F.struct("soil_moisture", "ts_utc"), F.struct("ts_utc", "reading_id")).alias("last"))
    latest = latest_per_key(forecast.series(spark, base).select("location", "fetched_at", "series_id", "daily"),
                            ["location"], ["fetched_at", "series_id"])
    dates = F.transform("daily.time", lambda day: day.try_cast("date"))
    days = latest.select("location", "fetched_at", F.posexplode_outer(F.arrays_zip(
        dates.alias("date"), F.col("daily.precipitation_sum").alias("rain"))).alias("position", "day"))
    once = days.groupBy("location", "fetched_at", "day.date").agg(F.min_by(F.struct("day.rain"), "position").alias("first"))
    ahead = F.when(F.col("date") > F.to_date("fetched_at"), nan_to_null(F.col("first.rain")))
    rain = once.groupBy("location", F.col("fetched_at").alias("forecast_at")).agg(F.sum(ahead).alias("rain_mm"))
    placed = nearest_forecast_location(spark, base)
    return placed.join(measured, "sensor_id", "left").join(rain, "location").select(
        "sensor_id", "farm", F.col("last.soil_moisture").alias("soil_moisture"), F.col("last.ts_utc").alias("measured_at"),
        (F.col("last.soil_moisture") < dry_below).alias("dry"), "location", "forecast_at", "rain_mm")


def reading_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Counts and means of readings by farm, crop, device and day, with all
    subtotals. Readings are added up per device and day first, and the subtotals
    are made from these few rows."""
    rows = denormalize_rows(tables.readings(spark, base).dropDuplicates(["reading_id"]), tables.sensors(spark, base))
    measures = {name: nan_to_null(F.col(name)) for name in ("soil_moisture", "temp_c")}
    days = rows.withColumn("day", F.to_date("ts_utc")).groupBy(*SUBTOTAL_COLUMNS).agg(
        F.count("*").alias("readings"), *[F.sum(value).alias(f"sum_{name}") for name, value in measures.items()],
        *[F.count(value).alias(f"n_{name}") for name, value in measures.items()])
    means = [F.when(F.sum(f"n_{name}") > 0, F.sum(f"sum_{name}") / F.sum(f"n_{name}")).alias(f"avg_{name}") for name in measures]
    cube = days.cube(*SUBTOTAL_COLUMNS).agg(
        F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in SUBTOTAL_COLUMNS]).alias("level"),
        F.sum("readings").alias("readings"), *means)
    return cube.select("level", *SUBTOTAL_COLUMNS, "readings", "avg_soil_moisture", "avg_temp_c")


# The same subtotals in SQL.
READING_SUBTOTALS_SQL = """
WITH once AS (SELECT DISTINCT ON (reading_id) * FROM readings),
latest AS (SELECT * FROM sensors QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY updated_at DESC) = 1),
docs AS (
  SELECT upper(coalesce(nullif(trim(farm_id, ' '), ''), nullif(trim(farm_code, ' '), ''))) AS "farmId", trim(crop, ' ') AS crop,
         device_id AS "deviceId", CAST(ts_utc AT TIME ZONE 'UTC' AS DATE) AS day, soil_moisture, temp_c
  FROM once JOIN latest USING (sensor_id))
SELECT concat_ws(',', CASE WHEN grouping("farmId") = 0 THEN 'farmId' END, CASE WHEN grouping(crop) = 0 THEN 'crop' END,
                 CASE WHEN grouping("deviceId") = 0 THEN 'deviceId' END, CASE WHEN grouping(day) = 0 THEN 'day' END) AS level,
       "farmId", crop, "deviceId", day, count(*) AS readings,
       avg(soil_moisture) FILTER (NOT isnan(soil_moisture)) AS avg_soil_moisture, avg(temp_c) FILTER (NOT isnan(temp_c)) AS avg_temp_c
FROM docs GROUP BY CUBE ("farmId", crop, "deviceId", day)
"""
