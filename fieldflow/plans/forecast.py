"""Packed forecast series: unpacking, the hourly warehouse and summaries.

A forecast fetch stores parallel arrays (one per measure) aligned with a
time array. Unpacking is ``posexplode`` over the time array with
``get(array, i)`` per measure, so short or missing arrays give nulls
instead of errors. Fetches overlap; per location and local time the
latest fetch wins. Local times carry no zone and are never shifted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.numbers import is_finite, round_half_away
from fieldflow.functions.times import local_datetime, monday_of
from fieldflow.operators import conform, rollups
from fieldflow.operators.joins import latest_per_key
from fieldflow.session import scratch_dir
from fieldflow.sources import tables
from fieldflow.sources.layout import cluster_for_write

HOURLY_MEASURES = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m",
                   "wind_gusts_10m", "soil_temperature_0cm", "soil_moisture_0_to_1cm"]
DAILY_MEASURES = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum"]
HOURLY_COLUMNS = ["location", "local_time"] + HOURLY_MEASURES + ["series_id", "fetched_at"]
DAILY_COLUMNS = ["location", "date", "max_temp_c", "min_temp_c", "mean_temp_c", "precipitation_mm", "rain_class"]


def series(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "forecast_series",
                             ["series_id", "location", "fetched_at", "hourly", "daily"])


def unzip_series(df: DataFrame, block: str, measures: list[str], time_as: str, time_cast) -> DataFrame:
    """One row per position of ``<block>.time``; each measure is element i of
    its array (null when the array is null or shorter)."""
    exploded = df.select("series_id", "location", "fetched_at", F.col(block).alias("_b"),
                         F.posexplode(F.col(f"{block}.time")).alias("position", "_t"))
    return exploded.select(
        "series_id", F.col("position").cast("int"), "location", "fetched_at",
        time_cast(F.col("_t")).alias(time_as),
        *[F.get(F.col("_b")[m], F.col("position")).alias(m) for m in measures],
    )


def hourly_rows(df: DataFrame) -> DataFrame:
    return unzip_series(df, "hourly", HOURLY_MEASURES, "local_time", local_datetime)


def unzip_forecast_series(spark: SparkSession, base: str) -> DataFrame:
    """Every packed row unpacked to one row per hourly position, all fetches kept."""
    return hourly_rows(series(spark, base)).select(
        "series_id", "position", "location", "local_time", *HOURLY_MEASURES)


def audit_forecast_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Faults of the packed hourly arrays, a row per measure: arrays that are
    missing, empty or shorter than their times, and impossible elements."""
    least = {"relative_humidity_2m": 0, "precipitation": 0, "wind_speed_10m": 0, "wind_gusts_10m": 0}
    most = {"relative_humidity_2m": 100}
    measures = [F.struct(F.lit(name).alias("measure"), F.col(f"hourly.{name}").alias("a"),
                         F.lit(least.get(name, "-inf")).cast("double").alias("least"),
                         F.lit(most.get(name, "inf")).cast("double").alias("most")) for name in HOURLY_MEASURES]
    rows = series(spark, base).select(F.coalesce(F.size("hourly.time"), F.lit(0)).alias("times"), F.inline(F.array(*measures)))
    a = F.col("a")

    def elements(name: str, fits: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.sum(F.when(a.isNotNull(), F.size(F.filter(a, fits)))), F.lit(0)).alias(name)

    return rows.groupBy("measure").agg(
        F.count_if(a.isNull()).alias("missing"), F.count_if(F.size(a) == 0).alias("empty"),
        F.count_if((F.size(a) > 0) & (F.size(a) < F.greatest("times", F.lit(0)))).alias("short"),
        elements("null_elements", lambda x: x.isNull()), elements("nonfinite", lambda x: x.isNotNull() & ~is_finite(x)),
        elements("out_of_range", lambda x: is_finite(x) & ((x < F.col("least")) | (x > F.col("most")))))


def latest_hourly(df: DataFrame) -> DataFrame:
    """One row per (location, local_time): the latest fetch, ties to the
    larger series id (partial aggregation; overlapping fetches collapse
    map-side)."""
    rows = hourly_rows(df).filter(F.col("local_time").isNotNull()).drop("position")
    return latest_per_key(rows, ["location", "local_time"], ["fetched_at", "series_id"]).select(*HOURLY_COLUMNS)


def forecast_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The hourly warehouse rows (not written)."""
    return latest_hourly(series(spark, base))


def load_forecast_hourly(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the hourly warehouse table partitioned by month (a rerun
    replaces the whole table) and return it."""
    path = out_path or scratch_dir(spark, "forecast-hourly")
    rows = forecast_hourly(spark, base).withColumn("month", F.date_format("local_time", "yyyy-MM"))
    (cluster_for_write(rows, ["month"]).sortWithinPartitions("month", "location", "local_time")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)


def ordered_forecast_series(spark: SparkSession, base: str) -> DataFrame:
    """The hourly table as one series sorted by location and local time."""
    return forecast_hourly(spark, base).orderBy("location", "local_time")


def rain_class(mm: Column) -> Column:
    """unknown for null, dry for 0, light below 2, moderate below 10, else heavy."""
    return (F.when(mm.isNull(), F.lit("unknown")).when(mm == 0, F.lit("dry"))
            .when(mm < 2, F.lit("light")).when(mm < 10, F.lit("moderate")).otherwise(F.lit("heavy")))


def enrich_daily_weather(df: DataFrame, high: str, low: str, mean: str, rain: str) -> DataFrame:
    """Mean temperature is the supplied mean, else (max+min)/2, else null;
    plus a rain class."""
    filled = F.coalesce(F.col(mean), (F.col(high) + F.col(low)) / 2)
    return df.withColumn("mean_temp_c", filled).withColumn("rain_class", rain_class(F.col(rain)))


def daily_forecast_rows(df: DataFrame) -> DataFrame:
    rows = unzip_series(df, "daily", DAILY_MEASURES, "date", lambda t: t.try_cast("date"))
    rows = rows.filter(F.col("date").isNotNull()).drop("position")
    latest = latest_per_key(rows, ["location", "date"], ["fetched_at", "series_id"])
    out = enrich_daily_weather(latest, "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
                               "precipitation_sum")
    return out.select("location", "date", F.col("temperature_2m_max").alias("max_temp_c"),
                      F.col("temperature_2m_min").alias("min_temp_c"), "mean_temp_c",
                      F.col("precipitation_sum").alias("precipitation_mm"), "rain_class")


def summarize_forecast_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily forecast rows per location with filled mean and rain class."""
    return daily_forecast_rows(series(spark, base))


def daily_summary_of(hourly: DataFrame) -> DataFrame:
    """Per location and local day: rounded rain sum, temperature extremes
    and mean, soil moisture mean and peak humidity."""
    def exact(c: str) -> Column:
        # Sums and means are taken on the decimal values of the readings, so a
        # mean that is exactly halfway rounds the same way on every engine.
        return F.when(~F.isnan(c), F.col(c).cast("decimal(30,10)"))

    g = hourly.groupBy("location", F.to_date("local_time").alias("date")).agg(
        F.sum(exact("precipitation")).cast("double").alias("_rain"), F.max("temperature_2m").alias("_max"),
        F.min("temperature_2m").alias("_min"), F.avg(exact("temperature_2m")).cast("double").alias("_avg"),
        F.avg(exact("soil_moisture_0_to_1cm")).cast("double").alias("_soil"),
        F.max("relative_humidity_2m").alias("_hum"))
    return g.select("location", "date",
                    round_half_away(F.col("_rain"), 2).alias("rain_sum_mm"),
                    round_half_away(F.col("_max"), 1).alias("max_temp_c"),
                    round_half_away(F.col("_min"), 1).alias("min_temp_c"),
                    round_half_away(F.col("_avg"), 1).alias("avg_temp_c"),
                    round_half_away(F.col("_soil"), 4).alias("avg_soil_moisture"),
                    round_half_away(F.col("_hum"), 1).alias("peak_humidity"))


def daily_forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per location and local day summary of the hourly warehouse rows."""
    return daily_summary_of(forecast_hourly(spark, base))


def monthly_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Per location and month: mean temperature, total rain and row count."""
    h = forecast_hourly(spark, base)
    return rollups.monthly_by(h, "location", F.to_date("local_time"), "temperature_2m", "precipitation")


def trailing_year_forecast(spark: SparkSession, base: str, months: int = 12) -> DataFrame:
    """Daily forecast rows within a year of the latest date in the data."""
    return conform.trailing_period(summarize_forecast_daily(spark, base), "date", months).select(*DAILY_COLUMNS)


def monthly_extremes_trailing_year(spark: SparkSession, base: str) -> DataFrame:
    """Per location and month of the trailing year: mean daily extremes
    (nulls as zero), total rain and day count."""
    return rollups.monthly_extremes(trailing_year_forecast(spark, base), "location", "date",
                                    "max_temp_c", "min_temp_c", "precipitation_mm")


def weather_trend(spark: SparkSession, base: str, grain: str = "week") -> DataFrame:
    """Mean temperature, humidity and wind per location and week."""
    h = forecast_hourly(spark, base)
    measures = {"avg_temp_c": "temperature_2m", "avg_humidity": "relative_humidity_2m",
                "avg_wind": "wind_speed_10m"}
    if grain == "week":
        period = monday_of(F.to_date("local_time"))
        return h.groupBy("location", period.alias("period")).agg(
            *[F.avg(src).alias(name) for name, src in measures.items()], F.count(F.lit(1)).alias("rows"))
    return rollups.trend(h, "location", F.col("local_time"), measures, grain)


# --- the same results stated as DuckDB SQL (tables registered as views) ------

_HOURLY_CTE = """
hourly_rows AS (
  SELECT series_id, location, fetched_at, i - 1 AS position,
         try_cast(hourly.time[i] AS TIMESTAMP) AS local_time,
         hourly.temperature_2m[i] AS temperature_2m, hourly.relative_humidity_2m[i] AS relative_humidity_2m,
         hourly.precipitation[i] AS precipitation, hourly.wind_speed_10m[i] AS wind_speed_10m,
         hourly.wind_gusts_10m[i] AS wind_gusts_10m, hourly.soil_temperature_0cm[i] AS soil_temperature_0cm,
         hourly.soil_moisture_0_to_1cm[i] AS soil_moisture_0_to_1cm
  FROM (SELECT *, unnest(generate_series(1, len(hourly.time))) AS i FROM forecast_series WHERE hourly.time IS NOT NULL)
),
hourly_table AS (
  SELECT location, local_time, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
         wind_gusts_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, series_id, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY location, local_time
                                     ORDER BY fetched_at DESC, series_id DESC) AS rn
        FROM hourly_rows WHERE local_time IS NOT NULL)
  WHERE rn = 1
)"""

_DAILY_CTE = """
daily_rows AS (
  SELECT series_id, location, fetched_at, try_cast(daily.time[i] AS DATE) AS date,
         daily.temperature_2m_max[i] AS hi, daily.temperature_2m_min[i] AS lo,
         daily.temperature_2m_mean[i] AS mean, daily.precipitation_sum[i] AS rain
  FROM (SELECT *, unnest(generate_series(1, len(daily.time))) AS i FROM forecast_series WHERE daily.time IS NOT NULL)
),
daily_table AS (
  SELECT location, date, hi AS max_temp_c, lo AS min_temp_c, coalesce(mean, (hi + lo) / 2) AS mean_temp_c,
         rain AS precipitation_mm,
         CASE WHEN rain IS NULL THEN 'unknown' WHEN rain = 0 THEN 'dry' WHEN rain < 2 THEN 'light'
              WHEN rain < 10 THEN 'moderate' ELSE 'heavy' END AS rain_class
  FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY fetched_at DESC, series_id DESC) AS rn
        FROM daily_rows WHERE date IS NOT NULL)
  WHERE rn = 1
),
trailing_days AS (
  SELECT * FROM daily_table
  WHERE date BETWEEN (SELECT max(date) FROM daily_table) - INTERVAL 12 MONTH AND (SELECT max(date) FROM daily_table)
)"""

UNZIP_FORECAST_SERIES_SQL = "WITH" + _HOURLY_CTE + """
SELECT series_id, position::INTEGER AS position, location, local_time, temperature_2m, relative_humidity_2m,
       precipitation, wind_speed_10m, wind_gusts_10m, soil_temperature_0cm, soil_moisture_0_to_1cm
FROM hourly_rows
"""

LOAD_FORECAST_HOURLY_SQL = "WITH" + _HOURLY_CTE + " SELECT * FROM hourly_table"

ORDERED_FORECAST_SERIES_SQL = LOAD_FORECAST_HOURLY_SQL

MONTHLY_BY_LOCATION_SQL = "WITH" + _HOURLY_CTE + """
SELECT location, date_trunc('month', local_time)::DATE AS month, avg(temperature_2m) AS avg_temp_c,
       sum(precipitation) AS total_rain_mm, count(*) AS rows
FROM hourly_table GROUP BY 1, 2
"""

WEATHER_TREND_SQL = "WITH" + _HOURLY_CTE + """
SELECT location, date_trunc('week', local_time)::DATE AS period, avg(temperature_2m) AS avg_temp_c,
       avg(relative_humidity_2m) AS avg_humidity, avg(wind_speed_10m) AS avg_wind, count(*) AS rows
FROM hourly_table GROUP BY 1, 2
"""

DAILY_FORECAST_SUMMARY_SQL = "WITH" + _HOURLY_CTE + """
SELECT location, local_time::DATE AS date,
       round(sum(precipitation::DECIMAL(30, 10))::DECIMAL(38, 10), 2)::DOUBLE AS rain_sum_mm,
       round(max(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS max_temp_c,
       round(min(temperature_2m)::DECIMAL(38, 10), 1)::DOUBLE AS min_temp_c,
       round(avg(temperature_2m::DECIMAL(30, 10))::DECIMAL(38, 10), 1)::DOUBLE AS avg_temp_c,
       round(avg(soil_moisture_0_to_1cm::DECIMAL(30, 10))::DECIMAL(38, 10), 4)::DOUBLE AS avg_soil_moisture,
       round(max(relative_humidity_2m)::DECIMAL(38, 10), 1)::DOUBLE AS peak_humidity
FROM hourly_table GROUP BY 1, 2
"""

SUMMARIZE_FORECAST_DAILY_SQL = "WITH" + _DAILY_CTE + " SELECT * FROM daily_table"

TRAILING_YEAR_FORECAST_SQL = "WITH" + _DAILY_CTE + " SELECT * FROM trailing_days"

MONTHLY_EXTREMES_TRAILING_YEAR_SQL = "WITH" + _DAILY_CTE + """
SELECT location, date_trunc('month', date)::DATE AS month,
       sum(coalesce(max_temp_c, 0)) / count(*) AS avg_max_c, sum(coalesce(min_temp_c, 0)) / count(*) AS avg_min_c,
       sum(coalesce(precipitation_mm, 0)) AS total_rain_mm, count(*) AS days
FROM trailing_days GROUP BY 1, 2
"""
