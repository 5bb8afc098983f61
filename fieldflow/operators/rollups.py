"""Aggregations: multi-level weather rollups, period summaries and trends.

Multi-level rollups are kept as separate levels on purpose: a day is the
mean of its hourly means and the sum of its hourly rain maxima, a month the
mean of its daily means. Merging the levels into one aggregate would give a
different answer. Every level is a hash aggregate with partial reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_hourly(obs: DataFrame, ts: str = "ts", temp: str = "temperature_c", rain: str = "rainfall_mm",
                  humidity: str = "humidity_percent", by: Sequence[str] = ()) -> DataFrame:
    """Per UTC hour (and ``by``): mean temperature and humidity, peak rain,
    extremes and count, over rows with a temperature."""
    rows = obs.filter(F.col(temp).isNotNull())
    hourly = rows.groupBy(*by, F.date_trunc("hour", F.col(ts)).alias("hour")).agg(
        F.avg(temp).alias("avg_temperature_c"),
        F.max(rain).alias("max_rainfall_mm"),
        F.avg(humidity).alias("avg_humidity_percent"),
        F.max(temp).alias("max_temperature_c"),
        F.min(temp).alias("min_temperature_c"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return hourly.withColumn("date", F.to_date("hour"))


def rollup_daily(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date: mean of hourly means, sum of hourly rain maxima, extremes
    and the sum of hourly counts."""
    return hourly.groupBy(*by, "date").agg(
        F.avg("avg_temperature_c").alias("avg_temperature_c"),
        F.sum("max_rainfall_mm").alias("total_rainfall_mm"),
        F.avg("avg_humidity_percent").alias("avg_humidity_percent"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.min("min_temperature_c").alias("min_temperature_c"),
        F.sum("observation_count").cast("long").alias("observation_count"),
    )


def rollup_monthly(daily: DataFrame, by: Sequence[str] = (), humidity_cap: float = 100.0) -> DataFrame:
    """Per calendar month: mean of daily means, summed rain, mean daily
    humidity capped at ``humidity_cap``, extremes, counts and days."""
    hum = F.avg("avg_humidity_percent")
    return daily.groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("avg_temperature_c").alias("avg_temperature_c"),
        F.sum("total_rainfall_mm").alias("total_rainfall_mm"),
        F.when(hum > humidity_cap, F.lit(humidity_cap)).otherwise(hum).alias("avg_humidity_percent"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.min("min_temperature_c").alias("min_temperature_c"),
        F.sum("observation_count").cast("long").alias("observation_count"),
        F.count(F.lit(1)).alias("days"),
    )


def sky_label(f: Column) -> Column:
    """Sunny above 75 °F, Partly Cloudy above 60, Cloudy above 45, else Cool."""
    return (F.when(f > 75, F.lit("Sunny")).when(f > 60, F.lit("Partly Cloudy"))
            .when(f > 45, F.lit("Cloudy")).otherwise(F.lit("Cool")))


def period_overview(monthly: DataFrame, n: int = 12) -> DataFrame:
    """One row over the latest ``n`` months with data: rain total, sums of
    monthly means divided by the number of months (missing months count),
    Fahrenheit, an estimated range of +-8 °F and a sky label."""
    last = monthly.orderBy(F.col("year").desc(), F.col("month").desc()).limit(n)
    agg = last.agg(
        F.count(F.lit(1)).alias("months"),
        F.coalesce(F.sum("total_rainfall_mm"), F.lit(0.0)).alias("total_rainfall_mm"),
        F.sum("avg_temperature_c").alias("_t"),
        F.sum("avg_humidity_percent").alias("_h"),
    )
    months = F.col("months").cast("double")
    c = F.try_divide(F.coalesce(F.col("_t"), F.lit(0.0)), F.when(months > 0, months))
    h = F.try_divide(F.coalesce(F.col("_h"), F.lit(0.0)), F.when(months > 0, months))
    f = c * 9 / 5 + 32
    return agg.select(
        F.col("months").cast("long").alias("months"), "total_rainfall_mm",
        c.alias("avg_temperature_c"), h.alias("avg_humidity_percent"),
        f.alias("avg_temperature_f"), (f + 8).alias("est_high_f"), (f - 8).alias("est_low_f"),
        sky_label(f).alias("label"),
    )


def monthly_by(df: DataFrame, key: str, ts: Column, temp: str, rain: str) -> DataFrame:
    """Per key and calendar month: row-weighted mean temperature, total rain
    and row count."""
    return df.groupBy(key, F.trunc(ts, "month").alias("month")).agg(
        F.avg(temp).alias("avg_temp_c"),
        F.sum(rain).alias("total_rain_mm"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_extremes(daily: DataFrame, key: str, date: str, high: str, low: str, rain: str) -> DataFrame:
    """Per key and month: mean daily maximum and minimum with nulls counted
    as zero, total rain and day count."""
    days = F.count(F.lit(1))
    return daily.groupBy(key, F.trunc(F.col(date), "month").alias("month")).agg(
        (F.sum(F.coalesce(F.col(high), F.lit(0.0))) / days).alias("avg_max_c"),
        (F.sum(F.coalesce(F.col(low), F.lit(0.0))) / days).alias("avg_min_c"),
        F.sum(F.coalesce(F.col(rain), F.lit(0.0))).alias("total_rain_mm"),
        days.alias("days"),
    )


def trend(df: DataFrame, key: str, ts: Column, measures: dict[str, str], grain: str = "week") -> DataFrame:
    """Plain means per key and period (``day``, ``week`` starting Monday, or
    ``month``), with row counts."""
    period = {"day": F.to_date(ts), "week": F.to_date(F.date_trunc("week", ts)),
              "month": F.trunc(ts, "month")}[grain]
    return df.groupBy(key, period.alias("period")).agg(
        *[F.avg(src).alias(name) for name, src in measures.items()],
        F.count(F.lit(1)).alias("rows"),
    )
