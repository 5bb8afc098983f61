"""Predicting station temperatures from what was observed before.

A prediction is the mean temperature of all stations at that hour of the day,
plus the station's usual difference from it. Recent days count more: weights
halve every ``HALF_LIFE_DAYS``. ``PRIOR`` observations without a difference keep
stations with few observations near the others. All of it is sums, so one pass
over the learning rows with partial aggregation is enough.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.numbers import is_finite
from fieldflow.plans.weather import observation_rows
from fieldflow.sources.scratch import stored

log = logging.getLogger(__name__)

HALF_LIFE_DAYS, PRIOR = 8.0, 1.0
DAY_SECONDS = 86_400


def predict(rows: DataFrame, held_out_days: int = 7) -> DataFrame:
    """``rows`` (station_id, ts, temperature_c) of the last days with
    ``predicted_c``, learnt from all earlier ones, and ``mean_c``, their plain
    mean. Empty if there is nothing to learn from."""
    latest = rows.agg((F.max(F.unix_micros("ts")) - held_out_days * DAY_SECONDS * 1_000_000).alias("cut"))
    marked = rows.crossJoin(F.broadcast(latest)).withColumn("hour", F.hour("ts"))
    age = (F.col("cut") - F.unix_micros("ts")) / (DAY_SECONDS * 1_000_000)
    weight = F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)
    learnt = marked.filter(F.unix_micros("ts") <= F.col("cut")).groupBy("station_id", "hour").agg(
        F.sum(weight).alias("w"), F.sum(weight * F.col("temperature_c")).alias("wt"), F.count("*").alias("n"),
        F.sum("temperature_c").alias("t"))
    hours = learnt.groupBy("hour").agg((F.sum("wt") / F.sum("w")).alias("hour_c"))
    whole = learnt.agg((F.sum("wt") / F.sum("w")).alias("recent_c"), (F.sum("t") / F.sum("n")).alias("mean_c"))

    stations = learnt.join(hours, "hour").groupBy("station_id").agg(
        (F.sum(F.col("wt") - F.col("w") * F.col("hour_c")) / (F.sum("w") + PRIOR)).alias("difference"))
    held_out = marked.filter(F.unix_micros("ts") > F.col("cut"))
    known = held_out.join(stations, "station_id", "left").join(hours, "hour", "left") \
                    .crossJoin(F.broadcast(whole)).filter("mean_c IS NOT NULL")
    predicted = F.coalesce("hour_c", "recent_c") + F.coalesce("difference", F.lit(0.0))
    return known.select(*rows.columns, predicted.alias("predicted_c"), "mean_c")


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Mean absolute error of the predictions and of the plain mean."""
    return predicted.agg(*[F.avg(F.abs(F.col(name) - F.col("temperature_c"))).alias(error)
                           for name, error in (("predicted_c", "error_c"), ("mean_c", "mean_error_c"))])


def predict_station_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for the latest week of all stations; logs their error."""
    rows = observation_rows(spark, base).filter(is_finite(F.col("temperature_c"))).select(
        "observation_id", "station_id", "ts", "temperature_c")
    predicted = stored(predict(rows), "predictions")
    error, of_mean = prediction_errors(predicted).first()
    log.info("mean error %s degrees, of the plain mean %s", error, of_mean)
    return predicted.drop("mean_c")
