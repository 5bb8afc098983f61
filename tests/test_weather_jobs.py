"""Landing, incremental loads, forecast audits and predictions compared with plain Python."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fieldflow.plans import forecast, predictions, weather
from fieldflow.session import scratch_dir
from tests.compare import rows_equal


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_landing_again_adds_nothing(spark, base):
    root = scratch_dir(spark, "landing")
    first = {row.bundle_id: row for row in weather.land_weather_bundles(spark, base, root).collect()}
    again = weather.land_weather_bundles(spark, base, root).collect()
    assert len(again) == len(first) and all(first[row.bundle_id] == row for row in again)
    source = {row.bundle_id: row for row in weather.bundles(spark, base).collect()}
    figures = {row.bundle_id: row for row in weather.bundle_metrics(spark, base).collect()}
    assert first.keys() == source.keys() and len({row.raw_id for row in again}) == len(source)
    for name, row in first.items():
        assert row.source_timestamp == source[name].fetched_at and row.etl_batch_id == source[name].etl_batch_id
        assert all(row[column] == value for column, value in figures[name].asDict().items())
    raw = spark.read.parquet(f"{root}/raw_bundles").select(*weather.BUNDLE_COLUMNS)
    assert rows_equal(raw.collect(), list(source.values())) == (True, "")


def test_loads_in_parts_equal_one_load(spark, sf_small, tmp_path):
    table = weather.bundles(spark, sf_small)
    root = scratch_dir(spark, "parts")
    for k, part in enumerate((F.hash("bundle_id") % 2 == 0, F.lit(True), F.hash("bundle_id") % 3 == 0)):
        table.filter(part).write.parquet(str(tmp_path / str(k) / "weather_bundles.parquet"))
        loaded = weather.load_weather_observations(spark, str(tmp_path / str(k)), root).drop("ingest_time_utc").collect()
    assert rows_equal(loaded, weather.observation_rows(spark, sf_small).drop("ingest_time_utc").collect()) == (True, "")


def test_a_load_reads_only_the_days_it_touches(spark, sf_small):
    root = scratch_dir(spark, "days")
    table = weather.bundles(spark, sf_small)
    weather.load_observations(table, root, "a")
    day = table.filter("size(observations) > 0").orderBy("fetched_at").limit(1)
    before = {name: os.stat(os.path.join(root, "observations", name)).st_mtime_ns for name in os.listdir(f"{root}/observations")}
    weather.load_observations(day, root, "b")
    touched = {f"day={row.day}" for row in weather.stored_elements(weather.observation_elements(day)).select("day").distinct().collect()}
    changed = {name for name, at in before.items() if name.startswith("day=")
               and os.stat(os.path.join(root, "observations", name)).st_mtime_ns != at}
    assert changed == touched


def test_forecast_arrays(spark, base):
    rows = [row.hourly for row in forecast.series(spark, base).collect()]
    for found in forecast.audit_forecast_arrays(spark, base).collect():
        arrays = [(row[found.measure], len(row.time or [])) for row in rows]
        elements = [x for array, _ in arrays for x in array or []]
        finite = [x for x in elements if x is not None and math.isfinite(x)]
        low = -math.inf if found.measure in ("temperature_2m", "soil_temperature_0cm", "soil_moisture_0_to_1cm") else 0
        high = 100 if found.measure == "relative_humidity_2m" else math.inf
        assert tuple(found)[1:] == (
            sum(array is None for array, _ in arrays), sum(array == [] for array, _ in arrays),
            sum(0 < len(array or []) < times for array, times in arrays), elements.count(None),
            len(elements) - elements.count(None) - len(finite), sum(not low <= x <= high for x in finite))
    assert forecast.audit_forecast_arrays(spark, base).count() == 7


def test_predictions_beat_the_mean(spark, base):
    rows = weather.observation_rows(spark, base).filter("temperature_c IS NOT NULL AND NOT isnan(temperature_c)").select(
        "observation_id", "station_id", "ts", "temperature_c")
    predicted = predictions.predict(rows)
    error, of_mean = predictions.prediction_errors(predicted).first()
    assert error < of_mean / 2
    newest = rows.agg(F.max("ts")).first()[0]
    late = F.unix_micros("ts") > F.unix_micros(F.lit(newest)) - 7 * 86_400 * 1_000_000
    found = {row.observation_id: row.predicted_c for row in predicted.collect()}
    assert found.keys() == {row.observation_id for row in rows.filter(late).collect()} and all(map(math.isfinite, found.values()))
    # Temperatures of the week that is predicted play no part.
    changed = predictions.predict(rows.withColumn("temperature_c", F.when(late, 99.0).otherwise(F.col("temperature_c"))))
    assert {row.observation_id: pytest.approx(row.predicted_c) for row in changed.collect()} == found
    assert predictions.predict(rows.filter(late)).collect() == []
