"""Results that are served or exported, row by row and in their order, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from fieldflow.plans import forecast, property_graph, readings, weather


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def plain(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def test_snapshots_of_sensors(spark, base):
    latest = {f"sensor:{row.sensor_id}": row for row in readings.latest_reading_per_sensor(spark, base).collect()}
    as_of = dt.datetime(2025, 12, 1)
    found = {row.key: row for row in readings.publish_sensor_snapshots(spark, base).collect()}
    assert found.keys() == latest.keys()
    for key, row in found.items():
        body = json.loads(row.payload)
        for name in ("reading_id", "soil_moisture", "temp_c", "battery_v"):
            assert body[name] == plain(latest[key][name])
        assert tuple(row)[2:] == (as_of, "v1764547200", 60, as_of + dt.timedelta(seconds=60))


def test_snapshots_of_weather(spark, base):
    daily = weather.daily_of(weather.observation_rows(spark, base))
    monthly = weather.monthly_of(daily).collect()
    expected = {f"weather:daily:{row.date}": row for row in daily.collect()}
    expected |= {f"weather:monthly:{row.year:04d}-{row.month:02d}": row for row in monthly}
    found = {row.key: row for row in weather.publish_weather_snapshots(spark, base).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        body = json.loads(row.payload)
        assert body.keys() == expected[key].asDict().keys() and row.refresh_interval_sec == 3600
        assert body["observation_count"] == expected[key].observation_count
        assert body["avg_temperature_c"] == pytest.approx(expected[key].avg_temperature_c)


def test_promised_orders(spark, base):
    def first_nulls(*values):
        return [(value is not None, value) if value is not None else (False, 0) for value in values]

    series = [first_nulls(row.location, row.local_time) for row in forecast.ordered_forecast_series(spark, base).collect()]
    paths = [first_nulls(row.farm_id, row.device_id, row.ts, row.reading_node)
             for row in property_graph.match_graph_paths(spark, base).collect()]
    assert series == sorted(series) and paths == sorted(paths) and len(series) > 100 and len(paths) > 10
