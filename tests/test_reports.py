"""Reports compared with plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from fieldflow.plans import forecast, migration, reports, weather
from fieldflow.sources import tables

DAY = dt.timedelta(days=1)


def mean(values):
    values = [v for v in values if v is not None and not math.isnan(v)]
    return pytest.approx(sum(values) / len(values)) if values else None


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_shard_keys(spark, base):
    docs = migration.migrate_sensor_documents(spark, base).collect()
    found = {r.shard_key: r for r in reports.compare_shard_keys(spark, base).collect()}
    names = {"farm": lambda d: f"readings_{d.farmId or 'UNKNOWN_FARM'}", "device": lambda d: f"readings_{d.deviceId or 'UNKNOWN'}",
             "farm_crop": lambda d: f"readings_{d.farmId or 'UNKNOWN_FARM'}_{'UNKNOWN' if d.crop is None else d.crop}"}
    for key, name in names.items():
        counts = Counter(map(name, docs))
        top = min(counts, key=lambda shard: (-counts[shard], shard))
        assert tuple(found[key])[1:5] == (len(docs), len(counts), top, counts[top])
    assert len(found) == 6 and found["farm_day"].shards == migration.shard_counts(spark, base).count()


def test_outages(spark, base):
    times = defaultdict(set)
    for r in tables.readings(spark, base).collect():
        if r.ts_utc:
            times[r.sensor_id].add(r.ts_utc)
    newest = max(max(seen) for seen in times.values())
    known = {r.sensor_id: (r.farm, r.device_id) for r in migration.current_sensors(tables.sensors(spark, base)).collect()}
    expected = set()
    for sensor in times.keys() & known.keys() - {None}:
        seen = sorted(times[sensor])
        for a, b in [*zip(seen, seen[1:]), (seen[-1], None)]:
            if (b or newest) - a > DAY:
                expected.add((sensor, *known[sensor], a, b, int(((b or newest) - a).total_seconds())))
    found = [tuple(r) for r in reports.find_sensor_outages(spark, base).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_farm_weather(spark, base):
    rain = {r.date: r.total_rainfall_mm for r in weather.daily_of(weather.observation_rows(spark, base)).collect()}
    docs = defaultdict(list)
    for d in migration.migrate_sensor_documents(spark, base).collect():
        if d.farmId:
            docs[d.farmId, d.ts_utc and d.ts_utc.date()].append(d)
    found = reports.farm_weather_daily(spark, base).collect()
    assert len(found) == len(docs)
    for r in found:
        rows = docs[r.farmId, r.date]
        week = [rain.get(r.date - k * DAY) for k in range(7)] if r.date else []
        week = [v for v in week if v is not None]
        assert r.readings == len(rows) and r.avg_soil_moisture == mean(d.soil_moisture for d in rows)
        assert r.rainfall_mm == rain.get(r.date) and r.rainfall_7d_mm == (pytest.approx(sum(week)) if week else None)


def test_forecast_drift(spark, base):
    hours = defaultdict(dict)
    for r in sorted(forecast.hourly_rows(forecast.series(spark, base)).collect(), key=lambda r: r.position):
        if r.local_time:
            hours[r.location, r.local_time].setdefault((r.fetched_at, r.series_id), (r.temperature_2m, r.precipitation))
    pairs = defaultdict(lambda: ([], []))
    for (location, _), listed in hours.items():
        last = max(listed)
        for at, values in listed.items():
            if at != last:
                for k in (0, 1):
                    both = values[k], listed[last][k]
                    pairs[location, (last[0] - at[0]) // DAY][k].append(None if None in both else abs(both[0] - both[1]))
    found = {(r.location, r.age_days): r for r in reports.forecast_drift(spark, base).collect()}
    assert found.keys() == pairs.keys()
    for key, (temp, rain) in pairs.items():
        assert found[key].temp_diff_c == mean(temp) and found[key].rain_diff_mm == mean(rain)
        assert found[key].temp_pairs == sum(v is not None and not math.isnan(v) for v in temp)
