"""Joins over time and place, subtotals, summaries, search and reachability
compared with plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldflow.operators import digests, graph, intervals, search, sphere
from fieldflow.plans import forecast, migration, periods, property_graph, reports, weather
from fieldflow.sources import tables
from tests.compare import compare, rows_equal

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def near(value):
    return None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)


def test_registration_in_force(spark, base):
    history = defaultdict(dict)
    for row in tables.sensors(spark, base).collect():
        history[row.sensor_id][row.updated_at] = row
    expected = []
    for row in tables.readings(spark, base).collect():
        since = max((at for at in history[row.sensor_id] if at <= row.ts_utc), default=None)
        if since:
            r = history[row.sensor_id][since]
            farm = next((name.strip(" ").upper() for name in (r.farm_id, r.farm_code) if name and name.strip(" ")), None)
            expected.append((*row, farm, r.device_id, r.crop and r.crop.strip(" "), (r.lat, r.lon), since))
    found = [(*row[:9], tuple(row.gps), row.registered_at) for row in migration.attach_registration_in_force(spark, base).collect()]
    assert rows_equal(found, expected) == (True, "")
    assert len(expected) > 100


def test_as_of_join_over_many_slices(spark):
    facts = spark.createDataFrame([(k % 3, dt.datetime(2025, 1, 1) + k * HOUR) for k in range(300)], "k int, at timestamp")
    versions = spark.createDataFrame([(k, dt.datetime(2024, 12, 30) + n * k * 7 * HOUR, n) for k in (1, 2, 9) for n in range(20)],
                                     "k int, since timestamp, n int")
    listed = [tuple(row) for row in versions.collect()]
    expected = Counter()
    for k, at in facts.collect():
        known = [(since, n) for key, since, n in listed if key == k and since <= at]
        if known:
            expected[k, at, max(known)[1]] += 1
    for seconds in (3_600, 86_400, 10 ** 9):
        assert Counter(map(tuple, intervals.as_of_join(facts, versions, "k", "at", "since", ["n"], seconds).collect())) == expected
    assert intervals.as_of_join(facts.limit(0), versions, "k", "at", "since", ["n"]).collect() == []


def test_weather_during_outages(spark, base):
    hours = weather.rollup_weather_hourly(spark, base).collect()
    newest = max(row.ts_utc for row in tables.readings(spark, base).collect())
    found = {(row.sensor_id, row.silent_from): row for row in reports.weather_during_outages(spark, base).collect()}
    listed = reports.find_sensor_outages(spark, base).collect()
    assert len(found) == len(listed)

    def values(inside, name):
        return [row[name] for row in inside if row[name] is not None]

    for outage in listed:
        row = found[outage.sensor_id, outage.silent_from]
        inside = [h for h in hours if outage.silent_from <= h.hour < (outage.resumed_at or newest)]
        temp, rain = values(inside, "avg_temperature_c"), values(inside, "max_rainfall_mm")
        assert tuple(row)[2:] == (outage.resumed_at, len(inside), near(statistics.fmean(temp) if temp else None),
                                  min(values(inside, "min_temperature_c"), default=None),
                                  max(values(inside, "max_temperature_c"), default=None), near(sum(rain) if rain else None))


def test_pieces_cover_each_hour_once(spark):
    start = dt.datetime(2025, 3, 1, 22, 30)
    rows = [(start + a * HOUR, start + (a + b) * HOUR + c * dt.timedelta(minutes=30)) for a in (0, 2, 9) for b in (0, 1, 30, 70) for c in (0, 1)]
    pieces = intervals.covering_pieces(F.col("a"), F.col("b"))
    for a, b, found in spark.createDataFrame(rows, "a timestamp, b timestamp").select("a", "b", pieces).collect():
        covered = [piece.number * piece.hours + k for piece in found for k in range(piece.hours)]
        epoch = dt.datetime(1970, 1, 1)
        assert sorted(covered) == [k for k in range(483_000, 484_000) if a <= epoch + k * HOUR < b]
        assert len(found) < 50


def haversine(a, b):
    (lat, lon), (other, place) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((other - lat) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((place - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_forecast_location(spark, base):
    latest = {}
    for row in tables.read_table(spark, base, "forecast_series").collect():
        latest[row.location] = max(latest.get(row.location, ((),)), ((row.fetched_at, row.series_id), (row.latitude, row.longitude)))
    places = {name: at for name, (_, at) in latest.items() if abs(at[0]) <= 90 and abs(at[1]) <= 180}
    expected = {}
    for row in migration.latest_sensor_registry(spark, base).collect():
        if row.lat is not None and row.lon is not None and abs(row.lat) <= 90 and abs(row.lon) <= 180:
            gap, name = min((haversine((row.lat, row.lon), at), name) for name, at in places.items())
            expected[row.sensor_id] = (row.farm, name, near(gap))
    assert {row[0]: tuple(row[1:]) for row in reports.nearest_forecast_location(spark, base).collect()} == expected


def test_nearest_across_meridian_and_poles(spark):
    rng = np.random.default_rng(4)
    def places(n):
        spread = list(zip(np.degrees(np.arcsin(rng.uniform(-1, 1, n))).tolist(), rng.uniform(-180, 180, n).tolist()))
        close = [(47 + x / 1e3, 8 + y / 1e3) for x, y in rng.normal(size=(n, 2)).tolist()]
        return [(i, *at) for i, at in enumerate([*spread, *close, (90.0, 5.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -179.99), (0.0, 0.0)])]

    queries, targets = places(150), places(60)
    odd = [(900, None, 1.0), (901, float("nan"), 1.0), (902, 91.0, 0.0), (903, 0.0, -181.0)]
    schema = "i int, lat double, lon double"
    found = sphere.nearest_point(spark.createDataFrame(queries + odd, schema), spark.createDataFrame(
        targets + odd, schema).withColumnRenamed("i", "t"), "t").collect()
    assert {row.i: row.distance_km for row in found} == {
        i: pytest.approx(min(haversine(at, to) for _, *to in targets), rel=1e-7, abs=1e-6) for i, *at in queries}
    single = sphere.nearest_point(spark.createDataFrame(queries, schema), spark.createDataFrame([(7, -80.0, 100.0)], schema), "i")
    assert single.count() == len(queries)


def test_nearest_among_crowded_and_stacked_targets(spark):
    rng = np.random.default_rng(8)
    queries = [(i, 47 + y / 1e2, 8 + x / 1e2) for i, (x, y) in enumerate(rng.uniform(size=(50, 2)).tolist())]
    spots = [(47 + y / 1e2, 8 + x / 1e2) for x, y in rng.uniform(size=(100, 2)).tolist()]
    targets = [(f"t{k:04}", *spots[k % 100]) for k in range(1000)]
    found = sphere.nearest_point(spark.createDataFrame(queries, "i int, lat double, lon double"),
                                 spark.createDataFrame(targets, "t string, lat double, lon double"), "t")
    assert {row.i: row.t for row in found.collect()} == {
        i: min((haversine(at, to), name) for name, *to in targets)[1] for i, *at in queries}
    # Pairs are not sorted to find the nearest.
    assert "min(struct(distance_km" not in found._jdf.queryExecution().toString()


def test_irrigation_outlook(spark, base):
    series = {}
    for row in forecast.series(spark, base).collect():
        if row.location not in series or (row.fetched_at, row.series_id) > (series[row.location].fetched_at, series[row.location].series_id):
            series[row.location] = row
    last = {}
    for row in tables.readings(spark, base).collect():
        if row.soil_moisture is not None and not math.isnan(row.soil_moisture):
            last[row.sensor_id] = max(last.get(row.sensor_id, ((),)), ((row.ts_utc, row.reading_id), row.soil_moisture))
    found = reports.irrigation_outlook(spark, base).collect()
    assert len(found) == reports.nearest_forecast_location(spark, base).count()
    for row in found:
        (at, _), soil = last.get(row.sensor_id, ((None, None), None))
        assert (row.measured_at, row.soil_moisture, row.dry) == (at, soil, None if soil is None else soil < 12)
        chosen, rain = series[row.location], {}
        for day, mm in zip(chosen.daily.time or [], [*(chosen.daily.precipitation_sum or []), *[None] * 20]):
            rain.setdefault(day, mm)
        ahead = [mm for day, mm in rain.items() if day > str(chosen.fetched_at.date()) and mm is not None and not math.isnan(mm)]
        assert (row.forecast_at, row.rain_mm) == (chosen.fetched_at, near(sum(ahead) if ahead else None))


def test_subtotals(spark, base):
    ok, why = compare(reports.reading_subtotals(spark, base), reports.READING_SUBTOTALS_SQL, base)
    assert ok, why
    totals = Counter()
    for row in reports.reading_subtotals(spark, base).collect():
        totals[row.level] += row.readings
    assert len(totals) == 16 and len(set(totals.values())) == 1


def test_summaries_of_periods(spark, base):
    groups = defaultdict(list)
    rows = tables.readings(spark, base).collect()
    first = min(row.ts_utc for row in rows).date()
    for row in rows:
        day = row.ts_utc.date()
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("all", first)):
            groups[key].append(row)
    found = {(row.grain, row.start): row for row in periods.summarize_any_period(spark, base).collect()}
    assert found.keys() == groups.keys()
    for key, inside in groups.items():
        devices = len({row.sensor_id for row in inside})
        assert found[key].readings == len(inside) and abs(found[key].devices - devices) <= max(1, 0.05 * devices)
        for name in periods.MEASURES:
            values = np.array([row[name] for row in inside if row[name] is not None and not math.isnan(row[name])])
            for p in periods.PERCENTILES:
                got = found[key][f"{name}_p{p}"]
                assert (got is None) == (not len(values))
                assert got is None or ((values < got).mean() <= (p + 1) / 100 and (values <= got).mean() >= (p - 1) / 100)


def test_months_are_summarized_on_their_own(spark, sf_small, tmp_path):
    rows = tables.readings(spark, sf_small)
    periods.store_summaries(rows, str(tmp_path / "days"))
    periods.store_summaries(rows.filter("ts_utc >= '2025-10-01' AND ts_utc < '2025-11-01'").limit(5), str(tmp_path / "days"))
    counts = {row.start: row.readings for row in periods.summarize_periods(
        spark.read.parquet(str(tmp_path / "days")).drop("month")).filter("grain = 'month'").collect()}
    assert counts[dt.date(2025, 10, 1)] == 5
    assert counts[dt.date(2025, 9, 1)] == rows.filter("ts_utc < '2025-10-01'").count()


def words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text)]


def test_words_keep_accents_and_marks(spark, tmp_path):
    rows = [(1, "Señal-DÉBIL_2 x"), (2, "senal debil"), (3, "été हिन्दी"), (4, "--"), (5, None), (6, "")]
    search.build_index(spark.createDataFrame(rows, "i int, t string"), str(tmp_path), ["i"], "t")
    found = search.search(spark, str(tmp_path), ["SEÑAL", "2", "été", "हिन्दी", "nothing", ""], ["i"]).collect()
    assert {(row.search, row.i) for row in found} == {("SEÑAL", 1), ("2", 1), ("été", 3), ("हिन्दी", 3)}


def reached(nodes, edges, sources, hops):
    links = defaultdict(set)
    for a, b in edges:
        if a in nodes and b in nodes:
            links[a].add(b)
    found = {}
    for source in sources:
        frontier, seen = {source}, {source}
        for hop in range(1, hops + 1):
            frontier = {b for a in frontier for b in links[a]} - seen
            seen |= frontier
            found |= {(source, node): hop for node in frontier}
    return found


def test_reachable_from_farms(spark, base):
    labels = {row.node_id: row.labels for row in property_graph.nodes(spark, base).collect()}
    edges = {(row.src, row.dst) for row in property_graph.edges(spark, base).collect()}
    expected = reached(labels, edges, [node for node, names in labels.items() if "Farm" in names], 4)
    found = property_graph.reachable_from_farms(spark, base).collect()
    assert {(row.farm_node, row.node_id): row.hops for row in found} == expected and len(found) == len(expected)
    assert all(row.labels == labels[row.node_id] for row in found)


def test_reachable_with_cycles(spark):
    rng = np.random.default_rng(1)
    edges = [(f"n{a}", f"n{b}") for a, b in rng.integers(0, 40, (60, 2)).tolist()] + [("n1", "n1"), ("n1", "gone"), ("gone", "n2")]
    nodes = spark.createDataFrame([(f"n{k}",) for k in range(40)], "node_id string")
    sources = spark.createDataFrame([("n1",), ("n5",), ("n39",)], "source string")
    for hops in (1, 3, 50):
        found = graph.reachable(nodes, spark.createDataFrame(edges * 2, "src string, dst string"), sources, hops).collect()
        assert {(row.source, row.node_id): row.hops for row in found} == reached(
            {f"n{k}" for k in range(40)}, edges, ["n1", "n5", "n39"], hops)


def test_differences_are_found_in_few_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(digests, "PART_KEYS", 500)
    nan = float("nan")
    before = {k: (k, None if k % 5 == 0 else k * 0.5, f"t{k}") for k in range(3_000)}
    after = dict(before) | {70: (70, 1.0, "t70"), 71: (71, nan, None), 9_000: (9_000, nan, None)}
    del after[2_999]
    before[800] = after[800] = (800, nan, None)
    before[801], after[801] = (801, None, "x"), (801, nan, "x")
    paths = [str(tmp_path / name) for name in ("before", "after")]
    for path, rows in zip(paths, (before, after)):
        digests.store_with_digests(spark.createDataFrame(list(rows.values()), "k long, v double, t string"), path, "k")
    found = {row.k: (row.difference, row.columns) for row in digests.find_differences(spark, *paths, "k").collect()}
    assert found == {70: ("changed", ["v"]), 71: ("changed", ["v", "t"]), 801: ("changed", ["v"]), 2_999: ("missing", []), 9_000: ("extra", [])}
    ranges = digests.differing_ranges(*(spark.read.parquet(f"{path}/digests") for path in paths)).collect()
    assert sorted(row.leaf for row in ranges) == [1, 12, 46, 140]
    assert digests.find_differences(spark, paths[0], paths[0], "k").collect() == []


def test_digested_tables_are_stored_in_order_of_keys(spark, tmp_path):
    rows = spark.range(0, 4_000, 1, 4).selectExpr("(id * 7) % 4000 AS k", "id AS v")
    digests.store_with_digests(rows, str(tmp_path), "k")
    keys = {}
    for row in spark.read.parquet(f"{tmp_path}/rows").select("k", F.input_file_name().alias("file")).collect():
        keys.setdefault(row.file, []).append(row.k)
    assert sorted(k for each in keys.values() for k in each) == list(range(4_000))
    assert all(each == sorted(each) for each in keys.values())
