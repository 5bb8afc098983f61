"""Operators on small hand-built tables with hand-computed answers.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldflow.operators import changes, graph, joins, quality, rollups, serving
from fieldflow.operators.enrich import number_batches
from fieldflow.plans import forecast, migration, weather


def ts(h, m=0, d=14):
    return dt.datetime(2025, 10, d, h, m)


def test_daily_rollup_is_mean_of_hourly_means_and_sum_of_hourly_rain_maxima(spark):
    obs = spark.createDataFrame(
        [(ts(6, 10), 10.0, 2.0, 50.0), (ts(6, 40), 20.0, 3.0, None), (ts(7, 5), 30.0, 1.0, 70.0),
         (ts(8, 0), None, 9.0, 80.0)],
        "ts timestamp, temperature_c double, rainfall_mm double, humidity_percent double")
    d = weather.daily_of(obs).first()
    assert d.avg_temperature_c == 22.5 and d.total_rainfall_mm == 4.0
    assert (d.min_temperature_c, d.max_temperature_c, d.observation_count) == (10.0, 30.0, 3)
    assert d.avg_humidity_percent == 60.0


def test_monthly_caps_humidity_and_overview_divides_by_all_months(spark):
    daily = spark.createDataFrame([(dt.date(2025, 9, 1), 10.0, 1.0, 101.0, 12.0, 8.0, 3),
                                   (dt.date(2025, 10, 1), None, None, 90.0, None, None, 1),
                                   (dt.date(2025, 11, 1), 20.0, 2.0, 80.0, 22.0, 18.0, 2)],
                                  "date date, avg_temperature_c double, total_rainfall_mm double, "
                                  "avg_humidity_percent double, max_temperature_c double, "
                                  "min_temperature_c double, observation_count long")
    monthly = weather.monthly_of(daily)
    sep = monthly.filter("month = 9").first()
    assert sep.avg_humidity_percent == 100.0 and sep.days == 1
    o = rollups.period_overview(monthly, 12).first()
    assert o.months == 3 and o.avg_temperature_c == 10.0 and o.total_rainfall_mm == 3.0
    assert o.avg_temperature_f == 50.0 and o.est_high_f == 58.0 and o.label == "Cloudy"


def test_freshness_thresholds(spark):
    as_of = "2025-12-01T00:00:00Z"
    base = dt.datetime(2025, 12, 1)
    snap = spark.createDataFrame([(f"k{s}", "{}", base, "v1", 3600, base + dt.timedelta(seconds=s))
                                  for s in (719, 720, 2159, 2160, -5)],
                                 "key string, payload string, cache_timestamp timestamp, data_version string, "
                                 "refresh_interval_sec int, expires_at timestamp")
    got = {r.key: (r.remaining_sec, r.status) for r in serving.freshness_report(snap, as_of).collect()}
    assert got == {"k719": (719, "out-of-sync"), "k720": (720, "partial"), "k2159": (2159, "partial"),
                   "k2160": (2160, "full"), "k-5": (-5, "out-of-sync")}


def test_unit_conversion_prefers_declared_units(spark):
    df = spark.createDataFrame([(293.15, None, 0.002, None), (100.0, None, 1.0, None),
                                (300.0, "wmoUnit:degC", 0.5, "wmoUnit:mm"), (280.0, "wmoUnit:K", 0.004, "wmoUnit:m")],
                               "t double, tu string, r double, ru string")
    rows = df.select(weather.temperature_c(F.col("t"), F.col("tu")).alias("c"),
                     weather.rainfall_mm(F.col("r"), F.col("ru")).alias("mm")).collect()
    assert [round(r.c, 6) for r in rows] == [20.0, 100.0, 300.0, 6.85]
    assert [round(r.mm, 6) for r in rows] == [2.0, 1.0, 0.5, 4.0]


def test_rain_class_edges(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.9,), (2.0,), (10.0,)], "mm double")
    got = [r[0] for r in df.select(forecast.rain_class(F.col("mm"))).collect()]
    assert got == ["unknown", "dry", "light", "moderate", "heavy"]


def test_embed_many_totals_and_empty_children(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "farmer_id long, name string")
    kids = spark.createDataFrame([(10, 1, 300), (11, 1, 200), (12, 2, 500), (13, 9, 7), (14, 2, None)],
                                 "harvest_id long, farmer_id long, yield_kg long")
    out = joins.embed_many(parents, kids, "farmer_id", "harvests", ["harvest_id", "yield_kg"],
                           totals={"total": F.sum(F.coalesce(F.col("yield_kg"), F.lit(0)))})
    got = {r.farmer_id: (r.total, [h.harvest_id for h in r.harvests]) for r in out.collect()}
    assert got == {1: (500, [10, 11]), 2: (500, [12, 14]), 3: (0, [])}


def test_soil_alerts_keep_only_low_means(spark):
    day = dt.datetime(2025, 10, 1, 5)
    readings = spark.createDataFrame(
        [(1, 1, day, 12.8, 20.0, 3.6), (2, 2, day, 23.0, 20.0, 3.6), (3, 3, day, 9.0, 20.0, 3.6),
         (3, 3, day, 9.0, 20.0, 3.6), (4, 3, day, float("nan"), 20.0, 3.6)],
        "reading_id long, sensor_id long, ts_utc timestamp, soil_moisture double, temp_c double, battery_v double")
    sensors = spark.createDataFrame([(3, "SNS-3", "FARM-001", None, " Corn ", 1.0, 2.0, "m", day)],
                                    "sensor_id long, device_id string, farm_id string, farm_code string, "
                                    "crop string, lat double, lon double, model string, updated_at timestamp")
    rows = migration.soil_alerts(readings, sensors).collect()
    assert len(rows) == 1 and rows[0].field_id == "3-2025-10-01" and float(rows[0].avg_moisture) == 9.0
    assert rows[0].crop == "Corn" and rows[0].readings == 1


def _two_farms(spark):
    """Farm north owns probes a and b, farm south probe c, which is silent."""
    nodes = spark.createDataFrame([
        ("farm:north", ["Farm"], {"name": "North"}), ("farm:south", ["Farm"], {}),
        ("device:a", ["Device"], {"model": "one"}), ("device:b", ["Device"], {}), ("device:c", ["Device"], {}),
        *((f"reading:{k}", ["Reading"], {}) for k in range(5))],
        "node_id string, labels array<string>, props map<string,string>")
    # Reading 3 has a repeated edge, reading 4 a device that is no node and an edge of another type.
    edges = spark.createDataFrame([
        ("farm:north", "device:a", "HAS_DEVICE"), ("farm:north", "device:b", "HAS_DEVICE"),
        ("farm:south", "device:c", "HAS_DEVICE"), *(("device:a", f"reading:{k}", "GENERATES") for k in (0, 1)),
        ("device:b", "reading:2", "GENERATES"), *[("device:b", "reading:3", "GENERATES")] * 2,
        ("device:lost", "reading:4", "GENERATES"), ("device:c", "reading:4", "generates")],
        "src string, dst string, type string").withColumn("props", F.lit(None).cast("map<string,string>"))
    return nodes, edges


def test_paths_need_nodes_and_the_exact_edge_type(spark):
    from fieldflow.plans.property_graph import farm_paths
    paths = farm_paths(*_two_farms(spark)).collect()
    assert sorted((r.device_id, r.reading_node) for r in paths) == [
        ("a", "reading:0"), ("a", "reading:1"), ("b", "reading:2"), ("b", "reading:3")]


def test_merge_graph_is_idempotent_and_detach_delete_removes_edges(spark):
    nodes, edges = _two_farms(spark)
    new_nodes = spark.createDataFrame([("device:a", ["Device", "Sensor"], {"model": "two"}), ("device:d", ["Device"], {})],
                                      "node_id string, labels array<string>, props map<string,string>")
    new_edges = spark.createDataFrame([("farm:south", "device:d", "HAS_DEVICE", None),
                                       ("farm:west", "device:d", "HAS_DEVICE", None)],
                                      "src string, dst string, type string, props map<string,string>")
    n1, e1 = graph.merge_graph(nodes, edges, new_nodes, new_edges)
    n2, e2 = graph.merge_graph(n1, e1, new_nodes, new_edges)
    assert sorted(map(str, graph.graph_as_set(n1, e1).collect())) == sorted(map(str, graph.graph_as_set(n2, e2).collect()))
    changed = n1.filter("node_id = 'device:a'").first()
    assert changed.labels == ["Device", "Sensor"] and changed.props["model"] == "two"
    assert [r.src for r in e1.filter("dst = 'device:d'").collect()] == ["farm:south"]
    kept_nodes, kept_edges = graph.detach_delete(nodes, edges, "Reading")
    assert kept_nodes.count() == 5 and {r.type for r in kept_edges.collect()} == {"HAS_DEVICE"}


def test_change_log_final_state(spark):
    # k1 is patched, k2 deleted and put again, k3 deleted for good, and a patch sets a field of k4 to null.
    rows = [(1, "k1", "put", "red", 7.5, True, True), (2, "k2", "put", "blue", 1.0, True, True),
            (3, "k2", "delete", None, None, False, False), (4, "k3", "put", "grey", 2.0, True, True),
            (5, "k4", "put", "teal", 3.0, True, True), (6, "k1", "patch", "pink", None, True, False),
            (7, "k2", "put", "navy", 4.0, True, True), (8, "k4", "patch", None, None, False, True),
            (9, "k3", "delete", None, None, False, False), (6, "k1", "patch", "pink", None, True, False)]
    log = spark.createDataFrame(rows, "seq long, key string, op string, name string, price double, "
                                      "has_name boolean, has_price boolean")
    state = changes.apply_changes(log, "key", "seq", "op", ["name", "price"],
                                  {"name": F.col("has_name"), "price": F.col("has_price")})
    got = {r.key: (r.name, r.price, r.last_update_id) for r in state.collect()}
    assert got == {"k1": ("pink", 7.5, 6), "k2": ("navy", 4.0, 7), "k4": ("teal", None, 8)}


def test_patch_keeps_unsupplied_fields_and_inserts_missing_keys(spark):
    target = spark.createDataFrame([("a", 1.0, "C", 10)], "k string, reading double, unit string, last long")
    patches = spark.createDataFrame([(11, "a", None, None, True, False), (12, "b", 5.0, None, True, False),
                                     (13, "a", None, "F", False, True)],
                                    "seq long, k string, reading double, unit string, hr boolean, hu boolean")
    out = changes.upsert_patch(target, patches, ["k"], "seq", ["reading", "unit"],
                               {"reading": F.col("hr"), "unit": F.col("hu")}, seq_out="last")
    got = {r.k: (r.reading, r.unit, r.last) for r in out.collect()}
    assert got == {"a": (None, "F", 13), "b": (5.0, None, 12)}


def test_upsert_replace_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1, "x", dt.datetime(2024, 1, 1)), (2, "y", dt.datetime(2024, 1, 1))],
                                   "id long, v string, t timestamp")
    updates = spark.createDataFrame([(1, "x2", dt.datetime(2025, 1, 1)), (1, "x3", dt.datetime(2025, 2, 1)),
                                     (3, "z", dt.datetime(2025, 1, 1))], "id long, v string, t timestamp")
    once = changes.upsert_replace(target, updates, ["id"], ["t"])
    twice = changes.upsert_replace(once, updates, ["id"], ["t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.v for r in once.collect()} == {1: "x3", 2: "y", 3: "z"}


def test_replace_slice_keeps_rows_outside_the_batch_range(spark):
    target = spark.createDataFrame([(1, ts(1)), (2, ts(5)), (3, ts(9))], "id long, t timestamp")
    batch = spark.createDataFrame([(20, ts(4)), (21, ts(6))], "id long, t timestamp")
    out = changes.replace_slice(target, batch, "t")
    assert sorted(r.id for r in out.collect()) == [1, 3, 20, 21]
    again = changes.replace_slice(out, batch, "t")
    assert sorted(r.id for r in again.collect()) == [1, 3, 20, 21]


def test_number_batches_equals_a_global_row_number(spark):
    rows = [(i, ts(i % 5, i % 7)) for i in range(40)] + [(3, ts(3, 3))]
    df = spark.createDataFrame(rows, "reading_id long, ts_utc timestamp")
    out = number_batches(df, ["ts_utc", "reading_id"], size=6).collect()
    expect = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(out, key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(len(rows)))
    assert [(r.reading_id, r.ts_utc) for r in got] == expect
    assert got[13].batch_label == "batch-000002"


def test_audit_and_completeness(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (2, 3.0)], "id long, v double")
    audit = {r.check: r.violations for r in quality.audit_table(
        df, {"null_v": F.col("v").isNull()}, {"rows": F.count(F.lit(1))}).collect()}
    assert audit == {"rows": 3, "null_v": 1}
    spine = spark.createDataFrame([(1,), (2,), (3,)], "d int")
    obs = spark.createDataFrame([(1, 1.0), (1, None), (2, 5.0)], "d int, m double")
    st = {r.d: r.status for r in quality.completeness_status(obs, ["m"], ["d"], spine).collect()}
    assert st == {1: "partial", 2: "full", 3: "out-of-sync"}


def test_array_alerts_keep_only_low_means(spark):
    from fieldflow.operators.enrich import array_alerts
    df = spark.createDataFrame([("f1", [12.0, 13.6]), ("f2", [23.0]), ("f3", [8.0, None, 10.0]), ("f4", [])],
                               "field_id string, readings_arr array<double>")
    rows = array_alerts(df, "readings_arr", 12.0, "avg_moisture").collect()
    assert [(r.field_id, float(r.avg_moisture), r.readings, r.alert) for r in rows] == [("f3", 9.0, 2, True)]


def test_coerce_types(spark):
    from fieldflow.operators.conform import coerce_types
    # Made-up mixed values as they arrive from loosely typed sources.
    df = spark.createDataFrame([("2025-10-01T05:00:00+02:00", " 4.5 ", "a, b,,c", '{"$oid":"abc"}'),
                                ("1759294800000", "n/a", None, "plain"),
                                ("2025-10-01", "7", "x", '{"$date":"2025-10-01T00:00:00Z"}')],
                               "t string, n string, l string, o string")
    rows = coerce_types(df, {"t": "instant", "n": "number", "l": "list", "o": "oid"}).collect()
    assert rows[0].t == dt.datetime(2025, 10, 1, 3) and rows[0].n == 4.5 and rows[0].l == ["a", "b", "c"]
    assert rows[0].o == "abc" and rows[1].n is None and rows[1].t == dt.datetime(2025, 10, 1, 5)
    assert rows[2].t == dt.datetime(2025, 10, 1) and rows[2].o == "2025-10-01T00:00:00Z"


def test_read_records_round_trip(spark, tmp_path):
    import json
    from fieldflow.sources.records import read_records
    # Made-up records written as files that each hold one JSON array.
    recs = [[{"id": 1, "v": 2.5}, {"id": 2, "v": None}], [{"id": 3}]]
    for i, arr in enumerate(recs):
        (tmp_path / f"part{i}.json").write_text(json.dumps(arr))
    got = sorted((r.id, r.v) for r in read_records(spark, str(tmp_path), "id long, v double").collect())
    assert got == [(1, 2.5), (2, None), (3, None)]
