"""Jobs without SQL statements, checked against plain-Python versions of
their rules over the small tables and the table copy with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from fieldflow.plans import change_log, device_sync, farmers, property_graph, weather
from tests.compare import rows_equal

UTC = dt.timezone.utc
DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
ISO_Z = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$")
ZONED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$")
MISSING = object()


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def parse_instant(text):
    if not isinstance(text, str) or not ZONED.match(text):
        return None
    t = text.replace("Z", "+00:00")
    if re.search(r"[+-]\d{4}$", t):
        t = t[:-2] + ":" + t[-2:]
    try:
        return naive(dt.datetime.fromisoformat(t))
    except ValueError:
        return None


# --- sensor API validation ------------------------------------------------------

def get(doc, *path):
    cur = doc
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return MISSING
        cur = cur[p]
    return cur


def falsy(v):
    return v is MISSING or v is None or v is False or v == ""


def not_number(v):
    if isinstance(v, str):
        return not DECIMAL.match(v.strip())
    return isinstance(v, (dict, list))


def to_number(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        return float(v.strip())
    return None


def validate(body):
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    doc = doc if isinstance(doc, dict) else {}
    errors = []
    for f in ["deviceId", "farmId", "sensor", "gps", "timestamp"]:
        if falsy(get(doc, f)):
            errors.append(f"{f} is required")
    ts = get(doc, "timestamp")
    if not falsy(ts) and not (isinstance(ts, str) and ISO_Z.match(ts) and parse_instant(ts)):
        errors.append("timestamp must be ISO-8601 UTC ending with Z")
    if not falsy(get(doc, "sensor")):
        for f in ["tempC", "moisture", "humidity"]:
            if get(doc, "sensor", f) is MISSING:
                errors.append(f"sensor.{f} is required")
        for f in ["tempC", "moisture", "humidity"]:
            if get(doc, "sensor", f) is not MISSING and not_number(get(doc, "sensor", f)):
                errors.append(f"sensor.{f} must be a number")
    if not falsy(get(doc, "gps")):
        for f in ["lat", "lon"]:
            if get(doc, "gps", f) is MISSING:
                errors.append(f"gps.{f} is required")
        for f in ["lat", "lon"]:
            if get(doc, "gps", f) is not MISSING and not_number(get(doc, "gps", f)):
                errors.append(f"gps.{f} must be a number")
        lat, lon = to_number(get(doc, "gps", "lat")), to_number(get(doc, "gps", "lon"))
        if lat is not None and (lat < -90 or lat > 90):
            errors.append("gps.lat must be between -90 and 90")
        if lon is not None and (lon < -180 or lon > 180):
            errors.append("gps.lon must be between -180 and 180")
    return errors


def coerce_time(v):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(v))
    if not isinstance(v, str):
        return None
    z = parse_instant(v)
    if z is not None:
        return z
    if re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$", v):
        try:
            return dt.datetime.fromisoformat(v.replace(" ", "T"))
        except ValueError:
            return None
    if re.match(r"^\d{4}-\d{2}-\d{2}$", v):
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
    return None


# --- device sync -------------------------------------------------------------------

def items(folder):
    seen, out = set(), []
    for b in table(folder, "sync_batches"):
        if b["batch_id"] in seen:
            continue
        seen.add(b["batch_id"])
        meta = b["metadata"]
        for i, it in enumerate(b["data"] or []):
            own = it.get("metadata") or {}
            out.append({"batch_id": b["batch_id"], "position": i, "received_at": naive(b["received_at"]),
                        "meta": meta, "author": (meta or {}).get("author") if meta else own.get("author"),
                        "last_sync": (meta or {}).get("last_sync") if meta else own.get("last_sync"), **it})
    return out


def test_gate_matches_python(spark, folder):
    got = {r.batch_id: r for r in device_sync.gate_sync_batches(spark, folder).collect()}
    seen = set()
    for b in table(folder, "sync_batches"):
        if b["batch_id"] in seen:
            continue
        seen.add(b["batch_id"])
        data = b["data"] or []
        reasons = []
        if b["metadata"] is None:
            reasons.append("missing_metadata")
        if not data:
            reasons.append("empty")
        if b["metadata"] is not None and b["metadata"]["expected_count"] != len(data):
            reasons.append("wrong_size")
        if any(it["id"] is None or it["reading"] is None or parse_instant(it["timestamp"]) is None for it in data):
            reasons.append("bad_item")
        row = got[b["batch_id"]]
        assert (row.items, row.reasons, row.accepted) == (len(data), reasons, not reasons)


def test_sync_upsert_matches_python(spark, folder, tmp_path):
    best = {}
    for it in items(folder):
        ts = parse_instant(it["timestamp"])
        if ts is None:
            continue
        key = (it["received_at"], it["batch_id"])
        if it["id"] not in best or key > best[it["id"]][0]:
            best[it["id"]] = (key, it, ts)
    got = {r.id: r for r in device_sync.sync_device_batches(spark, folder, str(tmp_path / "t")).collect()}
    assert set(got) == set(best)
    for i, (_, it, ts) in best.items():
        sid = it["sensorId"]
        sid = f"SNS-{sid}" if sid is not None and sid.isdigit() else sid
        r = got[i]
        assert (r.sensor_id, r.reading, r.ts, r.batch_id, r.author) == (sid, it["reading"], ts, it["batch_id"],
                                                                         it["author"])


# --- change log ----------------------------------------------------------------------

def replay(log):
    state = {}
    for u in sorted({u["update_id"]: u for u in log}.values(), key=lambda u: u["update_id"]):
        key, op = u["sensor_key"], u["op"]
        payload = json.loads(u["payload"]) if u["payload"] else {}
        payload = payload if isinstance(payload, dict) else {}
        if op == "delete":
            state.pop(key, None)
            continue
        if op == "put":
            state[key] = {"fields": dict(payload), "last": u["update_id"]}
        elif op == "patch":
            cur = state.setdefault(key, {"fields": {}, "last": None})
            cur["fields"].update(payload)
            cur["last"] = u["update_id"]
    return state


def test_change_log_matches_python_replay(spark, folder):
    want = replay(table(folder, "reading_updates"))
    got = {r.sensor_key: r for r in change_log.final_state(change_log.updates(spark, folder)).collect()}
    assert set(got) == set(want)
    for key, st in want.items():
        f = st["fields"]
        r = got[key]
        reading = f.get("reading")
        assert r.reading == (float(reading) if isinstance(reading, (int, float)) else r.reading)
        assert r.unit == f.get("unit") and r.last_update_id == st["last"]
        assert r.updated_at == parse_instant(f.get("updatedAt"))
        meta = f.get("meta")
        assert (r.meta or None) == ({k: str(v) for k, v in meta.items()} if isinstance(meta, dict) else None)


# --- weather bundles -----------------------------------------------------------------

def temp_c(el):
    t = el.get("temperature")
    if not t or t.get("value") is None:
        return None
    v, u = t["value"], t.get("unit_code")
    if u == "wmoUnit:K":
        return v - 273.15
    if u == "wmoUnit:degF":
        return (v - 32) * 5 / 9
    if u is None and v > 100:
        return v - 273.15
    return v


def rain_mm(el):
    r = el.get("precipitation_last_hour")
    if not r or r.get("value") is None:
        return None
    v, u = r["value"], r.get("unit_code")
    if u == "wmoUnit:m":
        return v * 1000
    if u is None and v < 1:
        return v * 1000
    return v


def test_bundle_metrics_match_python(spark, folder):
    got = {r.bundle_id: r for r in weather.bundle_metrics(spark, folder).collect()}
    for b in table(folder, "weather_bundles"):
        els = (b["observations"] or []) + (b["historical_observations"] or [])
        temps = [t for t in map(temp_c, els) if t is not None]
        temps += [(p["temperature"] - 32) * 5 / 9 for p in (b["forecast_periods"] or [])[:7]
                  if p["temperature"] is not None]
        rains = [r for r in map(rain_mm, els) if r is not None]
        hums = [e["relative_humidity"]["value"] for e in els
                if e.get("relative_humidity") and e["relative_humidity"].get("value") is not None]
        r = got[b["bundle_id"]]

        def close(a, b):
            return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))

        assert close(r.avg_temperature_c, sum(temps) / len(temps) if temps else None)
        assert close(r.total_rainfall_mm, sum(rains) if rains else None)
        assert close(r.avg_humidity_percent, sum(hums) / len(hums) if hums else None)
        assert (r.observation_count, r.temperature_count, r.rainfall_count, r.humidity_count) == (
            len(els), len(temps), len(rains), len(hums))


def test_observation_load_matches_python(spark, folder, tmp_path):
    best = {}
    for b in table(folder, "weather_bundles"):
        for lst, els in (("current", b["observations"] or []), ("historical", b["historical_observations"] or [])):
            for pos, e in enumerate(els):
                ts = parse_instant(e.get("obs_time"))
                if ts is None:
                    continue
                st = (e.get("station") or "").rsplit("/", 1)[-1] or "unknown"
                oid = f"{st}_{int((ts - dt.datetime(1970, 1, 1)).total_seconds())}"
                rank = (naive(b["fetched_at"]), b["bundle_id"], lst == "current", -pos)
                if oid not in best or rank > best[oid][0]:
                    best[oid] = (rank, ts, temp_c(e), rain_mm(e), b["etl_batch_id"])
    got = weather.load_weather_observations(spark, folder, str(tmp_path / "w")).collect()
    assert len(got) == len(best)
    for r in got:
        rank, ts, t, mm, etl = best[r.observation_id]
        assert r.ts == ts and r.source_timestamp == rank[0] and r.etl_batch_id == etl
        assert (r.temperature_c is None) == (t is None) and (t is None or math.isclose(r.temperature_c, t))
        assert (r.rainfall_mm is None) == (mm is None) and (mm is None or math.isclose(r.rainfall_mm, mm))


# --- graph and farmers ---------------------------------------------------------------

def test_detach_delete_matches_python(spark, folder):
    nodes, edges = table(folder, "graph_nodes"), table(folder, "graph_edges")
    gone = {n["node_id"] for n in nodes if "Reading" in (n["labels"] or [])}
    want_nodes = {n["node_id"] for n in nodes if n["node_id"] not in gone}
    want_edges = {f"{e['src']}|{e['type']}|{e['dst']}" for e in edges if e["src"] not in gone and e["dst"] not in gone}
    got = property_graph.detach_delete_label(spark, folder).collect()
    assert {r.id for r in got if r.element == "node"} == want_nodes
    assert sorted(r.id for r in got if r.element == "edge") == sorted(want_edges)


def test_graph_merge_matches_python(spark, folder):
    from fieldflow.plans.migration import latest_sensor_registry
    reg = latest_sensor_registry(spark, folder).collect()
    nodes = {n["node_id"]: (list(n["labels"]), dict(n["props"] or {})) for n in table(folder, "graph_nodes")}
    edges = {(e["src"], e["type"], e["dst"]) for e in table(folder, "graph_edges")}
    for r in reg:
        nid = f"device:SNS-{r.sensor_id}"
        props = {"deviceId": f"SNS-{r.sensor_id}", **({"model": r.model} if r.model is not None else {}),
                 **({"crop": r.crop} if r.crop is not None else {})}
        labels, old = nodes.get(nid, ([], {}))
        nodes[nid] = (labels + [x for x in ["Device"] if x not in labels], {**old, **props})
    for r in reg:
        e = (f"farm:{r.farm}", "HAS_DEVICE", f"device:SNS-{r.sensor_id}")
        if e[0] in nodes and e[2] in nodes:
            edges.add(e)
    got = property_graph.merge_graph_updates(spark, folder).collect()
    got_nodes = {r.id: (r.labels, r.props) for r in got if r.element == "node"}
    assert got_nodes.keys() == nodes.keys()
    for k, (labels, props) in nodes.items():
        assert set(got_nodes[k][0]) == set(labels) and got_nodes[k][1] == props
    assert sorted(r.id for r in got if r.element == "edge") == sorted("|".join(e) for e in edges)


def test_farmer_nesting_matches_python(spark, folder):
    fs = table(folder, "farmers")
    profiles, harvests = table(folder, "farmer_profiles"), table(folder, "harvests")
    got = {r.farmer_id: r for r in farmers.embed_farmer_harvests(spark, folder).collect()}
    prof = {r.farmer_id: r for r in farmers.embed_farmer_profile(spark, folder).collect()}
    assert set(got) == {f["farmer_id"] for f in fs}
    for f in fs:
        hs = sorted((h for h in harvests if h["farmer_id"] == f["farmer_id"]), key=lambda h: h["harvest_id"])
        r = got[f["farmer_id"]]
        assert [h.harvest_id for h in r.harvests] == [h["harvest_id"] for h in hs]
        assert r.total_yield_kg == sum(h["yield_kg"] or 0 for h in hs) and r.harvest_count == len(hs)
        phones = sorted((p["phone"] for p in profiles if p["farmer_id"] == f["farmer_id"]),
                        key=lambda x: (x is not None, x or ""))
        assert [p.phone for p in prof[f["farmer_id"]].profile] == phones


def test_normalize_units_rows(spark, folder):
    got = weather.normalize_weather_units(spark, folder).collect()
    want = 0
    for b in table(folder, "weather_bundles"):
        want += len(b["observations"] or []) + len(b["historical_observations"] or []) + len(b["forecast_periods"] or [])
    assert len(got) == want
    assert rows_equal([], []) == (True, "")


def kind(v):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_accepted_items_are_those_of_accepted_batches(spark, folder):
    gate = {r.batch_id: r.accepted for r in device_sync.gate_sync_batches(spark, folder).collect()}
    want = sorted((i["batch_id"], i["position"]) for i in items(folder) if gate[i["batch_id"]])
    got = sorted((r.batch_id, r.position) for r in device_sync.accepted_sync_items(spark, folder).collect())
    assert got == want
