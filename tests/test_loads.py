"""Record files, lake readings, provenance, filtered statistics and the state
of the change feed. Records and posts in this file are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fieldflow.operators.conform import scan_collection
from fieldflow.plans import lake, migration, readings
from fieldflow.streaming import updates


def test_record_files_with_both_sets_of_names(spark, tmp_path):
    exports = [
        [{"reading_id": 2, "sensor_id": 9007199254740993, "ts_utc": "2025-10-01T00:00:00.000001Z",
          "soil_moisture": 0, "temp_c": None, "battery_v": 3.5}],
        [{"id": 3, "sensorId": 8, "timestamp": "2025-10-01T00:00:00Z", "value": "1.5E-5", "temperature": "n/a"},
         {"id": 3, "sensorId": 8, "timestamp": "2025-10-01T00:00:00Z", "value": "1.5E-5", "temperature": "n/a"}],
        [],
    ]
    for number, records in enumerate(exports):
        (tmp_path / f"export-{number}.json").write_text(json.dumps(records))
    rows = sorted(map(tuple, readings.load_record_files(spark, str(tmp_path)).collect()), key=lambda row: row[0])
    later = (3, 8, dt.datetime(2025, 10, 1), 1.5e-5, None, None)
    assert rows == [(2, 9007199254740993, dt.datetime(2025, 10, 1, 0, 0, 0, 1), 0.0, None, 3.5), later, later]


def test_lake_readings_take_no_missing_values(spark):
    bodies = [
        ("sql", "1", '{"farmId":"FARM-1","ts_utc":"2025-10-01T00:00:00.250000Z","soil_moisture":"NaN","temp_c":2.5}'),
        ("api", "2", '{"deviceId":" d ","sensor":{"tempC":1,"moisture":null},"timestamp":"2025-10-01T00:00:00Z"}'),
        ("graph", "3", '{"farm":{"id":"f"},"device":{"id":"d"},"reading":{"soil_moisture":4}}'),
    ]
    rows = lake.flat_readings(spark.createDataFrame(bodies, "sourceDB string, _id string, data string")).collect()
    assert [tuple(row) for row in sorted(rows, key=lambda row: row["_id"])] == [
        ("sql", "1", "FARM-1", "", dt.datetime(2025, 10, 1, 0, 0, 0, 250000), 0.0, 2.5),
        ("api", "2", "", " d ", dt.datetime(2025, 10, 1), 0.0, 1.0),
        ("graph", "3", "f", "d", None, 4.0, 0.0)]


def test_lake_load_replaces_and_logs(spark, sf_small, tmp_path):
    store, table = str(tmp_path / "lake"), str(tmp_path / "flat")
    documents = lake.build_lake(spark, sf_small, store).groupBy("sourceDB").count().collect()
    for _ in range(2):
        flat = lake.load_lake_readings(spark, sf_small, store, table)
    assert sorted(flat.groupBy("sourceDB").count().collect()) == sorted(documents)
    assert [row.rows_loaded for row in spark.read.parquet(f"{table}-log").collect()] == [flat.count()] * 2


def test_documents_carry_their_provenance(spark):
    sensors = spark.createDataFrame([(5, "SNS-5", "FARM-1", None, "Kale", 1.0, 2.0, "m", dt.datetime(2025, 1, 1))],
                                    "sensor_id long, device_id string, farm_id string, farm_code string, crop string, "
                                    "lat double, lon double, model string, updated_at timestamp")
    rows = spark.createDataFrame([(1, 5, dt.datetime(2025, 10, 1), 140.0, None, 3.6)],
                                 "reading_id long, sensor_id long, ts_utc timestamp, soil_moisture double, "
                                 "temp_c double, battery_v double")
    meta = migration.build_documents(rows, sensors, sync_time="2025-12-01T00:00:00Z", author="ops").first().metadata
    assert (meta.document_id, meta.author, meta.sync_time_utc) == ("1", "ops", dt.datetime(2025, 12, 1))
    assert meta.quality_flags == ["missing:temp_c", "range:soil_moisture"]


def test_scan_with_projections(spark):
    df = spark.range(1).select("id", F.struct(F.lit(1).alias("lat"), F.lit(2).alias("lon")).alias("gps"))
    assert scan_collection(df, exclude=["gps.lon"]).schema["gps"].dataType.names == ["lat"]
    assert scan_collection(df, include=["id"]).columns == ["id"]
    assert scan_collection(df, exclude=["id"]).columns == ["gps"]


def test_change_feed_state_does_not_grow_with_its_history(spark, tmp_path):
    root = str(tmp_path / "state")
    for number in range(5):
        body = json.dumps({"reading": float(number), "unit": "C"})
        batch = spark.createDataFrame([(number, "SNS-1", "put", body, None)], updates.UPDATE_SCHEMA)
        updates.apply_batch(batch, number, root, buckets=2 + number)
    assert spark.read.parquet(root).count() == 2  # the two slots of one bucket
    state = updates.current_state(spark, root).collect()
    assert [(row.sensor_key, row.reading, row.last_update_id) for row in state] == [("SNS-1", 4.0, 4)]
