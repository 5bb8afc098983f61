"""Jobs that write again with different input equal one full load.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fieldflow.plans import device_sync, property_graph, weather
from fieldflow.session import scratch_dir
from fieldflow.sources.layout import cluster_for_write

MEASURE = "struct<value:double,unit_code:string>"
ELEMENT = (f"struct<obs_time:string,station:string,temperature:{MEASURE},precipitation_last_hour:{MEASURE},"
           f"relative_humidity:{MEASURE},wind_speed:{MEASURE},sea_level_pressure:{MEASURE}>")
BUNDLES = (f"bundle_id string, etl_batch_id string, api_request_id string, fetched_at timestamp, observations array<{ELEMENT}>, "
           f"historical_observations array<{ELEMENT}>, forecast_periods array<struct<number:int,start_time:string,temperature:double,temperature_unit:string>>")


def bundle(name, hour, *seen):
    items = [(time, "x/STN1", None if value is None else (value, "wmoUnit:degC"), None, None, None, None) for time, value in seen]
    return name, "e", "r", dt.datetime(2025, 10, 3, hour), items, [], []


def table(spark, tmp_path, rows):
    base = str(tmp_path / f"in-{len(os.listdir(tmp_path))}")
    spark.createDataFrame(rows, BUNDLES).write.parquet(f"{base}/weather_bundles.parquet")
    return base


def test_a_second_bundle_of_a_day_adds_to_the_first(spark, tmp_path):
    root = scratch_dir(spark, "second-load")
    first = table(spark, tmp_path, [bundle("b1", 1, ("2025-10-03T00:00:00Z", 5.0))])
    second = table(spark, tmp_path, [bundle("b2", 2, ("2025-10-03T01:00:00Z", 7.0))])
    weather.load_weather_observations(spark, first, root)
    rows = weather.load_weather_observations(spark, second, root).collect()
    assert sorted(r.temperature_c for r in rows) == [5.0, 7.0]
    assert spark.read.parquet(f"{root}/enriched_bundles").count() == 2


def test_refresh_removes_a_day_and_month_without_data(spark):
    root = scratch_dir(spark, "refresh")
    old = spark.createDataFrame([bundle("b1", 1, ("2025-09-30T23:00:00Z", 5.0), ("2025-10-01T05:00:00Z", 6.0))], BUNDLES)
    new = spark.createDataFrame([bundle("b2", 2, ("2025-09-30T23:00:00Z", None), ("2025-10-02T05:00:00Z", 8.0))], BUNDLES)
    daily = weather.daily_of(weather.observations(old))
    weather.write_rollup(daily, f"{root}/daily", "full", ["date"], f"{root}/log", "daily")
    weather.write_rollup(weather.monthly_of(daily), f"{root}/monthly", "full", ["year", "month"], f"{root}/log", "monthly")
    both = old.unionByName(new)
    got = weather.refresh_rollups(both, new, f"{root}/daily", f"{root}/monthly", f"{root}/log").collect()
    assert sorted(map(str, got)) == sorted(map(str, weather.daily_of(weather.observations(both)).collect()))
    assert [r.month for r in weather.read_partitions(spark, f"{root}/monthly").collect()] == [10]


def test_a_late_batch_does_not_replace_newer_items(spark):
    path = scratch_dir(spark, "sync")
    schema = ", ".join(["batch_id string, position int, device_id string, received_at timestamp, id long, sensorId string",
                        "reading double, timestamp string, notes string, author string, last_sync string"])

    def items(batch, day, *readings):
        return spark.createDataFrame([(batch, 0, "d", dt.datetime(2025, 10, day), i, "7", value, "2025-10-01T00:00:00Z",
                                       None, None, None) for i, value in readings], schema)

    device_sync.upsert_items(items("new", 5, (1, 10.0), (None, 11.0)), path)
    for _ in range(2):
        rows = device_sync.upsert_items(items("late", 2, (1, 0.5), (2, 20.0), (None, 0.5)), path).collect()
        assert {r.id: r.reading for r in rows} == {1: 10.0, 2: 20.0, None: 11.0} and len(rows) == 3


def test_lake_documents_are_replaced_and_keep_their_first_ingest_time(spark):
    path = scratch_dir(spark, "lake")

    def docs(day, *rows):
        return spark.createDataFrame([("graph", i, dt.datetime(2025, 10, day), ["t"], "x", data) for i, data in rows],
                                     "sourceDB string, _id string, ingestedAt timestamp, tags array<string>, dataType string, data string")

    property_graph.upsert_into_lake(docs(1, ("p", "old"), ("q", "same")), path)
    rows = property_graph.upsert_into_lake(docs(9, ("p", "new"), ("r", "more")), path).collect()
    assert {r["_id"]: (r.data, r.ingestedAt.day) for r in rows} == {"p": ("new", 1), "q": ("same", 1), "r": ("more", 9)}


def test_a_hot_month_is_written_by_many_tasks(spark):
    path = scratch_dir(spark, "hot-month")
    rows = spark.range(0, 200_000, 1, 16).select(F.lit("2025-10").alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        cluster_for_write(rows, ["month"]).write.partitionBy("month").parquet(path)
    finally:
        spark.conf.unset(size)
    assert len({r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()}) > 8
