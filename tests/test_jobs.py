"""Laws of the table jobs over the test tables, and every job over the
small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from fieldflow.plans import (change_log, device_sync, forecast, lake, migration,
                             property_graph, readings, weather)
from fieldflow.sources import tables
from fieldflow.sources.layout import one_per_key
from tests.compare import rows_equal


def test_orphans_plus_joined_equal_input(spark, sf_small):
    total = tables.readings(spark, sf_small).count()
    joined = migration.denormalize_readings(spark, sf_small).count()
    orphans = migration.find_orphan_readings(spark, sf_small).count()
    assert joined + orphans == total
    kept = migration.denormalize_keep_orphans(spark, sf_small)
    assert kept.count() == total
    assert kept.filter("matched").count() == joined


def test_shard_counts_sum_to_documents(spark, sf_small):
    docs = migration.migrate_sensor_documents(spark, sf_small).count()
    shards = migration.shard_counts(spark, sf_small).agg(F.sum("count")).first()[0]
    hashed = migration.hash_shard_counts(spark, sf_small).agg(F.sum("count")).first()[0]
    stats = migration.migration_stats(spark, sf_small).first()
    assert docs == shards == hashed == stats.documents


def test_written_shards_read_back_to_the_documents(spark, sf_small, tmp_path):
    out = str(tmp_path / "shards")
    first = migration.write_reading_shards(spark, sf_small, out).collect()
    again = migration.write_reading_shards(spark, sf_small, out).collect()
    assert sorted(first) == sorted(again)
    assert sum(r.rows for r in first) == migration.migrate_sensor_documents(spark, sf_small).count()
    assert all(r.folder.replace("-", "").replace("_", "").isalnum() for r in first)


def test_reconcile_counts(spark, sf_small, tmp_path):
    r = migration.reconcile_migration(spark, sf_small, str(tmp_path / "docs")).first()
    assert r.matched + r.missing == r.source_keys and r.extra == 0 and not r.target_empty


def test_lake_counts_per_source(spark, sf_small, tmp_path):
    out = lake.build_lake(spark, sf_small, str(tmp_path / "lake"))
    per = {r.sourceDB: r["count"] for r in out.groupBy("sourceDB").count().collect()}
    assert per["sql"] == migration.migrate_sensor_documents(spark, sf_small).count()
    assert per["graph"] == property_graph.count_graph_paths(spark, sf_small).first().paths


def test_graph_export_rerun_adds_nothing(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    once = property_graph.export_graph_paths_to_lake(spark, sf_small, root).count()
    twice = property_graph.export_graph_paths_to_lake(spark, sf_small, root).count()
    assert once == twice == property_graph.count_graph_paths(spark, sf_small).first().paths


def test_sync_rerun_changes_nothing(spark, sf_small, tmp_path):
    root = str(tmp_path / "sync")
    once = sorted(device_sync.sync_device_batches(spark, sf_small, root).collect())
    twice = sorted(device_sync.sync_device_batches(spark, sf_small, root).collect())
    assert once == twice
    assert len(once) == len({r.id for r in once})


def test_weather_load_rerun_keeps_the_same_rows(spark, sf_small, tmp_path):
    root = str(tmp_path / "wx")
    cols = [c for c in weather.OBS_COLUMNS if c != "ingest_time_utc"]
    once = sorted(weather.load_weather_observations(spark, sf_small, root).select(*cols).collect())
    twice = sorted(weather.load_weather_observations(spark, sf_small, root).select(*cols).collect())
    assert once == twice
    assert len(once) == len({r.observation_id for r in once})


def test_refresh_equals_full_rollup_and_is_idempotent(spark, sf_mid, tmp_path):
    b = weather.bundles(spark, sf_mid)
    old = F.col("fetched_at") < F.lit("2025-11-01T00:00:00Z").cast("timestamp")
    root = str(tmp_path)
    weather.write_rollup(weather.daily_of(weather.observations(b.filter(old))), f"{root}/daily", "full", ["date"],
                         f"{root}/log", "daily")
    weather.write_rollup(weather.monthly_of(spark.read.parquet(f"{root}/daily").select(*weather.DAILY_COLUMNS)),
                         f"{root}/monthly", "full", ["year", "month"], f"{root}/log", "monthly")
    refreshed = weather.refresh_rollups(b, b.filter(~old), f"{root}/daily", f"{root}/monthly", f"{root}/log")
    full = weather.daily_of(weather.observations(b))
    assert rows_equal(refreshed.collect(), full.collect()) == (True, "")
    monthly = spark.read.parquet(f"{root}/monthly").select(*weather.MONTHLY_COLUMNS)
    assert rows_equal(monthly.collect(), weather.monthly_of(full).collect()) == (True, "")
    again = weather.refresh_rollups(b, b.filter(~old), f"{root}/daily", f"{root}/monthly", f"{root}/log")
    assert rows_equal(again.collect(), full.collect()) == (True, "")


def test_change_log_replay_changes_nothing(spark, sf_small):
    log = change_log.updates(spark, sf_small)
    once = sorted(change_log.final_state(log).collect())
    twice = sorted(change_log.final_state(log.unionByName(log)).collect())
    assert once == twice


def test_forecast_hourly_rerun_replaces(spark, sf_small, tmp_path):
    path = str(tmp_path / "hourly")
    once = forecast.load_forecast_hourly(spark, sf_small, path).count()
    twice = forecast.load_forecast_hourly(spark, sf_small, path).count()
    assert once == twice == forecast.forecast_hourly(spark, sf_small).count()


def test_keyed_upsert_keeps_untouched_keys(spark, tmp_path):
    from fieldflow.operators.changes import upsert_replace
    from fieldflow.sources import keyed
    path = str(tmp_path / "keyed")
    first = spark.createDataFrame([(i, f"v{i}", 1) for i in range(50)], "id long, v string, t long")
    keyed.merge_into(path, first, ["id"], lambda c, n: upsert_replace(c, n, ["id"], ["t"]), buckets=8)
    update = spark.createDataFrame([(3, "new", 2), (99, "added", 2)], "id long, v string, t long")
    out = {r.id: r.v for r in keyed.merge_into(path, update, ["id"],
                                               lambda c, n: upsert_replace(c, n, ["id"], ["t"]), buckets=8).collect()}
    assert len(out) == 51 and out[3] == "new" and out[99] == "added" and out[4] == "v4"


def test_a_larger_table_is_deduplicated_in_more_tasks(spark):
    for parts in (2, 20):
        once = one_per_key(spark.range(0, 3000, 1, parts).selectExpr("id % 2900 AS id"), "id")
        assert once.rdd.getNumPartitions() == 8 * parts
        assert sorted(row.id for row in once.collect()) == list(range(2900))


def test_reconcile_keeps_missing_keys_of_both_sides_apart(spark):
    source = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    target = spark.createDataFrame([("1",), ("3",), ("x",), ("y",)], "i string")
    result = migration.reconcile(source, target, "k", F.col("i").try_cast("long"))
    assert "Join" not in result._jdf.queryExecution().toString()
    assert tuple(result.first()) == (4, 3, 4, 1, 2, 2, False)
