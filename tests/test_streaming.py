"""Streams equal their batch jobs, across a stop and restart and a replayed
micro-batch."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldflow.plans import change_log, weather
from fieldflow.sources import tables
from fieldflow.streaming import rollups, updates
from tests.compare import rows_equal


def _land(df, ts, folder, parts):
    """Write ``df`` as ``parts`` files in ``ts`` order; returns their paths."""
    # A global window is fine here: the test tables are a few thousand rows.
    ordered = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(ts)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/staged-{i}"
        ordered.filter(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _run_twice(spark, paths, landing, start):
    half = len(paths) // 2
    for group in (paths[:half], paths[half:]):
        for p in group:
            spark.read.parquet(p).write.mode("append").parquet(landing)
        start().awaitTermination()


def test_update_stream_equals_change_log(spark, sf_small, tmp_path):
    log = change_log.updates(spark, sf_small)
    paths = _land(log, "sent_at", str(tmp_path), 4)
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _run_twice(spark, paths, landing,
               lambda: updates.stream_updates(spark, landing, root, ckpt, processing_time=None))
    updates.apply_batch(spark.read.parquet(paths[1]), 1, root)
    streamed = updates.current_state(spark, root)
    assert rows_equal(streamed.collect(), change_log.final_state(log).collect()) == (True, "")


def test_rollup_stream_equals_batch(spark, sf_small, tmp_path):
    b = tables.read_table(spark, sf_small, "weather_bundles")
    paths = _land(b, "fetched_at", str(tmp_path), 4)
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "wx"), str(tmp_path / "ckpt")
    schema = spark.read.parquet(paths[0]).schema
    _run_twice(spark, paths, landing, lambda: rollups.stream_rollups(spark, landing, schema, root, ckpt))
    got = rollups.tables_of(spark, root)
    obs = weather.observations(b.select(*weather.BUNDLE_COLUMNS))
    daily = weather.daily_of(obs)
    cols = [c for c in weather.OBS_COLUMNS if c != "ingest_time_utc"]
    assert rows_equal(got["observations"].select(*cols).collect(), obs.select(*cols).collect()) == (True, "")
    assert rows_equal(got["daily"].collect(), daily.collect()) == (True, "")
    assert rows_equal(got["monthly"].collect(), weather.monthly_of(daily).collect()) == (True, "")
    assert got["snapshots"].count() == daily.count() + weather.monthly_of(daily).count()
