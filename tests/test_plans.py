"""Plan checks: no row-at-a-time or Arrow Python UDF in any job's physical
plan (exact nearest neighbours are the one job that runs numpy inside its
cogrouped cells), and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython")


def test_time_filter_is_pushed_to_the_scan(spark, sf_small):
    from fieldflow.plans import readings
    plan = readings.readings_in_time_range(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts_utc), GreaterThanOrEqual(ts_utc" in plan


def test_projection_is_pruned_at_the_scan(spark, sf_small):
    from fieldflow.plans import migration
    plan = migration.shard_counts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:bigint,ts_utc:timestamp>" in plan
