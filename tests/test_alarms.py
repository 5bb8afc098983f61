"""Alarms for silent devices while posts keep arriving. All posts are made up for this test."""

from __future__ import annotations

import datetime as dt

from fieldflow.streaming import alarms

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def test_alarm_is_raised_then_resolved(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("posts", "alarms", "progress"))

    def post(*days_and_devices):
        rows = [(k, START + day * DAY, f'{{"deviceId": "{device}"}}' if device else "{broken")
                for k, (day, device) in enumerate(days_and_devices)]
        spark.createDataFrame(rows, alarms.POST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        alarms.stream_alarms(spark, source, out, progress).awaitTermination()
        return {(row.device, (row.last_seen_at - START) / DAY): row.resolved_at and (row.resolved_at - START) / DAY
                for row in alarms.alarms(spark, out).collect()}

    assert post((0, "a"), (0, "b"), (1, "a"), (7, "b")) == {}
    # Device a is silent for more than a week now.
    assert post((9, "b"), (9, "")) == {("a", 1): None}
    # A replay of old posts changes nothing.
    assert post((0, "a"), (1, "a"), (9, "b")) == {("a", 1): None}
    # Both report again; b was silent from day 9 to 17, and nobody else had posted meanwhile.
    assert post((17, "b"), (17.5, "a")) == {("a", 1): 17.5, ("b", 9): 17}
    # Exactly a week is not too long.
    assert post((24.5, "c")) == {("a", 1): 17.5, ("b", 9): 17, ("b", 17): None}
    spent = [row.resolved_at for row in spark.read.parquet(out).filter("device = 'a'").collect()]
    assert len(spent) == 2 and None in spent


def test_posts_without_a_device_show_how_late_it_is(spark, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "alarms")

    def watch(number, *days_and_bodies):
        rows = [(k, START + day * DAY, body) for k, (day, body) in enumerate(days_and_bodies)]
        for _ in range(2):  # A micro-batch that is repeated writes the same again.
            alarms.watch_batch(spark.createDataFrame(rows, alarms.POST_SCHEMA), number, out, state, 7 * DAY)
        return sorted(((row.last_seen_at - START) / DAY, row.resolved_at and (row.resolved_at - START) / DAY)
                      for row in alarms.alarms(spark, out).collect())

    assert watch(0, (0, '{"deviceId": "a"}')) == []
    assert watch(1, (9, "{broken")) == [(0, None)]
    assert watch(2, (10, '{"deviceId": "a"}'), (11, '{"deviceId": "a"}'), (20, '{"deviceId": "a"}')) == [(0, 10), (11, 20)]
    assert spark.read.parquet(out).count() == 3
