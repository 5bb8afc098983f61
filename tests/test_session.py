"""Scratch folders live under the session's checkpoint folder."""

from __future__ import annotations

from fieldflow.session import checkpoint_root, scratch_dir


def test_scratch_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
