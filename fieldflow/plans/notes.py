"""Searching the notes that people add to API posts and synced readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.operators import search
from fieldflow.plans import device_sync, sensor_api
from fieldflow.session import scratch_dir

SEARCHES = ("leak valve", "Dry north patch", "señal débil", "センサー battery")


def field_notes(spark: SparkSession, base: str) -> DataFrame:
    """source, id and note of every post and synced item that has a note."""
    posted = sensor_api.coerce_api_fields(spark, base).select(
        F.lit("api").alias("source"), F.col("post_id").cast("string").alias("id"), "note")
    synced = device_sync.unpack_sync_envelopes(spark, base).select(
        F.lit("sync").alias("source"), F.concat_ws("/", "batch_id", "position").alias("id"), F.col("notes").alias("note"))
    return posted.unionByName(synced).filter("note IS NOT NULL")


def search_field_notes(spark: SparkSession, base: str, searches: Sequence[str] = SEARCHES, k: int = 10,
                       index_path: str | None = None) -> DataFrame:
    """Index all field notes, then rank the best ones for each search."""
    path = index_path or scratch_dir(spark, "note-index")
    search.build_index(field_notes(spark, base), path, ["source", "id"], "note")
    return search.search(spark, path, searches, ["source", "id"], k)
