"""The keyed sensor store and its change feed.

``reading_updates`` is an ordered log of put, patch and delete changes per
``sensor_key``. The final state is computed in one partial aggregation per
key (see ``operators.changes.apply_changes``); the log's ``update_id``
order decides, not the time a change was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions import variant as V
from fieldflow.functions.times import parse_instant_lenient
from fieldflow.operators.changes import apply_changes, upsert_patch
from fieldflow.session import scratch_dir
from fieldflow.sources import tables

FIELDS = ["reading", "unit", "updated_at", "meta"]
STATE_COLUMNS = ["sensor_key"] + FIELDS + ["last_update_id"]
_PATHS = {"reading": "$.reading", "unit": "$.unit", "updated_at": "$.updatedAt", "meta": "$.meta"}


def updates(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "reading_updates", ["update_id", "sensor_key", "op", "payload", "sent_at"])


def decode_changes(log: DataFrame) -> DataFrame:
    """Typed value fields plus, per field, whether the payload supplies it
    (an explicit null counts as supplied)."""
    m = V.with_members(log, V.parse(F.col("payload")), _PATHS)

    def given(f: str) -> Column:
        return F.col(f"k_{f}") != "missing"

    return m.select(
        "update_id", "sensor_key", "op", "sent_at",
        F.when(F.col("k_reading") == "number", V.as_double(F.col("m_reading")))
         .when(F.col("k_reading") == "string", F.trim(F.col("s_reading")).try_cast("double")).alias("reading"),
        F.when(F.col("k_unit") == "string", F.col("s_unit")).alias("unit"),
        F.when(F.col("k_updated_at") == "string", parse_instant_lenient(F.col("s_updated_at"))).alias("updated_at"),
        F.when(F.col("k_meta") == "object",
               F.try_variant_get(F.col("m_meta"), "$", "map<string,string>")).alias("meta"),
        *[given(f).alias(f"has_{f}") for f in FIELDS],
    )


def final_state(log: DataFrame) -> DataFrame:
    """State after applying the whole log (replayed copies change nothing)."""
    decoded = decode_changes(log)
    return apply_changes(decoded, "sensor_key", "update_id", "op", FIELDS,
                         {f: F.col(f"has_{f}") for f in FIELDS}).select(*STATE_COLUMNS)


def apply_change_log(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Final keyed state after the ordered change log, written to the state
    table (replacing it: the state is a function of the whole log, so
    replaying the log writes the same table) and read back."""
    path = state_path or scratch_dir(spark, "sensor-store")
    final_state(updates(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*STATE_COLUMNS)


def apply_patches(target: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply decoded ``patch`` changes to a stored state in update_id order;
    unsupplied fields survive; absent keys are inserted with only the
    supplied fields."""
    decoded = decode_changes(patches)
    out = upsert_patch(target, decoded, ["sensor_key"], "update_id", FIELDS,
                       {f: F.col(f"has_{f}") for f in FIELDS}, seq_out="last_update_id")
    return out.select(*STATE_COLUMNS)
