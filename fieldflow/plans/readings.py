"""Jobs over the flat sensor readings table.

The table is the largest input; one sensor holds about a tenth of its
rows. Every job here is either a map-only filter/projection or an
aggregation with partial (map-side) reduction, so the hot sensor never
lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.jsontext import instant_text, number_text, object_text
from fieldflow.functions.numbers import is_finite, present
from fieldflow.operators import changes, conform, quality, retrieval, serving
from fieldflow.operators.enrich import assign_ids, number_batches
from fieldflow.session import scratch_dir
from fieldflow.sources import tables
from fieldflow.sources.records import read_records

COLUMNS = tables.READING_COLUMNS
SPAN_START = "2025-09-01T00:00:00Z"
SPAN_END = "2025-12-01T00:00:00Z"

# The names under which exports have carried each column, and its type.
EXPORT_NAMES = {
    "reading_id": ["reading_id", "id"],
    "sensor_id": ["sensor_id", "sensorId"],
    "ts_utc": ["ts_utc", "timestamp"],
    "soil_moisture": ["soil_moisture", "value"],
    "temp_c": ["temp_c", "temperature"],
    "battery_v": ["battery_v", "batt_v"],
}
EXPORT_TYPES = {"reading_id": "integer", "sensor_id": "integer", "ts_utc": "instant", "soil_moisture": "number",
                "temp_c": "number", "battery_v": "number"}


def load_record_files(spark: SparkSession, path: str, array_files: bool = True) -> DataFrame:
    """Exported JSON records as typed readings, one row per record.

    Fields may hold anything, so they are read as variants and turned to text:
    numbers and numeric text, and old and new field names, end in the same
    columns. What is missing, null or unreadable is null, never 0.
    """
    fields = [name for names in EXPORT_NAMES.values() for name in names]
    records = read_records(spark, path, ", ".join(f"`{name}` variant" for name in fields), array_files)
    records = records.select(*[F.col(name).cast("string").alias(name) for name in fields])
    for name, sources in EXPORT_NAMES.items():
        records = conform.resolve_aliases(records, name, sources)
    return conform.coerce_types(records.select(*EXPORT_NAMES), EXPORT_TYPES)


def drop_incomplete_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a sensor, a time and all three measures (0 counts)."""
    return conform.drop_incomplete(tables.readings(spark, base), ["sensor_id", "ts_utc"],
                                   ["soil_moisture", "temp_c", "battery_v"])


def flag_reading_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with low-battery, outlier, missing-value and validity flags."""
    return quality.flag_quality(tables.readings(spark, base))


def audit_readings(spark: SparkSession, base: str) -> DataFrame:
    """Violations per data-quality check over the whole table, in one pass."""
    r = tables.readings(spark, base)
    t, s, b = F.col("temp_c"), F.col("soil_moisture"), F.col("battery_v")
    checks = {
        "null_soil_moisture": s.isNull(),
        "null_temp_c": t.isNull(),
        "null_battery_v": b.isNull(),
        "nonfinite_temp_c": t.isNotNull() & ~is_finite(t),
        "soil_out_of_range": s.isNotNull() & ~F.isnan(s) & ((s < 0) | (s > 100)),
        "battery_out_of_range": b.isNotNull() & ~F.isnan(b) & ((b < 2.5) | (b > 4.5)),
        "time_outside_span": (F.col("ts_utc") < F.lit(SPAN_START).cast("timestamp"))
        | (F.col("ts_utc") >= F.lit(SPAN_END).cast("timestamp")),
    }
    extra = {
        "rows": F.count(F.lit(1)),
        "repeated_rows": F.count(F.lit(1)) - F.countDistinct("reading_id"),
    }
    return quality.audit_table(r, checks, extra)


def summarize(df: DataFrame, measures: dict[str, str], ts: str) -> DataFrame:
    """Global count, and per measure the count, sum and mean of values that
    are neither null nor NaN, plus the latest time. Empty input gives one
    row with count 0 (an ungrouped aggregate always returns a row)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for prefix, col in measures.items():
        v = F.when(present(F.col(col)), F.col(col))
        aggs += [F.count(v).alias(f"{prefix}_n"), F.sum(v).alias(f"{prefix}_sum"),
                 F.avg(v).alias(f"{prefix}_mean")]
    aggs.append(F.max(ts).alias("latest_ts"))
    return df.agg(*aggs)


def summarize_readings(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of all readings."""
    return summarize(tables.readings(spark, base),
                     {"soil": "soil_moisture", "temp": "temp_c", "battery": "battery_v"}, "ts_utc")


def latest_reading_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's reading with the greatest time, ties to the largest id."""
    latest = retrieval.latest_record(tables.readings(spark, base), ["ts_utc", "reading_id"], by=["sensor_id"])
    return latest.select("sensor_id", "reading_id", "ts_utc", "soil_moisture", "temp_c", "battery_v")


def readings_in_time_range(spark: SparkSession, base: str, since: str = "2025-10-01T00:00:00Z",
                           until: str = "2025-10-31T23:59:59Z", strict: bool = False) -> DataFrame:
    """Readings whose event time lies in [since, until] (pushed to the scan)."""
    return conform.filter_time_range(tables.readings(spark, base), "ts_utc", since, until, strict)


def preview_readings(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n rows with the smallest reading_id, numbered, with the total count."""
    out = retrieval.preview(tables.readings(spark, base), [F.col("reading_id")], n)
    return out.select("position", *COLUMNS, "total")


def assign_reading_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable document id: MD5 of ``<sensor_id>|<ts_utc>``."""
    out = assign_ids(tables.readings(spark, base), "md5", ["sensor_id", "ts_utc"], name="doc_id")
    return out.select("reading_id", "doc_id")


def number_reading_batches(spark: SparkSession, base: str, size: int = 1000) -> DataFrame:
    """Global time-order sequence numbers and zero-padded load-batch labels."""
    r = tables.readings(spark, base).select("reading_id", "ts_utc")
    out = number_batches(r, ["ts_utc", "reading_id"], size)
    return out.select("seq", "reading_id", "ts_utc", "batch_label")


def update_where_readings(spark: SparkSession, base: str, low: float = -50.0, high: float = 60.0) -> DataFrame:
    """Null out NaN or implausible temperatures; nothing else changes."""
    t = F.col("temp_c")
    bad = F.isnan(t) | (t < low) | (t > high)
    return changes.update_where(tables.readings(spark, base), bad, {"temp_c": F.lit(None).cast("double")})


def delete_where_readings(spark: SparkSession, base: str, below: float = 3.2) -> DataFrame:
    """Remove readings with battery below ``below``; unknown battery stays."""
    return changes.delete_where(tables.readings(spark, base), F.col("battery_v") < below)


def reading_payload() -> F.Column:
    return object_text([
        ("reading_id", F.col("reading_id").cast("string")),
        ("ts_utc", instant_text(F.col("ts_utc"))),
        ("soil_moisture", number_text(F.col("soil_moisture"))),
        ("temp_c", number_text(F.col("temp_c"))),
        ("battery_v", number_text(F.col("battery_v"))),
    ])


def publish_sensor_snapshots(spark: SparkSession, base: str, as_of: str = "2025-12-01T00:00:00Z",
                             ttl: int = 60, out_path: str | None = None) -> DataFrame:
    """Each sensor's latest reading as a keyed snapshot row with expiry,
    written to the snapshot table (previous keys replaced) and read back."""
    latest = latest_reading_per_sensor(spark, base)
    snap = serving.snapshot_rows(
        latest.select(F.concat(F.lit("sensor:"), F.col("sensor_id").cast("string")).alias("key"),
                      reading_payload().alias("payload")),
        as_of, ttl)
    path = out_path or scratch_dir(spark, "sensor-snapshots")
    return serving.write_snapshots(snap, path)




# --- the same results stated as DuckDB SQL (tables registered as views) ------

DROP_INCOMPLETE_READINGS_SQL = """
SELECT * FROM readings
WHERE sensor_id IS NOT NULL AND ts_utc IS NOT NULL
  AND soil_moisture IS NOT NULL AND NOT isnan(soil_moisture)
  AND temp_c IS NOT NULL AND NOT isnan(temp_c)
  AND battery_v IS NOT NULL AND NOT isnan(battery_v)
"""

FLAG_READING_QUALITY_SQL = """
SELECT *, coalesce(battery_v < 3.5 AND NOT isnan(battery_v), false) AS low_battery,
       coalesce(isnan(temp_c) OR temp_c < -5 OR temp_c > 50, false) AS temp_outlier,
       (soil_moisture IS NULL OR isnan(soil_moisture) OR temp_c IS NULL OR isnan(temp_c)
        OR battery_v IS NULL OR isnan(battery_v)) AS missing_value,
       NOT (soil_moisture IS NULL OR isnan(soil_moisture) OR temp_c IS NULL OR isnan(temp_c)
            OR battery_v IS NULL OR isnan(battery_v))
       AND NOT coalesce(isnan(temp_c) OR temp_c < -5 OR temp_c > 50, false) AS valid
FROM readings
"""

AUDIT_READINGS_SQL = """
SELECT 'rows' AS "check", count(*) AS violations FROM readings
UNION ALL SELECT 'repeated_rows', count(*) - count(DISTINCT reading_id) FROM readings
UNION ALL SELECT 'null_soil_moisture', count(*) FILTER (WHERE soil_moisture IS NULL) FROM readings
UNION ALL SELECT 'null_temp_c', count(*) FILTER (WHERE temp_c IS NULL) FROM readings
UNION ALL SELECT 'null_battery_v', count(*) FILTER (WHERE battery_v IS NULL) FROM readings
UNION ALL SELECT 'nonfinite_temp_c', count(*) FILTER (WHERE isnan(temp_c) OR isinf(temp_c)) FROM readings
UNION ALL SELECT 'soil_out_of_range', count(*) FILTER (WHERE NOT isnan(soil_moisture)
                                                      AND (soil_moisture < 0 OR soil_moisture > 100)) FROM readings
UNION ALL SELECT 'battery_out_of_range', count(*) FILTER (WHERE NOT isnan(battery_v)
                                                         AND (battery_v < 2.5 OR battery_v > 4.5)) FROM readings
UNION ALL SELECT 'time_outside_span', count(*) FILTER (WHERE ts_utc < TIMESTAMPTZ '2025-09-01 00:00:00+00'
                                                      OR ts_utc >= TIMESTAMPTZ '2025-12-01 00:00:00+00') FROM readings
"""

SUMMARIZE_READINGS_SQL = """
SELECT count(*) AS rows,
       count(soil_moisture) FILTER (WHERE NOT isnan(soil_moisture)) AS soil_n,
       sum(soil_moisture) FILTER (WHERE NOT isnan(soil_moisture)) AS soil_sum,
       avg(soil_moisture) FILTER (WHERE NOT isnan(soil_moisture)) AS soil_mean,
       count(temp_c) FILTER (WHERE NOT isnan(temp_c)) AS temp_n,
       sum(temp_c) FILTER (WHERE NOT isnan(temp_c)) AS temp_sum,
       avg(temp_c) FILTER (WHERE NOT isnan(temp_c)) AS temp_mean,
       count(battery_v) FILTER (WHERE NOT isnan(battery_v)) AS battery_n,
       sum(battery_v) FILTER (WHERE NOT isnan(battery_v)) AS battery_sum,
       avg(battery_v) FILTER (WHERE NOT isnan(battery_v)) AS battery_mean,
       max(ts_utc) AS latest_ts
FROM readings
"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT sensor_id, reading_id, ts_utc, soil_moisture, temp_c, battery_v
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_utc DESC, reading_id DESC) AS rn
      FROM readings)
WHERE rn = 1
"""

READINGS_IN_TIME_RANGE_SQL = """
SELECT * FROM readings
WHERE ts_utc >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND ts_utc <= TIMESTAMPTZ '2025-10-31 23:59:59+00'
"""

PREVIEW_READINGS_SQL = """
SELECT position::INTEGER AS position, reading_id, sensor_id, ts_utc, soil_moisture, temp_c, battery_v, total
FROM (SELECT *, row_number() OVER (ORDER BY reading_id) AS position, count(*) OVER () AS total FROM readings)
WHERE position <= 20
"""

ASSIGN_READING_IDS_SQL = """
SELECT reading_id, md5(sensor_id::VARCHAR || '|' || strftime(ts_utc, '%Y-%m-%dT%H:%M:%SZ')) AS doc_id
FROM readings
"""

NUMBER_READING_BATCHES_SQL = """
SELECT seq, reading_id, ts_utc, printf('batch-%06d', seq // 1000) AS batch_label
FROM (SELECT reading_id, ts_utc, row_number() OVER (ORDER BY ts_utc, reading_id) - 1 AS seq FROM readings)
"""

UPDATE_WHERE_READINGS_SQL = """
SELECT reading_id, sensor_id, ts_utc, soil_moisture,
       CASE WHEN isnan(temp_c) OR temp_c < -50 OR temp_c > 60 THEN NULL ELSE temp_c END AS temp_c, battery_v
FROM readings
"""

DELETE_WHERE_READINGS_SQL = """
SELECT * FROM readings WHERE NOT coalesce(battery_v < 3.2, false)
"""
