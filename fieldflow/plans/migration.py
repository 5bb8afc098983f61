"""Relational-to-document migration of sensor readings.

Readings are flat rows keyed by ``reading_id``; the registry holds one or
more registrations per sensor. The migration keeps each sensor's latest
registration, joins it onto the readings (dropping orphans), nests the
position as ``gps``, adds provenance with a checksum and names a shard per
farm and UTC day. The jobs below are the migration, its checks and the
summaries built on the migrated documents.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.jsontext import instant_text, number_text, object_text, string_text
from fieldflow.functions.numbers import present
from fieldflow.functions.text import code_point_sum, trimmed_or_null
from fieldflow.operators import conform, intervals, joins
from fieldflow.operators.enrich import attach_provenance, md5_text, sha256_text
from fieldflow.operators.quality import collect_errors
from fieldflow.session import scratch_dir
from fieldflow.sources import tables
from fieldflow.sources.layout import deal_out, one_per_key
from fieldflow.sources.sinks import export_documents, write_shards

log = logging.getLogger(__name__)

UNKNOWN_FARM = "UNKNOWN_FARM"
READING_COLUMNS = tables.READING_COLUMNS
DOC_FIELDS = ["_id", "farmId", "deviceId", "crop", "gps", "ts_utc", "soil_moisture", "temp_c", "battery_v"]


# --- sensor registry ---------------------------------------------------------

def farm_of(farm_id: Column, farm_code: Column) -> Column:
    """farm_id, else the legacy farm_code; trimmed and upper-cased."""
    return F.upper(F.coalesce(trimmed_or_null(farm_id), trimmed_or_null(farm_code)))


def current_sensors(sensors: DataFrame) -> DataFrame:
    """One row per sensor_id from its latest registration, with the farm
    resolved, the crop trimmed and the number of registrations."""
    latest = joins.latest_per_key(sensors, ["sensor_id"], ["updated_at"], count_as="registrations")
    return (latest.withColumn("farm", farm_of(F.col("farm_id"), F.col("farm_code")))
                  .withColumn("crop", F.trim(F.col("crop"))))


def latest_sensor_registry(spark: SparkSession, base: str) -> DataFrame:
    """Current registry: each sensor's latest registration and how many it has."""
    cur = current_sensors(tables.sensors(spark, base))
    return cur.select("sensor_id", "device_id",
                      F.coalesce(F.col("farm"), F.lit(UNKNOWN_FARM)).alias("farm"),
                      "crop", "lat", "lon", "model", "updated_at",
                      F.col("registrations").cast("long").alias("registrations"))


def resolve_sensor_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Every registration with one farm value from its current or legacy column."""
    df = tables.sensors(spark, base)
    df = conform.resolve_aliases(df, "farm", ["farm_id", "farm_code"], default=UNKNOWN_FARM,
                                 normalize=F.upper)
    return df.select("sensor_id", "device_id", "farm", "crop", "lat", "lon", "model", "updated_at")


def match_crop_ignore_case(spark: SparkSession, base: str, value: str = "tomato") -> DataFrame:
    """Registrations whose crop equals ``value`` ignoring case."""
    return conform.match_ignore_case(tables.sensors(spark, base), "crop", value)


# --- denormalisation ---------------------------------------------------------

def _sensor_dimension(sensors: DataFrame) -> DataFrame:
    cur = current_sensors(sensors)
    return cur.select("sensor_id", F.col("farm").alias("farmId"), F.col("device_id").alias("deviceId"),
                      "crop", F.struct("lat", "lon").alias("gps"))


def denormalize_rows(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    out = joins.denormalize(readings, _sensor_dimension(sensors), on="sensor_id")
    return out.select(*READING_COLUMNS, "farmId", "deviceId", "crop", "gps")


def denormalize_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings joined to their current sensor with the position nested;
    orphan readings are dropped."""
    return denormalize_rows(tables.readings(spark, base), tables.sensors(spark, base))


def attach_registration_in_force(spark: SparkSession, base: str) -> DataFrame:
    """Readings with the registration their sensor had at that time; readings
    from before a sensor's first registration are dropped."""
    registered = tables.sensors(spark, base).select(
        "sensor_id", "updated_at", farm_of(F.col("farm_id"), F.col("farm_code")).alias("farmId"),
        F.col("device_id").alias("deviceId"), F.trim("crop").alias("crop"), F.struct("lat", "lon").alias("gps"),
        F.col("updated_at").alias("registered_at"))
    return intervals.as_of_join(tables.readings(spark, base), registered, "sensor_id", "ts_utc", "updated_at",
                                ["farmId", "deviceId", "crop", "gps", "registered_at"])


def denormalize_keep_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Readings left-joined to current sensors; unknown sensors get defaults."""
    r = tables.readings(spark, base)
    dims = _sensor_dimension(tables.sensors(spark, base))
    out = joins.denormalize_keep_orphans(r, dims, on="sensor_id", defaults={
        "deviceId": F.concat(F.lit("SNS-"), F.col("sensor_id").cast("string")),
        "farmId": F.lit("Unknown"),
        "crop": F.lit("Unknown"),
        "gps": F.lit(None).cast("struct<lat:double,lon:double>"),
    })
    return out.select(*READING_COLUMNS, "farmId", "deviceId", "crop", "gps", "matched")


def find_orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose sensor has no registration at all."""
    r = tables.readings(spark, base)
    s = tables.sensors(spark, base).select("sensor_id")
    return joins.find_orphans(r, s, on="sensor_id").select(*READING_COLUMNS)


# --- migrated documents ------------------------------------------------------

def doc_md5_text(df_cols=F.col) -> Column:
    """Canonical JSON of the checksummed document fields, in fixed order."""
    c = df_cols
    return object_text([
        ("farmId", string_text(c("farmId"))),
        ("deviceId", string_text(c("deviceId"))),
        ("ts_utc", instant_text(c("ts_utc"))),
        ("soil_moisture", number_text(c("soil_moisture"))),
        ("temp_c", number_text(c("temp_c"))),
        ("battery_v", number_text(c("battery_v"))),
    ])


def doc_sorted_text() -> Column:
    """Canonical JSON of the whole document body with top-level keys sorted."""
    gps = F.when(F.col("gps").isNotNull(), object_text([
        ("lat", number_text(F.col("gps.lat"))), ("lon", number_text(F.col("gps.lon")))]))
    fields = {
        "_id": string_text(F.col("_id")),
        "farmId": string_text(F.col("farmId")),
        "deviceId": string_text(F.col("deviceId")),
        "crop": string_text(F.col("crop")),
        "gps": gps,
        "ts_utc": instant_text(F.col("ts_utc")),
        "soil_moisture": number_text(F.col("soil_moisture")),
        "temp_c": number_text(F.col("temp_c")),
        "battery_v": number_text(F.col("battery_v")),
    }
    return object_text(sorted(fields.items(), key=lambda kv: kv[0]))


def shard_name(farm: Column, ts: Column) -> Column:
    return F.concat(F.lit("readings_"), F.coalesce(farm, F.lit(UNKNOWN_FARM)), F.lit("_"),
                    F.date_format(ts, "yyyy-MM-dd"))


def document_flags() -> Column:
    """What is missing from a document or out of range, as a list of names."""
    measures = {name: F.col(name) for name in ("soil_moisture", "temp_c", "battery_v")}
    flags = [F.when(~present(value), F.lit(f"missing:{name}")) for name, value in measures.items()]
    flags.append(F.when(~measures["soil_moisture"].between(0, 100) & present(measures["soil_moisture"]),
                        F.lit("range:soil_moisture")))
    return collect_errors(flags)


def document_bodies(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """The fields of one document per distinct reading_id that has a current
    sensor, without provenance.

    Repeated readings rows share a reading_id and are identical, so
    keeping one row per id is exact. The shuffle on ``reading_id`` is
    the only wide step besides the (normally broadcast) sensor join.
    """
    docs = denormalize_rows(one_per_key(readings, "reading_id"), sensors)
    return docs.withColumn("_id", F.col("reading_id").cast("string")).select(*DOC_FIELDS)


def with_provenance(bodies: DataFrame, run_id: str = "migration", sync_time: str | None = None,
                    author: str = "fieldflow") -> DataFrame:
    """Document bodies with their ``metadata``, which follows from each row.
    ``sync_time`` defaults to the start of the run."""
    return attach_provenance(bodies, {
        "checksum_md5": md5_text(doc_md5_text()),
        "document_id": F.col("_id"),
        "author": F.lit(author),
        "source_db": F.lit("sql"),
        "source_tables": F.array(F.lit("readings"), F.lit("sensors")),
        "ingest_batch_id": F.lit(run_id),
        "lineage": F.lit("readings+sensors->documents"),
        "units": F.create_map(F.lit("soil_moisture"), F.lit("%"), F.lit("temp_c"), F.lit("C"),
                              F.lit("battery_v"), F.lit("V")),
        "quality_flags": document_flags(),
        "sync_time_utc": F.lit(sync_time).cast("timestamp") if sync_time else F.current_timestamp(),
        "transform_status": F.lit("migrated"),
    })


def build_documents(readings: DataFrame, sensors: DataFrame, run_id: str = "migration",
                    sync_time: str | None = None, author: str = "fieldflow") -> DataFrame:
    """One document with provenance per distinct reading_id that has a current sensor."""
    return with_provenance(document_bodies(readings, sensors), run_id, sync_time, author)


def migrate_sensor_documents(spark: SparkSession, base: str) -> DataFrame:
    """The migrated documents: one per distinct reading with a current sensor."""
    return build_documents(tables.readings(spark, base), tables.sensors(spark, base))


def with_shard(docs: DataFrame) -> DataFrame:
    return docs.withColumn("shard", shard_name(F.col("farmId"), F.col("ts_utc")))


def shard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Documents per shard named by farm and UTC day."""
    docs = migrate_sensor_documents(spark, base)
    return with_shard(docs).groupBy("shard").agg(F.count(F.lit(1)).alias("count"))


def hash_shard_of(text: Column, n: int) -> Column:
    return (F.lit(1) + F.pmod(code_point_sum(F.coalesce(text, F.lit(""))), F.lit(n))).cast("int")


def hash_shard_counts(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Documents per hash shard of the device text (1 + code-point sum mod n)."""
    docs = migrate_sensor_documents(spark, base)
    return (docs.withColumn("shard", hash_shard_of(F.col("deviceId"), n))
                .groupBy("shard").agg(F.count(F.lit(1)).alias("count")))


def migration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Documents, shards, farms, days and documents per shard, in one row.

    Documents are first reduced to one row per (farm, day) pair, which is
    all the distinct counts need; the final aggregate runs over that small
    table instead of expanding the documents once per distinct count.
    """
    docs = migrate_sensor_documents(spark, base)
    pairs = (docs.groupBy("farmId", F.to_date("ts_utc").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("shard", shard_name(F.col("farmId"), F.col("day"))))
    stats = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("documents"),
        F.countDistinct("shard").alias("shards"),
        F.countDistinct("farmId").alias("farms"),
        F.countDistinct("day").alias("days"),
    )
    return stats.withColumn("docs_per_shard", F.try_divide(F.col("documents").cast("double"),
                                                           F.col("shards").cast("double")))


def write_reading_shards(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the migrated documents as one folder per farm-and-day shard."""
    path = out_path or scratch_dir(spark, "reading-shards")
    bodies = with_shard(document_bodies(tables.readings(spark, base), tables.sensors(spark, base)))
    return write_shards(bodies, path, complete=with_provenance).select("folder", "shard", F.col("rows").cast("long"))



def reconcile(source: DataFrame, target: DataFrame, key: str, target_key: Column) -> DataFrame:
    """Source rows and keys, target rows, and matched, missing and extra keys."""
    def keys(rows: DataFrame, name: Column, in_source: int) -> DataFrame:
        # Rows without a key match nothing on the other side.
        side = F.when(name.isNull(), F.lit(in_source))
        return rows.select(name.alias("key"), side.alias("side"), F.lit(in_source).alias("s"), F.lit(1 - in_source).alias("t"))

    both = deal_out(keys(source, F.col(key), 1).unionByName(keys(target, target_key, 0)), "key").groupBy("key", "side").agg(
        F.sum("s").alias("s"), F.sum("t").alias("t"))
    return both.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("source_rows"),
        F.count_if(F.col("s") > 0).alias("source_keys"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("target_rows"),
        F.count_if((F.col("s") > 0) & (F.col("t") > 0)).alias("matched"),
        F.count_if(F.col("t") == 0).alias("missing"),
        F.count_if(F.col("s") == 0).alias("extra"),
    ).withColumn("target_empty", F.col("target_rows") == 0)


def reconcile_migration(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write the migrated documents, read them back and compare with the
    source readings by key. Logs a warning when the target is empty."""
    path = out_path or scratch_dir(spark, "migrated-docs")
    docs = migrate_sensor_documents(spark, base)
    docs.write.mode("overwrite").parquet(path)
    target = spark.read.parquet(path)
    result = reconcile(tables.readings(spark, base), target, "reading_id",
                       F.col("_id").try_cast("long"))
    row = result.first()
    if row["target_empty"]:
        log.warning("migration target at %s is empty", path)
    return spark.createDataFrame([row], result.schema)


def checksum_documents(spark: SparkSession, base: str) -> DataFrame:
    """MD5 of chosen fields, SHA-256 of the sorted document and its JSON length."""
    docs = migrate_sensor_documents(spark, base)
    sorted_text = doc_sorted_text()
    return docs.select("_id", md5_text(doc_md5_text()).alias("md5"),
                       sha256_text(sorted_text).alias("sha256"),
                       F.length(sorted_text).cast("int").alias("json_length"))


def export_documents_with_metadata(spark: SparkSession, base: str,
                                   out_path: str | None = None) -> DataFrame:
    """Export the migrated documents as JSON with export keys in metadata."""
    path = out_path or scratch_dir(spark, "export-docs")
    back = export_documents(migrate_sensor_documents(spark, base), path,
                            {"exported_by": "export-job", "export_format": "json"})
    return back.select("_id", "metadata.checksum_md5", "metadata.exported_by", "metadata.export_format")


def find_readings_where(spark: SparkSession, base: str) -> DataFrame:
    """Documents of FARM-001 growing Tomato or Almond with a known latitude."""
    docs = migrate_sensor_documents(spark, base)
    hits = conform.find_where(docs, equals={"farmId": "FARM-001"},
                              within={"crop": ["Tomato", "Almond"]}, not_null=["gps.lat"])
    return conform.scan_collection(hits, include=["_id", "deviceId", "crop", "ts_utc", "gps"])


# --- field documents and soil alerts ------------------------------------------

def soil_alerts(readings: DataFrame, sensors: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Per sensor and UTC day, the moisture series of distinct readings;
    series whose mean is below ``threshold`` become alert rows."""
    series = (readings.dropDuplicates(["reading_id"])
              .filter(present(F.col("soil_moisture")))
              .groupBy("sensor_id", F.to_date("ts_utc").alias("day"))
              .agg(F.avg(F.col("soil_moisture").cast("decimal(30,10)")).alias("_mean"),
                   F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_mean") < threshold))
    crops = current_sensors(sensors).select("sensor_id", "crop")
    out = series.join(crops, on="sensor_id", how="left")
    return out.select(
        F.concat(F.col("sensor_id").cast("string"), F.lit("-"), F.date_format("day", "yyyy-MM-dd")).alias("field_id"),
        "crop",
        F.round(F.col("_mean"), 2).cast("decimal(5,2)").alias("avg_moisture"),
        F.col("_n").cast("int").alias("readings"),
        F.lit(True).alias("alert"),
    )


def soil_alert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Relational soil alert rows from per-sensor daily moisture series."""
    return soil_alerts(tables.readings(spark, base), tables.sensors(spark, base))




# --- the same results stated as DuckDB SQL (tables registered as views) ------

_CURRENT_SENSORS_CTE = """
current_sensors AS (
  SELECT sensor_id, device_id,
         upper(coalesce(nullif(trim(farm_id), ''), nullif(trim(farm_code), ''))) AS farm,
         trim(crop) AS crop, lat, lon, model, updated_at, registrations
  FROM (SELECT *, count(*) OVER (PARTITION BY sensor_id) AS registrations,
               row_number() OVER (PARTITION BY sensor_id ORDER BY updated_at DESC) AS rn
        FROM sensors)
  WHERE rn = 1
)"""

_DOCUMENTS_CTE = _CURRENT_SENSORS_CTE + """,
documents AS (
  SELECT r.reading_id, r.ts_utc, c.farm AS farmId, c.device_id AS deviceId, c.crop
  FROM (SELECT DISTINCT * FROM readings) r JOIN current_sensors c ON r.sensor_id = c.sensor_id
)"""

LATEST_SENSOR_REGISTRY_SQL = "WITH" + _CURRENT_SENSORS_CTE + """
SELECT sensor_id, device_id, coalesce(farm, 'UNKNOWN_FARM') AS farm, crop, lat, lon, model, updated_at,
       registrations
FROM current_sensors
"""

RESOLVE_SENSOR_ALIASES_SQL = """
SELECT sensor_id, device_id,
       coalesce(upper(coalesce(nullif(trim(farm_id), ''), nullif(trim(farm_code), ''))), 'UNKNOWN_FARM') AS farm,
       crop, lat, lon, model, updated_at
FROM sensors
"""

MATCH_CROP_IGNORE_CASE_SQL = """
SELECT sensor_id, device_id, farm_id, farm_code, crop, lat, lon, model, updated_at
FROM sensors WHERE lower(crop) = lower('tomato')
"""

FIND_ORPHAN_READINGS_SQL = """
SELECT r.* FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
"""

SHARD_COUNTS_SQL = "WITH" + _DOCUMENTS_CTE + """
SELECT 'readings_' || coalesce(farmId, 'UNKNOWN_FARM') || '_' || strftime(ts_utc, '%Y-%m-%d') AS shard,
       count(*) AS count
FROM documents GROUP BY 1
"""

HASH_SHARD_COUNTS_SQL = "WITH" + _DOCUMENTS_CTE + """
SELECT (1 + (CASE WHEN deviceId IS NULL OR deviceId = '' THEN 0
                  ELSE list_sum(list_transform(string_split(deviceId, ''), lambda ch: unicode(ch))) END) % 4)::INTEGER
         AS shard,
       count(*) AS count
FROM documents GROUP BY 1
"""

MIGRATION_STATS_SQL = "WITH" + _DOCUMENTS_CTE + """
SELECT count(*) AS documents,
       count(DISTINCT 'readings_' || coalesce(farmId, 'UNKNOWN_FARM') || '_' || strftime(ts_utc, '%Y-%m-%d')) AS shards,
       count(DISTINCT farmId) AS farms,
       count(DISTINCT CAST(ts_utc AS DATE)) AS days,
       count(*)::DOUBLE / nullif(count(DISTINCT 'readings_' || coalesce(farmId, 'UNKNOWN_FARM') || '_'
                                       || strftime(ts_utc, '%Y-%m-%d')), 0) AS docs_per_shard
FROM documents
"""

SOIL_ALERT_ROWS_SQL = "WITH" + _CURRENT_SENSORS_CTE + """,
series AS (
  SELECT sensor_id, CAST(ts_utc AS DATE) AS day, avg(soil_moisture::DECIMAL(30, 10)) AS m, count(*) AS n
  FROM (SELECT DISTINCT * FROM readings)
  WHERE soil_moisture IS NOT NULL AND NOT isnan(soil_moisture)
  GROUP BY 1, 2
)
SELECT s.sensor_id::VARCHAR || '-' || strftime(s.day, '%Y-%m-%d') AS field_id, c.crop,
       round(s.m::DECIMAL(38, 10), 2)::DECIMAL(5, 2) AS avg_moisture, s.n::INTEGER AS readings, true AS alert
FROM series s LEFT JOIN current_sensors c ON s.sensor_id = c.sensor_id
WHERE s.m < 12
"""

DENORMALIZE_READINGS_SQL = "WITH" + _CURRENT_SENSORS_CTE + """
SELECT r.reading_id, r.sensor_id, r.ts_utc, r.soil_moisture, r.temp_c, r.battery_v, c.farm AS farmId,
       c.device_id AS deviceId, c.crop, {'lat': c.lat, 'lon': c.lon} AS gps
FROM readings r JOIN current_sensors c ON r.sensor_id = c.sensor_id
"""

DENORMALIZE_KEEP_ORPHANS_SQL = "WITH" + _CURRENT_SENSORS_CTE + """
SELECT r.reading_id, r.sensor_id, r.ts_utc, r.soil_moisture, r.temp_c, r.battery_v,
       CASE WHEN c.sensor_id IS NULL THEN 'Unknown' ELSE c.farm END AS farmId,
       CASE WHEN c.sensor_id IS NULL THEN 'SNS-' || r.sensor_id::VARCHAR ELSE c.device_id END AS deviceId,
       CASE WHEN c.sensor_id IS NULL THEN 'Unknown' ELSE c.crop END AS crop,
       CASE WHEN c.sensor_id IS NULL THEN NULL ELSE {'lat': c.lat, 'lon': c.lon} END AS gps,
       c.sensor_id IS NOT NULL AS matched
FROM readings r LEFT JOIN current_sensors c ON r.sensor_id = c.sensor_id
"""

FIND_READINGS_WHERE_SQL = "WITH" + _CURRENT_SENSORS_CTE + """
SELECT r.reading_id::VARCHAR AS _id, c.device_id AS deviceId, c.crop, r.ts_utc, {'lat': c.lat, 'lon': c.lon} AS gps
FROM (SELECT DISTINCT * FROM readings) r JOIN current_sensors c ON r.sensor_id = c.sensor_id
WHERE c.farm = 'FARM-001' AND c.crop IN ('Tomato', 'Almond') AND c.lat IS NOT NULL
"""
