"""The combined lake: migrated relational documents, accepted API readings
and graph paths in one tagged envelope, partitioned by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.times import parse_instant_lenient
from fieldflow.operators.conform import flatten_documents
from fieldflow.operators.lake import ENVELOPE, union_sources, write_lake
from fieldflow.plans import migration, property_graph, sensor_api
from fieldflow.session import scratch_dir
from fieldflow.sources.sinks import load_table

# What the three kinds of document bodies hold of a reading.
BODY_SCHEMA = """farmId string, deviceId string, ts_utc string, timestamp string, soil_moisture double, temp_c double,
    sensor struct<moisture: double, tempC: double>, farm struct<id: string>, device struct<id: string>,
    reading struct<ts: string, soil_moisture: double, temp_c: double>"""
# A body has only one of each row's fields.
FLAT_FIELDS = {
    "farm_id": ["farmId", "farm.id"],
    "device_id": ["deviceId", "device.id"],
    "ts": ["ts_utc", "timestamp", "reading.ts"],
    "soil_moisture": ["soil_moisture", "sensor.moisture", "reading.soil_moisture"],
    "temp_c": ["temp_c", "sensor.tempC", "reading.temp_c"],
}
FILL = {"farm_id": "", "device_id": "", "soil_moisture": 0.0, "temp_c": 0.0}


def relational_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = migration.migrate_sensor_documents(spark, base)
    body = F.to_json(F.struct(*migration.DOC_FIELDS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return docs.select(F.lit("sql").alias("sourceDB"), "_id", F.lit("reading").alias("dataType"),
                       body.alias("data"))


def build_lake(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Bag union of the three sources, written partitioned by source and read
    back; nothing is deduplicated."""
    path = out_path or scratch_dir(spark, "lake")
    graph_docs = property_graph.path_documents(property_graph.farm_paths(
        property_graph.nodes(spark, base), property_graph.edges(spark, base)))
    lake = union_sources(relational_documents(spark, base), sensor_api.wrap_for_lake(spark, base), graph_docs)
    write_lake(lake.select(*ENVELOPE), path, mode="overwrite")
    return spark.read.parquet(path).select(*ENVELOPE)


def flat_readings(lake: DataFrame) -> DataFrame:
    """One flat row per lake document. The warehouse takes no missing values:
    null and NaN numbers become 0 and null texts empty; only ``ts`` may be null."""
    parsed = lake.select("sourceDB", "_id", F.from_json("data", BODY_SCHEMA).alias("body"))
    fields = {name: F.coalesce(*[F.col(f"body.{path}") for path in paths]) for name, paths in FLAT_FIELDS.items()}
    fields["ts"] = parse_instant_lenient(fields["ts"])
    return flatten_documents(parsed, {"sourceDB": "sourceDB", "_id": "_id", **fields}, FILL)


def load_lake_readings(spark: SparkSession, base: str, lake_path: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Load all readings of the lake at ``lake_path`` (or of a new one, built
    from the tables) into a flat warehouse table, which each load replaces.
    Load time and rows are appended to ``<out_path>-log``."""
    path = out_path or scratch_dir(spark, "lake-readings")
    lake = spark.read.parquet(lake_path) if lake_path else build_lake(spark, base)
    flat = flat_readings(lake)
    load_table(flat, path, partition_by=["sourceDB"], log_path=f"{path}-log", table="lake_readings",
               clustered=True)
    return spark.read.parquet(path).select(*flat.columns)
