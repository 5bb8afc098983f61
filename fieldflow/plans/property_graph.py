"""Jobs over the farm property graph (Farm -HAS_DEVICE-> Device
-GENERATES-> Reading) and its export into the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.jsontext import instant_text, number_text, object_text, string_text
from fieldflow.functions.times import parse_instant_lenient
from fieldflow.operators import graph
from fieldflow.operators.lake import ENVELOPE, wrap_for_lake
from fieldflow.plans.migration import latest_sensor_registry
from fieldflow.session import scratch_dir
from fieldflow.sources import keyed, tables

PATH_COLUMNS = ["farm_id", "farm_name", "device_id", "model", "reading_node", "ts", "soil_moisture", "temp_c"]
FARM_DEVICE_READING = ["Farm", "HAS_DEVICE", "Device", "GENERATES", "Reading"]


def nodes(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "graph_nodes", ["node_id", "labels", "props"])


def edges(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "graph_edges", ["src", "dst", "type", "props"])


def scan_graph_nodes(spark: SparkSession, base: str, label: str = "Device") -> DataFrame:
    """Nodes carrying ``label``."""
    return graph.scan_nodes(nodes(spark, base), label)


def graph_edge_triplets(spark: SparkSession, base: str, edge_type: str = "GENERATES") -> DataFrame:
    """Source, edge and target of every distinct edge of ``edge_type``."""
    return graph.edge_triplets(nodes(spark, base), edges(spark, base), edge_type)


def _after(prefix: str, c: Column) -> Column:
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def farm_paths(n: DataFrame, e: DataFrame) -> DataFrame:
    """One row per distinct farm-device-reading path with property fallbacks."""
    p = graph.match_path(n, e, FARM_DEVICE_READING)
    farm_id = F.coalesce(F.col("p0")["farmId"], _after("farm:", F.col("n0")))
    return p.select(
        farm_id.alias("farm_id"),
        F.coalesce(F.col("p0")["name"], farm_id).alias("farm_name"),
        F.coalesce(F.col("p1")["deviceId"], _after("device:", F.col("n1"))).alias("device_id"),
        F.coalesce(F.col("p1")["model"], F.lit("unknown")).alias("model"),
        F.col("n2").alias("reading_node"),
        parse_instant_lenient(F.col("p2")["ts"]).alias("ts"),
        F.trim(F.col("p2")["soilMoisture"]).try_cast("double").alias("soil_moisture"),
        F.trim(F.col("p2")["tempC"]).try_cast("double").alias("temp_c"),
    )


def match_graph_paths(spark: SparkSession, base: str) -> DataFrame:
    """Every farm-device-reading path, ordered by farm, device, time, reading."""
    return farm_paths(nodes(spark, base), edges(spark, base)).orderBy("farm_id", "device_id", "ts", "reading_node")


def count_graph_paths(spark: SparkSession, base: str) -> DataFrame:
    """Number of farm-device-reading paths."""
    return farm_paths(nodes(spark, base), edges(spark, base)).agg(F.count(F.lit(1)).alias("paths"))


def reachable_from_farms(spark: SparkSession, base: str, hops: int = 4) -> DataFrame:
    """All that hangs on each farm within a number of hops."""
    n = nodes(spark, base)
    farms = graph.scan_nodes(n, "Farm").select(F.col("node_id").alias("source"))
    found = graph.reachable(n, edges(spark, base), farms, hops)
    return found.join(n.select("node_id", "labels"), "node_id").select(
        F.col("source").alias("farm_node"), "node_id", "labels", "hops")


def path_documents(paths: DataFrame) -> DataFrame:
    """Each path as a tagged lake document keyed by its reading."""
    data = object_text([
        ("farm", object_text([("id", string_text(F.col("farm_id"))), ("name", string_text(F.col("farm_name")))])),
        ("device", object_text([("id", string_text(F.col("device_id"))), ("model", string_text(F.col("model")))])),
        ("reading", object_text([("id", string_text(F.col("reading_node"))), ("ts", instant_text(F.col("ts"), exact=True)),
                                 ("soil_moisture", number_text(F.col("soil_moisture"))),
                                 ("temp_c", number_text(F.col("temp_c")))])),
    ])
    keyed = paths.withColumn("_id", F.concat(F.lit("graph:"), F.col("farm_id"), F.lit("/"), F.col("device_id"),
                                             F.lit("/"), F.col("reading_node")))
    out = wrap_for_lake(keyed, source="graph", tags=["graph", "farm-device-reading"],
                        data_type="farm_device_reading", data=data)
    return out.select(*ENVELOPE)


def upsert_into_lake(docs: DataFrame, lake_path: str) -> DataFrame:
    """Insert new documents and replace those whose ``_id`` the lake already
    holds, which keep their first ingest time; a rerun changes nothing. The lake is
    partitioned by source and key bucket, and only touched buckets are
    rewritten."""
    def replace(current: DataFrame, new: DataFrame) -> DataFrame:
        first = current.select("_id", F.col("ingestedAt").alias("first"))
        fresh = new.join(first, "_id", "left").withColumn("ingestedAt", F.coalesce("first", "ingestedAt"))
        return current.join(new.select("_id"), "_id", "left_anti").unionByName(fresh.select(*ENVELOPE))

    return keyed.merge_into(lake_path, docs.select(*ENVELOPE), ["_id"], replace,
                            partition_by=["sourceDB"])


def export_graph_paths_to_lake(spark: SparkSession, base: str, lake_path: str | None = None) -> DataFrame:
    """Write every graph path into the lake, idempotently by ``_id``."""
    path = lake_path or scratch_dir(spark, "graph-lake")
    docs = path_documents(farm_paths(nodes(spark, base), edges(spark, base)))
    return upsert_into_lake(docs, path).filter(F.col("sourceDB") == "graph")


def registry_elements(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Device nodes and HAS_DEVICE edges implied by the current registry."""
    device = F.concat(F.lit("SNS-"), F.col("sensor_id").cast("string"))
    props = F.map_from_entries(F.filter(F.array(
        F.struct(F.lit("deviceId").alias("k"), device.alias("v")),
        F.struct(F.lit("model").alias("k"), F.col("model").alias("v")),
        F.struct(F.lit("crop").alias("k"), F.col("crop").alias("v")),
    ), lambda kv: kv["v"].isNotNull()))
    new_nodes = registry.select(F.concat(F.lit("device:"), device).alias("node_id"),
                                F.array(F.lit("Device")).alias("labels"), props.alias("props"))
    new_edges = registry.select(F.concat(F.lit("farm:"), F.col("farm")).alias("src"),
                                F.concat(F.lit("device:"), device).alias("dst"),
                                F.lit("HAS_DEVICE").alias("type"),
                                F.lit(None).cast("map<string,string>").alias("props"))
    return new_nodes, new_edges


def merge_graph_updates(spark: SparkSession, base: str) -> DataFrame:
    """Upsert device nodes and farm links from the current registry."""
    new_nodes, new_edges = registry_elements(latest_sensor_registry(spark, base))
    n, e = graph.merge_graph(nodes(spark, base), edges(spark, base), new_nodes, new_edges)
    return graph.graph_as_set(n, e)


def detach_delete_label(spark: SparkSession, base: str, label: str = "Reading") -> DataFrame:
    """The graph left after removing ``label`` nodes and their edges."""
    n, e = graph.detach_delete(nodes(spark, base), edges(spark, base), label)
    return graph.graph_as_set(n, e)


# --- the same results stated as DuckDB SQL (tables registered as views) ------

_PATHS_CTE = """
edges_distinct AS (SELECT DISTINCT ON (src, type, dst) * FROM graph_edges),
paths AS (
  SELECT f.node_id AS n0, f.props AS p0, d.node_id AS n1, d.props AS p1, r.node_id AS n2, r.props AS p2
  FROM graph_nodes f
  JOIN edges_distinct h ON h.src = f.node_id AND h.type = 'HAS_DEVICE'
  JOIN graph_nodes d ON d.node_id = h.dst
  JOIN edges_distinct g ON g.src = d.node_id AND g.type = 'GENERATES'
  JOIN graph_nodes r ON r.node_id = g.dst
  WHERE list_contains(f.labels, 'Farm') AND list_contains(d.labels, 'Device') AND list_contains(r.labels, 'Reading')
)"""

COUNT_GRAPH_PATHS_SQL = "WITH" + _PATHS_CTE + " SELECT count(*) AS paths FROM paths"

MATCH_GRAPH_PATHS_SQL = "WITH" + _PATHS_CTE + """
SELECT coalesce(p0['farmId'], CASE WHEN starts_with(n0, 'farm:') THEN n0[6:] ELSE n0 END) AS farm_id,
       coalesce(p0['name'], p0['farmId'], CASE WHEN starts_with(n0, 'farm:') THEN n0[6:] ELSE n0 END) AS farm_name,
       coalesce(p1['deviceId'], CASE WHEN starts_with(n1, 'device:') THEN n1[8:] ELSE n1 END) AS device_id,
       coalesce(p1['model'], 'unknown') AS model, n2 AS reading_node,
       try_cast(p2['ts'] AS TIMESTAMPTZ) AS ts, try_cast(trim(p2['soilMoisture']) AS DOUBLE) AS soil_moisture,
       try_cast(trim(p2['tempC']) AS DOUBLE) AS temp_c
FROM paths
"""

SCAN_GRAPH_NODES_SQL = """
SELECT node_id, labels, props FROM graph_nodes WHERE list_contains(labels, 'Device')
"""

GRAPH_EDGE_TRIPLETS_SQL = """
SELECT e.src, s.labels AS src_labels, e.type, e.props AS edge_props, e.dst, d.labels AS dst_labels
FROM (SELECT DISTINCT ON (src, type, dst) * FROM graph_edges WHERE type = 'GENERATES') e
JOIN graph_nodes s ON s.node_id = e.src
JOIN graph_nodes d ON d.node_id = e.dst
"""
