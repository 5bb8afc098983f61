"""Property-graph operators over ``nodes(node_id, labels, props)`` and
``edges(src, dst, type, props)`` DataFrames.

Patterns have a fixed length, so each is a chain of equi-joins. Edges are
made distinct on (src, type, dst) first; repeated identical edges count
once. Paths of any length up to a limit are followed hop by hop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.sources.scratch import stored


def scan_nodes(nodes: DataFrame, label: str) -> DataFrame:
    """Nodes whose labels contain ``label`` (case-sensitive)."""
    return nodes.filter(F.array_contains("labels", label))


def distinct_edges(edges: DataFrame, edge_type: str | None = None) -> DataFrame:
    """One edge per (src, type, dst), optionally of one exact type."""
    e = edges if edge_type is None else edges.filter(F.col("type") == edge_type)
    return e.dropDuplicates(["src", "type", "dst"])


def edge_triplets(nodes: DataFrame, edges: DataFrame, edge_type: str) -> DataFrame:
    """Source node, edge and target node for every distinct edge of a type
    whose both ends exist."""
    e = distinct_edges(edges, edge_type)
    src = nodes.select(F.col("node_id").alias("src"), F.col("labels").alias("src_labels"))
    dst = nodes.select(F.col("node_id").alias("dst"), F.col("labels").alias("dst_labels"))
    return (e.join(src, "src").join(dst, "dst")
             .select("src", "src_labels", "type", F.col("props").alias("edge_props"), "dst", "dst_labels"))


def match_path(nodes: DataFrame, edges: DataFrame, pattern: Sequence[str]) -> DataFrame:
    """Rows of node ids for a fixed pattern ``[label0, type0, label1, type1,
    label2, ...]``: columns ``n0, n1, ...`` (node ids) and ``p0, p1, ...``
    (their props). Joins run from the last hop backwards so the large
    reading side meets the small farm-device side last."""
    labels = pattern[0::2]
    types = pattern[1::2]
    steps = []
    for i, t in enumerate(types):
        steps.append(distinct_edges(edges, t).select(F.col("src").alias(f"n{i}"), F.col("dst").alias(f"n{i + 1}")))
    labelled = [scan_nodes(nodes, lab).select(F.col("node_id").alias(f"n{i}"), F.col("props").alias(f"p{i}"))
                for i, lab in enumerate(labels)]
    path = steps[-1].join(labelled[-1], f"n{len(types)}")
    for i in range(len(types) - 1, -1, -1):
        path = path.join(labelled[i], f"n{i}")
        if i > 0:
            path = path.join(steps[i - 1], f"n{i}")
    return path


def reachable(nodes: DataFrame, edges: DataFrame, sources: DataFrame, hops: int) -> DataFrame:
    """Every node that can be reached from each of the ``sources`` (source) over
    1 to ``hops`` edges of any type: source, node_id and the fewest ``hops``.
    The source itself is not listed. Edges lead from src to dst; those with an
    end that is no node are ignored.

    Each hop starts only from nodes that the hop before reached first, and is
    stored, so nothing is followed twice.
    """
    ids = nodes.select("node_id")
    links = stored(edges.select("src", "dst").filter("src <> dst").distinct()
                        .join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
                        .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"), "links")
    frontier = sources.select("source", F.col("source").alias("node_id"), F.lit(0).alias("hops")).distinct()
    seen = frontier
    for hop in range(1, hops + 1):
        following = frontier.select("source", F.col("node_id").alias("src")).join(links, "src").select(
            "source", F.col("dst").alias("node_id")).distinct()
        frontier = stored(following.join(seen, ["source", "node_id"], "left_anti").withColumn("hops", F.lit(hop)), "frontier")
        if frontier.isEmpty():
            break
        seen = seen.unionByName(frontier)
    return seen.filter("hops > 0")


def merge_graph(nodes: DataFrame, edges: DataFrame, new_nodes: DataFrame, new_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Idempotent upsert: nodes by id (labels are the old ones plus new ones
    not present; props are the old map with new keys overwriting); an edge
    is added once, only if absent and both ends exist."""
    n = new_nodes.select("node_id", F.col("labels").alias("_nl"), F.col("props").alias("_np"))
    joined = nodes.join(n, "node_id", "full_outer")
    labels = F.when(F.col("labels").isNull(), F.col("_nl")).when(F.col("_nl").isNull(), F.col("labels")) \
              .otherwise(F.array_union("labels", "_nl"))
    props = (F.when(F.col("props").isNull(), F.col("_np")).when(F.col("_np").isNull(), F.col("props"))
             .otherwise(F.map_zip_with("props", "_np", lambda k, old, new: F.coalesce(new, old))))
    merged_nodes = joined.select("node_id", labels.alias("labels"), props.alias("props"))
    ids = merged_nodes.select("node_id")
    candidate = (new_edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
                          .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
                          .join(edges.select("src", "type", "dst"), ["src", "type", "dst"], "left_anti"))
    merged_edges = distinct_edges(edges).unionByName(distinct_edges(candidate).select(*edges.columns))
    return merged_nodes, merged_edges


def detach_delete(nodes: DataFrame, edges: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Remove nodes with ``label`` and every edge touching them; edges to
    nodes that never existed stay."""
    gone = scan_nodes(nodes, label).select("node_id")
    kept_nodes = nodes.join(gone, "node_id", "left_anti")
    kept_edges = (edges.join(gone.withColumnRenamed("node_id", "src"), "src", "left_anti")
                       .join(gone.withColumnRenamed("node_id", "dst"), "dst", "left_anti"))
    return kept_nodes, kept_edges


def graph_as_set(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes and distinct edges as one set of ``(element, id, labels, props)``."""
    n = nodes.select(F.lit("node").alias("element"), F.col("node_id").alias("id"), "labels", "props")
    e = distinct_edges(edges).select(F.lit("edge").alias("element"),
                                     F.concat_ws("|", "src", "type", "dst").alias("id"),
                                     F.lit(None).cast("array<string>").alias("labels"), "props")
    return n.unionByName(e)
