"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each vertex ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to (id, component): the smallest id reachable, for
    every id that has an edge to another.

    Alternates large and small stars: each vertex links its larger, then its
    smaller neighbours to the smallest one it knows. Edges never grow in
    number, and after a few rounds every component is a star. The smallest
    neighbour comes from a partial aggregate and is joined back, so a vertex
    with very many edges is split like any skewed join key.
    """
    def settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(edges.filter("a <> b").distinct(), "edges")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every edge leads from the larger to the smaller id.
    edges, mark = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large, _ = settle(large)
        linked = large.join(_to_smallest(large), "a")
        small = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            linked.select("a", F.col("least").alias("b")))
        edges, now = settle(small)
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
