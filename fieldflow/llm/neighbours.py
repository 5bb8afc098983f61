"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a sample of vectors is cut into parts of equal size so
that few edges cross. A small softmax classifier learns which part a vector
belongs to. It puts every vector of the table into its most probable part and
sends each query to as many parts as it takes to find ``recall`` of the sample's
true neighbours. There the query meets all vectors, and the best ones are ranked
by their exact inner product.

A classifier is fitted on at most ``sample`` vectors (a stated bound, chosen by
a hash of the id). In a large table, parts that hold more than that are cut
again, each by a classifier of its own, so that the number of parts grows with
the table and a query still meets few vectors. Parts that stay large, such as
copies of one vector, are cut into blocks, and many queries likewise; each pair
of blocks is one small task.

Defined results: rows with a null id, and vectors that are null, zero, empty or
hold null or non-finite components take no part; shorter vectors count as padded with zeros; ties go to
the smaller id; a query with fewer candidates gets all of them in the parts it
visits; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.llm.storage import stored
from fieldflow.sources.tables import read_table

PART_ROWS, BLOCK_ROWS, NEIGHBOURS, PASSES = 400, 5_000, 20, 12


@dataclass
class Router:
    """Softmax weights (a column per part, the last row is the bias) and how
    many parts a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, padded with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k rows of largest inner product for each row, itself excluded."""
    near = []
    for start in range(0, len(vectors), 512):
        score = vectors[start:start + 512] @ vectors.T
        score[np.arange(len(score)), np.arange(start, start + len(score))] = -np.inf
        near.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for each vertex, by repeated greedy passes: a vertex joins the
    part that holds most of its neighbours, discounted by how full it is."""
    rows, room = len(graph), 1.1 * len(graph) / parts
    linked = [set(near) for near in graph.tolist()]
    for vertex, near in enumerate(graph.tolist()):
        for other in near:
            linked[other].add(vertex)
    linked = [np.fromiter(near, dtype=np.int64) for near in linked]
    part, size = np.full(rows, -1), np.zeros(parts)
    for _ in range(PASSES):
        for vertex in range(rows):
            if part[vertex] >= 0:
                size[part[vertex]] -= 1
            held = part[linked[vertex]]
            gain = (np.bincount(held[held >= 0], minlength=parts) + 1e-3) * (1 - size / room)
            part[vertex] = gain.argmax()
            size[part[vertex]] += 1
    return part


def fit(vectors: np.ndarray, parts: int, recall: float) -> Router:
    k = min(NEIGHBOURS, len(vectors) - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, k)
    part = balanced_parts(graph, parts)
    inputs = np.append(vectors, np.ones((len(vectors), 1)), axis=1)
    target = np.eye(parts)[part]
    weights, speed, square = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, 301):
        score = inputs @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        slope = inputs.T @ (target - chance / chance.sum(axis=1, keepdims=True)) / len(inputs) - 1e-5 * weights
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights += 0.2 * speed / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    router = Router(weights, parts)
    order = router.order(vectors)
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, order[:, 0][graph], axis=1).ravel())
    router.visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return router


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def train(vectors: DataFrame, width: int, sample: int, recall: float) -> DataFrame:
    """A router for each part of ``vectors`` (part, rows, vec_id, vector), where
    ``rows`` is the number of vectors of the part: part, weights, visits."""
    def run(rows: pa.Table) -> pa.Table:
        router = fit(matrix(rows["vector"], width), max(1, rows.num_rows // PART_ROWS), recall)
        return pa.table({"part": rows["part"][:1], "weights": pa.array([router.weights.ravel()], pa.list_(pa.float64())),
                         "visits": pa.array([router.visits], pa.int32())})

    # The first filter leaves about twice the sample, so that little is sorted.
    draw = F.xxhash64("vec_id", "part")
    order = Window.partitionBy("part").orderBy(draw, "vec_id")
    chosen = vectors.filter(F.pmod(draw, "rows") < 2 * sample).withColumn("place", F.row_number().over(order))
    return chosen.filter(F.col("place") <= sample).select("part", "vector").groupBy("part").applyInArrow(
        run, "part long, weights array<double>, visits int")


def _router(weights: list[float], visits: int, width: int) -> Router:
    return Router(np.array(weights).reshape(width + 1, -1), visits)


def _sizes(entries: DataFrame) -> DataFrame:
    """Vectors and queries of each part, and the blocks they are cut into."""
    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / BLOCK_ROWS).cast("int")

    return entries.groupBy("part").agg(F.count_if("home").alias("rows"), F.count_if("asks").alias("queries")) \
                  .withColumn("blocks", blocks("rows")).withColumn("rounds", blocks("queries"))


def _cut_again(entries: DataFrame, width: int, sample: int, recall: float) -> DataFrame:
    """``entries`` with parts of more than ``sample`` vectors cut into smaller ones."""
    large = stored(_sizes(entries).filter(F.col("rows") > sample).select(
        "part", "rows", F.ceil((F.col("rows") + F.col("queries")) / BLOCK_ROWS).cast("int").alias("blocks")), "large-parts")
    inside = entries.join(large, "part")
    routers = stored(train(inside.filter("home"), width, sample, recall), "routers")

    def route(rows: pa.Table, model: pa.Table) -> pa.Table:
        # A part of rows that all share an id can be without a sample; it stays whole.
        if not rows.num_rows or not model.num_rows:
            return rows.select(columns)
        router = _router(model["weights"][0].as_py(), model["visits"][0].as_py(), width)
        order = router.order(matrix(rows["vector"], width))[:, :router.visits]
        taken = np.where(rows["asks"].to_numpy(), order.shape[1], 1)
        row = np.repeat(np.arange(len(order)), taken)
        place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
        found = rows.take(pa.array(row))
        part = found["part"].to_numpy() * (sample // PART_ROWS + 1) + 1 + order[row, place]
        return pa.table({"vec_id": found["vec_id"], "vector": found["vector"], "asks": found["asks"],
                         "home": pa.array(found["home"].to_numpy() & (place == 0)), "part": pa.array(part, pa.int64())})

    columns = ["vec_id", "vector", "asks", "home", "part"]
    rows = inside.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).select(*columns, "block")
    models = routers.join(large, "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    smaller = rows.groupBy("part", "block").cogroup(
        models.select("part", "block", "weights", "visits").groupBy("part", "block")).applyInArrow(
        route, "vec_id long, vector array<double>, asks boolean, home boolean, part long")
    return stored(entries.join(large, "part", "left_anti").select(columns).unionByName(smaller), "vectors")


def divided(vectors: DataFrame, width: int, rows: int, sample: int, recall: float) -> DataFrame:
    """A row for each part of a vector (vec_id, vector, asks): its home, and
    all that it visits if it asks."""
    # Each further level multiplies the number of parts.
    levels = 1 + int(np.log(max(1, rows / sample)) / np.log(max(2, sample // PART_ROWS)))
    recall **= 1 / levels
    root = vectors.withColumn("part", F.lit(0).cast("long")).withColumn("rows", F.lit(rows))
    fitted = train(root, width, sample, recall).first()
    router = vectors.sparkSession.sparkContext.broadcast(
        _router(fitted["weights"], fitted["visits"], width) if fitted else Router(np.zeros((width + 1, 1)), 1))

    @F.arrow_udf("array<long>")
    def route(column: pa.Array) -> pa.Array:
        order = router.value.order(matrix(column, width))[:, :router.value.visits] + 1
        return pa.array(list(order), pa.list_(pa.int64()))

    placed = stored(vectors.withColumn("parts", route("vector")), "vectors")
    entries = placed.select("vec_id", "vector", "asks", F.posexplode(
        F.when(F.col("asks"), F.col("parts")).otherwise(F.slice("parts", 1, 1))).alias("place", "part")) \
        .withColumn("home", F.col("place") == 0).drop("place")
    for _ in range(levels - 1):
        entries = _cut_again(entries, width, sample, recall)
    return entries


def _best(k: int, width: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            ids = candidates["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], matrix(candidates["vector"], width)[order]
            asked, names = matrix(queries["query"], width), queries["query_id"].to_numpy()
            for start in range(0, len(asked), 256):
                rough = asked[start:start + 256] @ rows.T
                for query, name, scores in zip(asked[start:], names[start:], rough):
                    scores[ids == name] = -np.inf
                    last = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    near = np.flatnonzero((scores >= last - 1e-9 * (1 + abs(last))) & (scores > -np.inf)
                                          if last > -np.inf else scores > -np.inf)
                    # Summed the same way for each row, so that equal vectors tie exactly.
                    exact = (rows[near] * query).sum(axis=1)
                    top = np.argsort(-exact, kind="stable")[:k]
                    found["query_id"].append(np.full(len(top), name))
                    found["vec_id"].append(ids[near[top]])
                    found["score"].append(exact[top])
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, dtype), *found[name]]))
                         for name, dtype in (("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64))})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = 10_000, recall: float = 0.97) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query``
    selects, its ``k`` nearest other rows: query_id, rank, vec_id, score."""
    usable = vectors.filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    width, rows = usable.agg(F.max(F.size("vector")), F.count("*")).first()
    if not rows:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    entries = divided(usable, width, rows, sample, recall)
    # A part's vectors are copied once for every block of its own queries.
    cut = entries.join(_sizes(entries).filter("rows > 0 AND queries > 0").select("part", "blocks", "rounds"), "part")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    candidates = cut.filter("home").withColumn("block", dealt("blocks")).withColumn("round", each("rounds"))
    queries = cut.filter("asks").withColumn("block", each("blocks")).withColumn("round", dealt("rounds"))
    cell = ["part", "block", "round"]
    # Columns of its own tell the queries' side of the join from the other.
    asked = queries.select(*(F.col(name).alias(name) for name in cell), F.col("vec_id").alias("query_id"),
                           F.col("vector").alias("query"))
    best = asked.groupBy(cell).cogroup(candidates.select(*cell, "vec_id", "vector").groupBy(cell)).applyInArrow(
        _best(k, width), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, base, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, F.col("vec_id") % 20 == 0)
