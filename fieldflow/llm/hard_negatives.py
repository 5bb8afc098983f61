"""Hard negatives: rows of another label that lie almost as near to an anchor
as its positives do.

Vectors are compared by inner product. With one more component that brings all
rows to the same length, the inner product becomes a distance: a window of
scores is a ring around the anchor, and the triangle inequality holds.

The index is a multiway hyperplane tree. A node has several split points, and
each row belongs to the nearest one's subtree. For each split point and each
subtree beside it, the node stores the range of distances between them, over
all rows of the table. A search leaves out every subtree whose range cannot meet
its ring; in the leaves that remain it compares all rows, so results are exact.

The split points come from at most ``sample`` rows (a stated bound, chosen by
a hash of the id), which also serve as first candidates that narrow the rings.
Leaves with many rows, such as copies of one vector, are cut into blocks, and
many anchors likewise; each pair of blocks is one small task.

Components are rounded down to 1 / ``scale``, so that scores are whole numbers.
Defined results: rows with a null id, label or vector, or with a null or
non-finite component take no part; shorter vectors count as padded with zeros;
of rows that share an id, the smallest by label and vector counts; ties go to the smaller id; an anchor without
positives or negatives has no rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.llm.neighbours import matrix
from fieldflow.llm.storage import stored

SPLITS, LEAF_POINTS = 8, 400
BLOCK_ROWS, BLOCK_ANCHORS = 5_000, 1_000
SLACK = 1e-6  # for rounding, as a share of the rows' length


@dataclass
class Node:
    """``points``: the split points. ``below``: for each, the number of the node
    under it, or -1 - n for leaf n. ``near`` and ``far``: the range of distances
    from each split point (row) to the rows of each subtree (column)."""

    points: np.ndarray
    below: list[int]
    near: np.ndarray = field(init=False)
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        shape = (len(self.points), len(self.points))
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)


@dataclass
class Tree:
    nodes: list[Node]
    leaves: int
    slack: float


@dataclass
class Index:
    """The tree, the length that all rows are brought to (squared), and the sample."""

    tree: Tree
    width: int
    square: float
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def whole(column: pa.Array | pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    return np.floor(scale * matrix(column, width))


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more component, so that each has the squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(axis=1), 0))])


def grow(vectors: np.ndarray, square: float) -> Tree:
    """Split points that lie far from each other, until few rows are left under
    each. They are chosen among the first few rows of a node, so that outliers
    do not make subtrees of their own."""
    tree, open_sets = Tree([], 0, SLACK * (1 + square ** 0.5)), [(np.arange(len(vectors)), None, 0)]
    while open_sets:
        rows, parent, place = open_sets.pop()
        pool = vectors[rows[:4 * SPLITS]]
        chosen, nearest = [0], np.full(len(pool), np.inf)
        while len(rows) > LEAF_POINTS and len(chosen) <= SPLITS:
            nearest = np.minimum(nearest, distances(pool, pool[chosen[-1:]])[:, 0])
            if nearest.max() <= tree.slack:
                break
            chosen.append(int(nearest.argmax()))
        if len(chosen) < 3 and parent is not None:
            tree.nodes[parent].below[place] = -1 - tree.leaves
            tree.leaves += 1
            continue
        # The first point only starts the search for far ones, unless there is nothing else.
        points = vectors[rows[chosen[1:] or chosen]]
        tree.nodes.append(Node(points, [0] * len(points)))
        if parent is not None:
            tree.nodes[parent].below[place] = len(tree.nodes) - 1
        side = distances(vectors[rows], points).argmin(axis=1)
        open_sets += [(rows[side == k], len(tree.nodes) - 1, k) for k in range(len(points))]
    return tree


def descend(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each row; widens the ranges of the tree by these rows."""
    leaf, at = np.zeros(len(vectors), dtype=np.int32), {0: np.arange(len(vectors))}
    for number, node in enumerate(tree.nodes):
        rows = at.pop(number, np.zeros(0, dtype=np.int64))
        if not len(rows):
            continue
        gaps = distances(vectors[rows], node.points)
        side = gaps.argmin(axis=1)
        for k, below in enumerate(node.below):
            mine = side == k
            if mine.any():
                node.near[:, k] = np.minimum(node.near[:, k], gaps[mine].min(axis=0))
                node.far[:, k] = np.maximum(node.far[:, k], gaps[mine].max(axis=0))
                if below < 0:
                    leaf[rows[mine]] = -1 - below
                else:
                    at[below] = rows[mine]
    return leaf


def reachable(tree: Tree, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which leaves (columns) may hold rows whose distance from an anchor (row)
    lies in its ring from ``least`` to ``most``."""
    found, at = np.zeros((len(anchors), tree.leaves), dtype=bool), {0: np.arange(len(anchors))}
    for number, node in enumerate(tree.nodes):
        rows = at.pop(number, np.zeros(0, dtype=np.int64))
        if not len(rows):
            continue
        gaps = distances(anchors[rows], node.points)[:, :, None]
        nearest = np.maximum(node.near - gaps, gaps - node.far).max(axis=1)
        farthest = (node.far + gaps).min(axis=1)
        meets = (nearest <= most[rows, None] + tree.slack) & (farthest >= least[rows, None] - tree.slack)
        for k, below in enumerate(node.below):
            mine = rows[meets[:, k]]
            if below < 0:
                found[mine, -1 - below] = True
            elif len(mine):
                at[below] = mine
    return found


def _usable(vectors: DataFrame, label_col: str, vector_col: str, is_anchor: Column) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"), finite.alias("finite"))
    whole = rows.filter("vec_id IS NOT NULL AND row.label IS NOT NULL AND finite")
    return whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def build_index(rows: DataFrame, sample: int, scale: int) -> Index:
    """A tree over a sample of ``rows``, without the ranges."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(scale * x.cast("double")), F.lit(2.0)))
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "label", "vector").toArrow()
    vectors = whole(chosen["vector"], width or 0, scale)
    longest = float(longest or 0)
    tree = grow(lengthened(vectors, longest), longest) if len(vectors) else Tree([], 0, 0.0)
    return Index(tree, width or 0, longest,
                 chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), vectors)


def _place(rows: DataFrame, index: Index, scale: int) -> DataFrame:
    """``rows`` with the leaf of each, stored; fills in the ranges of the index."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("int")
    def leaf_of(column: pa.Array) -> pa.Array:
        return pa.array(descend(shared.value.tree, lengthened(whole(column, index_width, scale), square)))

    index_width, square = index.width, index.square
    placed = stored(rows.withColumn("leaf", leaf_of("vector")), "placed-vectors")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = replace(shared.value.tree, nodes=[Node(node.points, node.below) for node in shared.value.tree.nodes])
        for batch in batches:
            descend(tree, lengthened(whole(batch["vector"], index_width, scale), square))
        near, far = (np.concatenate([getattr(node, side).ravel() for node in tree.nodes]) for side in ("near", "far"))
        yield pa.record_batch({"place": np.arange(len(near)), "near": near, "far": far})

    # One row per pair of split points, whatever the size of the table.
    found = placed.select("vector").mapInArrow(ranges, "place long, near double, far double").groupBy("place").agg(
        F.min("near").alias("near"), F.max("far").alias("far")).orderBy("place").toArrow()
    start = 0
    for node in index.tree.nodes:
        end = start + node.near.size
        node.near, node.far = (found[side].to_numpy()[start:end].reshape(node.near.shape) for side in ("near", "far"))
        start = end
    return placed


def _best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """The first ``k`` of the fitting rows with ``low <= 100 * score <= high``."""
    near = np.flatnonzero(fits & (100 * scores >= low) & (100 * scores <= high))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search(anchors: DataFrame, placed: DataFrame, index: Index, same: bool, k: int, scale: int) -> DataFrame:
    """For each of the anchors' ``windows`` (slot, low, high: hundredfold
    scores), the ``k`` highest scores in it among rows of the ``same`` label or
    of others: anchor_id, slot, rank, vec_id, score."""
    shared = anchors.sparkSession.sparkContext.broadcast(index)
    window = pa.struct([("slot", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Narrow the windows by the sample's rows and find the leaves they can reach."""
        index = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                asked = whole(part["vector"], index.width, scale)
                leaves, narrowed = [], []
                long = np.column_stack([asked, np.zeros(len(asked))])
                size = (asked * asked).sum(axis=1) + index.square
                for row, scores in enumerate(asked @ index.vectors.T):
                    fits = ((index.labels == part["label"][row].as_py()) == same) & (index.ids != part["anchor_id"][row].as_py())
                    mine = part["windows"][row].as_py()
                    for each in mine:
                        known = _best(scores, index.ids, fits, each["low"], each["high"], k)
                        if len(known) == k:
                            each["low"] = max(each["low"], 100 * scores[known[-1]])
                    narrowed.append(mine)
                    low, high = (np.array([each[side] for each in mine]) / 100 for side in ("low", "high"))
                    least, most = (np.sqrt(np.maximum(size[row] - 2 * bound, 0)) for bound in (high, low))
                    met = reachable(index.tree, np.repeat(long[row:row + 1], len(mine), axis=0), least, most)
                    leaves.append(np.flatnonzero(met.any(axis=0)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["anchor_id"], part["label"], part["vector"], pa.array(narrowed, pa.list_(window)),
                     pa.array(leaves, pa.list_(pa.int32()))],
                    names=["anchor_id", "label", "vector", "windows", "leaves"])

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        if asked.num_rows and rows.num_rows:
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors = whole(rows["vector"], shared.value.width, scale)
            names, wanted, windows = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), asked["windows"].to_pylist()
            queries = whole(asked["vector"], shared.value.width, scale)
            for start in range(0, len(queries), 256):
                for row, scores in enumerate(queries[start:start + 256] @ vectors.T, start):
                    fits = ((labels == wanted[row]) == same) & (ids != names[row])
                    for each in windows[row]:
                        top = _best(scores, ids, fits, each["low"], each["high"], k)
                        found["anchor_id"].append(np.full(len(top), names[row]))
                        found["slot"].append(np.full(len(top), each["slot"]))
                        found["vec_id"].append(ids[top])
                        found["score"].append(scores[top].astype(np.int64))
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts])) for name, parts in found.items()})

    kind = dict(anchors.dtypes)["vector"]
    routed = stored(anchors.select("anchor_id", "label", "vector", "windows").mapInArrow(
        route, f"anchor_id long, label long, vector {kind}, "
               "windows array<struct<slot:long,low:double,high:double>>, leaves array<int>"), "searches")
    asks = routed.withColumn("leaf", F.explode("leaves")).drop("leaves")

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # At most one row per leaf of the tree.
    counts = F.broadcast(blocks(placed, BLOCK_ROWS, "blocks").join(blocks(asks, BLOCK_ANCHORS, "turns"), "leaf"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one(id_col: str, count: str) -> Column:
        return F.pmod(F.xxhash64(id_col), count).cast("int")

    cell = ["leaf", "block", "turn"]
    left = asks.join(counts, "leaf").withColumn("turn", one("anchor_id", "turns")).withColumn("block", every("blocks"))
    right = placed.join(counts, "leaf").withColumn("block", one("vec_id", "blocks")).withColumn("turn", every("turns"))
    found = left.select(*cell, "anchor_id", "label", "vector", "windows").groupBy(cell).cogroup(
        right.select(*cell, "vec_id", "label", "vector").groupBy(cell)).applyInArrow(
        compare, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         label_col: str = "label", vector_col: str = "embedding", scale: int = 256, sample: int = 10_000) -> DataFrame:
    """For each row of ``vectors`` (vec_id, label, vector) that ``is_anchor``
    selects and each of its nearest ``positives`` of the same label, the nearest
    ``negatives`` of other labels that score no more than the positive and at
    least ``percent`` of it."""
    rows = stored(_usable(vectors, label_col, vector_col, is_anchor), "usable-vectors")
    index = build_index(rows, sample, scale)
    if not index.tree.nodes:
        return rows.selectExpr("vec_id AS anchor_id", "vec_id AS positive_id", "1 AS rank", "vec_id AS negative_id",
                               "vec_id AS positive_score", "vec_id AS negative_score")
    placed = _place(rows, index, scale)
    anchors = placed.filter("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("slot"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(search(anchors.withColumn("windows", everything), placed, index, True, positives, scale).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("slot"), (percent * F.col("positive_score")).cast("double").alias("low"),
        (100 * F.col("positive_score")).cast("double").alias("high"))).alias("windows"))
    found = search(anchors.join(windows, "anchor_id"), placed, index, False, negatives, scale)
    return found.select("anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
