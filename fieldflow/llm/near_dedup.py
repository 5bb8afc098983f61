"""Near-duplicate documents by SetSketch signatures, verified on full sets.

A document's set holds its distinct runs of words. Each set is sketched by
``REGISTERS`` registers: the minimum of one hash over the set, as an
exponential variable, on an exponentially spaced scale cut to 16 bits. The
sketch of a union is the larger value of each register, and two registers are
equal with the sets' Jaccard similarity as probability.

1. Documents with equal sets form a class, of which one member goes on.
2. Runs of ``BAND`` registers are buckets; classes that share one, directly
   or through others, form a group. A pair at similarity 0.8 shares none with
   a probability of five in a million. In a large corpus, texts that share
   phrases chain up to long groups; there, each bucket is a group of its own.
3. Inside a group, the joint likelihood of two sketches and set sizes gives an
   estimate; pairs whose estimate is within five standard errors of the limit
   are compared on their full sets, unless they are connected already.
4. Connected components over the confirmed links give the result.

A large group is cut into blocks of bounded size, and each pair of blocks is a
task of its own, which returns links that connect its documents and never all
pairs. Work in one group therefore grows with the square of its number of
different texts; its memory does not grow.

Defined results: texts are lower-cased in A-Z; a text with fewer words than a
run is one run; null and blank texts have empty sets and stay alone; rows that
share an id count as one document; rows with a null id are left alone; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm.components import connected_components
from fieldflow.llm.storage import stored
from fieldflow.llm.words import hashed_texts, mix, random_words, shingles
from fieldflow.sources.tables import read_table

REGISTERS, BAND = 240, 6
SCALE = np.log(1.001)
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 250_000
_FACTORS = (random_words(REGISTERS, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.ChunkedArray | pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted set of each text."""
    for _, words, bounds in hashed_texts(texts, lower=True):
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingles(words[start:end], length))


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(low, (short[start:start + 1024, None] * _FACTORS).min(axis=0), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """Minima on the exponentially spaced scale, truncated to 16 bits."""
    exponential = -np.log1p(-(low + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential / 20) / SCALE), 0, 65535).astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """Bucket numbers of sketches (one per row), a column for each band."""
    parts = sketch.reshape(len(sketch), -1, BAND).astype(np.uint64)
    value = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        value = mix(value * np.uint64(65599) + parts[:, :, k])
    return value.astype(np.int64)


def estimate(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set and others, from the numbers
    of registers that are equal, greater and smaller and from the set sizes."""
    u, v = size / (size + sizes), sizes / (size + sizes)
    equal = (others == sketch).sum(axis=1)
    greater = (others < sketch).sum(axis=1)
    b = v * v * (equal + greater) + u * u * (REGISTERS - greater)
    a = REGISTERS * u * v
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def _links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Confirmed links that connect all sets which links connect. If some
    are on the other side, only links between the sides are looked for."""
    sizes = np.array([len(s) for s in sets])
    sketches = registers(np.stack([minima(s) for s in sets]))
    # For each shingle, the sets that hold it.
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
    held = np.bincount(code)
    first = np.cumsum(held) - held
    codes = np.split(code, np.cumsum(sizes)[:-1])
    label = np.arange(len(sets))
    limit = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    for i in range(len(sets)):
        open_pairs = label[i + 1:] != label[i]
        if side.any():
            open_pairs &= side[i + 1:] != side[i]
        others = np.flatnonzero(open_pairs) + i + 1
        if not len(others) or not (estimate(sketches[i], sizes[i], sketches[others], sizes[others]) >= limit).any():
            continue
        count = held[codes[i]]
        at = np.arange(count.sum()) + np.repeat(first[codes[i]] - np.cumsum(count) + count, count)
        common = np.bincount(owner[at], minlength=len(sets))[others]
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield i, int(j)


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, low = [], [], []
            for each in shingle_sets(batch.column("text"), length):
                sizes.append(len(each))
                digests.append(hashlib.blake2b(each.tobytes(), digest_size=16).digest())
                low.append(minima(each))
            buckets = bands(registers(np.array(low, dtype=np.uint32).reshape(-1, REGISTERS)))
            ends = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))],
                names=["doc_id", "n_shingles", "digest", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """The groups in which classes are compared: id and its places, each a
    group and its number of blocks.

    Classes that are connected through shared buckets form a group. If that
    is a long chain in which few share a bucket directly, its buckets are the
    groups instead, whichever copies fewer sets.
    """
    size = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    entries = stored(classes.select("id", "n_shingles", F.explode("buckets").alias("bucket")), "buckets")
    shared = stored(entries.groupBy("bucket").agg(
        F.min("id").alias("b"), F.max("id").alias("last"), F.count("*").alias("members"), size.alias("blocks"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("set")).filter("b <> last"), "shared-buckets")
    linked = entries.join(shared, "bucket")
    groups = stored(connected_components(linked.select(F.col("id").alias("a"), "b")), "chains")
    # Buckets with the same members are compared once.
    distinct = shared.groupBy("b", "set", "members").agg(F.min("bucket").alias("bucket"), F.first("blocks").alias("blocks"))
    by_bucket = distinct.join(groups, distinct["b"] == groups["id"]).groupBy("component").agg(
        F.sum(F.col("members") * F.col("blocks")).alias("copies"))
    sized = groups.join(classes.select("id", "n_shingles"), "id").groupBy("component").agg(
        size.alias("blocks"), F.count("*").alias("members")).join(by_bucket, "component")
    plan = stored(groups.join(sized, "component").select(
        "id", "component", "blocks", (F.col("copies") < F.col("members") * F.col("blocks")).alias("apart")), "plan")
    whole = plan.filter("NOT apart").select("id", F.struct(F.col("component").alias("group"), "blocks").alias("place"))
    apart = entries.join(distinct.select("bucket", "blocks"), "bucket").join(plan.filter("apart").select("id"), "id", "left_semi")
    places = whole.unionByName(apart.select("id", F.struct(F.col("bucket").alias("group"), "blocks").alias("place")))
    # Never more places than a sketch has bands.
    return stored(places.groupBy("id").agg(F.collect_list("place").alias("places")), "groups")


def _confirmed_links(docs: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [each.tobytes() for each in shingle_sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["places"], pa.array(blobs, pa.binary())],
                                             names=["id", "places", "shingles"])

    def link(rows: pa.Table) -> pa.Table:
        ids, low = rows["id"].to_numpy(), rows["low"].to_numpy()
        side = rows["block"].to_numpy() != low
        found = list(_links([np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]], side, percent))
        pairs = ids[np.array(found, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    members = docs.join(groups, docs["doc_id"] == groups["id"]).select("id", "places", "text") \
                  .mapInArrow(sets, "id long, places array<struct<group:long,blocks:int>>, shingles binary") \
                  .filter(F.length("shingles") > 0).select("id", "shingles", F.inline("places")) \
                  .withColumn("block", F.pmod(F.hash("id"), "blocks"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
                   .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return cells.groupBy("group", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest id reachable over links) and kept. Two
    documents are linked if 100 times the size of the intersection of their
    sets is at least ``percent`` times that of their union."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch_documents(docs, length), "sketches")
    usable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                                  F.first("buckets").alias("buckets")), "classes")
    links = _confirmed_links(docs, _candidate_groups(classes), length, percent)
    same = usable.join(classes.select("digest", "id"), "digest").filter("doc_id <> id")
    repeated = same.select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(links.unionByName(repeated))
    return sketches.join(components, sketches["doc_id"] == components["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a smaller id."""
    gone = near_duplicates(docs, length, percent).filter("NOT kept").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all documents: 3-word runs, similarity 0.85."""
    return near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]), length=3, percent=85)
