"""Toxicity by multiple-instance learning from document labels.

A document is a bag of sentences. Each sentence gets a probability from a
linear model over its words and word stems, and the document's score is their
noisy-or: the probability that at least one sentence is toxic. Training needs
only labels of documents; the model learns by itself which sentences earned
them, and scoring reports those sentences.

The model is fitted on at most ``sample`` labelled documents (a stated bound,
chosen by a hash of the id). Scoring reads every whole text.

Defined results: null and empty texts score as a document without sentences,
0; a document labelled more than once is toxic if any label says so; null
labels are ignored; without labelled documents, or without toxic ones among
them, every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.llm.words import chunks, stems
from fieldflow.sources.tables import read_table

THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6)
FEATURES = 1 << 18
_ENDS_SENTENCE = np.zeros(256, dtype=np.int64)
_ENDS_SENTENCE[[ord(c) for c in ".!?\n"]] = 1


@dataclass
class ToxicModel:
    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """The sentences of a run of texts. ``word`` and ``feature`` pair each
    feature with the number of its sentence; ``bounds`` are the first sentence
    of each text and the end; ``start`` is where each sentence begins."""

    feature: np.ndarray
    sentence: np.ndarray
    bounds: np.ndarray
    start: np.ndarray


def split_sentences(data: np.ndarray, edges: np.ndarray) -> Sentences:
    closed = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_ENDS_SENTENCE[data], out=closed[1:])
    starts, hashes = stems(data, edges, STEM_BYTES)
    text = np.searchsorted(edges, starts, side="right") - 1
    # A new sentence begins with the first word after an end mark or in a new text.
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (closed[starts[1:]] != closed[starts[:-1]]) | (text[1:] != text[:-1])
    number = np.cumsum(new) - 1
    return Sentences((hashes % np.uint64(FEATURES)).astype(np.int32), number,
                     np.searchsorted(text[new], np.arange(len(edges))), starts[new])


def _sentence_scores(sentences: Sentences, model: ToxicModel) -> np.ndarray:
    weight = model.weights[sentences.feature].sum(axis=1)
    total = np.bincount(sentences.sentence, weight, minlength=len(sentences.start))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def _noisy_or(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))])
    return -np.expm1(clean[bounds[1:]] - clean[bounds[:-1]])


def fit(texts: pa.ChunkedArray | pa.Array, toxic: np.ndarray, steps: int = 200) -> ToxicModel:
    """Fit the sentence model to document labels.

    The vocabulary is the words and stems that occur in three toxic documents
    or more and in fewer clean ones; where a word's presence doesn't make a
    document more likely toxic than clean, it cannot single out a sentence.
    """
    parts, found = [], np.zeros((2, FEATURES))
    for row, end, data, edges in chunks(texts):
        part = split_sentences(data, edges)
        text = np.searchsorted(part.bounds, part.sentence, side="right") - 1
        once = np.unique(text[:, None] * FEATURES + part.feature)
        for label in (0, 1):
            found[label] += np.bincount(once[toxic[row:end][once // FEATURES] == label] % FEATURES, minlength=FEATURES)
        parts.append(part)
    chosen = np.flatnonzero((found[1] >= 3) & (found[1] > found[0]))
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))

    feature, sentence, sizes, before = [], [], [], 0
    for part in parts:
        at = place[part.feature]
        rows, cols = np.nonzero(at >= 0)
        feature.append(at[rows, cols])
        sentence.append(part.sentence[rows] + before)
        before += len(part.start)
        sizes.append(np.diff(part.bounds))
    feature, sentence = np.concatenate(feature), np.concatenate(sentence)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    bag = np.repeat(np.arange(len(toxic)), np.diff(bounds))

    # Gradient ascent on the bags' log-likelihood (Adam steps).
    theta = np.append(np.ones(len(chosen)), -6.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[:-1][feature], minlength=before) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        whole = np.maximum(_noisy_or(p, bounds), 1e-9)
        pull = p * np.where(toxic == 1, (1 - whole) / whole, -1.0)[bag]
        grad = np.append(np.bincount(feature, pull[sentence], minlength=len(chosen)), pull.sum()) / len(toxic)
        grad[:-1] -= 1e-5 * theta[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad * grad
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[chosen] = theta[:-1]
    return ToxicModel(weights, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> ToxicModel:
    """Fit on at most ``sample`` of the labelled documents. ``labels`` has
    doc_id and toxic (0 or 1). The sample is gathered in one task."""
    chosen = (labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.lit(0).alias("all"), "text", "toxic")

    def run(rows: pa.Table) -> pa.Table:
        toxic = rows["toxic"].to_numpy().astype(np.int64)
        if not toxic.any():
            return pa.table({"feature": pa.array([-1], pa.int32()), "weight": [-30.0]})
        model = fit(rows["text"], toxic)
        used = np.flatnonzero(model.weights)
        return pa.table({"feature": pa.array([*used, -1], pa.int32()),
                         "weight": [*model.weights[used], model.bias]})

    fitted = rows.groupBy("all").applyInArrow(run, "feature int, weight double").toPandas()
    weights = np.zeros(FEATURES)
    used = fitted[fitted["feature"] >= 0]
    weights[used["feature"]] = used["weight"]
    bias = fitted.loc[fitted["feature"] < 0, "weight"]
    return ToxicModel(weights, float(bias.iloc[0]) if len(bias) else -30.0)


def score_toxicity(docs: DataFrame, model: ToxicModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``, the
    sentences whose own probability reaches the threshold, with it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = T.ArrayType(T.StructType([T.StructField("sentence", T.StringType()), T.StructField("score", T.DoubleType())]))
    kept = docs.drop("toxicity", "toxic_sentences")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [np.zeros(0)], []
            for _, _, data, edges in chunks(batch.column(text_col)):
                part = split_sentences(data, edges)
                each = _sentence_scores(part, shared.value)
                scores.append(_noisy_or(each, part.bounds))
                text = np.searchsorted(part.bounds, np.arange(len(each)), side="right") - 1
                spans = [[] for _ in edges[1:]]
                for k in np.flatnonzero(each >= THRESHOLD):
                    last = k + 1 == part.bounds[text[k] + 1]
                    end = edges[text[k] + 1] if last else part.start[k + 1]
                    spans[text[k]].append({"sentence": data[part.start[k]:end].tobytes().decode().strip(),
                                           "score": float(each[k])})
                offending.extend(spans)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores)), pa.array(offending, pa.list_(pa.struct(
                    [("sentence", pa.string()), ("score", pa.float64())])))],
                names=[*batch.schema.names, "toxicity", "toxic_sentences"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("toxicity", T.DoubleType()),
                                              T.StructField("toxic_sentences", found)]))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score stays below the threshold."""
    return score_toxicity(docs, train(docs, labels)).filter(F.col("toxicity") < THRESHOLD).select(docs.columns)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out ids."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    labels = read_table(spark, base, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, train(docs, labels.filter(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
                         F.size("toxic_sentences").alias("toxic_sentences"))
