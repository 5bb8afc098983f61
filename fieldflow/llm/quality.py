"""Document quality by co-training two classifiers.

One classifier reads the text: the frequencies of its three-byte sequences.
The other sees the document from outside: source, language, length, lines,
and shares of capitals, digits, symbols and distinct words. Both start from
the labelled documents. In each round either one labels the documents that it
is surest of and that have no label, and hands them to the other. In the end
both are calibrated on labelled documents that no training has used, and their
mean log-odds score all documents.

The classifiers are fitted on at most ``sample`` labelled and as many other
documents (a stated bound, chosen by a hash of the id). Scoring reads every
whole text.

Defined results: null texts, sources and languages count as empty; a document
labelled more than once is good only if all labels say so; null labels are
ignored; with labels of one kind only, or none, every score is 0.5; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.llm.toxicity import is_held_out
from fieldflow.llm.words import chunks, hashed_texts, mix
from fieldflow.sources.tables import read_table

THRESHOLD = 0.5
SEQUENCES = 1 << 14
PLACES = 32
ROUNDS, SHARE = 5, 0.05
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_KINDS = np.stack([[65 <= b <= 90 for b in range(256)], [48 <= b <= 57 for b in range(256)], _SYMBOL,
                   [b == 10 for b in range(256)]]).astype(np.int32)


@dataclass
class QualityModel:
    """Weights per view (the last is the bias), the scale of the outside
    view's features, and a slope and offset for calibrating each view."""

    inside: np.ndarray
    outside: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    calibration: np.ndarray


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sequences(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes that start at each byte (fewer at the end)."""
    wide = np.zeros(len(data) + 2, dtype=np.uint64)
    wide[:-2] = data
    return (mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]) % np.uint64(SEQUENCES)).astype(np.int32)


def inside_scores(texts: pa.Array | pa.ChunkedArray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's sequences, plus the bias."""
    scores = [np.zeros(0)]
    for _, _, data, edges in chunks(texts):
        total = np.concatenate([[0.0], np.cumsum(weights[_sequences(data)])])
        scores.append((total[edges[1:]] - total[edges[:-1]]) / np.maximum(np.diff(edges), 1) + weights[-1])
    return np.concatenate(scores)


def outside_features(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Metadata and layout of each document, a row each."""
    parts = [np.zeros((0, 6))]
    for (_, _, data, edges), (_, words, bounds) in zip(chunks(rows["text"]), hashed_texts(rows["text"])):
        size, count = np.diff(edges), np.diff(bounds)
        sums = np.stack([np.concatenate([[0], np.cumsum(kind[data])]) for kind in _KINDS])
        capitals, digits, symbols, lines = sums[:, edges[1:]] - sums[:, edges[:-1]]
        text = np.repeat(np.arange(len(count)), count)
        order = np.lexsort((words, text))
        first = np.ones(len(words), dtype=bool)
        first[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text, first, minlength=len(count))
        some = np.maximum(size, 1)
        parts.append(np.stack([np.log1p(size), capitals / some, digits / some, symbols / some,
                               np.log1p(size / (lines + 1)), np.log1p(distinct) - np.log1p(count)], axis=1))
    named = np.zeros((rows.num_rows, 2 * PLACES))
    for k, name in enumerate(("source", "lang")):
        for row, value in enumerate(pc.fill_null(rows[name], "").to_pylist()):
            named[row, k * PLACES + sum(value.encode()) % PLACES] = 1
    return np.concatenate([np.concatenate(parts), named], axis=1)


def _logistic(score: Callable, gradient: Callable, theta: np.ndarray, target: np.ndarray, weight: np.ndarray,
              steps: int) -> np.ndarray:
    """Logistic regression by Adam steps from ``theta``. ``score`` maps weights
    to log-odds of the rows, ``gradient`` maps row residuals to weights."""
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        grad = gradient((target - _sigmoid(score(theta))) * weight) / weight.sum()
        grad[:-1] -= 1e-6 * theta[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad * grad
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return theta


def co_train(rows: pa.Table) -> QualityModel | None:
    """Fit on ``rows`` (text, source, lang, quality: 1, 0 or null)."""
    known = pc.fill_null(rows["quality"].combine_chunks(), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    if not ((known == 0).any() and (known == 1).any()):
        return None
    doc, sequence, share = [], [], []
    for row, _, data, edges in chunks(rows["text"]):
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        key, count = np.unique(text * SEQUENCES + _sequences(data), return_counts=True)
        doc.append(key // SEQUENCES + row)
        sequence.append((key % SEQUENCES).astype(np.int32))
        share.append(count / np.diff(edges)[key // SEQUENCES])
    doc, sequence, share = np.concatenate(doc), np.concatenate(sequence), np.concatenate(share)
    page = outside_features(rows)
    centre, spread = page.mean(axis=0), page.std(axis=0) + 1e-6
    page = np.append((page - centre) / spread, np.ones((len(page), 1)), axis=1)

    def inside_score(theta: np.ndarray) -> np.ndarray:
        return np.bincount(doc, theta[sequence] * share, minlength=len(known)) + theta[-1]

    def inside_gradient(residual: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(sequence, residual[doc] * share, minlength=SEQUENCES), residual.sum())

    views = ((inside_score, inside_gradient, SEQUENCES + 1), (page.dot, page.T.dot, page.shape[1]))
    calibrating = (known >= 0) & (np.arange(len(known)) % 5 == 0)
    labels = [np.where(calibrating, -1, known) for _ in views]
    models = [np.zeros(size) for _, _, size in views]
    for turn in range(ROUNDS):
        models = [_logistic(score, gradient, model, target == 1, (target >= 0).astype(float), 60 if turn else 200)
                  for (score, gradient, _), model, target in zip(views, models, labels)]
        for view, (score, _, _) in enumerate(views):
            other = labels[1 - view]
            free = np.flatnonzero((other < 0) & ~calibrating)
            sure = free[np.argsort(score(models[view])[free], kind="stable")]
            good = (labels[view] == 1).sum() / (labels[view] >= 0).sum()
            most = SHARE * len(free)
            other[sure[len(sure) - int(most * good):]] = 1
            other[sure[:int(most * (1 - good))]] = 0
    calibration = []
    for (score, _, _), model in zip(views, models):
        line = np.stack([score(model)[calibrating], np.ones(calibrating.sum())], axis=1)
        calibration.append(_logistic(line.dot, line.T.dot, np.array([1.0, 0.0]), known[calibrating] == 1,
                                     np.ones(len(line)), 300))
    return QualityModel(models[0], models[1], centre, spread, np.concatenate(calibration))


def train(docs: DataFrame, labels: DataFrame, sample: int = 3_000) -> QualityModel | None:
    """Fit on at most ``sample`` labelled documents (``labels``: doc_id and
    quality) and as many others. The sample is gathered in one task."""
    clean = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    others = docs.select("doc_id").join(clean, "doc_id", "left_anti").orderBy(*order).limit(sample)
    chosen = clean.orderBy(*order).limit(sample).unionByName(others.withColumn("quality", F.lit(None).cast("int")))
    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.lit(0).alias("all"), "text", "source", "lang", "quality")
    names = list(QualityModel.__dataclass_fields__)

    def run(rows: pa.Table) -> pa.Table:
        model = co_train(rows)
        columns = astuple(model) if model else [np.zeros(0)] * len(names)
        return pa.table({name: pa.array([list(column)], pa.list_(pa.float64())) for name, column in zip(names, columns)})

    fitted = rows.groupBy("all").applyInArrow(run, ", ".join(f"{name} array<double>" for name in names)).first()
    return QualityModel(*map(np.array, fitted)) if fitted and fitted[0] else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` (with text, source and lang) and the column ``quality_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model:
                page = (outside_features(batch) - model.centre) / model.spread
                slope, offset, page_slope, page_offset = model.calibration
                scores = _sigmoid((slope * inside_scores(batch["text"], model.inside) + offset + page_slope * (
                    page.dot(model.outside[:-1]) + model.outside[-1]) + page_offset) / 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             names=[*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("quality_score", T.DoubleType())]))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out ids."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "source", "lang"])
    labels = read_table(spark, base, "labels", ["doc_id", "quality"])
    scored = score_quality(docs, train(docs, labels.filter(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).alias("kept"))
