"""Substring deduplication with difference-cover anchors.

A window is ``window`` consecutive words of one text. Every word that lies in
a window whose word sequence starts anywhere else too is removed.

Hashing all windows of a corpus would move far more data than its text. So
only short anchors are hashed first, and only at places whose number modulo
``PERIOD`` is in ``COVER``. Any difference of two places modulo the period is
a difference of two numbers in the cover, so two equal windows, wherever they
start, hold an equal anchor that both texts have hashed. Matches are then
extended: full windows are hashed only where they hold a repeated anchor.

Texts are spread over homes of bounded size. A home sends each distinct hash
once, in one list for each block of the hash space, and gets back one bit for it: seen in another
home or not. A passage in a third of all texts therefore costs one hash per
home, and no task meets all its occurrences.

Defined results: null and blank texts have no words; texts shorter than a
window lose nothing; repeated rows repeat each other's windows; kept words are
joined by one blank; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm.words import hashed_texts, runs
from fieldflow.sources.tables import read_table

PERIOD = 21
COVER = (3, 6, 7, 12, 14)
HOME_CHARS = 4_000_000
BLOCK_CHARS = 16_000_000
ANCHORS, WINDOWS = 0, 1
BLOCK_SCHEMA = "stage int, block long, home long, hashes binary"
BITS_SCHEMA = "stage int, block long, home long, bits binary"


class _Home:
    """The texts of one home as word hashes, end to end."""

    def __init__(self, texts: pa.ChunkedArray, window: int, blocks: int) -> None:
        parts = list(hashed_texts(texts))
        self.words = np.concatenate([np.zeros(0, dtype=np.uint64), *(words for _, words, _ in parts)])
        self.counts = np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(bounds) for _, _, bounds in parts)])
        self.first = np.cumsum(self.counts) - self.counts
        self.left = np.repeat(self.first + self.counts, self.counts) - np.arange(len(self.words))
        self.window, self.blocks = window, np.uint64(blocks)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors."""
        length = self.window - PERIOD + 1
        hashes = runs(self.words, length)
        place = np.arange(len(self.words)) - np.repeat(self.first, self.counts)
        covered = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
        at = np.flatnonzero((covered & (self.left >= length))[:len(hashes)])
        return at, hashes[at]

    def windows(self, repeated_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the windows that hold a repeated anchor."""
        near = np.zeros(len(self.words) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(repeated_anchors - PERIOD + 1, 0), 1)
        np.add.at(near, repeated_anchors + 1, -1)
        hashes = runs(self.words, self.window)
        at = np.flatnonzero(((np.cumsum(near[:-1]) > 0) & (self.left >= self.window))[:len(hashes)])
        return at, hashes[at]

    def covered(self, repeated_windows: np.ndarray) -> np.ndarray:
        """Which words lie in a repeated window."""
        inside = np.zeros(len(self.words) + 1, dtype=np.int32)
        np.add.at(inside, repeated_windows, 1)
        np.add.at(inside, repeated_windows + self.window, -1)
        return np.cumsum(inside[:-1]) > 0

    def sent(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes in sending order, their blocks, where each of
        ``hashes`` is among them, and which of them occur here repeatedly."""
        distinct, where, count = np.unique(hashes, return_inverse=True, return_counts=True)
        block = (distinct >> np.uint64(32)) % self.blocks
        order = np.argsort(block, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return distinct[order], block[order], rank[where], count[order] > 1

    def blocks_of(self, stage: int, home: int, hashes: np.ndarray) -> pa.Table:
        distinct, block, _, _ = self.sent(hashes)
        # An anchor that only looks repeated costs a few window hashes, so half of its hash is enough.
        body = distinct.astype(np.uint32) if stage == ANCHORS else distinct
        names, starts = np.unique(block, return_index=True)
        blobs = [part.tobytes() for part in np.split(body, starts[1:])] if len(names) else []
        return pa.table({"stage": pa.array([stage] * len(names), pa.int32()), "block": pa.array(names.astype(np.int64)),
                         "home": pa.array([home] * len(names), pa.int64()), "hashes": pa.array(blobs, pa.binary())})

    def repeated(self, stage: int, hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Which of ``hashes`` occur elsewhere, here or in another home."""
        _, block, where, here = self.sent(hashes)
        sizes = dict(zip(*np.unique(block, return_counts=True)))
        rows = sorted((b, bits) for s, b, bits in zip(*(answers[c].to_pylist() for c in ("stage", "block", "bits")))
                      if s == stage)
        elsewhere = [np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[np.uint64(b)]) for b, bits in rows]
        return (here | np.concatenate([np.zeros(0, np.uint8), *elsewhere]).astype(bool))[where]


def _seen_elsewhere(blocks: pa.Table) -> pa.Table:
    """For every home's hashes of one block, a bit each: another home has it."""
    stage = blocks["stage"][0].as_py()
    lists = [np.frombuffer(blob, np.uint32 if stage == ANCHORS else np.uint64) for blob in blocks["hashes"].to_pylist()]
    every = np.concatenate(lists)
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    flags = np.zeros(len(every), dtype=bool)
    flags[order[1:]] |= same
    flags[order[:-1]] |= same
    bits = [np.packbits(part).tobytes() for part in np.split(flags, np.cumsum([len(x) for x in lists])[:-1])]
    return blocks.select(["stage", "block", "home"]).append_column("bits", pa.array(bits, pa.binary()))


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and ``kept``,
    the words that stay, joined by one blank. ``window`` is at least 29, so
    that anchors have nine words or more."""
    if window < PERIOD + 8:
        raise ValueError(f"window must be at least {PERIOD + 8} words")
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    homes, blocks = max(1, round(chars / HOME_CHARS)), max(1, round(chars / BLOCK_CHARS))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(homes)).alias("home"))

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        home = _Home(rows["text"], window, blocks)
        return home.blocks_of(ANCHORS, key[0].as_py(), home.anchors()[1])

    def with_windows(rows: pa.Table, answers: pa.Table) -> tuple[_Home, np.ndarray, np.ndarray]:
        home = _Home(rows["text"], window, blocks)
        at, hashes = home.anchors()
        return home, *home.windows(at[home.repeated(ANCHORS, hashes, answers)])

    def send_windows(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        home, _, hashes = with_windows(rows, answers)
        return home.blocks_of(WINDOWS, key[0].as_py(), hashes)

    def cut(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        home, at, hashes = with_windows(rows, answers)
        gone = home.covered(at[home.repeated(WINDOWS, hashes, answers)])
        kept = []
        for text, start, count in zip(rows["text"], home.first, home.counts):
            words = (text.as_py() or "").encode().split()
            here = gone[start:start + count]
            kept.append(b" ".join(compress(words, ~here) if here.any() else words).decode())
        removed = np.diff(np.cumsum([0, *gone])[np.append(home.first, len(gone))])
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(home.counts.astype(np.int64)),
                         "n_removed": pa.array(removed.astype(np.int64)), "kept": pa.array(kept, pa.string())})

    def beside(answers: DataFrame, task: Callable, schema: str) -> DataFrame:
        return texts.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(task, schema)

    def answered(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("block").applyInArrow(_seen_elsewhere, BITS_SCHEMA)

    anchors = answered(texts.groupBy("home").applyInArrow(send_anchors, BLOCK_SCHEMA))
    windows = answered(beside(anchors, send_windows, BLOCK_SCHEMA))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return beside(anchors.unionByName(windows), cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 35 words or more that repeat anywhere in the documents
    table: words per document, words removed, and a digest of what is kept."""
    cut = remove_repeats(read_table(spark, base, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
