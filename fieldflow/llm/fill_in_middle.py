"""Fill-in-the-middle: texts rearranged so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix, and written as prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``), each part after its mark.
Cuts fall between lines or between characters.

Texts are UTF-8, where most characters take one byte. An index holds only the
others: where each lies and how many bytes more than one they take so far.
A binary search in it turns character positions into byte positions and back,
so text in plain ASCII needs arithmetic only, and no text is decoded.

Defined results: null counts as empty; an empty text, or one that contains a
mark, stays as it is (``plain``); draws come from a hash of seed and id, so
reruns agree, rows that share an id are cut alike, and a null id draws like the
text "null"; an existing column with the output's name is replaced; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.llm.words import chunks
from fieldflow.sources.tables import read_table

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
OUTPUT = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                       T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                       T.StructField("text", T.StringType())])


@dataclass
class WideIndex:
    """The characters of a buffer that take more than one byte: the byte where
    each begins, and the excess bytes of the first 0, 1, 2, ... of them."""

    at: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> WideIndex:
        at = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[at] >= 0xE0).astype(np.int64) + (data[at] >= 0xF0)
        return cls(at, np.concatenate([[0], np.cumsum(extra)]))

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.at, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.at - self.excess[:-1], places)]


def cut_lines(data: np.ndarray, edges: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of lines of each text, and the bytes after a drawn number of
    them (a row per text). The last line may lack its line feed."""
    ends = np.flatnonzero(data == 10) + 1
    first = np.searchsorted(ends, edges[:-1], side="right")
    closed = np.searchsorted(ends, edges[1:], side="right") - first
    some = np.diff(edges) > 0
    n = closed + (some & (data[np.maximum(edges[1:], 1) - 1] != 10) if len(data) else 0)
    units = draws % (n + 1)[:, None]
    ends = np.append(ends, 0)
    inside = ends[np.minimum(first[:, None] + np.maximum(units, 1) - 1, len(ends) - 1)]
    places = np.where(units > closed[:, None], edges[1:, None], np.where(units == 0, edges[:-1, None], inside))
    return n, places


def cut_chars(index: WideIndex, edges: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of characters of each text, and the bytes after a drawn number of them."""
    chars = index.to_chars(edges)
    n = np.diff(chars)
    return n, index.to_bytes(chars[:-1, None] + draws % (n + 1)[:, None])


def ambiguous(marks: tuple[str, ...]) -> bool:
    """Whether marks next to text without marks could be misread."""
    return len(set(marks)) < len(marks) or any(
        (a != b and b in a) or any(a[-k:] == b[:k] for k in range(1, len(b))) for a, b in product(marks, repeat=2))


def _rearranged(text: bytes, form: str, first: int, second: int, marks: list[bytes]) -> bytes:
    p, s, m = marks
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    return b"".join([p, prefix, s, suffix, m, middle] if form == "psm" else [s, suffix, p, prefix, m, middle])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "fim",
                   unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with a struct: number of units ``n``, ``form``, ``prefix_chars``
    and ``middle_chars`` (null if plain), and the rearranged ``text``.

    ``unit`` is "line" or "character". ``percent`` of the texts are rearranged,
    ``spm_percent`` of these suffix first.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    if ambiguous(marks):
        raise ValueError("no mark may be in another or begin with the end of one")
    coded = [mark.encode() for mark in marks]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    kept = [name for name in docs.columns if name != out_col]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"), draws.alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch["draws"].flatten().to_numpy().reshape(-1, 4)
            for row, end, data, edges in chunks(batch["text"]):
                index, draw = WideIndex.of(data), drawn[row:end]
                n, places = (cut_lines(data, edges, draw[:, :2]) if unit == "line"
                             else cut_chars(index, edges, draw[:, :2]))
                places.sort(axis=1)
                chars = np.diff(index.to_chars(np.column_stack([edges[:-1], places])), axis=1)
                body, forms, texts = data.tobytes(), [], []
                for k, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
                    text = body[start:stop]
                    plain = not text or draw[k, 2] % 100 >= percent or any(mark in text for mark in coded)
                    forms.append("plain" if plain else "spm" if draw[k, 3] % 100 < spm_percent else "psm")
                    texts.append(text if plain else _rearranged(text, forms[-1], *(places[k] - start), coded))
                still = np.array(forms) == "plain"
                made = pa.StructArray.from_arrays(
                    [pa.array(n, pa.int64()), pa.array(forms), pa.array(chars[:, 0], pa.int64(), mask=still),
                     pa.array(chars[:, 1], pa.int64(), mask=still), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=OUTPUT.names)
                yield pa.RecordBatch.from_arrays([batch["row"].slice(row, end - row), made], names=["row", "made"])

    schema = T.StructType([rows.schema["row"], T.StructField("made", OUTPUT)])
    return rows.mapInArrow(run, schema).select("row.*", F.col("made").alias(out_col))


def restored(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, from the rearranged one and its form."""
    p, s, m = marks
    outer, middle = F.substring_index(text, m, 1), F.substring_index(text, m, -1)
    first = {"psm": (p, s), "spm": (s, p)}

    def part(form: str, k: int) -> Column:
        opening, between = first[form]
        if k:
            return F.substring_index(outer, between, -1)
        return F.substring(F.substring_index(outer, between, 1), len(opening) + 1, (1 << 31) - 1)

    return (F.when(form == "psm", F.concat(part("psm", 0), middle, part("psm", 1)))
             .when(form == "spm", F.concat(part("spm", 1), middle, part("spm", 0))).otherwise(text))


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut between lines and rearranged, as digests of the
    output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, base, "documents", ["doc_id", "text"])).select("doc_id", "fim.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
