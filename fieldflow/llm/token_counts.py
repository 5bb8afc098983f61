"""Token counts of whole texts, without their tokens.

The tokenizer drops white space before it merges anything, so every run of
white space is a safe boundary: a text has as many tokens as its words have
together. Texts are gathered into batches of about ``BATCH_BYTES``, cut into
words, and only words that are new to a task are encoded; it remembers the sizes
of up to ``KNOWN_WORDS`` words, then starts again. A word as long as a page,
such as text without blanks, is cut further where the tokenizer's pattern
always begins a new piece.

Defined results: null, empty and blank texts have no tokens; strings of special
tokens inside texts count as one token each, as the tokenizer has it by
default; an existing column with the output's name is replaced; an empty table
gives an empty result.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fieldflow.llm.words import chunks
from fieldflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 14
KNOWN_WORDS, KNOWN_CHARS = 1 << 18, 64
# Digits are pieces of their own, and marks do not join letters or digits.
_SAFE_CUT = re.compile(r"(?=[0-9])|(?<=[A-Za-z0-9ぁ-ゖァ-ヺ一-鿿])(?=[.,;:!?、。，])")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content (a few MB), which travels to the executors
    with the job, so they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    # One task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(word: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a word at safe places into pieces of ``size`` characters or, where
    there is no safe place, as much more as it takes."""
    start = 0
    while len(word) - start > size and (cut := _SAFE_CUT.search(word, start + size)):
        yield word[start:cut.start()]
        start = cut.start()
    yield word[start:]


class TokenCounter:
    """Counts tokens, remembering words that it has seen."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def sizes(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each of the distinct ``words``."""
        sizes = np.array([self.known.get(word, -1) for word in words], dtype=np.int64)
        new = np.flatnonzero(sizes < 0)
        sizes[new] = 0
        parts = [(k, piece) for k in new for piece in pieces(words[k])]
        encoded = self.tokenizer.encode_batch_fast([piece for _, piece in parts], add_special_tokens=False)
        for (k, _), each in zip(parts, encoded):
            sizes[k] += len(each)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
        self.known.update((words[k], int(sizes[k])) for k in new[:KNOWN_WORDS] if len(words[k]) <= KNOWN_CHARS)
        return sizes

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        counts = [np.zeros(0, dtype=np.int64)]
        for row, end, _, _ in chunks(texts, BATCH_BYTES):
            fields = pc.ascii_split_whitespace(pc.fill_null(texts.slice(row, end - row), ""))
            words = fields.flatten().dictionary_encode()
            sizes = self.sizes(words.dictionary.to_pylist())[words.indices.to_numpy()]
            total = np.concatenate([[0], np.cumsum(sizes)])
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(fields).to_numpy())])
            counts.append(total[bounds[1:]] - total[bounds[:-1]])
        return np.concatenate(counts)


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text. ``tokenizer`` is the
    content of a tokenizer file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [name for name in docs.columns if name != out_col]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(_tokenizer(shared.value))
        for batch in batches:
            counts = pa.array(counter.count(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["row"], counts], names=["row", "count"])

    schema = T.StructType([rows.schema["row"], T.StructField("count", T.LongType())])
    return rows.mapInArrow(run, schema).select("row.*", F.col("count").alias(out_col))


def document_lengths(spark: SparkSession, base: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text of documents, and whether the
    tokens exceed a context window of ``limit``."""
    content = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = read_table(spark, base, "documents", ["doc_id", "text"]).withColumn("n_bytes", size)
    return with_token_counts(docs, content).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
