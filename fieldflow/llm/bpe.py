"""Byte-level BPE encoding and decoding with tiktoken and a rank file.

Long texts are cut before they reach the tokenizer, so its memory does not
grow with the text. A cut lies between a character that is not white space
and a blank or line end: no alternative of the split pattern matches across
it, so the ids are those of the whole text. Very long runs of white space, on
which the tokenizer's pattern gives up, are taken out and merged on their own:
the pattern makes one piece of a run, but leaves its last character to the word
that follows.

Defined results: a null or empty text has no tokens and decodes to no bytes;
null tokens decode to no bytes; strings that look like special tokens are
ordinary text; an existing column with the output's name is replaced.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging; belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n\r\t])")
# What the split pattern takes for white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{10000,}}")


def read_ranks(path: str) -> bytes:
    """The rank file's content (about 1 MB), which travels to the executors
    with the job, so they need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe places into pieces of ``size`` characters or, where
    there is no safe place, as much more as it takes."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        parts += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:run.start()])]
        start = run.end() - (run.end() < len(text))
        parts.append(np.array(encoding._encode_single_piece(text[run.start():start])))
    parts += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:])]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype(np.int32)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each text as an array of ints."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            ids = [encode(text.as_py() or "", encoding) for text in batch.column(text_col)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, dtype=np.int32), *ids])
            yield _with_column(batch, out_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))

    kept = docs.drop(out_col)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(out_col, T.ArrayType(T.IntegerType()))]))


def decode_tokens(docs: DataFrame, ranks: bytes, tokens_col: str = "tokens", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            texts = [encoding.decode_bytes(ids.as_py() or []) for ids in batch.column(tokens_col)]
            yield _with_column(batch, out_col, pa.array(texts, type=pa.binary()))

    kept = docs.drop(out_col)
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(out_col, T.BinaryType())]))


def token_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every whole text of documents: token counts and the
    SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    ranks = read_ranks(ranks_path(tokenizer_dir))
    encoded = encode_texts(read_table(spark, base, "documents", ["doc_id", "text"]), ranks).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
