"""From raw documents to a tokenized training corpus.

Toxic documents go, then exact copies, then near duplicates; the rest is mixed
to source weights and encoded; ``decodes`` tells whether the tokens give back
the text. Each stage takes (spark, docs, sf_dir), where
``sf_dir`` holds the tables, and works on all that the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from fieldflow.llm.storage import stored
from fieldflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ranks = bpe.read_ranks(bpe.ranks_path())
    digested = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    decoded = bpe.decode_tokens(bpe.encode_texts(digested, ranks).drop("text"), ranks)
    return decoded.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
