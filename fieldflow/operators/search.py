"""Full-text search with an inverted index and BM25 scores.

The index lists for every word the notes that hold it, in folders by a hash of
the word, so a search reads only the folders of its own words, and the texts of
its results. Words are runs
of letters, marks and numbers, in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.sources.layout import cluster_for_write

FOLDERS = 64
# Saturation of a word's count, and how much a text's length counts.
K1, B = 1.2, 0.75


def words_of(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def _folder(*names: str) -> Column:
    return F.pmod(F.xxhash64(*names), F.lit(FOLDERS)).cast("int")


def build_index(notes: DataFrame, path: str, keys: Sequence[str], text: str) -> None:
    """Write an index of ``notes`` to ``path``: the entries (word, note, count in
    the note, the note's number of words), the notes themselves and their totals.
    ``keys`` name a note. Notes without words are left out."""
    kept = notes.select(*keys, text, words_of(F.col(text)).alias("words")).filter(F.size("words") > 0)
    entries = kept.select(*keys, F.size("words").alias("length"), F.explode("words").alias("word")) \
                  .groupBy(*keys, "length", "word").agg(F.count("*").alias("found"))
    for name, rows in (("words", entries.withColumn("folder", _folder("word"))),
                       ("notes", kept.select(*keys, text, _folder(*keys).alias("folder")))):
        cluster_for_write(rows, ["folder"]).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy("folder").parquet(f"{path}/{name}")
    kept.agg(F.count("*").alias("notes"), F.avg(F.size("words")).alias("mean_length")).write.mode("overwrite") \
        .parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: Sequence[str], keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best notes for each search: search, rank, the note's keys and text, and score.

    Scores are rounded to 6 places; ties go by ``keys``.
    """
    asked = spark.createDataFrame([(each,) for each in dict.fromkeys(searches)], "search string") \
                 .select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")) \
                 .withColumn("folder", _folder("word"))
    # As few rows as the searches have words; with them the folders of other words are not read.
    entries = spark.read.parquet(f"{path}/words").join(F.broadcast(asked), ["folder", "word"])
    common = entries.groupBy("search", "word").agg(F.count("*").alias("n"))
    totals = spark.read.parquet(f"{path}/totals")
    n, found = F.col("n"), F.col("found")
    weight = F.log(1 + (F.col("notes") - n + 0.5) / (n + 0.5))
    part = weight * (K1 + 1) * found / (found + K1 * (1 - B + B * F.col("length") / F.col("mean_length")))
    scored = (entries.join(F.broadcast(common), ["search", "word"]).crossJoin(F.broadcast(totals))
                     .groupBy("search", *keys).agg(F.round(F.sum(part), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), *keys)
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).withColumn("folder", _folder(*keys))
    notes = spark.read.parquet(f"{path}/notes")
    texts = [name for name in notes.columns if name not in ("folder", *keys)]
    # At most k rows per search.
    return notes.join(F.broadcast(best), ["folder", *keys]).select("search", "rank", *keys, *texts, "score")
