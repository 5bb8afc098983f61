"""Exact duplicates: texts that are identical once white space is deleted.

Copies are combined in three steps, so that a text which fills a third of the
corpus never meets in one task as single rows: each input partition first
reduces its own copies, groups of neighbouring partitions are merged under a
salted key, and only the salt winners are combined globally. ``mark_copies``
groups by the whole normalised text; the digest only leads the key, so that
sorting rarely has to look further.

Defined results: a null text counts as empty, and all empty texts are copies
of each other. Of equal texts the longest original (in code points) stays,
then the smallest id (a null id first). If the same row occurs several times,
one of its occurrences stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldflow.llm.words import WHITE_SPACE
from fieldflow.sources.tables import read_table

PARTITIONS_PER_SALT = 8


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _salt() -> Column:
    """Neighbouring input partitions share a salt, so a salted group gathers
    the rows of a few partitions at most, however large the table is."""
    return F.coalesce(F.floor(F.spark_partition_id() / PARTITIONS_PER_SALT), F.lit(0))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, which row of its group of equal texts
    stays (``keep_id``), the group's size, whether this row is the one that
    stays, and the SHA-256 of the normalised text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), (-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("rank"),
                       without_white_space(F.col(text_col)).alias("body"), _salt().alias("salt")) \
               .withColumn("text_sha256", F.coalesce(F.sha2("body", 256), F.lit("")))
    # Used twice below, but shuffled once: keys that cannot be null need no filter, so both plans are equal.
    salted = rows.groupBy("text_sha256", "body", "salt").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc_id", "salt"))).alias("members"))
    winners = salted.select("text_sha256", "body", "salt", F.col("members")[0].alias("winner"),
                            F.size("members").cast("long").alias("n"))
    groups = winners.groupBy("text_sha256", "body").agg(
        F.min("winner").alias("best"), F.sum("n").alias("group_size"), F.collect_list("salt").alias("salts"))
    # Back to the members by digest and salt, so that those of one text stay spread over tasks.
    combined = salted.select("text_sha256", "salt", "members").join(
        groups.select("text_sha256", "best", "group_size", F.explode("salts").alias("salt")), ["text_sha256", "salt"])
    each = combined.select("text_sha256", "best", "group_size", F.posexplode("members").alias("place", "member"))
    return each.select(F.col("member.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
                       ((F.col("place") == 0) & F.col("member").eqNullSafe(F.col("best"))).alias("kept"),
                       "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns. Same choice as
    ``mark_copies``. Rows are grouped by the SHA-256 of the normalised text
    alone, so that no text is shuffled besides its row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), _salt().alias("salt"), F.struct(-F.length(text), id_col).alias("rank"),
                       F.sha2(without_white_space(F.col(text_col)), 256).alias("digest"))

    def best(df: DataFrame, *keys: str) -> DataFrame:
        # Each task reduces its own rows before they are shuffled.
        return df.groupBy(*keys).agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank"))

    return best(best(rows, "digest", "salt"), "digest").select("row.*")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """``mark_copies`` over the whole documents table."""
    return mark_copies(read_table(spark, base, "documents", ["doc_id", "text"]))


# The same result in SQL.
EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(body) AS text_sha256
FROM rows
WINDOW best AS (PARTITION BY body ORDER BY chars DESC, doc_id)
"""
