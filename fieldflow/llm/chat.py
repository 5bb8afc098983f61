"""Chat formatting: conversations as one training string with a loss mask.

Template: every run of turns by one role becomes one block
``<turn ROLE>text<next>text</turn>`` and a line feed. Texts cannot forge these
marks, because ``\\``, ``<`` and ``>`` inside them are written as ``\\b``,
``\\l`` and ``\\g``; ``unescape`` gives the exact text back. Assistant texts,
without any marks, are under the loss mask.

Only DataFrame expressions are used. Defined results: a null role or text is
empty; turns are ordered by turn number (null first), then role, then text,
and repeated rows are repeated turns; rows with a null conversation id form
one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn ", "<next>", "</turn>\n"
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (array of text and
    loss flag, in order) and ``formatted``, the segments joined.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    """
    clean = turns.select("conv_id", F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                                             escape(F.coalesce("text", F.lit(""))).alias("text")).alias("turn"))
    sorted_turns = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    marked = sorted_turns.withColumn("last", F.size("turns") - 1)
    turns_col = F.col("turns")

    def pieces(turn: Column, i: Column) -> Column:
        begins = (i == 0) | (F.get(turns_col, i - 1)["role"] != turn["role"])
        ends = (i == F.col("last")) | (F.get(turns_col, i + 1)["role"] != turn["role"])
        head = F.when(begins, F.concat(F.lit(OPEN), turn["role"], F.lit(">"))).otherwise(F.lit(NEXT))
        tail = F.when(ends, F.lit(CLOSE)).otherwise(F.lit(""))
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(head), F.struct(turn["text"].alias("text"), (turn["role"] == loss_role).alias("loss")),
                       mark(tail))

    segmented = marked.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segmented.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """The inverse of ``format_chats``: conv_id, ``turns`` (array of role and
    text, read from the string) and ``loss_text`` (all text under the mask)."""
    def turns_of(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, 1 << 30), ">", 1)
        texts = F.split(F.substring(block, F.length(role) + len(OPEN) + 2, F.length(block)), NEXT)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split("formatted", CLOSE), lambda b: b != "")
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns_of)).alias("turns"),
                            F.array_join(masked, "").alias("loss_text"), "formatted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and fingerprint what was read."""
    back = parse_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
