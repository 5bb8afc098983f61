"""Mixing sources to target weights without replacement between epochs.

Every source gets a budget of words. It first contributes complete epochs of
all its documents; the rest of its budget is filled by Efraimidis-Spirakis
sampling: each document draws an exponential key divided by its quality
weight, documents are taken in key order, and the prefix sum of their sizes
tells where the budget ends. The document on that edge is taken in part.

Long sources are not sorted in one task. Keys fall into ranges whose number
follows the source's document count, and whose bounds follow its quality
weights, so that all are about equally long; ranges are summed first, and prefix sums
then run inside each range from its known offset.

Defined results: null and blank texts have size 0 and take no words; null is
a source of its own, after all others; equal keys go by id; repeated rows are
separate documents; an empty table gives an empty result. Draws come from a
hash of id and seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldflow.llm.storage import stored
from fieldflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_RANGE = 1_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(chars: Column, words: Column) -> Column:
    """Quality weight of a text: 1 if its mean word length is that of prose
    (3 to 12 characters with the space), else 0.25."""
    return F.when((words > 0) & chars.between(3 * words, 12 * words), F.lit(1.0)).otherwise(F.lit(0.25))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Budgets for ``sources`` (source, source_size, classes): all words of the
    corpus are shared by weight, where no source gets more than
    ``max_epochs`` times its size and the excess goes to the others by weight.

    Weights repeat along the sources in code point order. With the sources
    sorted by cap per unit of weight, let the first k be capped: what is left
    per unit of weight rises with k as long as the next source is above its
    cap, and falls from then on. So the final share is the largest of these
    levels, found from running sums over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(max_epochs)
    rows = sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = rows.withColumn("level", level)
    share = F.max("level").over(every)
    return levels.select("source", "source_size", "classes",
                         F.least(F.col("cap").cast("double"), share * F.col("weight")).alias("target"))


def range_of(key: Column, classes: Column) -> Column:
    """The range of a key in a source with these ``classes`` (quality, docs).
    Of a class, a share of 1 - exp(-quality * key) has smaller keys, so the sum
    over the classes is the place to expect for the key in the whole source."""
    def total(value) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda so_far, one: so_far + value(one))

    docs = total(lambda one: one["docs"])
    before = total(lambda one: one["docs"] * (1 - F.exp(-one["quality"] * key)))
    return F.floor(before / docs * F.ceil(docs / DOCS_PER_RANGE))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """For each row of ``docs`` (as ``sized`` makes them): its source's
    size and target, and how many words the mix takes of it. ``taken`` over
    ``size`` is the number of repeats, the last one cut to its first words."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keyed = docs.select("doc_id", "text_key", "source", "size", "quality", (-F.log(uniform) / F.col("quality")).alias("key"))
    classes = keyed.groupBy("source", "quality").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    # Sorted, so that sums over the classes are the same each time.
    sources = source_targets(classes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.array_sort(F.collect_list(F.struct("quality", "docs"))).alias("classes")),
        weights, max_epochs)
    sources = sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
        F.round("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    rows = (keyed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
                 .drop("name").withColumn("range", range_of(F.col("key"), F.col("classes"))))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("name"), F.col("range").alias("at"),
                          F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    placed = rows.join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("offset") + F.sum("size").over(inside) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start))
    return placed.select("doc_id", "text_key", "source", "size", "source_size", "target",
                         (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"))


def sized(docs: DataFrame) -> DataFrame:
    """What the plan needs of each text. Stored, since the plan reads it several times."""
    counted = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), F.length("text").alias("chars"),
                          word_count(F.col("text")).alias("size"))
    return stored(counted.withColumn("quality", prose_weight(F.col("chars"), F.col("size"))).drop("chars"), "sizes")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus with the columns of ``docs`` (doc_id, text, source and
    others): a row for every epoch of a document, where the last one may hold
    only its first words. ``n_chars``, if there, follows the text."""
    plan = plan_mix(sized(docs), weights, max_epochs, seed).filter("taken > 0")
    share = plan.groupBy(F.col("doc_id").alias("plan_id"), "text_key").agg(
        F.max("taken").alias("taken"), F.first("size").alias("size"))
    rows = docs.select(F.struct("*").alias("row"))
    match = F.col("row.doc_id").eqNullSafe(F.col("plan_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    epochs = rows.join(share, match).withColumn("left", F.explode(F.expr("sequence(taken, 1, -size)")))
    # Each piece is a word with the white space before it.
    pieces = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("left") >= F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("left").cast("int")), ""))
    cut = epochs.withColumn("cut", text)
    replaced = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return cut.select(*(replaced.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


def mixture_plan(spark: SparkSession, base: str) -> DataFrame:
    """The mix over the whole documents table, source weights 1, 2, 3."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "source"])
    return plan_mix(sized(docs)).select("doc_id", "size", "source_size", "target", "taken")
