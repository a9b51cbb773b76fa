"""Mixing sources to target weights.

Every source gets a budget of words. A budget above the source's size first
takes whole passes over it (epochs); what is left is filled by weighted
sampling without replacement (Efraimidis and Spirakis): each document draws an
exponential key with its quality weight as rate, and documents are taken in
the order of their keys until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored, unused
from tremorlens.llm.words import WORD

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5  # of all words
MAX_EPOCHS = 2
SEED = 7
# How fast a document of known quality comes up, against 1 for an unlabelled one.
QUALITY_RATES = {1: 2.0, 0: 0.5}


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn. They
    divide ``share`` of all words by weight, none above ``max_epochs`` times
    its size; what that frees is divided again among the others. In the end
    every source gets ``least(cap, level * weight)`` for one common level. With
    the sources in order of ``cap / weight``, the level that would use up the
    budget if exactly the earlier ones were capped is greatest at the true one.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("weight", F.element_at(
                  F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("budget", F.sum("source_size").over(every) * share))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", (F.col("budget") - capped) / open_weight)
            .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, quality: DataFrame | None = None, key: str = "doc_id",
        text: str = "text", source: str = "source", weights: tuple = SOURCE_WEIGHTS,
        share: float = SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per row: key, ``size``, ``source_size``, ``target``, ``taken`` and ``draw``.

    ``taken`` counts the words that the mix takes of the document, repeats
    included; over a source it adds up to the rounded target, so the last
    document drawn may be taken in part. ``quality`` may give ``quality`` (see
    ``QUALITY_RATES``) per key. ``draw`` identifies the row's text. Null texts
    have size 0 and are never taken; null sources are one source. Reruns over
    the same rows agree.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"), draw.alias("draw"))
    if quality is None:
        rows = rows.withColumn("rate", F.lit(1.0))
    else:
        known = quality.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("quality"))
        rate = F.lit(1.0)
        for value, r in QUALITY_RATES.items():
            rate = F.when(F.col("quality") == value, r).otherwise(rate)
        rows = rows.join(known, "key", "left").withColumn("rate", rate).drop("quality")
    uniform = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stored(rows.withColumn("wait", -F.log(uniform) / F.col("rate")), "draws")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    first = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    plan = stored(source_targets(sizes, weights, share, max_epochs).withColumn(
        "start", F.coalesce(F.sum("source_size").over(first), F.lit(0))), "targets")
    ordered = running_totals(rows, [F.col("source").asc_nulls_last(), F.col("wait"), F.col("key"),
                                    F.col("draw")], {"before": "size"})
    joined = ordered.join(plan.withColumnRenamed("source", "of"),
                          F.col("source").eqNullSafe(F.col("of")))
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - F.col("epochs") * F.col("source_size") - (F.col("before") - F.col("start"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return joined.withColumn("epochs", epochs.cast("long")).select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"), "draw")


def sample_mix(docs: DataFrame, quality: DataFrame | None = None, key: str = "doc_id",
               text: str = "text", source: str = "source", seed: int = SEED,
               **options) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them.

    Texts are never cut: a document taken in part comes whole. Documents
    without words carry nothing to sample and are left out.
    """
    draw, copy = unused(docs, "draw"), unused(docs, "copy")
    plan = mix(docs, quality, key, text, source, seed=seed, **options)
    copies = (plan.where("taken > 0").groupBy(F.col("draw").alias("_draw"))
              .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies")))
    marked = docs.withColumn(draw, F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
    return (marked.join(copies, marked[draw] == copies["_draw"])
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
