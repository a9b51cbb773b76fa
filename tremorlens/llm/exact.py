"""Exact duplicates by progressive refinement, with SQL functions only.

Texts are equal when they are identical without white space. Length and a hash
of the first characters come first: a text that is alone with them has no
duplicate, and its content needs no further look. Only the others are hashed in
full. Which pairs of length and prefix repeat is kept in a bitmap of fixed
size, so the second scan asks it in place and no text is shuffled. A false hit
in the bitmap costs one more hash and changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored, unused
from tremorlens.llm.words import WHITE_SPACE

PREFIX_CHARS = 128
# Bits of the bitmap: at most 2^17 rows of 64 bits, a few megabytes.
BITMAP_BITS = 1 << 23


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def _slot(bare: Column) -> Column:
    """The place of a text's length and prefix in the bitmap."""
    return F.pmod(F.xxhash64(F.length(bare), F.substring(bare, 1, PREFIX_CHARS)),
                  F.lit(BITMAP_BITS))


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))


def with_digest(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add SHA-256 of the text without white space where a duplicate is possible, else null."""
    slot = _slot(without_space(F.col(text)))
    repeated = docs.select(slot.alias("slot")).groupBy("slot").count().where("count > 1")
    word, bits, at = (unused(docs, n) for n in ("_word", "_bits", "_slot"))
    bitmap = repeated.groupBy(F.expr("slot div 64").alias(word)).agg(
        F.bit_or(_bit(F.col("slot"))).alias(bits))
    asked = docs.withColumn(at, slot).withColumn(word, F.expr(f"`{at}` div 64"))
    hit = F.coalesce(F.col(bits).bitwiseAND(_bit(F.col(at))) != 0, F.lit(False))
    digest = F.sha2(without_space(F.col(text)), 256)
    return (asked.join(F.broadcast(bitmap), word, "left")
            .withColumn(name, F.when(hit, digest))
            .drop(word, bits, at))


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 digests: bool = False) -> DataFrame:
    """Per row: key, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the row with the most characters stays, then that with the
    smallest key (null last); of rows that agree in both, exactly one.
    ``digest`` is null for texts found unique early, unless ``digests`` asks for theirs too;
    either way only the others are grouped.
    Null texts count as empty, and all texts without content are equal.
    """
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shown = F.coalesce("digest", F.sha2(without_space(F.col("text")), 256)) if digests else F.col("digest")
    hashed = stored(with_digest(narrow, "text", "digest").select(
        "key", "digest", shown.alias("shown"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row")), "digests")
    best = F.struct((-F.col("chars")).alias("chars"), F.col("key").isNull().alias("no_key"),
                    "key", "row")
    # Stored, so that Spark knows its size: it is sent to every task, or a large group is split.
    groups = stored(hashed.where("digest IS NOT NULL").groupBy("digest")
                    .agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "groups")
    alone = F.col("best").isNull()
    return hashed.join(groups, "digest", "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("best.key")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"), F.col("shown").alias("digest"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, by the rule of :func:`exact_groups`.

    Texts found unique early pass straight through; the others are reduced to
    one row per digest, combined within each task before the shuffle.
    """
    digest = unused(docs, "digest")
    marked = with_digest(docs, text, digest)
    rank = F.struct(F.coalesce(F.length(text), F.lit(0)), F.col(key).isNotNull(), -F.col(key))
    best = (marked.where(F.col(digest).isNotNull()).groupBy(digest)
            .agg(F.max_by(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), rank).alias("best"))
            .select("best.*"))
    return marked.where(F.col(digest).isNull()).drop(digest).unionByName(best)
