"""Near-duplicate texts by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the text's word shingles. Texts are linked when their fingerprints
differ in at most ``max_bits`` bits.

Linked pairs are found without comparing all pairs. The fingerprint is cut
into ``max_bits // 2 + 1`` blocks, so two linked fingerprints differ in at most
one bit of some block. In each block the codewords of a Hamming code serve as
anchors: every value lies within one bit (the covering radius) of exactly one
codeword. A fingerprint is filed under that home anchor, and replicated to
every anchor within the covering radius plus one. Whatever lies within one bit
of it then shares its home anchor, and comparing there finds every link.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tremorlens.llm.components import connected_components
from tremorlens.llm.scratch import stored, unused
from tremorlens.llm.words import word_blocks

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased. A text with fewer words than a shingle counts as one
    shingle; a text without words has fingerprint 0.
    """
    ones, total, words = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks(text.lower()):
        words += block
        n = len(words) - shingle_words + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, BITS)
            ones += bits.sum(axis=0, dtype=np.int64)
            total += n
            words = words[n:]
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column as a signed long; null counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py() or b"", shingle_words)
                             for t in texts.cast(pa.binary())), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return F.arrow_udf(of, "long")(text)


def _anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """Per fingerprint and block: its home anchor and all anchors it is replicated to."""
    blocks = max_bits // 2 + 1
    width = BITS // blocks
    checks = (width + 1).bit_length() - 1
    n = (1 << checks) - 1  # length of the longest Hamming code that fits into a block
    cut = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(b).alias("block"),
                 F.shiftrightunsigned("fp", b * width).bitwiseAND(F.lit((1 << n) - 1)).alias("v"))
        for b in range(blocks)))).alias("cut")).select("fp", "cut.*")
    syndrome = F.lit(0)
    for j in range(checks):
        mask = sum(1 << (i - 1) for i in range(1, n + 1) if i >> j & 1)
        parity = F.bit_count(F.col("v").bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + parity * (1 << j)

    def flipped(value: Column, place: Column) -> Column:
        return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place - 1))

    s = F.col("s")
    home = F.when(s == 0, F.col("v")).otherwise(flipped(F.col("v"), s))
    # Two flips reach a codeword exactly where the two places add up to the syndrome.
    pairs = F.filter(F.sequence(F.lit(1), F.lit(n)), lambda i: i < i.bitwiseXOR(s))
    further = F.transform(pairs, lambda i: flipped(flipped(F.col("v"), i), i.bitwiseXOR(s)))
    return (cut.withColumn("s", syndrome.cast("int")).withColumn("home", home)
            .withColumn("anchors", F.when(s == 0, F.array("home"))
                        .otherwise(F.concat(F.array("home"), further)))
            .select("fp", "block", "home", "anchors"))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct fingerprints ``fp`` within ``max_bits`` bits."""
    filed = _anchored(prints, max_bits)
    at_home = filed.select(F.col("fp").alias("x"), "block", F.col("home").alias("anchor"))
    replicas = filed.select(F.col("fp").alias("y"), "block", F.explode("anchors").alias("anchor"))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    return (at_home.join(replicas, ["block", "anchor"]).where((F.col("x") != F.col("y")) & near)
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: key, ``fp`` and ``component_id``, the smallest key it is linked to.

    Links are followed transitively. Rows with equal fingerprints are linked,
    texts without words among them. Repeated rows stay; null keys are given
    the component of their text and never name one, unless nothing else can.
    An empty table gives no rows. One row per text is joined back to all: too many to
    broadcast, since that would collect them on the driver.
    """
    prints = stored(docs.select(F.col(key).alias("key"),
                                fingerprint(F.col(text), shingle_words).alias("fp")), "prints")
    nodes = prints.groupBy("fp").agg(F.min("key").alias("least"))
    roots = connected_components(linked_fingerprints(nodes.select("fp"), max_bits))
    rooted = stored(nodes.join(roots.hint("merge"), nodes["fp"] == roots["node"], "left")
                    .select("fp", "least", F.coalesce("root", "fp").alias("root")), "roots")
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(first.hint("merge"), "root").select("fp", "component_id")
    return prints.join(members.hint("merge"), "fp").select(F.col("key").alias(key), "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest key.

    Rows that share the smallest key with it are told apart by their
    fingerprint and, if that is equal too, collapse into one.
    """
    fp = unused(docs, "fp")
    found = near_duplicates(docs, key, text, shingle_words, max_bits)
    stay = (found.groupBy("component_id")
            .agg(F.min(F.struct(F.col(key).isNull(), F.col(key).alias("k"), "fp")).alias("stays"))
            .select(F.col("stays.k").alias("_k"), F.col("stays.fp").alias("_fp")))
    marked = docs.withColumn(fp, fingerprint(F.col(text), shingle_words))
    kept = marked.join(stay.hint("merge"), (marked[fp] == stay["_fp"]) & marked[key].eqNullSafe(stay["_k"]),
                       "left_semi")
    return kept.dropDuplicates([key, fp]).drop(fp)
